"""Audit queries over the raw employees and timesheets tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import quality
from shiftledger.sources import read_table


def _employees(spark, data_dir):
    return read_table(spark, data_dir, "employees")


def _timesheets(spark, data_dir):
    return read_table(spark, data_dir, "timesheets")


def duplicate_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts recorded more than once, whatever their timesheet ids."""
    return quality.duplicate_timesheets(_timesheets(spark, data_dir))


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids with more than one salary record."""
    return quality.duplicate_employee_ids(_employees(spark, data_dir))


def reversed_punch_audit(
    spark: SparkSession,
    data_dir: str,
    employee_id: str = "900000",
    start: str = "2020-01-07",
    end: str = "2020-01-12",
) -> DataFrame:
    """One employee's clean shifts over a date range, flagging reversed pairs."""
    return quality.reversed_punch_audit(_timesheets(spark, data_dir), employee_id, start, end)


def orphan_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet employee ids that match no employee record."""
    return quality.orphan_timesheets(_timesheets(spark, data_dir), _employees(spark, data_dir))


def missing_punch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of rows lacking a punch."""
    return quality.missing_punch_counts(_timesheets(spark, data_dir))


def zero_length_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shifts with equal punches."""
    return quality.zero_length_shifts(_timesheets(spark, data_dir))


def conflicting_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the records of repeated employee ids disagree."""
    return quality.conflicting_employee_records(_employees(spark, data_dir))


def repeated_timesheet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet ids stored more than once and whether the copies are identical."""
    return quality.repeated_timesheet_ids(_timesheets(spark, data_dir))


def strict_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes the strict metric fail."""
    return quality.strict_violations(_employees(spark, data_dir), _timesheets(spark, data_dir))


def validate_employees_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the employees columns against the required ones."""
    return quality.validate_employees_table(_employees(spark, data_dir))


def punch_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct punch texts, their validity, seconds and uses."""
    return quality.punch_time_values(_timesheets(spark, data_dir))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month labels of every shift date."""
    return quality.calendar_labels(_timesheets(spark, data_dir))


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records with a generated unique id."""
    return quality.assign_record_ids(_employees(spark, data_dir))


def shifts_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with shifts outside all their stated employment periods."""
    return quality.shifts_outside_employment(_employees(spark, data_dir), _timesheets(spark, data_dir))


def employee_month_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance summary per employee and month."""
    return quality.employee_month_attendance(_timesheets(spark, data_dir))


def suggest_orphan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known employees probably meant by unknown timesheet ids, and the shifts they would gain."""
    return quality.suggest_orphan_matches(_timesheets(spark, data_dir), _employees(spark, data_dir))
