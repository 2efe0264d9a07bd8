"""Queries that set the pay metric beside other versions of itself."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import comparisons
from shiftledger.plans.jobs import merged_employees
from shiftledger.schemas import TIMESHEET_COLUMNS
from shiftledger.sources import read_table
from shiftledger.sources.uploads import timesheet_load_results


def rate_revisions_after_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates known at each month's end beside the final ones, and the shifts received later."""
    return comparisons.rate_revisions_after_month_end(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheet_feed"))


def rates_under_other_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rate beside the rates that other repairs of shifts and salaries would give."""
    return comparisons.rates_under_other_assumptions(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"))


def hourly_rates_by_valid_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rates with salaries by the day, from the employee record valid on each day."""
    return comparisons.hourly_rates_by_valid_record(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"))


def explain_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the received files move each branch's hourly rate: through hours, people and employee records."""
    employees, timesheets, lines = (read_table(spark, data_dir, t) for t in ("employees", "timesheets", "upload_lines"))
    received = timesheet_load_results(lines, timesheets).where("accepted").select(*TIMESHEET_COLUMNS)
    return comparisons.explain_rate_changes(employees, timesheets, received, merged_employees(lines, employees))
