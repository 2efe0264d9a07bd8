"""Queries over the stored result tables and against a fresh computation."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import payroll, reconcile
from shiftledger.sources import read_table


def _tables(spark, data_dir):
    return (
        read_table(spark, data_dir, "effectivity_snapshot"),
        read_table(spark, data_dir, "effectivity_appended"),
    )


def reconcile_rate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of branch-month pairs whose rates differ between the two result tables."""
    return reconcile.reconcile_rate_tables(*_tables(spark, data_dir))


def reconcile_rate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between the two result tables."""
    return reconcile.reconcile_rate_details(*_tables(spark, data_dir))


def reconcile_fresh_against_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between freshly computed rates and the snapshot table."""
    fresh = payroll.salary_per_hour(
        read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets")
    )
    return reconcile.reconcile_fresh_against_snapshot(fresh, read_table(spark, data_dir, "effectivity_snapshot"))


def result_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All keys of either result table."""
    return reconcile.result_key_union(*_tables(spark, data_dir))


def compact_appended_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append target reduced to one row per key."""
    return reconcile.compact_appended_results(read_table(spark, data_dir, "effectivity_appended"))


def appended_run_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months the append job wrote more than once."""
    return reconcile.appended_run_months(read_table(spark, data_dir, "effectivity_appended"))


def result_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious values in both result tables."""
    return reconcile.result_table_quality(*_tables(spark, data_dir))


def preview_result_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First n rows of the append target in display order."""
    return reconcile.preview_rows(read_table(spark, data_dir, "effectivity_appended"), n)


def page_result_rows(spark: SparkSession, data_dir: str, offset: int = 20, length: int = 10) -> DataFrame:
    """One page of the append target in display order."""
    return reconcile.page_rows(read_table(spark, data_dir, "effectivity_appended"), offset, length)
