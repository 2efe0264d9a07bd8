"""Closing months: publishing the rates known at each month's end and keeping what later shifts replaced.

The history is a Parquet table with a partition per closing day, which holds
only the rates that changed.  The current rates are a catalog table split by
month, in which a closing switches the months it changed.
"""

import calendar
import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions import in_months, month_label, month_start, rate_per_hour, year_label
from shiftledger.operators.cleaning import SHIFT_KEY, parsed_complete_punches, resolve_known_employees
from shiftledger.operators.payroll import shift_hours
from shiftledger.plans.jobs import passing_table
from shiftledger.schemas import RESULT_COLUMNS
from shiftledger.session import materialize, new_work_dir
from shiftledger.sinks.tables import folder_exists, replace_months, write_run
from shiftledger.sources import read_table

KEY = ("year", "month", "branch_id")
HISTORY = "year string, month string, branch_id string, salary_per_hour double, version int, published_on date"


def read_versions(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every rate, as stored."""
    return spark.read.schema(HISTORY).parquet(history) if folder_exists(spark, history) else spark.createDataFrame([], HISTORY)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every rate; ``replaced_on`` is when the next one was published, NULL for the current one."""
    following = F.lead("published_on").over(Window.partitionBy(*KEY).orderBy("version"))
    return read_versions(spark, history).select(*KEY, "version", "published_on", following.alias("replaced_on"), "salary_per_hour")


def arrivals(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """What the shifts first received in each calendar month add to the sums behind the hourly rates.

    Per ``month_start``, ``branch_id`` and ``received`` (first day of the month of receipt):
    the worked seconds, and the salaries of those who had no shift in that
    month and branch before.  Adding up all rows received until a month's end
    gives the rates known by then, without reading the feed again.
    """
    shifts = parsed_complete_punches(feed.where("received_on is not null"), "received_on").groupBy(*SHIFT_KEY)
    first = shift_hours(shifts.agg(month_start(F.min("received_on")).alias("received")))
    worked = first.groupBy("employee_id", month_start("date").alias("month_start"), "received").agg(F.sum("seconds").alias("seconds"))
    begun = F.min("received").over(Window.partitionBy("employee_id", "month_start"))
    # records of one branch and salary count the salary once, but the shifts each
    records = resolve_known_employees(employees).groupBy("employee_id", "branch_id", "salary").agg(F.count(F.lit(1)).alias("records"))
    paid = worked.withColumn("is_first", F.col("received") == begun).join(records, "employee_id", "left")
    return paid.groupBy("month_start", "branch_id", "received").agg(
        F.sum(F.when(F.col("is_first"), F.col("salary"))).alias("salary_total"),
        F.sum(F.col("seconds") * F.coalesce("records", F.lit(1))).alias("seconds_total"),
    )


def close_month(received: DataFrame, months: list[dt.date], last_day: dt.date, history: str, table: str, root: str) -> None:
    """Publish the rates of ``months`` over all rows of :func:`arrivals` up to ``last_day``, the end of a month.

    A rate that differs from its last version gets a new one, and only months
    with new versions are switched in ``table``.  Repeating a closing changes nothing.
    """
    spark = received.sparkSession
    known = received.where((F.col("received") <= last_day) & in_months("month_start", months)).groupBy("month_start", "branch_id")
    rates = known.agg(rate_per_hour(F.sum("salary_total"), F.sum("seconds_total")).alias("salary_per_hour"))
    rates = rates.select("*", year_label("month_start").alias("year"), month_label("month_start").alias("month"))
    earlier = read_versions(spark, history).where(F.col("published_on") < last_day).groupBy(*KEY)
    last = earlier.agg(F.max("version").alias("last"), F.max_by(F.struct("salary_per_hour"), "version").alias("old"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in KEY]
    is_new = F.col("last").isNull() | ~F.col("r.salary_per_hour").eqNullSafe(F.col("old.salary_per_hour"))
    version = F.when(is_new, F.coalesce("last", F.lit(0)) + 1).cast("int").alias("version")
    closed = materialize(rates.alias("r").join(last.alias("l"), same, "left").select("r.*", version), "month-end-rates")
    versions = closed.where("version is not null")
    touched = [r[0] for r in versions.select("month_start").distinct().collect()]
    write_run(versions.select(*RESULT_COLUMNS, "version").coalesce(1), history, last_day.isoformat(), "published_on")
    if touched:
        replace_months(closed.where(in_months("month_start", touched)).select(*RESULT_COLUMNS), touched, table, root)


def close_months(employees: DataFrame, feed: DataFrame, history: str, table: str, root: str) -> DataFrame:
    """Close every month from the first to the last day of receipt, in order; returns :func:`read_history`.

    The feed is summed up once for all closings, and only the months that rows
    received since the first of them belong to.  Goes on with the last closing that
    left a trace, since that may have stopped before its months were switched.
    Without ``table`` all are repeated.
    """
    spark = feed.sparkSession
    first, last = feed.agg(F.min("received_on"), F.max("received_on")).first()
    if first and spark.catalog.tableExists(table):
        first = read_versions(spark, history).agg(F.max("published_on")).first()[0] or first
    if not first:
        return read_history(spark, history)
    first = first.replace(day=1)
    new = feed.where(F.col("received_on") >= first).select(month_start("received_on"), month_start("date")).distinct()
    months = defaultdict(list)  # bounded by the calendar
    for received_in, month in new.collect():
        months[received_in].append(month)
    of_new = feed.where(in_months("date", {m for some in months.values() for m in some}))
    received = materialize(arrivals(employees, of_new), "arrivals")
    while first <= last:
        end = first.replace(day=calendar.monthrange(first.year, first.month)[1])
        close_month(received, months[first], end, history, table, root)
        first = end + dt.timedelta(days=1)
    return read_history(spark, history)


def close_months_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates published at every month's end of the feed, with the versions that later shifts replaced."""
    root = new_work_dir(spark, "close_months_with_history")
    with passing_table(spark) as table:
        return close_months(
            read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheet_feed"), f"{root}/history", table, f"{root}/months"
        )
