"""Repairs applied before pay is computed.

* Timesheets: rows missing a punch are dropped, punches become seconds of day,
  and shifts recorded more than once (under any timesheet id) collapse.
* Employees: an id with several salary records takes the truncated mean of
  all of them, and records that then agree collapse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import integral_div, punch_seconds_strict
from shiftledger.schemas import EMPLOYEE_COLUMNS

SHIFT_KEY = ("employee_id", "date", "checkin_seconds", "checkout_seconds")


def parsed_complete_punches(timesheets: DataFrame, *more: str) -> DataFrame:
    """Rows with both punches, punches parsed to seconds, and columns ``more``; malformed text fails the job.

    The NULL test on the raw text columns is pushed to the Parquet scan.
    """
    return timesheets.where(F.col("checkin").isNotNull() & F.col("checkout").isNotNull()).select(
        "employee_id",
        "date",
        punch_seconds_strict("checkin").alias("checkin_seconds"),
        punch_seconds_strict("checkout").alias("checkout_seconds"),
        *more,
    )


def clean_timesheets(timesheets: DataFrame) -> DataFrame:
    """One row per distinct (employee_id, date, checkin_seconds, checkout_seconds).

    timesheet_id is ignored, so repeated entries and exact copies collapse.  A
    reversed pair is kept as it is.  The distinct hashes on all four columns,
    so a pooled account with a large share of the rows still spreads over
    many tasks, and the map-side partial aggregate drops copies before the
    shuffle.
    """
    return parsed_complete_punches(timesheets).distinct()


def resolve_known_employees(employees: DataFrame) -> DataFrame:
    """Resolved records of non-NULL employee ids: the only ones a shift can match.

    Every record of an id takes ``sum(salary) div count(*)`` over all records
    of that id (exact copies count); records then equal in all five columns
    collapse.  The sums and counts per id combine map-side before their
    shuffle, so an id with a very large number of records is reduced to one
    partial row per task; the means then join back to the records (broadcast
    when adaptive execution measures them small, otherwise a shuffle join
    whose skewed partitions it splits).
    """
    known = employees.where(F.col("employee_id").isNotNull())
    means = known.groupBy("employee_id").agg(
        integral_div(F.sum("salary"), F.count(F.lit(1))).alias("mean_salary")
    )
    resolved = known.join(means, "employee_id").select(
        "employee_id", "branch_id", F.col("mean_salary").alias("salary"), "join_date", "resign_date"
    )
    return resolved.distinct()


def resolve_employees(employees: DataFrame) -> DataFrame:
    """One salary per employee id.

    Known ids as in :func:`resolve_known_employees`; records with a NULL
    employee_id keep their own salary and collapse only with equal records.
    They are handled apart, so they never pile up in the one partition a
    NULL key hashes to.
    """
    unknown = employees.where(F.col("employee_id").isNull()).select(*EMPLOYEE_COLUMNS)
    return resolve_known_employees(employees).unionByName(unknown.distinct())
