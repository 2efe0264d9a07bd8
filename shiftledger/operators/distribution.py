"""How shifts spread over branches, lengths, weekdays and employees.

Shift-level questions per branch need each clean shift matched to the
resolved employee records of its id (once per matching record; an unmatched
shift has a NULL branch).  Shifts are first aggregated per employee and the
feature being measured, and only those small aggregates meet the records, so
one account with a large share of the punches never skews a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import integral_div, month_start
from shiftledger.operators.cleaning import clean_timesheets, resolve_known_employees
from shiftledger.operators.payroll import labelled, shift_hours


def _per_branch(per_employee: DataFrame, resolved: DataFrame, keys, sums) -> DataFrame:
    """Match per-employee aggregates to records (left join) and add them up per branch."""
    records = resolved.select("employee_id", "branch_id")
    return (
        per_employee.join(records, "employee_id", "left")
        .groupBy("branch_id", *keys)
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def reversed_shift_share(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Per year, month and branch: matched shifts, reversed ones and their share."""
    per_employee = (
        clean_timesheets(timesheets)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count_if(F.col("checkout_seconds") < F.col("checkin_seconds")).alias("reversed"),
        )
    )
    per_branch = _per_branch(per_employee, resolve_known_employees(employees), ["month_start"], ["shifts", "reversed"])
    return labelled(
        per_branch.select(
            "month_start",
            "branch_id",
            F.col("shifts").cast("long"),
            F.col("reversed").cast("long"),
            (F.col("reversed") / F.col("shifts")).alias("share"),
        )
    )


def shift_length_histogram(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Matched shifts per branch in one-hour buckets of worked time (0-23)."""
    per_employee = (
        shift_hours(clean_timesheets(timesheets))
        .groupBy("employee_id", integral_div("seconds", F.lit(3600)).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("shifts"))
    )
    per_branch = _per_branch(per_employee, resolve_known_employees(employees), ["bucket"], ["shifts"])
    return per_branch.select("branch_id", "bucket", F.col("shifts").cast("long"))


def weekday_shift_counts(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Matched shifts and worked seconds per branch and weekday (1 = Monday ... 7 = Sunday)."""
    per_employee = (
        shift_hours(clean_timesheets(timesheets))
        .groupBy("employee_id", (F.weekday("date") + 1).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("shifts"), F.sum("seconds").alias("seconds"))
    )
    per_branch = _per_branch(per_employee, resolve_known_employees(employees), ["weekday"], ["shifts", "seconds"])
    return per_branch.select(
        "branch_id", "weekday", F.col("shifts").cast("long"), F.col("seconds").cast("long")
    )


def shift_hours_quantiles(employees: DataFrame, timesheets: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Per branch: shift count and the worked hours at the given quantiles.

    Shift lengths are whole seconds in 0-86399, so per branch the lengths are
    first counted per distinct value; a cumulative count over at most 86,400
    values per branch then gives each quantile exactly.  For each quantile the
    chosen value is the one whose rank fraction (shifts at most that long,
    over all shifts) is nearest to it, the shorter on a tie.
    """
    per_employee = (
        shift_hours(clean_timesheets(timesheets))
        .groupBy("employee_id", "seconds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_value = _per_branch(per_employee, resolve_known_employees(employees), ["seconds"], ["n"])
    by_branch = Window.partitionBy("branch_id")
    running = by_branch.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("total", F.sum("n").over(by_branch)).withColumn(
        "frac", F.sum("n").over(running) / F.col("total")
    )
    picks = [
        F.min(F.struct(F.abs(F.col("frac") - F.lit(q)).alias("d"), F.col("seconds").alias("s"))).alias(f"q{i}")
        for i, q in enumerate(quantiles)
    ]
    chosen = ranked.groupBy("branch_id").agg(F.max("total").alias("shifts"), *picks)
    names = ["p50_hours", "p90_hours"] if tuple(quantiles) == (0.5, 0.9) else [f"q{i}_hours" for i in range(len(quantiles))]
    return chosen.select(
        "branch_id",
        F.col("shifts").cast("long"),
        *[(F.col(f"q{i}.s") / 3600.0).alias(names[i]) for i in range(len(quantiles))],
    )


def approx_employees_per_branch_month(employees: DataFrame, timesheets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per branch-month of the pay metric.

    Who worked in a month doesn't depend on repeated entries or hours, so
    neither is worked out: shifts shrink to employee-months before the shuffle.
    """
    complete = timesheets.where(F.col("checkin").isNotNull() & F.col("checkout").isNotNull())
    present = complete.select("employee_id", month_start("date").alias("month_start")).distinct()
    branches = resolve_known_employees(employees).select("employee_id", "branch_id").distinct()
    est = present.join(branches, "employee_id", "left").groupBy("month_start", "branch_id").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("employees_estimate")
    )
    return labelled(est)


def heavy_hitter_employees(timesheets: DataFrame, total_rows: int, share: float = 0.0095) -> DataFrame:
    """Employee ids holding more than ``share`` of all timesheet rows.

    Rows are counted per id with map-side combining, so a pooled account is
    reduced to one partial count per task before the shuffle.  The default
    threshold, 0.95%, keeps every id above 1% and drops every id at or below
    0.9%.  ``total_rows`` is the table's row count, read from file metadata.
    """
    threshold = float(total_rows) * share
    return (
        timesheets.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > F.lit(threshold))
        .select("employee_id", F.col("rows").cast("double").alias("rows_estimate"))
    )
