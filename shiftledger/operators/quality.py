"""Data-quality audits over the raw payroll tables.

Each audit answers one question about defects the pay metric repairs or
tolerates: repeated shifts and ids, missing punches, unknown employees,
records that disagree, and the checks behind the strict metric.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import (
    format_seconds,
    integral_div,
    month_label,
    month_start,
    punch_is_valid,
    punch_seconds,
    punch_seconds_strict,
    year_label,
)
from shiftledger.operators.cleaning import SHIFT_KEY, clean_timesheets, resolve_known_employees
from shiftledger.operators.payroll import branch_month_sums, employee_month_totals, labelled, shift_hours
from shiftledger.schemas import EMPLOYEE_COLUMNS, REQUIRED


def duplicate_timesheets(timesheets: DataFrame) -> DataFrame:
    """Groups of raw rows with equal employee, date and punch times, seen more than once.

    Rows missing a punch are included and NULL groups with NULL.  Punches
    compare as times of day, so ``8:00:00`` and ``08:00:00`` are one time.
    """
    parsed = timesheets.select(
        "employee_id",
        "date",
        punch_seconds_strict("checkin").alias("cin"),
        punch_seconds_strict("checkout").alias("cout"),
    )
    return (
        parsed.groupBy("employee_id", "date", "cin", "cout")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            "employee_id",
            "date",
            format_seconds("cin").alias("checkin"),
            format_seconds("cout").alias("checkout"),
            "rows",
        )
    )


def duplicate_employee_ids(employees: DataFrame) -> DataFrame:
    """Employee ids (NULL as one group) with more than one salary record."""
    return (
        employees.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") > 1)
    )


def reversed_punch_audit(timesheets: DataFrame, employee_id: str, start: str, end: str) -> DataFrame:
    """One employee's clean shifts in a date range with ``is_over_day`` = checkout < checkin.

    The employee and date filters reach the Parquet scan before any parsing.
    """
    subset = timesheets.where(
        (F.col("employee_id") == F.lit(employee_id))
        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return (
        clean_timesheets(subset)
        .select(
            "employee_id",
            "date",
            format_seconds("checkin_seconds").alias("checkin"),
            format_seconds("checkout_seconds").alias("checkout"),
            (F.col("checkout_seconds") < F.col("checkin_seconds")).alias("is_over_day"),
        )
        .orderBy("employee_id", "date", "checkin", "checkout")
    )


def orphan_timesheets(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Timesheet employee ids with no employee record, with raw rows and clean shifts.

    Both counts are partial aggregates per id before anything is joined, so
    the join sees one row per id.
    """
    known = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    raw = timesheets.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
    clean = clean_timesheets(timesheets).groupBy("employee_id").agg(F.count(F.lit(1)).alias("clean_shifts"))
    return (
        raw.join(known, "employee_id", "left_anti")
        .join(clean, "employee_id", "left")
        .select("employee_id", "rows", F.coalesce("clean_shifts", F.lit(0)).alias("clean_shifts"))
    )


def canonical_id(employee_id) -> Column:
    """An id without white space at both ends and then without leading zeros; NULL if nothing is left."""
    trimmed = F.regexp_replace(employee_id, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.nullif(F.regexp_replace(trimmed, "^0+", ""), F.lit(""))


def suggest_orphan_matches(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Known employees that the ids of :func:`orphan_timesheets` probably mean, and the shifts they would gain.

    Ids agree when their :func:`canonical_id` is equal.  ``new_shifts`` leaves
    out those that the suggested employee has already; they are looked up by the
    whole shift, so the many shifts of one account never meet in a task.
    """
    known = employees.select(F.col("employee_id").alias("suggested_id")).where("suggested_id IS NOT NULL").distinct()
    orphans = timesheets.select("employee_id").distinct().join(known, F.col("employee_id") == F.col("suggested_id"), "left_anti")
    pairs = orphans.withColumn("canonical", canonical_id("employee_id")).join(
        known.withColumn("canonical", canonical_id("suggested_id")), "canonical"
    )
    clean = clean_timesheets(timesheets)
    shifts = pairs.select("employee_id", "suggested_id").join(clean, "employee_id", "left")
    stored = clean.select(F.col("employee_id").alias("suggested_id"), *SHIFT_KEY[1:], F.lit(1).alias("stored"))
    counts = (
        shifts.join(stored, ["suggested_id", *SHIFT_KEY[1:]], "left")
        .groupBy("employee_id", "suggested_id")
        .agg(F.count("date").alias("clean_shifts"), F.count_if(F.col("date").isNotNull() & F.col("stored").isNull()).alias("new_shifts"))
    )
    candidates = F.count(F.lit(1)).over(Window.partitionBy("employee_id"))
    return counts.select("employee_id", "suggested_id", candidates.alias("candidates"), "clean_shifts", "new_shifts")


def missing_punch_counts(timesheets: DataFrame) -> DataFrame:
    """Per calendar month of date: all rows and the rows lacking one or both punches."""
    cin_null = F.col("checkin").isNull()
    cout_null = F.col("checkout").isNull()
    return (
        timesheets.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(cin_null & ~cout_null).alias("no_checkin"),
            F.count_if(cout_null & ~cin_null).alias("no_checkout"),
            F.count_if(cin_null & cout_null).alias("no_punch"),
        )
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            "total_rows",
            "no_checkin",
            "no_checkout",
            "no_punch",
        )
    )


def zero_length_shifts(timesheets: DataFrame) -> DataFrame:
    """Clean shifts whose check-in equals check-out."""
    return (
        clean_timesheets(timesheets)
        .where(F.col("checkin_seconds") == F.col("checkout_seconds"))
        .select("employee_id", "date", format_seconds("checkin_seconds").alias("punch"))
    )


def conflicting_employee_records(employees: DataFrame) -> DataFrame:
    """Profile of every non-NULL employee id with two or more records."""
    return (
        employees.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("branch_id").alias("branches"),
            F.count_distinct("join_date").alias("join_dates"),
            (
                F.count_distinct("resign_date")
                + F.max(F.col("resign_date").isNull().cast("int"))
            ).alias("resign_dates"),
            F.count_distinct("salary").alias("salaries"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            integral_div(F.sum("salary"), F.count(F.lit(1))).alias("resolved_salary"),
        )
        .where(F.col("records") > 1)
        .select(
            "employee_id",
            "records",
            "branches",
            "join_dates",
            F.col("resign_dates").cast("long"),
            "salaries",
            "min_salary",
            "max_salary",
            "resolved_salary",
        )
    )


def repeated_timesheet_ids(timesheets: DataFrame) -> DataFrame:
    """Timesheet ids on more than one row, and whether all their rows are identical.

    Rows are identical when the smallest and largest whole row of the id are
    equal NULL-safely; min and max combine map-side, so one shuffle suffices.
    """
    row = F.struct("employee_id", "date", "checkin", "checkout")
    return (
        timesheets.groupBy("timesheet_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(F.col("copies") > 1)
        .select("timesheet_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def strict_violations(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Everything that makes the strict metric fail.

    ``unknown_employee``: an id with clean shifts and no employee record
    (items = its clean shifts).  ``zero_hours``: a branch-month with a branch
    and zero worked seconds (items = its paid employees).
    """
    clean = clean_timesheets(timesheets)
    known = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    unknown = (
        clean.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("items"))
        .join(known, "employee_id", "left_anti")
        .select(
            F.lit("unknown_employee").alias("kind"),
            "employee_id",
            F.lit(None).cast("string").alias("year"),
            F.lit(None).cast("string").alias("month"),
            F.lit(None).cast("string").alias("branch_id"),
            "items",
        )
    )
    sums = branch_month_sums(employee_month_totals(resolve_known_employees(employees), clean))
    zero = labelled(
        sums.where((F.col("seconds_total") == 0) & F.col("branch_id").isNotNull())
    ).select(
        F.lit("zero_hours").alias("kind"),
        F.lit(None).cast("string").alias("employee_id"),
        "year",
        "month",
        "branch_id",
        F.col("employees").alias("items"),
    )
    return unknown.unionByName(zero)


def validate_required_columns(df: DataFrame, required) -> DataFrame:
    """One row per column: NULL count, whether it is required, and ok.

    One aggregation pass counts the NULLs of every column at once.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = counts.unpivot([], df.columns, "column", "nulls")
    required_list = F.array(*[F.lit(c) for c in required]) if required else F.array().cast("array<string>")
    is_required = F.array_contains(required_list, F.col("column"))
    return rows.select(
        "column",
        F.col("nulls").cast("long"),
        is_required.alias("required"),
        (~(is_required & (F.col("nulls") > 0))).alias("ok"),
    )


def validate_employees_table(employees: DataFrame) -> DataFrame:
    """Required-column check of the employees table."""
    return validate_required_columns(employees.select(*EMPLOYEE_COLUMNS), REQUIRED["employees"])


def punch_time_values(timesheets: DataFrame) -> DataFrame:
    """Every distinct punch text, whether it has the fixed format, its seconds and its uses.

    Both punch columns are read in one scan; the partial aggregate keeps one
    row per distinct text per task, a set bounded by the clock.
    """
    punches = timesheets.select(F.explode(F.array("checkin", "checkout")).alias("punch")).where(
        F.col("punch").isNotNull()
    )
    return (
        punches.groupBy("punch")
        .agg(F.count(F.lit(1)).alias("uses"))
        .select(
            "punch",
            F.coalesce(punch_is_valid("punch"), F.lit(False)).alias("valid"),
            punch_seconds("punch").alias("seconds"),
            "uses",
        )
    )


def calendar_labels(timesheets: DataFrame) -> DataFrame:
    """Year, unpadded month number and month name used for each distinct shift date."""
    return (
        timesheets.select("date")
        .distinct()
        .select(
            "date",
            year_label("date").alias("year"),
            F.month("date").cast("string").alias("month_number"),
            month_label("date").alias("month"),
        )
    )


def assign_record_ids(employees: DataFrame) -> DataFrame:
    """Every employee record with a unique positive ``id``.

    The id comes from the scan partition and the row's position in it, so it
    is unique without any shuffle; it must be taken straight off a scan (not
    after a shuffle) so that a retried task reproduces the same ids.
    """
    return employees.select(
        (F.monotonically_increasing_id() + 1).alias("id"), *EMPLOYEE_COLUMNS
    )


def shifts_outside_employment(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Employees with clean shifts dated in none of their records' employment periods.

    Work days and periods are put in one sequence per employee.  A day is
    covered if the latest end among the periods that began by then reaches it.
    Both are first reduced to one row per employee and date, so a sequence is
    bounded by the calendar.
    """
    days = clean_timesheets(timesheets).groupBy("employee_id", "date").agg(F.count(F.lit(1)).alias("n"))
    end = F.when(F.col("join_date").isNotNull(), F.coalesce("resign_date", F.lit("9999-12-31").cast("date")))
    periods = (
        employees.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", F.col("join_date").alias("date"))
        .agg(F.max(end).alias("end"))
        .withColumn("recorded", F.lit(True))
    )
    sequence = days.unionByName(periods, allowMissingColumns=True)
    until = Window.partitionBy("employee_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = sequence.withColumn("reach", F.max("end").over(until))
    outside = F.col("date").isNotNull() & (F.col("reach").isNull() | (F.col("reach") < F.col("date")))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    before = F.when(F.max("end").isNotNull(), count(outside & F.col("reach").isNull())).otherwise(0)
    return (
        reached.groupBy("employee_id")
        .agg(
            count(outside).alias("outside_shifts"),
            before.cast("long").alias("before_first_join"),
            count(F.lit(True)).alias("shifts"),
            F.max("recorded").alias("recorded"),
        )
        .where("recorded AND outside_shifts > 0")
        .drop("recorded")
    )


def employee_month_attendance(timesheets: DataFrame) -> DataFrame:
    """Per employee and calendar month: raw rows, rows missing a punch, clean shifts,
    work days, worked seconds, reversed and zero-length shifts.

    Raw rows and clean shifts are each reduced per (employee, month) with
    map-side combining before they are joined, so a pooled account is never
    gathered in one task.
    """
    raw = timesheets.groupBy("employee_id", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("checkin").isNull() | F.col("checkout").isNull()).alias("missing_punch_rows"),
    )
    shifts = shift_hours(clean_timesheets(timesheets))
    clean = shifts.groupBy("employee_id", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("clean_shifts"),
        F.count_distinct("date").alias("work_days"),
        F.sum("seconds").alias("seconds"),
        F.count_if(F.col("checkout_seconds") < F.col("checkin_seconds")).alias("reversed_shifts"),
        F.count_if(F.col("seconds") == 0).alias("zero_length_shifts"),
    )
    joined = raw.join(clean, ["employee_id", "month_start"], "left")
    counts = ["clean_shifts", "work_days", "seconds", "reversed_shifts", "zero_length_shifts"]
    return labelled(
        joined.select(
            "month_start",
            "employee_id",
            "rows",
            "missing_punch_rows",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
    )
