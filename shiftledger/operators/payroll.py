"""The pay metric: salary paid per worked hour, by year, month and branch.

Rules, in order:

1. Clean shifts (see :mod:`shiftledger.operators.cleaning`).
2. A shift lasts ``|checkout - checkin|`` seconds: a reversed pair is swapped,
   never read as an overnight shift, and equal punches give 0.
3. A shift matches every resolved employee record with exactly its
   employee_id text.  An unmatched shift keeps a NULL branch and salary.
4. Per year, month, branch, employee and salary the seconds add up and the
   salary counts once; join and resign dates never filter or prorate.
5. Per branch-month ``S`` = sum of those salaries and ``T`` = sum of seconds;
   the rate is ``3600*S/T`` rounded half up to 2 decimals, NULL when ``S`` is
   NULL or ``T`` is 0.

Shifts are summed per employee and month *before* they meet the employee
records.  That is equivalent under rule 4 (every record of an id receives
all of the id's shifts) and it means the join and everything after it work
on one row per employee-month instead of one per shift, so an account
holding a large share of all punches never produces a skewed join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import integral_div, month_label, month_start, rate_per_hour, year_label
from shiftledger.operators.cleaning import parsed_complete_punches, resolve_known_employees
from shiftledger.session import materialize


def shift_hours(clean: DataFrame) -> DataFrame:
    """Clean shifts with ``seconds`` = |checkout - checkin| and ``hours`` = seconds / 3600."""
    seconds = F.abs(F.col("checkout_seconds") - F.col("checkin_seconds")).cast("int")
    return clean.withColumn("seconds", seconds).withColumn("hours", F.col("seconds") / 3600.0)


def labelled(df: DataFrame, start_col: str = "month_start") -> DataFrame:
    """Replace a month-start date column by the result's ``year`` and ``month`` labels."""
    others = [c for c in df.columns if c != start_col]
    return df.select(year_label(start_col).alias("year"), month_label(start_col).alias("month"), *others)


def employee_month_seconds(clean: DataFrame) -> DataFrame:
    """Worked seconds per (employee_id, month_start) over clean shifts."""
    return (
        shift_hours(clean)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(F.sum("seconds").alias("seconds"))
    )


def worked_employee_months(timesheets: DataFrame) -> DataFrame:
    """:func:`employee_month_seconds` of the clean shifts, each of which is shuffled once, as three short values.

    An employee's shifts of one week meet in a task, which drops the repeated
    ones and adds up the rest.  An account with a large share of all shifts is
    thus spread over the weeks, and at most six rows a month are left to add up.
    """
    day = F.lit(86400).cast("long")
    weekday = F.coalesce(F.weekday("date"), F.lit(0))
    punches = ((weekday * day + F.col("checkin_seconds")) * day + F.col("checkout_seconds")).alias("punches")
    weeks = parsed_complete_punches(timesheets).select("employee_id", F.trunc("date", "week").alias("week"), punches)
    shifts = weeks.repartition("employee_id", "week").distinct().select(
        "employee_id",
        F.date_add("week", integral_div("punches", day * day).cast("int")).alias("date"),
        (integral_div("punches", day) % day).alias("checkin_seconds"),
        (F.col("punches") % day).alias("checkout_seconds"),
    )
    return employee_month_seconds(shifts)


def paid_employee_months(resolved: DataFrame, worked: DataFrame) -> DataFrame:
    """One row per (month_start, branch_id, employee_id, salary) from the seconds per employee and month.

    A shift matching two records of one branch counts twice, and one matching
    two branches counts in each; an unmatched shift has NULL branch and salary.
    """
    records = resolved.select("employee_id", "branch_id", "salary")
    return (
        worked.join(records, "employee_id", "left")
        .groupBy("month_start", "branch_id", "employee_id", "salary")
        .agg(F.sum("seconds").alias("seconds"))
    )


def employee_month_totals(resolved: DataFrame, clean: DataFrame) -> DataFrame:
    """:func:`paid_employee_months` of clean shifts."""
    return paid_employee_months(resolved, employee_month_seconds(clean))


def employee_month_hours(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Seconds of each employee per year, month, branch and resolved salary."""
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    return labelled(totals).select("year", "month", "branch_id", "employee_id", "salary", "seconds")


def branch_month_sums(emh: DataFrame, keys=("month_start", "branch_id")) -> DataFrame:
    """Numerator and denominator of the rate per key over employee-month rows."""
    return emh.groupBy(*keys).agg(
        F.sum("salary").alias("salary_total"),
        F.sum("seconds").alias("seconds_total"),
        F.count(F.lit(1)).alias("employees"),
    )


def branch_month_totals(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Per year, month and branch: salary_total, seconds_total and paid employees."""
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    return labelled(branch_month_sums(totals)).select(
        "year", "month", "branch_id", "salary_total", "seconds_total", "employees"
    )


def strict_rate(sums: DataFrame) -> DataFrame:
    """Rate column that fails the job on an unknown employee or a zero-hour branch-month.

    The checks are part of the rate column, so a caller must compute that
    column for every row, as :func:`salary_per_hour` does by storing it.
    """
    unknown = F.col("branch_id").isNull() | F.col("salary_total").isNull()
    zero = F.col("seconds_total") == 0
    rate = (
        F.when(
            unknown,
            F.raise_error(
                F.concat(F.lit("strict mode: clean shifts of unknown employees in month "), F.col("month_start").cast("string"))
            ),
        )
        .when(
            zero,
            F.raise_error(
                F.concat(
                    F.lit("strict mode: zero worked seconds in branch "),
                    F.col("branch_id"),
                    F.lit(" month "),
                    F.col("month_start").cast("string"),
                )
            ),
        )
        .otherwise(rate_per_hour("salary_total", "seconds_total"))
        .cast("double")
    )
    return sums.withColumn("salary_per_hour", rate)


def rates_from_totals(totals: DataFrame, strict: bool = False) -> DataFrame:
    """Branch-month rates from employee-month totals, keyed by month_start."""
    sums = branch_month_sums(totals)
    if strict:
        return strict_rate(sums).select("month_start", "branch_id", "salary_per_hour")
    return sums.select(
        "month_start",
        "branch_id",
        rate_per_hour("salary_total", "seconds_total").alias("salary_per_hour"),
    )


def rates_from_employee_months(resolved: DataFrame, worked: DataFrame) -> DataFrame:
    """Branch-month rates from the seconds per employee and month, keyed by month_start."""
    return rates_from_totals(paid_employee_months(resolved, worked))


def salary_per_hour(employees: DataFrame, timesheets: DataFrame, strict: bool = False) -> DataFrame:
    """Salary paid per worked hour for each year, month and branch.

    ``strict=False`` keeps a NULL-branch row for shifts of unknown employees
    (rate NULL) and gives a NULL rate to a branch-month with zero seconds.
    ``strict=True`` fails in both cases instead, before any row is returned:
    the checked result is stored first, so that no later filter, count or
    column choice can skip a check.
    """
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    rates = labelled(rates_from_totals(totals, strict))
    return materialize(rates, "strict-rates") if strict else rates


def employee_month_rates(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Each employee's own rate in each month and branch, beside salary and seconds."""
    return employee_month_hours(employees, timesheets).withColumn(
        "rate", rate_per_hour("salary", "seconds")
    )


def company_rate_per_month(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Company-wide rate per month over shifts of known employees."""
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    sums = totals.where(F.col("salary").isNotNull()).groupBy("month_start").agg(
        F.sum("salary").alias("salary_total"), F.sum("seconds").alias("seconds_total")
    )
    return labelled(sums.withColumn("salary_per_hour", rate_per_hour("salary_total", "seconds_total")))


def branch_rate_per_year(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Rate of each branch over a whole year; salaries still count once per employee-month."""
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    sums = totals.groupBy(year_label("month_start").alias("year"), "branch_id").agg(
        F.sum("salary").alias("salary_total"), F.sum("seconds").alias("seconds_total")
    )
    return sums.withColumn("salary_per_hour", rate_per_hour("salary_total", "seconds_total"))


def branch_rate_month_over_month(rates: DataFrame) -> DataFrame:
    """Each branch's rate beside the preceding calendar month's rate and the change.

    ``rates`` is keyed by month_start.  A branch has at most one row per month,
    so the window partition per branch is bounded by the calendar.
    """
    by_branch = Window.partitionBy("branch_id").orderBy("month_start")
    prev_start = F.lag("month_start").over(by_branch)
    prev_rate = F.lag("salary_per_hour").over(by_branch)
    previous = F.when(prev_start == F.add_months("month_start", -1), prev_rate)
    known = rates.where(F.col("branch_id").isNotNull())
    out = known.withColumn("previous_rate", previous)
    change = (
        F.col("salary_per_hour").cast("decimal(38,2)") - F.col("previous_rate").cast("decimal(38,2)")
    ).cast("double")
    return labelled(out.withColumn("change", change))


def top_branches_by_rate(rates: DataFrame, k: int = 10) -> DataFrame:
    """Branches ranked by rate within each month; rank <= k, ties at the boundary kept.

    ``rank`` is 1 + the number of branches of the month with a strictly higher
    rate.  Spark pushes the ``rank <= k`` limit below the shuffle, so each
    task forwards at most its own top k per month.
    """
    by_month = Window.partitionBy("month_start").orderBy(F.col("salary_per_hour").desc())
    ranked = (
        rates.where(F.col("branch_id").isNotNull() & F.col("salary_per_hour").isNotNull())
        .withColumn("rank", F.rank().over(by_month))
        .where(F.col("rank") <= k)
    )
    return labelled(ranked.withColumn("rank", F.col("rank").cast("int")))


def employees_per_branch_month(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Distinct paid employees and salaried rows per branch-month."""
    totals = paid_employee_months(resolve_known_employees(employees), worked_employee_months(timesheets))
    counts = totals.groupBy("month_start", "branch_id").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count("salary").alias("salaried"),
    )
    return labelled(counts)
