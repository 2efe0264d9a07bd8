"""The pay metric beside other versions of itself: known earlier, under other rules, by the day.

Each comparison reads the shifts once.  The versions differ in what they add up
per employee and month, so they are columns of one aggregation, not runs of their own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import integral_div, month_start, rate_per_hour, rounded_ratio
from shiftledger.operators.cleaning import SHIFT_KEY, clean_timesheets, parsed_complete_punches, resolve_known_employees
from shiftledger.operators.intervals import shift_intervals
from shiftledger.operators.payroll import labelled, shift_hours

MONTH = ("month_start", "branch_id")
DAY_SECONDS = 24 * 3600


def _sum_where(condition, value) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def rate_revisions_after_month_end(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Each branch-month's rate known at the month's end, the final one, and the shifts that came later.

    A shift is late when every row that reports it was received after the last
    day of its month, so one aggregation over the feed tells both rates apart.
    """
    first = parsed_complete_punches(feed, "received_on").groupBy(*SHIFT_KEY).agg(F.min("received_on").alias("received_on"))
    late = F.coalesce(F.col("received_on") > F.last_day("date"), F.lit(False))
    worked = (
        shift_hours(first)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(
            F.sum("seconds").alias("seconds"),
            _sum_where(~late, F.col("seconds")).alias("known_seconds"),
            F.count_if(~late).alias("known_shifts"),
            F.count_if(late).alias("late_shifts"),
        )
    )
    records = resolve_known_employees(employees).select("employee_id", "branch_id", "salary")
    paid = (
        worked.join(records, "employee_id", "left")
        .groupBy(*MONTH, "employee_id", "salary")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum("known_seconds").alias("known_seconds"),
            F.max("known_shifts").alias("known_shifts"),
            F.max("late_shifts").alias("late_shifts"),
        )
    )
    sums = paid.groupBy(*MONTH).agg(
        rate_per_hour(F.sum(F.when(F.col("known_shifts") > 0, F.col("salary"))), F.sum("known_seconds")).alias("month_end_rate"),
        rate_per_hour(F.sum("salary"), F.sum("seconds")).alias("final_rate"),
        F.sum("late_shifts").alias("late_shifts"),
    )
    return labelled(sums)


def rates_under_other_assumptions(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """The hourly rate beside five others, each with one of the repairs replaced.

    * ``overnight_rate``: a reversed pair of punches ends on the next day.
    * ``repeats_rate``: shifts recorded more than once count each time.
    * ``presence_rate``: time that several shifts of an employee share counts once.
    * ``lowest_salary_rate``, ``highest_salary_rate``: an employee with several
      records gets the smallest or largest of their salaries instead of the mean.

    The shared time is found by walking through an employee's day by start
    time, where shifts that start in the same second are already one row.
    """
    recorded = parsed_complete_punches(timesheets).groupBy(*SHIFT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    reversed_pair = F.col("checkout_seconds") < F.col("checkin_seconds")
    starts = (
        shift_hours(shift_intervals(recorded))
        .groupBy("employee_id", "date", "start")
        .agg(
            F.max("end").alias("end"),
            F.sum("seconds").alias("seconds"),
            F.sum(F.col("seconds") * F.col("copies")).alias("repeats"),
            F.sum(F.when(reversed_pair, DAY_SECONDS - F.col("seconds")).otherwise(F.col("seconds"))).alias("overnight"),
        )
    )
    earlier = Window.partitionBy("employee_id", "date").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("end").over(earlier), F.col("start"))
    present = F.greatest(F.col("end") - F.greatest(F.col("start"), reach), F.lit(0))
    lengths = ("seconds", "repeats", "overnight", "presence")
    worked = (
        starts.withColumn("presence", present)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(*[F.sum(c).alias(c) for c in lengths])
    )
    extremes = employees.groupBy("employee_id").agg(F.min("salary").alias("lowest"), F.max("salary").alias("highest"))
    records = resolve_known_employees(employees).select("employee_id", "branch_id", "salary").join(extremes, "employee_id")
    paid = (
        worked.join(records, "employee_id", "left")
        .groupBy(*MONTH, "employee_id", "salary", "lowest", "highest")
        .agg(*[F.sum(c).alias(c) for c in lengths])
    )
    rate = lambda salary, seconds: rate_per_hour(F.sum(salary), F.sum(seconds))
    return labelled(
        paid.groupBy(*MONTH).agg(
            rate("salary", "seconds").alias("salary_per_hour"),
            rate("salary", "overnight").alias("overnight_rate"),
            rate("salary", "repeats").alias("repeats_rate"),
            rate("salary", "presence").alias("presence_rate"),
            rate("lowest", "seconds").alias("lowest_salary_rate"),
            rate("highest", "seconds").alias("highest_salary_rate"),
        )
    )


def explain_rate_changes(employees: DataFrame, timesheets: DataFrame, received: DataFrame, employees_after: DataFrame) -> DataFrame:
    """How received timesheet rows and employee records move each branch-month's rate, in three steps.

    ``hours_effect`` adds the received shifts of people who already worked in
    that month, ``people_effect`` those of all others, and ``records_effect``
    replaces ``employees`` by ``employees_after``.  Effects are differences of the
    rounded rates, so they add up exactly; one beside a missing rate is NULL.
    """
    source = lambda rows, number: parsed_complete_punches(rows).withColumn("source", F.lit(number))
    first = source(timesheets, 0).unionByName(source(received, 1)).groupBy(*SHIFT_KEY).agg(F.min("source").alias("source"))
    stored = F.col("source") == 0
    worked = (
        shift_hours(first)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(_sum_where(stored, F.col("seconds")).alias("old_seconds"), F.sum("seconds").alias("seconds"), F.count_if(stored).alias("old_shifts"))
    )

    def sums(records: DataFrame) -> DataFrame:
        known = F.col("old_shifts") > 0
        return (
            worked.join(resolve_known_employees(records).select("employee_id", "branch_id", "salary"), "employee_id", "left")
            .groupBy(*MONTH, "employee_id", "salary")
            .agg(F.sum("old_seconds").alias("old_seconds"), F.sum("seconds").alias("seconds"), F.max("old_shifts").alias("old_shifts"))
            .groupBy(*MONTH)
            .agg(
                rate_per_hour(F.sum(F.when(known, F.col("salary"))), F.sum("old_seconds")).alias("old_rate"),
                rate_per_hour(F.sum(F.when(known, F.col("salary"))), _sum_where(known, F.col("seconds"))).alias("hours_rate"),
                rate_per_hour(F.sum("salary"), F.sum("seconds")).alias("rate"),
                F.max(known).alias("known"),
            )
        )

    before = sums(employees).select(*MONTH, "old_rate", "hours_rate", F.col("rate").alias("people_rate"), F.lit(None).cast("double").alias("new_rate"), "known")
    nothing = [F.lit(None).cast("double").alias(c) for c in ("old_rate", "hours_rate", "people_rate")]
    after = sums(employees_after).select(*MONTH, *nothing, F.col("rate").alias("new_rate"), F.lit(True).alias("known"))
    rates = ("old_rate", "hours_rate", "people_rate", "new_rate")
    both = before.unionByName(after).groupBy(*MONTH).agg(*[F.max(c).alias(c) for c in (*rates, "known")]).where("known")
    effect = lambda a, b: (F.col(b).cast("decimal(38,2)") - F.col(a).cast("decimal(38,2)")).cast("double")
    return labelled(
        both.select(
            *MONTH,
            "old_rate",
            "new_rate",
            effect("old_rate", "hours_rate").alias("hours_effect"),
            effect("hours_rate", "people_rate").alias("people_effect"),
            effect("people_rate", "new_rate").alias("records_effect"),
        )
    )


def employment_periods(employees: DataFrame) -> DataFrame:
    """Every employee's branch and salary by date: periods from ``start`` up to but not including ``end``.

    Of the records valid on a day, those with the latest join date count: their
    mean salary, truncated, and their smallest branch.  Records equal in both
    dates are summed up first, so that an id with very many records is reduced
    to its distinct dates before anything is joined.
    """
    forever = F.lit("9999-12-31").cast("date")
    dated = (
        employees.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "join_date", F.coalesce(F.date_add("resign_date", 1), forever).alias("leave_date"))
        .agg(F.sum("salary").alias("salaries"), F.count(F.lit(1)).alias("records"), F.min("branch_id").alias("branch_id"))
    )
    changes = dated.select("employee_id", F.explode(F.array("join_date", "leave_date")).alias("start")).distinct()
    next_change = F.lead("start").over(Window.partitionBy("employee_id").orderBy("start"))
    spans = changes.withColumn("end", next_change).where(F.col("end").isNotNull())
    valid = spans.join(dated, "employee_id").where((F.col("join_date") <= F.col("start")) & (F.col("start") < F.col("leave_date")))
    by_join = valid.groupBy("employee_id", "start", "end", "join_date").agg(
        F.struct(F.min("branch_id").alias("branch_id"), integral_div(F.sum("salaries"), F.sum("records")).alias("salary")).alias("terms")
    )
    latest = by_join.groupBy("employee_id", "start", "end").agg(F.max_by("terms", "join_date").alias("terms"))
    return latest.select("employee_id", "start", "end", "terms.branch_id", "terms.salary")


def hourly_rates_by_valid_record(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Hourly rates from the employee record valid on each day, so that no shift counts twice.

    A shift belongs to the employee's branch on its date, NULL without a valid
    record.  ``salary_due`` is paid by the day, for the days of the month on which
    the branch is theirs, to everyone with a shift in the row.  Shifts are summed per
    employee and day before they meet the records, so a pooled account brings at
    most a row per calendar day.
    """
    periods = employment_periods(employees)
    days = shift_hours(clean_timesheets(timesheets)).groupBy("employee_id", "date").agg(F.sum("seconds").alias("seconds"))
    own = periods.withColumnRenamed("employee_id", "own_id")
    on_date = (F.col("employee_id") == F.col("own_id")) & (F.col("date") >= F.col("start")) & (F.col("date") < F.col("end"))
    worked = (
        days.join(own, on_date, "left")
        .groupBy(month_start("date").alias("month_start"), "branch_id", "employee_id")
        .agg(F.sum("seconds").alias("seconds"))
    )
    after = F.add_months("month_start", 1)
    shared_days = F.datediff(F.least("end", after), F.greatest("start", "month_start"))
    in_month = (
        (F.col("employee_id") == F.col("own_id"))
        & (F.col("branch_id") == F.col("own_branch"))
        & (F.col("start") < after)
        & (F.col("end") > F.col("month_start"))
    )
    due = (
        worked.join(own.withColumnRenamed("branch_id", "own_branch"), in_month, "left")
        .groupBy("month_start", "branch_id", "employee_id", "seconds")
        .agg(F.sum(F.col("salary") * shared_days).alias("salary_days"))
    )
    sums = due.groupBy(*MONTH).agg(F.sum("seconds").alias("seconds"), F.sum("salary_days").alias("salary_days"))
    month_days = F.dayofmonth(F.last_day("month_start"))
    return labelled(
        sums.select(
            *MONTH,
            "seconds",
            rounded_ratio("salary_days", month_days).alias("salary_due"),
            rate_per_hour("salary_days", month_days * F.col("seconds")).alias("salary_per_hour"),
        )
    )
