"""Learning typical shifts: filling in a missing punch and scoring unusual shifts.

Both learn per-employee statistics with mergeable aggregates (sums, counts
and approximate percentiles combine map-side), so an account holding a
large share of all punches is summarised without ever gathering its rows in
one task.  The statistics are one row per employee; joining them back to
shift-level rows is a join on employee_id that adaptive execution splits
when one employee's partition is skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import format_seconds, punch_seconds_strict
from shiftledger.operators.cleaning import clean_timesheets, parsed_complete_punches, resolve_known_employees
from shiftledger.operators.payroll import shift_hours
from shiftledger.session import materialize

DAY = 86400
PARTS = 8  # an employee's shifts are spread over so many places


def typical_shift_lengths(timesheets: DataFrame, prior_shifts: float = 1.0, accuracy: int = 10000):
    """Typical worked seconds per employee over clean shifts, and the company-wide median.

    Returns ``(per_employee, company_median)``.  An employee's own median
    weighs by the number of shifts, the company's like ``prior_shifts`` more
    of them, whatever the length of the history.  The company median is one number from a
    mergeable sketch, so it is taken to the driver as a scalar.  The lengths are
    stored for the two of them, so that the shifts are parsed and compared once.
    """
    lengths = materialize(shift_hours(clean_timesheets(timesheets)).select("employee_id", "seconds"), "shift-lengths")
    company = lengths.agg(F.percentile_approx("seconds", 0.5, accuracy)).first()[0]
    per_employee = lengths.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("employee_median"),
    )
    weighted = (F.col("employee_median") * F.col("shifts") + F.lit(company) * prior_shifts) / (F.col("shifts") + prior_shifts)
    typical = per_employee.select(
        "employee_id", "shifts", F.round(weighted).cast("int").alias("typical_seconds"), F.lit("employee").alias("basis")
    )
    return typical, company


def impute_missing_punches(timesheets: DataFrame, prior_shifts: float = 1.0) -> DataFrame:
    """Rows missing exactly one punch, completed with the employee's typical shift length.

    The missing punch is placed so that ``|checkout - checkin|`` equals the
    typical length without crossing midnight (the pay metric never reads a
    shift as overnight): a missing check-out after the known punch when that
    fits in the day, else before it, and a missing check-in the other way
    round.  A length that fits on neither side is cut at the day's edge on the
    first side, and ``cut`` says so.  Employees never seen with a clean shift
    use the company median.  Rows missing both punches stay out.
    """
    stats, company = typical_shift_lengths(timesheets, prior_shifts)
    one_missing = timesheets.where(F.col("checkin").isNull() != F.col("checkout").isNull()).select(
        "timesheet_id",
        "employee_id",
        "date",
        punch_seconds_strict("checkin").alias("cin"),
        punch_seconds_strict("checkout").alias("cout"),
    )
    joined = one_missing.join(stats.select("employee_id", "typical_seconds", "basis"), "employee_id", "left")
    length = F.coalesce(F.col("typical_seconds"), F.lit(company))
    basis = F.coalesce(F.col("basis"), F.lit("company"))
    known = F.coalesce(F.col("cin"), F.col("cout"))
    later = known + length
    earlier = known - length
    filled_out = F.when(later < DAY, later).when(earlier >= 0, earlier).otherwise(DAY - 1)
    filled_in = F.when(earlier >= 0, earlier).when(later < DAY, later).otherwise(0)
    missing_out = F.col("cout").isNull()
    cin = F.when(missing_out, F.col("cin")).otherwise(filled_in)
    cout = F.when(missing_out, filled_out).otherwise(F.col("cout"))
    return joined.select(
        "timesheet_id",
        "employee_id",
        "date",
        format_seconds(cin).alias("checkin"),
        format_seconds(cout).alias("checkout"),
        F.when(missing_out, F.lit("checkout")).otherwise(F.lit("checkin")).alias("imputed"),
        length.cast("int").alias("typical_seconds"),
        basis.alias("basis"),
        ((later >= DAY) & (earlier < 0)).alias("cut"),
    )


MOMENTS = {"n": ("seconds", 0), "length": ("seconds", 1), "length_sq": ("seconds", 2), "begin": ("start", 1), "begin_sq": ("start", 2)}


def _moments(shifts: DataFrame) -> DataFrame:
    """Number, sums and sums of squares of each employee's shift lengths and starts."""
    value = {c: F.col(c).cast("double") for c in ("seconds", "start")}
    return shifts.groupBy("employee_id").agg(*(F.sum(value[c] ** power).alias(name) for name, (c, power) in MOMENTS.items()))


def _z(value: Column, n: Column, total: Column, squares: Column) -> Column:
    mean = total / n
    sd = F.sqrt(F.greatest(squares / n - mean * mean, F.lit(0.0)))
    return F.when(sd > 0, (value - mean) / sd)


def unusual_shifts(employees: DataFrame, timesheets: DataFrame, threshold: float = 3.0, prior_shifts: float = 5.0) -> DataFrame:
    """Score each clean shift against its employee's and its branch's usual length and start time.

    Scores are z-scores of worked seconds and of the interval start (the
    earlier punch) against the employee's own shifts and against all shifts
    of the employee's branch (the smallest branch_id when records name
    several).  An employee's figures count the branch's like ``prior_shifts``
    more shifts, so a short history leans on the branch.  ``score`` is the
    largest absolute z-score.  A shift is flagged when the score exceeds ``threshold``, its punches are equal,
    or they are reversed.

    The shifts are moved once, by employee and a part of the dates: copies then lie
    together, and the figures of an employee are sent to all of its parts.
    """
    part = F.coalesce(F.pmod(F.unix_date("date"), F.lit(PARTS)), F.lit(0))
    moved = parsed_complete_punches(timesheets).withColumn("part", part).repartition("employee_id", "part")
    shifts = shift_hours(moved.distinct()).withColumn("start", F.least("checkin_seconds", "checkout_seconds"))
    home = resolve_known_employees(employees).groupBy("employee_id").agg(F.min("branch_id").alias("branch_id"))
    own = _moments(shifts).join(home, "employee_id", "left")
    branches = own.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        *(F.sum(name).alias(f"branch_{name}") for name in MOMENTS)
    )
    figures = own.join(branches, "branch_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    scored = shifts.join(figures, ["employee_id", "part"], "left")

    def against_branch(value, name):
        return _z(F.col(value), F.col("branch_n"), F.col(f"branch_{name}"), F.col(f"branch_{name}_sq"))

    def against_own(value, name):
        # without a branch the employee's own mean stands in for it and changes nothing
        def blended(moment):
            usual = F.coalesce(F.col(f"branch_{moment}") / F.col("branch_n"), F.col(moment) / F.col("n"))
            return F.col(moment) + usual * prior_shifts

        return _z(F.col(value), F.col("n") + prior_shifts, blended(name), blended(f"{name}_sq"))

    out = scored.select(
        "employee_id",
        "branch_id",
        "date",
        "checkin_seconds",
        "checkout_seconds",
        "seconds",
        against_own("seconds", "length").alias("z_length_employee"),
        against_own("start", "begin").alias("z_start_employee"),
        against_branch("seconds", "length").alias("z_length_branch"),
        against_branch("start", "begin").alias("z_start_branch"),
    )
    zs = ["z_length_employee", "z_start_employee", "z_length_branch", "z_start_branch"]
    score = F.greatest(*[F.coalesce(F.abs(F.col(z)), F.lit(0.0)) for z in zs])
    reason = (
        F.when(F.col("seconds") == 0, F.lit("zero_length"))
        .when(F.col("checkout_seconds") < F.col("checkin_seconds"), F.lit("reversed"))
        .when(F.col("score") > threshold, F.lit("unusual_length_or_start"))
    )
    return out.withColumn("score", score).withColumn("reason", reason).withColumn(
        "flagged", F.col("reason").isNotNull()
    )
