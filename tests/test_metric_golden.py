"""The pay metric and its steps on hand-computed cases."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftledger.operators import cleaning, payroll, quality
from tests.fixtures import EDGE_EXPECTED, EDGE_TIMESHEETS, edge_frames


def as_dict(df):
    return {(r.year, r.month, r.branch_id): r.salary_per_hour for r in df.collect()}


def test_salary_per_hour_matches_hand_computed_rows(spark):
    employees, timesheets = edge_frames(spark)
    assert as_dict(payroll.salary_per_hour(employees, timesheets)) == EDGE_EXPECTED


@pytest.mark.parametrize("bad_id", ["16", "17"])
def test_strict_fails_on_zero_hours_or_unknown_employee(spark, bad_id):
    rows = [r for r in EDGE_TIMESHEETS if r[0] not in {"16", "17"} - {bad_id}]
    employees, timesheets = edge_frames(spark, rows)
    with pytest.raises(PySparkException, match="strict mode"):
        payroll.salary_per_hour(employees, timesheets, strict=True).collect()


@pytest.mark.parametrize("use", [lambda d: d.count(), lambda d: d.select("year").collect(), lambda d: d.limit(1).collect(), lambda d: d.where("branch_id IS NOT NULL").collect()])
def test_no_use_of_the_strict_result_skips_its_checks(spark, use):
    employees, timesheets = edge_frames(spark)
    with pytest.raises(PySparkException, match="strict mode"):
        use(payroll.salary_per_hour(employees, timesheets, strict=True))


def test_strict_without_violations_gives_the_eight_rows(spark):
    rows = [r for r in EDGE_TIMESHEETS if r[0] not in {"16", "17"}]
    employees, timesheets = edge_frames(spark, rows)
    got = as_dict(payroll.salary_per_hour(employees, timesheets, strict=True))
    expected = {k: v for k, v in EDGE_EXPECTED.items() if k[2] not in ("Z", None)}
    assert got == expected


def test_intermediate_steps(spark):
    employees, timesheets = edge_frames(spark)
    assert cleaning.clean_timesheets(timesheets).count() == 13
    assert cleaning.resolve_employees(employees).count() == 12
    dups = quality.duplicate_timesheets(timesheets).collect()
    assert sorted((r.employee_id, str(r.date), r.checkin, r.checkout, r.rows) for r in dups) == [
        ("a1", "2020-01-06", "08:00:00", "17:00:00", 2),
        ("a3", "2020-01-07", None, "17:00:00", 2),
    ]
    ids = quality.duplicate_employee_ids(employees).collect()
    assert sorted(r.employee_id for r in ids) == ["b1", "c1", "d1", "f1"]


def test_reversed_punch_audit_flags_reversed_pairs(spark):
    _, timesheets = edge_frames(spark)
    rows = quality.reversed_punch_audit(timesheets, "g1", "2020-01-01", "2020-01-31").collect()
    assert [(str(r.date), r.checkin, r.checkout, r.is_over_day) for r in rows] == [
        ("2020-01-06", "22:00:00", "09:00:00", True),
        ("2020-01-07", "08:00:00", "17:00:00", False),
        ("2020-01-07", "17:00:00", "08:00:00", True),
    ]


def test_null_employee_ids_keep_their_own_salary(spark):
    from shiftledger.schemas import EMPLOYEES

    import datetime as dt

    day = dt.date(2019, 1, 1)
    employees = spark.createDataFrame(
        [(None, "A", 100, day, None), (None, "A", 300, day, None), ("e", "A", 100, day, None), ("e", "A", 301, day, None)],
        EMPLOYEES,
    )
    rows = sorted((r.employee_id or "", r.salary) for r in cleaning.resolve_employees(employees).collect())
    assert rows == [("", 100), ("", 300), ("e", 200)]


def test_leading_zero_punches_are_one_shift(spark):
    import datetime as dt

    from shiftledger.schemas import TIMESHEETS

    day = dt.date(2020, 1, 6)
    timesheets = spark.createDataFrame(
        [("1", "a", day, "8:00:00", "17:00:00"), ("2", "a", day, "08:00:00", "17:00:00")], TIMESHEETS
    )
    assert cleaning.clean_timesheets(timesheets).count() == 1


@pytest.mark.parametrize("punch", ["junk", "24:00:00", "08:01:02.5", "8:00", " 08:00:00", "08:60:00"])
def test_malformed_punch_fails_the_job(spark, punch):
    import datetime as dt

    from shiftledger.schemas import TIMESHEETS

    timesheets = spark.createDataFrame([("1", "a", dt.date(2020, 1, 6), punch, "17:00:00")], TIMESHEETS)
    with pytest.raises(PySparkException, match="invalid punch time"):
        cleaning.clean_timesheets(timesheets).collect()


def test_rate_rounds_half_up_exactly(spark):
    from shiftledger.functions import rate_per_hour

    df = spark.createDataFrame(
        [(1000001, 8 * 3600), (1, 7200), (None, 10), (5, 0), (-1000001, 8 * 3600)], "s long, t long"
    )
    got = [r[0] for r in df.select(rate_per_hour("s", "t")).collect()]
    assert got == [125000.13, 0.5, None, None, -125000.13]


def test_month_labels_do_not_depend_on_time_zone(spark):
    employees, timesheets = edge_frames(spark)
    before = as_dict(payroll.salary_per_hour(employees, timesheets))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = as_dict(payroll.salary_per_hour(employees, timesheets))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_metric_is_unchanged_by_order_partitioning_copies_and_incomplete_rows(spark):
    employees, timesheets = edge_frames(spark)
    base = as_dict(payroll.salary_per_hour(employees, timesheets))
    import datetime as dt

    noisy = (
        timesheets.unionByName(timesheets)
        .unionByName(spark.createDataFrame([("99", "a1", dt.date(2020, 1, 8), None, "10:00:00")], timesheets.schema))
        .orderBy(F.rand(7))
        .repartition(5)
    )
    assert as_dict(payroll.salary_per_hour(employees.repartition(3), noisy)) == base


def test_weekly_sums_of_shifts_equal_those_of_the_clean_shifts(spark):
    # repeated, reversed and midnight punches in weeks that span two months or years
    days = ["2019-12-30", "2019-12-31", "2020-01-01", "2020-01-05", "2020-02-29", "2020-03-01", "1969-12-31", "1969-12-29", None]
    punches = [("00:00:00", "23:59:59"), ("23:59:59", "00:00:00"), ("08:00:00", "17:00:00"), ("8:00:00", "17:00:00"), (None, "17:00:00")]
    shifts = [(who, day, *pair) for who in ("a", "b", None) for day in days for pair in punches]
    timesheets = spark.createDataFrame(shifts, "employee_id string, date string, checkin string, checkout string")
    timesheets = timesheets.withColumn("date", F.col("date").cast("date"))
    got = payroll.worked_employee_months(timesheets)
    want = payroll.employee_month_seconds(cleaning.clean_timesheets(timesheets))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
