"""The metric beside other versions of itself, on hand-made rows with results worked out by hand."""

import datetime as dt

from shiftledger.operators import comparisons
from shiftledger.schemas import EMPLOYEES, TIMESHEET_FEED, TIMESHEETS

D = dt.date.fromisoformat


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_late_shifts_count_once_per_branch(spark):
    people = [("a", "1", 1000, D("2019-01-01"), None), ("a", "1", 1000, D("2020-01-01"), None), ("a", "2", 1000, D("2019-01-01"), None)]
    feed = [
        ("1", "a", D("2020-01-31"), "08:00:00", "18:00:00", D("2020-01-31")),
        ("2", "a", D("2020-01-31"), "08:00:00", "18:00:00", D("2020-02-01")),
        ("3", "a", D("2020-01-30"), "08:00:00", "18:00:00", D("2020-02-01")),
        ("4", "x", D("2020-01-30"), "08:00:00", "18:00:00", D("2020-02-01")),
    ]
    got = comparisons.rate_revisions_after_month_end(spark.createDataFrame(people, EMPLOYEES), spark.createDataFrame(feed, TIMESHEET_FEED))
    assert rows(got) == [("2020", "January", "1", 50.0, 25.0, 1), ("2020", "January", "2", 100.0, 50.0, 1), ("2020", "January", None, None, None, 1)]


def test_each_assumption_changes_its_own_rate(spark):
    people = [("a", "1", 1000, D("2019-01-01"), None), ("b", "2", 100, D("2019-01-01"), None), ("b", "2", 300, D("2019-01-01"), None)]
    day = D("2020-01-06")
    shifts = [
        ("1", "a", day, "08:00:00", "18:00:00"), ("2", "a", day, "08:00:00", "18:00:00"), ("3", "a", day, "13:00:00", "23:00:00"),
        ("4", "b", day, "22:00:00", "02:00:00"),
    ]
    got = comparisons.rates_under_other_assumptions(spark.createDataFrame(people, EMPLOYEES), spark.createDataFrame(shifts, TIMESHEETS))
    assert rows(got) == [
        ("2020", "January", "1", 50.0, 50.0, 33.33, 66.67, 50.0, 50.0),
        ("2020", "January", "2", 10.0, 50.0, 10.0, 10.0, 5.0, 15.0),
    ]


def test_records_that_follow_each_other_count_by_the_day(spark):
    people = [("a", "1", 3100, D("2019-01-01"), D("2020-01-10")), ("a", "2", 6200, D("2020-01-11"), None)]
    shifts = [("1", "a", D("2020-01-10"), "08:00:00", "18:00:00"), ("2", "a", D("2020-01-11"), "08:00:00", "13:00:00"), ("3", "a", D("2018-12-31"), "08:00:00", "13:00:00")]
    got = comparisons.hourly_rates_by_valid_record(spark.createDataFrame(people, EMPLOYEES), spark.createDataFrame(shifts, TIMESHEETS))
    assert rows(got) == [
        ("2018", "December", None, 18000, None, None),
        ("2020", "January", "1", 36000, 1000.0, 100.0),
        ("2020", "January", "2", 18000, 4200.0, 840.0),
    ]
