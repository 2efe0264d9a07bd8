"""Month ends are published once, with every version that later shifts replaced, and survive a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import payroll
from shiftledger.plans import closing
from shiftledger.plans.jobs import passing_table
from shiftledger.schemas import EMPLOYEES, RESULT_COLUMNS, TIMESHEET_FEED

D = dt.date.fromisoformat
FEED = [
    ("1", "a", D("2020-01-10"), "08:00:00", "18:00:00", D("2020-01-10")),
    ("2", "x", D("2020-01-10"), "08:00:00", "18:00:00", D("2020-01-31")),
    # a late copy makes no version, a late shift does, in March and only for January
    ("3", "a", D("2020-01-10"), "8:00:00", "18:00:00", D("2020-02-02")),
    ("4", "a", D("2020-02-03"), "08:00:00", "13:00:00", D("2020-02-03")),
    ("5", "a", D("2020-01-11"), "08:00:00", "18:00:00", D("2020-03-31")),
]
JANUARY, FEBRUARY, MARCH = D("2020-01-31"), D("2020-02-29"), D("2020-03-31")
EXPECTED = [
    ("2020", "February", "1", 1, FEBRUARY, None, 200.0),
    ("2020", "January", "1", 1, JANUARY, MARCH, 100.0),
    ("2020", "January", "1", 2, MARCH, None, 50.0),
    ("2020", "January", None, 1, JANUARY, None, None),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("stops", [False, True])
def test_versions_and_current_rates(spark, workdir, monkeypatch, stops):
    employees = spark.createDataFrame([("a", "1", 1000, D("2019-01-01"), None)], EMPLOYEES)
    feed = spark.createDataFrame(FEED, TIMESHEET_FEED)
    with passing_table(spark) as table:
        args = (f"{workdir}/history", table, f"{workdir}/months")
        if stops:
            closing.close_months(employees, feed.where(F.col("received_on") <= JANUARY), *args)
            switch = closing.replace_months
            monkeypatch.setattr(closing, "replace_months", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                closing.close_months(employees, feed, *args)
            monkeypatch.setattr(closing, "replace_months", switch)
        assert rows(closing.close_months(employees, feed, *args)) == EXPECTED
        assert rows(closing.close_months(employees, feed, *args)) == EXPECTED
        assert rows(spark.table(table).select(*RESULT_COLUMNS)) == rows(payroll.salary_per_hour(employees, feed))
    assert closing.close_months(employees, feed.limit(0), f"{workdir}/none", "missing_table", workdir).count() == 0


def test_many_closings_read_the_feed_as_often_as_one_and_know_what_was_received(spark, workdir):
    employees = [("a", "1", 1000, D("2019-01-01"), None), ("b", "1", 700, D("2019-01-01"), None), ("b", "1", 900, D("2019-05-01"), None)]
    employees = spark.createDataFrame([*employees, ("b", "2", 800, D("2019-06-01"), None)], EMPLOYEES)
    days = [(who, D(f"2020-0{month}-03"), D(f"2020-0{late}-20")) for who in "abx" for month in range(1, 5) for late in range(month, 7, 2)]
    feed = [(str(i), who, day, "08:00:00", f"{9 + i % 7:02d}:00:00", late) for i, (who, day, late) in enumerate(days)]
    stored = spark.createDataFrame(feed, TIMESHEET_FEED)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    with passing_table(spark) as table:
        history = closing.close_months(employees, stored.mapInPandas(counted, TIMESHEET_FEED), f"{workdir}/history", table, workdir)
    assert read.value <= 4 * len(feed)
    for end in (D("2020-02-29"), D("2020-06-30")):
        known = history.where((F.col("published_on") <= end) & F.coalesce(F.col("replaced_on") > end, F.lit(True)))
        assert rows(known.select(*RESULT_COLUMNS)) == rows(payroll.salary_per_hour(employees, stored.where(F.col("received_on") <= end)))
