import pytest

from shiftledger.functions import month_start
from shiftledger.operators import payroll
from shiftledger.plans import corrections
from shiftledger.plans.jobs import passing_table
from shiftledger.schemas import TIMESHEET_COLUMNS, UPLOAD_LINES
from shiftledger.sinks.tables import replace_months
from tests.fixtures import EDGE_TIMESHEETS, D, edge_frames

# received lines made up for the test, invalid ones included
FILES = {
    "timesheets_1.csv": [
        "timesheet_id,employee_id,date,checkin,checkout",
        "1,a1,2020-01-06,08:00:00,17:00:00",  # as stored
        "9,b1,2020-03-02,08:00:00,10:00:00",  # moves from February to March
        "n1,c1,2020-03-03,08:00:00,09:00:00",
        "4,a2,2020-13-06,10:00:00,14:00:00",
    ],
    "timesheets_2.csv": ["header", "n1,c1,2020-03-03,08:00:00,12:00:00", "n1,c1,2020-03-03,08:00:00,13:00:00", "n1,c1,2020-03-03,8,9"],
}
AFTER = [r for r in EDGE_TIMESHEETS if r[0] != "9"] + [
    ("9", "b1", D("2020-03-02"), "08:00:00", "10:00:00"),
    ("n1", "c1", D("2020-03-03"), "08:00:00", "13:00:00"),
]
BAD = [("timesheets_1.csv", 5, "bad_date"), ("timesheets_2.csv", 4, "bad_checkin")]


def upload(spark, *names):
    return spark.createDataFrame([(n, i, line) for n in names for i, line in enumerate(FILES[n], 1)], UPLOAD_LINES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folders(spark, table, part):
    info = spark.sql(f"DESCRIBE EXTENDED {table} PARTITION ({part})").collect()
    return next(r.data_type for r in info if r.col_name == "Location")


@pytest.fixture
def tables(spark, workdir):
    employees, timesheets = edge_frames(spark)
    months = [r[0] for r in timesheets.select(month_start("date")).distinct().collect()]
    with passing_table(spark) as stored, passing_table(spark) as results:
        corrections.store_by_id(timesheets, stored, workdir, buckets=50)
        replace_months(payroll.salary_per_hour(employees, timesheets), months, results, workdir)
        yield employees, stored, results, f"{workdir}/quarantine", workdir


def check(spark, tables):
    employees, stored, results, quarantine, _ = tables
    assert rows(spark.table(stored).select(*TIMESHEET_COLUMNS)) == sorted(AFTER, key=str)
    after = spark.createDataFrame(AFTER, spark.table(stored).select(*TIMESHEET_COLUMNS).schema)
    want = payroll.salary_per_hour(employees, after)
    assert rows(spark.table(results).select(*want.columns)) == rows(want)
    assert rows(spark.read.parquet(quarantine).select("file_name", "line_no", "reason")) == BAD


@pytest.mark.parametrize("loads", [[["timesheets_1.csv", "timesheets_2.csv"]], [["timesheets_1.csv"], ["timesheets_2.csv"]]])
def test_newest_line_of_an_id_replaces_its_rows(spark, tables, loads):
    untouched = "year = '2020', month = 'January'"
    before = folders(spark, tables[2], untouched)
    for names in loads:
        corrections.apply_timesheet_corrections(upload(spark, *names), *tables)
    check(spark, tables)
    assert folders(spark, tables[2], untouched) == before
    assert spark.table(tables[2]).where("month = 'February'").count() == 0
    corrections.apply_timesheet_corrections(upload(spark, *loads[-1]), *tables)
    check(spark, tables)


def test_a_stopped_run_is_completed_by_the_next(spark, tables, monkeypatch):
    switch = corrections.switch_partitions

    def stop_after_one(spark, name, column, values, location):
        switch(spark, name, column, values[:1], location)
        raise KeyboardInterrupt

    monkeypatch.setattr(corrections, "switch_partitions", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        corrections.apply_timesheet_corrections(upload(spark, *FILES), *tables)
    monkeypatch.undo()
    corrections.apply_timesheet_corrections(upload(spark, *FILES), *tables)
    check(spark, tables)


def test_repeated_ids_are_replaced_together_and_nothing_received_changes_nothing(spark, workdir):
    employees, timesheets = edge_frames(spark, [("7", "a1", D("2020-01-06"), "08:00:00", f"1{i}:00:00") for i in range(3)])
    lines = [("timesheets_1.csv", 2, "7,a1,2020-01-07,08:00:00,09:00:00")]
    with passing_table(spark) as stored, passing_table(spark) as results:
        corrections.store_by_id(timesheets, stored, workdir)
        replace_months(payroll.salary_per_hour(employees, timesheets), [D("2020-01-01")], results, workdir)
        for sent, left in ((spark.createDataFrame([], UPLOAD_LINES), 3), (spark.createDataFrame(lines, UPLOAD_LINES), 1)):
            corrections.apply_timesheet_corrections(sent, employees, stored, results, f"{workdir}/quarantine", workdir)
            assert spark.table(stored).count() == left


def test_stored_rows_stay_in_their_buckets_when_ids_are_looked_up(spark, tables):
    received = spark.createDataFrame([("9",), ("1",)], "timesheet_id string").hint("shuffle_hash")
    for _ in range(2):
        found = spark.table(tables[1]).join(received, "timesheet_id", "left_semi")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert {r.timesheet_id for r in found.collect()} == {"9", "1"}
        corrections.apply_timesheet_corrections(upload(spark, *FILES), *tables)  # rewritten buckets are no different
