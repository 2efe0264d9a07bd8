"""Loading, publishing and merging jobs against their guarantees."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftledger.operators import payroll, quality
from shiftledger.plans import jobs
from shiftledger.schemas import EMPLOYEES_WITH_ID, SALARY_EFFECTIVITY, TIMESHEETS, UPLOAD_LINES
from shiftledger.sinks.jdbc import jdbc_write_options
from shiftledger.sinks import tables
from shiftledger.sinks.tables import read_folder
from shiftledger.sources.jdbc import jdbc_read_options
from tests.fixtures import EDGE_TIMESHEETS, edge_frames


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def clean_inputs(spark):
    kept = [r for r in EDGE_TIMESHEETS if r[0] not in {"16", "17"}]
    return edge_frames(spark, kept)


@pytest.fixture
def table(spark):
    with jobs.passing_table(spark) as name:
        yield name


def test_snapshot_replaces_the_table_for_plain_readers_and_fails_without_a_trace(spark, workdir, table):
    employees, timesheets = clean_inputs(spark)
    first = rows(jobs.run_snapshot(employees, timesheets, table, workdir))
    assert first == rows(payroll.salary_per_hour(employees, timesheets, strict=True))
    assert rows(spark.table(table)) == first
    with pytest.raises(PySparkException, match="strict mode"):
        jobs.run_snapshot(*edge_frames(spark), table, workdir)
    assert rows(spark.table(table)) == first
    fewer = timesheets.where("timesheet_id = '1'")
    assert rows(jobs.run_snapshot(employees, fewer, table, workdir)) == rows(spark.table(table)) == [("2020", "January", "A", 888888.89)]


def test_month_refresh_after_a_snapshot_gives_the_new_rate(spark, workdir, table):
    employees, timesheets = clean_inputs(spark)
    jobs.run_snapshot(employees, timesheets, table, workdir)
    new = spark.createDataFrame([("90", "b1", dt.date(2020, 2, 1), "08:00:00", "09:00:00")], TIMESHEETS)
    timesheets = timesheets.unionByName(new)
    out = rows(jobs.refresh_months(employees, timesheets, new, table, workdir))
    assert out == rows(spark.table(table)) == rows(payroll.salary_per_hour(employees, timesheets))


def test_append_from_csv_files(spark, workdir):
    for name, text in {
        "e": '"employe_id","branch_id","salary","join_date","resign_date"\na,1,1000,2019-01-01,\n',
        "t": "timesheet_id,employee_id,date,checkin,checkout\n1,a,2020-05-04,08:00:00,18:00:00\n",
        "bad": "timesheet_id,employee_id,date,checkin,checkout\n1,a,2020-05-04,junk,18:00:00\n",
    }.items():
        with open(f"{workdir}/{name}.csv", "w") as file:
            file.write(text)
    target = f"{workdir}/rates"
    for _ in range(2):
        got = jobs.append_from_csv_files(spark, f"{workdir}/e.csv", f"{workdir}/t.csv", target, f"{workdir}/staging")
        assert rows(got) == [("2020", "May", "1", 100.0)]
    with pytest.raises(ValueError, match="malformed punch"):
        jobs.append_from_csv_files(spark, f"{workdir}/e.csv", f"{workdir}/bad.csv", target, f"{workdir}/staging")
    assert spark.read.parquet(target).count() == 2


def test_append_creates_then_doubles(spark, workdir):
    employees, timesheets = edge_frames(spark)
    target = f"{workdir}/appended"
    once = jobs.run_append(spark, employees, timesheets, target, f"{workdir}/staging")
    assert rows(once) == rows(payroll.salary_per_hour(employees, timesheets))
    jobs.run_append(spark, employees, timesheets, target, f"{workdir}/staging")
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * once.count()
    assert stored.distinct().count() == once.distinct().count()


def test_restarted_run_is_completed_without_doubles(spark, workdir):
    employees, timesheets = edge_frames(spark)
    target = f"{workdir}/appended"
    result = payroll.salary_per_hour(employees, timesheets)
    jobs.run_append_once(spark, employees, timesheets, target, "first")
    # a stopped attempt of the second run that wrote only one month
    from shiftledger.sinks.tables import write_run

    write_run(result.where(F.col("month") == "December"), target, "second")
    restarted = jobs.run_append_once(spark, employees, timesheets, target, "second")
    assert rows(restarted) == rows(result)
    assert spark.read.parquet(target).count() == 2 * result.count()


def test_publish_replaces_only_produced_months(spark, workdir):
    employees, timesheets = edge_frames(spark)
    target = f"{workdir}/published"
    old = spark.createDataFrame([("2018", "May", "A", 1.0), ("2020", "January", "A", 2.0)], SALARY_EFFECTIVITY)
    from shiftledger.sinks.tables import publish_partitioned

    publish_partitioned(old, target)
    out = rows(jobs.publish_result_folder(spark, employees, timesheets, target))
    expected = rows(payroll.salary_per_hour(employees, timesheets)) + [("2018", "May", "A", 1.0)]
    assert out == sorted(expected, key=lambda r: tuple((v is None, str(v)) for v in r))
    again = jobs.publish_result_folder(spark, employees, timesheets, target)
    assert rows(again) == out


def test_refresh_recomputes_touched_months_only(spark, workdir, table):
    employees, timesheets = edge_frames(spark)
    new_rows = timesheets.where(F.col("timesheet_id") == "9")
    old_rows = timesheets.where(F.col("timesheet_id") != "9")
    tables.replace_table(payroll.salary_per_hour(employees, old_rows), table, workdir)
    out = jobs.refresh_months(employees, timesheets, new_rows, table, workdir)
    assert rows(out) == rows(payroll.salary_per_hour(employees, timesheets))


def test_upsert_results_by_key_updates_inserts_and_is_idempotent(spark, workdir, table):
    employees, timesheets = edge_frames(spark)
    stored = spark.createDataFrame(
        [("2020", "January", "A", 1.0), ("2018", "May", "Q", 3.0)], SALARY_EFFECTIVITY
    )
    fresh = payroll.salary_per_hour(employees, timesheets)
    out = rows(jobs.upsert_results_by_key(fresh, stored, table, workdir))
    keys = {(r[0], r[1], r[2]): r[3] for r in out}
    assert keys[("2020", "January", "A")] == 682593.86
    assert keys[("2018", "May", "Q")] == 3.0
    assert ("2020", "January", None) not in keys and ("2020", "January", "Z") not in keys
    again = rows(jobs.upsert_results_by_key(fresh, spark.table(table), table, workdir))
    assert again == out


def upload(spark, file_name, header, body):
    data = [(file_name, 1, header)] + [(file_name, i + 2, t) for i, t in enumerate(body)]
    return spark.createDataFrame(data, UPLOAD_LINES)


def test_all_or_nothing_timesheet_load(spark, workdir):
    stored_path = f"{workdir}/timesheets"
    spark.createDataFrame([("1", "a", dt.date(2020, 1, 1), "08:00:00", "17:00:00")], TIMESHEETS).write.parquet(stored_path)
    header = "timesheet_id,employee_id,date,checkin,checkout"
    bad = upload(spark, "timesheets_x_1.csv", header, ["2,a,2020-01-02,08:00:00,17:00:00", "1,a,2020-01-03,,"])
    with pytest.raises(jobs.InvalidUpload):
        jobs.load_timesheet_files(spark, bad, read_folder(spark, stored_path, TIMESHEETS), stored_path)
    assert spark.read.parquet(stored_path).count() == 1
    good = upload(spark, "timesheets_x_2.csv", header, ["2,a,2020-01-02,08:00:00,17:00:00", "3,a,2020-01-03,,"])
    loaded = jobs.load_timesheet_files(spark, good, read_folder(spark, stored_path, TIMESHEETS), stored_path)
    assert loaded.count() == 2
    assert spark.read.parquet(stored_path).count() == 3


def test_quarantine_load_rerun_writes_nothing_twice(spark, workdir):
    stored_path = f"{workdir}/timesheets"
    spark.createDataFrame([("1", "a", dt.date(2020, 1, 1), "08:00:00", "17:00:00")], TIMESHEETS).write.parquet(stored_path)
    header = "timesheet_id,employee_id,date,checkin,checkout"
    lines = upload(spark, "timesheets_x_1.csv", header, ["2,a,2020-01-02,08:00:00,17:00:00", "1,a,2020-01-03,,", "junk"])
    args = (stored_path, f"{workdir}/quarantine", f"{workdir}/ledger")
    first = rows(jobs.load_timesheet_files_quarantine(spark, lines, read_folder(spark, stored_path, TIMESHEETS), *args))
    assert [r[2] for r in first] == [True, False, False]
    second = rows(jobs.load_timesheet_files_quarantine(spark, lines, read_folder(spark, stored_path, TIMESHEETS), *args))
    assert second == first
    assert spark.read.parquet(stored_path).count() == 2
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 2


@pytest.mark.parametrize("write", ["recording the lines", "loading", "quarantining"])
def test_quarantine_load_is_completed_after_a_stop(spark, workdir, monkeypatch, write):
    stored_path, quarantine = f"{workdir}/timesheets", f"{workdir}/quarantine"
    spark.createDataFrame([("1", "a", dt.date(2020, 1, 1), "08:00:00", "17:00:00")], TIMESHEETS).write.parquet(stored_path)
    header = "timesheet_id,employee_id,date,checkin,checkout"
    lines = upload(spark, "timesheets_x_1.csv", header, ["2,a,2020-01-02,08:00:00,17:00:00", "3,a,junk,,"])

    def load(lines):
        stored = read_folder(spark, stored_path, TIMESHEETS)
        return rows(jobs.load_timesheet_files_quarantine(spark, lines, stored, stored_path, quarantine, f"{workdir}/ledger"))

    def stop(df, target, *rest, **options):
        if write != "quarantining" or target == quarantine:
            raise RuntimeError("stopped")
        append(df, target, *rest, **options)

    append = jobs.append_missing
    monkeypatch.setattr(jobs, "write_run" if write == "recording the lines" else "append_missing", stop)
    with pytest.raises(RuntimeError):
        load(lines)
    monkeypatch.undo()
    # the next run brings another file, which repeats one good and one rejected id
    more = upload(spark, "timesheets_x_2.csv", header, ["2,b,2020-01-02,,", "3,b,2020-01-02,,", "4,b,2020-01-02,,"])
    load(lines)
    assert [r[2] for r in load(lines.unionByName(more))] == [True, False, False, False, True]
    assert sorted(r.timesheet_id for r in spark.read.parquet(stored_path).collect()) == ["1", "2", "4"]
    assert spark.read.parquet(quarantine).count() == 3


def test_employee_loads_give_new_unique_ids(spark, workdir):
    employees, _ = edge_frames(spark)
    stored_path = f"{workdir}/employees"
    quality.assign_record_ids(employees).write.parquet(stored_path)
    header = '"employe_id","branch_id","salary","join_date","resign_date"'
    lines = upload(spark, "employees_x_1.csv", header, ["n1,A,100,2020-01-01,", ",B,200,2020-01-01,", "n2,,1,2020-01-01,"])
    stored = read_folder(spark, stored_path, EMPLOYEES_WITH_ID)
    out = jobs.load_employee_files_quarantine(spark, lines, stored, stored_path, f"{workdir}/q", f"{workdir}/l")
    assert sorted(r.accepted for r in out.collect()) == [False, True, True]
    ids = [r.id for r in read_folder(spark, stored_path, EMPLOYEES_WITH_ID).collect()]
    assert len(ids) == len(set(ids)) == len(employees.collect()) + 2
    with pytest.raises(jobs.InvalidUpload):
        jobs.load_employee_files(spark, lines, read_folder(spark, stored_path, EMPLOYEES_WITH_ID), stored_path)


def test_upsert_employee_uploads_keeps_newest_record(spark, workdir, table):
    employees, _ = edge_frames(spark)
    header = '"employe_id","branch_id","salary","join_date","resign_date"'
    older = upload(spark, "employees_2020-12-01_000000.csv", header, ["b1,B,1,2020-01-01,", "b1,B,2,2020-01-01,"])
    newer = upload(spark, "employees_2020-12-02_000001.csv", header, ["b1,B,3,2020-01-01,", "new,N,4,2020-01-01,", "bad,N,x,2020-01-01,"])
    lines = older.unionByName(newer)
    out = rows(jobs.upsert_employee_uploads(lines, employees, table, workdir))
    b1 = [r for r in out if r[0] == "b1"]
    assert [r[2] for r in b1] == [3]
    assert any(r[0] == "new" for r in out) and not any(r[0] == "bad" for r in out)
    assert len([r for r in out if r[0] == "f1"]) == 2
    again = rows(jobs.upsert_employee_uploads(lines, spark.table(table), table, workdir))
    assert again == out


def test_jdbc_options():
    opts = jdbc_write_options("jdbc:postgresql://db/payroll", "salary_effectivity", batch_size=10, max_connections=4)
    assert opts["batchsize"] == "10" and opts["numPartitions"] == "4" and opts["dbtable"] == "salary_effectivity"
    with pytest.raises(ValueError):
        jdbc_write_options("u", "t", batch_size=0)
    read = jdbc_read_options("u", query="SELECT * FROM t", partition_column="id", lower_bound=0, upper_bound=99, num_partitions=3)
    assert read["dbtable"] == "(SELECT * FROM t) AS q" and read["numPartitions"] == "3" and "query" not in read
    with pytest.raises(ValueError):
        jdbc_read_options("u")


def test_loading_into_a_folder_beside_read_only_base_rows(spark, workdir):
    base = spark.createDataFrame([("1", "a", dt.date(2020, 1, 1), "08:00:00", "17:00:00")], TIMESHEETS)
    header = "timesheet_id,employee_id,date,checkin,checkout"
    loaded = f"{workdir}/loaded"
    first = upload(spark, "timesheets_x_1.csv", header, ["2,a,2020-01-02,08:00:00,17:00:00"])
    jobs.load_timesheet_files(spark, first, jobs.current_rows(spark, base, loaded, TIMESHEETS), loaded)
    again = upload(spark, "timesheets_x_2.csv", header, ["2,b,2020-01-03,,"])
    with pytest.raises(jobs.InvalidUpload, match="already_stored"):
        jobs.load_timesheet_files(spark, again, jobs.current_rows(spark, base, loaded, TIMESHEETS), loaded)
    assert jobs.current_rows(spark, base, loaded, TIMESHEETS).count() == 2
