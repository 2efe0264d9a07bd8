"""Streaming jobs end with the same content as the batch queries, and resume cleanly."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiftledger.operators import cleaning, payroll, quality
from shiftledger.plans.jobs import passing_table
from shiftledger.schemas import EMPLOYEES, RESULT_COLUMNS, TIMESHEET_FEED, TIMESHEETS, UPLOAD_LINES
from shiftledger.sources import read_table
from shiftledger.streaming import timesheets as stream_ts
from shiftledger.streaming import uploads as stream_up


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def feed(spark, df, folder, files, schema):
    df.orderBy(F.rand(11)).repartition(files).write.parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_table(spark, small_dir, "employees"), read_table(spark, small_dir, "timesheets")


@pytest.fixture
def table(spark):
    with passing_table(spark) as name:
        yield name


def result_rows(spark, table):
    return rows(spark.table(table).select(*RESULT_COLUMNS))


def test_stream_salary_per_hour_equals_batch_and_resumes(spark, workdir, inputs, table):
    employees, timesheets = inputs
    source = f"{workdir}/feed"
    first_half, second_half = timesheets.randomSplit([0.5, 0.5], seed=3)
    first_half.repartition(3).write.parquet(source)
    args = (employees, f"{workdir}/seconds", table, f"{workdir}/months", f"{workdir}/checkpoint")
    stream = spark.readStream.schema(TIMESHEETS).option("maxFilesPerTrigger", 1).parquet(source)
    stream_ts.stream_salary_per_hour(stream, *args)
    # later rows, late months included, arrive after a stop; the query resumes from its checkpoint
    second_half.repartition(3).write.mode("append").parquet(source)
    stream = spark.readStream.schema(TIMESHEETS).option("maxFilesPerTrigger", 1).parquet(source)
    stream_ts.stream_salary_per_hour(stream, *args)
    assert result_rows(spark, table) == rows(payroll.salary_per_hour(employees, timesheets))


@pytest.mark.parametrize("stop_in", ["_write_batch", "replace_months"])
def test_a_stop_while_writing_loses_no_hours(spark, workdir, table, monkeypatch, stop_in):
    employees = spark.createDataFrame([("a", "1", 1000, None, None), ("b", "1", 2000, None, None)], EMPLOYEES)
    day = dt.date(2020, 5, 4)
    feed = lambda *rows: spark.createDataFrame(rows, TIMESHEETS).coalesce(1).write.mode("append").parquet(f"{workdir}/feed")
    args = (employees, f"{workdir}/seconds", table, f"{workdir}/months", f"{workdir}/checkpoint")
    run = lambda: stream_ts.stream_salary_per_hour(spark.readStream.schema(TIMESHEETS).parquet(f"{workdir}/feed"), *args)
    feed(("1", "a", day, "08:00:00", "18:00:00"))
    run()
    feed(("2", "b", day, "08:00:00", "18:00:00"))
    write = getattr(stream_ts, stop_in)

    def stop(df, *rest):
        write(df, *rest)
        # the stop leaves the files of the batch half removed
        for path in glob.glob(f"{workdir}/seconds/month_start=*/batch_id=1/*.parquet"):
            os.remove(path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stream_ts, stop_in, stop)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()
    assert result_rows(spark, table) == [("2020", "May", "1", 150.0)]


def feed_row(number, employee, date, received_on, checkin="08:00:00", checkout="18:00:00"):
    return str(number), employee, dt.date.fromisoformat(date), checkin, checkout, dt.date.fromisoformat(received_on)


def test_watermarked_stream_counts_rows_in_time_and_forgets_finished_months(spark, workdir, table):
    employees = spark.createDataFrame([("a", "1", 1000, None, None), ("b", "1", 2000, None, None)], EMPLOYEES)
    days = [
        [feed_row(1, "a", "2020-01-31", "2020-01-31"), feed_row(2, "b", "2020-03-30", "2020-01-31", "08:00:00", "09:00:00")],
        [feed_row(3, "a", "2020-01-31", "2020-02-20"), feed_row(4, "x", "2020-02-01", "2020-02-20")],
        # the last day on which a shift of January counts, once new and once known
        [feed_row(5, "b", "2020-01-31", "2020-03-31"), feed_row(6, "a", "2020-01-31", "2020-03-31")],
        [feed_row(7, "b", "2020-01-31", "2020-04-01", "07:00:00"), feed_row(8, "b", "2020-01-31", "2020-04-01"), feed_row(9, "a", "2020-01-30", "2020-04-01", None)],
        [feed_row(10, "a", "2020-07-01", "2020-07-01")],
    ]
    args = (employees, f"{workdir}/seconds", f"{workdir}/late", table, f"{workdir}/months", f"{workdir}/checkpoint")
    for day in days:
        spark.createDataFrame(day, TIMESHEET_FEED).coalesce(1).write.mode("append").parquet(f"{workdir}/feed")
        stream = spark.readStream.schema(TIMESHEET_FEED).parquet(f"{workdir}/feed")
        rates, _ = stream_ts.stream_salary_per_hour_watermarked(stream, *args)
    assert [r.timesheet_id for r in spark.read.parquet(f"{workdir}/late").orderBy("timesheet_id").collect()] == ["7", "8", "9"]
    assert result_rows(spark, table) == [
        ("2020", "February", None, None),
        ("2020", "January", "1", 150.0),
        ("2020", "July", "1", 100.0),
        ("2020", "March", "1", 2000.0),
    ]
    # only the shift of July can still be repeated
    assert rates.lastProgress.stateOperators[0].numRowsTotal == 1


def test_watermarked_stream_equals_batch_over_rows_in_time(spark, workdir, small_dir, table):
    employees, feed = read_table(spark, small_dir, "employees"), read_table(spark, small_dir, "timesheet_feed")
    for first, last in [("2019-01-01", "2019-06-14"), ("2019-06-15", "2020-03-01"), ("2020-03-02", "2022-01-01")]:
        feed.where(F.col("received_on").between(first, last)).coalesce(1).write.mode("append").parquet(f"{workdir}/feed")
    stream = spark.readStream.schema(TIMESHEET_FEED).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/feed")
    stream_ts.stream_salary_per_hour_watermarked(
        stream, employees, f"{workdir}/seconds", f"{workdir}/late", table, f"{workdir}/months", f"{workdir}/checkpoint"
    )
    late = F.datediff("received_on", "date") > 60
    assert result_rows(spark, table) == rows(payroll.salary_per_hour(employees, feed.where(~late)))
    assert rows(spark.read.parquet(f"{workdir}/late")) == rows(feed.where(late))


def test_stream_clean_timesheets_equals_batch(spark, workdir, inputs):
    _, timesheets = inputs
    stream = feed(spark, timesheets.unionByName(timesheets.limit(500)), f"{workdir}/feed", 4, TIMESHEETS)
    stream_ts.stream_clean_timesheets(stream, f"{workdir}/clean", f"{workdir}/checkpoint")
    assert rows(spark.read.parquet(f"{workdir}/clean")) == rows(cleaning.clean_timesheets(timesheets))


def test_stream_duplicates_equal_batch(spark, workdir, inputs):
    _, timesheets = inputs
    stream = feed(spark, timesheets, f"{workdir}/feed", 4, TIMESHEETS)
    stream_ts.stream_duplicate_timesheets(stream, f"{workdir}/log", f"{workdir}/checkpoint")
    got = rows(stream_ts.duplicate_counts_current(f"{workdir}/log", spark))
    assert got == rows(quality.duplicate_timesheets(timesheets))


def test_stream_withdraws_a_line_when_its_twin_arrives_later(spark, workdir):
    header = "timesheet_id,employee_id,date,checkin,checkout"
    first = [("timesheets_a_1.csv", 1, header), ("timesheets_a_1.csv", 2, "7,e,2020-12-01,08:00:00,17:00:00")]
    second = [("timesheets_b_2.csv", 1, header), ("timesheets_b_2.csv", 2, "7,e,2020-12-02,08:00:00,17:00:00"),
              ("timesheets_b_2.csv", 3, "8,e,2020-12-02,08:00:00,17:00:00")]
    source = f"{workdir}/feed"
    stored = spark.createDataFrame([("1", "e", dt.date(2020, 1, 1), None, None)], TIMESHEETS)
    tables = (f"{workdir}/uploaded", f"{workdir}/quarantine")
    args = (stored, *tables, f"{workdir}/checkpoint")
    spark.createDataFrame(first, UPLOAD_LINES).coalesce(1).write.parquet(f"{source}/a")
    stream_up.stream_timesheet_uploads(spark.readStream.schema(UPLOAD_LINES).parquet(f"{source}/*"), *args)
    state = {(r.file_name, r.line_no): r.accepted for r in stream_up.timesheet_upload_state(spark, *tables).collect()}
    assert state == {("timesheets_a_1.csv", 2): True}
    spark.createDataFrame(second, UPLOAD_LINES).coalesce(1).write.parquet(f"{source}/b")
    stream_up.stream_timesheet_uploads(spark.readStream.schema(UPLOAD_LINES).parquet(f"{source}/*"), *args)
    state = {(r.file_name, r.line_no): r.accepted for r in stream_up.timesheet_upload_state(spark, *tables).collect()}
    assert state == {("timesheets_a_1.csv", 2): False, ("timesheets_b_2.csv", 2): False, ("timesheets_b_2.csv", 3): True}
    # the withdrawn line is quarantined with its text, and the uploaded timesheets hold the good one only
    assert [r.timesheet_id for r in stream_up.uploaded_timesheets(spark, *tables).collect()] == ["8"]
    quarantined = {(r.file_name, r.line, r.reason) for r in spark.read.parquet(tables[1]).collect()}
    assert ("timesheets_a_1.csv", first[1][2], "repeated_timesheet_id") in quarantined


def test_upload_stream_starts_without_timesheet_lines_and_survives_a_stop_between_writes(spark, workdir, monkeypatch):
    header = "timesheet_id,employee_id,date,checkin,checkout"
    source, tables = f"{workdir}/feed", (f"{workdir}/uploaded", f"{workdir}/quarantine")
    stored = spark.createDataFrame([], TIMESHEETS)

    def run():
        stream = spark.readStream.schema(UPLOAD_LINES).parquet(f"{source}/*")
        stream_up.stream_timesheet_uploads(stream, stored, *tables, f"{workdir}/checkpoint")

    def add(name, file, *lines):
        numbered = [(file, i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(numbered, UPLOAD_LINES).coalesce(1).write.parquet(f"{source}/{name}")

    add("a", "employees_1.csv", "employee_id", "1")
    run()
    assert stream_up.timesheet_upload_state(spark, *tables).count() == 0
    add("b", "timesheets_1.csv", header, "7,e,2020-12-01,08:00:00,17:00:00", "9,e,2020-12-01,,")
    run()
    add("c", "timesheets_2.csv", header, "7,e,2020-12-02,08:00:00,17:00:00", "8,e,2020-12-02,08:00:00,17:00:00")
    write = stream_up._write_batch_partition

    def stop_before_the_uploaded_lines(df, path, batch_id):
        if path == tables[0]:
            raise RuntimeError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(stream_up, "_write_batch_partition", stop_before_the_uploaded_lines)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(stream_up, "_write_batch_partition", write)
    run()
    state = rows(stream_up.timesheet_upload_state(spark, *tables).select("file_name", "line_no", "accepted"))
    assert state == [("timesheets_1.csv", 2, False), ("timesheets_1.csv", 3, True), ("timesheets_2.csv", 2, False), ("timesheets_2.csv", 3, True)]


def test_stream_clean_timesheets_respects_shifts_already_stored(spark, workdir, inputs):
    _, timesheets = inputs
    clean = cleaning.clean_timesheets(timesheets)
    clean.where("checkin_seconds % 2 = 0").write.parquet(f"{workdir}/clean")
    stream = feed(spark, timesheets, f"{workdir}/feed", 2, TIMESHEETS)
    stream_ts.stream_clean_timesheets(stream, f"{workdir}/clean", f"{workdir}/checkpoint")
    assert rows(spark.read.parquet(f"{workdir}/clean")) == rows(clean)


def test_new_shifts_are_compared_with_stored_ones_in_one_shuffle(spark):
    day, old = dt.date(2020, 5, 4), dt.date(1500, 1, 1)
    batch = [("1", "a", day, "8:00:00", "23:59:59"), ("2", "a", day, "08:00:00", "23:59:59"), ("3", "b", day, "9:00:00", "0:00:00")]
    batch += [("4", None, None, "0:00:00", "0:00:00"), ("5", "c", None, "0:00:01", "0:00:02"), ("6", "c", old, "0:00:00", "0:00:00"), ("7", "a", day, None, "9:00:00")]
    stored = [("b", day, 32400, 0), (None, None, 0, 0), ("a", day, 28800, 0)]
    stored = spark.createDataFrame(stored, "employee_id string, date date, checkin_seconds int, checkout_seconds int")
    new = stream_ts._new_shifts(spark.createDataFrame(batch, TIMESHEETS), stored)
    assert rows(new) == [("a", day, 28800, 86399), ("c", old, 0, 0), ("c", None, 1, 2)]
    assert new._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_duplicate_counts_keep_no_state_between_batches(spark, workdir):
    day = dt.date(2020, 5, 4)
    for number in range(3):
        row = (str(number), "a", day, "8:00:00", None)
        spark.createDataFrame([row], TIMESHEETS).coalesce(1).write.mode("append").parquet(f"{workdir}/feed")
        stream = spark.readStream.schema(TIMESHEETS).parquet(f"{workdir}/feed")
        query = stream_ts.stream_duplicate_timesheets(stream, f"{workdir}/counts", f"{workdir}/checkpoint")
        assert not query.lastProgress.stateOperators
    assert rows(stream_ts.duplicate_counts_current(f"{workdir}/counts", spark)) == [("a", day, "08:00:00", None, 3)]


def test_streamed_rates_keep_no_state_between_batches(spark, workdir, table):
    employees = spark.createDataFrame([("a", "1", 1000, None, None)], EMPLOYEES)
    args = (employees, f"{workdir}/seconds", table, f"{workdir}/months", f"{workdir}/checkpoint")
    for number, checkin in enumerate(["08:00:00", "8:00:00"]):  # the same shift twice
        row = (str(number), "a", dt.date(2020, 5, 4), checkin, "18:00:00")
        spark.createDataFrame([row], TIMESHEETS).coalesce(1).write.mode("append").parquet(f"{workdir}/feed")
        query = stream_ts.stream_salary_per_hour(spark.readStream.schema(TIMESHEETS).parquet(f"{workdir}/feed"), *args)
        assert not query.lastProgress.stateOperators
    assert result_rows(spark, table) == [("2020", "May", "1", 100.0)]
