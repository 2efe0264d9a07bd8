"""Loading CSV files under declared schemas and constraints."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shiftledger.operators.constraints import ConstraintViolation, check_primary_key, duplicate_keys
from shiftledger.plans.loading import load_csv_table
from shiftledger.sources.csv import read_typed_csv
from shiftledger.schemas import EMPLOYEES

EMP_HEADER = '"employe_id","branch_id","salary","join_date","resign_date"\n'
TS_HEADER = "timesheet_id,employee_id,date,checkin,checkout\n"


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_misspelt_header_binds_by_position(spark, workdir):
    path = write(workdir, "employees.csv", EMP_HEADER + "x7,1,100,2020-01-01,\nx7,1,250,2020-01-01,\n")
    rows = read_typed_csv(spark, path, EMPLOYEES).collect()
    assert [(r.employee_id, r.salary, r.resign_date) for r in rows] == [("x7", 100, None), ("x7", 250, None)]


def test_employee_load_adds_distinct_ids_and_appends(spark, workdir):
    src = write(workdir, "employees.csv", EMP_HEADER + "a,1,100,2020-01-01,\na,1,100,2020-01-01,\n")
    target = f"{workdir}/employees"
    first = load_csv_table(spark, src, "employees", target, f"{workdir}/staging").collect()
    second = load_csv_table(spark, src, "employees", target, f"{workdir}/staging").collect()
    ids = [r.id for r in first + second]
    assert len(ids) == len(set(ids)) == 4 and min(ids) > 0


@pytest.mark.parametrize("body", ["a,1,oops,2020-01-01,\n", "a,1,100,2020-02-30,\n"])
def test_bad_value_fails_even_in_an_unread_column(spark, workdir, body):
    src = write(workdir, "employees.csv", EMP_HEADER + body)
    target = f"{workdir}/employees"
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv_table(spark, src, "employees", target, f"{workdir}/staging")
    assert not os.path.exists(target)


def test_required_column_and_key_checks(spark, workdir):
    missing = write(workdir, "e.csv", EMP_HEADER + "a,,100,2020-01-01,\n")
    with pytest.raises(ConstraintViolation, match="branch_id"):
        load_csv_table(spark, missing, "employees", f"{workdir}/employees", f"{workdir}/staging")
    ts = write(workdir, "t.csv", TS_HEADER + "1,a,2020-01-01,08:00:00,17:00:00\n")
    target = f"{workdir}/timesheets"
    load_csv_table(spark, ts, "timesheets", target, f"{workdir}/staging")
    with pytest.raises(ConstraintViolation, match="already stored"):
        load_csv_table(spark, ts, "timesheets", target, f"{workdir}/staging")
    twice = write(workdir, "t2.csv", TS_HEADER + "2,a,2020-01-01,,\n2,b,2020-01-02,,\n")
    with pytest.raises(ConstraintViolation, match="repeated keys"):
        load_csv_table(spark, twice, "timesheets", target, f"{workdir}/staging")
    assert spark.read.parquet(target).count() == 1


def test_malformed_punch_is_not_loaded(spark, workdir):
    src = write(workdir, "t.csv", TS_HEADER + "1,a,2020-01-01,junk,17:00:00\n")
    with pytest.raises(ConstraintViolation, match="malformed punch"):
        load_csv_table(spark, src, "timesheets", f"{workdir}/timesheets", f"{workdir}/staging")
    assert not os.path.exists(f"{workdir}/timesheets")


def test_duplicate_keys_and_primary_key(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), ("2",)], "k string")
    assert sorted(tuple(r) for r in duplicate_keys(df, ["k"]).collect()) == [("1", 2)]
    with pytest.raises(ConstraintViolation):
        check_primary_key(df, None, ["k"])
