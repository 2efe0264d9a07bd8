"""Audit and reconciliation reports on hand-computed cases."""

from pyspark.sql import functions as F

from shiftledger.operators import cleaning, payroll, quality, reconcile
from shiftledger.schemas import EMPLOYEES, SALARY_EFFECTIVITY, TIMESHEETS
from tests.fixtures import D, edge_frames


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_orphans_and_missing_punches(spark):
    employees, timesheets = edge_frames(spark)
    assert rows(quality.orphan_timesheets(timesheets, employees)) == {("x9", 1, 1)}
    assert rows(quality.missing_punch_counts(timesheets)) == {(2019, 12, 1, 0, 0, 0), (2020, 1, 15, 2, 1, 0), (2020, 2, 1, 0, 0, 0)}


def test_strict_violations_name_unknown_employees_and_branches_without_hours(spark):
    assert rows(quality.strict_violations(*edge_frames(spark))) == {
        ("unknown_employee", "x9", None, None, None, 1),
        ("zero_hours", None, "2020", "January", "Z", 1),
    }


def test_conflicting_records_count_copies_and_truncate_the_mean(spark):
    employees, _ = edge_frames(spark)
    assert rows(quality.conflicting_employee_records(employees)) == {
        ("b1", 2, 1, 1, 1, 2, 10500000, 13000003, 11750001),
        ("c1", 2, 1, 2, 1, 2, 5000000, 7000000, 6000000),
        ("d1", 2, 2, 1, 1, 2, 4000000, 6000000, 5000000),
        ("f1", 2, 1, 1, 1, 1, 1000001, 1000001, 1000001),
    }


def test_shifts_outside_every_period_of_employment(spark):
    records = [
        ("e", "A", 1, D("2020-02-01"), D("2020-02-10")),
        ("e", "A", 1, D("2020-02-01"), D("2020-02-05")),
        ("e", "A", 1, D("2020-03-01"), None),
        ("in", "A", 1, D("2020-01-01"), None),
        ("backwards", "A", 1, D("2020-02-01"), D("2020-01-01")),
    ]
    days = [("e", d) for d in ("2020-01-31", "2020-02-01", "2020-02-10", "2020-02-11", "2020-03-05")]
    days += [("in", "2020-01-01"), ("unknown", "2020-01-01"), ("backwards", "2020-02-01"), ("backwards", "2020-01-15")]
    shifts = [(str(i), e, D(d), "08:00:00", "17:00:00") for i, (e, d) in enumerate(days)]
    shifts.append(("later", "e", D("2020-02-11"), "18:00:00", "19:00:00"))
    found = quality.shifts_outside_employment(spark.createDataFrame(records, EMPLOYEES), spark.createDataFrame(shifts, TIMESHEETS))
    assert rows(found) == {("e", 3, 1, 6), ("backwards", 2, 1, 2)}


def test_top_branches_keep_ties_at_the_boundary(spark):
    employees, timesheets = edge_frames(spark)
    totals = payroll.employee_month_totals(cleaning.resolve_known_employees(employees), cleaning.clean_timesheets(timesheets))
    top = payroll.top_branches_by_rate(payroll.rates_from_totals(totals), k=2)
    assert rows(top.where(F.col("month") == "January").select("branch_id", "rank")) == {("A", 1), ("D", 2), ("E", 2)}


def test_reconciliation_details(spark):
    snapshot = [("2020", "January", "A", 1.0), ("2020", "January", None, 2.0), ("2020", "March", "B", 3.0), ("2020", "April", "C", None)]
    appended = [("2020", "January", "A", 1.0), ("2020", "January", "A", 1.5), ("2020", "January", "A", 1.5),
                ("2020", "January", None, 2.0), ("2020", "April", "C", 5.0), ("2020", "May", "D", 4.0)]
    found = reconcile.reconcile_rate_details(*(spark.createDataFrame(r, SALARY_EFFECTIVITY) for r in (snapshot, appended)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("2020", "January", "A", 1.0, 1.5, "changed"),
        ("2020", "April", "C", None, 5.0, "changed"),
        ("2020", "March", "B", 3.0, None, "missing_in_appended"),
        ("2020", "May", "D", None, 4.0, "missing_in_snapshot"),
    ], key=str)
