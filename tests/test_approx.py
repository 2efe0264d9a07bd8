"""Approximate summaries meet their stated error bounds against exact answers."""

import os
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import cleaning, distribution, payroll
from shiftledger.sources import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return read_table(spark, folder, "employees"), read_table(spark, folder, "timesheets")


def test_distinct_employee_estimates(spark, inputs):
    employees, timesheets = inputs
    exact = {
        (r.year, r.month, r.branch_id): r.n
        for r in payroll.employee_month_hours(employees, timesheets)
        .groupBy("year", "month", "branch_id")
        .agg(F.count_distinct("employee_id").alias("n"))
        .collect()
    }
    est = {
        (r.year, r.month, r.branch_id): r.employees_estimate
        for r in distribution.approx_employees_per_branch_month(employees, timesheets).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_quantiles_follow_the_rank_rule(spark, inputs):
    employees, timesheets = inputs
    shifts = payroll.shift_hours(cleaning.clean_timesheets(timesheets))
    records = cleaning.resolve_employees(employees).select("employee_id", "branch_id")
    matched = shifts.join(records, "employee_id", "left").select("branch_id", "seconds").collect()
    per_branch = {}
    for r in matched:
        per_branch.setdefault(r.branch_id, []).append(r.seconds)
    got = {r.branch_id: r for r in distribution.shift_hours_quantiles(employees, timesheets).collect()}
    assert got.keys() == per_branch.keys()
    for branch, values in per_branch.items():
        values.sort()
        n = len(values)
        assert got[branch].shifts == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            chosen = round(got[branch][col] * 3600)
            assert chosen in set(values)
            frac = bisect_right(values, chosen) / n
            best = min(abs(bisect_right(values, v) / n - q) for v in set(values))
            assert abs(frac - q) <= 0.01 or abs(frac - q) == pytest.approx(best)


def test_heavy_hitters_include_every_large_account(spark, inputs):
    _, timesheets = inputs
    total = timesheets.count()
    exact = {r.employee_id: r["count"] for r in timesheets.groupBy("employee_id").count().collect()}
    got = {r.employee_id: r.rows_estimate for r in distribution.heavy_hitter_employees(timesheets, total).collect()}
    for emp, n in exact.items():
        if n / total > 0.01:
            assert emp in got
        if n / total <= 0.009:
            assert emp not in got
    for emp, est in got.items():
        assert abs(est - exact[emp]) <= 0.001 * total
