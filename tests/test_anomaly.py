"""Imputation accuracy on held-out punches and detection of planted odd shifts."""

import datetime as dt
import random
import re

from shiftledger.operators import anomaly
from shiftledger.schemas import EMPLOYEES, TIMESHEETS


def hms(s):
    return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"


def history(seed=0):
    rng = random.Random(seed)
    lengths = {"short": 4 * 3600, "mid": 8 * 3600, "long": 11 * 3600}
    rows, hidden = [], {}
    for emp, length in lengths.items():
        for d in range(60):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=d)
            start = rng.randrange(6 * 3600, 10 * 3600)
            end = start + length + rng.randrange(-300, 300)
            tid = f"{emp}-{d}"
            if d % 10 == 0:
                hidden[tid] = end - start
                rows.append((tid, emp, day, hms(start), None))
            else:
                rows.append((tid, emp, day, hms(start), hms(end)))
    rows.append(("both", "mid", dt.date(2020, 3, 1), None, None))
    rows.append(("new", "stranger", dt.date(2020, 3, 1), None, "17:00:00"))
    return rows, hidden


def to_seconds(text):
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


def test_imputed_lengths_beat_the_company_median_on_held_out_punches(spark):
    rows, hidden = history()
    out = {r.timesheet_id: r for r in anomaly.impute_missing_punches(spark.createDataFrame(rows, TIMESHEETS)).collect()}
    assert "both" not in out
    assert out["new"].basis == "company" and out["new"].imputed == "checkin"
    company = sorted(hidden.values())[len(hidden) // 2]
    errors = []
    baseline = []
    for tid, true_len in hidden.items():
        r = out[tid]
        assert r.imputed == "checkout" and r.basis == "employee"
        got = abs(to_seconds(r.checkout) - to_seconds(r.checkin))
        errors.append(abs(got - true_len))
        baseline.append(abs(company - true_len))
    assert max(errors) < 900
    assert sum(errors) < sum(baseline) / 5


def test_a_length_that_fits_on_neither_side_is_cut_at_the_edge_of_the_day(spark):
    rows = [(str(i), "long", dt.date(2020, 1, 1) + dt.timedelta(days=i), "06:00:00", "20:00:00") for i in range(10)]
    rows += [("out", "long", dt.date(2020, 2, 1), "12:00:00", None), ("in", "long", dt.date(2020, 2, 2), None, "12:00:00")]
    out = {r.timesheet_id: r for r in anomaly.impute_missing_punches(spark.createDataFrame(rows, TIMESHEETS)).collect()}
    assert (out["out"].checkin, out["out"].checkout, out["out"].cut) == ("12:00:00", "23:59:59", True)
    assert (out["in"].checkin, out["in"].checkout, out["in"].cut) == ("00:00:00", "12:00:00", True)


def test_imputation_never_crosses_midnight(spark):
    rows = [(str(i), "late", dt.date(2020, 1, 1) + dt.timedelta(days=i), "14:00:00", "23:00:00") for i in range(10)]
    rows.append(("x", "late", dt.date(2020, 2, 1), "20:00:00", None))
    out = anomaly.impute_missing_punches(spark.createDataFrame(rows, TIMESHEETS)).collect()
    assert [(r.checkin, r.checkout) for r in out] == [("20:00:00", "11:00:00")]


def test_planted_odd_shifts_are_flagged(spark):
    rows, _ = history(1)
    rows = [r for r in rows if r[3] and r[4]]
    rows.append(("odd1", "mid", dt.date(2020, 4, 1), "08:00:00", "08:05:00"))
    rows.append(("odd2", "short", dt.date(2020, 4, 1), "09:00:00", "09:00:00"))
    rows.append(("odd3", "long", dt.date(2020, 4, 1), "20:00:00", "07:00:00"))
    day = dt.date(2019, 1, 1)
    employees = spark.createDataFrame([(e, "B", 1000, day, None) for e in ("short", "mid", "long")], EMPLOYEES)
    scored = anomaly.unusual_shifts(employees, spark.createDataFrame(rows, TIMESHEETS)).collect()
    flagged = {(r.employee_id, r.checkin_seconds, r.checkout_seconds): r.reason for r in scored if r.flagged}
    assert flagged[("mid", 8 * 3600, 8 * 3600 + 300)] == "unusual_length_or_start"
    assert flagged[("short", 9 * 3600, 9 * 3600)] == "zero_length"
    assert flagged[("long", 20 * 3600, 7 * 3600)] == "reversed"
    assert len(flagged) <= 6


def test_shift_lengths_are_computed_once(spark):
    rows, _ = history()
    stats, _ = anomaly.typical_shift_lengths(spark.createDataFrame(rows, TIMESHEETS))
    assert any("shift-lengths" in f for f in stats.inputFiles())


def test_scoring_moves_shifts_by_employee_and_part_only(spark):
    rows, _ = history()
    employees = spark.createDataFrame([("short", "1", 1000, None, None)], EMPLOYEES)
    scored = anomaly.unusual_shifts(employees, spark.createDataFrame(rows, TIMESHEETS))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and not re.search(r"hashpartitioning\(employee_id#\d+, date#\d+", plan)
