"""Physical plans keep the work on the JVM, read each input once and push filters to the scan."""

from shiftledger.operators import payroll, quality
from shiftledger.sources import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_plan_has_no_python_and_no_cartesian_product(spark, small_dir):
    df = payroll.salary_per_hour(read_table(spark, small_dir, "employees"), read_table(spark, small_dir, "timesheets"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert text.count("FileScan parquet") <= 3
    assert "PushedFilters: [IsNotNull(checkin), IsNotNull(checkout)]" in text


def test_audit_filters_reach_the_scan(spark, small_dir):
    df = quality.reversed_punch_audit(read_table(spark, small_dir, "timesheets"), "900000", "2020-01-07", "2020-01-12")
    text = plan_text(df)
    assert "EqualTo(employee_id,900000)" in text
    assert "GreaterThanOrEqual(date," in text


def test_metric_scan_reads_only_needed_columns(spark, small_dir):
    df = payroll.salary_per_hour(read_table(spark, small_dir, "employees"), read_table(spark, small_dir, "timesheets"))
    text = plan_text(df)
    assert "ReadSchema: struct<employee_id:string,date:date,checkin:string,checkout:string>" in text
