"""Declared schemas, required columns and keys of the payroll tables."""

from pyspark.sql import types as T

EMPLOYEE_COLUMNS = ("employee_id", "branch_id", "salary", "join_date", "resign_date")
TIMESHEET_COLUMNS = ("timesheet_id", "employee_id", "date", "checkin", "checkout")
RESULT_COLUMNS = ("year", "month", "branch_id", "salary_per_hour")

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("branch_id", T.StringType(), True),
        T.StructField("salary", T.LongType(), True),
        T.StructField("join_date", T.DateType(), True),
        T.StructField("resign_date", T.DateType(), True),
    ]
)

# Stored employees carry a generated row id, because employee_id repeats.
EMPLOYEES_WITH_ID = T.StructType([T.StructField("id", T.LongType(), True)] + EMPLOYEES.fields)

TIMESHEETS = T.StructType(
    [
        T.StructField("timesheet_id", T.StringType(), True),
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("checkin", T.StringType(), True),
        T.StructField("checkout", T.StringType(), True),
    ]
)

TIMESHEET_FEED = T.StructType(TIMESHEETS.fields + [T.StructField("received_on", T.DateType(), True)])

UPLOAD_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SALARY_EFFECTIVITY = T.StructType(
    [
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("branch_id", T.StringType(), True),
        T.StructField("salary_per_hour", T.DoubleType(), True),
    ]
)

CLEAN_TIMESHEETS = T.StructType(
    [
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("checkin_seconds", T.IntegerType(), True),
        T.StructField("checkout_seconds", T.IntegerType(), True),
    ]
)

# Columns that may never hold NULL when a table is stored.
REQUIRED = {
    "employees": ("branch_id", "salary", "join_date"),
    "timesheets": ("timesheet_id", "employee_id", "date"),
    "salary_effectivity": RESULT_COLUMNS,
}

# Primary keys that a load must keep unique.
KEYS = {
    "timesheets": ("timesheet_id",),
    "salary_effectivity": ("year", "month", "branch_id"),
}

TABLE_SCHEMAS = {
    "employees": EMPLOYEES,
    "timesheets": TIMESHEETS,
    "timesheet_feed": TIMESHEET_FEED,
    "upload_lines": UPLOAD_LINES,
    "effectivity_snapshot": SALARY_EFFECTIVITY,
    "effectivity_appended": SALARY_EFFECTIVITY,
    "salary_effectivity": SALARY_EFFECTIVITY,
}
