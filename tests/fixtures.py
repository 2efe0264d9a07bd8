"""Small hand-made payroll inputs whose expected results are worked out by hand."""

import datetime as dt

from shiftledger.schemas import EMPLOYEES, TIMESHEETS

D = dt.date.fromisoformat

# (employee_id, branch_id, salary, join_date, resign_date)
EDGE_EMPLOYEES = [
    ("a1", "A", 8000000, D("2019-01-01"), None),
    ("a2", "A", 6000000, D("2019-01-01"), D("2019-06-30")),
    ("a3", "A", 9000000, D("2019-01-01"), None),
    ("a4", "A", 7000000, D("2019-01-01"), None),
    ("b1", "B", 10500000, D("2019-01-01"), None),
    ("b1", "B", 13000003, D("2019-01-01"), None),
    ("c1", "C", 5000000, D("2019-01-01"), None),
    ("c1", "C", 7000000, D("2019-03-01"), None),
    ("d1", "D", 4000000, D("2019-01-01"), None),
    ("d1", "E", 6000000, D("2019-01-01"), None),
    ("f1", "F", 1000001, D("2019-01-01"), None),
    ("f1", "F", 1000001, D("2019-01-01"), None),
    ("g1", "G", 9000000, D("2019-01-01"), None),
    ("z1", "Z", 5000000, D("2019-01-01"), None),
]

# (timesheet_id, employee_id, date, checkin, checkout)
EDGE_TIMESHEETS = [
    ("1", "a1", D("2020-01-06"), "08:00:00", "17:00:00"),
    ("2", "a1", D("2020-01-06"), "08:00:00", "17:00:00"),
    ("3", "a1", D("2020-01-07"), "09:00:00", "16:30:36"),
    ("4", "a2", D("2020-01-06"), "10:00:00", "14:00:00"),
    ("5", "a3", D("2020-01-06"), "08:00:00", None),
    ("6", "a3", D("2020-01-07"), None, "17:00:00"),
    ("7", "a3", D("2020-01-07"), None, "17:00:00"),
    ("8", "a1", D("2019-12-31"), "08:00:00", "18:00:00"),
    ("9", "b1", D("2020-02-29"), "08:00:00", "09:00:00"),
    ("10", "c1", D("2020-01-06"), "08:00:00", "18:00:00"),
    ("11", "d1", D("2020-01-06"), "08:00:00", "18:00:00"),
    ("12", "f1", D("2020-01-06"), "08:00:00", "16:00:00"),
    ("13", "g1", D("2020-01-06"), "22:00:00", "09:00:00"),
    ("14", "g1", D("2020-01-07"), "08:00:00", "17:00:00"),
    ("15", "g1", D("2020-01-07"), "17:00:00", "08:00:00"),
    ("16", "z1", D("2020-01-06"), "08:00:00", "08:00:00"),
    ("17", "x9", D("2020-01-06"), "08:00:00", "17:00:00"),
]

EDGE_EXPECTED = {
    ("2019", "December", "A"): 800000.00,
    ("2020", "January", "A"): 682593.86,
    ("2020", "February", "B"): 11750001.00,
    ("2020", "January", "C"): 300000.00,
    ("2020", "January", "D"): 500000.00,
    ("2020", "January", "E"): 500000.00,
    ("2020", "January", "F"): 125000.13,
    ("2020", "January", "G"): 290322.58,
    ("2020", "January", "Z"): None,
    ("2020", "January", None): None,
}


def edge_frames(spark, timesheets=None):
    employees = spark.createDataFrame(EDGE_EMPLOYEES, EMPLOYEES)
    rows = EDGE_TIMESHEETS if timesheets is None else timesheets
    return employees, spark.createDataFrame(rows, TIMESHEETS)
