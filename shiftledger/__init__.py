"""shiftledger: payroll and attendance analytics on Apache Spark.

The library turns raw employee salary records and timesheet punches into the
company's headline metric, salary paid per worked hour for each year, month
and branch, and provides the loading, auditing, reconciliation, publishing and
streaming jobs that surround it.  Everything is expressed as DataFrame
operations so that Catalyst plans the work and the cluster scales it.

Layout:

* ``functions``  - Column expressions (punch parsing, calendar labels, exact
  rate rounding).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, the pay
  metric, audits, interval logic, reconciliation, approximate summaries).
* ``sources`` / ``sinks`` - reading tables and uploaded CSV lines, writing
  results to folders, catalog tables and JDBC databases.
* ``plans``      - ready-to-run queries and jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
