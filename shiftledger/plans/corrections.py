"""Correcting stored timesheets by id from received files.

The timesheets live in a catalog table split into buckets by a hash of their id,
so that received ids are looked up in their own buckets only, and go there while
the stored rows stay where they are.  Within a bucket rows are sorted by date, so
that computing a month skips most of the others.  A task rewrites a bucket.  More
of them mean that a small file of corrections reads and rewrites less.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import in_months, month_start
from shiftledger.operators import payroll
from shiftledger.plans.jobs import LEDGER_KEY
from shiftledger.schemas import RESULT_COLUMNS, TIMESHEET_COLUMNS
from shiftledger.session import materialize
from shiftledger.sinks.tables import append_missing, replace_months, switch_partitions, write_buckets
from shiftledger.sources.uploads import parse_timesheet_lines

BUCKET, BUCKETS = "id_bucket", "id_buckets"


def _in_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """Rows with the bucket in which Spark looks for their id."""
    return df.withColumn(BUCKET, F.pmod(F.hash("timesheet_id"), F.lit(buckets)))


def store_by_id(timesheets: DataFrame, table: str, root: str, buckets: int = 64) -> None:
    """Create catalog table ``table`` with the given rows, split into ``buckets`` by timesheet_id."""
    spark = timesheets.sparkSession
    rows = _in_buckets(timesheets.select(*TIMESHEET_COLUMNS), buckets)
    location = write_buckets(rows.hint("rebalance", BUCKET), root, BUCKET, "timesheet_id", buckets, "date")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) "
        f"CLUSTERED BY (timesheet_id) SORTED BY (date) INTO {buckets} BUCKETS "
        f"LOCATION '{location}' TBLPROPERTIES ('{BUCKETS}' = '{buckets}')"
    )
    spark.catalog.recoverPartitions(table)


def newest_corrections(parsed: DataFrame) -> DataFrame:
    """The newest valid line (greatest file, then line) of every received timesheet_id."""
    values = F.max_by(F.struct(*TIMESHEET_COLUMNS[1:]), F.struct(*LEDGER_KEY)).alias("r")
    newest = parsed.where(F.col("reason").isNull()).groupBy("timesheet_id").agg(values)
    return newest.select("timesheet_id", "r.*")


def apply_timesheet_corrections(
    lines: DataFrame, employees: DataFrame, timesheets: str, results: str, quarantine: str, root: str
) -> DataFrame:
    """Replace stored timesheets by the received ones of the same id, and refresh the rates of changed months.

    ``timesheets`` is a table of :func:`store_by_id`, ``results`` a result table
    in the catalog.  All rows of a received id give way to its newest valid line; an
    id not stored yet is added.  Invalid lines go to the ``quarantine`` folder.
    Only months that lost or gained a row are computed anew.

    The rates are published before the timesheets.  A run that stopped anywhere
    therefore leaves its changes to be found again, and the next run on the same
    files completes it; a further one changes nothing.  Returns the result rows.
    """
    spark = lines.sparkSession
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {timesheets} ('{BUCKETS}')").first()["value"])
    parsed = materialize(parse_timesheet_lines(lines), "correction-lines")
    rejected = parsed.where(F.col("reason").isNotNull())
    append_missing(rejected.select(*LEDGER_KEY, F.col("text").alias("line"), "reason"), quarantine, LEDGER_KEY)

    newest = materialize(_in_buckets(newest_corrections(parsed), buckets), "corrections")
    touched = [r[0] for r in newest.select(BUCKET).distinct().collect()]  # at most one for each bucket
    is_touched = F.col(BUCKET).isin(touched)
    stored = spark.table(timesheets)
    theirs = stored.where(is_touched)
    received = newest.select("timesheet_id").hint("shuffle_hash")  # goes to the buckets, which aren't shuffled
    lost = theirs.join(received, "timesheet_id", "left_semi")

    change = lost.withColumn("n", F.lit(-1)).unionByName(newest.withColumn("n", F.lit(1)))
    change = change.groupBy(*TIMESHEET_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    months = [r[0] for r in change.select(month_start("date")).distinct().collect()]  # bounded by the calendar
    if not months:
        return spark.table(results).select(*RESULT_COLUMNS)

    kept = theirs.join(received, "timesheet_id", "left_anti").select(*stored.columns)
    rows = kept.unionByName(newest.repartition(BUCKET))
    location = write_buckets(rows, root, BUCKET, "timesheet_id", buckets, "date")
    corrected = stored.where(~is_touched).unionByName(spark.read.schema(stored.schema).parquet(location))
    replace_months(payroll.salary_per_hour(employees, corrected.where(in_months("date", months))), months, results, root)
    switch_partitions(spark, timesheets, BUCKET, touched, location)
    return spark.table(results).select(*RESULT_COLUMNS)
