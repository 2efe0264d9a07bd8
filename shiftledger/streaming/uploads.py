"""Validating received file lines as they arrive.

Every micro-batch writes only its own partition (``batch_id``) of the tables
it feeds, so a batch stopped part way and replayed rewrites exactly what it
wrote before and no line is ever recorded twice.

Employee lines need nothing beyond their own text, so their verdict is final
when they arrive.  A timesheet line's verdict can change: when a later line
brings the same timesheet_id, both are wrong.  The earlier line is then
withdrawn by an entry in the quarantine, and readers of the uploaded
timesheets (:func:`uploaded_timesheets`) leave quarantined lines out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.schemas import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS
from shiftledger.sinks.tables import folder_exists
from shiftledger.sources.uploads import (
    REPEATED_ID,
    employee_load_results,
    flag_repeated_timesheet_ids,
    parse_timesheet_lines,
    shape_timesheet_results,
)

LINE_KEY = ("file_name", "line_no")

UPLOADED_TIMESHEETS = (
    "file_name string, line_no int, timesheet_id string, employee_id string, date date, "
    "checkin string, checkout string, text string, batch_id long"
)
QUARANTINED_TIMESHEETS = "file_name string, line_no int, received_id string, line string, reason string, batch_id long"
EMPLOYEE_LEDGER = (
    "file_name string, line_no int, accepted boolean, id long, employee_id string, branch_id string, "
    "salary long, join_date date, resign_date date, reason string, batch_id long"
)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows before any line arrived."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_employee_uploads(
    lines: DataFrame,
    stored_employees: DataFrame,
    uploaded_employees: str,
    ledger: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
):
    """Validate employee lines per micro-batch, load good records with new ids, quarantine the rest.

    ``stored_employees`` holds the stored records with their ``id``.  The
    largest id in the stored and already uploaded records is looked up once,
    when the query starts or resumes; every batch then goes on from the ids of
    the one before.  Within a batch, ids are taken off its scan.
    """
    next_id = None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal next_id
        spark = batch.sparkSession
        if next_id is None:
            earlier = _read(spark, ledger, EMPLOYEE_LEDGER).where(F.col("batch_id") != batch_id)
            known = stored_employees.select("id").unionByName(earlier.select("id"))
            next_id = (known.agg(F.max("id")).first()[0] or 0) + 1
        # The batch is replayable and its ids come off its scan, so each of
        # the three writes below sees the same verdicts and ids; keeping the
        # results (the size of one batch of uploads) saves re-validating twice.
        results = employee_load_results(batch, F.lit(next_id)).persist()
        try:
            _write_batch_partition(results.drop("text"), ledger, batch_id)
            _write_batch_partition(
                results.where("accepted").select("id", *EMPLOYEE_COLUMNS), uploaded_employees, batch_id
            )
            _write_batch_partition(
                results.where(~F.col("accepted")).select(*LINE_KEY, F.col("text").alias("line"), "reason"),
                quarantine,
                batch_id,
            )
            next_id = max(next_id, (results.agg(F.max("id")).first()[0] or 0) + 1)
        finally:
            results.unpersist()

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint, once)


def stream_timesheet_uploads(
    lines: DataFrame,
    stored_timesheets: DataFrame,
    uploaded: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
):
    """Validate timesheet lines per micro-batch, load good lines and quarantine the rest.

    A line is accepted if its own checks pass and no other line, in this or an
    earlier batch, and no stored timesheet has its id.  Accepted lines go to
    ``uploaded``.  Rejected ones go to ``quarantine`` with their text and
    reason, together with earlier accepted lines whose id came again.  Of the
    earlier lines, a batch scans the ids and reads only the rows it withdraws.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = F.col("batch_id") < batch_id
        accepted = _read(spark, uploaded, UPLOADED_TIMESHEETS).where(before)
        rejected = _read(spark, quarantine, QUARANTINED_TIMESHEETS).where(before)
        parsed = parse_timesheet_lines(batch)
        earlier = accepted.select("timesheet_id").union(rejected.select("received_id"))
        results = shape_timesheet_results(flag_repeated_timesheet_ids(parsed, stored_timesheets, earlier)).persist()
        try:
            # An id in the quarantine has no accepted line left to withdraw.
            ids = results.where("received_id IS NOT NULL").select("received_id").distinct()
            again = ids.join(rejected.select("received_id"), "received_id", "left_anti")
            withdrawn = accepted.join(again, accepted.timesheet_id == again.received_id, "left_semi").select(
                *LINE_KEY, F.col("timesheet_id").alias("received_id"), F.col("text").alias("line"), F.lit(REPEATED_ID).alias("reason")
            )
            refused = results.where(~F.col("accepted")).select(*LINE_KEY, "received_id", F.col("text").alias("line"), "reason")
            _write_batch_partition(refused.unionByName(withdrawn), quarantine, batch_id)
            _write_batch_partition(results.where("accepted").select(*LINE_KEY, *TIMESHEET_COLUMNS, "text"), uploaded, batch_id)
        finally:
            results.unpersist()

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint, once)


def uploaded_timesheets(spark: SparkSession, uploaded: str, quarantine: str) -> DataFrame:
    """The accepted lines as timesheets, with their file and line, without those withdrawn later."""
    withdrawn = _read(spark, quarantine, QUARANTINED_TIMESHEETS).select(*LINE_KEY)
    return _read(spark, uploaded, UPLOADED_TIMESHEETS).drop("batch_id").join(withdrawn, list(LINE_KEY), "left_anti")


def timesheet_upload_state(spark: SparkSession, uploaded: str, quarantine: str) -> DataFrame:
    """Current verdict of every timesheet line, in the columns of a batch load's results."""
    accepted = uploaded_timesheets(spark, uploaded, quarantine).withColumns(
        {"accepted": F.lit(True), "reason": F.lit(None).cast("string"), "received_id": F.col("timesheet_id")}
    )
    rejected = _read(spark, quarantine, QUARANTINED_TIMESHEETS).withColumnRenamed("line", "text").drop("batch_id")
    both = accepted.unionByName(rejected.withColumn("accepted", F.lit(False)), allowMissingColumns=True)
    return both.select(*LINE_KEY, "accepted", *TIMESHEET_COLUMNS, "reason", "text", "received_id")


def employee_upload_state(spark: SparkSession, ledger: str) -> DataFrame:
    """Every recorded employee line with its verdict and id (empty before any line arrived)."""
    return _read(spark, ledger, EMPLOYEE_LEDGER).drop("batch_id")
