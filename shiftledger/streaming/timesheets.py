"""Keeping clean shifts, duplicate counts and the pay metric current as timesheet rows arrive.

Every query keeps its progress in a checkpoint folder and can be stopped at any
point.  What a micro-batch finds is written as files of its own, which a replay
of the batch replaces, so nothing another batch brought can be lost or counted
twice.  Result tables live in the catalog and are switched month by month.

Repeats: rows may arrive however late, so the shifts seen are kept as files,
which a micro-batch is compared with.  Memory doesn't grow with them.  Only the
query with a bound on lateness keeps them as keys in Spark's state store, since it
can forget old ones.  On a cluster use the RocksDB state store provider for it, so
that state larger than executor memory spills to local disk and is checkpointed
to the shared folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions import format_seconds, in_months, month_start, punch_seconds_strict
from shiftledger.operators.cleaning import SHIFT_KEY, parsed_complete_punches, resolve_known_employees
from shiftledger.operators.payroll import employee_month_seconds, labelled, rates_from_employee_months
from shiftledger.sinks.tables import append_rows, folder_exists, read_folder, replace_months, write_run


def _run(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _touched_months(df: DataFrame) -> list:
    """First days of the months in ``df``, a set bounded by the calendar."""
    return [r[0] for r in df.select("month_start").distinct().collect()]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write rows with a ``month_start`` as the files of one micro-batch, in place of what a stopped attempt left."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance", "month_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_start", "batch_id")
        .parquet(path)
    )


DAY, FIRST_DAY = 86400, 1_000_000  # seconds of a day; days from before any date to 1970


def _moment() -> Column:
    """A shift's date and punches as one number, so that little is moved; a NULL date counts as day 0."""
    day = F.coalesce(F.unix_date("date") + FIRST_DAY, F.lit(0)).cast("long")
    return (day * DAY + F.col("checkin_seconds")) * DAY + F.col("checkout_seconds")


def _new_shifts(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The clean shifts of a micro-batch that ``stored`` lacks, each once; NULLs are equal.

    New and stored shifts are compared in one step, which moves each of them once.
    """
    shifts = parsed_complete_punches(batch)
    if stored is None:
        return shifts.distinct()
    months = _touched_months(shifts.select(month_start("date").alias("month_start")))
    key = ["employee_id", _moment().alias("moment")]
    known = stored.where(in_months("date", months)).select(*key, F.lit(True).alias("known"))
    both = shifts.select(*key, F.lit(False).alias("known")).unionByName(known)
    new = both.groupBy("employee_id", "moment").agg(F.max("known").alias("known")).where(~F.col("known"))
    day = F.expr(f"int(moment div {DAY * DAY})")
    return new.select(
        "employee_id",
        F.when(day > 0, F.date_from_unix_date(day - FIRST_DAY)).alias("date"),
        F.expr(f"int(moment div {DAY} % {DAY})").alias("checkin_seconds"),
        F.expr(f"int(moment % {DAY})").alias("checkout_seconds"),
    )


def stream_clean_timesheets(rows: DataFrame, target: str, checkpoint: str, once: bool = True):
    """Append each clean shift that the Parquet table ``target`` lacks.

    Incomplete rows are dropped and punches parsed to seconds.  A shift is
    appended only if no equal (employee_id, date, checkin_seconds,
    checkout_seconds) is stored, whether an earlier batch or another job wrote
    it.  Of the stored shifts, only the months that a batch touches are read.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_rows(_new_shifts(batch, read_folder(spark, target) if folder_exists(spark, target) else None), target)

    return _run(rows.writeStream.foreachBatch(write_batch), checkpoint, once)


DUPLICATE_COUNTS = "employee_id string, date date, cin int, cout int, rows long, batch_id long"


def duplicate_counts_current(path: str, spark: SparkSession) -> DataFrame:
    """Current duplicate shifts, from the files that :func:`stream_duplicate_timesheets` writes."""
    if folder_exists(spark, path):
        counts = spark.read.schema(DUPLICATE_COUNTS).parquet(path)
    else:
        counts = spark.createDataFrame([], DUPLICATE_COUNTS)
    return (
        counts.groupBy("employee_id", "date", "cin", "cout")
        .agg(F.sum("rows").alias("rows"))
        .where("rows > 1")
        .select("employee_id", "date", format_seconds("cin").alias("checkin"), format_seconds("cout").alias("checkout"), "rows")
    )


def stream_duplicate_timesheets(rows: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Keep row counts of (employee, date, checkin time, checkout time) groups, to find the repeated ones.

    Each micro-batch writes the counts of its own rows, which a replay replaces,
    so a batch costs the same however many came before.  The counts of all
    batches add up in :func:`duplicate_counts_current`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "employee_id",
            "date",
            punch_seconds_strict("checkin").alias("cin"),
            punch_seconds_strict("checkout").alias("cout"),
        )
        counts = parsed.groupBy("employee_id", "date", "cin", "cout").agg(F.count(F.lit(1)).alias("rows"))
        write_run(counts, path, batch_id, "batch_id")

    return _run(rows.writeStream.foreachBatch(write_batch), checkpoint, once)


SHIFTS_BY_BATCH = "employee_id string, date date, checkin_seconds int, checkout_seconds int, batch_id long"
EMPLOYEE_MONTH_SECONDS = "employee_id string, seconds long, month_start date, batch_id long"


def _rates_of_new_shifts(employees: DataFrame, seconds_path: str, table: str, root: str):
    """A function that keeps result table ``table`` current from micro-batches that bring every clean shift once.

    Each micro-batch writes its seconds per employee and month under
    ``seconds_path``; the months it touched are then computed from all batches
    and switched in the table, whose files lie under ``root``.  A table the
    catalog doesn't know gets every month.
    """
    resolved = resolve_known_employees(employees)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(employee_month_seconds(batch), seconds_path, batch_id)
        if not folder_exists(spark, seconds_path):
            return
        seconds = spark.read.schema(EMPLOYEE_MONTH_SECONDS).parquet(seconds_path)
        known = spark.catalog.tableExists(table)
        months = _touched_months(seconds.where(F.col("batch_id") == batch_id) if known else seconds)
        if months:
            summed = seconds.where(in_months("month_start", months)).groupBy("employee_id", "month_start").agg(F.sum("seconds").alias("seconds"))
            replace_months(labelled(rates_from_employee_months(resolved, summed)), months, table, root)

    return write_batch


def stream_salary_per_hour(
    rows: DataFrame, employees: DataFrame, seconds_path: str, table: str, root: str, checkpoint: str, once: bool = True
):
    """Keep the metric current in catalog table ``table`` while timesheet rows arrive, however late.

    The clean shifts that a batch brings first are kept under ``root``, in ``shifts``,
    where later batches look for repeats.  A late row changes exactly the month
    it belongs to.  ``employees`` is read whole.
    """
    shifts_path = f"{root.rstrip('/')}/shifts"
    add_to_rates = _rates_of_new_shifts(employees, seconds_path, table, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = lambda: spark.read.schema(SHIFTS_BY_BATCH).parquet(shifts_path)
        # a replay replaces what the batch left, so it compares with earlier batches only
        earlier = read().where(F.col("batch_id") < batch_id) if folder_exists(spark, shifts_path) else None
        write_run(_new_shifts(batch, earlier), shifts_path, batch_id, "batch_id")
        if folder_exists(spark, shifts_path):
            add_to_rates(read().where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)

    return _run(rows.writeStream.foreachBatch(write_batch), checkpoint, once)


def too_late(days: int) -> Column:
    """Whether a row was received more than ``days`` days after the day of its shift."""
    return F.coalesce(F.datediff("received_on", "date") > days, F.lit(False))


@contextmanager
def _several_watermarks(spark: SparkSession) -> Iterator[None]:
    # Spark allows a second watermark only in queries limited to one stateful step.
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stream_salary_per_hour_watermarked(
    rows: DataFrame,
    employees: DataFrame,
    seconds_path: str,
    late_path: str,
    table: str,
    root: str,
    checkpoint: str,
    days: int = 60,
    once: bool = True,
):
    """Keep the metric current from a feed whose rows count only up to ``days`` days after their shift.

    ``rows`` has the columns of timesheets and ``received_on``, and arrives in
    the order of that column; the order within a day doesn't matter.  Later rows
    change nothing and go to the Parquet table ``late_path`` instead, as they
    came.  A shift sent several times counts once if any of its rows is in time.

    The time of the stream is the last ``received_on`` seen, and a shift is
    forgotten when that time has passed the last day on which it could arrive.
    Once this holds for a whole month, nothing is kept about its single shifts,
    and its result is final.  Returns the two queries, of the rates and of the late rows.
    """
    late = rows.where(too_late(days)).writeStream.format("parquet").option("path", late_path)
    # Both watermarks hold together: shifts expire by the stream's own clock, even if some are dated ahead of it.
    in_time = rows.withColumn("received_at", F.col("received_on").cast("timestamp")).withWatermark("received_at", "0 seconds")
    shifts = parsed_complete_punches(in_time.where(~too_late(days)))
    shifts = shifts.withColumn("expires_at", F.date_add("date", days + 1).cast("timestamp")).withWatermark("expires_at", "0 seconds")
    shifts = shifts.dropDuplicates(["expires_at", *SHIFT_KEY])
    with _several_watermarks(rows.sparkSession):
        writer = shifts.writeStream.outputMode("append").foreachBatch(_rates_of_new_shifts(employees, seconds_path, table, root))
        rates = _run(writer, f"{checkpoint}/rates", once)
    return rates, _run(late, f"{checkpoint}/late", once)
