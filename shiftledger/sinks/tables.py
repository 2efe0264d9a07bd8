"""Writing result and input tables stored as Parquet folders.

Writes go through Spark's commit protocol, so a lost executor only causes
its task to be retried; a failed job leaves no committed output.  Tables that
are replaced, whole or by month, live in the catalog: their new rows are written
to a fresh folder first, where any check in their plan fails, and the catalog
entry is then pointed at it in one operation.  Every reader of the table sees the
old or the new rows, never a mix.  Folders no longer pointed at stay until their
owner deletes them.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions import MONTH_NAMES


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job on a NULL in any of ``columns``; checked as rows are written."""
    guarded = {
        c: F.when(
            F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in required column {c}"))
        ).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(guarded)


def read_folder(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet folder table; partition columns keep the schema's types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def append_rows(df: DataFrame, target: str) -> None:
    """Append rows to ``target`` with no key check; a missing table is created."""
    df.write.mode("append").parquet(target)


def append_missing(df: DataFrame, target: str, key, among: Column = None) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``target`` doesn't hold yet.

    Running a stopped append again completes it, even if some of its files were
    already visible.  ``among`` limits the stored rows that can match, so that
    the scan skips the others.  The table is probed with the new keys and never
    shuffled whole; NULLs in keys are equal.
    """
    spark = df.sparkSession
    if folder_exists(spark, target):
        stored = read_folder(spark, target)
        stored = (stored if among is None else stored.where(among)).select(*(F.col(k).alias(f"stored_{k}") for k in key))
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in key))
        present = stored.join(df.select(*key), same, "left_semi")
        df = df.join(present, same, "left_anti")
    append_rows(df, target)


def write_run(df: DataFrame, target: str, run_id: str, run_column: str = "run_id") -> None:
    """Write one run's rows into its own partition of ``target``, replacing that partition only.

    A restarted run rewrites its partition as a whole (dynamic partition
    overwrite), so rows of a run that stopped part way are never doubled,
    while earlier runs stay untouched and a new run id appends again.
    """
    (
        df.withColumn(run_column, F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_column)
        .parquet(target)
    )


def publish_partitioned(df: DataFrame, target: str, columns=("year", "month")) -> None:
    """Write ``df`` under ``target`` split by ``columns``, replacing only the partitions it holds.

    Meant for result tables (a few rows per branch and month): each partition
    is written by one task as one file, so repeated refreshes do not pile up
    small files.
    """
    (
        df.repartition(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(target)
    )


def ensure_table(spark: SparkSession, name: str, schema, location: str) -> None:
    """Create the catalog table ``name`` over Parquet files at ``location`` unless it exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def _write_aside(df: DataFrame, root: str, *split_by: str) -> str:
    """Write ``df`` to a new folder under ``root``, one file for each value of ``split_by``; returns the folder."""
    location = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    (df.repartition(*split_by) if split_by else df).write.mode("errorifexists").partitionBy(*split_by).parquet(location)
    return location


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the whole content of catalog table ``name`` by ``df``, creating it when missing.

    ``df`` may read the table itself.  Returns the new content, which stays
    readable whatever later happens to the table.
    """
    spark = df.sparkSession
    location = _write_aside(df, root)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.read.schema(df.schema).parquet(location)


def replace_months(df: DataFrame, months: list, name: str, root: str) -> None:
    """Replace the rows of ``months`` (first days) in result table ``name`` by ``df``; other months stay untouched.

    Rows carry the labels ``year`` and ``month``.  A missing table is created
    split by them, and each month of such a table is switched by itself.  A table
    that isn't split is switched as a whole, with its other rows copied.  Months
    without rows in ``df`` end up without rows.
    """
    spark = df.sparkSession
    labels = [(f"{m.year:04d}", MONTH_NAMES[m.month - 1]) for m in months]
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        home = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{home}'")
    elif not any(c.isPartition for c in spark.catalog.listColumns(name)):
        replaced = F.broadcast(spark.createDataFrame(labels, "year string, month string"))
        kept = spark.table(name).join(replaced, ["year", "month"], "left_anti")
        replace_table(kept.select(*df.columns).unionByName(df), name, root)
        return
    location = _write_aside(df, root, "year", "month")
    made = spark.read.schema(df.schema).parquet(location).select("year", "month").distinct().collect()
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for year, month in labels:
        part = f"PARTITION (year = '{year}', month = '{month}')"
        folder = f"year={year}/month={month}"
        if (year, month) not in made:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
        elif folder in known:
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{location}/{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION '{location}/{folder}'")
    spark.catalog.refreshTable(name)


def write_buckets(df: DataFrame, root: str, bucket: str, key: str, buckets: int, sort_by: str) -> str:
    """Write ``df`` to a new folder under ``root``, split by ``bucket`` and sorted; returns the folder.

    ``bucket`` is the number that Spark gives ``key`` among ``buckets``, so that
    a table over the folder joins by ``key`` without being shuffled.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    name = f"written_{uuid.uuid4().hex}"  # only tables are written in buckets; their files outlast this one
    rows = df.write.format("parquet").option("path", location).option("compression", "zstd")
    try:
        rows.partitionBy(bucket).bucketBy(buckets, key).sortBy(sort_by).saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return location


def switch_partitions(spark: SparkSession, name: str, column: str, values: list[int], location: str) -> None:
    """Point the partitions ``values`` of catalog table ``name`` at their folders under ``location``, one by one."""
    for value in values:
        part, folder = f"PARTITION ({column} = {value})", f"{location}/{column}={value}"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
