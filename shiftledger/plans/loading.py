"""Loading received CSV files straight into stored tables (all or nothing)."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.constraints import check_not_null, check_primary_key, check_punches
from shiftledger.schemas import EMPLOYEES, EMPLOYEES_WITH_ID, KEYS, REQUIRED, TIMESHEETS
from shiftledger.sinks.tables import append_rows, folder_exists, read_folder
from shiftledger.sources.csv import read_typed_csv


def _staged(spark: SparkSession, df: DataFrame, staging_root: str) -> DataFrame:
    # Writing every column forces the FAILFAST parse of all of them.
    path = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_csv_table(spark: SparkSession, path, table: str, target: str, staging_root: str) -> DataFrame:
    """Load CSV files of ``table`` ('employees' or 'timesheets') into the Parquet table ``target``.

    The files are parsed under the declared schema (columns by position),
    staged, checked for required columns and, for timesheets, for a unique
    timesheet_id among new and stored rows and well-formed punches.  Employees get a generated
    ``id`` above every stored one.  Any violation fails the load before
    anything is appended.  Returns the appended rows.
    """
    schema = {"employees": EMPLOYEES, "timesheets": TIMESHEETS}[table]
    rows = _staged(spark, read_typed_csv(spark, path, schema), staging_root)
    check_not_null(rows, REQUIRED[table])
    exists = folder_exists(spark, target)
    if table == "timesheets":
        check_punches(rows)
        stored = read_folder(spark, target, TIMESHEETS) if exists else None
        check_primary_key(rows, stored, KEYS["timesheets"])
        append_rows(rows, target)
        return rows
    top = read_folder(spark, target, EMPLOYEES_WITH_ID).agg(F.max("id")).first()[0] if exists else None
    # The staged copy is a plain scan, so these ids are reproduced by a retried task.
    with_ids = rows.select((F.monotonically_increasing_id() + (top or 0) + 1).alias("id"), *rows.columns)
    with_ids = _staged(spark, with_ids, staging_root)
    append_rows(with_ids, target)
    return with_ids
