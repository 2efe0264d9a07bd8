"""Received CSV files read directly under a declared schema.

Columns bind by position: the header line is skipped and its names are
ignored (``enforceSchema``), so a misspelt header such as ``employe_id``
still loads.  An empty field is NULL.  ``FAILFAST`` makes a malformed value
fail the read, but Spark parses only the columns a query uses, so
:func:`shiftledger.plans.loading.load_csv_table` writes a staged copy of
every column before it trusts the file.
"""

from pyspark.sql import DataFrame, SparkSession


def read_typed_csv(spark: SparkSession, path, schema) -> DataFrame:
    """Read one or more CSV files (a path, glob or list) under ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
