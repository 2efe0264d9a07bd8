"""Stored tables: one Parquet dataset per table under a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table under its declared schema.

    The schema is given, never inferred, so a table written with other types
    fails at the scan instead of changing the meaning of a query downstream.
    Parquet column pruning and filter pushdown apply as usual.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
