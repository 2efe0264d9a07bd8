"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
the text's SHA-256 digest.  A new batch is reduced to its own distinct digests
first, anti-joined to the index by merging the sorted buckets (the index is
never shuffled), and what is new is appended.  Texts themselves are read once
and never shuffled.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize, scratch_dir
from shiftledger.sources.tables import read_table


def open_index(spark: SparkSession, table: str, location: str, buckets: int, id_type: str = "bigint") -> str:
    """Open the index stored at ``location`` as catalog table ``table``, creating it when new.

    Choose ``buckets`` so that one bucket of digests (about 50 bytes each)
    fits a task; it stays fixed for the life of the index.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def deduplicate(df: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``df`` whether it stays, and add its new texts to ``index``.

    Texts are equal when identical without any normalisation; a NULL text
    counts as empty.  A text the index knows already keeps the id stored
    there; of equal new texts the row with the largest id stays.  Returns one
    row per input row: the id, ``keep_id``, ``group_size`` (equal texts in this
    batch), ``kept`` and ``digest``.  Repeated rows with the id that stays are
    all marked kept.  Running a stopped batch again gives the same answer.
    """
    spark = df.sparkSession
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = materialize(df.select(F.col(id_col), digest.alias("digest")), "digests")
    batch = materialize(
        rows.groupBy("digest").agg(F.max(id_col).alias("newest_id"), F.count("*").alias("group_size")), "digest-groups"
    )
    known = spark.table(index)
    new = batch.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("newest_id").alias("keep_id"))
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    new.repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    groups = batch.drop("newest_id").join(spark.table(index).hint("merge"), "digest")
    return join_groups(rows, materialize(groups, "digest-keepers"), "digest", "group_size").select(
        id_col, "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col(id_col)).alias("kept"), "digest"
    )


def deduplicate_once(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`deduplicate` against an empty index of its own.

    Its catalog entry is dropped again; its files go away with the session.
    """
    spark = df.sparkSession
    index = open_index(
        spark,
        f"text_digests_{uuid.uuid4().hex}",
        scratch_dir(spark, "digest-index"),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        df.schema[id_col].dataType.simpleString(),
    )
    try:
        return deduplicate(df, index, id_col, text_col)
    finally:
        spark.sql(f"DROP TABLE {index}")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays for it, over the whole ``documents`` table."""
    found = deduplicate_once(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
