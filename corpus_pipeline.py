"""Prepares the ``documents`` table for training, one stage after the other.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor kept and the data folder; all but the last return documents
with the same columns.
"""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.exact_dedup import deduplicate_once
from shiftledger.llm.packing import pack_documents
from shiftledger.llm.quality import judge
from shiftledger.llm.simhash import near_duplicates
from shiftledger.session import materialize
from shiftledger.sources.tables import read_table


KEY = "_row_key"
WHOLE = "_document"  # all columns of a document in one


def with_keys(docs: DataFrame) -> DataFrame:
    """Add a key that no two rows share: the id, then the place of the row in its file.

    Ids alone would not do, since rows may repeat them or have none.
    Documents that don't come straight from files are stored first.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(KEY, place)
    except AnalysisException:
        return materialize(docs, "documents").withColumn(KEY, place)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`with_keys` whose key is not among ``dropped``, without the key."""
    return docs.join(dropped.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = docs.withColumn(WHOLE, F.struct("*"))
    return judge(docs, read_table(spark, data_dir, "labels"), carry=WHOLE).where("kept").select(f"{WHOLE}.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of equal texts, the one with the largest id."""
    docs = with_keys(docs)
    return without(docs, deduplicate_once(docs, id_col=KEY).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    docs = with_keys(docs)
    return without(docs, near_duplicates(docs, id_col=KEY).where(F.col("component_id") != F.col(KEY)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing the result of each; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
