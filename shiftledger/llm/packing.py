"""Packing tokenised documents into training sequences of balanced attention cost.

Each task packs its documents in blocks of a few million tokens as they
stream by, so nothing is shuffled and memory stays bounded.  Within a block,
documents in descending cost each go to the cheapest sequence that still has
room for them.
"""

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.tokens import ID_BYTES, WordTokenizer
from shiftledger.sources.tables import read_table

PIECES = "start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def attention_cost(tokens, quadratic: float = 1 / 4096):
    """Estimated cost of a piece: linear layers plus attention within the piece."""
    return tokens + quadratic * tokens**2


def pack_block(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents of ``lengths`` tokens; yields (document, start, length, sequence, offset).

    A document of ``capacity`` tokens or more fills sequences of its own first.
    Only as many sequences as the tokens need are opened; a piece that fits in
    none of them whole is cut over those with room, cheapest first.
    """
    pieces, sequence = [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield doc, start, capacity, sequence, 0
            sequence += 1
        if length > whole:
            pieces.append((length - whole, doc, whole))
    pieces.sort(key=lambda p: (-p[0], p[1]))
    used = np.zeros(-(-sum(p[0] for p in pieces) // capacity), dtype=np.int64)
    cost = np.zeros(len(used))
    for length, doc, start in pieces:
        while length:
            fits = used + length <= capacity
            target = int(np.argmin(np.where(fits if fits.any() else used < capacity, cost, np.inf)))
            part = min(length, capacity - int(used[target]))
            yield doc, start, part, sequence + target, int(used[target])
            used[target] += part
            cost[target] += attention_cost(part)
            start, length = start + part, length - part


def pack_documents(
    df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    block_tokens: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``start`` in its document, ``length``,
    ``token_ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there.  A NULL or empty text is its end id alone; repeated rows
    are packed each.  Every task leaves at most one sequence's worth of padding
    per block of ``block_tokens`` tokens.  Sequence ids depend only on the
    input's partitions, so a retried task repeats them.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(WordTokenizer.read(spark, tokenizer_file))
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, {PIECES}"
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(model.value)
        first = TaskContext.get().partitionId() << 32
        names, encoded, held = [], [], 0

        def packed():
            nonlocal first
            rows = []
            for doc, start, length, sequence, offset in pack_block([len(x) // ID_BYTES for x in encoded], capacity):
                part = encoded[doc][start * ID_BYTES : (start + length) * ID_BYTES]
                rows.append((names[doc], start, length, part, len(encoded[doc]) // ID_BYTES, first + sequence, offset))
            first = max(r[5] for r in rows) + 1
            return pd.DataFrame(rows, columns=[id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                ids = tokenizer.encode(text) + end
                names.append(name)
                encoded.append(ids)
                held += len(ids) // ID_BYTES
                if held >= block_tokens:
                    yield packed()
                    names, encoded, held = [], [], 0
        if encoded:
            yield packed()

    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).alias("id"), text.alias("text")).mapInPandas(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
