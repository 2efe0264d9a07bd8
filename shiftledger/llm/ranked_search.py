"""Ranking all documents for many queries at once.

Queries share many terms, and often whole sets of terms.  The sets that occur in
several queries are mined first, each made of two smaller ones.  For a block of
documents every set's partial scores are then computed once, from the sets it is
made of, and a query's scores are the sum over the few sets that make it up.
All scores are integers, so the order of adding doesn't matter.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.session import materialize
from shiftledger.sources.tables import read_table

# BM25 in integers: saturation of repeated terms and weight of a text's length, in tenths and percent.
SATURATION, LENGTH_PERCENT = 12, 25
MINED_TOGETHER = 1500  # terms among which shared sets are searched at once
CELLS = 1 << 21  # scores held at once
LAST = (1 << 63) - 1  # stands for a NULL id, which comes last

_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def shared_sets(owners: list[int]) -> list[tuple[int, int]]:
    """Pairs of parts that occur together in several queries, each pair a new part for the pairs after it.

    ``owners`` has a bit for every query that holds the part.  The pair with the
    most common queries goes first and takes its two parts' place in them;
    ``owners`` is changed to what each part, old or new, is then still needed for.
    """
    pairs: list[tuple[int, int]] = []
    common = sorted((i for i, own in enumerate(owners) if own.bit_count() > 1), key=lambda i: (-owners[i].bit_count(), i))
    for start in range(0, len(common), MINED_TOGETHER):
        live = common[start : start + MINED_TOGETHER]
        heap = [(-n, a, b) for i, a in enumerate(live) for b in live[:i] if (n := (owners[a] & owners[b]).bit_count()) > 1]
        heapq.heapify(heap)
        while heap:
            least, a, b = heapq.heappop(heap)
            both = owners[a] & owners[b]
            if both.bit_count() < 2:
                continue
            if both.bit_count() < -least:
                heapq.heappush(heap, (-both.bit_count(), a, b))
                continue
            owners[a] ^= both
            owners[b] ^= both
            live = [i for i in live if owners[i].bit_count() > 1]
            for i in live:
                if (n := (owners[i] & both).bit_count()) > 1:
                    heapq.heappush(heap, (-n, len(owners), i))
            live.append(len(owners))
            owners.append(both)
            pairs.append((a, b))
    return pairs


class QueryPlan:
    """Several queries as sums over shared sets of terms.

    A part is a term with its number of repeats in a query, or a pair of parts.
    """

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[bytes, int] = {}
        parts: dict[tuple[int, int], int] = {}
        for i, text in enumerate(texts):
            for term, repeats in Counter(terms_of(text)).items():
                part = self.vocabulary.setdefault(term, len(self.vocabulary)), repeats
                parts[part] = parts.get(part, 0) | 1 << i
        self.part_terms, self.repeats = (np.array(x, dtype=np.int64) for x in (zip(*parts) if parts else ((), ())))
        owners = list(parts.values())
        self.pairs = shared_sets(owners)
        self.query_parts = [[] for _ in texts]
        for part, own in enumerate(owners):
            while own:
                self.query_parts[(own & -own).bit_length() - 1].append(part)
                own &= own - 1

    def additions(self) -> int:
        """Additions of partial scores per document; without sharing it is one per distinct term of each query."""
        return len(self.pairs) + sum(map(len, self.query_parts))

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Score of every query (rows) in every document, from every term's score in them."""
        partial = np.empty((len(self.repeats) + len(self.pairs), impacts.shape[1]), dtype=np.int64)
        np.multiply(impacts[self.part_terms], self.repeats[:, None], out=partial[: len(self.repeats)])
        for i, (a, b) in enumerate(self.pairs, len(self.repeats)):
            np.add(partial[a], partial[b], out=partial[i])
        return np.stack([partial[own].sum(axis=0) for own in self.query_parts])


def count_terms(texts: DataFrame, vocabulary) -> DataFrame:
    """Number of terms of each text that has any, and how often it holds those of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                terms = terms_of(text)
                found = [(known[t], n) for t, n in Counter(terms).items() if t in known]
                at, counts = np.array(found, dtype=np.int32).reshape(-1, 2).T
                if terms:
                    rows.append((doc, len(terms), at.tobytes(), counts.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n_terms", "terms", "counts"])

    return texts.mapInPandas(count, "id bigint, n_terms bigint, terms binary, counts binary")


def documents_per_term(counted: DataFrame, size: int) -> np.ndarray:
    """In how many texts each term of the vocabulary occurs."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size, dtype=np.int64)
        for batch in batches:
            sums += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype=np.int32), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(sums), "n": sums[sums > 0]})

    out = np.zeros(size, dtype=np.int64)
    for r in counted.select("terms").mapInPandas(add, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


def best(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each query, equal ones by ascending id."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    starts = np.flatnonzero(np.diff(queries, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    order, queries = order[rank < most], queries[rank < most]
    return queries, scores[order], ids[order]


def rank_documents(
    df: DataFrame,
    queries: DataFrame,
    most: int = 20,
    block_chars: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents of ``df`` for every row of ``queries``, by BM25 in integers.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``, for
    scores above 0.  Equal scores rank by ascending id, a NULL id last.  Texts
    without terms, NULL ones too, are no documents and find none.  Repeated
    documents rank each; repeated queries count once.  Document ids are integers.
    Queries are handed to the tasks in blocks of about ``block_chars``
    characters, each block scoring all documents, so that more queries take
    more passes, not more memory.
    """
    spark = df.sparkSession
    asked = queries.where(F.col(query_text_col) != "").select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).distinct()
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    texts = df.select(F.coalesce(F.col(id_col), F.lit(LAST)).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("text != ''")
    ranked = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).orderBy("query", "text").collect()
        found = _rank_block(spark, texts, QueryPlan([r.text for r in own]), most)
        names = spark.createDataFrame([(i, r.query) for i, r in enumerate(own)], f"number int, query {asked.schema['query'].dataType.simpleString()}")
        found = found.join(F.broadcast(names), "number").select(
            F.col("query").alias(query_col), "rank", F.when(F.col("id") != LAST, F.col("id")).alias(id_col), "score"
        )
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked


def _rank_block(spark: SparkSession, texts: DataFrame, plan: QueryPlan, most: int) -> DataFrame:
    counted = materialize(count_terms(texts, spark.sparkContext.broadcast(plan.vocabulary)), "query-terms")
    documents, all_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holding = documents_per_term(counted, len(plan.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    shared = spark.sparkContext.broadcast((plan, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, weights = shared.value
        top = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        step = max(1, CELLS // (len(plan.repeats) + len(plan.pairs) + 1))
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch[i : i + step]
                terms, counts = (np.frombuffer(b"".join(part[c]), dtype=np.int32).astype(np.int64) for c in ("terms", "counts"))
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part["n_terms"].to_numpy() * documents // all_terms
                place = np.repeat(np.arange(len(part)), part["terms"].str.len() // 4)
                impacts = np.zeros((len(weights), len(part)), dtype=np.int64)
                impacts[terms, place] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * length[place]))
                if not plan.query_parts:
                    continue
                scores = plan.scores(impacts)
                least = np.ones(len(scores), dtype=np.int64)  # the lowest score that can still get in
                full = np.flatnonzero(np.bincount(top[0], minlength=len(scores)) == most)
                ends = np.searchsorted(top[0], full, side="right") - 1
                least[full] = top[1][ends]
                found, at = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                new = found, scores[found, at], part["id"].to_numpy()[at]
                top = best(*(np.concatenate(pair) for pair in zip(top, new)), most)
        yield pd.DataFrame(dict(zip(("number", "score", "id"), top)))

    in_query = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    found = counted.mapInPandas(score, "number int, score bigint, id bigint")
    return found.withColumn("rank", F.row_number().over(in_query)).where(F.col("rank") <= most)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents of ``documents`` for each text of ``benchmark``."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
