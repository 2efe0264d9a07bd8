"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

Fingerprints within the allowed distance agree in at least two of five bit
segments.  Those two segments, as a masked pattern, are the index's top nodes
and deal the work out.  Below a top node, fingerprints lie in the order of
their Gray rank, where neighbours differ little, and share inner nodes that
record which bits all members have in common.  Two inner nodes whose common
bits already differ too much are skipped with everything below them.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.components import connected_components
from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize
from shiftledger.sources.tables import read_table

BITS, SEED = 64, 42
NODE = 32  # members of an inner node


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint of the text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=len(words) - width + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The fingerprint of every row, as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return df.select(F.col(id_col), of(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def segment_masks(distance: int) -> list[int]:
    """Signed masks of every two out of ``distance + 2`` segments: close patterns agree on one mask at least."""
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(segments, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


class _Labels:
    """Component labels of rows, merged along many links at once."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.of[self.of], self.of):
                self.of = up


def _bound(ones_a, any_a, ones_b, any_b):
    """Bits in which all members of one node differ from all members of another."""
    return np.bitwise_count((ones_a & ~any_b) | (ones_b & ~any_a))


def link_members(prints: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """Label rows of equal ``group`` joined by chains of links; rows come grouped, in Gray order."""
    n, labels = len(prints), _Labels(len(prints))
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.array([], dtype=int)
    sizes = np.diff(np.r_[starts, n])
    for step in range(1, min(NODE, int(sizes.max(initial=1)))):
        near = (group[step:] == group[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        at = np.flatnonzero(near)
        labels.link(at, at + step)
    for start, size in zip(starts[sizes > NODE], sizes[sizes > NODE]):
        _link_nodes(prints, start, start + size, distance, labels)
    return labels.of


def _link_nodes(prints: np.ndarray, start: int, end: int, distance: int, labels: _Labels) -> None:
    """Compare the inner nodes of one large group, from the upper level down."""
    low = np.arange(start, end, NODE)
    high = np.arange(0, len(low), NODE)
    ones, any_ = np.bitwise_and.reduceat(prints[:end], low), np.bitwise_or.reduceat(prints[:end], low)
    ones_up, any_up = np.bitwise_and.reduceat(ones, high), np.bitwise_or.reduceat(any_, high)
    for i in range(len(high)):
        for j in i + np.flatnonzero(_bound(ones_up[i], any_up[i], ones_up[i:], any_up[i:]) <= distance):
            a, b = np.arange(high[i], min(high[i] + NODE, len(low))), np.arange(high[j], min(high[j] + NODE, len(low)))
            close = _bound(ones[a][:, None], any_[a][:, None], ones[b][None], any_[b][None]) <= distance
            for x, y in zip(*np.nonzero(close)):
                if a[x] > b[y]:
                    continue
                left, right = np.arange(low[a[x]], min(low[a[x]] + NODE, end)), np.arange(low[b[y]], min(low[b[y]] + NODE, end))
                joined = labels.of[left[0]]
                if (labels.of[left] == joined).all() and (labels.of[right] == joined).all():
                    continue
                p, q = np.nonzero(np.bitwise_count(prints[left][:, None] ^ prints[right][None]) <= distance)
                labels.link(left[p], right[q])


def linked_fingerprints(prints: DataFrame, distance: int, block: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Enough links to connect each group are returned, not all pairs.  A top
    node of more than ``block`` members is compared block by block, every pair
    of blocks in a group of its own, so no task holds more than two blocks.
    """
    nodes = F.explode(
        F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("node")) for i, m in enumerate(segment_masks(distance))))
    )
    members = prints.select("fingerprint", nodes.alias("top")).select("fingerprint", "top.*")
    counts = members.groupBy("mask", "node").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    members = members.join(counts, ["mask", "node"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    keys = ["mask", "node", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    dealt = members.select("fingerprint", F.xxhash64(*keys).alias("group"), gray_rank(F.col("fingerprint")).alias("rank"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(prints, group):
            label = link_members(prints.view("uint64"), group, distance)
            tied = np.flatnonzero(label != np.arange(len(label)))
            return pd.DataFrame({"a": prints[tied], "b": prints[label[tied]]})

        prints, group = np.array([], dtype="int64"), np.array([], dtype="int64")
        for batch in batches:
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            group = np.concatenate([group, batch["group"].to_numpy()])
            if len(group) and group[0] != group[-1]:
                whole = np.searchsorted(group, group[-1])  # the last group may go on in the next batch
                yield links(prints[:whole], group[:whole])
                prints, group = prints[whole:], group[whole:]
        yield links(prints, group)

    ordered = dealt.repartition("group").sortWithinPartitions("group", "rank").select("fingerprint", "group")
    return ordered.mapInPandas(link, "a bigint, b bigint")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are joined by chains of links of at most ``distance`` bits.

    Returns one row per input row: the id, its ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id in the group.  NULL and empty
    texts have fingerprint zero and link like any other; repeated rows share a group.
    """
    rows = materialize(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(prints, distance))
    labelled = prints.join(components, prints.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("root")
    )
    labelled = materialize(labelled, "fingerprint-roots")
    roots = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints"))
    named = join_groups(labelled, materialize(roots, "component-ids"), "root", "prints")
    named = materialize(named.select("fingerprint", "component_id", "copies"), "fingerprint-components")
    found = join_groups(rows, named, "fingerprint", "copies")
    return found.select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, by 3-word shingles and 3 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
