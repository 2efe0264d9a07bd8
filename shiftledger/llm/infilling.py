"""Turning documents into fill-in-the-middle examples.

A text is cut at two of its line ends into prefix, middle and suffix, which are
written in an order that puts the middle last.  The places where a text may be
cut are kept as a compressed set of offsets, so that the k-th of them is found
without going through the lines before it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPLIT = "|".join((PREFIX, SUFFIX, MIDDLE))

SPAN = 1 << 16  # offsets that share a container
MOST_LISTED = 4096  # offsets from which a bitmap is smaller than a list


class Listed:
    """Few offsets, one after the other."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class Bitmap:
    """Many scattered offsets, one bit each, with the number of bits before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, dtype=np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        bits = int(self.words[word])
        for _ in range(rank - int(self.before[word])):
            bits &= bits - 1
        return word * 64 + (bits & -bits).bit_length() - 1


class Runs:
    """Neighbouring offsets, as the first of each run with the number of offsets before it."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first, self.before = low[starts].astype(np.uint16), starts

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> Listed | Bitmap | Runs:
    """The smallest of the three forms for sorted offsets below ``SPAN``."""
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 2 * len(starts) < min(len(low), MOST_LISTED):
        return Runs(low, starts)
    return Listed(low) if len(low) <= MOST_LISTED else Bitmap(low)


class Boundaries:
    """A sorted set of offsets in containers, with the number of offsets up to the end of each."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // SPAN
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.bases = high[starts] * SPAN
        self.containers = [container(part % SPAN) for part in np.split(offsets, starts[1:])]
        self.upto = np.append(starts[1:], len(offsets))

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        i = int(np.searchsorted(self.upto, rank, side="right"))
        before = int(self.upto[i - 1]) if i else 0
        return int(self.bases[i]) + self.containers[i].select(rank - before)


def line_boundaries(text: str) -> Boundaries:
    """Where a text may be cut: its start, after every line feed, and its end, in code points."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 10) + 1
    last = [len(text)] if text and text[-1] != "\n" else []
    return Boundaries(np.concatenate([[0], ends, last]).astype(np.int64))


def cut_lines(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Number of lines, and the offsets of the cuts after ``first`` and ``second`` modulo lines + 1 of them."""
    out = []
    for text, a, b in zip(texts, first, second):
        bounds = line_boundaries(text)
        a, b = sorted((a % len(bounds), b % len(bounds)))
        out.append((len(bounds) - 1, bounds.select(a), bounds.select(b)))
    return pd.DataFrame(out, columns=["units", "prefix_end", "middle_end"])


def infill(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    infilled_percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """Rewrite every text of ``df`` so that a model learns to fill in its middle.

    The cuts and the form depend on ``seed`` and the row's id alone, so a
    repeated run gives the same examples; a NULL id counts as empty.  ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it was, if it is empty, holds one of the marks or
    isn't among the ``infilled_percent``.  Returns one row per row: the id,
    ``units`` (lines), ``form``, ``prefix_end`` and ``middle_end`` (code points,
    NULL if plain) and ``output``.  A NULL text counts as empty; parts may be empty.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.sha2(name, 256).alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= infilled_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = F.pandas_udf(cut_lines, "units bigint, prefix_end bigint, middle_end bigint")
    cut = rows.select("id", "text", form.alias("form"), cuts("text", draw(0), draw(1)).alias("cut"))
    start, end = F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    prefix, middle = F.substr("text", F.lit(1), start), F.substr("text", start + 1, end - start)
    suffix = F.substr("text", end + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    return cut.select(
        F.col("id").alias(id_col),
        F.col("cut.units").alias("units"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.prefix_end")).alias("prefix_end"),
        F.when(F.col("form") != "plain", F.col("cut.middle_end")).alias("middle_end"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an example; each mark occurs once in those that aren't plain."""
    parts = F.split(output, SPLIT, -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and digests of the example made from each text of ``documents``."""
    made = infill(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_end").alias("prefix_chars"),
        (F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
