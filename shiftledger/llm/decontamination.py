"""Finding benchmark items in documents in spite of small edits.

With an error budget of k edits, an item cut into k + 1 pieces keeps at least
one piece unharmed.  Exact hits of pieces therefore find every candidate, and
Myers' bit-parallel edit distance around the hit decides.
"""

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.tables import read_table


def normalise(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


class Pattern:
    """An item prepared for edit-distance search."""

    def __init__(self, text: str, error_share: float):
        self.text, self.budget = text, int(len(text) * error_share)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """Offset and text of the pieces, one more than the budget."""
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def best_match(self, window: str) -> tuple[int, int]:
        """Fewest edits that turn a part of ``window`` into the item, and where that part ends."""
        full, top = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, edits = full, 0, len(self.text)
        best = edits, 0
        for end, c in enumerate(window, 1):
            equal = self.places.get(c, 0)
            level = (((equal & up) + up) ^ up) | equal | down
            plus, minus = down | (full & ~(level | up)), up & level
            edits += bool(plus & top) - bool(minus & top)
            plus, minus = plus << 1, minus << 1
            up = (minus | ~(level | plus)) & full
            down = plus & level & full
            best = min(best, (edits, end))
        return best


class ItemFinder:
    """Searches texts for any of a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(name, Pattern(text, error_share)) for name, text in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for i, (_, pattern) in enumerate(self.items):
            for offset, piece in pattern.pieces():
                owners.setdefault(piece, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, of in owners.items():
            self.automaton.add_word(piece, (len(piece), of))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Items in the text, each once: its id, where its first match ends, and the edits."""
        found, tried = set(), set()
        for last, (length, owners) in self.automaton.iter(text):
            for i, offset in owners:
                start = last + 1 - length - offset
                if i in found or (i, start) in tried:
                    continue
                tried.add((i, start))
                name, pattern = self.items[i]
                begin = max(0, start - pattern.budget)
                edits, end = pattern.best_match(text[begin : start + len(pattern.text) + pattern.budget])
                if edits <= pattern.budget:
                    found.add(i)
                    yield name, begin + end, edits


def item_blocks(benchmark: DataFrame, block_chars: int, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """Ids and normalised texts of the items, broadcast in blocks of about ``block_chars`` characters."""
    items = benchmark.where(F.trim(F.col(text_col)) != "").select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(r.item, normalise(r.text)) for r in own if normalise(r.text)])


def find_items(
    df: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    block_chars: int = 5_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that occur in documents with at most ``error_share`` edits per character.

    Letter case and the amount of white space don't count.  Returns one row per
    document and item: both ids, ``match_end`` in the normalised text and
    ``edits``.  NULL and empty texts and items match nothing; repeated rows
    are reported each.  Items are handed to the tasks in blocks of about
    ``block_chars`` characters, each block searched in all documents, so a
    large benchmark takes more passes, not more memory.
    """
    kind = lambda frame, name: frame.schema[name].dataType.simpleString()
    schema = f"`{id_col}` {kind(df, id_col)}, `{item_col}` {kind(benchmark, item_col)}, match_end bigint, edits int"
    texts = df.where(F.col(text_col) != "").select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for shared in item_blocks(benchmark, block_chars, item_col, item_text_col):

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_share) if shared.value else None
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["id"], batch["text"]) if finder for hit in finder.find(normalise(text))]
                yield pd.DataFrame(rows, columns=[id_col, item_col, "match_end", "edits"])

        hits = texts.mapInPandas(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def holds_item(text: Column, block: Broadcast, error_share: float) -> Column:
    """Whether a text holds any item of a block from :func:`item_blocks`."""

    @F.pandas_udf("boolean")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(block.value, error_share) if block.value else None
        for texts in batches:
            yield pd.Series([finder is not None and any(finder.find(normalise(t))) for t in texts], dtype=bool)

    return search(F.coalesce(text, F.lit("")))


def drop_contaminated(
    df: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    block_chars: int = 5_000_000,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``df`` in which :func:`find_items` finds nothing, filtered where they are, without a shuffle."""
    for block in item_blocks(benchmark, block_chars, item_col, item_text_col):
        df = df.where(~holds_item(F.col(text_col), block, error_share))
    return df


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of ``benchmark``, with the item; others have no row."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
