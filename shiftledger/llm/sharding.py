"""Splitting a corpus into shards of nearly equal bytes with a k-d tree over its metadata.

A node of the tree splits at the weighted median (for uneven shard counts the
matching quantile) of the metadata dimension in which its documents spread
widest.  Documents that are alike in metadata therefore share shards.  The
medians come from distributed histograms, and the finished tree is a column
expression.  Large groups of equal texts, of which there are only so many per
shard, are placed whole on the driver; the cuts between all others make up for
their sizes.
"""

import heapq
import math
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize
from shiftledger.sources.tables import read_table

# Positions along a dimension: the coordinate in the upper bits, a hash that
# splits documents with equal coordinates in the lower ones.
COORDINATE_BITS = HASH_BITS = 24
BIN_BITS = 10


@dataclass(frozen=True)
class Large:
    """A point that is placed whole: its key, weight and position in each dimension."""

    key: tuple
    weight: int
    positions: tuple


@dataclass
class Node:
    """A node of the tree: a leaf while ``cut`` is None."""

    shards: int
    first: int
    dimension: int = 0
    cut: int | None = None
    below: "Node | None" = None
    above: "Node | None" = None
    large: list["Large"] = field(default_factory=list)
    large_below: list["Large"] = field(default_factory=list)

    def leaves(self) -> list["Node"]:
        return [self] if self.cut is None else self.below.leaves() + self.above.leaves()

    def shard(self, positions: list[Column]) -> Column:
        """First shard number of the leaf that a row falls into."""
        if self.cut is None:
            return F.lit(self.first)
        side = positions[self.dimension] < self.cut
        return F.when(side, self.below.shard(positions)).otherwise(self.above.shard(positions))


def coordinate(df: DataFrame, column: str) -> Column:
    """An order-preserving number for a metadata value, NULL giving 0; text as it is, marked to tell NULL from empty."""
    if df.schema[column].dataType.simpleString() == "string":
        return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
    value = F.col(column).cast("double")
    return F.coalesce(F.signum(value) * F.log2(F.abs(value) + 1), F.lit(0.0))


def place_texts(rows: DataFrame, column: str) -> DataFrame:
    """Replace the text in ``column`` by the share of all bytes that lies before it in sort order, half its own included.

    The values are counted first and summed up in sorted ranges, so that even
    very many distinct ones never meet in one task.
    """
    values = rows.groupBy(column).agg(F.sum("size").alias("bytes"), F.count("*").alias("with_value"))
    values = materialize(values.repartitionByRange(column).withColumn("range", F.spark_partition_id()), "shard-values")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("range").agg(F.sum("bytes").alias("in_range"))
    ranges = ranges.select("range", F.coalesce(F.sum("in_range").over(before(Window.orderBy("range"))), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum("bytes").over(before(Window.partitionBy("range").orderBy(column))), F.lit(0))
    total = values.agg(F.sum("bytes")).first()[0] or 1
    places = values.withColumn("within", within).join(F.broadcast(ranges), "range")
    places = places.select(column, "with_value", ((F.col("earlier") + F.col("within") + F.col("bytes") / 2) / total).alias("place"))
    placed = join_groups(rows, materialize(places, "shard-places"), column, "with_value")
    return placed.withColumn(column, F.col("place")).drop("place", "with_value")


def _packed(large: list[Large], shards: int) -> list[list[Large]]:
    """Large points by shard, each put where the least weight is, the heaviest first."""
    packed, loads = [[] for _ in range(shards)], [(0, i) for i in range(shards)]
    for point in sorted(large, key=lambda p: (-p.weight, p.key)):
        load, i = heapq.heappop(loads)
        packed[i].append(point)
        heapq.heappush(loads, (load + point.weight, i))
    return packed


def _fullest(large: list[Large], shards: int) -> int:
    return max(sum(p.weight for p in shard) for shard in _packed(large, shards))


def split_large(large: list[Large], shards: int, dimension: int, room: float) -> list[Large]:
    """The large points that go to the lower half of the shards.

    They are cut along the dimension near their own quantile, where both sides
    then fit into shards of size ``room``.  Where no such cut is near, they
    are packed by weight alone.
    """
    half = shards // 2
    ordered = sorted(large, key=lambda p: (p.positions[dimension], p.key))
    below = [0, *accumulate(p.weight for p in ordered)]
    goal = below[-1] * half / shards
    for cut in sorted(range(len(below)), key=lambda i: abs(below[i] - goal))[:16]:
        if _fullest(ordered[:cut], half) <= room and _fullest(ordered[cut:], shards - half) <= room:
            return ordered[:cut]
    return [p for shard in _packed(large, shards)[:half] for p in shard]


def _quantiles(points: DataFrame, leaf: Column, positions: list[Column], nodes: list[Node], close: float) -> None:
    """Set each node's cut so that its shards below get their share of the weight, within ``close``.

    What the node's large points weigh on either side counts towards the shares.
    """
    key = F.element_at(F.create_map(*(F.lit(x) for n in nodes for x in (n.first, n.dimension))), leaf)
    position = F.element_at(F.array(*positions), key + 1)
    ranged = points.select(leaf.alias("leaf"), position.alias("position"), "weight")
    shift = COORDINATE_BITS + HASH_BITS - BIN_BITS
    low = {n.first: 0 for n in nodes}
    left, open_nodes = {}, list(nodes)
    while open_nodes:
        start = F.element_at(F.create_map(*(F.lit(x) for n in open_nodes for x in (n.first, low[n.first]))), F.col("leaf"))
        bins = (
            ranged.where(F.col("leaf").isin([n.first for n in open_nodes]))
            .withColumn("bin", F.floor((F.col("position") - start) / F.lit(1 << shift)))
            .where(F.col("bin").between(0, (1 << BIN_BITS) - 1))
            .groupBy("leaf", "bin")
            .agg(F.sum("weight").alias("weight"))
            .collect()
        )
        still = []
        for n in open_nodes:
            own = sorted((r.bin, r.weight) for r in bins if r.leaf == n.first)
            if n.first not in left:
                small = sum(w for _, w in own)
                share = (small + sum(p.weight for p in n.large)) * (n.shards // 2) / n.shards
                left[n.first] = min(max(0, share - sum(p.weight for p in n.large_below)), small)
            goal = left[n.first]
            for at, weight in own:
                if goal <= weight or at == own[-1][0]:
                    break
                goal -= weight
            inside = low[n.first] + (at << shift)
            if shift > 0 and min(goal, weight - goal) > close:
                low[n.first], left[n.first] = inside, goal
                still.append(n)
            else:
                n.cut = inside if goal < weight / 2 else inside + (1 << shift)
        open_nodes, shift = still, max(0, shift - BIN_BITS)


def build_tree(points: DataFrame, dimensions: int, shards: int, portion: float, room: float) -> tuple[Node, list[Column]]:
    """Split ``points`` (``x0``, ``x1``..., ``weight``, ``tie``) into ``shards`` leaves of equal weight.

    Points heavier than ``portion`` are found in their leaf's ``large``; the
    tree's cuts place all others.  ``room`` is the size of a shard.
    """
    ends = points.agg(*(f(f"x{i}").alias(f"{g}{i}") for i in range(dimensions) for g, f in (("min", F.min), ("max", F.max)))).first()
    scaled = []
    for i in range(dimensions):
        span = ((ends[f"max{i}"] or 0) - (ends[f"min{i}"] or 0)) or 1
        scaled.append((F.col(f"x{i}") - (ends[f"min{i}"] or 0)) / span)
    tie = F.pmod(F.col("tie"), F.lit(1 << HASH_BITS))
    positions = [F.floor(x * ((1 << COORDINATE_BITS) - 1)) * (1 << HASH_BITS) + tie for x in scaled]
    large = points.where(F.col("weight") > portion).select("text_key", "portion", "weight", F.array(*positions).alias("at")).collect()
    root = Node(shards, 0, large=[Large((r.text_key, r.portion), r.weight, tuple(r.at)) for r in large])
    points = points.where(F.col("weight") <= portion)
    while nodes := [n for n in root.leaves() if n.shards > 1]:
        leaf = root.shard(positions)
        spread = {
            r.leaf: r
            for r in points.groupBy(leaf.alias("leaf"))
            .agg(*((F.max(x) - F.min(x)).alias(f"w{i}") for i, x in enumerate(scaled)))
            .collect()
        }
        for n in nodes:
            if n.first in spread:
                n.dimension = max(range(dimensions), key=lambda i: spread[n.first][f"w{i}"])
            n.large_below = split_large(n.large, n.shards, n.dimension, room)
        filled = [n for n in nodes if n.first in spread]
        if filled:
            _quantiles(points, leaf, positions, filled, portion / 10)
        for n in nodes:
            n.cut = 0 if n.cut is None else n.cut
            half = n.shards // 2
            below = {p.key for p in n.large_below}
            n.below = Node(half, n.first, large=n.large_below)
            n.above = Node(n.shards - half, n.first + half, large=[p for p in n.large if p.key not in below])
    return root, positions


def assign_shards(
    df: DataFrame,
    shards: int,
    dimensions: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 8,
    tolerance: float = 0.01,
    rows_per_numbering_task: int = 100_000,
) -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes.

    A row's size is its text's UTF-8 bytes (NULL: none) plus ``row_overhead``.
    Equal texts go to one shard; only where no shard can hold them are they
    dealt out, in portions of ``tolerance`` of a shard.  A NULL text counts as
    empty.  NULL metadata sorts first; repeated rows are placed like others.  Returns the id, ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).
    """
    raw = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    rows = materialize(
        df.select(
            F.col(id_col),
            (F.length(raw) + row_overhead).cast("bigint").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.xxhash64(raw).alias("text_key"),
            *(coordinate(df, c).alias(f"x{i}") for i, c in enumerate(dimensions)),
        ),
        "shard-rows",
    )
    xs = [f"x{i}" for i in range(len(dimensions))]
    for x in xs:
        if rows.schema[x].dataType.simpleString() == "string":
            rows = materialize(place_texts(rows, x), "shard-rows")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"), *(F.min(x).alias(x) for x in xs))
    groups = materialize(groups, "shard-groups")
    totals = groups.agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("rows")).first()
    room = (totals.bytes or 0) / shards
    portion = max(1.0, room * tolerance)
    portions = F.when(F.col("bytes") > room, F.ceil(F.col("bytes") / portion)).otherwise(1)
    dealt = join_groups(rows.drop(*xs), groups.withColumn("portions", portions), "text_key", "copies")
    dealt = dealt.withColumn("portion", F.pmod(F.xxhash64(id_col), F.col("portions")))
    points = materialize(
        dealt.groupBy("text_key", "portion").agg(F.sum("size").alias("weight"), *(F.first(x).alias(x) for x in xs))
        .withColumn("tie", F.xxhash64("text_key", "portion")),
        "shard-points",
    )
    tree, positions = build_tree(points, len(xs), shards, portion, room)
    homes = df.sparkSession.createDataFrame(
        [(*p.key, n.first) for n in tree.leaves() for p in n.large], "text_key bigint, portion bigint, home int"
    )
    # a portion's rows share its coordinates, so the tree places rows directly
    placed = (
        dealt.withColumns({"tie": F.xxhash64("text_key", "portion"), "key": F.struct("text_key", "portion")})
        .join(F.broadcast(homes.select(F.struct("text_key", "portion").alias("key"), "home")), "key", "left")
        .select(id_col, "size", "text_crc32", F.coalesce("home", tree.shard(positions)).alias("shard"))
    )
    return number_slots(placed, id_col, math.ceil((totals.rows or 0) / shards / rows_per_numbering_task))


def number_slots(placed: DataFrame, id_col: str, tasks_per_shard: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, a shard being numbered by several tasks."""
    placed = materialize(placed.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(max(1, tasks_per_shard)))), "shard-placed")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_col))
    return (
        placed.withColumn("own", own)
        .join(offsets, ["shard", "part"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("own") - 1).alias("slot"))
    )


def write_shards(df: DataFrame, placement: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``df`` under ``path``, one ``shard=n`` folder per shard, which must not exist yet."""
    df.join(placement.select(id_col, "shard"), id_col).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, split by source, language and length."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 24, ["source", "lang", "n_chars"])
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
