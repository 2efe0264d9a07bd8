"""Connected components of a graph of links between integer nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.session import materialize


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b``; order, repeats and loops don't
    matter.  Every round hangs neighbours under their smallest common node, so
    long chains shorten by half and the rounds grow with the logarithm of the
    longest one.  Each round is stored before the next.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges, "component-edges")
    before, now = None, _signature(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = materialize(wide.where("a <> b").distinct(), "component-edges")
        smallest = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(narrow.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "component-edges")
        before, now = now, _signature(edges)
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
