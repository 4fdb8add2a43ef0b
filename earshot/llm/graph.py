"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import reuse


def _stars(pairs: DataFrame) -> DataFrame:
    """Distinct (node, lower) pairs with node > lower."""
    return pairs.filter("node > lower").distinct()


def _step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star contraction.

    Minima come from partial aggregation and are joined back, so a node with
    very many neighbours is reduced before the exchange and its join can be
    split.
    """
    both = edges.unionByName(edges.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
    least = both.groupBy("node").agg(F.least(F.min("lower"), F.col("node")).alias("m"))
    large = _stars(both.filter("lower > node").join(least, "node")
                   .select(F.col("lower").alias("node"), F.col("m").alias("lower"))
                   .unionByName(least.select("node", F.col("m").alias("lower"))))
    least = large.groupBy("node").agg(F.min("lower").alias("m"))
    return _stars(large.join(least, "node").select(F.col("lower").alias("node"), F.col("m").alias("lower"))
                  .unionByName(least.select("node", F.col("m").alias("lower"))))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    Links may repeat, point either way or join a node with itself; a link with
    a null end is ignored. No links give an empty table. Every round ends in a
    reliable checkpoint, so lineage stays short and lost executors cost one
    round at most.
    """
    edges = reuse(_stars(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"))
                         .filter(F.col(a).isNotNull() & F.col(b).isNotNull())))
    seal = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "lower")), F.sum(F.hash("node", "lower")))
    before, now = None, edges.agg(seal.alias("s")).first()["s"]
    while now != before:
        edges = reuse(_step(edges))
        before, now = now, edges.agg(seal.alias("s")).first()["s"]
    return edges.select("node", F.col("lower").alias("component")).unionByName(
        edges.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct())
