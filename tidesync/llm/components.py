"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it.

    With ``both_ways`` all neighbours count and the larger ones move; without, only the smaller
    neighbours count and they move together with the node itself.
    """
    ways = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both_ways:
        ways = ways.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = ways.join(least, "u")
    if both_ways:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` (links are undirected; NULL and self links are ignored).
    Returns ``node`` and ``component``, one row for each node that has a link. Alternating rounds
    of large and small stars need about log(n) rounds; the loop ends when a round changes nothing.
    Only counts reach the driver. An empty link table gives an empty result.
    """
    state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    print_of = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = state.agg(*print_of).first()
    while before[0]:
        state = stored(_star(_star(state, True), False), "links")
        after = state.agg(*print_of).first()
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
