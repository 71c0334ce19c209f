"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from epiframe.llm.common import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_on_smallest(pairs: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours to the smallest node of its neighbourhood.

    ``pairs`` holds (node, other); the smallest is found with a map-side
    combined minimum, so a node with very many neighbours is never gathered.
    """
    smallest = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("top"))
    return (pairs.where(keep).join(smallest, "node")
            .select(F.col("other").alias("a"), F.col("top").alias("b")).where("a <> b"))


def connected_components(links: DataFrame, kind: str) -> DataFrame:
    """The component of every node that has a link: (node, component), the smallest node reachable.

    ``links`` has the columns a and b of one ordered type; direction, repeats
    and links from a node to itself do not matter. Alternates two steps until
    nothing changes: hang larger neighbours on the smallest neighbour, then
    smaller ones. The number of rounds grows with the logarithm of the
    longest chain. Each round is stored, which cuts the lineage.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{kind}-links")
    before = _signature(edges)
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        larger = _hang_on_smallest(both, "other > node").distinct()
        down = larger.select(F.col("a").alias("node"), F.col("b").alias("other"))
        tops = down.groupBy("node").agg(F.min("other").alias("top"))
        smaller = (down.join(tops, "node").where("other <> top")
                   .select(F.col("other").alias("a"), F.col("top").alias("b"))
                   .union(tops.select(F.col("node").alias("a"), F.col("top").alias("b"))).distinct())
        edges = stored(smaller, f"{kind}-round")
        after = _signature(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
