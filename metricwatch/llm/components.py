"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored


def _fingerprint(edges: DataFrame) -> Row:
    """Count and hash sum of links, equal for equal tables in any order."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each node of ``links`` (columns ``a`` and ``b``, longs).

    Returns ``id`` and ``component`` for every node that has a link. Each
    round points nodes at the smallest id among their neighbours, first for
    larger neighbours and then for smaller ones, until the links form stars;
    the number of rounds grows with the logarithm of the longest chain. A
    round turns each link into one other, so their number never grows.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), "links")
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).repartition("a")
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        # The link to the smallest neighbour stays; any other neighbour is linked with that one instead.
        inward = outward.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")
        )
        edges = stored(inward, "links")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("component"))
    return stored(nodes.distinct(), "groups")
