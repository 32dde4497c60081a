"""Connected components of a graph held as a table of links.

Works by alternating two steps until nothing changes. The *large star* hangs
every node's larger neighbours on its smallest neighbour; the *small star*
does the same with the smaller neighbours. Both keep the components intact
and end in one star around each component's smallest node. The number of
rounds grows with the logarithm of the longest path. The links of a hub, which
may be most of all, are never brought together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.tables import join_frequent, settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two bigint columns. ``component`` is the smallest node that
    can be reached. Repeated links, links in both directions and links of a
    node to itself change nothing; links with a null end are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where((a != b))
    stars = settle(stars.distinct(), "component-links")
    seen = _signature(stars)
    while True:
        stars = settle(_small_star(_large_star(stars)), "component-links")
        now = _signature(stars)
        if now == seen:
            return stars.select("node", F.col("low").alias("component"))
        seen = now


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    # every link seen from both of its ends
    both = stars.select("node", F.col("low").alias("near")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("node").alias("near"))
    )
    hubs = both.groupBy("node").agg(F.count("*").alias("n"), F.least(F.min("near"), F.col("node")).alias("hub"))
    return (
        join_frequent(both, settle(hubs, "component-hubs"), "node")
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("node"), F.col("hub").alias("low"))
    )


def _small_star(stars: DataFrame) -> DataFrame:
    stars = settle(stars, "component-stars")
    hubs = stars.groupBy("node").agg(F.count("*").alias("n"), F.min("low").alias("hub"))
    return (
        join_frequent(stars, settle(hubs, "component-hubs"), "node")
        .select(F.explode(F.array(F.struct("node", "hub"), F.struct(F.col("low").alias("node"), "hub"))).alias("link"))
        .select("link.node", F.col("link.hub").alias("low"))
        .where(F.col("node") != F.col("low"))
        .distinct()
    )
