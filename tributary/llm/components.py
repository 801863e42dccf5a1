"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round puts the nodes in another random order, merges every node into the first of its
    neighbours and itself, and keeps only the links between merged nodes.  A constant share of the
    nodes goes in a round, so the number of rounds follows the logarithm of the largest component, also
    for long paths.  Only aggregations and joins run; no component is gathered in one place.  Links with
    a null end and links of a node to itself say nothing and are left out.
    """
    links = reliable(links.select("a", "b").where("a <> b").distinct())
    labels, turn = None, 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn += 1
        first, own = (F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("node")) for c in ("b", "a"))
        step = reliable(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.first(own), F.min(first))["node"].alias("into")))
        labels = step if labels is None else (
            labels.join(step.select(F.col("node").alias("into"), F.col("into").alias("next")), "into", "left")
            .select("node", F.coalesce("next", "into").alias("into")))
        for end in ("a", "b"):
            links = links.join(step.select(F.col("node").alias(end), "into"), end).drop(end).withColumnRenamed("into", end)
        links = reliable(links.where("a <> b").distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("into").agg(F.min(F.least("node", "into")).alias("component"))
    return labels.join(smallest, "into").select("node", "component")
