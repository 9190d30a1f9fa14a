"""Connected components of a link table, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.session import materialize


def _attach_smallest(links: DataFrame) -> DataFrame:
    """(u, v) links with the smallest node among u and its neighbours. The minimum is
    pre-aggregated, and the join back can split a node that holds many links."""
    low = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(low, "u")


def connected_components(links: DataFrame, purpose: str) -> DataFrame:
    """(id, component) for every node of ``links(a, b)``; the component is its smallest id.

    Each pass hangs the larger neighbours of every node on its smallest neighbour, then the
    smaller ones, and writes the links to the shared folder. Chains halve and stars stay, so
    the passes grow with the logarithm of the longest chain. Links with a null end and links
    of a node to itself join nothing. An empty table gives an empty result.
    """
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), purpose)
    seen = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        down = _attach_smallest(large)
        small = down.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(down.select("u", F.col("low").alias("v")))
        current = materialize(small.distinct(), purpose)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(current.select("v", "v").distinct())
