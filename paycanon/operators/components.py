"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.intermediate import write_shared


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` holds two columns of one orderable type; direction, repeated edges,
    loops and nulls do not matter.  Returns ``node`` and ``component``.  Alternating
    large-star and small-star steps rewire each node to the smallest neighbour it
    knows, so the rounds grow with the logarithm of the graph, not its diameter.
    A node's neighbours are never gathered: a hub costs one partial minimum and a
    join that adaptive execution can split.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = write_shared(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    seen = _fingerprint(links)
    while True:
        links = write_shared(_small_star(_large_star(links)), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select("low").distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return (
        both.where("next > node").join(least, "node")
        .select(F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sums: equal exactly when the links are (up to hash collisions)."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(
        F.count("*"), F.sum(F.shiftrightunsigned(mixed, 32)), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF)))
    ).first())
