"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.plans.store import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges have ``u > v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``u``, ``v``, of one orderable type) to the smallest node it is connected with.

    Alternates large-star and small-star steps, which shorten chains by halves,
    so the rounds grow with the logarithm of the longest one. Each round is written
    to the checkpoint folder. Returns ``node`` and ``component``; repeated edges,
    loops and nulls do no harm, a node with a loop only is its own component.
    """
    edges = edges.where("u is not null and v is not null")
    loops = edges.where("u = v").select("u").distinct()
    current = materialize(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        current = materialize(_small_star(_large_star(current)))
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).unionByName(alone).groupBy(
        "node").agg(F.min("component").alias("component"))
