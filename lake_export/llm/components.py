"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node next to ``u``: the larger ones, or the smaller."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lows = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    side = both.where(F.col("v") > F.col("u") if larger else F.col("v") < F.col("u"))
    moved = side.join(lows, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger:
        moved = moved.unionByName(lows.select("u", F.col("low").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``u``, ``v``): the smallest node reachable.

    Alternates between hanging larger neighbours and smaller neighbours under the smallest
    one, until nothing moves; the rounds grow with the logarithm of the longest path. Each
    round is written to the shared folder. Nodes are of any type that sorts.
    """
    edges = written(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), "edges")
    state = None
    while True:
        edges = written(_stars(_stars(edges, larger=True), larger=False), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
