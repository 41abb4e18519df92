"""Pairs of inclusive day ranges that overlap, within a group.

Each overlapping pair is found exactly once, at its first shared day: that day
is the later of the two starts, so one range is exploded into its days and
joined on ``(group, day)`` with the other ranges' start days. The join emits
only pairs that truly overlap, never all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.days import day_sequence


def overlapping_pairs(ranges: DataFrame, group: str, rid: str, lo: str, hi: str) -> DataFrame:
    """``group, <rid>_a, <rid>_b, overlap_days`` for ranges sharing at least one day.

    ``lo``/``hi`` are inclusive ``date`` columns; ``<rid>_a < <rid>_b``.
    """
    r = ranges.select(F.col(group).alias("g"), F.col(rid).alias("id"),
                      F.col(lo).alias("lo"), F.col(hi).alias("hi")).where(F.col("lo") <= F.col("hi"))
    a = r.select("g", F.col("id").alias("id_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"),
                 F.explode(day_sequence(F.col("lo"), F.col("hi"))).alias("day"))
    b = r.select("g", F.col("id").alias("id_b"), F.col("lo").alias("day"), F.col("hi").alias("hi_b"))
    m = a.join(b, ["g", "day"]).where(
        (F.col("id_a") != F.col("id_b"))
        & ((F.col("lo_a") < F.col("day")) | (F.col("id_a") < F.col("id_b"))))
    shared = F.datediff(F.least(F.col("hi_a"), F.col("hi_b")), F.col("day")) + 1
    return m.select(F.col("g").alias(group),
                    F.least("id_a", "id_b").alias(f"{rid}_a"),
                    F.greatest("id_a", "id_b").alias(f"{rid}_b"),
                    shared.cast("int").alias("overlap_days"))
