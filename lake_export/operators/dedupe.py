"""Replays and change logs: distinct rows and the latest row per key.

Replayed rows are exact copies, so ``distinct`` (a hash aggregate with a map-side
partial step) removes them. The latest row per key uses ``row_number() = 1``
over the key, which Spark plans with a partial per-partition group limit before
the shuffle, so only one candidate per key and input partition crosses the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal, all columns unchanged."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """For each key, the row that comes first under ``order`` (e.g. highest sequence)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def normalized(col: str, case: str = "upper") -> Column:
    """Text trimmed and case-folded, for codes that vary in case or outer spaces."""
    c = F.trim(F.col(col))
    return F.upper(c) if case == "upper" else F.lower(c)


def current_state(log: DataFrame, key: str = "payment_id", seq: str = "change_seq") -> DataFrame:
    """Collapse a change log into each key's current row (the highest sequence)."""
    return latest_per_key(log, [key], [F.col(seq).desc()])
