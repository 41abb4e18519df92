"""As-of lookups against a daily table of rates.

Spark has no as-of join. Rates change at most daily, so the lookup is turned into
an equi-join: a gap-free table with one row per group and calendar day carries
the last known rate over missing days, and facts join it on (group, day). The
daily table grows with the number of groups times days, not with the facts, and
is broadcast only after its row count has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.days import day_of, day_sequence
from ..session import broadcast_if_small
from .dedupe import latest_per_key, normalized


def best_rate_per_day(rates: DataFrame) -> DataFrame:
    """One rate per (from, to, type, day): the latest update, then the highest rate id.

    Codes are trimmed and upper-cased; rows without a rate are ignored.
    """
    day_type = rates.schema["conversion_date_date"].dataType
    clean = (rates.where(F.col("conversion_rate").isNotNull())
             .select(normalized("from_currency").alias("from_currency"),
                     normalized("to_currency").alias("to_currency"),
                     F.col("conversion_type"),
                     day_of("conversion_date_date", day_type).alias("rate_day"),
                     "conversion_rate", "last_update_date", "rate_id")
             .where(F.col("rate_day").isNotNull()))
    best = latest_per_key(clean, ["from_currency", "to_currency", "conversion_type", "rate_day"],
                          [F.col("last_update_date").desc(), F.col("rate_id").desc()])
    return best.select("from_currency", "to_currency", "conversion_type", "rate_day", "conversion_rate")


def carry_forward_days(best: DataFrame, groups: list[str], first_day: dt.date | Column,
                       last_day: dt.date | Column) -> DataFrame:
    """Gap-free daily rows from each rate day until the next one, within the span.

    Output: ``groups``, ``day``, ``conversion_rate``, ``rate_day``. Days before a
    group's first rate have no row.
    """
    lo = first_day if isinstance(first_day, Column) else F.lit(first_day)
    hi = last_day if isinstance(last_day, Column) else F.lit(last_day)
    w = Window.partitionBy(*groups).orderBy("rate_day")
    nxt = F.lead("rate_day").over(w)
    spans = best.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), hi))
    days = day_sequence(F.greatest(F.col("rate_day"), lo), F.least(F.col("_until"), hi))
    return spans.select(*groups, F.explode(days).alias("day"), "conversion_rate", "rate_day")


def rate_on_day(facts: DataFrame, currency: Column, day: Column, rates: DataFrame,
                to_currency: str, conversion_type: str, same_currency_rate: float = 1.0) -> DataFrame:
    """Add ``rate``: the rate from ``currency`` to ``to_currency`` in effect on ``day``.

    In effect means the latest rate day on or before ``day`` (corrections resolved by
    :func:`best_rate_per_day`). Facts in ``to_currency`` get ``same_currency_rate``.
    Facts after the last rate day use the last rate; facts before the first get NULL.
    """
    best = (best_rate_per_day(rates)
            .where((F.col("to_currency") == to_currency)
                   & (F.col("conversion_type") == conversion_type))
            .select(F.col("from_currency").alias("_cur"), "rate_day", "conversion_rate"))
    span = best.agg(F.min("rate_day").alias("lo"), F.max("rate_day").alias("hi")).first()
    if span["lo"] is None:
        return facts.withColumn("rate", F.when(currency == to_currency, F.lit(same_currency_rate)))
    grid = carry_forward_days(best, ["_cur"], span["lo"], span["hi"]) \
        .select("_cur", F.col("day").alias("_day"), F.col("conversion_rate").alias("_rate"))
    grid = broadcast_if_small(grid)
    keyed = facts.withColumn("_cur_key", currency).withColumn(
        "_day_key", F.least(day, F.lit(span["hi"])))
    joined = keyed.join(grid, (F.col("_cur_key") == F.col("_cur")) & (F.col("_day_key") == F.col("_day")),
                        "left")
    rate = F.when(F.col("_cur_key") == to_currency, F.lit(same_currency_rate)) \
            .otherwise(F.col("_rate"))
    return joined.withColumn("rate", F.when(day.isNotNull(), rate)) \
                 .drop("_cur", "_day", "_rate", "_cur_key", "_day_key")
