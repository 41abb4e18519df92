"""Exchange rates: gap-free daily rates, corrected entries, and refunds converted to rupiah."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import day_of, utc_date
from ..operators.asof import best_rate_per_day, carry_forward_days, rate_on_day
from ..operators.dedupe import normalized
from .common import table

SPAN_FIRST = dt.date(2023, 10, 1)
SPAN_LAST = dt.date(2024, 3, 31)


def exchange_rate_daily_asof(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                             last: dt.date = SPAN_LAST) -> DataFrame:
    """One rate per currency pair, type and calendar day, carrying the last known rate."""
    best = best_rate_per_day(table(spark, root, "exchange_rates"))
    groups = ["from_currency", "to_currency", "conversion_type"]
    return carry_forward_days(best, groups, first, last).select(*groups, "day", "conversion_rate", "rate_day")


def refund_amounts_idr(spark: SparkSession, root: str) -> DataFrame:
    """Each refund in rupiah at the corporate rate in effect on its UTC day."""
    refunds = table(spark, root, "refunds").select("refund_id", "refund_amount", "currency", "refund_time")
    rates = table(spark, root, "exchange_rates")
    with_rate = rate_on_day(refunds, normalized("currency"), utc_date(F.col("refund_time")), rates,
                            to_currency="IDR", conversion_type="Corporate")
    rate = F.when(F.col("currency").isNotNull(), F.col("rate"))
    return with_rate.select("refund_id", rate.alias("rate"),
                            (F.col("refund_amount").cast("double") * rate).alias("refund_amount_idr"))


def exchange_rate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rate days entered more than once per pair and type: the first and the corrected rate.

    Codes are trimmed and upper-cased. The corrected rate is the one with the latest
    ``last_update_date`` (then the highest ``rate_id``), as the daily rate table uses;
    the superseded rate is the earliest entry's. Entries without a rate correct nothing.
    """
    rates = table(spark, root, "exchange_rates").where(F.col("conversion_rate").isNotNull())
    day_type = rates.schema["conversion_date_date"].dataType
    keyed = rates.select(normalized("from_currency").alias("from_currency"),
                         normalized("to_currency").alias("to_currency"), "conversion_type",
                         day_of("conversion_date_date", day_type).alias("conversion_day"),
                         "conversion_rate", "last_update_date", "rate_id")
    order = F.struct("last_update_date", "rate_id")
    groups = ["from_currency", "to_currency", "conversion_type", "conversion_day"]
    agg = keyed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min_by("conversion_rate", order).alias("superseded_rate"),
        F.max_by("conversion_rate", order).alias("corrected_rate"))
    return agg.where(F.col("entries") > 1)
