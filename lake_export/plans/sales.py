"""Train sales, the hand-kept fulfillment mapping sheet, and refunds matched to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import TRAIN_SALES_COLUMNS
from ..functions.days import expand_days
from ..operators.dedupe import latest_per_key, normalized
from ..session import broadcast_if_small
from ..sources.scans import project_columns
from .common import table

MONEY = "decimal(28,2)"


def train_sales_columns(spark: SparkSession, root: str) -> DataFrame:
    """The 19 sales columns, in their fixed order, from all periods."""
    return project_columns(table(spark, root, "train_sales"), TRAIN_SALES_COLUMNS)


def train_sales_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, passengers and amounts per purchase day and locale."""
    ts = table(spark, root, "train_sales")
    return (ts.groupBy("purchase_delivery_timestamp_date", "locale")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("pax_quantity").cast("bigint").alias("pax"),
                   F.sum("total_amount_idr").cast(MONEY).alias("total_amount_idr"),
                   F.sum("provider_commission_idr").cast(MONEY).alias("provider_commission_idr")))


def _mapping(spark: SparkSession, root: str) -> DataFrame:
    sheet = table(spark, root, "fulfillment_map").withColumn("fid", normalized("fulfillment_id"))
    return sheet


def fulfillment_map_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalised fulfillment id, from its last sheet row, with conflicts flagged."""
    sheet = _mapping(spark, root)
    last = F.max_by(F.struct(F.trim("wholesaler_code").alias("c"), F.trim("wholesaler_name").alias("n")),
                    F.col("sheet_row"))
    agg = sheet.groupBy("fid").agg(last.alias("last"), F.count(F.lit(1)).alias("entries"),
                                   F.count_distinct("wholesaler_code").alias("codes"))
    return agg.select(F.col("fid").alias("fulfillment_id"), F.col("last.c").alias("wholesaler_code"),
                      F.col("last.n").alias("wholesaler_name"), "entries",
                      (F.col("codes") > 1).alias("conflict"))


def wholesaler_codes(spark: SparkSession, root: str) -> DataFrame:
    """The wholesaler of each normalised fulfillment id (``fid``), from its last sheet row; broadcast if small."""
    sheet = _mapping(spark, root)
    return broadcast_if_small(latest_per_key(sheet, ["fid"], [F.col("sheet_row").desc()]).select("fid", "wholesaler_code"))


def sales_by_wholesaler(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and amounts per wholesaler reached through the mapping sheet.

    Lines whose id maps to nothing form one row with a NULL code.
    """
    mapping = wholesaler_codes(spark, root)
    sales = table(spark, root, "train_sales").select(normalized("fulfillment_id").alias("fid"),
                                                      "total_amount_idr")
    return (sales.join(mapping, "fid", "left").groupBy("wholesaler_code")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("total_amount_idr").cast(MONEY).alias("total_amount_idr")))


def refund_sales_match(spark: SparkSession, root: str) -> DataFrame:
    """Each refund with the number and total of the sales lines of its booking.

    Sales are aggregated per booking before the join, so each side shuffles once
    and the join is one-to-one.
    """
    per_booking = (table(spark, root, "train_sales").groupBy("pd_booking_id")
                   .agg(F.count(F.lit(1)).alias("sales_lines"),
                        F.sum("total_amount_idr").cast(MONEY).alias("sales_total_idr")))
    refunds = table(spark, root, "refunds").select("refund_id", "pd_booking_id")
    joined = refunds.join(per_booking, "pd_booking_id", "left")
    return joined.select("refund_id", F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines"),
                         "sales_total_idr")


def sales_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales line and UTC day from purchase delivery to non-refundable date."""
    ts = table(spark, root, "train_sales")
    return expand_days(ts, "purchase_delivery_timestamp", "non_refundable_date", "day",
                       keep=["sales_line_id"])


def refund_filing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each refund id, its filings, and the first way in which refund and filings disagree."""
    refunds = table(spark, root, "refunds").select(
        "refund_id", F.lit(True).alias("known"), F.coalesce(normalized("refund_status") == "PAID", F.lit(False)).alias("paid"),
        F.col("refund_amount").alias("amount"), normalized("currency").alias("currency"))
    filings = table(spark, root, "refund_filings").select(
        "refund_id", F.lit(True).alias("filed"), F.coalesce(normalized("refund_status") == "PAID", F.lit(False)).alias("filed_paid"),
        F.col("refund_amount").alias("filed_amount"), normalized("currency").alias("filed_currency"))
    same = F.col("amount").eqNullSafe(F.col("filed_amount")) & F.col("currency").eqNullSafe(F.col("filed_currency"))
    sums = refunds.join(filings, "refund_id", "full").groupBy("refund_id").agg(
        F.count("filed").alias("filings"), F.count_if("filed_paid").alias("paid_filings"),
        F.count("known").alias("known"), F.coalesce(F.bool_or("paid"), F.lit(False)).alias("paid"), F.count_if(~same).alias("differing"))
    outcome = (F.when(F.col("known") == 0, "unknown_refund").when(F.col("filings") == 0, "not_filed")
               .when(F.col("paid_filings") > 1, "paid_twice").when(F.col("paid") != (F.col("paid_filings") > 0), "status_differs")
               .when(F.col("differing") > 0, "amount_differs").otherwise("agrees"))
    return sums.select("refund_id", "filings", "paid_filings", outcome.alias("outcome"))
