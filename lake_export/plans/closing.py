"""Money received, charged and refunded, brought together in rupiah.

A payment's receipt is its captured row with the lowest ``change_seq``: the moment the money came in,
whatever happened to the payment later. Receipts, acquirer fees and paid refunds become items of one
shape (currency, day, amount), so they share one rate lookup. Items that lack an amount, a currency or
a rate are counted as unconverted rather than lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.days import COMPACT, day_of, text_day, utc_date
from ..operators.asof import rate_on_day
from ..operators.dedupe import latest_per_key, normalized
from .common import table
from .payments import MONEY, captured
from .sales import wholesaler_codes


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _total(condition: Column, amount: Column) -> Column:
    """The sum of ``amount`` where ``condition`` holds; 0 if there is none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment that was ever captured: ``payment_id, invoice_id, currency, day, amount``."""
    rows = table(spark, root, "payments").where(captured()).select(
        "payment_id", "change_seq", "invoice_id", normalized("currency").alias("currency"),
        utc_date(F.col("updated_at")).alias("day"), "amount")
    return latest_per_key(rows, ["payment_id"], [F.col("change_seq")]).drop("change_seq")


def fees(spark: SparkSession, root: str) -> DataFrame:
    """Every acquirer fee once: ``payment_id, currency, day, amount``."""
    rows = table(spark, root, "payment_fees").dropDuplicates(["fee_id"])
    return rows.select("payment_id", normalized("currency").alias("currency"),
                       day_of("created_at_date", rows.schema["created_at_date"].dataType).alias("day"),
                       F.col("fee_amount").alias("amount"))


def paid_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds that were paid: ``pd_booking_id, currency, day, amount``."""
    return table(spark, root, "refunds").where(normalized("refund_status") == "PAID").select(
        "pd_booking_id", normalized("currency").alias("currency"), utc_date(F.col("refund_time")).alias("day"),
        F.col("refund_amount").alias("amount"))


def in_rupiah(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """Add ``idr``: ``amount`` at the corporate rate in effect on ``day``; null if it can't be converted."""
    rated = rate_on_day(items, F.col("currency"), F.col("day"), table(spark, root, "exchange_rates"), "IDR", "Corporate")
    return rated.withColumn("idr", F.col("amount").cast("double") * F.col("rate")).drop("rate")


def monthly_close_idr(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, fees and paid refunds per month and original currency, in rupiah, with what remains."""
    kinds = {"receipt": receipts(spark, root), "fee": fees(spark, root), "refund": paid_refunds(spark, root)}
    items = None
    for kind, rows in kinds.items():
        rows = rows.select(F.lit(kind).alias("kind"), "currency", "day", F.col("amount").cast(MONEY).alias("amount"))
        items = items.unionByName(rows) if items else rows
    total = lambda kind: _total(F.col("kind") == kind, F.col("idr"))
    sums = in_rupiah(spark, root, items).groupBy(_month(F.col("day")).alias("month"), "currency").agg(
        total("receipt").alias("receipts_idr"), total("fee").alias("fees_idr"), total("refund").alias("refunds_idr"),
        F.count_if(F.col("idr").isNull()).alias("unconverted"))
    return sums.select("month", "currency", "receipts_idr", "fees_idr", "refunds_idr",
                       (F.col("receipts_idr") - F.col("fees_idr") - F.col("refunds_idr")).alias("net_idr"), "unconverted")


def _bookings(spark: SparkSession, root: str) -> DataFrame:
    """The booking of each invoice: ``invoice_id, booking_id``."""
    return table(spark, root, "invoices").select("invoice_id", "booking_id")


def booking_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's invoices, receipts and paid refunds, and whether more was refunded than paid.

    Receipts whose invoice is missing or unknown balance under the null booking. Every source first
    becomes rows of one shape, so bookings are grouped once and none is lost that only one source has.
    """
    bookings = _bookings(spark, root)
    paid = receipts(spark, root).join(bookings, "invoice_id", "left").select(
        "booking_id", F.lit("paid").alias("kind"), "currency", "day", "amount")
    refunded = paid_refunds(spark, root).select(
        F.col("pd_booking_id").alias("booking_id"), F.lit("refunded").alias("kind"), "currency", "day", "amount")
    money = in_rupiah(spark, root, paid.unionByName(refunded)).select("booking_id", "kind", "idr")
    rows = money.unionByName(bookings.select("booking_id", F.lit("invoice").alias("kind"), F.lit(0.0).alias("idr")))
    total = lambda kind: _total(F.col("kind") == kind, F.col("idr"))
    sums = rows.groupBy("booking_id").agg(
        F.count_if(F.col("kind") == "invoice").alias("invoices"), total("paid").alias("paid_idr"),
        total("refunded").alias("refunded_idr"), F.count_if(F.col("idr").isNull()).alias("unconverted"))
    return sums.withColumn("over_refunded", (F.col("unconverted") == 0) & (F.col("refunded_idr") > F.col("paid_idr") + 1))


def train_margin_by_wholesaler(spark: SparkSession, root: str) -> DataFrame:
    """Commission of train sales less acquirer fees, per purchase month and wholesaler.

    A booking's fees are shared equally by its sales lines. Lines are counted per booking, month and
    wholesaler before fees join them, so a booking of many lines joins few rows.
    """
    sales = table(spark, root, "train_sales").select(
        "pd_booking_id", normalized("fulfillment_id").alias("fid"), _month(utc_date(F.col("purchase_delivery_timestamp"))).alias("month"),
        "total_amount_idr", "provider_commission_idr")
    lines = (sales.join(wholesaler_codes(spark, root), "fid", "left").groupBy("pd_booking_id", "month", "wholesaler_code")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount_idr").alias("total"),
                  F.sum("provider_commission_idr").alias("commission"))
             .withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("pd_booking_id"))))
    of_booking = receipts(spark, root).join(_bookings(spark, root), "invoice_id").select("payment_id", "booking_id")
    charged = (in_rupiah(spark, root, fees(spark, root)).join(of_booking, "payment_id")
               .groupBy(F.col("booking_id").alias("pd_booking_id")).agg(F.sum("idr").alias("fees")))
    sums = lines.join(charged, "pd_booking_id", "left").groupBy("month", "wholesaler_code").agg(
        F.sum("lines").alias("lines"), F.sum("total").cast(MONEY).alias("total_amount_idr"),
        F.sum("commission").cast(MONEY).alias("commission_idr"),
        F.coalesce(F.sum(F.col("fees") * F.col("share")), F.lit(0.0)).alias("fees_idr"))
    return sums.withColumn("margin_idr", F.col("commission_idr").cast("double") - F.col("fees_idr"))


def customer_exposure(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """What each customer owes in rupiah: open invoices at the rates of ``as_of``, and platform loans.

    An invoice is open while its receipts fall short of it. Loans count as of the latest report day.
    """
    paid = (receipts(spark, root).where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.sum("amount").alias("paid")))
    stands = F.col("amount").isNotNull() & ~F.coalesce(normalized("status").isin("VOID", "EXPIRED"), F.lit(False))
    open_ = (table(spark, root, "invoices").where(stands).join(paid, "invoice_id", "left")
             .select("customer_id", normalized("currency").alias("currency"), F.lit(as_of).alias("day"),
                     (F.col("amount") - F.coalesce("paid", F.lit(0))).alias("amount")).where("amount > 0"))
    invoices = in_rupiah(spark, root, open_).select("customer_id", F.lit(True).alias("is_invoice"), "idr", F.lit(None).cast("long").alias("loan"))
    aging = table(spark, root, "platform_aging").withColumn("day", text_day(F.col("report_date"), COMPACT))
    last = aging.agg(F.max("day")).first()[0]
    loans = (aging.where(F.col("day") == F.lit(last)).groupBy("loan_id", "customer_id")
             .agg(F.max("outstanding_principal_amount_customer").cast("long").alias("loan")).where("loan > 0")
             .select("customer_id", F.lit(False).alias("is_invoice"), F.lit(None).cast("double").alias("idr"), "loan"))
    sums = invoices.unionByName(loans).groupBy("customer_id").agg(
        F.count_if("is_invoice").alias("open_invoices"), F.count("loan").alias("loans"),
        F.coalesce(F.sum("idr"), F.lit(0.0)).alias("invoices_idr"), F.coalesce(F.sum("loan"), F.lit(0)).alias("loans_idr"),
        F.count_if(F.col("is_invoice") & F.col("idr").isNull()).alias("unconverted"))
    return sums.select("customer_id", "open_invoices", "loans", "invoices_idr", "loans_idr",
                       (F.col("invoices_idr") + F.col("loans_idr")).alias("total_idr"), "unconverted")


def restate_closed_months(spark: SparkSession, root: str, closing_day: int = 3) -> DataFrame:
    """Receipts of each month as its books closed and as all rows tell it now, with the adjustment.

    Books close at the end of day ``closing_day`` of the next month. A receipt stood at the close if its row
    had landed by then and no earlier capture of the payment had.
    """
    log = table(spark, root, "payments")
    rows = log.where(captured()).select(
        "payment_id", "change_seq", normalized("currency").alias("currency"), "amount", utc_date(F.col("updated_at")).alias("day"),
        day_of("created_at_date", log.schema["created_at_date"].dataType).alias("landed")).dropDuplicates(["payment_id", "change_seq"])
    earlier = Window.partitionBy("payment_id").orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    close = F.date_add(F.last_day("day"), closing_day)
    seen = (rows.withColumns({"before": F.count("payment_id").over(earlier), "first_landed": F.min("landed").over(earlier)})
            .withColumns({"restated": F.col("before") == 0,
                          "closed": F.coalesce((F.col("landed") <= close) & ~F.coalesce(F.col("first_landed") <= close, F.lit(False)), F.lit(False))}))
    amount = lambda view: F.coalesce(F.sum(F.when(F.col(view), F.col("amount"))), F.lit(0)).cast(MONEY)
    sums = seen.where("restated or closed").groupBy(_month(F.col("day")).alias("month"), "currency").agg(
        F.count_if("closed").alias("closed_receipts"), F.count_if("restated").alias("restated_receipts"),
        amount("closed").alias("closed_amount"), amount("restated").alias("restated_amount"))
    return sums.withColumn("adjustment", (F.col("restated_amount") - F.col("closed_amount")).cast(MONEY))
