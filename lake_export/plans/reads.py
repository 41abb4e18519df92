"""Scan jobs over a lake root: whole, ranged, padded, look-back, by policy, filtered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.days import day_range_predicate
from ..functions.window import TimeWindow
from ..operators.dedupe import dedupe_rows
from ..sources import scans
from .exports import standard_window


def _path(root: str, preset: str) -> str:
    return catalog.dataset_path(root, catalog.preset(preset))


def mapping_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The whole mapping sheet, all columns as stored."""
    return scans.scan_all(spark, _path(root, "fulfillment_mapping"))


def invoices_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose day key lies in the window's days."""
    return scans.scan_range(spark, _path(root, "invoices"), standard_window(), "created_at_date")


def invoices_padded(spark: SparkSession, root: str) -> DataFrame:
    """Invoices of the window widened by one day at both ends."""
    return scans.scan_padded(spark, _path(root, "invoices"), standard_window(), "created_at_date", pad=1)


def exchange_rates_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates from seven days before the window's start to its end."""
    return scans.scan_lookback(spark, _path(root, "exchange_rates"), standard_window(), 7,
                               key="conversion_date_date")


def policy_scan_counts(spark: SparkSession, root: str,
                       presets=("fulfillment_mapping", "invoices", "payments", "refunds")) -> DataFrame:
    """Rows each dataset's scan policy keeps for the window, with one day of padding."""
    window = standard_window()
    parts = []
    for name in presets:
        spec = catalog.preset(name)
        df = scans.scan_by_policy(spark, root, spec, window, tenant="1", pad=1)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(catalog.TABLE_NAMES[name]).alias("dataset"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def refunds_across_new_year(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of 31 December 2023 to 2 January 2024 on their dashed text day key."""
    spec = catalog.preset("refunds")
    window = TimeWindow.parse("2023-12-31T00:00:00Z", "2024-01-02T00:00:00Z")
    df = scans.read_spec(spark, root, spec)
    return scans.filter_window(df, window, "refund_time_date", key_format=spec.key_format)


def tenant_one_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment log rows of tenant "1", replays included."""
    return scans.filter_tenant(scans.scan_all(spark, _path(root, "payments")), "1")


def padded_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the padded payments scan before and after the exact window filter, in one pass."""
    window = standard_window()
    padded = scans.scan_padded(spark, _path(root, "payments"), window, "created_at_date", pad=1)
    lo, hi = window.days()
    exact = day_range_predicate("created_at_date", padded.schema["created_at_date"].dataType, lo, hi)
    return padded.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(exact).alias("rows_after"))


def delivery_items_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Delivery items with replayed copies removed, each distinct row once."""
    return dedupe_rows(scans.scan_all(spark, _path(root, "delivery_items")))


def receivable_aging_declared(spark: SparkSession, root: str) -> DataFrame:
    """Receivable aging under its declared 23-column schema, with the report day appended.

    Stored columns outside the declaration (such as ``loaded_by``) are dropped.
    """
    spec = catalog.preset("aging_a")
    return scans.scan_declared(spark, catalog.dataset_path(root, spec), spec.schema, keep=[spec.scan_key])


def preset_scan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each preset resolved by name to its configured scan for the window, with rows read.

    Dated presets are scanned with their own padding; snapshots are read whole.
    """
    window = standard_window()
    parts = [scans.load_dataset(spark, root, name, window)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("preset"), F.lit(catalog.TABLE_NAMES[name]).alias("dataset"), "row_count")
             for name in catalog.PRESETS]
    return reduce(DataFrame.unionByName, parts)


def refunds_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every refunds column in stored order, as a dataset constructor hands it to an export."""
    return scans.project_all(scans.scan_all(spark, _path(root, "refunds")))
