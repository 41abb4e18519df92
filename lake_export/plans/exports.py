"""Export jobs over a lake root, for the standard window of 10 to 12 January 2024.

Each job validates the window, scans its dataset, writes one CSV into a
run-specific folder under the session's shared folder, appends the manifest row,
and returns the exported rows read back from that CSV with the source schema
(in the lossless dialect, so the returned rows equal the exported ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..catalog import TRAIN_SALES_COLUMNS
from ..functions.window import TimeWindow
from ..session import run_dir
from ..sinks import files, manifest
from ..sources import scans
from .export import ExportTarget, export_presets, export_window, exported_rows

WINDOW_START = "2024-01-10T00:00:00Z"
WINDOW_END = "2024-01-12T00:00:00Z"

# Presets exported together by the multi-dataset export, in order.
EXPORTED_PRESETS = ["exchange_rates", "invoices", "payments", "payment_fees", "delivery_items",
                    "refunds", "aging_a", "aging_b", "train_sales", "fulfillment_mapping"]


def standard_window() -> TimeWindow:
    """The window of 10 to 12 January 2024 that the export jobs use."""
    return TimeWindow.parse(WINDOW_START, WINDOW_END)


def _export_preset(spark: SparkSession, root: str, name: str, purpose: str,
                   csv_dialect: str = "lossless") -> DataFrame:
    spec = catalog.preset(name)
    window = standard_window()
    source = scans.read_spec(spark, root, spec, window.days(pad=spec.pad_days))
    padded = scans.filter_window(source, window, spec.scan_key, pad=spec.pad_days,
                                 key_format=spec.key_format)
    target = ExportTarget(run_dir(spark, purpose), "finance", catalog.TABLE_NAMES[name])
    result = export_window(padded, window, spec.scan_key, target, file_name=spec.export_name,
                           source_path=catalog.dataset_path(root, spec),
                           key_format=spec.key_format, csv_dialect=csv_dialect)
    return exported_rows(spark, result, source.schema, csv_dialect)


def export_delivery_items(spark: SparkSession, root: str) -> DataFrame:
    """Delivery items of the window on their text day key, as one CSV plus manifest."""
    return _export_preset(spark, root, "delivery_items", "export_delivery_items")


def export_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates of the window: padded scan, exact filter on the conversion day."""
    return _export_preset(spark, root, "exchange_rates", "export_exchange_rates")


def export_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of the window, read with merged schemas, filtered on the dashed day key."""
    return _export_preset(spark, root, "refunds", "export_refunds")


def export_platform_aging(spark: SparkSession, root: str) -> DataFrame:
    """The platform aging dataset of the window, read despite drifting column types."""
    return _export_preset(spark, root, "aging_b", "export_platform_aging")


def export_train_sales_columns(spark: SparkSession, root: str) -> DataFrame:
    """All periods of train sales as the 19 sales columns, in order, as one CSV."""
    spec = catalog.preset("train_sales")
    source = scans.project_columns(scans.read_spec(spark, root, spec), TRAIN_SALES_COLUMNS)
    target = ExportTarget(run_dir(spark, "export_train_sales"), "finance", "train_sales")
    result = export_window(source, None, None, target, file_name=spec.export_name,
                           source_path=catalog.dataset_path(root, spec), csv_dialect="lossless", staged=True)
    return exported_rows(spark, result, source.schema, "lossless")


def export_all_presets(spark: SparkSession, root: str) -> DataFrame:
    """Every preset exported for the window: one manifest row per preset."""
    dest = run_dir(spark, "export_presets")
    results = export_presets(spark, root, EXPORTED_PRESETS, standard_window(), dest)
    rows = [(catalog.TABLE_NAMES[name], r.rows_after, r.min_key, r.max_key) for name, r in results]
    return spark.createDataFrame(rows, "dataset string, row_count bigint, min_key string, max_key string")


def export_invoices_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Export the window's invoices and return the hand-off row appended to the ledger."""
    spec = catalog.preset("invoices")
    window = standard_window()
    source = scans.read_spec(spark, root, spec)
    scanned = scans.filter_window(source, window, spec.scan_key, pad=spec.pad_days, key_format=spec.key_format)
    target = ExportTarget(run_dir(spark, "export_manifest"), "finance", "invoices")
    export_window(scanned, window, "created_at_date", target, file_name=spec.export_name,
                  source_path=catalog.dataset_path(root, spec))
    return manifest.read_manifest(spark, target.ledger_path).select(*manifest.HANDOFF_COLUMNS)


def write_refunds_single_csv(spark: SparkSession, root: str) -> DataFrame:
    """The window's refunds as exactly one headed CSV in the default dialect, read back."""
    spec = catalog.preset("refunds")
    source = scans.read_spec(spark, root, spec)
    rows = scans.filter_window(source, standard_window(), spec.scan_key, key_format=spec.key_format)
    folder = run_dir(spark, "write_single_csv")
    files.write_single_csv(rows, folder, "default")
    return files.read_csv(spark, folder, source.schema, "default", require_single=True)


def write_delivery_items_lossless(spark: SparkSession, root: str) -> DataFrame:
    """The window's delivery items as one CSV in the lossless dialect, read back."""
    spec = catalog.preset("delivery_items")
    source = scans.read_spec(spark, root, spec)
    rows = scans.filter_window(source, standard_window(), spec.scan_key, key_format=spec.key_format)
    folder = run_dir(spark, "write_csv_lossless")
    files.write_single_csv(rows, folder, "lossless")
    return files.read_csv(spark, folder, source.schema, "lossless", require_single=True)


def verify_export(spark: SparkSession, folder: str, ledger_path: str, schema,
                  key: str, window: TimeWindow, key_format: str | None = None,
                  csv_dialect: str = "lossless") -> DataFrame:
    """Read an exported CSV back with its schema and check it against its manifest row.

    Fails when the folder does not hold exactly one CSV file.
    """
    from ..functions.days import day_key_text, day_range_predicate

    csv = files.read_csv(spark, folder, schema, csv_dialect, require_single=True)
    dtype = schema[key].dataType
    lo, hi = window.days()
    stats = csv.agg(F.count(F.lit(1)).alias("csv_rows"),
                    F.min(day_key_text(key, dtype, key_format)).alias("min_key"),
                    F.max(day_key_text(key, dtype, key_format)).alias("max_key"),
                    F.count_if(~F.coalesce(day_range_predicate(key, dtype, lo, hi, key_format),
                                           F.lit(False))).alias("outside"))
    entries = (manifest.read_manifest(spark, ledger_path)
               .where(F.col("destination_path") == folder)
               .select("row_count", "min_key", "max_key").collect())
    if len(entries) != 1:
        raise RuntimeError(f"expected one manifest row for {folder}, found {len(entries)}")
    m, s = entries[0], stats.first()
    matches = (s["csv_rows"] == m["row_count"] and s["min_key"] == m["min_key"]
               and s["max_key"] == m["max_key"] and s["outside"] == 0)
    return spark.createDataFrame(
        [(m["row_count"], s["csv_rows"], s["min_key"], s["max_key"], bool(matches))],
        "manifest_rows bigint, csv_rows bigint, min_key string, max_key string, matches boolean")


def verify_invoices_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the window's invoices (lossless) and verify the CSV against its manifest row."""
    spec = catalog.preset("invoices")
    window = standard_window()
    source = scans.read_spec(spark, root, spec)
    target = ExportTarget(run_dir(spark, "verify_export"), "finance", "invoices")
    result = export_window(scans.filter_window(source, window, spec.scan_key, pad=spec.pad_days,
                                               key_format=spec.key_format),
                           window, spec.scan_key, target, file_name=spec.export_name,
                           source_path=catalog.dataset_path(root, spec), csv_dialect="lossless")
    return verify_export(spark, result.folder, target.ledger_path, source.schema, spec.scan_key,
                         window)


def export_refunds_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of the window on their refund instant, scanned with one padded day on the day key.

    The replace key (``refund_time``) differs from the scan key (``refund_time_date``):
    the padded scan prunes by day key, and the exact filter keeps rows whose UTC
    refund day lies in the window, so rows filed under a neighbouring day key stay in.
    """
    spec = catalog.preset("refunds")
    window = standard_window()
    source = scans.read_spec(spark, root, spec)
    padded = scans.filter_window(source, window, spec.scan_key, pad=spec.pad_days, key_format=spec.key_format)
    target = ExportTarget(run_dir(spark, "export_refunds_by_time"), "finance", "refunds")
    result = export_window(padded, window, "refund_time", target, file_name=spec.export_name,
                           source_path=catalog.dataset_path(root, spec), csv_dialect="lossless")
    return exported_rows(spark, result, source.schema, "lossless")


def export_payments_month(spark: SparkSession, root: str) -> DataFrame:
    """January's payments as parallel CSV part files in one folder, read back from the folder the manifest names."""
    spec = catalog.preset("payments")
    window = TimeWindow.parse("2024-01-01T00:00:00Z", "2024-01-31T00:00:00Z")
    source = scans.read_spec(spark, root, spec)
    target = ExportTarget(run_dir(spark, "export_payments_month"), "finance", "payments")
    export_window(scans.filter_window(source, window, spec.scan_key, key_format=spec.key_format), window, spec.scan_key, target,
                  file_name=spec.export_name, source_path=catalog.dataset_path(root, spec), csv_dialect="lossless", single_file=False)
    folder = manifest.read_manifest(spark, target.ledger_path).first()["destination_path"]
    return files.read_csv(spark, folder, source.schema, "lossless")


def export_tiers(spark: SparkSession, roots: dict[str, str], window: TimeWindow, dest: str, schema_name: str,
                 table_prefix: str) -> DataFrame:
    """Export every preset from the root of its own storage tier; return the hand-off records.

    ``roots`` names the folder of each tier (``lake`` and ``warehouse``). Every parameter must be given.
    """
    named = {"lake root": roots.get("lake"), "warehouse root": roots.get("warehouse"), "destination": dest,
             "schema name": schema_name, "table prefix": table_prefix}
    empty = [name for name, value in named.items() if not (value or "").strip()]
    if empty:
        raise ValueError(f"must not be empty: {', '.join(empty)}")
    results = export_presets(spark, roots, EXPORTED_PRESETS, window, dest, csv_dialect="lossless",
                             schema_name=schema_name, table_prefix=table_prefix)
    tiers = spark.createDataFrame([(table_prefix + catalog.TABLE_NAMES[n], catalog.TABLE_NAMES[n], catalog.preset(n).tier, r.folder)
                                   for n, r in results], "table_name string, dataset string, tier string, destination_path string")
    ledger = manifest.read_manifest(spark, f"{dest.rstrip('/')}/_manifest")
    return ledger.join(F.broadcast(tiers), ["table_name", "destination_path"]).select(
        "dataset", "tier", "range_start", "range_end", "status", "schema_name", "table_name", "replace_key", "row_count")
