"""Window exports: scan, count, filter, write one CSV, record the hand-off.

One export is one pass over the source. The row counts before and after the
window filter are gathered by ``DataFrame.observe`` during the CSV write, so no
separate counting action reads the source again.
The "before" observation sits after the dataset's own (padded) range filter so
that the filter still reaches the Parquet scan.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import catalog
from ..functions.days import day_key_text
from ..functions.window import TimeWindow
from ..sinks import files, manifest
from ..sources import scans


@dataclass(frozen=True)
class ExportTarget:
    """Where exports land: ``<root>/<schema>/<table>/<run folder>/csv`` plus a ledger."""

    root: str
    schema_name: str
    table_name: str
    ledger: str | None = None

    def __post_init__(self) -> None:
        for field_name in ("root", "schema_name", "table_name"):
            if not (getattr(self, field_name) or "").strip():
                raise ValueError(f"export target {field_name} must not be empty")

    @property
    def ledger_path(self) -> str:
        return self.ledger or f"{self.root.rstrip('/')}/_manifest"


@dataclass(frozen=True)
class ExportResult:
    folder: str
    csv_file: str
    rows_before: int
    rows_after: int
    min_key: str | None
    max_key: str | None
    manifest: tuple
    line_breaks: bool = True


def run_folder(target: ExportTarget, window: TimeWindow | None, file_name: str, run_id: str) -> str:
    """``<root>/<schema>/<table>/<start>_<end>_<name>_<run>/csv``, with colon-free instants."""
    span = window.folder_name() if window is not None else "all"
    return (f"{target.root.rstrip('/')}/{target.schema_name}/{target.table_name}/"
            f"{span}_{file_name.replace('/', '_')}_{run_id}/csv")


def _holds_line_breaks(df: DataFrame) -> Column:
    """Aggregate that is true when a text value of ``df`` holds a line break."""
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return F.bool_or(reduce(or_, [c.contains("\n") | c.contains("\r") for c in texts], F.lit(False)))


def export_window(df: DataFrame, window: TimeWindow | None, replace_key: str | None,
                  target: ExportTarget, *, file_name: str, source_path: str,
                  run_id: str | None = None, key_format: str | None = None,
                  csv_dialect: str = "default", request_id: int | None = None,
                  single_file: bool = True, staged: bool = False) -> ExportResult:
    """Filter ``df`` to the window on ``replace_key``, write one CSV, append the manifest.

    ``df`` is the dataset as scanned (possibly padded). With no window or no key the
    whole frame is exported. An empty result is still written (header only) and
    recorded. A failed write raises and records nothing. ``single_file=False`` writes
    the CSV as parallel part files for results too large for one writer task;
    ``csv_file`` is then the folder. ``staged`` writes a parallel Parquet copy first
    (see :func:`lake_export.sinks.files.write_single_csv`).
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    spark = df.sparkSession
    before, after = Observation("rows_before"), Observation("rows_after")
    # The ledger's counts are taken behind the shuffle into the writer: a map stage that runs
    # again after a lost executor would count its rows twice.
    gathered = (lambda df: df.repartition(1)) if single_file and not staged else (lambda df: df)
    breaks = _holds_line_breaks(df).alias("breaks")
    scanned = df.observe(before, F.count(F.lit(1)).alias("n"))
    if window is not None and replace_key is not None:
        key_type = df.schema[replace_key].dataType
        exported = scans.filter_window(scanned, window, replace_key, key_format=key_format)
        key_text = day_key_text(replace_key, key_type, key_format)
        exported = gathered(exported).observe(after, F.count(F.lit(1)).alias("n"),
                                    F.min(key_text).alias("lo"), F.max(key_text).alias("hi"), breaks)
    else:
        exported = gathered(scanned).observe(after, F.count(F.lit(1)).alias("n"),
                                   F.lit(None).cast("string").alias("lo"),
                                   F.lit(None).cast("string").alias("hi"), breaks)
    folder = run_folder(target, window, file_name, run_id)
    if single_file:
        csv_file = files.write_single_csv(exported, folder, csv_dialect, staged=staged, gathered=not staged)
    else:
        files.write_csv(exported, folder, csv_dialect, single_file=False)
        csv_file = folder
    b, a = before.get, after.get
    row = manifest.manifest_row(
        job_id=run_id, source_path=source_path,
        range_start=window.start if window else None, range_end=window.end if window else None,
        schema_name=target.schema_name, table_name=target.table_name, replace_key=replace_key,
        destination_path=folder, row_count=a["n"], min_key=a["lo"], max_key=a["hi"],
        request_id=request_id)
    manifest.append_manifest(spark, target.ledger_path, [row])
    return ExportResult(folder, csv_file, int(b["n"]), int(a["n"]), a["lo"], a["hi"], row, bool(a["breaks"]))


def export_dataset(spark: SparkSession, root: str, name: str, window: TimeWindow | None,
                   target_root: str, *, run_id: str | None = None, replace_key: str | None = None,
                   csv_dialect: str = "default", schema_name: str = "lake",
                   table_name: str | None = None) -> ExportResult:
    """Resolve a preset by name to its scan, then export the window from it.

    The replace key defaults to the preset's scan key; undated presets export all rows, and
    their hand-off row still names the window that was asked for.
    ``root`` may name one folder by storage tier. ``table_name`` defaults to the dataset's own.
    """
    spec = catalog.preset(name, include_reports=True)
    df = scans.load_dataset(spark, root, name, window if spec.dated else None)
    key = (replace_key or spec.scan_key) if spec.dated else None
    key_format = spec.key_format if key == spec.scan_key else None
    target = ExportTarget(target_root, schema_name, table_name or catalog.TABLE_NAMES.get(name, name))
    return export_window(df, window, key, target,
                         file_name=spec.export_name or name,
                         source_path=catalog.dataset_path(root, spec), run_id=run_id,
                         key_format=key_format, csv_dialect=csv_dialect)


def export_presets(spark: SparkSession, root: str, names: list[str], window: TimeWindow,
                   target_root: str, run_id: str | None = None, csv_dialect: str = "default",
                   parallel: int = 8, schema_name: str = "lake", table_prefix: str = "") -> list[tuple[str, ExportResult]]:
    """Export several presets for one window; any unknown name raises before any write.

    ``root`` may name one folder by storage tier. Each dataset goes to the table of its own name
    after ``table_prefix``.
    """
    for n in names:
        catalog.preset(n, include_reports=True)
    run_id = run_id or uuid.uuid4().hex[:12]

    def one(n: str) -> ExportResult:
        return export_dataset(spark, root, n, window, target_root, run_id=run_id, csv_dialect=csv_dialect,
                              schema_name=schema_name, table_name=table_prefix + catalog.TABLE_NAMES.get(n, n))

    # Independent exports are submitted from several threads so their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return list(zip(names, pool.map(one, names)))


def exported_rows(spark: SparkSession, result: ExportResult, schema, csv_dialect: str) -> DataFrame:
    """The rows of an export, read back from its single CSV file with the source schema.

    Several tasks share the file if each row is one line of it. In a single column, blank
    lines may be values, so one task reads it.
    """
    names = schema.fieldNames()
    whole = result.line_breaks or len(names) == 1 or any("\n" in n or "\r" in n for n in names)
    return files.read_csv(spark, result.folder, schema, csv_dialect, require_single=True, multiLine=str(whole).lower())
