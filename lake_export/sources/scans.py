"""Scans of Parquet datasets: whole, merged, declared, ranged, padded, by policy.

Every dated scan compares the day-key column with literals of its own type, so
the predicate reaches the Parquet reader (row-group statistics) and, for
``key=value`` folder layouts, partition pruning. Schemas come from the files
(default), from the union of all file schemas (``merge_schema``), or from a
declared ``StructType`` (extra file columns dropped, absent ones NULL).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import catalog
from ..catalog import DatasetSpec
from ..functions.days import day_range_predicate
from ..functions.window import TimeWindow


def scan_all(spark: SparkSession, path: str, merge_schema: bool = False,
             schema=None, base_path: str | None = None) -> DataFrame:
    """A whole dataset, all periods."""
    reader = spark.read.option("mergeSchema", str(bool(merge_schema)).lower())
    if base_path:
        reader = reader.option("basePath", base_path)
    if schema is not None and len(schema.fields) > 0:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _united(known: T.StructType, new: T.StructType) -> T.StructType:
    """All fields of both schemas, those of ``known`` first; a field of two types raises."""
    fields = {f.name: f for f in known.fields}
    for f in new.fields:
        have = fields.setdefault(f.name, f)
        if isinstance(have.dataType, T.StructType) and isinstance(f.dataType, T.StructType):
            fields[f.name] = T.StructField(f.name, _united(have.dataType, f.dataType), True)
        elif have.dataType != f.dataType:
            raise TypeError(f"{f.name} is stored as {have.dataType.simpleString()} and as {f.dataType.simpleString()}")
    return T.StructType(list(fields.values()))


def merged_schema(spark: SparkSession, path: str, store: str) -> T.StructType:
    """The union of all file schemas under ``path``, remembered in the folder ``store``.

    Only files changed since the last call are opened; what they add is appended to the store.
    Clocks of the storage and of this process should agree to within a second.
    """
    began = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) - dt.timedelta(seconds=1)
    record = "schema_json string, as_of timestamp"
    try:
        last = spark.read.schema(record).parquet(store).orderBy(F.desc("as_of")).first()
    except AnalysisException:  # nothing stored yet
        last = None
    reader = spark.read.option("mergeSchema", "true")
    if last is None:
        schema = reader.parquet(path).schema
    else:
        schema = T.StructType.fromJson(json.loads(last["schema_json"]))
        since = last["as_of"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        try:
            schema = _united(schema, reader.option("modifiedAfter", since).option("timeZone", "UTC").parquet(path).schema)
        except AnalysisException as none_new:
            if none_new.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return schema
    spark.createDataFrame([(schema.json(), began)], record).coalesce(1).write.mode("append").parquet(store)
    return schema


def scan_merged(spark: SparkSession, path: str, partition_types: dict[str, str] | None = None,
                schema_store: str | None = None) -> DataFrame:
    """A whole dataset under the union of all its file schemas (missing values NULL).

    ``partition_types`` fixes the type of ``key=value`` folder columns, which Spark
    would otherwise infer (``20240110`` would become an integer). With ``schema_store``, a folder
    that keeps the union, later scans open only new files to learn the schema (see ``merged_schema``).
    """
    if schema_store:
        merged = merged_schema(spark, path, schema_store)
    elif partition_types:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    else:
        return scan_all(spark, path, merge_schema=True)
    types = partition_types or {}
    fields = [T.StructField(f.name, T._parse_datatype_string(types[f.name]), True) if f.name in types else f for f in merged.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def scan_declared(spark: SparkSession, path: str, schema, keep: list[str] | None = None) -> DataFrame:
    """A whole dataset under a declared schema; an empty schema means "infer".

    File columns outside the schema are dropped and declared columns absent from the
    files are NULL. Columns named in ``keep`` (typically the day key) are added with
    their stored type when the declaration omits them, whether they are stored in
    the files or as ``key=value`` folders.
    """
    if schema is None or len(schema.fields) == 0:
        return scan_all(spark, path)
    missing = [k for k in (keep or []) if k not in schema.fieldNames()]
    if missing:
        stored = spark.read.parquet(path).schema
        schema = T.StructType(list(schema.fields) + [stored[k] for k in missing if k in stored.fieldNames()])
    return scan_all(spark, path, schema=schema)


def filter_days(df: DataFrame, key: str, lo: dt.date, hi: dt.date,
                key_format: str | None = None) -> DataFrame:
    """Rows whose ``key`` names a day in ``[lo, hi]``; NULL and unreadable keys drop out."""
    dtype = df.schema[key].dataType
    return df.where(day_range_predicate(key, dtype, lo, hi, key_format))


def filter_window(df: DataFrame, window: TimeWindow, key: str, pad: int = 0,
                  lookback: int = 0, key_format: str | None = None) -> DataFrame:
    """Rows in the window's inclusive days, widened by ``pad``/``lookback`` days."""
    lo, hi = window.days(pad=pad, lookback=lookback)
    return filter_days(df, key, lo, hi, key_format)


def scan_range(spark: SparkSession, path: str, window: TimeWindow, key: str,
               merge_schema: bool = False, schema=None, key_format: str | None = None) -> DataFrame:
    """Rows with ``day(start) <= key <= day(end)``."""
    return filter_window(scan_all(spark, path, merge_schema, schema), window, key,
                         key_format=key_format)


def scan_padded(spark: SparkSession, path: str, window: TimeWindow, key: str, pad: int = 1,
                merge_schema: bool = False, schema=None, key_format: str | None = None) -> DataFrame:
    """A range scan with the window widened by ``pad`` days at both ends."""
    return filter_window(scan_all(spark, path, merge_schema, schema), window, key, pad=pad,
                         key_format=key_format)


def scan_lookback(spark: SparkSession, path: str, window: TimeWindow, lookback_days: int,
                  key: str = "conversion_date_date", key_format: str | None = None) -> DataFrame:
    """A range scan whose start moves ``lookback_days`` earlier, keeping the shared end."""
    return filter_window(scan_all(spark, path), window, key, lookback=lookback_days,
                         key_format=key_format)


def tenant_predicate(df: DataFrame, tenant: str, column: str = "tenant_id") -> Column:
    """``column`` equal to the tenant given as text, compared by value in the column's type."""
    dtype = df.schema[column].dataType
    return F.col(column) == F.lit(tenant).cast(dtype)


def filter_tenant(df: DataFrame, tenant: str, column: str = "tenant_id") -> DataFrame:
    """Rows of one tenant; NULL tenants drop out."""
    return df.where(tenant_predicate(df, tenant, column))


def read_spec(spark: SparkSession, root: str, spec: DatasetSpec,
              days: tuple[dt.date, dt.date] | None = None, keep: str | None = None) -> DataFrame:
    """The dataset of a preset, with the preset's schema mode.

    ``days`` lets the type-drift reader skip folders outside the range before it reads
    any footer; other modes leave pruning to Spark's own partition filters.
    ``keep`` names a column to read even if the preset's declared schema leaves it out.
    """
    path = catalog.dataset_path(root, spec)
    if spec.schema_mode == catalog.DRIFTING:
        from .drift import scan_drift_tolerant
        window = (spec.scan_key, days[0], days[1], spec.key_format) if days and spec.scan_key else None
        return scan_drift_tolerant(spark, path, spec.drift_targets or None, partition_days=window)
    if spec.schema_mode == catalog.DECLARED:
        return scan_declared(spark, path, spec.schema, keep=[c for c in dict.fromkeys((spec.scan_key, keep)) if c])
    return scan_all(spark, path, merge_schema=spec.schema_mode == catalog.MERGED)


def scan_by_policy(spark: SparkSession, root: str, spec: DatasetSpec, window: TimeWindow,
                   tenant: str = "1", pad: int | None = None) -> DataFrame:
    """Scan a dataset as its class requires.

    Snapshots are read whole; multi-tenant data by window and tenant; other dated
    data by window. ``pad`` defaults to the preset's own padding.
    """
    if spec.policy == catalog.SNAPSHOT or not spec.dated:
        return read_spec(spark, root, spec)
    days_pad = spec.pad_days if pad is None else pad
    df = read_spec(spark, root, spec, window.days(pad=days_pad))
    df = filter_window(df, window, spec.scan_key, pad=days_pad, key_format=spec.key_format)
    if spec.policy == catalog.TENANT:
        df = filter_tenant(df, tenant)
    return df


def load_dataset(spark: SparkSession, root: str, name: str, window: TimeWindow | None = None) -> DataFrame:
    """A dataset resolved by preset name to its configured scan.

    Dated presets need a window and are scanned with their padding; snapshots are
    read whole. Unknown names raise ``KeyError``.
    """
    spec = catalog.preset(name, include_reports=True)
    if not spec.dated:
        return read_spec(spark, root, spec)
    if window is None:
        raise ValueError(f"dataset {name!r} is dated and needs a window")
    df = read_spec(spark, root, spec, window.days(pad=spec.pad_days))
    return filter_window(df, window, spec.scan_key, pad=spec.pad_days, key_format=spec.key_format)


def project_all(df: DataFrame) -> DataFrame:
    """Every column, in stored order (what each dataset's constructor hands to an export)."""
    return df.select("*")


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Exactly ``names``, in that order, no casts (names are back-quoted)."""
    return df.select(*[F.col(f"`{n}`") for n in names])
