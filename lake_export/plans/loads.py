"""Load exported ranges into destination tables, by what the manifest ledger says of them.

Each ledger row names an export's files, its range of days and the column whose days it replaces. Exports
that name the same day share its files, so a day is written once however many ask for it. A load
removes the table's rows on those days and adds the export's, so ranges that overlap or repeat never
double rows, and loading again changes nothing. All exports of a table are loaded together: where ranges
overlap, each day comes from one of them, so every day is read into the table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import catalog
from ..functions.days import day_key_text, day_sequence, utc_date
from ..session import broadcast_if_small, run_dir
from ..sinks import files, manifest
from ..sinks.tables import NO_VALUE, PartitionedTable
from ..sources import scans
from .batch import ANY_DAY, BY_DAY, EXPORT_DAY, EXPORT_RUN, key_day, run_request_batch
from .common import table

#: The destination tables' partition column: the day a row's day key names, as compact text.
LOAD_DAY = "load_day"


def destination(spark: SparkSession, name: str, schema: T.StructType, folder: str) -> PartitionedTable:
    """The destination table ``name`` for exports of ``schema``, partitioned by day; new ones start empty."""
    return PartitionedTable(spark, name, T.StructType([*schema.fields, T.StructField(LOAD_DAY, T.StringType())]), LOAD_DAY, folder)


def _winners(entries: DataFrame) -> DataFrame:
    """(day, destination_path) for every day that the entries cover: its latest request's export."""
    days = day_sequence(utc_date(F.col("range_start")), utc_date(F.col("range_end")))
    days = F.when(F.col("replace_key").isNull(), F.array(F.lit(ANY_DAY))).otherwise(days)
    return (entries.select("request_id", "destination_path", F.explode(days).alias("_day")).groupBy("_day")
            .agg(F.max_by("destination_path", "request_id").alias("destination_path")))


def load_exports(spark: SparkSession, target: PartitionedTable, entries: DataFrame, exported: T.StructType,
                 day_key: str | None, key_format: str | None = None, csv_dialect: str = "lossless") -> None:
    """Load the exports that ``entries`` (ledger rows of one table, from batches laid out ``BY_DAY``) describe.

    ``exported`` is the schema of the files and ``day_key`` the column whose day partitions the table
    (None for a table without days, which every export replaces whole). Exports that replace days
    of another column are loaded after the others; they rewrite the partitions that hold such rows.
    """
    keys = [r[0] for r in entries.select("replace_key").distinct().collect()]
    for key in sorted(keys, key=lambda k: (k != day_key, k or "")):
        _load_by(spark, target, entries.where(F.col("replace_key").eqNullSafe(F.lit(key))), key, exported, day_key, key_format, csv_dialect)


def _load_by(spark, target, entries, key, exported, day_key, key_format, csv_dialect) -> None:
    """Load exports that all replace days of the column ``key``."""
    if key is not None and key not in exported.fieldNames():
        if entries.where("row_count > 0").isEmpty():
            return
        raise ValueError(f"exports replace days of {key}, which {target.name} does not hold")

    def day(column: str | None) -> Column:
        if column is None:
            return F.lit(ANY_DAY)
        return key_day(column, exported[column].dataType, key_format if column == day_key else None)

    winners = _winners(entries).collect()  # one row per day
    paths = sorted({r["destination_path"] for r in winners})
    if not paths:
        return
    stored = T.StructType([*exported.fields, T.StructField(EXPORT_RUN, T.StringType()), T.StructField(EXPORT_DAY, T.DateType())])
    chosen = spark.createDataFrame([(r["destination_path"].rpartition(f"{EXPORT_RUN}=")[2], r["_day"]) for r in winners],
                                   f"{EXPORT_RUN} string, {EXPORT_DAY} date")
    rows = (files.read_csv(spark, paths, stored, csv_dialect, basePath=paths[0].rpartition("/")[0])
            .join(broadcast_if_small(chosen), [EXPORT_RUN, EXPORT_DAY]).drop(EXPORT_RUN, EXPORT_DAY))
    rows = rows.withColumn(LOAD_DAY, day_key_text(day_key, exported[day_key].dataType, key_format) if day_key
                           else F.lit(None).cast("string"))
    if key == day_key:
        emptied = [r["_day"].isoformat().replace("-", "") for r in winners] if key else [NO_VALUE]
        target.put(spark, target.write(rows), emptied)
    else:
        # Partitions that lose or gain rows are written anew, with the rows that stay.
        covered = chosen.select(F.col(EXPORT_DAY).alias("_day"))
        held = target.read(spark).withColumn("_day", day(key))
        rows = rows.cache()
        lost = held.join(broadcast_if_small(covered), "_day", "left_semi").select(LOAD_DAY)
        touched = [r[0] for r in lost.union(rows.select(LOAD_DAY)).distinct().collect()]
        stays = held.where(F.coalesce(F.col(LOAD_DAY).isin([d for d in touched if d]), F.lit(None in touched)))
        stays = stays.join(broadcast_if_small(covered), "_day", "left_anti").drop("_day")
        target.put(spark, target.write(stays.unionByName(rows)), [d or NO_VALUE for d in touched])
        rows.unpersist()


def load_requested_exports(spark: SparkSession, root: str, requests: DataFrame, dest: str) -> dict[str, PartitionedTable]:
    """Export every valid request, then load each dataset's exports into a table of its own.

    Returns the tables by dataset preset. They lie under ``<dest>/_tables``.
    """
    run_request_batch(spark, root, requests, dest, csv_dialect="lossless", layout=BY_DAY)
    ledger = manifest.read_manifest(spark, f"{dest}/_manifest").cache()
    presets = {t: name for name, t in catalog.TABLE_NAMES.items()}
    run = dest.rstrip("/").rpartition("/")[2]
    out = {}
    for name in sorted(presets[r[0]] for r in ledger.select("table_name").distinct().collect()):
        spec, table_name = catalog.preset(name), catalog.TABLE_NAMES[name]
        exported = scans.read_spec(spark, root, spec).schema
        out[name] = destination(spark, f"loaded_{table_name}_{run}", exported, f"{dest}/_tables/{table_name}")
        load_exports(spark, out[name], ledger.where(F.col("table_name") == table_name), exported, spec.scan_key, spec.key_format)
    ledger.unpersist()
    return out


def load_exported_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and day after all valid export requests have been exported and loaded."""
    tables = load_requested_exports(spark, root, table(spark, root, "export_requests"), run_dir(spark, "loaded_ranges"))
    counts = spark.createDataFrame([], "source_name string, day_key string, row_count long")
    for name, loaded in tables.items():
        counts = counts.unionByName(loaded.read(spark).groupBy(F.col(LOAD_DAY).alias("day_key"))
                                    .agg(F.count(F.lit(1)).alias("row_count")).withColumn("source_name", F.lit(name)))
    return counts
