"""Export again, in full, the event days that late rows of a daily load touch.

A load brings rows of many earlier days. A receiver that replaces whole event days needs each touched day
complete, whenever its rows landed, and no day in between that nothing has touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import catalog
from ..functions.days import day_of, day_range_predicate
from ..session import run_dir
from ..sinks import files, manifest
from .common import table
from .export import ExportTarget

ONE_DAY = dt.timedelta(days=1)


def touched_days(rows: DataFrame, time_col: str) -> list[dt.date]:
    """The distinct UTC days of ``time_col``, in order; at most as many as the calendar has."""
    day = day_of(time_col, rows.schema[time_col].dataType)
    return sorted(r[0] for r in rows.select(day.alias("day")).where("day is not null").distinct().collect())


def on_days(time_col: str, dtype: T.DataType, days: list[dt.date]) -> Column:
    """Rows on any of ``days``: one range for each unbroken run of days, which the scan can use to skip files."""
    runs: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if runs and day - runs[-1][1] == ONE_DAY:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    return reduce(Column.__or__, [day_range_predicate(time_col, dtype, lo, hi) for lo, hi in runs], F.lit(False))


def export_days(rows: DataFrame, time_col: str, days: list[dt.date], target: ExportTarget, source_path: str) -> DataFrame:
    """Export all ``rows`` on ``days``, a folder of CSV files for each day, and return them read back.

    Every day with rows gets a row in the ledger after the write. Tasks write their own part of each day, so a
    day may hold any share of the rows.
    """
    spark, dtype = rows.sparkSession, rows.schema[time_col].dataType
    if not days:
        return rows.limit(0)
    run = uuid.uuid4().hex[:12]
    folder = f"{target.root.rstrip('/')}/{target.schema_name}/{target.table_name}/days_{run}"
    day = day_of(time_col, dtype).alias("_day")
    chosen = rows.where(on_days(time_col, dtype, days))
    (files.csv_rows(chosen.select("*", day), "lossless").write.partitionBy("_day")
     .options(**files.LOSSLESS.write_options).csv(folder))
    counts = {r["_day"]: r["count"] for r in chosen.groupBy(day).count().collect()}
    paths = {d: f"{folder}/_day={d.isoformat()}" for d in sorted(counts)}
    midnight = lambda d: dt.datetime.combine(d, dt.time(), dt.timezone.utc)
    manifest.append_manifest(spark, target.ledger_path, [
        manifest.manifest_row(run, source_path, midnight(d), midnight(d), target.schema_name, target.table_name, time_col,
                              path, counts[d], f"{d:%Y%m%d}", f"{d:%Y%m%d}") for d, path in paths.items()])
    return files.read_csv(spark, list(paths.values()), rows.schema, "lossless")


def reexport_late_days(spark: SparkSession, root: str, load: int = 20240201) -> DataFrame:
    """Payments of every event day that the load with day key ``load`` touches, exported and read back."""
    log = table(spark, root, "payments")
    days = touched_days(log.where(F.col("created_at_date") == load), "updated_at")
    target = ExportTarget(run_dir(spark, "late_days"), "finance", "payments")
    return export_days(log, "updated_at", days, target, catalog.table_path(root, "payments"))
