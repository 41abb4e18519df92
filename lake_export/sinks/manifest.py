"""The manifest ledger: one hand-off row per written export, appended after the write.

A downstream loader reads the ledger to find files that are ready to load. A row
is appended only once its data is on storage, so a failed write records nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNPROCESSED = "UNPROCESSED"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("replace_key", T.StringType()),
    T.StructField("destination_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("min_key", T.StringType()),
    T.StructField("max_key", T.StringType()),
    T.StructField("request_id", T.LongType()),
])

HANDOFF_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields if f.name != "request_id"]


def manifest_row(job_id: str, source_path: str, range_start: dt.datetime | None,
                 range_end: dt.datetime | None, schema_name: str, table_name: str,
                 replace_key: str | None, destination_path: str, row_count: int,
                 min_key: str | None, max_key: str | None, request_id: int | None = None) -> tuple:
    """One hand-off row in the ledger's column order, with status UNPROCESSED."""
    return (job_id, source_path, range_start, range_end, UNPROCESSED, schema_name, table_name,
            replace_key, destination_path, int(row_count), min_key, max_key, request_id)


def _entry_path(ledger_path: str) -> str:
    # Each append lands in its own sub-folder, so concurrent appenders (threads or
    # processes) never share a commit folder.
    return f"{ledger_path.rstrip('/')}/entry-{uuid.uuid4().hex}"


def append_manifest(spark: SparkSession, ledger_path: str, rows: list[tuple]) -> DataFrame:
    """Append hand-off rows to the ledger (a Parquet folder) and return them as a frame."""
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    df.coalesce(1).write.parquet(_entry_path(ledger_path))
    return df


def append_manifest_frame(df: DataFrame, ledger_path: str) -> None:
    """Append hand-off rows computed by Spark (already in the manifest schema)."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields]) \
      .coalesce(1).write.parquet(_entry_path(ledger_path))


def read_manifest(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger; an absent ledger reads as empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(ledger_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger_path)
