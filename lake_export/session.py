"""Helpers that read the caller's session: shared work folder and size-checked broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a join side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session without one gets a fresh temporary folder, which is then set as
    its checkpoint folder so that later calls agree.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="lake-export-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lake_export/{purpose}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint when its row count is within ``max_rows``.

    The check is an action over ``df`` that stops counting past the limit; callers use
    it on sides derived from small dimension tables. Above the limit the frame is
    returned unchanged and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
