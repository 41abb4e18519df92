"""Table access for jobs: every job reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a lake root, with the schema of its files."""
    return spark.read.parquet(table_path(root, name))
