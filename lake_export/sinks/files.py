"""Parquet and CSV writers.

CSV dialects:

* ``default`` - headed CSV with Spark's defaults: NULL is a bare empty field, an
  empty string is ``""``, outer spaces are trimmed, quotes are escaped with a
  backslash, timestamps keep milliseconds. Both NULL and empty text read back NULL.
* ``lossless`` - NULL is written as ``\\N``, text that starts with a backslash gets a
  second one, quotes are doubled, outer spaces are kept, timestamps keep microseconds;
  read back by :func:`read_csv` with the same schema, every value returns unchanged.

Nested columns are written as JSON text, since CSV has no nested values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CsvDialect:
    name: str
    write_options: dict
    read_options: dict


DEFAULT = CsvDialect("default", {"header": "true"}, {"header": "true", "multiLine": "true"})

_LOSSLESS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
LOSSLESS = CsvDialect("lossless", {**_LOSSLESS, "quoteAll": "false"},
                      {**_LOSSLESS, "multiLine": "true", "mode": "FAILFAST"})

DIALECTS = {"default": DEFAULT, "lossless": LOSSLESS}


def dialect(name: str | CsvDialect) -> CsvDialect:
    """A dialect by name (``default`` or ``lossless``), or the dialect given."""
    return name if isinstance(name, CsvDialect) else DIALECTS[name]


def write_parquet(df: DataFrame, path: str) -> None:
    """Parallel, unpartitioned Parquet write that replaces the folder's content."""
    df.write.mode("overwrite").parquet(path)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Struct, map and array columns become JSON text; other columns pass unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _change_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to the text columns."""
    columns = [(f, F.col(f"`{f.name}`")) for f in df.schema.fields]
    return df.select(*[(change(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name) for f, c in columns])


def csv_rows(df: DataFrame, csv_dialect: str | CsvDialect = "default") -> DataFrame:
    """Rows as a CSV writer of the dialect takes them: nested values as JSON text, leading backslashes doubled."""
    out = flatten_for_csv(df)
    if dialect(csv_dialect) is LOSSLESS:
        out = _change_text(out, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    return out


def write_csv(df: DataFrame, path: str, csv_dialect: str | CsvDialect = "default",
              single_file: bool = True) -> None:
    """Headed CSV into ``path``, replacing it.

    With ``single_file`` the rows pass one shuffle into a single writer task, so the
    scan and filters upstream still run in parallel (``coalesce(1)`` would pull them
    into that task). An empty result still gives one header-only file.
    """
    out = csv_rows(df, csv_dialect)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**dialect(csv_dialect).write_options).csv(path)


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV part files in a written folder (names only through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath)
                  if s.getPath().getName().endswith(".csv"))


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one small file; its content passes through the calling process."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path, dst_path = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    src_fs, dst_fs = src_path.getFileSystem(conf), dst_path.getFileSystem(conf)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src_path, dst_fs, dst_path, False, True, conf):
        raise RuntimeError(f"could not copy {src} to {dst}")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_single_csv(df: DataFrame, path: str, csv_dialect: str | CsvDialect = "default",
                     staged: bool = False, gathered: bool = False) -> str:
    """Write exactly one headed CSV file into ``path`` and return that file's path.

    With ``staged`` the rows are first written as Parquet in parallel to a fresh
    sibling folder, and the single CSV is written from that copy, so a retried writer
    task re-reads the staged files instead of recomputing ``df``, and the one task that
    sees all rows reads them well compressed; the staging folder
    is removed once the CSV is in place. ``gathered`` says that ``df`` has a single
    partition already, so no further shuffle is needed. Raises when the folder does not hold exactly
    one CSV file afterwards.
    """
    spark = df.sparkSession
    if staged:
        staging = f"{path.rstrip('/')}_staging-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(staging)
        try:
            write_csv(spark.read.schema(df.schema).parquet(staging).coalesce(1), path, csv_dialect, single_file=False)
        finally:
            delete_own_folder(spark, staging)
    else:
        write_csv(df, path, csv_dialect, single_file=not gathered)
    found = csv_files(spark, path)
    if len(found) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(found)}")
    return found[0]


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             csv_dialect: str | CsvDialect = "default", require_single: bool = False, **options: str) -> DataFrame:
    """Read exported CSV folders or files back with a declared schema; ``options`` add to the dialect's.

    One task reads a whole file, since values may hold line breaks. ``multiLine="false"`` lets
    Spark split files whose values hold none.
    """
    if require_single:
        files = csv_files(spark, path)
        if len(files) != 1:
            raise RuntimeError(f"expected one CSV file in {path}, found {len(files)}")
    d = dialect(csv_dialect)
    rows = spark.read.schema(schema).options(**{**d.read_options, **options}).csv(path)
    return _change_text(rows, lambda c: F.regexp_replace(c, r"^\\", "")) if d is LOSSLESS else rows
