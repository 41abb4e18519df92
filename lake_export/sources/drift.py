"""Reading a dataset whose files disagree on a column's physical type.

Spark's Parquet reader needs one type per column: ``mergeSchema`` rejects
int/string and int/bigint pairs, and a declared type fails on files that store
text. This scan reads the file footers on executors, groups the folders by the
schema of their files, reads each group under that schema, casts the columns to
their targets and unions the groups by name. What reaches the driver is one entry
per folder, however many files it holds; only a folder of mixed schemas is listed
by file. Folder partition columns keep the type given in ``partition_types`` (text
by default), so ``report_date=20240110`` stays ``"20240110"``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOOTER_SCHEMA = "file string, schema_json string"


def _footer_reader():
    """A self-contained function for ``mapInPandas`` that reads Parquet footers.

    It imports what it needs inside, so executors do not need this package installed.
    """

    def read_footers(batches):
        import pandas as _pd
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            out = []
            for file in batch["file"]:
                # Arrow names the local file system by bare paths and the S3 one by "s3".
                path = file.removeprefix("file://").removeprefix("file:")
                path = path.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1)
                schema = from_arrow_schema(pq.read_schema(path), prefer_timestamp_ntz=False)
                out.append((file, schema.json()))
            yield _pd.DataFrame(out, columns=["file", "schema_json"])

    return read_footers


def dataset_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files under ``path`` as a table of one column ``file``; only their names are read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.col("path").alias("file"))


def _partition_fields(folder: str) -> list[str]:
    """Names of the ``key=value`` folders that end the path ``folder``, in order."""
    names: list[str] = []
    for part in reversed(folder.rstrip("/").split("/")):
        if "=" not in part:
            break
        names.insert(0, part.split("=", 1)[0])
    return names


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def widest_type(types: list[T.DataType]) -> str:
    """One type that holds every stored type of a drifting column.

    Integers widen to ``bigint``; integers and decimals to a decimal with the largest
    scale; any float or double to ``double``; anything else to ``string``.
    """
    if all(isinstance(t, _INTEGRAL) for t in types):
        return "bigint"
    if all(isinstance(t, _INTEGRAL + (T.DecimalType,)) for t in types):
        scale = max((t.scale for t in types if isinstance(t, T.DecimalType)), default=0)
        return f"decimal(38,{scale})"
    if all(isinstance(t, _INTEGRAL + (T.DecimalType, T.FloatType, T.DoubleType)) for t in types):
        return "double"
    return "string"


def scan_drift_tolerant(spark: SparkSession, path: str, targets: dict[str, str] | None = None,
                        partition_types: dict[str, str] | None = None, strict: bool = False,
                        partition_days: tuple | None = None) -> DataFrame:
    """Read ``path`` returning each column of ``targets`` under its target type.

    Without ``targets``, every column stored with more than one type gets the
    :func:`widest_type` of its stored types.
    A stored value that does not convert gives NULL, or an error when ``strict``.
    Columns missing from some files are NULL there. ``partition_days`` =
    ``(key, first_day, last_day, key_format)`` keeps only files under ``key=value``
    folders naming a day in that range, before any footer is read.
    """
    from ..functions.days import day_range_predicate

    files = dataset_files(spark, path)
    some = [r["file"] for r in files.take(2)]
    if not some:
        return spark.read.parquet(path)
    part_names = _partition_fields(some[0].rpartition("/")[0])
    part_types = {n: (partition_types or {}).get(n, "string") for n in part_names}
    if len(some) == 1 and not part_names:
        # One file has one schema: read it directly, casting only declared targets.
        single = spark.read.parquet(path)
        return single.select(*[
            _convert(F.col(f"`{f.name}`"), f.dataType, targets[f.name], strict).alias(f.name)
            if targets and f.name in targets else F.col(f"`{f.name}`") for f in single.schema.fields])
    if partition_days is not None and partition_days[0] in part_names:
        key, lo, hi, key_format = partition_days
        files = (files.withColumn(key, F.regexp_extract("file", f"/{key}=([^/]*)/", 1))
                      .where(day_range_predicate(key, T.StringType(), lo, hi, key_format)).select("file"))
    footers = (files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_footer_reader(), _FOOTER_SCHEMA)
               .withColumns({"fingerprint": F.xxhash64("schema_json"), "folder": F.regexp_extract("file", "^(.*)/", 1)}).cache())
    schemas = {r["fingerprint"]: r["schema_json"]
               for r in footers.select("fingerprint", "schema_json").distinct().collect()}
    folders = footers.groupBy("folder").agg(F.min("fingerprint").alias("fingerprint"), F.max("fingerprint").alias("other"))
    groups: dict[int, list[str]] = {}
    mixed: list[str] = []
    for r in folders.collect():
        if r["fingerprint"] == r["other"]:
            groups.setdefault(r["fingerprint"], []).append(r["folder"])
        else:
            mixed.append(r["folder"])
    if mixed:
        for r in footers.where(F.col("folder").isin(mixed)).select("file", "fingerprint").collect():
            groups.setdefault(r["fingerprint"], []).append(r["file"])
    footers.unpersist()
    if not groups:
        return spark.read.parquet(path).limit(0)

    group_schemas = {fp: T.StructType.fromJson(json.loads(schemas[fp])) for fp in groups}
    if targets is None:
        seen: dict[str, list[T.DataType]] = {}
        for schema in group_schemas.values():
            for f in schema.fields:
                if f.dataType not in seen.setdefault(f.name, []):
                    seen[f.name].append(f.dataType)
        targets = {name: widest_type(types) for name, types in seen.items() if len(types) > 1}
    parts = []
    for fingerprint, paths in sorted(groups.items()):
        file_schema = group_schemas[fingerprint]
        fields = [f for f in file_schema.fields if f.name not in part_types]
        fields += [T.StructField(n, T._parse_datatype_string(t)) for n, t in part_types.items()]
        reader = spark.read.schema(T.StructType(fields))
        if part_names:
            reader = reader.option("basePath", path)
        df = reader.parquet(*sorted(paths))
        cols = []
        for f in df.schema.fields:
            if f.name in targets:
                cols.append(_convert(F.col(f"`{f.name}`"), f.dataType, targets[f.name], strict)
                            .alias(f.name))
            else:
                cols.append(F.col(f"`{f.name}`"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _convert(col, stored: T.DataType, target: str, strict: bool):
    if isinstance(stored, T.StringType) and target != "string":
        converted = F.trim(col).try_cast(target)
    else:
        converted = col.try_cast(target)
    if strict:
        return F.when(col.isNotNull() & converted.isNull(),
                      F.raise_error(F.concat(F.lit("value does not convert to " + target + ": "),
                                             col.cast("string")))
                      ).otherwise(converted)
    return converted
