"""Type-drift scans over made-up day folders storing one column as int, bigint and text."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from lake_export.session import run_dir
from lake_export.sources.drift import scan_drift_tolerant


@pytest.fixture(scope="module")
def drifting(spark):
    root = run_dir(spark, "test_drift")
    spark.createDataFrame([(1, 10), (2, None)], "id long, v int").write.parquet(f"{root}/day=20240101")
    spark.createDataFrame([(3, 2**40)], "id long, v long").write.parquet(f"{root}/day=20240102")
    spark.createDataFrame([(4, " 42 "), (5, "x")], "id long, v string").write.parquet(f"{root}/day=20240103")
    spark.createDataFrame([(6, 7, "new")], "id long, v long, extra string").write.parquet(f"{root}/day=20240104")
    return root


def test_reads_every_type_group(spark, drifting):
    df = scan_drift_tolerant(spark, drifting, {"v": "bigint"})
    assert dict(df.dtypes)["v"] == "bigint" and dict(df.dtypes)["day"] == "string"
    got = sorted((r["id"], r["v"], r["day"], r["extra"]) for r in df.collect())
    assert got == [(1, 10, "20240101", None), (2, None, "20240101", None), (3, 2**40, "20240102", None),
                   (4, 42, "20240103", None), (5, None, "20240103", None), (6, 7, "20240104", "new")]


def test_strict_mode_raises_on_unconvertible_text(spark, drifting):
    df = scan_drift_tolerant(spark, drifting, {"v": "bigint"}, strict=True)
    with pytest.raises(Exception):
        df.collect()


def test_folder_window_skips_other_days(spark, drifting):
    days = ("day", dt.date(2024, 1, 1), dt.date(2024, 1, 2), "yyyyMMdd")
    df = scan_drift_tolerant(spark, drifting, {"v": "bigint"}, partition_days=days)
    assert sorted(r["id"] for r in df.collect()) == [1, 2, 3]
    assert {f.split("/day=")[1][:8] for f in df.inputFiles()} == {"20240101", "20240102"}


def test_glob_with_base_path_keeps_the_folder_column(spark, drifting):
    from lake_export.sources.scans import scan_all

    with_base = scan_all(spark, f"{drifting}/day=2024010[12]", base_path=drifting)
    assert "day" in with_base.columns
    assert sorted(r["id"] for r in with_base.select("id", "day").collect()) == [1, 2, 3]


def test_dataset_folder_with_spaces(spark, sf):
    from lake_export.catalog import DatasetSpec
    from lake_export.sources.scans import read_spec

    root = run_dir(spark, "test_spaces")
    src = spark.read.parquet(f"{sf}/fulfillment_map.parquet")
    src.write.parquet(f"{root}/sheet fulfillment id")
    spec = DatasetSpec(name="mapping", folder="sheet fulfillment id", policy="snapshot")
    back = read_spec(spark, root, spec)
    assert back.columns == src.columns and back.exceptAll(src).count() == 0 and back.count() == src.count()


def test_without_targets_drifting_columns_take_their_widest_type(spark, drifting):
    df = scan_drift_tolerant(spark, drifting)
    assert dict(df.dtypes)["v"] == "string" and dict(df.dtypes)["id"] == "bigint"
    got = sorted((r["id"], r["v"]) for r in df.collect())
    assert got == [(1, "10"), (2, None), (3, str(2**40)), (4, " 42 "), (5, "x"), (6, "7")]


def test_widest_types():
    from pyspark.sql import types as T

    from lake_export.sources.drift import widest_type

    assert widest_type([T.IntegerType(), T.LongType()]) == "bigint"
    assert widest_type([T.IntegerType(), T.DecimalType(18, 2)]) == "decimal(38,2)"
    assert widest_type([T.IntegerType(), T.DoubleType()]) == "double"
    assert widest_type([T.IntegerType(), T.BinaryType()]) == "string"


def test_report_preset_with_drifting_files_exports(spark):
    from lake_export.functions.window import TimeWindow
    from lake_export.plans.export import export_dataset

    lake = run_dir(spark, "test_report_lake")
    folder = f"{lake}/report_b01.parquet"
    # Made-up report rows: the amount is stored as int on one day and as text on the next.
    spark.createDataFrame([(1, 100)], "row_id long, amount int").write.parquet(f"{folder}/report_date=20240110")
    spark.createDataFrame([(2, "250")], "row_id long, amount string").write.parquet(f"{folder}/report_date=20240111")
    spark.createDataFrame([(3, "9")], "row_id long, amount string").write.parquet(f"{folder}/report_date=20240120")
    window = TimeWindow.parse("2024-01-10T00:00:00Z", "2024-01-11T00:00:00Z")
    res = export_dataset(spark, lake, "report_b01", window, run_dir(spark, "test_report_dest"))
    assert (res.rows_after, res.min_key, res.max_key) == (2, "20240110", "20240111")


def test_mixed_folder_and_odd_folder_names(spark):
    """One folder holds files of two types; another has a name that is escaped on disk."""
    root = run_dir(spark, "test mixed")
    spark.createDataFrame([(1, 10)], "id long, v int").write.parquet(f"{root}/kind=a")
    spark.createDataFrame([(2, "20")], "id long, v string").write.mode("append").parquet(f"{root}/kind=a")
    spark.createDataFrame([(3, 30, "x: 1/2")], "id long, v int, kind string").write.mode("append").partitionBy("kind").parquet(root)
    got = sorted(tuple(r) for r in scan_drift_tolerant(spark, root, {"v": "bigint"}).select("id", "v", "kind").collect())
    assert got == [(1, 10, "a"), (2, 20, "a"), (3, 30, "x: 1/2")]


def test_stored_schema_opens_new_files_only(spark):
    from lake_export.sources.scans import scan_merged

    root, store = run_dir(spark, "test_merged"), run_dir(spark, "test_merged_schema")
    write = lambda rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(root)
    write([(1, 2)], "id long, old int")
    assert scan_merged(spark, root, schema_store=store).columns == ["id", "old"]
    # Old files can't be read while the schema is learnt again: their bytes are replaced for the test.
    files = {p: p.read_bytes() for p in Path(root.removeprefix("file:")).glob("*.parquet")}
    for path in files:
        path.write_bytes(b"not a data file")
        os.utime(path, (1_600_000_000, 1_600_000_000))
        path.with_name(f".{path.name}.crc").unlink()
    assert scan_merged(spark, root, schema_store=store).columns == ["id", "old"]
    write([(3, "x")], "id long, new string")
    assert scan_merged(spark, root, schema_store=store).columns == ["id", "old", "new"]
    for path, data in files.items():
        path.write_bytes(data)
        os.utime(path, (1_600_000_000, 1_600_000_000))
    merged = scan_merged(spark, root, schema_store=store)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 2, None), (3, None, "x")]
    write([(4, 5)], "id long, old long")
    with pytest.raises(TypeError, match="old is stored as int and as bigint"):
        scan_merged(spark, root, schema_store=store)
