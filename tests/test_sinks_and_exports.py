"""CSV dialects, single-file writes, manifests and export failure handling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lake_export.functions.window import TimeWindow
from lake_export.plans import aging, exports, payments
from lake_export.plans.export import ExportTarget, export_window, exported_rows
from lake_export.session import run_dir
from lake_export.sinks import files, manifest

UTC = dt.timezone.utc
SCHEMA = "id long, s string, t timestamp, d double, m decimal(18,2)"

# Made-up field values for the test, one per dialect rule.
ROWS = [
    (1, None, dt.datetime(2024, 1, 1, 1, 2, 3, 123456, tzinfo=UTC), 12345678.9, Decimal("1.50")),
    (2, "", None, None, None),
    (3, " x ", dt.datetime(2024, 1, 1, tzinfo=UTC), 0.1, Decimal("-2.00")),
    (4, 'a"b', None, 1.0, None),
    (5, "a,b", None, None, None),
    (6, "line\nbreak", None, None, None),
    (7, "unicode é 漢字 😀", None, None, None),
]


def test_lossless_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = run_dir(spark, "test_lossless")
    path = files.write_single_csv(df, folder, "lossless")
    assert path.endswith(".csv")
    back = files.read_csv(spark, folder, df.schema, "lossless", require_single=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_default_dialect_is_lossy(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = run_dir(spark, "test_default")
    files.write_single_csv(df, folder, "default")
    back = {r["id"]: r for r in files.read_csv(spark, folder, df.schema, "default").collect()}
    assert back[1]["s"] is None and back[2]["s"] is None
    assert back[3]["s"] == "x"
    assert back[4]["s"] == 'a"b' and back[5]["s"] == "a,b" and back[6]["s"] == "line\nbreak"
    assert back[1]["t"].astimezone(UTC) == dt.datetime(2024, 1, 1, 1, 2, 3, 123000, tzinfo=UTC)
    assert back[1]["d"] == 12345678.9 and back[1]["m"] == Decimal("1.50")


def test_empty_result_gives_header_only_file(spark):
    df = spark.createDataFrame([], SCHEMA)
    folder = run_dir(spark, "test_empty")
    path = files.write_single_csv(df, folder, "default")
    text = Path(path.replace("file:", "")).read_text()
    assert text.strip() == "id,s,t,d,m"


def test_overwrite_replaces_folder(spark):
    folder = run_dir(spark, "test_overwrite")
    files.write_single_csv(spark.createDataFrame(ROWS, SCHEMA), folder)
    files.write_single_csv(spark.createDataFrame(ROWS[:2], SCHEMA), folder)
    assert len(files.csv_files(spark, folder)) == 1
    assert files.read_csv(spark, folder, spark.createDataFrame([], SCHEMA).schema).count() == 2


def test_single_csv_job(spark, sf):
    out = exports.write_refunds_single_csv(spark, sf)
    src = spark.read.parquet(f"{sf}/refunds.parquet").where(
        F.col("refund_time_date").between("2024-01-10", "2024-01-12"))
    assert out.count() == src.count() > 0
    assert out.columns == src.columns


def _window():
    return TimeWindow.parse("2019-05-01T00:00:00Z", "2019-06-01T00:00:00Z")


def test_export_counts_and_manifest(spark):
    # Both end days of the window count, the days next to it and a missing day do not.
    days = ["20231031", "20231101", "20231115", "20231130", "20231130", "20231201", None]
    df = spark.createDataFrame(list(enumerate(days)), "row_id int, booked_on string")
    target = ExportTarget(run_dir(spark, "test_export"), "s", "t")
    november = TimeWindow.parse("2023-11-01T00:00:00Z", "2023-11-30T23:00:00Z")
    res = export_window(df, november, "booked_on", target, file_name="bookings", source_path="src", run_id="run1")
    assert (res.rows_before, res.rows_after, res.min_key, res.max_key) == (7, 4, "20231101", "20231130")
    assert Path(res.folder).name == "csv" and "20231101T000000Z_20231130T230000Z_bookings_run1" in res.folder
    ledger = manifest.read_manifest(spark, target.ledger_path).collect()
    assert len(ledger) == 1 and ledger[0]["row_count"] == 4 and ledger[0]["status"] == "UNPROCESSED"


def test_empty_export_is_written_and_recorded(spark):
    df = spark.createDataFrame([(1, "20180101")], "tenant_id int, date string")
    target = ExportTarget(run_dir(spark, "test_export_empty"), "s", "t")
    res = export_window(df, _window(), "date", target, file_name="n", source_path="src")
    assert res.rows_after == 0 and res.min_key is None
    assert manifest.read_manifest(spark, target.ledger_path).count() == 1


def test_failed_write_raises_and_records_nothing(spark):
    df = spark.createDataFrame([(1, "20190501")], "tenant_id int, date string")
    bad = df.withColumn("tenant_id", F.when(F.col("tenant_id") == 1, F.raise_error(F.lit("boom"))))
    target = ExportTarget(run_dir(spark, "test_export_fail"), "s", "t")
    with pytest.raises(Exception):
        export_window(bad, _window(), "date", target, file_name="n", source_path="src")
    assert manifest.read_manifest(spark, target.ledger_path).count() == 0


def test_export_manifest_job(spark, sf):
    row = exports.export_invoices_manifest(spark, sf).collect()
    assert len(row) == 1
    r = row[0]
    n = spark.read.parquet(f"{sf}/invoices.parquet").where(
        F.col("created_at_date").between(20240110, 20240112)).count()
    assert (r["status"], r["schema_name"], r["table_name"], r["replace_key"]) == \
        ("UNPROCESSED", "finance", "invoices", "created_at_date")
    assert r["row_count"] == n and (r["min_key"], r["max_key"]) == ("20240110", "20240112")
    assert r["range_start"].astimezone(UTC) == dt.datetime(2024, 1, 10, tzinfo=UTC)


def test_unknown_preset_raises_before_writing(spark, sf):
    from lake_export.plans.export import export_presets

    dest = run_dir(spark, "test_unknown")
    with pytest.raises(KeyError):
        export_presets(spark, sf, ["invoices", "Invoices"], exports.standard_window(), dest)
    assert not Path(dest).exists()


def test_schema_drift_report(spark, sf):
    rows = {r["column"]: r for r in aging.schema_drift_report(spark, sf).collect()}
    assert rows["dpd"]["status"] == "drift" and (rows["dpd"]["type_a"], rows["dpd"]["type_b"]) == ("int", "string")
    assert rows["loan_id"]["status"] == "same"
    assert rows["loaded_by"]["status"] == "only_a" and rows["tenant_id"]["status"] == "only_b"


@pytest.mark.parametrize("dialect_name,expected", [
    ("default", 'id,s\n1,\n2,""\n3,x\n4,"a\\"b"\n5,"a,b"\n6,"l\nb"\n'),
    ("lossless", 'id,s\n1,\\N\n2,""\n3, x \n4,"a""b"\n5,"a,b"\n6,"l\nb"\n'),
])
def test_exact_csv_bytes(spark, dialect_name, expected):
    # Made-up text values, one per quoting rule.
    rows = [(1, None), (2, ""), (3, " x "), (4, 'a"b'), (5, "a,b"), (6, "l\nb")]
    df = spark.createDataFrame(rows, "id int, s string").coalesce(1)
    path = files.write_single_csv(df, run_dir(spark, "test_bytes"), dialect_name)
    assert Path(path.replace("file:", "")).read_text() == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_csv_job_is_the_lossy_image_of_its_rows(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = sorted((tuple(r) for r in exports.write_refunds_single_csv(spark, root).collect()), key=repr)
    src = spark.read.parquet(f"{root}/refunds.parquet")
    rows = src.where(F.col("refund_time_date").between("2024-01-10", "2024-01-12")).collect()

    def lossy(v):
        if isinstance(v, str):
            t = v.strip(" \t")
            return t or None
        if isinstance(v, dt.datetime):
            return v.replace(microsecond=v.microsecond // 1000 * 1000)
        return v

    want = sorted((tuple(lossy(v) for v in r) for r in rows), key=repr)
    assert got == want


@pytest.mark.parametrize("table", ["refunds", "delivery_items", "payments"])
def test_lossless_round_trip_of_whole_tables(spark, odd, table):
    src = spark.read.parquet(f"{odd}/{table}.parquet")
    folder = run_dir(spark, "test_lossless_table")
    files.write_single_csv(src, folder, "lossless")
    back = files.read_csv(spark, folder, src.schema, "lossless", require_single=True)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_verify_fails_unless_one_csv_file(spark, sf):
    from lake_export.functions.window import TimeWindow as Window

    src = spark.read.parquet(f"{sf}/invoices.parquet").where(F.col("created_at_date").between(20240110, 20240112))
    folder = run_dir(spark, "test_verify_two_files")
    files.write_csv(src.repartition(2), folder, "lossless", single_file=False)
    if len(files.csv_files(spark, folder)) < 2:
        pytest.skip("the window fits one file")
    ledger = run_dir(spark, "test_verify_ledger")
    manifest.append_manifest(spark, ledger, [manifest.manifest_row(
        "j", "s", None, None, "x", "invoices", "created_at_date", folder, src.count(), "20240110", "20240112")])
    window = Window.parse("2024-01-10T00:00:00Z", "2024-01-12T00:00:00Z")
    with pytest.raises(RuntimeError):
        exports.verify_export(spark, folder, ledger, src.schema, "created_at_date", window)


@pytest.mark.parametrize("root,schema,table", [("", "s", "t"), ("/x", " ", "t"), ("/x", "s", "")])
def test_export_target_needs_root_schema_and_table(root, schema, table):
    with pytest.raises(ValueError):
        ExportTarget(root, schema, table)


def test_staged_single_csv_leaves_no_staging_folder(spark, sf):
    src = spark.read.parquet(f"{sf}/refunds.parquet")
    base = run_dir(spark, "test_staged")
    out = f"{base}/csv"
    files.write_single_csv(src, out, "lossless", staged=True)
    assert sorted(p.name for p in Path(base).iterdir()) == ["csv"]
    back = files.read_csv(spark, out, src.schema, "lossless", require_single=True)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_staged_export_counts_like_a_direct_one(spark):
    df = spark.range(100).selectExpr("id", "date_format(date_add(date'2019-05-01', int(id)), 'yyyyMMdd') AS booked_on")
    target = ExportTarget(run_dir(spark, "test_export_staged"), "s", "t")
    staged, direct = (export_window(df, _window(), "booked_on", target, file_name=f"staged_{s}", source_path="src", staged=s)
                      for s in (True, False))
    assert (staged.rows_before, staged.rows_after) == (direct.rows_before, direct.rows_after) == (100, 32)


def test_lossless_keeps_text_like_the_null_marker(spark):
    from lake_export.sinks import files

    path = run_dir(spark, "test_null_marker")
    rows = [(1, "\\N"), (2, None), (3, "\\\\N"), (4, "\\"), (5, ""), (6, "a\\N")]
    df = spark.createDataFrame(rows, "id int, text string")
    files.write_csv(df, path, "lossless")
    assert sorted(tuple(r) for r in files.read_csv(spark, path, df.schema, "lossless").collect()) == rows


def test_datasets_from_two_roots(spark, sf):
    from lake_export.functions.window import TimeWindow
    from lake_export.plans.export import export_dataset

    roots = {tier: run_dir(spark, f"test_root_{tier}") for tier in ("lake", "warehouse")}
    for tier, name in (("lake", "invoices"), ("warehouse", "exchange_rates")):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{roots[tier]}/{name}.parquet")
    window = TimeWindow.parse("2024-01-10T00:00:00Z", "2024-01-12T00:00:00Z")
    dest = run_dir(spark, "test_two_roots")
    for name in ("invoices", "exchange_rates"):
        res = export_dataset(spark, roots, name, window, dest, schema_name="finance", table_name=f"{name}_in")
        assert res.rows_after > 0 and f"/finance/{name}_in/" in res.folder


def test_exports_without_line_breaks_are_read_in_parallel(spark):
    schema = "id long, note string"
    plain = [(i, [None, "", " a,\"b\" ", "\\N"][i % 4]) for i in range(20_000)]
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "65536")
    try:
        for rows, split in ((plain, True), ([*plain, (-1, "two\nlines"), (-2, "two\rlines")], False)):
            df = spark.createDataFrame(rows, schema)
            target = ExportTarget(run_dir(spark, "test_split"), "s", "t")
            result = export_window(df, None, None, target, file_name="f", source_path="p", csv_dialect="lossless", staged=split)
            back = exported_rows(spark, result, df.schema, "lossless")
            assert (back.rdd.getNumPartitions() > 1) == split
            assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
    finally:
        spark.conf.set(size, usual)
