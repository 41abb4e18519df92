"""Tables whose partitions are replaced: upserts from change logs, and loads of exported ranges."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lake_export import catalog
from lake_export.plans import loads, payments
from lake_export.session import run_dir
from lake_export.sinks import manifest


def files_of(df) -> set[str]:
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def loaded(tables) -> dict:
    return {name: Counter(tuple(r) for r in t.read(SparkSession.getActiveSession()).drop(loads.LOAD_DAY).collect())
            for name, t in tables.items()}


def test_loads_equal_the_selected_rows(spark, sf):
    """Made-up requests that overlap, repeat, select nothing or select by another column than the day key."""
    day = lambda d: f"2024-01-{d:02}T00:00:00Z"
    rows = [(1, "payments", day(3), day(6), "created_at_date"), (2, "payments", day(5), day(9), "created_at_date"),
            (3, "payments", day(5), day(9), "created_at_date"), (4, "payments", day(8), day(8), "updated_at"),
            (5, "refunds", day(1), day(4), "refund_time_date"), (6, "refunds", day(3), day(3), "refund_time"),
            (7, "fulfillment_mapping", day(1), day(1), None), (8, "fulfillment_mapping", day(2), day(2), None),
            (9, "invoices", day(4), day(4), "amount"), (10, "invoices", "2019-01-01T00:00:00Z", "2019-01-02T00:00:00Z", "created_at_date"),
            (11, "aging_a", day(1), day(9), "loaded_by"), (12, "aging_a", day(1), day(31), "report_date"),
            (13, "refunds", day(9), day(2), "refund_time_date")]
    schema = "request_id long, source_name string, start_date string, end_date string, partition_key string"
    requests = spark.createDataFrame(rows, schema).withColumn("run_id", F.lit(None).cast("string"))
    first = loads.load_requested_exports(spark, sf, requests, run_dir(spark, "test_loads"))
    read = lambda t: spark.read.parquet(f"{sf}/{t}.parquet")
    on = lambda c, lo, hi: F.date_format(F.to_utc_timestamp(c, "Asia/Jakarta"), "yyyy-MM-dd").between(lo, hi)
    want = {
        "payments": read("payments").where(F.col("created_at_date").between(20240103, 20240109) | on("updated_at", "2024-01-08", "2024-01-08")),
        "refunds": read("refunds").where(F.col("refund_time_date").between("2024-01-01", "2024-01-04") | on("refund_time", "2024-01-03", "2024-01-03")),
        "fulfillment_mapping": read("fulfillment_map"), "invoices": read("invoices").limit(0),
        "aging_a": read("receivable_aging").where("report_date between '2024-01-01' and '2024-01-31'").drop("loaded_by")}
    got = loaded(first)
    for name, df in want.items():
        assert got[name] == Counter(tuple(r) for r in df.collect()), name
    assert sum(got["payments"].values()) > read("payments").where("created_at_date between 20240103 and 20240109").count()

    # The same exports loaded again, in part and in another order, change nothing.
    ledger = manifest.read_manifest(spark, f"{first['payments'].folder.rpartition('/_tables')[0]}/_manifest")
    exported = read("payments").schema
    for ids in ([4], [1, 3], [2], [1, 2, 3, 4]):
        loads.load_exports(spark, first["payments"], ledger.where(F.col("request_id").isin(ids)), exported, "created_at_date")
        assert loaded({"payments": first["payments"]})["payments"] == got["payments"]


def test_a_load_replaces_what_the_source_has_changed(spark, sf):
    """A later export of a day takes the place of the earlier one, also where rows have gone."""
    root = run_dir(spark, "test_load_changes")
    source = spark.read.parquet(f"{sf}/payment_fees.parquet").where("created_at_date between 20240103 and 20240106")
    for name in catalog.TABLE_NAMES.values():
        (source if name == "payment_fees" else spark.read.parquet(f"{sf}/{name}.parquet").limit(1)).write.parquet(f"{root}/{name}.parquet")
    ask = lambda i, lo, hi: spark.createDataFrame(
        [(i, "payment_fees", f"{lo}T00:00:00Z", f"{hi}T00:00:00Z", "created_at_date", None)],
        "request_id long, source_name string, start_date string, end_date string, partition_key string, run_id string")
    dest = run_dir(spark, "test_load_changes_out")
    table = loads.load_requested_exports(spark, root, ask(1, "2024-01-01", "2024-01-31"), dest)["payment_fees"]
    assert table.read(spark).count() == source.count()
    changed = source.where("created_at_date not in (20240104, 20240105)").unionByName(source.where("created_at_date = 20240105").limit(1))
    changed.write.parquet(f"{root}-later/payment_fees.parquet")
    for name in set(catalog.TABLE_NAMES.values()) - {"payment_fees"}:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{root}-later/{name}.parquet")
    table = loads.load_requested_exports(spark, f"{root}-later", ask(2, "2024-01-04", "2024-01-05"), dest)["payment_fees"]
    assert loaded({"": table})[""] == Counter(tuple(r) for r in changed.collect())


def test_requests_for_the_same_days_share_exported_files(spark, sf):
    """Made-up requests: twenty for the same week write no more than one does."""
    ask = lambda n: spark.createDataFrame(
        [(i, "payments", "2024-01-03T00:00:00Z", "2024-01-09T00:00:00Z", "created_at_date", None) for i in range(n)],
        "request_id long, source_name string, start_date string, end_date string, partition_key string, run_id string")
    lines = []
    for n in (1, 20):
        dest = run_dir(spark, "test_shared_days")
        table = loads.load_requested_exports(spark, sf, ask(n), dest)["payments"]
        ledger = manifest.read_manifest(spark, f"{dest}/_manifest").collect()
        assert len(ledger) == n and {r["row_count"] for r in ledger} == {table.read(spark).count()}
        lines.append(sum(len(p.read_text().splitlines()) - 1 for p in Path(dest.removeprefix("file:")).rglob("*.csv")))
    assert lines[0] == lines[1] == table.read(spark).count()
