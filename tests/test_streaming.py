"""Streaming jobs over a folder that receives files, stopped and restarted midway."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from lake_export.session import run_dir
from lake_export.streaming import jobs

SCHEMA = "payment_id long, change_seq int, status string, created_at_date int, tenant_id int, amount decimal(18,2)"

# Made-up change rows: a replayed copy, a late lower sequence, a NULL tenant and amount.
FIRST = [(1, 1, "PENDING", 20240101, 1, 10.0), (1, 2, "CAPTURED", 20240101, 1, 10.0),
         (2, 1, "PENDING", 20240101, None, None), (2, 1, "PENDING", 20240101, None, None)]
SECOND = [(1, 1, "PENDING", 20240102, 1, 10.0), (2, 3, "FAILED", 20240102, None, 5.0),
          (3, 1, "PENDING", 20240102, 2, 7.5)]


def _frame(spark, rows):
    return spark.createDataFrame([(a, b, c, d, e, None if f is None else Decimal(str(f)))
                                  for a, b, c, d, e, f in rows], SCHEMA)


def _feed(spark, start):
    inbox, checkpoint = run_dir(spark, "test_stream_inbox"), run_dir(spark, "test_stream_ck")
    _frame(spark, FIRST).coalesce(1).write.parquet(inbox)
    start(inbox, checkpoint).awaitTermination()
    _frame(spark, SECOND).coalesce(1).write.mode("append").parquet(inbox)
    start(inbox, checkpoint).awaitTermination()
    start(inbox, checkpoint).awaitTermination()  # nothing new: a no-op run


def test_running_totals_equal_batch_totals(spark):
    target = run_dir(spark, "test_stream_totals")
    schema = _frame(spark, FIRST).schema
    keys = ["tenant_id", "created_at_date"]
    _feed(spark, lambda inbox, ck: jobs.running_totals(spark, inbox, schema, target, ck, keys))
    got = sorted((tuple(r) for r in jobs.read_running_totals(spark, target, keys)
                  .select("tenant_id", "created_at_date", "invoices", "amount").collect()), key=repr)
    whole = _frame(spark, FIRST + SECOND)
    want = sorted((tuple(r) for r in whole.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("amount")).collect()),
                  key=repr)
    assert got == want


def test_exported_days_count_each_row_once(spark):
    dest = run_dir(spark, "test_stream_export")
    schema = _frame(spark, FIRST).schema
    _feed(spark, lambda inbox, ck: jobs.export_new_days(spark, inbox, schema, dest, ck))
    got = {r["created_at_date"]: r["row_count"] for r in jobs.exported_day_counts(spark, dest).collect()}
    assert got == {20240101: 4, 20240102: 3}


def test_hourly_counts_close_hours_and_drop_late_rows(spark):
    import datetime as dt

    utc = dt.timezone.utc
    inbox, checkpoint = run_dir(spark, "test_hourly_inbox"), run_dir(spark, "test_hourly_ck")
    target = run_dir(spark, "test_hourly_out")
    schema = "payment_id long, updated_at timestamp"

    def arrive(*times):
        rows = [(i, dt.datetime(2024, 1, 10, h, m, tzinfo=utc)) for i, (h, m) in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        jobs.hourly_counts(spark, inbox, spark.createDataFrame([], schema).schema, target, checkpoint,
                           lateness="1 hour").awaitTermination()

    # Made-up change times: two in hour 10, one in hour 11, then time moves to 13:00,
    # then a row for hour 10 arrives after that hour has closed.
    arrive((10, 5), (10, 30), (11, 10))
    arrive((13, 0))
    arrive((10, 50))
    got = {r["hour_start"].astimezone(utc).hour: r["changes"] for r in spark.read.parquet(target).collect()}
    assert got == {10: 2, 11: 1}
