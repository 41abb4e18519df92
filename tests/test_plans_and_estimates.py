"""Physical plans (pushdown, pruning, no Python in the hot path) and estimate accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lake_export.plans import payments, reads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_key_filter_to_parquet(spark, sf):
    plan = _plan(reads.invoices_in_window(spark, sf))
    assert "PushedFilters: [IsNotNull(created_at_date), GreaterThanOrEqual(created_at_date,20240110)" in plan
    assert "LessThanOrEqual(created_at_date,20240112)" in plan


def test_text_key_bounds_are_pushed(spark, sf):
    plan = _plan(reads.refunds_across_new_year(spark, sf))
    assert "GreaterThanOrEqual(refund_time_date,2023-12-31)" in plan
    assert "LessThanOrEqual(refund_time_date,2024-01-02)" in plan


def test_partition_pruning_on_folder_layout(spark, sf):
    from lake_export.functions.window import TimeWindow
    from lake_export.session import run_dir
    from lake_export.sources import scans

    root = run_dir(spark, "test_pruning")
    spark.read.parquet(f"{sf}/invoices.parquet").write.partitionBy("created_at_date").parquet(root)
    window = TimeWindow.parse("2024-01-10T00:00:00Z", "2024-01-12T00:00:00Z")
    df = scans.scan_padded(spark, root, window, "created_at_date", pad=1)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(created_at_date" in plan
    direct = spark.read.parquet(f"{sf}/invoices.parquet").where(F.col("created_at_date").between(20240109, 20240113))
    assert df.count() == direct.count()


def test_projection_prunes_columns(spark, sf):
    plan = _plan(payments.late_arrival_report(spark, sf))
    assert "ReadSchema: struct<updated_at:timestamp,created_at_date:int>" in plan


@pytest.mark.parametrize("job", [payments.invoice_promo_usage, payments.payment_method_daily_totals,
                                 payments.approx_distinct_customers_per_day, reads.delivery_items_deduped])
def test_no_python_evaluation(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_customer_estimates(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    est = {r["day_key"]: r["customers"] for r in payments.approx_distinct_customers_per_day(spark, root).collect()}
    exact = {str(r[0]): r[1] for r in spark.read.parquet(f"{root}/payments.parquet")
             .groupBy("created_at_date").agg(F.count_distinct("customer_id")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    cur = payments.latest_payment_state(spark, root)
    amounts = {}
    for r in cur.where(F.upper(F.trim("status")) == "CAPTURED").where(F.col("amount").isNotNull()) \
                .select(F.upper(F.trim("currency")).alias("c"), F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r["c"], []).append(r["a"])
    got = {r["currency"]: r for r in payments.approx_payment_amount_quantiles(spark, root).collect()}
    assert set(got) == set(amounts)
    for cur_code, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cur_code]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[cur_code][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (cur_code, col)
