"""Values that must not pass as something close to them: JSON with a rest, tiny fractions, void invoices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lake_export.functions.json_fields import extract_json_strings
from lake_export.functions.times import audit_time_ranges

UTC = dt.timezone.utc


@pytest.mark.parametrize("text,want", [
    ('{"a":1}', "1"), ('{"a":1} x', None), ('{"a":1}]', None), ('{"a":1}{"a":2}', None), ('{"a":1},2', None), ("", None),
    ('{"a":1e-20}', "0.00000000000000000001"), ('{"a":-2.5e-3}', "-0.0025"), ('{"a":1e30}', "1" + "0" * 30),
    ('{"a":1.25e9}', "1250000000"), ('{"a":12.50}', "12.5"), ('{"a":"#end"}', "#end"), ('{"a":1.5e-7}', "0.00000015")])
def test_json_is_read_whole_and_numbers_are_plain(spark, text, want):
    rows = spark.createDataFrame([(1, text)], "id int, doc string")
    assert extract_json_strings(rows, "doc", ["a"], ["id"]).first()["a"] == want


def test_fractions_below_a_microsecond_count(spark):
    rows = spark.createDataFrame([(1, "2024-01-01T00:00:00.0000001Z", "2024-01-01T01:00:00Z"),
                                  (2, "2024-01-01T00:00:00.0000000Z", "2024-01-02T00:00:00.000000001Z")],
                                 "id int, s string, e string")
    got = audit_time_ranges(rows, "s", "e", dt.datetime(2024, 1, 2, tzinfo=UTC), "id").orderBy("id").collect()
    assert [(r["whole_hour"], r["not_future"]) for r in got] == [(False, True), (False, False)]


@pytest.fixture
def billing(spark, tmp_path):
    """Four invoices of January 2024 and one of March; the first is paid in February."""
    due = dt.datetime(2024, 1, 1, tzinfo=UTC)
    invoices = [(i, 10.0, s, "IDR", due, 20240102) for i, s in enumerate(["OPEN", "VOID", " expired", None])]
    invoices.append((4, 10.0, "OPEN", "IDR", due, 20240301))
    spark.createDataFrame(invoices, "invoice_id long, amount double, status string, currency string, "
                                    "due_at timestamp, created_at_date int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")).write.parquet(f"{tmp_path}/invoices.parquet")
    changes = [(1, 1, 0, "PENDING", 10.0, dt.datetime(2024, 1, 3, tzinfo=UTC)),
               (1, 2, 0, "CAPTURED", 10.0, dt.datetime(2024, 2, 1, tzinfo=UTC))]
    spark.createDataFrame(changes, "payment_id long, change_seq int, invoice_id long, status string, "
                                   "amount double, updated_at timestamp").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")).write.parquet(f"{tmp_path}/payments.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("as_of,open_invoices", [
    (dt.date(2024, 1, 31), 2), (dt.date(2024, 2, 1), 1), (dt.date(2024, 3, 1), 2)])
def test_open_invoices_of_a_day(spark, billing, as_of, open_invoices):
    from lake_export.plans.payments import invoice_receivable_aging

    assert invoice_receivable_aging(spark, billing, as_of).agg(F.sum("invoices")).first()[0] == open_invoices
