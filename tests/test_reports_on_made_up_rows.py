"""Reports over small tables made up for the tests, where the expected rows can be read off."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from lake_export.plans import aging, closing, late_days
from lake_export.plans.export import ExportTarget
from lake_export.session import run_dir
from lake_export.sinks import manifest

UTC = dt.timezone.utc


def lake(spark, **tables) -> str:
    root = run_dir(spark, "test_made_up")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_loan_vanishes_and_returns(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("a", day(1), 100), ("a", day(1), None), ("a", day(1), 100), ("b", day(1), 50),
            ("b", day(8), 70), ("a", day(8), None),  # a has no known balance: absent
            ("a", day(15), 90), ("b", day(15), 60),
            ("c", day(22), None)]  # a day without any balance
    root = lake(spark, receivable_aging=("loan_id string, report_date date, outstanding_principal_amount_customer int", rows))
    got = [tuple(r) for r in aging.receivable_rollforward(spark, root).orderBy("report_date").collect()]
    assert got == [(day(1), 0, 150, 0, 0, 0, 150), (day(8), 150, 0, 20, 0, 100, 70),
                   (day(15), 70, 90, 0, 10, 0, 150), (day(22), 150, 0, 0, 0, 150, 0)]


MONEY = "decimal(18,2)"
RATES = ("rate_id long, from_currency string, to_currency string, conversion_type string, conversion_rate double, "
         "last_update_date timestamp, conversion_date_date int",
         [(1, "USD", "IDR", "Corporate", 15000.0, dt.datetime(2024, 1, 1, tzinfo=UTC), 20240101)])


def test_bookings_without_invoice_and_fees_shared_by_lines(spark):
    from decimal import Decimal as D

    at = dt.datetime(2024, 1, 5, 12, tzinfo=UTC)
    pay = lambda i, seq, inv, amount, cur, status="CAPTURED": (i, seq, inv, status, amount and D(amount), cur, at, 20240105)
    root = lake(
        spark, exchange_rates=RATES,
        invoices=("invoice_id long, booking_id string, customer_id long", [(1, "B1", 1), (2, "B1", 1), (3, "B2", 1)]),
        payments=(f"payment_id long, change_seq int, invoice_id long, status string, amount {MONEY}, currency string, "
                  "updated_at timestamp, created_at_date int",
                  [pay(10, 2, 1, 2, "usd "), pay(10, 3, 1, 9, "USD"), pay(11, 1, 99, 5, "IDR"), pay(12, 1, None, None, "IDR"),
                   pay(13, 1, 3, 7, "EUR"), pay(14, 1, 3, 7, "IDR", "FAILED")]),
        refunds=(f"refund_id long, pd_booking_id string, refund_time timestamp, currency string, refund_amount {MONEY}, refund_status string",
                 [(1, "B3", at, "IDR", D(40), "paid"), (2, "B1", at, "IDR", D(1), "REJECTED"), (3, "B2", at, "IDR", D(9), "PAID")]),
        payment_fees=(f"fee_id long, payment_id long, currency string, fee_amount {MONEY}, created_at_date int",
                      [(1, 10, "IDR", D(90), 20240105), (1, 10, "IDR", D(90), 20240105), (2, 10, "EUR", D(5), 20240105), (3, 11, "IDR", D(5), 20240105)]),
        fulfillment_map=("sheet_row long, fulfillment_id string, wholesaler_code string", [(1, "f1", "W1"), (2, "F2", "W2")]),
        train_sales=(f"pd_booking_id string, fulfillment_id string, purchase_delivery_timestamp timestamp, total_amount_idr {MONEY}, provider_commission_idr {MONEY}",
                     [("B1", "F1", at, D(10), D(50)), ("B1", "F1 ", at, None, D(50)), ("B1", "f2", at, D(10), D(50)), ("B9", "F3", at, None, D(1))]))
    got = {r["booking_id"]: tuple(r)[1:] for r in closing.booking_balances(spark, root).collect()}
    assert got == {"B1": (2, 30000.0, 0.0, 0, False), "B2": (1, 0.0, 9.0, 1, False), "B3": (0, 0.0, 40.0, 0, True),
                   None: (0, 5.0, 0.0, 1, False)}
    margin = {r["wholesaler_code"]: (r["lines"], r["fees_idr"], r["margin_idr"]) for r in closing.train_margin_by_wholesaler(spark, root).collect()}
    assert margin == {"W1": (2, 60.0, 40.0), "W2": (1, 30.0, 20.0), None: (1, 0.0, 1.0)}


def test_late_capture_replaces_the_one_that_stood_at_the_close(spark):
    from decimal import Decimal as D

    at = lambda month, day: dt.datetime(2024, month, day, tzinfo=UTC)
    rows = [(1, 2, "CAPTURED", D(10), "IDR", at(1, 20), 20240120), (1, 1, "CAPTURED", D(8), "IDR", at(1, 19), 20240204),
            (2, 1, "CAPTURED", D(5), "IDR", at(1, 31), 20240203), (2, 1, "CAPTURED", D(5), "IDR", at(1, 31), 20240203),
            (3, 1, "CAPTURED", D(3), "IDR", at(1, 31), 20240204)]
    root = lake(spark, payments=(f"payment_id long, change_seq int, status string, amount {MONEY}, currency string, updated_at timestamp, created_at_date int", rows))
    assert [tuple(r) for r in closing.restate_closed_months(spark, root).collect()] == [("2024-01", "IDR", 2, 3, D(15), D(16), D(1))]


def test_only_touched_days_are_exported(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    rows = [(i, text, at(day, hour), load) for i, (day, hour, load, text) in enumerate([
        (3, 23, 2, " a\n,\"b\" "), (3, 0, 1, ""), (4, 0, 1, None), (4, 23, 1, "\\N"), (5, 1, 2, "\\"), (6, 1, 1, "x"), (6, 1, 1, "x"), (7, 0, 1, "y")])]
    rows += [(99, "no time", None, 2), rows[0]]
    log = spark.createDataFrame(rows, "id long, text string, changed timestamp, load int")
    days = late_days.touched_days(log.where("load = 2"), "changed")
    assert days == [dt.date(2024, 1, 3), dt.date(2024, 1, 5)]
    target = ExportTarget(run_dir(spark, "test_late_days"), "s", "t")
    got = late_days.export_days(log, "changed", days, target, "log")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in log.where("id in (0, 1, 4)").collect())
    ledger = {r["min_key"]: r["row_count"] for r in manifest.read_manifest(spark, target.ledger_path).collect()}
    assert ledger == {"20240103": 3, "20240105": 1}
    plan = log.where(late_days.on_days("changed", log.schema["changed"].dataType, [dt.date(2024, 1, d) for d in (3, 4, 5, 9)]))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("<") == 2  # two runs of days
    assert late_days.export_days(log, "changed", [], target, "log").where(F.lit(True)).count() == 0
