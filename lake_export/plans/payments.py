"""Reports over invoices, the payment change log and acquirer fee files.

The payment log holds one row per status change; a payment's current state is its
row with the highest ``change_seq``. Status, method and currency codes vary in case
and outer spaces, so they are trimmed and case-folded wherever they are compared
or grouped. Amounts are never converted between currencies here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.days import day_key_text, day_of, utc_date
from ..functions.json_fields import parse_json, scalar_text
from ..operators.dedupe import current_state, normalized
from ..operators.upsert import merge_changes, read_current, state_table
from ..session import run_dir
from ..sinks.tables import PartitionedTable
from .common import table

MONEY = "decimal(28,2)"


def captured(status_col: str = "status"):
    """True when the status, trimmed and upper-cased, is CAPTURED."""
    return normalized(status_col) == "CAPTURED"


def latest_payment_state(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's current row, all columns unchanged."""
    return current_state(table(spark, root, "payments"))


def tenant_daily_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and amount per tenant, day key and normalised currency."""
    inv = table(spark, root, "invoices")
    return (inv.groupBy("tenant_id", "created_at_date", normalized("currency").alias("currency"))
               .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(MONEY).alias("amount")))


def payment_fee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fees per acquirer, day key and currency; re-sent fee rows count once."""
    fees = table(spark, root, "payment_fees").dropDuplicates(["fee_id"])
    return (fees.groupBy("acquirer", "created_at_date", "currency")
                .agg(F.count(F.lit(1)).alias("fees"),
                     F.count_distinct("payment_id").alias("payments"),
                     F.sum("fee_amount").cast(MONEY).alias("fee_amount"),
                     F.avg("mdr_rate").alias("mean_mdr_rate")))


def fee_payment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fees whose payment is unknown or was never captured (or refunded)."""
    fees = table(spark, root, "payment_fees").select("fee_id", "payment_id").dropDuplicates(["fee_id"])
    pays = (table(spark, root, "payments")
            .groupBy("payment_id")
            .agg(F.max(normalized("status").isin("CAPTURED", "REFUNDED")).alias("was_captured")))
    joined = fees.join(pays, "payment_id", "left")
    issue = (F.when(F.col("was_captured").isNull(), F.lit("unknown_payment"))
              .when(~F.col("was_captured"), F.lit("not_captured")))
    return joined.select("fee_id", "payment_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def _captured_current(spark: SparkSession, root: str) -> DataFrame:
    return current_state(table(spark, root, "payments")).where(captured())


def top_customers_by_payments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most captured payments (ties: smaller id first)."""
    per_customer = (_captured_current(spark, root).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("captured_payments")))
    top = per_customer.orderBy(F.col("captured_payments").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("captured_payments").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "captured_payments")


def _reconciled(spark: SparkSession, root: str, extra: list[str], as_of: dt.date | None = None) -> DataFrame:
    """Invoices with attempts, captured amount and outcome, plus ``extra`` invoice columns.

    With ``as_of``, later invoices and payment changes are left out; undated ones count.
    """
    changes, inv = table(spark, root, "payments"), table(spark, root, "invoices")
    if as_of is not None:
        key_type = inv.schema["created_at_date"].dataType
        changes = changes.where(F.coalesce(utc_date(F.col("updated_at")) <= F.lit(as_of), F.lit(True)))
        inv = inv.where(F.coalesce(day_of("created_at_date", key_type) <= F.lit(as_of), F.lit(True)))
    cur = current_state(changes)
    per_invoice = (cur.where(F.col("invoice_id").isNotNull())
                   .groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count_if(captured()).alias("captures"),
                        F.sum(F.when(captured(), F.col("amount"))).alias("captured_sum")))
    joined = inv.select("invoice_id", "amount", *extra).join(per_invoice, "invoice_id", "left")
    cap = F.coalesce(F.col("captured_sum"), F.lit(0)).cast(MONEY)
    outcome = (F.when(F.col("amount").isNull(), F.lit("unknown"))
                .when(F.coalesce(F.col("captures"), F.lit(0)) == 0, F.lit("unpaid"))
                .when(cap == F.col("amount"), F.lit("paid"))
                .when(cap < F.col("amount"), F.lit("under"))
                .otherwise(F.lit("over")))
    return joined.select("invoice_id", "amount",
                         F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                         cap.alias("captured_amount"), outcome.alias("outcome"), *extra)


def invoice_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice with its payment attempts, captured amount and outcome."""
    return _reconciled(spark, root, [])


def payment_method_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Captured payments per method, UTC day of the current row and currency."""
    cur = _captured_current(spark, root)
    return (cur.groupBy(normalized("method", "lower").alias("method"),
                        utc_date(F.col("updated_at")).alias("day"),
                        normalized("currency").alias("currency"))
               .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount")))


def approx_distinct_customers_per_day(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Distinct customers per day key, estimated with mergeable HLL sketches.

    Sketches are built per partition and merged, so a customer holding a large
    share of the rows costs nothing extra. With ``lg_k`` 14 the relative error is
    about 0.8%; small counts are held exactly in the sketch's list mode.
    """
    pays = table(spark, root, "payments")
    key_type = pays.schema["created_at_date"].dataType
    est = (pays.groupBy("created_at_date")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("est")))
    return est.select(day_key_text("created_at_date", key_type).alias("day_key"),
                      F.col("est").cast("double").alias("customers"))


def approx_payment_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of captured amounts per currency (rank error 1/accuracy)."""
    cur = _captured_current(spark, root).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = (cur.groupBy(normalized("currency").alias("currency"))
              .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def invoice_promo_usage(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and amounts per promotion code found at ``promo.code`` of the metadata."""
    inv = table(spark, root, "invoices")
    coded = inv.select(scalar_text(parse_json("metadata"), "promo.code").alias("promo_code"), "amount")
    return (coded.where(F.col("promo_code").isNotNull()).groupBy("promo_code")
                 .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(MONEY).alias("amount")))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day key: rows, rows landing after their event day, and the largest lag.

    Rows are first counted per (day key, UTC event day) pair, so the day arithmetic
    runs on those pairs rather than on every change row.
    """
    pays = table(spark, root, "payments")
    key_type = pays.schema["created_at_date"].dataType
    pairs = (pays.groupBy("created_at_date", utc_date(F.col("updated_at")).alias("event_day"))
                 .agg(F.count(F.lit(1)).alias("n")))
    lagged = pairs.withColumn("lag_days", F.datediff(day_of("created_at_date", key_type), F.col("event_day")))
    agg = (lagged.groupBy("created_at_date")
                 .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("lag_days") >= 1, F.col("n")).otherwise(0))
                      .alias("late_rows"), F.max("lag_days").cast("int").alias("max_lag_days")))
    return agg.select(day_key_text("created_at_date", key_type).alias("day_key"),
                      "rows", "late_rows", "max_lag_days")


def retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every payment attempt resolved to the first attempt of its retry chain."""
    from ..operators.chains import resolve_chains

    edges = table(spark, root, "payments").select("payment_id", "retry_of", "change_seq")
    return resolve_chains(edges, "payment_id", "retry_of")


def tenant_payments(spark: SparkSession, root: str, tenant: str = "1") -> DataFrame:
    """Rows of one tenant of the payment log, replays included."""
    from ..sources.scans import filter_tenant

    return filter_tenant(table(spark, root, "payments"), tenant)



def apply_daily_changes(table: PartitionedTable, log: DataFrame) -> None:
    """Merge a payment change log into its current-state table, one day key after the other.

    The list of day keys is the only thing brought to the driver.
    """
    days = [r[0] for r in log.select("created_at_date").distinct().orderBy("created_at_date").collect()]
    for day in days:
        merge_changes(table, log.where(F.col("created_at_date").eqNullSafe(F.lit(day))), "payment_id", "change_seq")


def payments_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every payment, built by merging the change log day by day into a new table."""
    log = table(spark, root, "payments")
    folder = run_dir(spark, "payments_upsert")
    state = state_table(spark, f"payments_current_{folder.rsplit('/', 1)[1]}", log.schema, folder)
    apply_daily_changes(state, log)
    return read_current(spark, state)


def invoice_receivable_aging(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Open invoice balances as of a day, in the aging buckets of the loan snapshots.

    An invoice is open when it is neither void nor expired, its amount is known and its
    captured payments, in their state on that day, fall short of it. Invoices and payment
    changes after ``as_of`` don't count; an invoice's own status has no history. Days past due are ``as_of``
    minus the UTC day of ``due_at``; invoices not yet due are ``Current`` and those
    without a due date form a NULL bucket. One row per bucket and currency (trimmed,
    upper-cased): open invoices and outstanding amount.
    """
    from .aging import dpd_bucket

    open_ = _reconciled(spark, root, ["currency", "due_at", "status"], as_of).where(
        F.col("outcome").isin("unpaid", "under")
        & ~F.coalesce(normalized("status").isin("VOID", "EXPIRED"), F.lit(False)))
    # Unknown due dates stay unbucketed (greatest() would skip the NULL).
    dpd = F.when(F.col("due_at").isNotNull(),
                 F.greatest(F.datediff(F.lit(as_of), utc_date(F.col("due_at"))), F.lit(0)))
    staged = open_.select(dpd_bucket(dpd).alias("bucket"), normalized("currency").alias("currency"),
                          (F.col("amount") - F.col("captured_amount")).alias("outstanding"))
    return (staged.groupBy("bucket", "currency")
                  .agg(F.count(F.lit(1)).alias("invoices"),
                       F.sum("outstanding").cast(MONEY).alias("outstanding_amount")))


def payment_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each status follows another in the payment change log.

    Replayed copies count once; statuses are trimmed and upper-cased. For each payment,
    consecutive changes (by ``change_seq``) form one transition; the first change
    forms one from a NULL status.
    """
    changes = (table(spark, root, "payments")
               .select("payment_id", "change_seq", normalized("status").alias("status")).distinct())
    w = Window.partitionBy("payment_id").orderBy("change_seq")
    steps = changes.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
