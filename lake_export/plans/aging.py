"""Loan aging snapshots: the receivable aging dataset (a) and the platform one (b).

Both hold loan balances on report days. Dataset b stores several columns with
other types (``dpd`` as text, ``report_date`` as compact text, ``is_written_off``
as a boolean), so combining them goes through explicit, NULL-safe conversions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.days import COMPACT, text_day, utc_date
from ..session import broadcast_if_small
from .common import table


def written_off_flag(col: str) -> Column:
    """Text flag to boolean: y/yes/true are true, n/no/false false, anything else NULL."""
    t = F.lower(F.trim(F.col(col)))
    return F.when(t.isin("y", "yes", "true"), F.lit(True)).when(t.isin("n", "no", "false"), F.lit(False))


def digits_int(col: str) -> Column:
    """Trimmed text read as int when it is all digits, else NULL."""
    t = F.trim(F.col(col))
    return F.when(t.rlike(r"^\d+$"), t.try_cast("int"))


def aging_combined(spark: SparkSession, root: str) -> DataFrame:
    """Both aging datasets as one typed table, one row per input row."""
    a = table(spark, root, "receivable_aging").select(
        F.lit("a").alias("source"), "loan_id", F.col("report_date").cast("date").alias("report_date"),
        F.col("customer_id").cast("string").alias("customer_id"), F.col("dpd").cast("int").alias("dpd"),
        "loan_bucket",
        F.col("outstanding_principal_amount_customer").cast("bigint").alias("principal"),
        written_off_flag("is_written_off").alias("is_written_off"))
    b_raw = table(spark, root, "platform_aging")
    b = b_raw.select(
        F.lit("b").alias("source"), "loan_id", text_day(F.col("report_date"), COMPACT).alias("report_date"),
        F.col("customer_id").cast("string").alias("customer_id"), digits_int("dpd").alias("dpd"),
        "loan_bucket",
        F.col("outstanding_principal_amount_customer").cast("bigint").alias("principal"),
        F.col("is_written_off").cast("boolean").alias("is_written_off"))
    return a.unionByName(b)


def aging_outstanding_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Loans and outstanding principal and late fee per report day and bucket."""
    snaps = table(spark, root, "receivable_aging").distinct()
    return (snaps.groupBy("report_date", "loan_bucket")
                 .agg(F.count_distinct("loan_id").alias("loans"),
                      F.sum(F.col("outstanding_principal_amount_customer").cast("bigint")).alias("principal"),
                      F.sum(F.col("outstanding_late_fee_customer").cast("bigint")).alias("late_fee")))


def loan_latest_snapshot(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Each loan's most recent snapshot on or before ``as_of`` (replays give one row)."""
    cols = ["loan_id", "report_date", "dpd", "loan_bucket", "outstanding_principal_amount_customer",
            "is_written_off"]
    # Copies collapse in the map-side half of the distinct before rows meet per loan.
    snaps = (table(spark, root, "receivable_aging").where(F.col("report_date") <= F.lit(as_of))
             .select(*cols).distinct())
    w = Window.partitionBy("loan_id")
    latest = snaps.withColumn("_last", F.max("report_date").over(w))
    return latest.where(F.col("report_date") == F.col("_last")).drop("_last")


def loan_bucket_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a loan's bucket between consecutive report days."""
    daily = (table(spark, root, "receivable_aging")
             .groupBy("loan_id", "report_date").agg(F.min("loan_bucket").alias("to_bucket")))
    w = Window.partitionBy("loan_id").orderBy("report_date")
    with_prev = daily.withColumn("from_bucket", F.lag("to_bucket").over(w))
    return (with_prev.where(F.col("from_bucket").isNotNull() & (F.col("from_bucket") != F.col("to_bucket")))
                     .select("loan_id", "report_date", "from_bucket", "to_bucket"))


def first_write_off(spark: SparkSession, root: str) -> DataFrame:
    """For each written-off loan, its first written-off report day and that day's smallest dpd."""
    snaps = table(spark, root, "receivable_aging").where(written_off_flag("is_written_off"))
    per_day = snaps.groupBy("loan_id", "report_date").agg(F.min("dpd").alias("dpd"))
    first = per_day.groupBy("loan_id").agg(F.min(F.struct("report_date", "dpd")).alias("f"))
    return first.select("loan_id", F.col("f.report_date").alias("first_report_date"),
                        F.col("f.dpd").alias("dpd"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Column types of both aging datasets side by side, to plan one typed union."""
    a = {f.name: f.dataType.simpleString() for f in table(spark, root, "receivable_aging").schema.fields}
    b = {f.name: f.dataType.simpleString() for f in table(spark, root, "platform_aging").schema.fields}
    rows = []
    for name in list(a) + [n for n in b if n not in a]:
        ta, tb = a.get(name), b.get(name)
        status = ("only_b" if ta is None else "only_a" if tb is None
                  else "same" if ta == tb else "drift")
        rows.append((name, ta, tb, status))
    return spark.createDataFrame(rows, "column string, type_a string, type_b string, status string")


def dpd_bucket(dpd: Column) -> Column:
    """The aging bucket that days past due fall in: Current, 1-30, 31-60, 61-90, >90."""
    return (F.when(dpd.isNull(), F.lit(None).cast("string"))
             .when(dpd <= 0, F.lit("Current"))
             .when(dpd <= 30, F.lit("1-30"))
             .when(dpd <= 60, F.lit("31-60"))
             .when(dpd <= 90, F.lit("61-90"))
             .otherwise(F.lit(">90")))


def aging_bucket_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose stored bucket disagrees with the bucket their dpd falls in.

    Replayed copies count once; rows without dpd are not checked.
    """
    snaps = (table(spark, root, "receivable_aging")
             .select("loan_id", "report_date", "dpd", "loan_bucket").distinct())
    expected = dpd_bucket(F.col("dpd"))
    return (snaps.where(F.col("dpd").isNotNull() & ~expected.eqNullSafe(F.col("loan_bucket")))
                 .select("loan_id", "report_date", "dpd", "loan_bucket", expected.alias("expected_bucket")))


def _balance() -> Column:
    """A loan's balance among its rows of one report day: the largest known principal, so replays don't count twice."""
    return F.max(F.col("outstanding_principal_amount_customer").cast("long"))


def receivable_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """How outstanding principal moves from each report day to the next.

    Report days are numbered, so a loan's neighbouring balances tell whether it was there on the day
    before and stays on the day after. Each balance counts on its own day (opened, increased or repaid)
    and as the next day's opening (closed if the loan is gone by then). ``opening + opened + increased -
    repaid - closed`` is ``closing``, and the next day's ``opening``.
    """
    snaps = table(spark, root, "receivable_aging")
    days = snaps.select("report_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("report_date")))
    days = broadcast_if_small(days)
    balances = (snaps.groupBy("loan_id", "report_date").agg(_balance().alias("balance")).where(F.col("balance").isNotNull())
                .join(days, "report_date"))
    loan = Window.partitionBy("loan_id").orderBy("day")
    before = F.when(F.lag("day").over(loan) == F.col("day") - 1, F.lag("balance").over(loan))
    stays = F.coalesce(F.lead("day").over(loan) == F.col("day") + 1, F.lit(False))
    steps = balances.withColumns({"before": before, "stays": stays})
    own = steps.select("day", F.lit(0).alias("opening"), F.when(F.col("before").isNull(), F.col("balance")).alias("opened"),
                       F.greatest(F.col("balance") - F.col("before"), F.when(F.col("before").isNotNull(), 0)).alias("increased"),
                       F.greatest(F.col("before") - F.col("balance"), F.when(F.col("before").isNotNull(), 0)).alias("repaid"),
                       F.lit(0).alias("closed"), F.col("balance").alias("closing"))
    carried = steps.select((F.col("day") + 1).alias("day"), F.col("balance").alias("opening"), F.lit(0).alias("opened"),
                           F.lit(0).alias("increased"), F.lit(0).alias("repaid"),
                           F.when(~F.col("stays"), F.col("balance")).alias("closed"), F.lit(0).alias("closing"))
    parts = ["opening", "opened", "increased", "repaid", "closed", "closing"]
    sums = own.unionByName(carried).groupBy("day").agg(*[F.sum(c).alias(c) for c in parts])
    return days.join(sums, "day", "left").select("report_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in parts])


def loan_vintages(spark: SparkSession, root: str, overdue_after: int = 30) -> DataFrame:
    """Loans by month of disbursement, followed through the months of reports: ever overdue, and still owed.

    Each loan adds to the month in which it was first overdue; running sums over the cohort's months follow.
    """
    month = lambda day: F.trunc(day, "month")
    snaps = table(spark, root, "receivable_aging")
    days = (snaps.groupBy("loan_id", "report_date")
            .agg(_balance().alias("balance"), F.min("disbursement_date").alias("disbursed"),
                 F.coalesce(F.bool_or(F.col("dpd") > overdue_after), F.lit(False)).alias("overdue")))
    loan = Window.partitionBy("loan_id")
    days = days.select("loan_id", "report_date", "balance", month(utc_date(F.min("disbursed").over(loan))).alias("cohort"),
                       F.min(F.when(F.col("overdue"), month("report_date"))).over(loan).alias("overdue_from"))
    months = broadcast_if_small(snaps.groupBy(month("report_date").alias("month")).agg(F.max("report_date").alias("report_date")))
    last = months.agg(F.max("month")).first()[0]
    owed = (days.join(months, "report_date").groupBy("cohort", "month").agg(F.sum("balance").alias("outstanding")))
    loans = days.groupBy("loan_id").agg(F.first("cohort").alias("cohort"), F.first("overdue_from").alias("overdue_from"))
    fell = loans.groupBy("cohort", F.greatest("cohort", "overdue_from").alias("month"), F.col("overdue_from").isNotNull().alias("fell")).count()
    sizes = fell.groupBy("cohort").agg(F.sum("count").alias("loans"))
    every_month = F.explode(F.sequence(F.col("cohort"), F.lit(last), F.expr("interval 1 month"))).alias("month")
    grid = sizes.where(F.col("cohort") <= F.lit(last)).select("cohort", "loans", every_month)
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    curve = (grid.join(fell.where("fell").drop("fell"), ["cohort", "month"], "left")
             .withColumn("ever_overdue", F.coalesce(F.sum("count").over(so_far), F.lit(0)))
             .join(months.select("month"), "month").join(owed, ["cohort", "month"], "left"))
    return curve.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.date_format("month", "yyyy-MM").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("age"), "loans", "ever_overdue",
        (F.col("ever_overdue") / F.col("loans")).alias("overdue_share"), F.coalesce("outstanding", F.lit(0)).alias("outstanding"))
