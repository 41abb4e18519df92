"""Dataset presets: how each named dataset of the lake is located and scanned.

A lake is a root folder (any URI Spark opens) holding one Parquet dataset per
name. A preset names the dataset's folder, its storage tier, the day-key column
used for range scans, the days of padding its scans add at each end, how its
schema is obtained, and its scan policy (see :mod:`lake_export.sources.scans`).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Scan policies.
SNAPSHOT = "snapshot"   # read whole, no window
DATED = "dated"         # window on the scan key
TENANT = "tenant"       # window on the scan key and one tenant

# Schema modes.
INFERRED = "inferred"
MERGED = "merged"
DECLARED = "declared"
DRIFTING = "drifting"   # files disagree on column types: read per type group


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is read."""

    name: str
    folder: str
    tier: str = "lake"
    scan_key: str | None = None
    key_format: str | None = None
    pad_days: int = 0
    schema_mode: str = INFERRED
    policy: str = DATED
    schema: T.StructType | None = None
    export_name: str | None = None
    drift_targets: dict[str, str] = field(default_factory=dict)

    @property
    def dated(self) -> bool:
        return self.scan_key is not None


# The 23 declared columns of the receivable-aging snapshots, in stored order. Partition
# columns such as report_date are appended by Spark after a declared schema.
RECEIVABLE_AGING_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("financing_type", T.StringType()),
    T.StructField("source_of_fund", T.StringType()),
    T.StructField("disbursement_date", T.TimestampType()),
    T.StructField("due_date", T.TimestampType()),
    T.StructField("dpd", T.IntegerType()),
    T.StructField("loan_bucket", T.StringType()),
    T.StructField("outstanding_principal_amount_customer", T.IntegerType()),
    T.StructField("outstanding_principal_amount_funder_portion", T.IntegerType()),
    T.StructField("outstanding_principal_amount_third_party_portion", T.IntegerType()),
    T.StructField("outstanding_interest_amount_after_subsidy_customer", T.IntegerType()),
    T.StructField("outstanding_interest_amount_after_subsidy_funder_portion", T.IntegerType()),
    T.StructField("outstanding_interest_amount_after_subsidy_third_party_portion", T.IntegerType()),
    T.StructField("outstanding_late_fee_customer", T.IntegerType()),
    T.StructField("outstanding_late_fee_funder_portion", T.DoubleType()),
    T.StructField("outstanding_late_fee_third_party_portion", T.DoubleType()),
    T.StructField("accrued_interest_amount_before_subsidy", T.IntegerType()),
    T.StructField("unearned_interest_amount_before_subsidy", T.IntegerType()),
    T.StructField("accrued_subsidy_amount", T.IntegerType()),
    T.StructField("deferred_subsidy_amount", T.IntegerType()),
    T.StructField("is_written_off", T.StringType()),
    T.StructField("channeling_agent_name", T.StringType()),
])

# The 19 sales columns of the train-sales export, in their fixed order.
TRAIN_SALES_COLUMNS = [
    "non_refundable_date", "locale", "business_model", "fulfillment_id", "pd_booking_id",
    "coupon_code", "pax_quantity", "published_rate_contracting_idr", "provider_commission_idr",
    "wht_discount_idr", "discount_or_premium_idr", "unique_code_idr", "coupon_amount_idr",
    "total_amount_idr", "transaction_fee_idr", "vat_out_idr", "point_redemption_idr",
    "final_refund_status", "delivery_fee_idr",
]


def _spec(name, folder, **kw) -> DatasetSpec:
    return DatasetSpec(name=name, folder=folder, export_name=name, **kw)


# Preset name -> how to read it. Names are case-sensitive.
PRESETS: dict[str, DatasetSpec] = {
    "exchange_rates": _spec("exchange_rates", "exchange_rates.parquet", tier="warehouse",
                            scan_key="conversion_date_date", pad_days=1),
    "invoices": _spec("invoices", "invoices.parquet", scan_key="created_at_date", pad_days=1,
                      policy=TENANT),
    "payments": _spec("payments", "payments.parquet", scan_key="created_at_date", pad_days=1,
                      policy=TENANT),
    "payment_fees": _spec("payment_fees", "payment_fees.parquet", scan_key="created_at_date",
                          pad_days=1),
    "fulfillment_mapping": _spec("fulfillment_mapping", "fulfillment_map.parquet",
                                 policy=SNAPSHOT),
    "train_sales": _spec("train_sales", "train_sales.parquet", tier="warehouse",
                         policy=SNAPSHOT),
    "delivery_items": _spec("delivery_items", "delivery_items.parquet",
                            scan_key="created_at_date", key_format="yyyyMMdd",
                            schema_mode=MERGED),
    "refunds": _spec("refunds", "refunds.parquet", tier="warehouse", scan_key="refund_time_date",
                     key_format="yyyy-MM-dd", pad_days=1, schema_mode=MERGED),
    "aging_a": _spec("aging_a", "receivable_aging.parquet", scan_key="report_date", pad_days=1,
                     schema_mode=DECLARED, schema=RECEIVABLE_AGING_SCHEMA),
    "aging_b": _spec("aging_b", "platform_aging.parquet", scan_key="report_date",
                     key_format="yyyyMMdd", pad_days=1, schema_mode=DRIFTING,
                     drift_targets={"outstanding_principal_amount_customer": "bigint"}),
}

# Daily report datasets the export job also knows. Their folders are deployment
# settings; they are resolved only through ``preset(name, include_reports=True)``
# because a lake need not hold them. Four of them have files that disagree on column
# types, so they are read with the drift-tolerant scan, widening drifting columns.
REPORT_PRESETS: dict[str, DatasetSpec] = {
    "report_a01": _spec("report_a01", "report_a01.parquet", scan_key="report_date"),
    "report_a03": _spec("report_a03", "report_a03.parquet", tier="warehouse",
                        scan_key="report_date_date", schema_mode=DRIFTING),
    "report_a07": _spec("report_a07", "report_a07.parquet", tier="warehouse",
                        scan_key="report_date_date", schema_mode=DRIFTING),
    "report_b01": _spec("report_b01", "report_b01.parquet", scan_key="report_date",
                        schema_mode=DRIFTING),
    "report_b03": _spec("report_b03", "report_b03.parquet", scan_key="report_date",
                        schema_mode=DRIFTING),
    "report_b07": _spec("report_b07", "report_b07.parquet", scan_key="report_date"),
}

# Table names of the presets' datasets, as reports label them.
TABLE_NAMES = {
    "exchange_rates": "exchange_rates", "invoices": "invoices", "payments": "payments",
    "payment_fees": "payment_fees", "fulfillment_mapping": "fulfillment_map",
    "train_sales": "train_sales", "delivery_items": "delivery_items", "refunds": "refunds",
    "aging_a": "receivable_aging", "aging_b": "platform_aging",
}


def preset(name: str, include_reports: bool = False) -> DatasetSpec:
    """The preset of that exact name; an unknown name raises ``KeyError``."""
    known = {**PRESETS, **REPORT_PRESETS} if include_reports else PRESETS
    try:
        return known[name]
    except KeyError:
        raise KeyError(f"unknown dataset preset {name!r}; known: {sorted(known)}") from None


def dataset_path(root: str | Mapping[str, str], spec: DatasetSpec) -> str:
    """Path of a preset's dataset folder; ``root`` is one folder for all, or one by storage tier."""
    folder = root if isinstance(root, str) else root[spec.tier]
    return f"{folder.rstrip('/')}/{spec.folder}"


def table_path(root: str, table: str) -> str:
    """Path of a table stored as ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"
