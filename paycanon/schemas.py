"""Struct types, vocabularies and constants of the canonical event model."""

from __future__ import annotations

from pyspark.sql import types as T

# Version stamped on every event this library writes.
PIPELINE_VERSION = "0.2.0"
SCHEMA_VERSION = "v2"
LEGACY_SCHEMA_VERSION = "v1"

# Closed vocabularies of the canonical contract.
SOURCE_SQUADS = ("cards", "transfers", "bill_payments")
PAYMENT_TYPES = ("card", "transfer", "bill_payment")
COUNTERPARTY_TYPES = ("merchant", "account", "biller")
STATUSES = ("initiated", "pending", "authorized", "settled", "failed", "reversed", "refunded")

# Default conversion rates to USD, one per currency.
DEFAULT_FX_RATES = (("USD", "1.0"), ("AED", "0.272"), ("GBP", "1.27"))
FX_RATE_TYPE = T.DecimalType(17, 8)

# Card decline codes and the reason text they decode to.
DECLINE_REASONS = {"51": "Insufficient funds", "05": "Do not honor", "14": "Invalid card"}

# Feed status values (compared after case folding) to (event_type, status).
CARD_STATUS = {
    "DECLINED": ("card_auth", "failed"),
    "REVERSED": ("card_reversal", "reversed"),
}
CARD_APPROVED = "APPROVED"
CARD_CAPTURE = ("card_capture", "settled")
CARD_AUTH = ("card_auth", "authorized")
TRANSFER_STATE = {
    "COMPLETED": ("transfer_settled", "settled"),
    "PENDING": ("transfer_initiated", "pending"),
    "FAILED": ("transfer_failed", "failed"),
    "RETURNED": ("transfer_returned", "reversed"),
}
BILL_STATUS = {
    "paid": ("bill_paid", "settled"),
    "scheduled": ("bill_scheduled", "pending"),
    "failed": ("bill_failed", "failed"),
}

# Zone of the transfer feed's wall-clock times.
TRANSFER_ZONE = "Asia/Dubai"

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()

# Columns of each raw feed, in export order.  Every feed column is text.
CARD_FEED_COLUMNS = (
    "txn_id", "card_last4", "merchant_name", "mcc", "auth_amount_usd", "auth_ts",
    "captured_ts", "status", "decline_code", "customer_ref", "currency_code", "channel",
)
TRANSFER_FEED_COLUMNS = (
    "transfer_uuid", "from_account", "to_account", "amount", "initiated_at", "settled_at",
    "transfer_type", "state", "customer_id", "memo",
)
BILL_FEED_COLUMNS = (
    "id", "biller_code", "biller_name", "biller_category", "amount", "currency",
    "scheduled_for", "executed_at", "status", "customer_id", "account_at_biller_last4",
    "funding_source",
)
FEED_COLUMNS = {
    "cards": CARD_FEED_COLUMNS,
    "transfers": TRANSFER_FEED_COLUMNS,
    "bill_payments": BILL_FEED_COLUMNS,
}

# Feed columns whose text starts with the day of an event: its completion or, if blank, its start.
FEED_TIME_COLUMNS = {
    "cards": ("captured_ts", "auth_ts"),
    "transfers": ("settled_at", "initiated_at"),
    "bill_payments": ("executed_at", "scheduled_for"),
}


def text_schema(columns) -> T.StructType:
    """A schema of nullable text columns, as a headered CSV export is read."""
    return T.StructType([T.StructField(c, S, True) for c in columns])


# The 27 canonical v2 columns, in order: (name, type, required).
CANONICAL_FIELDS = (
    ("event_id", S, True),
    ("schema_version", S, True),
    ("source_squad", S, True),
    ("source_event_id", S, True),
    ("correlation_id", S, True),
    ("idempotency_key", S, True),
    ("payment_type", S, True),
    ("event_type", S, True),
    ("amount_minor", L, True),
    ("currency", S, True),
    ("amount_usd_minor", L, False),
    ("fx_rate", D, False),
    ("fx_timestamp", TS, False),
    ("customer_id", S, True),
    ("counterparty_type", S, True),
    ("counterparty_id", S, True),
    ("counterparty_name", S, False),
    ("counterparty_metadata", S, True),
    ("status", S, True),
    ("status_reason", S, False),
    ("initiated_at", TS, True),
    ("completed_at", TS, False),
    ("event_timestamp", TS, True),
    ("payment_method_details", S, True),
    ("raw_payload", S, True),
    ("ingested_at", TS, True),
    ("pipeline_version", S, True),
)
CANONICAL_COLUMNS = tuple(name for name, _, _ in CANONICAL_FIELDS)
CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in CANONICAL_FIELDS])

# The store adds the UTC date of event_timestamp; it and payment_type are
# the partition columns.
STORE_PARTITION_COLUMNS = ("event_date", "payment_type")
STORE_SCHEMA = T.StructType(
    list(CANONICAL_SCHEMA.fields) + [T.StructField("event_date", T.DateType(), True)]
)

# The legacy v1 columns: v2 without the five money columns, with a USD double.
LEGACY_FIELDS = (
    ("event_id", S, True),
    ("schema_version", S, True),
    ("source_squad", S, True),
    ("source_event_id", S, True),
    ("correlation_id", S, True),
    ("idempotency_key", S, True),
    ("payment_type", S, True),
    ("event_type", S, True),
    ("amount", D, True),
    ("customer_id", S, True),
    ("counterparty_type", S, True),
    ("counterparty_id", S, True),
    ("counterparty_name", S, False),
    ("counterparty_metadata", S, True),
    ("status", S, True),
    ("status_reason", S, False),
    ("initiated_at", TS, True),
    ("completed_at", TS, False),
    ("event_timestamp", TS, True),
    ("payment_method_details", S, True),
    ("raw_payload", S, True),
    ("ingested_at", TS, True),
    ("pipeline_version", S, True),
)
LEGACY_COLUMNS = tuple(name for name, _, _ in LEGACY_FIELDS)
LEGACY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in LEGACY_FIELDS])

# JSON-object columns ("bags") of both versions.
JSON_COLUMNS = ("counterparty_metadata", "payment_method_details", "raw_payload")

# The quarantine table: one row per rejected feed row.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("raw", S, True),
    T.StructField("error", S, True),
    T.StructField("error_stage", S, True),
    T.StructField("error_codes", T.ArrayType(S, True), True),
    T.StructField("run_ts", S, True),
    T.StructField("squad", S, True),
])
QUARANTINE_COLUMNS = ("run_ts", "squad", "raw", "error", "error_stage", "error_codes")
