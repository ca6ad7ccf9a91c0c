"""Upgrade of legacy v1 events to the canonical v2 schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.amounts import number_to_minor
from ..functions.bags import empty_bag_to_object
from ..functions.timestamps import instant

_COPIED = (
    "event_id", "source_squad", "source_event_id", "correlation_id", "idempotency_key",
    "payment_type", "event_type", "customer_id", "counterparty_type", "counterparty_id",
    "counterparty_name", "status", "status_reason", "initiated_at", "completed_at",
    "event_timestamp", "raw_payload",
)


def upgrade_legacy(v1: DataFrame, ingested_at) -> DataFrame:
    """One v2 event per v1 row, in canonical column order; nothing is dropped.

    The float USD amount becomes integer hundredths, half to even on its
    decimal text (12.345 gives 1234); currency is USD at rate 1.0 and the
    USD amount equals the amount.  Keys, parties, status and the three event
    times are copied; empty bags become ``{}``; versions, ingest time and FX
    time are restamped.
    """
    amount_minor = number_to_minor(F.col("amount"))
    stamped = instant(ingested_at)
    cols = {name: F.col(name) for name in _COPIED}
    cols.update({
        "schema_version": F.lit(S.SCHEMA_VERSION),
        "amount_minor": amount_minor,
        "currency": F.lit("USD"),
        "amount_usd_minor": amount_minor,
        "fx_rate": F.lit(1.0),
        "fx_timestamp": stamped,
        "counterparty_metadata": empty_bag_to_object(F.col("counterparty_metadata")),
        "payment_method_details": empty_bag_to_object(F.col("payment_method_details")),
        "ingested_at": stamped,
        "pipeline_version": F.lit(S.PIPELINE_VERSION),
    })
    return v1.select(*[cols[name].cast(dtype).alias(name) for name, dtype, _ in S.CANONICAL_FIELDS])
