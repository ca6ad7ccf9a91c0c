"""Feed adapters: each raw feed row becomes one canonical event or an error.

An adapter is a function ``(raw_feed, ingested_at) -> DataFrame`` that keeps
one output row per input row.  The output has the canonical columns (the FX
columns are added later by :func:`paycanon.operators.fx.convert_to_usd`),
plus:

* ``adapter_error``       the first reason the row cannot be mapped, or null;
* ``adapter_error_code``  ``adapter:`` and the feed column at fault;
* ``discriminator``       the value that tells apart events of one payment.

When ``adapter_error`` is set, every derived column is null; the squad,
source id and raw record stay, so the row can be quarantined as it came.
Adapters are narrow projections: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import keys
from ..functions.amounts import split_money, text_to_minor
from ..functions.bags import json_object
from ..functions.text import is_blank, quoted, strip_ws
from ..functions.timestamps import (
    date_at_midnight_utc,
    instant,
    iso_instant,
    wall_time_to_utc,
)

Adapter = Callable[[DataFrame, object], DataFrame]

ADAPTER_EXTRA_COLUMNS = ("adapter_error", "adapter_error_code", "discriminator")
FX_COLUMNS = ("amount_usd_minor", "fx_rate", "fx_timestamp")
ADAPTED_COLUMNS = tuple(c for c in S.CANONICAL_COLUMNS if c not in FX_COLUMNS) + ADAPTER_EXTRA_COLUMNS

#: Columns that this module's adapters derive so that they are null exactly when one of these others is.
NULL_WITH = {
    "event_id": ("source_event_id", "event_type"),
    "correlation_id": ("source_event_id", "event_type"),
    "idempotency_key": ("source_event_id", "event_type"),
    "counterparty_metadata": ("event_type",),
    "payment_method_details": ("event_type",),
}

#: A feed may carry its records' original text in this column; it is then kept as it is.
ORIGINAL_RECORD = "_original_record"


def _text(df: DataFrame, name: str) -> Column:
    """A feed column by header name; an absent column reads as null."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def _text_or_empty(df: DataFrame, name: str) -> Column:
    """A feed column by header name; an absent column reads as the empty string."""
    return F.col(f"`{name}`") if name in df.columns else F.lit("")


def raw_record(df: DataFrame) -> Column:
    """The whole feed row as a JSON object of text values, nulls kept, or its original text if given."""
    if ORIGINAL_RECORD in df.columns:
        return F.col(ORIGINAL_RECORD)
    return json_object({c: F.col(f"`{c}`") for c in df.columns})


def _lookup(value: Column, mapping: Mapping[str, tuple[str, str]], index: int) -> Column:
    pairs = []
    for key, out in mapping.items():
        pairs += [F.lit(key), F.lit(out[index])]
    return F.try_element_at(F.create_map(*pairs), value)


def _first_error(checks: list[tuple[Column, str, Column]]) -> tuple[Column, Column]:
    """(message, code) of the first failing check, or nulls."""
    message = F.coalesce(*[F.when(cond, msg) for cond, _, msg in checks])
    code = F.coalesce(*[F.when(cond, F.lit(c)) for cond, c, _ in checks])
    return message, code


def f(name: str) -> Column:
    """A parsed field of the first adapter stage."""
    return F.col(f"_f_{name}")


@dataclass
class _Mapped:
    """How one feed maps to canonical fields.

    ``fields`` are expressions over the raw columns; ``checks`` are
    (condition, code, message) over raw columns and parsed fields (``f()``),
    in the order they are reported.
    """
    squad: str
    payment_type: str
    counterparty_type: str
    fields: dict
    checks: list


_MAPPED_FIELDS = (
    "source_id", "discriminator", "event_type", "status", "amount_minor", "currency",
    "customer_id", "counterparty_id", "counterparty_name", "counterparty_metadata",
    "status_reason", "initiated_at", "completed_at", "payment_method_details",
)


def _assemble(df: DataFrame, m: _Mapped, ingested_at) -> DataFrame:
    """Project the adapted columns in three narrow stages.

    Each parser runs once per row: stage one parses every field, stage two
    derives the error and the keys from the parsed columns, stage three
    nulls the derived columns of rows that failed.  Separate projections
    keep Catalyst from inlining a parser into every place that reads it.
    """
    missing = set(_MAPPED_FIELDS) - set(m.fields)
    if missing:
        raise ValueError(f"adapter for {m.squad} does not map {sorted(missing)}")
    raw_cols = [F.col(f"`{c}`") for c in df.columns]
    parsed = df.select(
        *raw_cols,
        raw_record(df).alias("_raw_payload"),
        *[m.fields[k].alias(f"_f_{k}") for k in _MAPPED_FIELDS],
    )
    error, code = _first_error(m.checks)
    idem = keys.idempotency_key(f("source_id"), f("discriminator"))
    staged = parsed.select(
        "*",
        error.alias("adapter_error"),
        code.alias("adapter_error_code"),
        idem.alias("_idem"),
        # A column of its own: the event id reads it three times.
        keys.sha256_hex(idem).alias("_idem_digest"),
    )
    ok = F.col("adapter_error").isNull()
    derived = {
        "event_id": keys.event_id_of_digest(F.col("_idem_digest")),
        "schema_version": F.lit(S.SCHEMA_VERSION),
        "correlation_id": keys.correlation_id(f("source_id")),
        "idempotency_key": F.col("_idem"),
        "event_type": f("event_type"),
        "amount_minor": f("amount_minor"),
        "currency": f("currency"),
        "customer_id": f("customer_id"),
        "counterparty_type": F.lit(m.counterparty_type),
        "counterparty_id": f("counterparty_id"),
        "counterparty_name": f("counterparty_name"),
        "counterparty_metadata": f("counterparty_metadata"),
        "status": f("status"),
        "status_reason": f("status_reason"),
        "initiated_at": f("initiated_at"),
        "completed_at": f("completed_at"),
        "event_timestamp": F.coalesce(f("completed_at"), f("initiated_at")),
        "payment_method_details": f("payment_method_details"),
        "ingested_at": instant(ingested_at),
        "pipeline_version": F.lit(S.PIPELINE_VERSION),
        "discriminator": f("discriminator"),
    }
    kept = {
        "source_squad": F.lit(m.squad),
        "source_event_id": f("source_id"),
        "payment_type": F.lit(m.payment_type),
        "raw_payload": F.col("_raw_payload"),
        "adapter_error": F.col("adapter_error"),
        "adapter_error_code": F.col("adapter_error_code"),
    }
    out = []
    for name in ADAPTED_COLUMNS:
        expr = kept[name] if name in kept else F.when(ok, derived[name])
        out.append(expr.alias(name))
    return staged.select(*out)


def adapt_cards(raw: DataFrame, ingested_at) -> DataFrame:
    """Card rows to ``card_auth``, ``card_capture`` and ``card_reversal`` events.

    Status is matched ignoring case but not blanks.  APPROVED with a capture
    time is a settled capture, without one an authorization; DECLINED is a
    failed authorization and REVERSED a reversal.  The merchant name gives
    the counterparty (lower case, spaces as ``_``) and the trimmed decline
    code a readable reason, whatever the status.  auth_amount_usd holds the
    amount in currency_code despite its name.
    """
    up = F.upper(_text(raw, "status"))
    captured = _text(raw, "captured_ts")
    has_capture = ~is_blank(captured)
    merchant = _text(raw, "merchant_name")
    approved = up == S.CARD_APPROVED
    event_type = (
        F.when(approved & has_capture, F.lit(S.CARD_CAPTURE[0]))
        .when(approved, F.lit(S.CARD_AUTH[0]))
        .otherwise(_lookup(up, S.CARD_STATUS, 0))
    )
    status = (
        F.when(approved & has_capture, F.lit(S.CARD_CAPTURE[1]))
        .when(approved, F.lit(S.CARD_AUTH[1]))
        .otherwise(_lookup(up, S.CARD_STATUS, 1))
    )
    reasons = F.create_map(*[F.lit(x) for kv in S.DECLINE_REASONS.items() for x in kv])
    fields = {
        "source_id": _text(raw, "txn_id"),
        "discriminator": event_type,
        "event_type": event_type,
        "status": status,
        "amount_minor": text_to_minor(_text(raw, "auth_amount_usd")),
        "currency": F.coalesce(_text(raw, "currency_code"), F.lit("")),
        "customer_id": _text(raw, "customer_ref"),
        "counterparty_id": F.replace(F.lower(merchant), F.lit(" "), F.lit("_")),
        "counterparty_name": merchant,
        "counterparty_metadata": json_object({"mcc": _text_or_empty(raw, "mcc")}),
        "status_reason": F.try_element_at(reasons, strip_ws(_text(raw, "decline_code"))),
        "initiated_at": iso_instant(_text(raw, "auth_ts")),
        "completed_at": F.when(has_capture, iso_instant(captured)),
        "payment_method_details": json_object({"card_last4": _text_or_empty(raw, "card_last4")}),
    }
    checks = [
        (f("event_type").isNull(), "adapter:status",
         F.concat(F.lit("unknown cards status: "), quoted(_text(raw, "status")))),
        (f("amount_minor").isNull(), "adapter:auth_amount_usd",
         F.concat(F.lit("unparseable cards amount: "), quoted(_text(raw, "auth_amount_usd")))),
        (_text(raw, "merchant_name").isNull(), "adapter:merchant_name", F.lit("merchant_name is null")),
        (f("initiated_at").isNull(), "adapter:auth_ts",
         F.concat(F.lit("unparseable auth_ts: "), quoted(_text(raw, "auth_ts")))),
        (~is_blank(_text(raw, "captured_ts")) & f("completed_at").isNull(), "adapter:captured_ts",
         F.concat(F.lit("unparseable captured_ts: "), quoted(_text(raw, "captured_ts")))),
    ]
    return _assemble(raw, _Mapped("cards", "card", "merchant", fields, checks), ingested_at)


def adapt_transfers(raw: DataFrame, ingested_at) -> DataFrame:
    """Transfer rows to transfer events with parsed money and UTC times.

    State is matched ignoring case (checked before the money).  Money text
    is three capitals, whitespace and a number whose commas may stand
    anywhere; no sign.  Times are Asia/Dubai wall times shifted to UTC.
    """
    up = F.upper(_text(raw, "state"))
    ok, currency, amount = split_money(_text(raw, "amount"))
    settled = _text(raw, "settled_at")
    fields = {
        "source_id": _text(raw, "transfer_uuid"),
        "discriminator": up,
        "event_type": _lookup(up, S.TRANSFER_STATE, 0),
        "status": _lookup(up, S.TRANSFER_STATE, 1),
        "amount_minor": amount,
        "currency": currency,
        "customer_id": _text(raw, "customer_id"),
        "counterparty_id": _text(raw, "to_account"),
        "counterparty_name": F.lit(None).cast("string"),
        "counterparty_metadata": F.lit("{}"),
        "status_reason": F.lit(None).cast("string"),
        "initiated_at": wall_time_to_utc(_text(raw, "initiated_at")),
        "completed_at": F.when(~is_blank(settled), wall_time_to_utc(settled)),
        "payment_method_details": json_object({
            "transfer_type": _text_or_empty(raw, "transfer_type"),
            "from_account": _text_or_empty(raw, "from_account"),
            "memo": _text_or_empty(raw, "memo"),
        }),
    }
    checks = [
        (f("event_type").isNull(), "adapter:state",
         F.concat(F.lit("unknown transfers state: "), quoted(_text(raw, "state")))),
        (f("amount_minor").isNull(), "adapter:amount",
         F.concat(F.lit("unparseable transfers amount: "), quoted(_text(raw, "amount")))),
        (f("initiated_at").isNull(), "adapter:initiated_at",
         F.concat(F.lit("unparseable initiated_at: "), quoted(_text(raw, "initiated_at")))),
        (~is_blank(_text(raw, "settled_at")) & f("completed_at").isNull(), "adapter:settled_at",
         F.concat(F.lit("unparseable settled_at: "), quoted(_text(raw, "settled_at")))),
    ]
    return _assemble(raw, _Mapped("transfers", "transfer", "account", fields, checks), ingested_at)


def adapt_bills(raw: DataFrame, ingested_at) -> DataFrame:
    """Bill rows to ``bill_scheduled``, ``bill_paid`` and ``bill_failed`` events.

    Status is matched ignoring case.  The bill id is the source id and must
    not be blank.  A bill is initiated at 00:00 UTC of its due date and
    completed when it was executed.
    """
    low = F.lower(_text(raw, "status"))
    executed = _text(raw, "executed_at")
    fields = {
        "source_id": _text(raw, "id"),
        "discriminator": low,
        "event_type": _lookup(low, S.BILL_STATUS, 0),
        "status": _lookup(low, S.BILL_STATUS, 1),
        "amount_minor": text_to_minor(_text(raw, "amount")),
        "currency": F.coalesce(_text(raw, "currency"), F.lit("")),
        "customer_id": _text(raw, "customer_id"),
        "counterparty_id": _text(raw, "biller_code"),
        "counterparty_name": _text(raw, "biller_name"),
        "counterparty_metadata": json_object({"biller_category": _text_or_empty(raw, "biller_category")}),
        "status_reason": F.lit(None).cast("string"),
        "initiated_at": date_at_midnight_utc(_text(raw, "scheduled_for")),
        "completed_at": F.when(~is_blank(executed), iso_instant(executed)),
        "payment_method_details": json_object({
            "funding_source": _text_or_empty(raw, "funding_source"),
            "account_at_biller_last4": _text_or_empty(raw, "account_at_biller_last4"),
        }),
    }
    checks = [
        (f("event_type").isNull(), "adapter:status",
         F.concat(F.lit("unknown bill_payments status: "), quoted(_text(raw, "status")))),
        (f("initiated_at").isNull(), "adapter:scheduled_for",
         F.concat(F.lit("unparseable scheduled_for: "), quoted(_text(raw, "scheduled_for")))),
        (is_blank(strip_ws(_text(raw, "id"))), "adapter:id", F.lit("bill id is blank")),
        (f("amount_minor").isNull(), "adapter:amount",
         F.concat(F.lit("unparseable bill_payments amount: "), quoted(_text(raw, "amount")))),
        (~is_blank(_text(raw, "executed_at")) & f("completed_at").isNull(), "adapter:executed_at",
         F.concat(F.lit("unparseable executed_at: "), quoted(_text(raw, "executed_at")))),
    ]
    return _assemble(raw, _Mapped("bill_payments", "bill_payment", "biller", fields, checks), ingested_at)


# The feed registry: squad name to adapter.  A new feed is a new entry.
ADAPTERS: dict[str, Adapter] = {
    "cards": adapt_cards,
    "transfers": adapt_transfers,
    "bill_payments": adapt_bills,
}


def unify_feeds(feeds: Mapping[str, DataFrame], ingested_at,
                adapters: Mapping[str, Adapter] | None = None) -> DataFrame:
    """Adapt each feed with its registered adapter and stack the results.

    Repeated rows stay repeated: nothing is deduplicated here.
    """
    registry = dict(ADAPTERS if adapters is None else adapters)
    parts = []
    for squad, raw in feeds.items():
        if squad not in registry:
            raise KeyError(f"no adapter registered for feed {squad!r}")
        parts.append(registry[squad](raw, ingested_at))
    if not parts:
        raise ValueError("no feeds given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
