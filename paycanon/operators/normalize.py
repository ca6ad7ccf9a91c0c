"""Column normalisation as DataFrame steps, for feeds beyond the three built in.

Each function adds columns to a frame and keeps one output row per input
row; the adapters are built from the same expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import keys
from ..functions.amounts import split_money, to_minor
from ..functions.bags import json_object
from ..functions.text import strip_ws
from ..functions.timestamps import date_at_midnight_utc, instant, iso_instant, wall_time_to_utc

TIME_STYLES = ("iso", "wall", "date")


def normalize_amounts(df: DataFrame, col: str, out: str = "amount_minor") -> DataFrame:
    """Add integer hundredths of a text, double or decimal amount column.

    Rounds half to even on the decimal value (12.345 gives 1234, 12.355
    gives 1236); text that is not a plain decimal number gives null.
    """
    dtype = dict(df.dtypes)[col]
    return df.withColumn(out, to_minor(F.col(col), "string" if dtype == "string" else dtype))


def split_money_text(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add ``currency``, ``amount_minor`` and ``money_ok`` from text like ``AED 1,250.00``."""
    ok, currency, minor = split_money(F.col(col))
    return df.withColumns({f"{prefix}currency": currency, f"{prefix}amount_minor": minor,
                           f"{prefix}money_ok": ok})


def normalize_timestamps(df: DataFrame, col: str, style: str = "iso", zone: str = S.TRANSFER_ZONE,
                         out: str | None = None) -> DataFrame:
    """Add a UTC timestamp parsed from ``col``.

    ``iso``: ISO 8601 with ``Z``, an offset or none (UTC); ``wall``:
    ``yyyy-M-d H:m:s`` wall time in ``zone``; ``date``: ``yyyy-MM-dd`` at
    00:00 UTC.  Other forms give null.
    """
    if style not in TIME_STYLES:
        raise ValueError(f"style must be one of {TIME_STYLES}")
    c = F.col(col)
    parsed = {"iso": iso_instant(c), "wall": wall_time_to_utc(c, zone), "date": date_at_midnight_utc(c)}[style]
    return df.withColumn(out or f"{col}_utc", parsed)


_FEED_STATUS = {
    "cards": ("status", F.upper, None),
    "transfers": ("state", F.upper, S.TRANSFER_STATE),
    "bill_payments": ("status", F.lower, S.BILL_STATUS),
}


def _lookup(mapping, index, value):
    return F.try_element_at(F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k, v[index])]), value)


def map_statuses(df: DataFrame, feed: str) -> DataFrame:
    """Add ``event_type`` and ``status`` from a feed's status column; unknown gives null.

    Matching ignores case but not blanks.  Card approvals are captures when
    ``captured_ts`` is set and authorizations otherwise.
    """
    col, fold, mapping = _FEED_STATUS[feed]
    value = fold(F.col(col))
    if feed == "cards":
        captured = F.coalesce(F.col("captured_ts"), F.lit("")) != ""
        approved = value == S.CARD_APPROVED
        event_type = (F.when(approved & captured, F.lit(S.CARD_CAPTURE[0])).when(approved, F.lit(S.CARD_AUTH[0]))
                      .otherwise(_lookup(S.CARD_STATUS, 0, value)))
        status = (F.when(approved & captured, F.lit(S.CARD_CAPTURE[1])).when(approved, F.lit(S.CARD_AUTH[1]))
                  .otherwise(_lookup(S.CARD_STATUS, 1, value)))
    else:
        event_type = _lookup(mapping, 0, value)
        status = _lookup(mapping, 1, value)
    return df.withColumns({"event_type": event_type, "status": status})


def decode_decline_reasons(df: DataFrame, col: str = "decline_code", out: str = "status_reason") -> DataFrame:
    """Add the readable reason of a decline code (trimmed); other codes give null."""
    reasons = F.create_map(*[F.lit(x) for kv in S.DECLINE_REASONS.items() for x in kv])
    return df.withColumn(out, F.try_element_at(reasons, strip_ws(F.col(col))))


def assign_event_keys(df: DataFrame, id_col: str, discriminator_col: str) -> DataFrame:
    """Add ``correlation_id``, ``idempotency_key`` and ``event_id`` (see functions.keys)."""
    idem = keys.idempotency_key(F.col(id_col), F.col(discriminator_col))
    return df.withColumns({"correlation_id": keys.correlation_id(F.col(id_col)), "idempotency_key": idem}) \
        .withColumn("event_id", keys.event_id(F.col("idempotency_key")))


def pack_payloads(df: DataFrame, raw_cols, bags: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Add ``raw_payload`` (the listed source columns) and one JSON column per bag.

    ``bags`` maps an output column to {json key: source column}; nulls are
    written as JSON null and an empty bag is ``{}``.
    """
    out = {"raw_payload": json_object({c: F.col(f"`{c}`") for c in raw_cols})}
    for name, fields in (bags or {}).items():
        out[name] = json_object({k: F.col(f"`{v}`") for k, v in fields.items()})
    return df.withColumns(out)


def assemble_canonical(df: DataFrame, ingested_at) -> DataFrame:
    """Project the 27 canonical columns from a mapped frame.

    ``event_timestamp`` is ``completed_at``, else ``initiated_at``; schema and
    pipeline versions and the ingest time are stamped; absent optional
    columns are null and absent bags ``{}``.
    """
    have = set(df.columns)
    stamped = {
        "schema_version": F.lit(S.SCHEMA_VERSION),
        "event_timestamp": F.coalesce(F.col("completed_at"), F.col("initiated_at")),
        "ingested_at": instant(ingested_at),
        "pipeline_version": F.lit(S.PIPELINE_VERSION),
    }
    cols = []
    for name, dtype, _ in S.CANONICAL_FIELDS:
        if name in stamped:
            expr = stamped[name]
        elif name in have:
            expr = F.col(name)
        elif name in ("counterparty_metadata", "payment_method_details"):
            expr = F.lit("{}")
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)
