"""Deterministic event keys.

* ``correlation_id``: first 16 hex digits of SHA-256 of the source id; all
  events of one payment share it.
* ``idempotency_key``: the same over ``source_id|discriminator``; the
  deduplication signal of one event.
* ``event_id``: the first 128 bits of SHA-256 of the idempotency key,
  written as a 26-character Crockford base-32 string (ULID text form).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# conv() writes base 32 with digits 0-9A-V; Crockford's alphabet skips
# I, L, O and U.  These are the letters that differ, in order.
_BASE32_LETTERS = "IJKLMNOPQRSTUV"
_CROCKFORD_LETTERS = "JKMNPQRSTVWXYZ"


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col.cast("string"), 256)


def hash16(col: Column) -> Column:
    """First 16 hex digits of SHA-256."""
    return F.substring(sha256_hex(col), 1, 16)


def crockford_128(hex32: Column) -> Column:
    """32 hex digits (128 bits) as 26 Crockford base-32 characters.

    conv() holds 64 bits, so the value is split into 8 + 60 + 60 bits, which
    are exactly 2 + 12 + 12 base-32 digits.
    """
    head = F.lpad(F.conv(F.substring(hex32, 1, 2), 16, 32), 2, "0")
    mid = F.lpad(F.conv(F.substring(hex32, 3, 15), 16, 32), 12, "0")
    tail = F.lpad(F.conv(F.substring(hex32, 18, 15), 16, 32), 12, "0")
    return F.translate(F.concat(head, mid, tail), _BASE32_LETTERS, _CROCKFORD_LETTERS)


def correlation_id(source_id: Column) -> Column:
    return hash16(source_id)


def idempotency_key(source_id: Column, discriminator: Column) -> Column:
    # concat, not concat_ws: a null part must give a null key.
    return hash16(F.concat(source_id, F.lit("|"), discriminator))


def event_id(idem_key: Column) -> Column:
    return event_id_of_digest(sha256_hex(idem_key))


def event_id_of_digest(digest: Column) -> Column:
    """The event id, given the idempotency key's SHA-256 in hex."""
    return crockford_128(F.substring(digest, 1, 32))
