"""Tokens that stand for personal values."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 64  # of SHA-256


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the text under ``secret``, in hex; null stays null.

    Equal texts have equal tokens.  Without the secret nobody can compute a
    text's token, so tokens can't be found out by trying likely values.  The key is
    read from a one-row table, as a literal would show in query plans and event logs.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(_BLOCK_BYTES, b"\0")
    masked = tuple(bytes(k ^ pad for k in key) for pad in (0x36, 0x5C))
    keys = SparkSession.active().createDataFrame([masked], "inner_key binary, outer_key binary")
    inner, outer = (keys.select(c).scalar() for c in keys.columns)
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
