"""Intermediate tables on shared storage, and joins that avoid moving texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycanon.sources.intermediate import write_shared

__all__ = ["BROADCAST_ROWS", "with_small_side", "write_shared"]

#: Most rows of a few fixed-width columns that are sent to every executor (tens of MB).
BROADCAST_ROWS = 500_000


def with_small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark the narrow table ``df`` for broadcast if its counted ``rows`` are few.

    Above ``BROADCAST_ROWS`` it is returned as it is and the join shuffles; the
    joined rows are the same either way.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
