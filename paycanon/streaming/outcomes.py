"""Card authorizations followed as rows stream in, until they are captured or expire.

Two queries read the stream.  One stores the times of authorizations and captures as they
arrive and keeps no state.  Outcomes are read from these times, so a row counts however late it
comes, and a capture corrects an outcome that was reported as expired.

The other reports authorizations that expire while the stream runs.  It is a join with watermarks
and a time limit: its state holds only payments of the last few days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timestamps import instant
from .views import BATCH, stored_updates

#: Days after which an authorization can no longer be captured in time.
VALID_DAYS = 2
TIMES = "correlation_id string, authorized_at timestamp, captured_at timestamp"


def card_times(card_events: DataFrame) -> DataFrame:
    """When each card event authorized or captured a payment; other events are left out."""
    authorized = (F.col("event_type") == "card_auth") & (F.col("status") == "authorized")
    captured = F.col("event_type") == "card_capture"
    return card_events.where(authorized | captured).select(
        "correlation_id", F.when(authorized, F.col("initiated_at")).alias("authorized_at"),
        F.when(captured, F.col("completed_at")).alias("captured_at"))


def earliest_times(times: DataFrame) -> DataFrame:
    """The first authorization and the first capture of each payment."""
    return times.groupBy("correlation_id").agg(F.min("authorized_at").alias("authorized_at"), F.min("captured_at").alias("captured_at"))


def start_authorization_outcomes(card_events: DataFrame, folder: str, checkpoints: str, lateness: str = "1 day",
                                 available_now: bool = True, processing_time: str = "30 seconds") -> list[StreamingQuery]:
    """Start both queries; they go on from ``checkpoints`` after a stop.

    ``lateness`` is how far behind the newest rows others may come and still keep a report of an
    expired authorization from being made too early, or make one at all.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    times = card_times(card_events)

    def store(batch: DataFrame, batch_id: int) -> None:
        earliest_times(batch).write.mode("overwrite").parquet(f"{folder}/times/{BATCH}={batch_id:012d}")

    stored = times.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoints}/times").trigger(**trigger).start()
    reported = (
        _expired(times, lateness).writeStream.format("parquet").option("path", f"{folder}/expired")
        .option("checkpointLocation", f"{checkpoints}/expired").trigger(**trigger).start()
    )
    return [stored, reported]


def _expired(times: DataFrame, lateness: str) -> DataFrame:
    """Authorizations without a capture in the days around them, once the stream has passed these."""
    authorized = times.where("authorized_at IS NOT NULL").select("correlation_id", "authorized_at").withWatermark("authorized_at", lateness)
    captured = times.where("captured_at IS NOT NULL").select(F.col("correlation_id").alias("captured_id"), "captured_at").withWatermark(
        "captured_at", lateness)
    near = F.expr(f"correlation_id = captured_id AND captured_at <= authorized_at + INTERVAL {VALID_DAYS} DAYS "
                  f"AND captured_at >= authorized_at - INTERVAL {VALID_DAYS} DAYS")
    return authorized.join(captured, near, "left_outer").where("captured_at IS NULL").select("correlation_id", "authorized_at")


def authorization_outcomes(spark: SparkSession, folder: str, now) -> DataFrame:
    """Every authorization stored so far and what had become of it at ``now``."""
    times = earliest_times(stored_updates(spark, f"{folder}/times", TIMES)).where("authorized_at IS NOT NULL")
    expires = F.col("authorized_at") + F.expr(f"INTERVAL {VALID_DAYS} DAYS")
    outcome = (
        F.when(F.col("captured_at") <= F.col("expires_at"), "captured").when(F.col("captured_at").isNotNull(), "captured_late")
        .when(F.col("expires_at") <= instant(now), "expired").otherwise("open")
    )
    return times.withColumn("expires_at", expires).select("correlation_id", "authorized_at", "expires_at", "captured_at", outcome.alias("outcome"))
