"""Live views kept up to date by streaming aggregations.

Each micro-batch is summed up by the keys of the view, and ``foreachBatch``
writes these rows under a folder named by the batch id, replacing it, so a
replayed batch rewrites the same folder and nothing is counted twice.  A view
adds up the batches when it is read.  So a batch costs as much as its own rows,
however long the stream has run, and no state is held between batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def _start(rows: DataFrame, keys: list[str], sums: list[Column], folder: str, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id:012d}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def stored_updates(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the written batches, with their batch id; none before the first batch."""
    try:
        return spark.read.parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


# ------------------------------------------------------- daily volume ----

DAILY_KEYS = ["event_date", "payment_type", "customer_id"]
DAILY_SUMS = ("event_date date, payment_type string, customer_id string, events bigint, "
               "usd_minor bigint")


def start_daily_volume(events: DataFrame, folder: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Settled events per UTC day, payment type and customer, summed up batch by batch.

    No watermark: a late row counts on its own day whenever it arrives.
    """
    settled = events.where(F.col("status") == "settled").select(
        F.to_date("event_timestamp").alias("event_date"), "payment_type", "customer_id", "amount_usd_minor")
    sums = [F.count(F.lit(1)).alias("events"), F.sum("amount_usd_minor").alias("usd_minor")]
    return _start(settled, DAILY_KEYS, sums, folder, checkpoint, available_now, processing_time)


def daily_volume_view(spark: SparkSession, folder: str) -> DataFrame:
    """Settled count, USD volume and exact distinct customers per day and type."""
    customers = stored_updates(spark, folder, DAILY_SUMS).groupBy(*DAILY_KEYS).agg(
        F.sum("events").alias("events"), F.sum("usd_minor").alias("usd_minor"))
    return (
        customers.groupBy("event_date", "payment_type")
        .agg(
            F.sum("events").cast("bigint").alias("event_count"),
            (F.sum("usd_minor") / F.lit(100.0)).alias("gross_volume_usd"),
            F.count(F.lit(1)).alias("distinct_customers"),
        )
        .orderBy(F.col("event_date").desc(), "payment_type")
    )


# ------------------------------------------------ open authorizations ----

AUTH_KEYS = ["correlation_id", "kind", "initiated_at", "customer_id", "amount_minor", "currency"]
AUTH_SUMS = ("correlation_id string, kind string, initiated_at timestamp, customer_id string, "
              "amount_minor bigint, currency string, events bigint")


def start_open_authorizations(card_events: DataFrame, folder: str, checkpoint: str,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Per correlation id: whether a capture was seen, and its authorized auths.

    Captures collapse to one key per correlation id; identical auths share a
    key and are counted.
    """
    is_capture = F.col("event_type") == "card_capture"
    is_auth = (F.col("event_type") == "card_auth") & (F.col("status") == "authorized")
    keyed = card_events.where(is_capture | is_auth).select(
        "correlation_id",
        F.when(is_capture, F.lit("capture")).otherwise(F.lit("auth")).alias("kind"),
        *[F.when(~is_capture, F.col(c)).alias(c)
          for c in ("initiated_at", "customer_id", "amount_minor", "currency")],
    )
    return _start(keyed, AUTH_KEYS, [F.count(F.lit(1)).alias("events")], folder, checkpoint, available_now, processing_time)


def open_authorizations_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every open authorization, repeats kept: no capture of its correlation id so far.

    Captures grow with the stream, and their compressed files look smaller than they are.  So
    they are joined by a shuffle and never gathered for a broadcast.
    """
    seen = stored_updates(spark, folder, AUTH_SUMS)
    captured = seen.where(F.col("kind") == "capture").select("correlation_id").distinct().hint("merge")
    auths = seen.where(F.col("kind") == "auth").join(captured, "correlation_id", "left_anti")
    return auths.select(
        "correlation_id", "initiated_at", "customer_id", "amount_minor", "currency",
        F.explode(F.array_repeat(F.lit(1), F.col("events").cast("int"))).alias("_copy"),
    ).drop("_copy")
