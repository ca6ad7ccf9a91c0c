"""Conversion of event amounts to USD hundredths with a rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.timestamps import instant

# Rate tables up to this many rows are broadcast to every task; larger ones
# are joined by shuffle.  One row per currency keeps real tables far below.
BROADCAST_RATE_ROWS = 100_000


def default_rates(spark: SparkSession) -> DataFrame:
    """The built-in rate table: USD 1.0, AED 0.272, GBP 1.27."""
    return spark.createDataFrame(
        [(c, r) for c, r in S.DEFAULT_FX_RATES], "currency string, rate string"
    ).select("currency", F.col("rate").cast(S.FX_RATE_TYPE).alias("rate"))


def checked_rates(rates: DataFrame) -> tuple[DataFrame, bool]:
    """The rate table typed, with whether it is small enough to broadcast.

    Rates must be unique by currency, else a join would multiply events;
    a table with a repeated currency is refused.  One small aggregate over
    the rate table gives both its size and that check.
    """
    typed = rates.select(
        F.col("currency").cast("string").alias("currency"),
        F.col("rate").cast(S.FX_RATE_TYPE).alias("rate"),
    ).where(F.col("currency").isNotNull())
    stats = typed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("currency").alias("d")).first()
    if stats["n"] != stats["d"]:
        raise ValueError("the rate table has more than one rate for a currency")
    return typed, stats["n"] <= BROADCAST_RATE_ROWS


def convert_to_usd(df: DataFrame, rates: DataFrame, ingested_at) -> DataFrame:
    """Add ``amount_usd_minor``, ``fx_rate`` and ``fx_timestamp``.

    amount_usd_minor = amount_minor x rate, truncated toward zero, computed
    in decimals.  The currency is matched exactly (``aed`` has no rate);
    without a rate all three columns are null and the event stays valid.
    fx_timestamp is the ingest time.
    """
    typed, small = checked_rates(rates)
    lookup = typed.select(F.col("currency").alias("_fx_currency"), F.col("rate").alias("_fx_rate"))
    if small:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df["currency"] == lookup["_fx_currency"], "left")
    product = F.col("amount_minor").cast("decimal(20,0)") * F.col("_fx_rate")
    has_rate = F.col("_fx_rate").isNotNull()
    return joined.withColumns({
        "amount_usd_minor": product.try_cast("bigint"),
        "fx_rate": F.col("_fx_rate").cast("double"),
        "fx_timestamp": F.when(has_rate, instant(ingested_at)),
    }).drop("_fx_currency", "_fx_rate")


def convert_at_quotes(ev: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the latest quote at or before each event, and the event's amount in USD at its rate.

    ``quotes`` has ``currency``, ``quoted_at`` and ``rate``; of several rates at one time the
    largest counts, and rows with a null are ignored.  Adds ``quoted_at``, ``rate`` and
    ``usd_minor``, truncated toward zero.  All three are null for events without a time, without a
    quoted currency or older than its first quote.  No event is lost or doubled.

    Each quote is valid until the next one.  These spans are cut at midnight on the days that
    have events, so events find theirs by currency and day and compare it with that day's quotes
    only.  The events are neither sorted nor grouped by currency, and a currency that holds
    most of them is split over tasks.
    """
    key = F.col("currency").alias("_currency")
    quoted = (
        quotes.select(key, F.col("quoted_at").alias("_quoted_at"), F.col("rate").cast(S.FX_RATE_TYPE).alias("_rate"))
        .dropna().groupBy("_currency", "_quoted_at").agg(F.max("_rate").alias("_rate"))
        .select("_currency", F.col("_quoted_at").alias("_from"), F.struct("_quoted_at", "_rate").alias("_quote"))
    )
    midnights = ev.select(key, F.date_trunc("day", "event_timestamp").alias("_from")).dropna().distinct()
    in_order = Window.partitionBy("_currency").orderBy("_from", F.col("_quote").isNotNull())
    spans = (
        quoted.unionByName(midnights, allowMissingColumns=True)
        .select("_currency", "_from", F.date_trunc("day", "_from").alias("_day"), F.lead("_from").over(in_order).alias("_until"),
                F.last("_quote", ignorenulls=True).over(in_order).alias("_quote"))
        .where("_quote IS NOT NULL")
    )
    at = F.col("event_timestamp")
    joined = ev.join(spans, (F.col("currency") == F.col("_currency")) & (F.date_trunc("day", at) == F.col("_day"))
                     & (at >= F.col("_from")) & (F.col("_until").isNull() | (at < F.col("_until"))), "left")
    usd = F.col("amount_minor").cast("decimal(20,0)") * F.col("_quote._rate")
    return joined.select(*[ev[c] for c in ev.columns], F.col("_quote._quoted_at").alias("quoted_at"),
                         F.col("_quote._rate").alias("rate"), usd.try_cast("bigint").alias("usd_minor"))
