"""Trend views on made-up rows: limits of windows, exact thresholds, first periods."""

import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from paycanon.operators import trends as T
from tests.test_views import events

MONDAY = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def test_velocity_counts_attempts_of_the_last_day_once(spark):
    at = lambda seconds: dict(initiated_at=MONDAY + timedelta(seconds=seconds))
    day = 86_400
    rows = [dict(correlation_id="a", event_type="card_auth", amount_usd_minor=None, **at(0)), dict(correlation_id="a", amount_usd_minor=500, **at(0)),
            dict(correlation_id="b", amount_usd_minor=None, **at(0)), dict(correlation_id="c", amount_usd_minor=7, **at(day - 1)),
            dict(correlation_id="d", amount_usd_minor=1, **at(day)), dict(correlation_id="e", customer_id="", **at(day)),
            dict(correlation_id="f", payment_type="transfer", **at(1)), dict(correlation_id="g", amount_usd_minor=2, **at(9 * day))]
    found = {r.correlation_id: (r.attempts_24h, r.usd_minor_24h) for r in T.card_velocity(events(spark, rows)).collect()}
    assert found == {"a": (2, 500), "b": (2, 500), "c": (3, 507), "d": (2, 8), "e": (1, 100), "g": (1, 2)}


@pytest.mark.parametrize("moved, alarm", [(1, False), (2, True)])
def test_drift_of_exactly_a_tenth_is_no_alarm(spark, moved, alarm):
    week = lambda k: MONDAY + timedelta(weeks=k)
    shares = {0: 5, 2: 5 + moved}  # settled among ten events; no events in the week between
    rows = [dict(event_timestamp=week(w), status="settled" if n < settled else "failed") for w, settled in shares.items() for n in range(10)]
    rows.append(dict(event_timestamp=week(3), status="refunded"))
    ev = events(spark, rows).withColumn("event_date", F.to_date("event_timestamp"))
    first, second, third = T.vocabulary_drift(ev).where("field = 'status'").orderBy("week_start").collect()
    assert (first.drift, first.new_values, first.alarm) == (None, [], False)
    assert (second.drift, second.new_values, second.alarm) == (pytest.approx(moved / 10), [], alarm)
    assert (third.drift, third.new_values, third.alarm) == (1.0, ["refunded"], True)


def test_spikes_against_earlier_dates(spark):
    counts = {"2026-01-01T06": 2, "2026-01-01T18": 2, "2026-01-02T06": 4, "2026-01-03T06": 9, "2026-01-05T06": 10}
    rows = [(run, "cards") for run, n in counts.items() for _ in range(n)] + [("2026-01-04T06", "transfers")]
    found = T.quarantine_spikes(spark.createDataFrame(rows, "run_ts string, squad string")).where("squad = 'cards'").orderBy("run_date")
    assert [tuple(r)[2:] for r in found.collect()] == [
        (4, None, None, False), (4, 4.0, 0.0, False), (9, 4.0, 0.0, False), (0, 4.0, 0.0, False), (10, 4.0, 2.0, False)]
    assert T.quarantine_spikes(spark.createDataFrame([], "run_ts string, squad string")).count() == 0


def test_card_velocity_of_one_busy_customer(spark):
    """Work grows with the attempts, not with their square; every attempt is made up."""
    n, second = 120_000, 1_000_000
    start = 1_772_323_200 * second  # 2026-03-01
    ev = spark.range(n).select(
        F.lit("card").alias("payment_type"), F.lit("c").alias("customer_id"), F.col("id").cast("string").alias("correlation_id"),
        F.timestamp_micros(F.lit(start) + F.col("id") * second).alias("initiated_at"), F.lit(2).cast("bigint").alias("amount_usd_minor"))
    began = time.monotonic()
    got = T.card_velocity(ev).agg(F.count("*"), F.max("attempts_24h"), F.sum("attempts_24h"), F.sum("usd_minor_24h")).first()
    total = sum(min(i + 1, 86_400) for i in range(n))
    assert tuple(got) == (n, 86_400, total, 2 * total)
    assert time.monotonic() - began < 30
