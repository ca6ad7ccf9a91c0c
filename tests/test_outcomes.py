"""Authorization outcomes over several runs of a stream with late rows; all rows are made up."""

from datetime import datetime, timedelta, timezone

from paycanon.streaming.ingest import run_until_caught_up
from paycanon.streaming.outcomes import authorization_outcomes, start_authorization_outcomes

SCHEMA = "correlation_id string, event_type string, status string, initiated_at timestamp, completed_at timestamp"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _event(payment, kind, day, status=None):
    at = START + timedelta(days=day)
    return payment, f"card_{kind}", status or {"auth": "authorized", "capture": "settled"}[kind], at, at if kind == "capture" else None


def test_late_captures_correct_reported_expiries(spark, scratch):
    deliveries = [
        [_event("quick", "auth", 0), _event("quick", "capture", 1), _event("slow", "auth", 0), _event("lost", "auth", 0),
         _event("lost", "auth", 0), _event("declined", "auth", 0, "failed"), _event("early", "capture", 0)],
        [_event("new", "auth", 20), _event("limit", "auth", 18), _event("limit", "capture", 20), _event("early", "auth", 1), _event("new", "capture", 23)],
        [_event("slow", "capture", 2), _event("lost", "auth", 1), _event("last", "auth", 29)],
    ]
    outcomes, reported = [], []
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        run_until_caught_up(start_authorization_outcomes(stream, f"{scratch}/out", f"{scratch}/progress"))
        outcomes.append({r.correlation_id: r.outcome for r in authorization_outcomes(spark, f"{scratch}/out", START + timedelta(days=30)).collect()})
        reported.append({r.correlation_id for r in spark.read.parquet(f"{scratch}/out/expired").collect()})
    assert outcomes[0] == {"quick": "captured", "slow": "expired", "lost": "expired"}
    assert outcomes[2] == {"quick": "captured", "slow": "captured", "lost": "expired", "new": "captured_late", "limit": "captured",
                           "early": "captured", "last": "open"}
    assert reported[0] == set() and {"slow", "lost"} <= reported[1] and not reported[2] & {"quick", "limit", "last"}


def test_no_rows_yet(spark, scratch):
    assert authorization_outcomes(spark, f"{scratch}/nothing", START).count() == 0
