"""Analytics and monitoring views on small rows built here: thresholds, empties, ties."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.operators import analytics as A
from paycanon.operators import monitoring as M

UTC = timezone.utc
BASE = datetime(2026, 3, 1, 10, 0, tzinfo=UTC)


def events(spark, rows):
    """Canonical rows from partial dicts; unspecified columns get plain values.

    All rows built here are made up for the tests.
    """
    defaults = dict(
        event_id="E", schema_version="v2", source_squad="cards", source_event_id="S", correlation_id="C",
        idempotency_key="I", payment_type="card", event_type="card_capture", amount_minor=100,
        currency="USD", amount_usd_minor=100, fx_rate=1.0, fx_timestamp=BASE, customer_id="CUST-1",
        counterparty_type="merchant", counterparty_id="m", counterparty_name="M", counterparty_metadata="{}",
        status="settled", status_reason=None, initiated_at=BASE, completed_at=BASE, event_timestamp=BASE,
        payment_method_details="{}", raw_payload="{}", ingested_at=BASE, pipeline_version="0.2.0",
    )
    full = [tuple({**defaults, **r}[c] for c in S.CANONICAL_COLUMNS) for r in rows]
    return spark.createDataFrame(full, S.CANONICAL_SCHEMA)


def quarantine(spark, n):
    return spark.createDataFrame([("r", "cards", "{}", "e")] * n, "run_ts string, squad string, raw string, error string")


def test_latency_percentiles_interpolate(spark):
    rows = [dict(event_id=f"e{i}", completed_at=BASE + timedelta(seconds=s)) for i, s in enumerate([1, 2, 10, 60])]
    r = A.settlement_latency(events(spark, rows)).first()
    assert (r.captured_events, r.min_seconds, r.p50_seconds, r.p95_seconds, r.p99_seconds, r.max_seconds) == \
        (4, 1.0, 6.0, 52.5, 58.5, 60.0)
    long = A.latency_profile(A.settlement_latency(events(spark, rows))).collect()
    assert [(x.metric, x.seconds) for x in long] == [("Min", 1.0), ("p50", 6.0), ("p95", 52.5), ("p99", 58.5),
                                                     ("Max", 60.0)]


def test_latency_with_no_captures(spark):
    r = A.settlement_latency(events(spark, [dict(event_type="card_auth")])).first()
    assert r.captured_events == 0 and r.p50_seconds is None and r.max_seconds is None


def test_approximate_latency_ranks_are_close(spark):
    n = 5000
    rows = [dict(event_id=f"e{i}", completed_at=BASE + timedelta(seconds=(i * 7919) % 3600)) for i in range(n)]
    ev = events(spark, rows)
    approx = A.settlement_latency_approx(ev).first()
    values = sorted(((i * 7919) % 3600) for i in range(n))
    for p, got in ((0.5, approx.p50_seconds), (0.95, approx.p95_seconds), (0.99, approx.p99_seconds)):
        ranks = [k for k, v in enumerate(values) if v == got]
        assert ranks and min(abs(k - p * (n - 1)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("events_n,quarantined_n,overdue_n,status,issues", [
    (98, 2, 0, "warn", ["quarantine_above_target"]),
    (95, 5, 0, "crit", ["quarantine_critical"]),
    (99, 1, 30, "ok", []),
    (99, 1, 31, "warn", ["overdue_bills"]),
    (94, 6, 31, "crit", ["quarantine_critical", "overdue_bills"]),
])
def test_health_thresholds(spark, events_n, quarantined_n, overdue_n, status, issues):
    rows = [dict(event_id=f"e{i}") for i in range(events_n - overdue_n)]
    rows += [dict(event_id=f"b{i}", payment_type="bill_payment", status="pending",
                  initiated_at=datetime(2026, 3, 1, tzinfo=UTC)) for i in range(overdue_n)]
    r = M.health_status(events(spark, rows), quarantine(spark, quarantined_n), "2026-04-01").first()
    assert (r.status, r.issues, r.overdue_bills) == (status, issues, overdue_n)


def test_empty_inputs(spark):
    empty = events(spark, [dict()]).limit(0)
    assert tuple(M.quarantine_rate(empty, quarantine(spark, 0)).first()) == (0, 0, 0.0)
    k = M.headline_kpis(empty, BASE).first()
    assert (k.events, k.settled_events, k.settled_usd, k.customers, k.latest_event, k.hours_since_latest) == \
        (0, 0, 0.0, 0, None, None)
    s = M.store_summary(empty, quarantine(spark, 0)).first()
    assert (s.events, s.settled_usd, s.first_event, s.quarantine_rate_pct) == (0, 0.0, None, 0.0)
    assert M.fx_coverage_gaps(empty).count() == 0
    assert A.customer_360(empty).count() == 0


def test_filter_events_with_empty_lists_selects_nothing(spark):
    ev = events(spark, [dict()]).withColumn("event_date", F.to_date("event_timestamp"))
    kept, q = M.filter_events(ev, quarantine(spark, 3), "2026-01-01", "2026-12-31", [], ["settled"])
    assert kept.count() == 0 and q.count() == 0
    kept, q = M.filter_events(ev, quarantine(spark, 3), "2026-03-01", "2026-03-01", ["cards"], ["settled"])
    assert kept.count() == 1 and q.count() == 3


def test_open_authorizations_reversal_does_not_close(spark):
    rows = [
        dict(event_id="a1", correlation_id="c1", event_type="card_auth", status="authorized"),
        dict(event_id="r1", correlation_id="c1", event_type="card_reversal", status="reversed"),
        dict(event_id="a2", correlation_id="c2", event_type="card_auth", status="authorized"),
        dict(event_id="k2", correlation_id="c2", event_type="card_capture", status="failed"),
        dict(event_id="a3", correlation_id="c3", event_type="card_auth", status="authorized"),
        dict(event_id="a3", correlation_id="c3", event_type="card_auth", status="authorized"),
    ]
    out = M.open_authorizations(events(spark, rows)).collect()
    assert sorted(r.correlation_id for r in out) == ["c1", "c3", "c3"]
    assert {r.open_total for r in out} == {3}


def test_period_over_period_window_edges(spark):
    e = datetime(2026, 3, 31, tzinfo=UTC)
    rows = [dict(event_id="at_end", event_timestamp=e), dict(event_id="after", event_timestamp=e + timedelta(seconds=1)),
            dict(event_id="mid", event_timestamp=e - timedelta(days=7)),
            dict(event_id="prior", event_timestamp=e - timedelta(days=7, seconds=1)),
            dict(event_id="too_old", event_timestamp=e - timedelta(days=14, seconds=1))]
    r = M.period_over_period(events(spark, rows), "2026-03-31").first()
    assert (r.recent_events, r.prior_events, r.events_change_pct) == (2, 1, 100.0)


def test_payment_lifecycle_orders_and_ties(spark):
    t0 = BASE
    rows = [
        dict(event_id="1", correlation_id="c", event_type="card_auth", status="authorized", event_timestamp=t0,
             customer_id="first", amount_minor=5),
        dict(event_id="2", correlation_id="c", event_type="card_capture", status="settled",
             event_timestamp=t0 + timedelta(seconds=90), amount_minor=7),
        dict(event_id="2", correlation_id="c", event_type="card_capture", status="failed",
             event_timestamp=t0 + timedelta(seconds=90), amount_minor=7),
    ]
    r = A.payment_lifecycle(events(spark, rows)).first()
    assert (r.events, r.first_status, r.last_status, r.amount_minor, r.settled, r.span_seconds, r.customer_id) == \
        (3, "authorized", "failed", 7, True, 90.0, "first")


def test_duplicate_events_counts_identical_copies(spark):
    rows = [dict(idempotency_key="k1", counterparty_metadata='{"a": 1, "b": 2}'),
            dict(idempotency_key="k1", counterparty_metadata='{"b":2,"a":1}'),
            dict(idempotency_key="k1", amount_minor=999),
            dict(idempotency_key="k2")]
    out = {r.idempotency_key: (r.copies, r.identical_copies) for r in A.duplicate_events(events(spark, rows)).collect()}
    assert out == {"k1": (3, 1)}


def test_failure_rate_rounds_half_up(spark):
    rows = [dict(event_id=f"f{i}", status="failed", status_reason="Insufficient funds") for i in range(1)]
    rows += [dict(event_id=f"s{i}", status="settled", status_reason="Insufficient funds") for i in range(7)]
    r = A.failure_breakdown(events(spark, rows), "2026-03-02", 7).first()
    assert (r.failures, r.total_events, r.failure_rate_pct) == (1, 8, 12.5)
    share = A.failure_share(A.failure_breakdown(events(spark, rows), "2026-03-02", 7)).first()
    assert (share.label, share.share_pct) == ("cards | Insufficient funds", 100.0)


@pytest.mark.parametrize("values", [
    [1, 2, 10, 60], [5.0], [3, 3, 3, 3], list(range(1000)),
    [(-2.0, 1.5, 30.0, 30.0, 30.0, 60.25)[(i * 7) % 6] for i in range(3001)],
])
def test_distributed_exact_percentiles_equal_the_percentile_aggregate(spark, values):
    df = spark.createDataFrame([(float(x),) for x in values], "latency double")
    got = A.exact_percentiles(df, "latency", [0.5, 0.95, 0.99]).first()
    want = df.agg(F.percentile("latency", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))).first()[0]
    assert got.n == len(values)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got.q, want))


def test_quarantine_reasons_count_each_code(spark):
    # Made-up rejected rows with their codes.
    q = spark.createDataFrame([
        ("cards", "contract", ["length:currency", "range:amount_minor"]),
        ("cards", "contract", ["length:currency"]),
        ("transfers", "adapter", ["adapter:amount"]),
    ], "squad string, error_stage string, error_codes array<string>")
    out = [tuple(r) for r in M.quarantine_reasons(q).collect()]
    assert out == [("cards", "contract", "length:currency", 2), ("cards", "contract", "range:amount_minor", 1),
                   ("transfers", "adapter", "adapter:amount", 1)]


def test_grouped_exact_percentiles_equal_the_percentile_aggregate(spark):
    rows = [(g, float((i * 37 + g * 11) % (5 + g * 3))) for g in range(4) for i in range(50 + 40 * g)] + [(7, 2.5)]
    df = spark.createDataFrame(rows, "g int, latency double")
    got = {r.g: (r.n, r.q) for r in A.exact_percentiles_by(df, ["g"], "latency", [0.5, 0.95, 0.99]).collect()}
    want = {r.g: (r.n, r.q) for r in df.groupBy("g").agg(
        F.count("latency").alias("n"),
        F.percentile("latency", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g, (n, q) in want.items():
        assert got[g][0] == n and all(abs(a - b) < 1e-9 for a, b in zip(got[g][1], q))


def test_one_extreme_value_leaves_little_to_rank(spark):
    """However far away an outlier lies, each bracket around a percentile holds a small share of the values."""
    ps = [0.5, 0.95, 0.99]
    df = spark.range(100_000).select((F.col("id") * 7919 % 100_000 / 100).alias("latency")).union(
        spark.createDataFrame([(3e7,)], "latency double"))
    got = A.exact_percentiles(df, "latency", ps).first()
    assert got.max == 3e7
    assert all(abs(a - b) < 1e-9 for a, b in zip(got.q, [500.0, 950.0, 990.0]))
    cuts = df.agg(A._cut_points("latency", ps, 0.0005)).scalar()
    sizes = {r.b: r["count"] for r in df.groupBy(A.bracket(F.col("latency"), cuts, ps).alias("b")).count().collect()}
    assert all(sizes[b] < 1_000 for b in (1, 3, 5))


def test_customer_activity_by_hand(spark):
    ev = events(spark, [
        dict(customer_id="A", amount_usd_minor=150),
        dict(customer_id="A", payment_type="transfer", amount_usd_minor=250),
        dict(customer_id="A", payment_type="bill_payment", amount_usd_minor=999, status="failed"),
        dict(customer_id="B", payment_type="bill_payment", amount_usd_minor=None),
    ])
    assert [tuple(r) for r in A.customer_360(ev).collect()] == [
        ("A", 1, 1.5, 1, 2.5, 0, 0.0, 2, 4.0, 2),
        ("B", 0, 0.0, 0, 0.0, 1, 0.0, 1, None, 1),
    ]
    assert [tuple(r) for r in A.cross_product_customers(ev).collect()] == [(1, 1, 0.0), (2, 1, 4.0)]


def test_daily_volume_by_hand(spark):
    late = BASE.replace(hour=23, minute=59)
    ev = events(spark, [
        dict(customer_id="A", amount_usd_minor=150), dict(customer_id="A", amount_usd_minor=50, event_timestamp=late),
        dict(customer_id="B", event_timestamp=late + timedelta(minutes=1), amount_usd_minor=None),
        dict(status="failed"), dict(event_timestamp=BASE - timedelta(days=40)),
    ])
    assert [(str(r[0]), *r[1:]) for r in A.daily_volume(ev, "2026-03-10").collect()] == [
        ("2026-03-02", "card", 1, None, 1), ("2026-03-01", "card", 2, 2.0, 1)]


def test_first_and_latest_events_break_ties_by_id_and_payload(spark):
    later = BASE + timedelta(hours=1)
    ev = events(spark, [
        dict(event_id="b", customer_id="x"), dict(event_id="a", customer_id="y", raw_payload='{"k":2}'),
        dict(event_id="a", customer_id="z", raw_payload='{"k":1}'),
        dict(event_id="c", source_squad="transfers", event_timestamp=later, customer_id="t"),
        dict(event_id="d", source_squad="transfers", event_timestamp=later + timedelta(hours=1), customer_id="u"),
    ])
    assert [(r.source_squad, r.customer_id) for r in A.sample_per_source(ev).collect()] == [("cards", "z"), ("transfers", "t")]
    assert [r.customer_id for r in M.latest_events(ev, 3).collect()] == ["u", "t", "z"]
    assert [r.customer_id for r in M.latest_events(ev, 9).collect()] == ["u", "t", "z", "y", "x"]


def test_store_summary_counts_squads_and_customers(spark):
    ev = events(spark, [dict(), dict(source_squad="transfers"), dict(source_squad="transfers", customer_id="n")])
    r = M.store_summary(ev, quarantine(spark, 1)).first()
    assert (r.events, r.settled_usd, r.customers, r.squads, r.quarantined, r.quarantine_rate_pct) == (3, 3.0, 2, 2, 1, 25.0)
