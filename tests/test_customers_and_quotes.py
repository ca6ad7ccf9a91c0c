"""Persons behind accounts, dated quotes and active customers, on made-up rows and against plain Python."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from paycanon.operators.activity import active_customers, summarize_customers
from paycanon.operators.fx import convert_at_quotes
from paycanon.operators.identities import resolve_identities
from paycanon.plans import queries as Q

ACCOUNTS = "source_squad string, customer_id string, phone string, email string"
QUOTES = "currency string, quoted_at timestamp, rate decimal(17,8)"
EVENTS = "event_id string, event_timestamp timestamp, currency string, amount_minor bigint, rate_source string"
UTC = timezone.utc


def test_accounts_are_joined_through_chains_but_not_by_equal_ids(spark):
    rows = [("cards", "1", "p1", None), ("transfers", "9", "p1", "e1"), ("bills", "5", None, "e1"), ("bills", "5", None, "e1"),
            ("bills", "1", None, None), ("cards", "2", "e1", None), ("transfers", "", None, "")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in resolve_identities(spark.createDataFrame(rows, ACCOUNTS)).collect()}
    one = ("bills:5", 3, 3)
    assert found == {("cards", "1"): one, ("transfers", "9"): one, ("bills", "5"): one, ("bills", "1"): ("bills:1", 1, 1),
                     ("cards", "2"): ("cards:2", 1, 1), ("transfers", ""): ("transfers:", 1, 1)}
    assert resolve_identities(spark.createDataFrame([], ACCOUNTS)).count() == 0


def test_random_accounts_against_merging_sets(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), str(k), str(rng.randint(0, 150)) if rng.random() < 0.7 else None,
             "common" if rng.random() < 0.1 else str(rng.randint(0, 150))) for k in range(200)]
    groups = [{k} for k in range(len(rows))]
    for column in (2, 3):
        for value in {r[column] for r in rows} - {None}:
            hit = [g for g in groups if any(rows[k][column] == value for k in g)]
            groups = [g for g in groups if g not in hit] + [set().union(*hit)]
    expected = {(min(f"{rows[k][0]}:{rows[k][1]}" for k in g), len(g), len({rows[k][0] for k in g}), rows[m][1]) for g in groups for m in g}
    found = resolve_identities(spark.createDataFrame(rows, ACCOUNTS)).collect()
    assert {(r.person_id, r.members, r.squads, r.customer_id) for r in found} == expected and len(found) == len(rows)


def test_events_take_the_latest_quote_before_them(spark):
    rng, start = random.Random(5), datetime(2026, 1, 5, tzinfo=UTC)
    at = lambda: start + timedelta(hours=rng.randint(0, 240))
    quotes = [(c, at(), Decimal(rng.randint(1, 999)) / 100) for c in ("AED", "GBP") for _ in range(20)] + [("AED", None, Decimal(1)), (None, start, Decimal(1))]
    events = [(str(k), at() - timedelta(hours=24), rng.choice(["AED", "GBP", "aed", None]), rng.choice([None, -105, 999]), "x") for k in range(300)]
    events += events[:20] + [("none", None, "AED", 5, "x"), ("far", start + timedelta(days=4000), "AED", 100, "x")]
    found = convert_at_quotes(spark.createDataFrame(events, EVENTS), spark.createDataFrame(quotes, QUOTES))
    assert found.columns == ["event_id", "event_timestamp", "currency", "amount_minor", "rate_source", "quoted_at", "rate", "usd_minor"]

    def expected(event):
        name, time, currency, amount, _ = event
        before = [(q[1], q[2]) for q in quotes if time and q[1] and currency and q[0] == currency and q[1] <= time]
        if not before:
            return name, None, None, None
        quoted_at, rate = max(before)
        return name, quoted_at.timestamp(), rate, None if amount is None else int(amount * rate)

    order = lambda rows: sorted(rows, key=str)
    got = [(r.event_id, r.at and float(r.at) / 1e6, r.rate and r.rate.normalize(), r.usd_minor) for r in found.withColumn("at", F.unix_micros("quoted_at")).collect()]
    want = [(n, t, r and r.normalize(), u) for n, t, r, u in map(expected, events)]
    assert order(got) == order(want)


def test_active_customers_merge_days_squads_and_late_rows(spark):
    day = lambda d: date(2026, 3, d)
    schema = "event_date date, source_squad string, customer_id string"
    first = spark.createDataFrame([(day(1), "cards", "a"), (day(1), "cards", ""), (day(1), "cards", ""), (day(3), "transfers", "a"), (day(3), "cards", None)], schema)
    late = spark.createDataFrame([(day(1), "cards", "a"), (day(1), "cards", "b")], schema)
    found = active_customers(summarize_customers(first).unionByName(summarize_customers(late)), (1, 2, 3))
    assert {tuple(r)[1:] + (r.event_date.day,) for r in found.collect()} == {
        ("cards", 3, 3, 3, 1), ("all", 3, 3, 3, 1), ("transfers", 1, 1, 1, 3), ("cards", 0, 0, 3, 3), ("all", 1, 1, 3, 3)}


def test_active_customers_stay_within_their_error(spark, data_root):
    sf = f"{data_root}/sf0.01"
    seen: dict = {}
    for r in Q.events(spark, sf).select("event_date", "source_squad", "customer_id").distinct().collect():
        for squad in (r.source_squad, "all"):
            seen.setdefault((r.event_date, squad), set()).add(r.customer_id)
    found = Q.active_customers(spark, sf).collect()
    assert {(r.event_date, r.source_squad) for r in found} == set(seen)
    for n in (1, 7, 30):
        errors = []
        for r in found:
            exact = len(set().union(*(seen.get((r.event_date - timedelta(days=k), r.source_squad), ()) for k in range(n))))
            errors.append(abs(r[f"customers_{n}d"] - exact) / exact)
            assert errors[-1] <= (0.05 if exact <= 100 else 0.10)
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
