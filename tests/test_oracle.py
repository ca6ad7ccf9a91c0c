"""Queries over the sf0.01 tables against independently written DuckDB SQL."""

import os
import time

import pytest

from paycanon.plans import queries as Q
from paycanon.plans.jobs import MigrationRefused
import duckdb

from tests.oracle import SQL_DIR, assert_same, run_oracle

os.environ["TZ"] = "UTC"
time.tzset()

ORDERED = {"settlement_latency_by_day", "daily_volume", "failure_breakdown", "customer_360", "remittance_corridors",
           "latest_events", "quarantine_preview", "open_authorizations", "pending_transfers",
           "overdue_bills", "sample_per_source"}
QUERY_FUNCTIONS = {"adapt_cards": Q.adapt_cards_view, "adapt_transfers": Q.adapt_transfers_view,
                   "adapt_bills": Q.adapt_bills_view}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle(spark, folder, name):
    fn = QUERY_FUNCTIONS.get(name) or getattr(Q, name)
    try:
        run_oracle(folder, name)
    except duckdb.Error:
        # The DuckDB statement refuses this input (an all-or-nothing job); so must the query.
        with pytest.raises(MigrationRefused):
            fn(spark, folder).collect()
        return
    assert_same(fn(spark, folder), folder, name, ordered=name in ORDERED)


def test_approximate_distinct_customers_stay_within_bounds(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = {(r.event_date, r.payment_type): r for r in Q.daily_volume(spark, sf).collect()}
    approx = {(r.event_date, r.payment_type): r for r in Q.daily_volume_approx(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    errors = []
    for key, e in exact.items():
        a = approx[key]
        assert (a.event_count, a.gross_volume_usd) == (e.event_count, e.gross_volume_usd)
        err = abs(a.distinct_customers_approx - e.distinct_customers) / e.distinct_customers
        assert err <= 0.10
        if e.distinct_customers <= 100:
            assert err <= 0.05
        errors.append(err)
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
