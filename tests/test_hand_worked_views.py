"""Business and monitoring views on a few made-up rows whose results were worked out by hand."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from paycanon.operators import analytics as A
from paycanon.operators import monitoring as M
from tests.test_views import events

SUNDAY = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
MONDAY = SUNDAY + timedelta(hours=1)


@pytest.fixture(scope="module")
def ev(spark):
    transfer = dict(source_squad="transfers", payment_type="transfer", event_type="transfer_settled", counterparty_type="account")
    bill = dict(source_squad="bill_payments", payment_type="bill_payment", event_type="bill_scheduled", status="pending",
                counterparty_type="biller", counterparty_name="Power")
    return events(spark, [
        dict(event_id="c1", amount_usd_minor=1000, raw_payload=json.dumps({"txn_id": "T1", "card_last4": "0042", "mcc": None, "status": ""})),
        dict(event_id="c2", event_type="card_auth", status="authorized", correlation_id="open", initiated_at=MONDAY),
        dict(event_id="c3", event_type="card_auth", status="authorized", correlation_id="C"),
        dict(event_id="c4", event_type="card_auth", status="authorized", correlation_id="older", counterparty_name=None),
        dict(transfer, event_id="t1", event_timestamp=SUNDAY, counterparty_id="in01", currency="AED", amount_minor=1000, amount_usd_minor=272),
        dict(transfer, event_id="t2", event_timestamp=MONDAY, counterparty_id="IN02", currency="USD", amount_minor=100, amount_usd_minor=100),
        dict(transfer, event_id="t3", event_timestamp=MONDAY, counterparty_id="FR03", currency="EUR", amount_minor=500, amount_usd_minor=None),
        dict(transfer, event_id="t4", event_type="transfer_initiated", status="pending", customer_id="CUST-2", counterparty_id="PK1", initiated_at=MONDAY),
        dict(transfer, event_id="t5", event_type="transfer_initiated", status="pending", customer_id="CUST-3", counterparty_id="PK2", initiated_at=SUNDAY),
        dict(bill, event_id="b1", initiated_at=SUNDAY), dict(bill, event_id="b2", initiated_at=MONDAY),
    ])


@pytest.fixture(scope="module")
def rejects(spark):
    one = "1 validation error for canonical event\nenum:status"
    rows = [("r2", "cards", "{1}", one), ("r1", "cards", "{2}", one), ("r1", "transfers", "x" * 200, "unknown state: LOST\nmore"),
            ("r1", "transfers", "{4}", "2 validation errors for canonical event\na\nb")]
    return M.classify_quarantine(spark.createDataFrame(rows, "run_ts string, squad string, raw string, error string"), width=16)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_remittance_corridors(ev):
    last, this = datetime(2026, 2, 23), datetime(2026, 3, 2)
    assert [(r[0].replace(tzinfo=None), *r[1:]) for r in _rows(A.remittance_corridors(ev))] == [
        (this, "India", 1, 1.0, 3.67), (this, "Other", 1, None, None), (last, "India", 1, 2.72, 10.0)]


def test_customer_product_volumes(ev):
    assert sorted(_rows(A.customer_product_volumes(A.customer_360(ev)))) == [
        ("CUST-1", 2, "bill_payment", 0.0), ("CUST-1", 2, "card", 10.0), ("CUST-1", 2, "transfer", 3.72)]


def test_recover_raw_payload(ev):
    first = A.recover_raw_payload(ev, "cards", limit=1).first()
    assert (first.txn_id, first.card_last4, first.mcc, first.status, first.channel) == ("T1", "0042", None, "", None)


def test_filter_domains(ev):
    assert _rows(M.filter_domains(ev)) == [(
        date(2026, 3, 1), date(2026, 3, 2), ["bill_payments", "cards", "transfers"], ["authorized", "pending", "settled"])]


def test_mixes(ev):
    assert _rows(M.daily_ingestion(ev)) == [
        (date(2026, 3, 1), "bill_payments", 2), (date(2026, 3, 1), "cards", 4), (date(2026, 3, 1), "transfers", 3), (date(2026, 3, 2), "transfers", 2)]
    assert _rows(M.status_mix(ev)) == [
        ("bill_payments", "pending", 2), ("cards", "authorized", 3), ("cards", "settled", 1), ("transfers", "pending", 2), ("transfers", "settled", 3)]
    assert _rows(M.currency_mix(ev)) == [
        ("bill_payments", "USD", 2), ("cards", "USD", 4), ("transfers", "AED", 1), ("transfers", "EUR", 1), ("transfers", "USD", 3)]
    assert _rows(M.event_type_mix(ev)) == [
        ("bill_payments", "bill_scheduled", 2), ("cards", "card_auth", 3), ("cards", "card_capture", 1),
        ("transfers", "transfer_initiated", 2), ("transfers", "transfer_settled", 3)]
    assert _rows(M.fx_coverage_gaps(ev)) == [("transfers", "EUR", 1, 1)]


def test_settled_volume_by_type(ev):
    (card, usd, share), (transfer, other, rest) = _rows(M.settled_volume_by_type(ev))
    assert (card, usd, transfer, other) == ("card", 10.0, "transfer", 3.72)
    assert (share, rest) == pytest.approx((100 * 1000 / 1372, 100 * 372 / 1372))


def test_quarantine_views(rejects):
    single = M.SINGLE_CONTRACT_CLASS
    assert _rows(M.quarantine_by_class(rejects)) == [
        ("cards", single, 2, 3), ("transfers", "2 validation err", 1, 3), ("transfers", "unknown state: L", 1, 3)]
    assert _rows(M.quarantine_by_squad(rejects)) == [("cards", 2, 50.0), ("transfers", 2, 50.0)]
    assert _rows(M.quarantine_preview(rejects, 3)) == [
        ("r2", "cards", single, "{1}"), ("r1", "cards", single, "{2}"), ("r1", "transfers", "unknown state: L", "x" * 180)]


def test_open_items(ev):
    found = M.open_authorizations(ev, 1).collect()
    assert [(r.correlation_id, r.counterparty_name, r.open_total) for r in found] == [("open", "M", 2)]
    assert [(r.customer_id, r.counterparty_id, r.pending_total) for r in M.pending_transfers(ev, 1).collect()] == [("CUST-2", "PK1", 2)]
    assert [tuple(r)[0::2] + (r.overdue_total,) for r in M.overdue_bills(ev, "2026-03-02").collect()] == [(date(2026, 3, 1), "Power", "USD", 1)]
    assert [r.overdue_total for r in M.overdue_bills(ev, "2026-03-03", 1).collect()] == [2]
