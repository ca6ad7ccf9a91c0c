"""Feed adapters, FX conversion, contract checks and routing on small rows."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.operators.adapters import adapt_bills, adapt_cards, adapt_transfers
from paycanon.operators.contracts import check_contract, split_quarantine
from paycanon.operators.fx import convert_to_usd, default_rates
from paycanon.plans.jobs import validated_rows

T = datetime(2026, 4, 27, 12, 0, tzinfo=timezone.utc)
UTC = timezone.utc

# Feed rows made up for the tests.
CARD = dict(txn_id="TXN-abc", card_last4="0087", merchant_name="Blue Lamp Books", mcc="5942",
            auth_amount_usd="100.00", auth_ts="2026-04-27T11:59:00Z", captured_ts="2026-04-27T11:59:30Z",
            status="APPROVED", decline_code="", customer_ref="CUST-00001", currency_code="AED")
TRANSFER = dict(transfer_uuid="TR-2026-04-27-0001", from_account="AE31-***-7040", to_account="AE52-***-0613",
                amount="AED 1,250.00", initiated_at="2026-04-27 12:00:00", settled_at="2026-04-27 12:05:00",
                transfer_type="P2P", state="COMPLETED", customer_id="CUST-00001", memo="Piano lessons")
BILL = dict(id="9001", biller_code="H2O-7", biller_name="Harbour Water", biller_category="UTILITIES",
            amount="250.00", currency="AED", scheduled_for="2026-04-25", executed_at="2026-04-25T08:00:00Z",
            status="paid", customer_id="CUST-00003", account_at_biller_last4="5520", funding_source="wallet")


def feed(spark, rows, columns):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 S.text_schema(columns))


def cards(spark, *overrides):
    cols = list(CARD)
    return feed(spark, [{**CARD, **o} for o in overrides], cols)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def as_utc(ts):
    return None if ts is None else ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def test_card_capture(spark):
    r = adapt_cards(cards(spark, {}), T).first()
    assert (r.event_type, r.status, r.amount_minor, r.currency) == ("card_capture", "settled", 10000, "AED")
    assert as_utc(r.completed_at) == utc(2026, 4, 27, 11, 59, 30)
    assert r.adapter_error is None
    assert (r.correlation_id, r.idempotency_key, r.event_id) == (
        "016ae0c8efac059d", "f2d707f819d1c5d7", "4H97FETQNRR9APYX3HZRSW69AK")
    assert json.loads(r.counterparty_metadata) == {"mcc": "5942"}
    assert json.loads(r.payment_method_details) == {"card_last4": "0087"}
    assert json.loads(r.raw_payload) == CARD
    assert r.counterparty_id == "blue_lamp_books"


def test_card_decline_reason_and_status_case(spark):
    rows = adapt_cards(cards(
        spark,
        {"txn_id": "TXN-bad", "status": "DECLINED", "decline_code": "51", "captured_ts": ""},
        {"status": "approved", "captured_ts": None, "decline_code": " 05 "},
        {"status": " APPROVED"},
        {"status": None},
        {"status": "declined", "decline_code": "5", "captured_ts": None},
        {"status": "DECLINED", "decline_code": "99", "captured_ts": None},
        {"status": "REVERSED", "decline_code": "14", "captured_ts": None},
    ), T).collect()
    assert (rows[0].event_type, rows[0].status, rows[0].status_reason) == ("card_auth", "failed", "Insufficient funds")
    assert (rows[1].event_type, rows[1].status, rows[1].status_reason) == ("card_auth", "authorized", "Do not honor")
    assert rows[2].adapter_error is not None and rows[2].event_type is None
    assert rows[3].adapter_error is not None
    assert rows[4].status_reason is None and rows[5].status_reason is None
    assert (rows[6].event_type, rows[6].status, rows[6].status_reason) == ("card_reversal", "reversed", "Invalid card")


def test_card_adapter_errors(spark):
    # Made-up broken card rows for the test.
    rows = adapt_cards(cards(
        spark,
        {"auth_amount_usd": "abc"},
        {"auth_ts": "27/03/2026 10:00"},
        {"merchant_name": None},
        {"captured_ts": "soon"},
        {"auth_ts": None},
        {"merchant_name": "Night  Cafe ", "auth_ts": "2026-03-01T10:11:12+04:00", "captured_ts": "2026-03-01T10:11:00"},
    ), T).collect()
    assert [r.adapter_error_code for r in rows] == [
        "adapter:auth_amount_usd", "adapter:auth_ts", "adapter:merchant_name", "adapter:captured_ts",
        "adapter:auth_ts", None]
    assert all(r.amount_minor is None for r in rows[:5])
    last = rows[5]
    assert last.counterparty_id == "night__cafe_"
    assert as_utc(last.initiated_at) == utc(2026, 3, 1, 6, 11, 12)
    assert as_utc(last.event_timestamp) == utc(2026, 3, 1, 10, 11)


def test_transfer(spark):
    r = adapt_transfers(feed(spark, [TRANSFER], list(TRANSFER)), T).first()
    assert (r.amount_minor, r.currency, r.status, r.event_type) == (125000, "AED", "settled", "transfer_settled")
    assert as_utc(r.initiated_at) == utc(2026, 4, 27, 8, 0)
    assert (r.correlation_id, r.idempotency_key, r.event_id) == (
        "fdb22d9e400da58f", "15f1e0906c8db644", "1G6TSPH9RACJEZYNF59DAAVNPK")
    assert json.loads(r.payment_method_details) == {"transfer_type": "P2P", "from_account": "AE31-***-7040",
                                                    "memo": "Piano lessons"}


def test_transfer_errors_and_dubai_shift(spark):
    rows = [
        {**TRANSFER, "amount": "AED twelve fifty"},
        {**TRANSFER, "state": "CANCELLED", "amount": "AED twelve fifty"},
        {**TRANSFER, "amount": "AED -5.00"},
        {**TRANSFER, "state": "pending", "initiated_at": "2026-04-27 02:00:00", "settled_at": None, "memo": None},
        {**TRANSFER, "initiated_at": "2026-03-04T10:00:00+04:00"},
    ]
    out = adapt_transfers(feed(spark, rows, list(TRANSFER)), T).collect()
    assert [r.adapter_error_code for r in out] == [
        "adapter:amount", "adapter:state", "adapter:amount", None, "adapter:initiated_at"]
    pending = out[3]
    assert as_utc(pending.initiated_at) == utc(2026, 4, 26, 22, 0)
    assert pending.completed_at is None and pending.status == "pending"
    assert json.loads(pending.payment_method_details)["memo"] is None


def test_bills(spark):
    scheduled = {**BILL, "id": "9002", "status": "scheduled", "scheduled_for": "2026-05-01", "executed_at": ""}
    out = adapt_bills(feed(spark, [BILL, scheduled, {**BILL, "id": " "}, {**BILL, "status": "paying"},
                                   {**BILL, "scheduled_for": "2026/04/25"}], list(BILL)), T).collect()
    paid, sched, blank, paying, slashed = out
    assert (paid.event_type, paid.status, paid.amount_minor) == ("bill_paid", "settled", 25000)
    assert (paid.correlation_id, paid.idempotency_key, paid.event_id) == (
        "13b7994fae9387c2", "17f8b4392ddadb73", "2NPMX7KZ91W1JHXHBZJKEBN0DE")
    assert (sched.event_type, sched.status, sched.completed_at) == ("bill_scheduled", "pending", None)
    assert as_utc(sched.initiated_at) == utc(2026, 5, 1)
    assert sched.event_id == "7WAV6N9F69ECP5XPNFVBRAV84P"
    assert blank.adapter_error_code == "adapter:id"
    assert paying.adapter_error_code == "adapter:status"
    assert slashed.adapter_error_code == "adapter:scheduled_for"


def test_fx_truncates_and_leaves_unknown_currencies_unrated(spark):
    df = spark.createDataFrame([(12345, "AED"), (100, "EUR"), (100, "aed"), (999, "GBP"), (7, "USD")],
                               "amount_minor bigint, currency string")
    rows = convert_to_usd(df, default_rates(spark), T).orderBy("currency").collect()
    got = {(r.currency, r.amount_minor): (r.amount_usd_minor, r.fx_rate) for r in rows}
    assert got[("AED", 12345)] == (3357, 0.272)
    assert got[("EUR", 100)] == (None, None) and got[("aed", 100)] == (None, None)
    assert got[("GBP", 999)] == (1268, 1.27)
    assert got[("USD", 7)] == (7, 1.0)
    assert all((r.fx_timestamp is None) == (r.fx_rate is None) for r in rows)


def test_repeated_rate_is_refused(spark):
    rates = spark.createDataFrame([("AED", "0.272"), ("AED", "0.3")], "currency string, rate string")
    df = spark.createDataFrame([(1, "AED")], "amount_minor bigint, currency string")
    with pytest.raises(ValueError):
        convert_to_usd(df, rates, T)


def test_validation_routes_each_row_once(spark):
    three = cards(spark, {}, {"txn_id": "TXN-2"}, {"txn_id": "TXN-3", "currency_code": ""})
    routed = validated_rows({"cards": three}, default_rates(spark), T)
    ev, q = split_quarantine(routed, "2026-04-27T12-00-00Z")
    assert ev.count() == 2 and q.count() == 1
    bad = q.first()
    assert bad.error_stage == "contract" and bad.error_codes == ["length:currency"]
    assert bad.error.startswith("1 validation error")
    assert json.loads(bad.raw)["txn_id"] == "TXN-3"


def test_negative_card_amount_is_a_contract_error_negative_money_text_an_adapter_error(spark):
    routed = validated_rows({
        "cards": cards(spark, {"auth_amount_usd": "-5.00"}, {"auth_amount_usd": "-0.004"}),
        "transfers": feed(spark, [{**TRANSFER, "amount": "AED -5.00"}], list(TRANSFER)),
    }, default_rates(spark), T)
    got = {(r.source_squad, r.error_stage, tuple(r.error_codes or ())) for r in routed.collect()}
    assert ("cards", "contract", ("range:amount_minor",)) in got
    assert ("cards", None, ()) in got
    assert ("transfers", "adapter", ("adapter:amount",)) in got


def test_repeated_rows_stay_repeated(spark):
    routed = validated_rows({"cards": cards(spark, {}, {})}, default_rates(spark), T)
    ids = [r.event_id for r in routed.collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def canonical_row(spark, **overrides):
    base = adapt_cards(cards(spark, {}), T)
    base = convert_to_usd(base, default_rates(spark), T).select(*S.CANONICAL_COLUMNS)
    for k, v in overrides.items():
        base = base.withColumn(k, F.lit(v).cast(dict(base.dtypes)[k]) if v is not None else F.lit(None).cast(dict(base.dtypes)[k]))
    return base


@pytest.mark.parametrize("overrides,codes", [
    ({}, []),
    ({"currency": "AE"}, ["length:currency"]),
    ({"currency": "AEDX"}, ["length:currency"]),
    ({"currency": ""}, ["length:currency"]),
    ({"currency": "aed"}, []),
    ({"amount_minor": -1}, ["range:amount_minor"]),
    ({"amount_minor": None}, ["missing:amount_minor"]),
    ({"status": "Settled", "customer_id": None}, ["enum:status", "missing:customer_id"]),
    ({"raw_payload": "[1]", "payment_method_details": "not json"},
     ["json:payment_method_details", "json:raw_payload"]),
    ({"schema_version": "v1"}, ["version"]),
])
def test_contract_codes(spark, overrides, codes):
    row = check_contract(canonical_row(spark, **overrides)).first()
    assert row.violations == codes


def test_contract_fills_defaults_and_flags_extra_and_missing_columns(spark):
    base = canonical_row(spark)
    only_required = base.drop("schema_version", "amount_usd_minor", "fx_rate", "fx_timestamp",
                              "counterparty_name", "counterparty_metadata", "status_reason",
                              "completed_at", "payment_method_details")
    row = check_contract(only_required).first()
    assert row.violations == [] and row.schema_version == "v2" and row.counterparty_metadata == "{}"
    assert check_contract(base.drop("amount_minor")).first().violations == ["missing:amount_minor"]
    assert check_contract(base.withColumn("surprise", F.lit(1))).first().violations == ["extra:surprise"]


def test_route_rows_adapter_error_hides_contract_errors(spark):
    routed = validated_rows({"cards": cards(spark, {"status": "VOIDED", "currency_code": "AE"})},
                            default_rates(spark), T).first()
    assert routed.error_stage == "adapter" and routed.error_codes == ["adapter:status"]
