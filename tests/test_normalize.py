"""DataFrame-level normalisation steps."""

import json

from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.operators import normalize as N
from paycanon.operators.fx import convert_to_usd, default_rates
from paycanon.operators.contracts import check_contract


def test_steps_compose_into_a_valid_canonical_event(spark):
    # A made-up export of a new feed, mapped with the generic steps.
    raw = spark.createDataFrame(
        [("W-1", "AED 1,250.00", "2026-04-27 02:00:00", "completed", "CUST-9", "AE07-***-1", "rent")],
        "ref string, money string, at string, state string, cust string, dest string, memo string")
    df = N.split_money_text(raw, "money")
    df = N.normalize_timestamps(df, "at", "wall", out="initiated_at")
    df = N.map_statuses(df, "transfers")
    df = N.assign_event_keys(df.withColumn("discriminator", F.upper("state")), "ref", "discriminator")
    df = N.pack_payloads(df, raw.columns, {"payment_method_details": {"memo": "memo"}})
    df = df.withColumns({
        "source_squad": F.lit("transfers"), "source_event_id": F.col("ref"), "payment_type": F.lit("transfer"),
        "customer_id": F.col("cust"), "counterparty_type": F.lit("account"), "counterparty_id": F.col("dest"),
        "completed_at": F.lit(None).cast("timestamp"),
    })
    ev = N.assemble_canonical(df, "2026-04-27T12:00:00Z")
    ev = convert_to_usd(ev.drop("amount_usd_minor", "fx_rate", "fx_timestamp"), default_rates(spark),
                        "2026-04-27T12:00:00Z").select(*S.CANONICAL_COLUMNS)
    row = check_contract(ev).first()
    assert row.violations == []
    assert (row.amount_minor, row.currency, row.status, row.event_type) == (125000, "AED", "settled", "transfer_settled")
    assert row.amount_usd_minor == 34000
    assert json.loads(row.payment_method_details) == {"memo": "rent"}
    assert json.loads(row.raw_payload)["money"] == "AED 1,250.00"


def test_amount_and_reason_steps(spark):
    df = spark.createDataFrame([("12.345", 12.355, " 05 "), ("bad", None, "99")], "t string, d double, code string")
    out = N.decode_decline_reasons(N.normalize_amounts(N.normalize_amounts(df, "t"), "d", "d_minor"), "code").collect()
    assert [(r.amount_minor, r.d_minor, r.status_reason) for r in out] == [(1234, 1236, "Do not honor"), (None, None, None)]


def test_card_status_mapping(spark):
    df = spark.createDataFrame([("approved", "2026-01-01T00:00:00Z"), ("APPROVED", ""), ("Declined", None),
                                ("VOIDED", None)], "status string, captured_ts string")
    out = N.map_statuses(df, "cards").collect()
    assert [(r.event_type, r["status"]) for r in out] == [
        ("card_capture", "settled"), ("card_auth", "authorized"), ("card_auth", "failed"), (None, None)]
