"""Column functions: money, times, keys and JSON bags."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paycanon.functions import keys
from paycanon.functions.amounts import number_to_minor, split_money, text_to_minor
from paycanon.functions.bags import is_json_object
from paycanon.functions.timestamps import date_at_midnight_utc, iso_instant, wall_time_to_utc

UTC = timezone.utc


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_text_amounts_round_half_even_on_the_decimal_value(spark):
    cases = {
        "12.34": 1234, "12.345": 1234, "12.355": 1236, "0.005": 0, "0.015": 2,
        "1000.00": 100000, "1.015": 102, "0.545": 54, "-0.004": 0, "-0.006": -1,
        "-5.00": -500, " 12.50\t": 1250, "92": 9200, "+7.1": 710,
        "0.0050000000000000000001": 1, "0.02500000000000000000": 2, "0.0250000000000000000001": 3,
        "00012.345": 1234, "92233720368547758.07": 9223372036854775807,
        "92233720368547758.08": None, "1" * 40: None,
        "abc": None, "": None, "12,50": None, "1 200.00": None, "AED 10.00": None,
        "1e3": None, "5.": None, ".5": None, "N/A": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", text_to_minor(F.col("x")).alias("m")).collect()
    got = {r["x"]: r["m"] for r in rows}
    assert got == cases


def test_double_amounts_round_on_their_decimal_text(spark):
    cases = [(12.34, 1234), (12.345, 1234), (12.355, 1236), (0.005, 0), (0.015, 2),
             (1000.0, 100000), (-0.004, 0), (1.015, 102), (None, None)]
    rows = one_column(spark, [c for c, _ in cases], "double").select(number_to_minor(F.col("x"))).collect()
    assert [r[0] for r in rows] == [m for _, m in cases]


def test_sum_of_hundred_rounded_amounts(spark):
    df = spark.range(100).select((F.col("id") * F.lit(1.23)).alias("x"))
    total = df.select(F.sum(number_to_minor(F.col("x")))).first()[0]
    assert total == 608850


def test_money_text(spark):
    cases = {
        "AED 1,250.00": (True, "AED", 125000), "AED 1,2,3": (True, "AED", 12300),
        "USD 10.005": (True, "USD", 1000), "AED\t2076": (True, "AED", 207600),
        "  GBP 5 ": (True, "GBP", 500),
        "AED twelve fifty": (False, None, None), "AED -5.00": (False, None, None),
        "aed 5": (False, None, None), "1,250.00": (False, None, None), "USD1,000": (False, None, None),
        "AED ,,,": (False, None, None), "AED 1.2.3": (False, None, None), "AED": (False, None, None),
        None: (False, None, None),
    }
    ok, cur, minor = split_money(F.col("x"))
    rows = one_column(spark, list(cases)).select("x", ok, cur, minor).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in rows} == cases


def test_iso_instants(spark):
    cases = {
        "2026-04-27T11:59:00Z": datetime(2026, 4, 27, 11, 59, tzinfo=UTC),
        "2026-03-01T10:11:12+04:00": datetime(2026, 3, 1, 6, 11, 12, tzinfo=UTC),
        "2026-03-01T10:11:12": datetime(2026, 3, 1, 10, 11, 12, tzinfo=UTC),
        "2026-03-01T10:11:12.355Z": datetime(2026, 3, 1, 10, 11, 12, 355000, tzinfo=UTC),
        "20260327T100000Z": None, "27/03/2026 10:00": None, "2026-02-30T10:00:00Z": None,
        "2026": None, "N/A": None, "soon": None, "": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", iso_instant(F.col("x")).alias("t")).collect()
    got = {r["x"]: r["t"] for r in rows}
    for k, v in cases.items():
        g = got[k]
        assert (g is None and v is None) or g.replace(tzinfo=UTC) == v.astimezone(UTC).replace(tzinfo=UTC) \
            or g.astimezone(UTC) == v, k


def test_dubai_wall_time_to_utc(spark):
    rows = one_column(spark, ["2026-04-27 02:00:00", "2026-4-1 2:3:4", "2026-02-30 10:00:00",
                              "2026-03-04T10:00:00+04:00", "yesterday", "2025-%-m-%-d %-H:09:25", None]) \
        .select(F.date_format(wall_time_to_utc(F.col("x")), "yyyy-MM-dd HH:mm:ss")).collect()
    assert [r[0] for r in rows] == ["2026-04-26 22:00:00", "2026-03-31 22:03:04", None, None, None, None, None]


def test_bill_dates(spark):
    rows = one_column(spark, ["2026-05-01", "2026/05/01", "2026-02-30", "TBD", "2026-5-1", None]) \
        .select(F.date_format(date_at_midnight_utc(F.col("x")), "yyyy-MM-dd HH:mm:ss")).collect()
    assert [r[0] for r in rows] == ["2026-05-01 00:00:00", None, None, None, None, None]


@pytest.mark.parametrize("source_id,disc,corr,idem,eid", [
    ("TXN-abc", "card_capture", "016ae0c8efac059d", "f2d707f819d1c5d7", "4H97FETQNRR9APYX3HZRSW69AK"),
    ("TXN-bad", "card_auth", "83f85b454208c5bb", "4ecbb6ec8359788a", "16MRWQX8EZ01VYPSTW4JNKK7KR"),
    ("TR-2026-04-27-0001", "COMPLETED", "fdb22d9e400da58f", "15f1e0906c8db644", "1G6TSPH9RACJEZYNF59DAAVNPK"),
    ("9001", "paid", "13b7994fae9387c2", "17f8b4392ddadb73", "2NPMX7KZ91W1JHXHBZJKEBN0DE"),
    ("9002", "scheduled", "e609d533127c0ec8", "3be62253e31360d1", "7WAV6N9F69ECP5XPNFVBRAV84P"),
])
def test_key_vectors(spark, source_id, disc, corr, idem, eid):
    df = spark.createDataFrame([(source_id, disc)], "s string, d string")
    idem_col = keys.idempotency_key(F.col("s"), F.col("d"))
    row = df.select(keys.correlation_id(F.col("s")), idem_col, keys.event_id(idem_col)).first()
    assert tuple(row) == (corr, idem, eid)


def test_ulid_matches_a_plain_base32_encoder(spark):
    import hashlib
    alphabet = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"

    def encode(text):
        value = int.from_bytes(hashlib.sha256(text.encode()).digest()[:16], "big")
        return "".join(alphabet[(value >> (5 * (25 - i))) & 31] for i in range(26))

    texts = [f"key-{i}" for i in range(2000)] + ["", "é", "مخبز"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", keys.event_id(F.col("s")).alias("e")).collect()
    assert all(r["e"] == encode(r["s"]) for r in rows)


def test_json_object_test(spark):
    cases = {'{}': True, '{"a": 1}': True, ' {"a":1} ': True, '[1]': False, '"x"': False,
             '': False, '{"a":': False, '{} x': False, 'null': False, None: False}
    rows = one_column(spark, list(cases)).select("x", is_json_object(F.col("x"))).collect()
    assert {r[0]: r[1] for r in rows} == cases
