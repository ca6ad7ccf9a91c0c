"""Runs never serve old data; feeds are read right however their files are laid out."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paycanon.functions.bags import is_json_object
from paycanon.functions.timestamps import date_at_midnight_utc, iso_instant, wall_time_to_utc
from paycanon.operators import analytics, monitoring
from paycanon.plans import jobs, queries
from paycanon.sources.feeds import scan_raw_csv
from paycanon.sources.store import scan_quarantine, write_quarantine

TABLES = ("card_feed", "transfer_feed", "bill_feed", "legacy_events", "quarantine_history", "fx_rates")


def _copy(spark, source, target, parts=3):
    """The tables as folders of part files, the form that large tables have."""
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")
    return target


def test_new_run_sees_changed_rates_and_a_failed_one_is_never_read(spark, data_root, scratch, monkeypatch):
    folder = _copy(spark, f"{data_root}/sf0.001", scratch)
    before = queries.store_summary(spark, folder).first()["settled_usd"]
    rates = spark.createDataFrame([("USD", 1.0), ("AED", 0.5), ("GBP", 2.0)], "currency string, rate double")
    rates.write.mode("overwrite").parquet(f"{folder}/fx_rates.parquet")
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_quarantine", lambda *_: (_ for _ in ()).throw(OSError("disk gone")))
        with pytest.raises(OSError):
            queries.ingest_feeds(spark, folder)
    assert queries.store_summary(spark, folder).first()["settled_usd"] == before
    queries.ingest_feeds(spark, folder)
    assert queries.store_summary(spark, folder).first()["settled_usd"] > before


def test_streams_read_single_files_and_folders_alike(spark, data_root, scratch):
    single, folder = f"{data_root}/sf0.001", _copy(spark, f"{data_root}/sf0.001", scratch)
    for query in (queries.stream_ingest_feeds, queries.stream_daily_volume, queries.stream_open_authorizations):
        a, b = (sorted(map(str, query(spark, d).collect())) for d in (single, folder))
        assert a and a == b
    for row in queries.stream_ingest_feeds(spark, folder).collect():
        assert row.input_rows == row.valid_rows + row.quarantined_rows > 0


def test_csv_files_are_bound_by_their_own_headers(spark, scratch):
    for name, text in {"a.csv": 'id,amount,currency\n1,5.00,AED\n2,"6,00",\n', "b.csv": "currency,id,amount\nUSD,3,7.00\n",
                       "c.csv": "﻿id,amount\n4,\n", "empty.csv": ""}.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    for multi_line in (True, False):
        rows = scan_raw_csv(spark, scratch, multi_line).orderBy("id").select("id", "amount", "currency").collect()
        assert [tuple(r) for r in rows] == [("1", "5.00", "AED"), ("2", "6,00", None), ("3", "7.00", "USD"), ("4", None, None)]


def test_csv_fields_and_headers_with_line_breaks(spark, scratch):
    folder = os.path.join(scratch, "two words")
    os.mkdir(folder)
    for name, text in {"plain.csv": "id,memo\n1,one\n", "broken.csv": 'memo,id\n"two\nlines, ""quoted""",2\n',
                       "header.csv": 'id,"me\nmo"\n3,three\n'}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = scan_raw_csv(spark, folder)
    assert sorted(map(tuple, rows.select("id", "memo", "`me\nmo`").collect())) == [
        ("1", "one", None), ("2", 'two\nlines, "quoted"', None), ("3", None, "three")]
    assert scan_raw_csv(spark, os.path.join(folder, "plain.csv")).count() == 1


def test_rerun_leaves_no_stale_rejects(spark, scratch):
    def rejects(run, *squads):
        columns = "run_ts string, squad string, raw string, error string, error_stage string, error_codes array<string>"
        return spark.createDataFrame([(run, s, "{}", "bad", "adapter", ["x"]) for s in squads], columns)

    write_quarantine(rejects("r1", "cards"), scratch + "/q", "r1")
    write_quarantine(rejects("r2", "cards", "transfers"), scratch + "/q", "r2")
    write_quarantine(rejects("r2", "cards"), scratch + "/q", "r2")
    listed = lambda: sorted((r.run_ts, r.squad) for r in scan_quarantine(spark, scratch + "/q").collect())
    assert listed() == [("r1", "cards"), ("r2", "cards")]
    write_quarantine(rejects("r2"), scratch + "/q", "r2")
    assert listed() == [("r1", "cards")]


def test_only_whole_json_objects_pass(spark):
    good = ["{}", ' {"a": 1}\n', '{"a": {"b": [1, null]}, "c": "}"}', '{"a": 1, "a": 2}']
    bad = ["{'a':1}", '{"a":1}{"b":2}', "{} x}", "{},{}", "{}] [{}", "{}}", '{},"y":{}', "[]", "1", "", None, "null", '{"a":1', "x"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == {t: True for t in good} | {t: False for t in bad}


def test_times_with_a_line_break_do_not_parse(spark):
    row = spark.range(1).select(
        iso_instant(F.lit("2026-03-01T10:11:12Z\n")), wall_time_to_utc(F.lit("2026-03-01 10:11:12\n")),
        date_at_midnight_utc(F.lit("2026-03-01\n")), iso_instant(F.lit("2026-03-01T10:11:12Z")).isNotNull()).first()
    assert tuple(row) == (None, None, None, True)


def test_selection_ignores_what_lies_outside(spark):
    at = datetime(2026, 3, 1)
    rows = [("card", "card_auth", "authorized", "p1", "cards", at), ("card", "card_auth", "authorized", "p2", "cards", at),
            ("card", "card_capture", "settled", "p1", "cards", at), ("card", "card_capture", "failed", "p2", "cards", at),
            ("bill_payment", "bill", "pending", "p3", "bill_payments", at)]
    events = spark.createDataFrame(rows, "payment_type string, event_type string, status string, correlation_id string, "
                                         "source_squad string, initiated_at timestamp").withColumn("event_timestamp", F.col("initiated_at"))
    chosen, _ = monitoring.filter_events(events, None, "2026-02-01", "2026-03-15", ("cards", "bill_payments"), ("authorized", "settled", "pending"))
    q = spark.createDataFrame([("r1", "cards"), ("r2", "cards"), ("r2", "transfers")], "run_ts string, squad string")
    assert monitoring.filter_quarantine(q, ("cards",)).count() == 2
    row = monitoring.selection_health(chosen, monitoring.filter_quarantine(q, ("cards",), "r2"), "2026-04-01").first()
    assert (row.events, row.quarantined, row.quarantine_rate_pct, row.overdue_bills, row.open_authorizations) == (4, 1, 20.0, 1, 1)
    assert (row.status, row.issues[0]) == ("crit", "quarantine_critical")


def test_first_seen_per_product(spark):
    day = lambda d: datetime(2026, 3, d)
    rows = [("c", "card", "e2", day(2)), ("c", "card", "e1", day(2)), ("c", "card", "e4", day(5)), ("c", "card", "e3", day(5)),
            ("c", "transfer", "t", day(1)), ("c", "bill_payment", "b", day(2)), ("", "card", "x", day(9))]
    found = analytics.customer_first_seen(spark.createDataFrame(rows, "customer_id string, payment_type string, event_id string, event_timestamp timestamp"))
    assert {(r.customer_id, r.payment_type): (r.first_event_id, r.last_event_id, r.events, r.adoption_order) for r in found.collect()} == {
        ("c", "card"): ("e1", "e3", 4, 2), ("c", "transfer"): ("t", "t", 1, 1), ("c", "bill_payment"): ("b", "b", 1, 2), ("", "card"): ("x", "x", 1, 1)}
