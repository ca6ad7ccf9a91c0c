"""Jobs on an existing store: backfill, deduplication, replay, tokens, archive migration, reruns."""

import hashlib
import hmac
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.functions.bags import text_fields
from paycanon.functions.tokens import keyed_token
from paycanon.operators.fx import default_rates
from paycanon.plans import jobs, queries, upkeep
from paycanon.sources.intermediate import write_shared
from paycanon.sources.store import scan_canonical, scan_migrated, written_once
from tests.test_adapters import CARD, TRANSFER, cards
from tests.test_jobs import LEGACY_ROW, T, legacy_frame


@pytest.fixture()
def store(spark, scratch):
    """A store of three made-up card captures on three days, one of them stored twice."""
    rows = [{"txn_id": f"TXN-{day}", "auth_ts": f"2026-03-0{day}T10:00:00Z", "captured_ts": f"2026-03-0{day}T10:00:09Z"}
            for day in (1, 2, 3, 3)]
    root = f"{scratch}/store"
    jobs.ingest({"cards": cards(spark, *rows)}, default_rates(spark), root, f"{scratch}/rejects", T)
    return root


def _days(spark, root):
    return sorted((str(r.event_date), r.source_event_id, r.ingested_at.day) for r in scan_canonical(spark, root).collect())


def test_backfill_replaces_only_the_chosen_days(spark, scratch, store):
    mended = {"cards": cards(spark, *({"txn_id": t, "auth_ts": f"2026-03-0{d}T10:00:00Z", "captured_ts": None}
                                      for t, d in (("NEW", 1), ("LATE", 1), ("OTHER", 3))))}
    for run in "ab":
        upkeep.backfill_days(mended, default_rates(spark), store, "2026-03-01", "2026-03-02", "2026-04-28T12:00:00Z", f"{scratch}/{run}")
        assert _days(spark, store) == [("2026-03-01", "LATE", 28), ("2026-03-01", "NEW", 28),
                                       ("2026-03-03", "TXN-3", 27), ("2026-03-03", "TXN-3", 27)]


def test_replay_stores_what_passes_now_and_only_once(spark, scratch, store):
    # Made-up rejected records.
    again, stored = {**CARD, "status": " APPROVED"}, {**CARD, "txn_id": "TXN-1", "captured_ts": "2026-03-01T10:00:09Z"}
    cancelled = {k: v for k, v in TRANSFER.items() if k != "memo"} | {"state": "CANCELLED", "settled_at": None}
    records = {"cards": [again, stored, {**CARD, "status": "VOID"}, {**CARD, "mcc": 5942}], "transfers": [cancelled], "loans": [CARD]}
    rows = [(run, squad, json.dumps(r)) for run in ("r1", "r2", "r2") for squad, found in records.items() for r in found]
    history = spark.createDataFrame([*rows, ("r1", "cards", "no record")], "run_ts string, squad string, raw string")
    for run, recovered in (("a", "recovered"), ("b", "already_stored")):
        out = upkeep.replay_quarantine(history, store, default_rates(spark), T, queries.CORRECTED_STATES, f"{scratch}/{run}").collect()
        got = {(r.squad, r.raw): (r.runs, r.outcome, r.status) for r in out}
        assert len(out) == 7 and got.pop(("cards", "no record")) == (1, "rejected", None)
        assert got.pop(("cards", json.dumps(again))) == (2, recovered, "settled")
        assert got.pop(("transfers", json.dumps(cancelled))) == (2, recovered, "failed")
        assert got.pop(("cards", json.dumps(stored))) == (2, "already_stored", "settled")
        assert set(got.values()) == {(2, "rejected", None)}
        assert scan_canonical(spark, store).count() == 6
    assert scan_canonical(spark, store).where(F.col("raw_payload") == json.dumps(again)).count() == 1


def test_plans_do_not_show_the_token_secret(spark):
    secret = b"made up for this test"
    df = spark.range(3).select(keyed_token(F.col("id").cast("string"), secret).alias("t"))
    df.collect()
    plan = df._jdf.queryExecution().toString()
    for pad in (0, 0x36, 0x5C):
        masked = bytes(k ^ pad for k in secret)
        assert masked not in plan.encode() and masked.hex() not in plan.lower()


def test_archive_is_migrated_whole_or_not_at_all(spark, scratch):
    good = {**LEGACY_ROW, "event_id": "good"}
    bad = {**LEGACY_ROW, "status": "Settled", "amount": float("nan"), "customer_id": None, "raw_payload": "{} {}"}
    refused = upkeep.migrate_archive(legacy_frame(spark, [good, bad, bad]), f"{scratch}/a", f"{scratch}/a-blockers", T).collect()
    assert [tuple(r) for r in refused] == 2 * [
        ("evt-1", "cards", ["enum:status", "json:raw_payload", "missing:amount_minor", "missing:customer_id"])]
    assert upkeep.migrate_archive(legacy_frame(spark, [good, good]), f"{scratch}/b", f"{scratch}/b-blockers", T).count() == 0
    assert scan_migrated(spark, f"{scratch}/b").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_migrated(spark, f"{scratch}/a").count()


def test_text_fields_refuse_other_values(spark):
    texts = ['{"a":"x","b":null}', "{}", '{"a":1}', '{"a":{"b":"c"}}', "[]", "x", "{} {}", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(text_fields(F.col("t"))).collect()
    assert [r[0] for r in found] == [{"a": "x", "b": None}, {}] + 6 * [None]


def test_checked_rejects_name_the_faulty_column(spark, data_root):
    rows = queries.quarantine_rows_checked(spark, f"{data_root}/sf0.001").collect()
    known = {f"adapter:{c}" for columns in S.FEED_COLUMNS.values() for c in columns}
    assert rows and all(r.error_codes for r in rows)
    assert all(set(r.error_codes) <= known and len(r.error_codes) == 1 for r in rows if r.error_stage == "adapter")


def test_written_tables_are_compressed_well(spark, store):
    """Stores and intermediate tables use zstd, which takes about a third less disk than Spark's default."""
    stored = scan_canonical(spark, store)
    for table in (stored, write_shared(stored, "table"), written_once(stored, "table")):
        files = [f.removeprefix("file://") for f in table.inputFiles()]
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
