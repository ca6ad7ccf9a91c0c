"""Ingest, store round trips, legacy migration and revalidation."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.operators.adapters import ADAPTERS, adapt_cards
from paycanon.operators.contracts import routed_where
from paycanon.operators.fx import default_rates
from paycanon.operators.migration import upgrade_legacy
from paycanon.plans import jobs
from paycanon.sources.feeds import scan_legacy, scan_raw_csv
from paycanon.sources.store import PLACED_SETTINGS, scan_canonical, scan_migrated, scan_quarantine
from tests.test_adapters import cards

T = datetime(2026, 4, 27, 12, 0, tzinfo=timezone.utc)
# A made-up legacy event for the tests.
LEGACY_ROW = dict(
    event_id="evt-1", schema_version="v1", source_squad="cards", source_event_id="TXN-1",
    correlation_id="corr-1", idempotency_key="idem-1", payment_type="card", event_type="card_capture",
    amount=12.34, customer_id="CUST-1", counterparty_type="merchant", counterparty_id="shop",
    counterparty_name=None, counterparty_metadata="", status="settled", status_reason=None,
    initiated_at=datetime(2025, 6, 1, tzinfo=timezone.utc), completed_at=None,
    event_timestamp=datetime(2025, 6, 1, tzinfo=timezone.utc), payment_method_details='{"card_last4": "0042"}',
    raw_payload='{"legacy": true}', ingested_at=datetime(2025, 6, 2, tzinfo=timezone.utc), pipeline_version="0.1.0",
)


def legacy_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in S.LEGACY_COLUMNS) for r in rows], S.LEGACY_SCHEMA)


def write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_ingest_round_trip_and_rerun(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # Made-up card export rows for the test, one of them with a blank currency.
    write_csv(os.path.join(raw, "cards.csv"), S.CARD_FEED_COLUMNS, [
        ["TXN-1", "0042", '"Night Cafe"', "5814", "10.00", "2026-03-01T10:00:00Z", "", "APPROVED", "",
         "CUST-1", "AED", "pos"],
        ["TXN-1", "0042", '"Night Cafe"', "5814", "10.00", "2026-03-01T10:00:00Z", "2026-03-01T10:00:05Z",
         "APPROVED", "", "CUST-1", "AED", "pos"],
        ["TXN-2", "0007", '"Corner, ""Market"""', "5411", "5.005", "2026-03-02T23:59:59+04:00", "", "DECLINED",
         "05", "CUST-2", "", "ecom"],
    ])
    cards = scan_raw_csv(spark, os.path.join(raw, "cards.csv"))
    assert cards.where(F.col("card_last4") == "0042").count() == 2
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    report = jobs.ingest({"cards": cards}, default_rates(spark), store, quarantine, T).collect()
    assert [tuple(r) for r in report] == [("cards", 3, 2, 1)]
    first = sorted(tuple(r) for r in scan_canonical(spark, store).drop("raw_payload").collect())
    jobs.ingest({"cards": cards}, default_rates(spark), store, quarantine, T)
    again = sorted(tuple(r) for r in scan_canonical(spark, store).drop("raw_payload").collect())
    assert first == again and len(first) == 2
    q = scan_quarantine(spark, quarantine).collect()
    assert len(q) == 1 and json.loads(q[0].raw)["merchant_name"] == 'Corner, "Market"'
    assert q[0].run_ts == "2026-04-27T12-00-00Z" and q[0].squad == "cards"
    visible = [d for d in os.listdir(store) if not d.startswith(("_", "."))]
    assert visible == ["event_date=2026-03-01"]
    assert os.listdir(os.path.join(store, visible[0])) == ["payment_type=card"]


def test_quarantine_keeps_earlier_runs_and_clean_squads_write_nothing(spark, scratch):
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    bad = spark.createDataFrame([("TXN-9", "abc", "2026-03-01T10:00:00Z", "APPROVED", "AED", "M", "C")],
                                "txn_id string, auth_amount_usd string, auth_ts string, status string, "
                                "currency_code string, merchant_name string, customer_ref string")
    jobs.ingest({"cards": bad}, default_rates(spark), store, quarantine, T)
    later = datetime(2026, 4, 28, 12, 0, tzinfo=timezone.utc)
    jobs.ingest({"cards": bad}, default_rates(spark), store, quarantine, later)
    runs = sorted(r.run_ts for r in scan_quarantine(spark, quarantine).collect())
    assert runs == ["2026-04-27T12-00-00Z", "2026-04-28T12-00-00Z"]
    assert not any(d.startswith("squad=transfers") for _, dirs, _ in os.walk(quarantine) for d in dirs)


def test_missing_quarantine_folder_reads_empty(spark, scratch):
    assert scan_quarantine(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_legacy_amounts_round_half_even(spark):
    amounts = [12.34, 12.345, 12.355, 0.005, 0.015, 1000.00]
    rows = [dict(LEGACY_ROW, event_id=f"e{i}", amount=a) for i, a in enumerate(amounts)]
    out = upgrade_legacy(legacy_frame(spark, rows), T).orderBy("event_id").collect()
    assert [r.amount_minor for r in out] == [1234, 1234, 1236, 0, 2, 100000]
    first = out[0]
    assert (first.currency, first.fx_rate, first.amount_usd_minor, first.schema_version) == ("USD", 1.0, 1234, "v2")
    assert first.counterparty_metadata == "{}" and first.pipeline_version == S.PIPELINE_VERSION


def test_migration_round_trip_preserves_count_and_sum(spark, scratch):
    rows = [dict(LEGACY_ROW, event_id=f"e{i}", amount=1.23 * i) for i in range(100)]
    src = os.path.join(scratch, "v1")
    legacy_frame(spark, rows).write.parquet(src)
    dst = os.path.join(scratch, "v2")
    n = jobs.migrate_store(scan_legacy(spark, src), dst, T)
    out = scan_migrated(spark, dst)
    assert n == 100 and out.count() == 100
    assert out.agg(F.sum("amount_minor")).first()[0] == 608850
    assert "event_date" not in out.columns
    assert scan_legacy(spark, src).count() == 100


def test_one_invalid_row_blocks_the_migration(spark, scratch):
    rows = [dict(LEGACY_ROW, event_id="ok"), dict(LEGACY_ROW, event_id="bad", amount=-0.006)]
    dst = os.path.join(scratch, "v2")
    with pytest.raises(jobs.MigrationRefused):
        jobs.migrate_store(legacy_frame(spark, rows), dst, T)
    assert not os.path.exists(dst)


def test_legacy_contract_codes(spark):
    from paycanon.operators.contracts import check_legacy_contract
    rows = [LEGACY_ROW, dict(LEGACY_ROW, event_id="x", schema_version="V1", status="Settled", amount=-1.0,
                             raw_payload="", customer_id=None)]
    out = check_legacy_contract(legacy_frame(spark, rows)).orderBy("event_id").collect()
    by_id = {r.event_id: r.violations for r in out}
    assert by_id["evt-1"] == ["json:counterparty_metadata"]
    assert by_id["x"] == ["enum:status", "json:counterparty_metadata", "json:raw_payload",
                          "missing:customer_id", "range:amount", "version"]


def test_revalidate_store_counts_invalid_json(spark, scratch):
    from paycanon.operators.adapters import adapt_cards
    from paycanon.operators.fx import convert_to_usd
    raw = spark.createDataFrame([("TXN-1", "1.00", "2026-03-01T10:00:00Z", "APPROVED", "AED", "M", "C")],
                                "txn_id string, auth_amount_usd string, auth_ts string, status string, "
                                "currency_code string, merchant_name string, customer_ref string")
    ev = convert_to_usd(adapt_cards(raw, T), default_rates(spark), T).select(*S.CANONICAL_COLUMNS)
    broken = ev.withColumn("raw_payload", F.lit("{not json"))
    out = jobs.revalidate_store(ev.unionByName(broken).withColumn("event_date", F.to_date("event_timestamp")))
    assert tuple(out.first()) == (1, 1)


def test_quarantine_run_files_layout(spark, scratch):
    root = os.path.join(scratch, "quarantine")
    os.makedirs(os.path.join(root, "2026-04-27T12-00-00Z"))
    # Made-up rejected rows in the one-array-per-run-and-squad layout.
    rows = [{"raw": {"txn_id": "TXN-1", "captured_ts": None}, "error": "1 validation error for PaymentEvent\ncurrency"},
            {"raw": {"txn_id": "TXN-2", "captured_ts": ""}, "error": "unknown cards status: 'VOIDED'"}]
    with open(os.path.join(root, "2026-04-27T12-00-00Z", "cards.json"), "w") as fh:
        json.dump(rows, fh, indent=2)
    from paycanon.sources.store import scan_quarantine_run_files
    out = scan_quarantine_run_files(spark, root).orderBy("raw").collect()
    assert [(r.run_ts, r.squad) for r in out] == [("2026-04-27T12-00-00Z", "cards")] * 2
    assert [json.loads(r.raw) for r in out] == [{"txn_id": "TXN-1", "captured_ts": None},
                                                {"txn_id": "TXN-2", "captured_ts": ""}]
    assert scan_quarantine_run_files(spark, os.path.join(scratch, "none")).count() == 0


def test_ingest_moves_feed_rows_not_events(spark, scratch, monkeypatch):
    """Made-up card rows: they are grouped by day before they are mapped, and few files hold each day."""
    plans, write = [], jobs.write_canonical

    def recorded(events, root, **options):
        plans.append(events._jdf.queryExecution().optimizedPlan().toString())
        assert options == {"placed": True}
        write(events, root, **options)

    monkeypatch.setattr(jobs, "write_canonical", recorded)
    rows = [{"txn_id": f"T{k}", "auth_ts": f"2026-03-0{k % 5 + 1}T10:00:00Z", "captured_ts": [None, ""][k % 2]} for k in range(100)]
    settings = {key: spark.conf.get(key, None) for key in PLACED_SETTINGS}
    report = jobs.ingest({"cards": cards(spark, *rows)}, default_rates(spark), f"{scratch}/store", f"{scratch}/rejects", "2026-04-01T06:00:00Z")
    assert [tuple(r) for r in report.collect()] == [("cards", 100, 100, 0)]
    assert "RebalancePartitions" in plans[0]
    assert len(scan_canonical(spark, f"{scratch}/store").inputFiles()) == 5
    assert settings == {key: spark.conf.get(key, None) for key in PLACED_SETTINGS}


def test_an_event_id_needs_one_digest(spark):
    plan = adapt_cards(cards(spark, {}), T)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].count("sha2(") == 1  # of the correlation id


def test_rejects_are_found_without_event_keys(spark, scratch, monkeypatch):
    """Made-up card rows, some broken: the step that writes rejects derives no keys, and finds the same codes."""
    plans, write = [], jobs.write_quarantine

    def recorded(rejects, root, label):
        plans.append(rejects._jdf.queryExecution().optimizedPlan().toString())
        write(rejects, root, label)

    monkeypatch.setattr(jobs, "write_quarantine", recorded)
    feed = {"cards": cards(spark, {}, {"txn_id": None}, {"customer_ref": None, "currency_code": "AE"}, {"status": "VOIDED"}, {"txn_id": None, "auth_ts": "x"})}
    jobs.ingest(feed, default_rates(spark), f"{scratch}/store", f"{scratch}/rejects", T)
    assert "sha2(" not in plans[0]
    found = scan_quarantine(spark, f"{scratch}/rejects").select("error_codes", "error")
    looked_at = routed_where(jobs.validated_rows(feed, default_rates(spark), T, ADAPTERS), False).select("error_codes", "error")
    assert found.count() == 4 and found.exceptAll(looked_at).isEmpty()
