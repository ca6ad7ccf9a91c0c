"""Streaming ingest and views: batch boundaries and restarts do not change results."""

import os
import tempfile

from pyspark.sql import functions as F

from paycanon import schemas as S
from paycanon.operators.fx import default_rates
from paycanon.plans import queries
from paycanon.plans.jobs import validated_rows
from paycanon.sources.store import scan_canonical, scan_quarantine
from paycanon.streaming.ingest import (
    FeedFiles, StreamFolders, read_feed_stream, routed_stream, run_until_caught_up,
    start_stream_ingest, valid_event_stream,
)
from paycanon.streaming.views import (
    AUTH_SUMS, BATCH, daily_volume_view, open_authorizations_view, start_daily_volume, start_open_authorizations,
)
from paycanon.operators.analytics import daily_volume
from paycanon.operators.monitoring import open_authorizations

T = "2026-04-01T06:00:00Z"


def split_feed(spark, source, folder, parts):
    """Write a feed as numbered files, in table order, to stream them one by one."""
    rows = spark.read.parquet(source).collect()
    size = (len(rows) + parts - 1) // parts
    schema = spark.read.parquet(source).schema
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, inbox, upto):
    """Move the first ``upto`` written parts into the folder the stream watches."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, os.path.basename(p) + ".parquet")):
                os.link(os.path.join(p, f), os.path.join(inbox, os.path.basename(p) + ".parquet"))


def multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ingest_survives_restarts(spark, data_root):
    sf = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    inboxes, parts = {}, {}
    tables = {"cards": "card_feed", "transfers": "transfer_feed", "bill_payments": "bill_feed"}
    for squad, table in tables.items():
        inboxes[squad] = os.path.join(work, "in", squad)
        os.makedirs(inboxes[squad])
        parts[squad] = split_feed(spark, f"{sf}/{table}.parquet", os.path.join(work, "parts", squad), 3)
    folders = StreamFolders(f"{work}/store", f"{work}/quarantine", f"{work}/checkpoints")

    def run(upto):
        for squad in tables:
            stage(parts[squad], inboxes[squad], upto)
        streams = {squad: read_feed_stream(spark, FeedFiles(inboxes[squad]), S.FEED_COLUMNS[squad], 1)
                   for squad in tables}
        run_until_caught_up(start_stream_ingest(streams, default_rates(spark), folders, T))

    run(1)   # first part of every feed, then stop
    run(1)   # restart with nothing new: no repeats
    run(3)   # the rest arrives
    feeds = {squad: spark.read.parquet(f"{sf}/{t}.parquet") for squad, t in tables.items()}
    routed = validated_rows(feeds, default_rates(spark), T)
    batch_events = routed.where(F.col("error_stage").isNull()).select(*S.CANONICAL_COLUMNS)
    cols = ["event_id", "source_squad", "amount_minor", "currency", "amount_usd_minor", "status",
            "initiated_at", "completed_at", "raw_payload"]
    assert multiset(scan_canonical(spark, folders.store), cols) == multiset(batch_events, cols)
    batch_rejects = routed.where(F.col("error_stage").isNotNull())
    assert multiset(scan_quarantine(spark, folders.quarantine), ["squad", "raw", "error_stage"]) == \
        multiset(batch_rejects.select(F.col("source_squad").alias("squad"), F.col("raw_payload").alias("raw"),
                                      "error_stage"), ["squad", "raw", "error_stage"])


def test_stream_views_match_batch_views(spark, data_root):
    sf = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="views-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    parts = split_feed(spark, f"{sf}/card_feed.parquet", os.path.join(work, "parts"), 4)

    def run(upto):
        stage(parts, inbox, upto)
        events = valid_event_stream(routed_stream(
            {"cards": read_feed_stream(spark, FeedFiles(inbox), S.CARD_FEED_COLUMNS, 1)},
            default_rates(spark), T))
        run_until_caught_up([
            start_daily_volume(events, f"{work}/daily", f"{work}/cp/daily"),
            start_open_authorizations(events, f"{work}/auth", f"{work}/cp/auth"),
        ])

    run(2)
    run(4)
    routed = validated_rows({"cards": spark.read.parquet(f"{sf}/card_feed.parquet")}, default_rates(spark), T)
    ev = routed.where(F.col("error_stage").isNull()).select(*S.CANONICAL_COLUMNS)
    want = daily_volume(ev, "2000-01-01", 0)
    assert multiset(daily_volume_view(spark, f"{work}/daily"), want.columns) == multiset(want, want.columns)
    open_cols = ["correlation_id", "initiated_at", "customer_id", "amount_minor", "currency"]
    total = open_authorizations(ev, 1).first()["open_total"]
    got = open_authorizations_view(spark, f"{work}/auth")
    assert got.count() == total
    captured = ev.where(F.col("event_type") == "card_capture").select("correlation_id")
    assert got.join(captured, "correlation_id", "left_semi").count() == 0
    assert len(multiset(got, open_cols)) == total


def test_small_files_share_a_batch(spark, scratch):
    """Many small feed files give one micro-batch, not one each."""
    spark.range(5).selectExpr("CAST(id AS STRING) AS txn_id").repartition(5).write.parquet(f"{scratch}/in/card_feed.parquet")
    streams = queries._feed_streams(spark, f"{scratch}/in", ["cards"])
    query = streams["cards"].writeStream.format("noop").option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
    run_until_caught_up([query])
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [5]


def test_open_authorizations_gather_no_captures(spark, scratch):
    """Made-up sums of one batch: the join with all captures is no broadcast, however small their files are."""
    spark.createDataFrame([("a", "auth", None, "C", 1, "AED", 2), ("b", "auth", None, "C", 1, "AED", 1), ("b", "capture", None, None, None, None, 1)],
                          AUTH_SUMS).write.parquet(f"{scratch}/{BATCH}=000000000000")
    view = open_authorizations_view(spark, scratch)
    assert [r.correlation_id for r in view.collect()] == ["a", "a"]
    assert "Broadcast" not in view._jdf.queryExecution().executedPlan().toString()


def test_streamed_feed_rows_are_grouped_not_events(spark, scratch, capsys):
    """A made-up card row: raw rows are shuffled by day before they are mapped, the wide events are not."""
    spark.createDataFrame([("T1", "2026-03-01T10:00:00Z")], "txn_id string, auth_ts string").write.parquet(f"{scratch}/in")
    streams = {"cards": read_feed_stream(spark, FeedFiles(f"{scratch}/in"), S.CARD_FEED_COLUMNS)}
    started = start_stream_ingest(streams, default_rates(spark), StreamFolders(f"{scratch}/s", f"{scratch}/q", f"{scratch}/c"), T)
    run_until_caught_up(started)
    started[0].explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" in plan and "hashpartitioning(event_date" not in plan
