"""Ready-made queries over a folder of input tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the payment tables as Parquet files (``card_feed``, ``transfer_feed``,
``bill_feed``, ``legacy_events``, ``quarantine_history``, ``fx_rates``), and
returns a DataFrame.  The parameters are fixed to one standard run:
ingest time 2026-04-01T06:00:00Z, reporting day 2026-04-01.

The analytics read the canonical store as the ingest job wrote it.  The
store and this run's quarantine live in the session's shared work folder
(``spark.checkpoint.dir``), one folder per run.  The first query of an
application that needs them runs the ingest job and later ones read what it
wrote; ``ingest_feeds`` always runs it anew, for example after the feeds
changed.  No run is ever taken over from another application.
"""

from __future__ import annotations

import os
import secrets
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import keys
from ..functions.amounts import split_money, text_to_minor
from ..functions.text import strip_ws
from ..functions.timestamps import date_at_midnight_utc, iso_instant, wall_time_to_utc
from ..operators import activity
from ..operators import analytics as A
from ..operators import monitoring as M
from ..operators import trends as T
from ..operators.adapters import adapt_bills, adapt_cards, adapt_transfers
from ..operators.contracts import fenced_where
from ..operators.contracts import check_legacy_contract as legacy_contract
from ..operators.migration import upgrade_legacy as upgrade
from ..session import ensure_session_settings, shared_work_dir
from ..sources.feeds import scan_feed_table, scan_legacy, scan_rates, scan_raw_csv, spread
from ..sources.intermediate import write_shared
from ..sources.store import scan_canonical, scan_quarantine, write_canonical
from ..streaming.ingest import (
    FeedFiles,
    StreamFolders,
    read_feed_stream,
    routed_stream,
    run_until_caught_up,
    start_stream_ingest,
    table_files,
    valid_event_stream,
)
from ..streaming.outcomes import authorization_outcomes, start_authorization_outcomes
from ..streaming.views import (
    daily_volume_view,
    open_authorizations_view,
    start_daily_volume,
    start_open_authorizations,
)
from . import jobs, upkeep

INGESTED_AT = "2026-04-01T06:00:00Z"
AS_OF = "2026-04-01"
PERIOD_END = "2026-03-31"
FILTER_START, FILTER_END = "2026-02-01", "2026-03-15"
FILTER_SQUADS = ("cards", "transfers")
FILTER_STATUSES = ("settled", "failed")

BACKFILL_DAYS = ("2026-03-01", "2026-03-07")
BACKFILLED_AT = "2026-04-02T06:00:00Z"
#: State values that earlier runs rejected and what they now stand for.
CORRECTED_STATES = {"cards": {" APPROVED": "APPROVED"}, "transfers": {"CANCELLED": "FAILED"},
                    "bill_payments": {"paying": "scheduled"}}
#: Environment variable with the secret that customer and account tokens depend on.
TOKEN_SECRET = "PAYCANON_TOKEN_SECRET"

#: Bytes of feed files in a micro-batch; one file at a time would give more batches the larger the table.
STREAM_BATCH = 256 * 1024 ** 2

FEED_TABLES = {"cards": "card_feed", "transfers": "transfer_feed", "bill_payments": "bill_feed"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw feeds as text columns, keyed by squad."""
    base = data_dir.rstrip("/")
    return {squad: scan_feed_table(spark, f"{base}/{t}.parquet") for squad, t in FEED_TABLES.items()}


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_rates(spark, f"{data_dir.rstrip('/')}/fx_rates.parquet")


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_legacy(spark, f"{data_dir.rstrip('/')}/legacy_events.parquet")


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quarantine_history").select("run_ts", "squad", "raw", "error")


@dataclass(frozen=True)
class RunFolders:
    """Where one ingest run of one input folder keeps its outputs."""
    root: str
    store: str
    quarantine: str
    migrated: str


#: The latest finished ingest run of each application, input folder and ingest time.
_PUBLISHED: dict[tuple[str, str, str], RunFolders] = {}


def new_run_folders(spark: SparkSession) -> RunFolders:
    """Folders that no other run uses."""
    root = f"{shared_work_dir(spark)}/paycanon-runs/{uuid.uuid4().hex}"
    return RunFolders(root, f"{root}/canonical", f"{root}/quarantine", f"{root}/migrated")


def run_ingest(spark: SparkSession, data_dir: str, ingested_at=INGESTED_AT) -> DataFrame:
    """Run the ingest job into new folders; later queries read them once it has finished."""
    ensure_session_settings(spark)
    folders = new_run_folders(spark)
    report = jobs.ingest(feeds(spark, data_dir), rates(spark, data_dir), folders.store,
                         folders.quarantine, ingested_at)
    _PUBLISHED[spark.sparkContext.applicationId, data_dir, str(ingested_at)] = folders
    return report


def ingested(spark: SparkSession, data_dir: str, ingested_at=INGESTED_AT) -> RunFolders:
    """The latest run of this application over ``data_dir``, made now if there is none."""
    ensure_session_settings(spark)
    key = spark.sparkContext.applicationId, data_dir, str(ingested_at)
    if key not in _PUBLISHED:
        run_ingest(spark, data_dir, ingested_at)
    return _PUBLISHED[key]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored canonical events (with event_date)."""
    return scan_canonical(spark, ingested(spark, data_dir).store)


def run_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's quarantined rows as stored."""
    label = jobs.run_label(INGESTED_AT)
    return scan_quarantine(spark, ingested(spark, data_dir).quarantine).where(F.col("run_ts") == label)


def all_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier runs' rejects plus this run's."""
    return M.load_quarantine(quarantine_history(spark, data_dir), run_quarantine(spark, data_dir))


# ---------------------------------------------------------------- ingest ----

def ingest_feeds(spark, data_dir):
    """Run the ingest job; one row per squad with input, valid and quarantined rows."""
    return run_ingest(spark, data_dir)


def canonical_events(spark, data_dir):
    """The canonical events of the ingest run: 27 columns plus event_date."""
    return events(spark, data_dir)


def quarantine_rows(spark, data_dir):
    """The rows the ingest run rejected, with raw record, error and stage."""
    return run_quarantine(spark, data_dir).select("run_ts", "squad", "raw", "error", "error_stage")


def reconcile_ingest(spark, data_dir):
    """Per squad: feed rows against stored and quarantined rows, and stored amounts.

    One pass over a union of the three sides, no join; row_gap is 0 for a
    correct run.
    """
    marks = []
    for squad, raw in feeds(spark, data_dir).items():
        marks.append(raw.select(F.lit(squad).alias("squad"), F.lit(1).alias("f"), F.lit(0).alias("s"),
                                F.lit(0).alias("q"), F.lit(None).cast("bigint").alias("amt"),
                                F.lit(None).cast("bigint").alias("usd")))
    ev = events(spark, data_dir)
    marks.append(ev.select(F.col("source_squad").alias("squad"), F.lit(0).alias("f"), F.lit(1).alias("s"),
                           F.lit(0).alias("q"), F.col("amount_minor").alias("amt"),
                           F.col("amount_usd_minor").alias("usd")))
    marks.append(run_quarantine(spark, data_dir).select(
        "squad", F.lit(0).alias("f"), F.lit(0).alias("s"), F.lit(1).alias("q"),
        F.lit(None).cast("bigint").alias("amt"), F.lit(None).cast("bigint").alias("usd")))
    stacked = marks[0]
    for m in marks[1:]:
        stacked = stacked.unionByName(m)
    return (
        stacked.groupBy("squad").agg(
            F.sum("f").cast("bigint").alias("feed_rows"),
            F.sum("s").cast("bigint").alias("stored_rows"),
            F.sum("q").cast("bigint").alias("quarantined_rows"),
            F.coalesce(F.sum("amt"), F.lit(0)).alias("stored_amount_minor"),
            F.coalesce(F.sum("usd"), F.lit(0)).alias("stored_usd_minor"),
        )
        .where(F.col("feed_rows") > 0)
        .select("squad", "feed_rows", "stored_rows", "quarantined_rows",
                (F.col("feed_rows") - F.col("stored_rows") - F.col("quarantined_rows")).alias("row_gap"),
                "stored_amount_minor", "stored_usd_minor")
        .orderBy("squad")
    )


def revalidate_store(spark, data_dir):
    """Audit the stored events against the current contract: valid, invalid."""
    return jobs.revalidate_store(events(spark, data_dir))


def load_quarantine(spark, data_dir):
    """All quarantined rows across earlier runs and this one."""
    return all_quarantine(spark, data_dir)


# --------------------------------------------------------------- adapters ----

def _adapter_view(adapted: DataFrame, id_name: str, cols: list[str]) -> DataFrame:
    failed = F.col("adapter_error").isNotNull()
    return adapted.select(
        F.col("source_event_id").alias(id_name),
        *[F.when(~failed, F.col(c)).alias(c) for c in cols],
        failed.alias("adapter_error"),
    )


def adapt_cards_view(spark, data_dir):
    """Each card row mapped to event fields, or flagged as not mappable."""
    adapted = adapt_cards(spread(feeds(spark, data_dir)["cards"]), INGESTED_AT)
    return _adapter_view(adapted, "txn_id", [
        "event_type", "status", "amount_minor", "currency", "customer_id", "counterparty_id",
        "counterparty_name", "status_reason", "initiated_at", "completed_at"])


def adapt_transfers_view(spark, data_dir):
    """Each transfer row mapped to event fields, or flagged as not mappable."""
    adapted = adapt_transfers(spread(feeds(spark, data_dir)["transfers"]), INGESTED_AT)
    return _adapter_view(adapted, "transfer_uuid", [
        "event_type", "status", "amount_minor", "currency", "customer_id", "counterparty_id",
        "initiated_at", "completed_at"])


def adapt_bills_view(spark, data_dir):
    """Each bill row mapped to event fields, or flagged as not mappable."""
    adapted = adapt_bills(spread(feeds(spark, data_dir)["bill_payments"]), INGESTED_AT)
    return _adapter_view(adapted, "id", [
        "event_type", "status", "amount_minor", "currency", "customer_id", "counterparty_id",
        "counterparty_name", "initiated_at", "completed_at"])


def check_contract(spark, data_dir):
    """Contract violations of every row the adapters accept."""
    routed = jobs.validated_rows(feeds(spark, data_dir), rates(spark, data_dir), INGESTED_AT)
    accepted = fenced_where(routed, F.coalesce(F.col("error_stage"), F.lit("")) != "adapter")
    return accepted.select("source_squad", "source_event_id", "violations",
                           (F.size("violations") == 0).alias("is_valid"))


# Inverse of the discriminator: the stored event type tells the feed value.
_TRANSFER_DISCRIMINATOR = {event_type: state for state, (event_type, _) in S.TRANSFER_STATE.items()}
_BILL_DISCRIMINATOR = {event_type: status for status, (event_type, _) in S.BILL_STATUS.items()}


def event_keys(spark, data_dir):
    """The three deterministic keys of every stored event, recomputed from its source id."""
    ev = events(spark, data_dir)
    t_map = F.create_map(*[F.lit(x) for kv in _TRANSFER_DISCRIMINATOR.items() for x in kv])
    b_map = F.create_map(*[F.lit(x) for kv in _BILL_DISCRIMINATOR.items() for x in kv])
    disc = (F.when(F.col("source_squad") == "cards", F.col("event_type"))
            .when(F.col("source_squad") == "transfers", F.try_element_at(t_map, F.col("event_type")))
            .otherwise(F.try_element_at(b_map, F.col("event_type"))))
    with_disc = ev.select("source_squad", "source_event_id", disc.alias("discriminator"))
    idem = keys.idempotency_key(F.col("source_event_id"), F.col("discriminator"))
    return with_disc.select(
        "source_squad", "source_event_id", "discriminator",
        keys.correlation_id(F.col("source_event_id")).alias("correlation_id"),
        idem.alias("idempotency_key"), keys.event_id(idem).alias("event_id"),
    )


def normalize_amounts(spark, data_dir):
    """Card and bill text amounts as exact integer hundredths."""
    f = feeds(spark, data_dir)
    cards = f["cards"].select(F.lit("cards").alias("source_squad"),
                              F.col("auth_amount_usd").alias("raw_amount"))
    bills = f["bill_payments"].select(F.lit("bill_payments").alias("source_squad"),
                                      F.col("amount").alias("raw_amount"))
    return cards.unionByName(bills).withColumn("amount_minor", text_to_minor(F.col("raw_amount")))


def split_money_text(spark, data_dir):
    """Transfer money text split into currency and hundredths, with a fit flag."""
    raw = feeds(spark, data_dir)["transfers"]
    ok, currency, minor = split_money(F.col("amount"))
    return raw.select("transfer_uuid", F.col("amount").alias("raw_amount"),
                      currency.alias("currency"), minor.alias("amount_minor"), ok.alias("ok"))


def normalize_timestamps(spark, data_dir):
    """The three feeds' start and end times as UTC timestamps."""
    f = feeds(spark, data_dir)
    def side(df, squad, sid, start, end, start_fn, end_fn):
        return df.select(F.lit(squad).alias("source_squad"), F.col(sid).alias("source_id"),
                         F.col(start).alias("start_text"), start_fn(F.col(start)).alias("start_utc"),
                         F.col(end).alias("end_text"), end_fn(F.col(end)).alias("end_utc"))
    return (
        side(f["cards"], "cards", "txn_id", "auth_ts", "captured_ts", iso_instant, iso_instant)
        .unionByName(side(f["transfers"], "transfers", "transfer_uuid", "initiated_at", "settled_at",
                          wall_time_to_utc, wall_time_to_utc))
        .unionByName(side(f["bill_payments"], "bill_payments", "id", "scheduled_for", "executed_at",
                          date_at_midnight_utc, iso_instant))
    )


def decode_decline_reasons(spark, data_dir):
    """Card rows per decline code and status, with the decoded reason."""
    reasons = F.create_map(*[F.lit(x) for kv in S.DECLINE_REASONS.items() for x in kv])
    return (
        feeds(spark, data_dir)["cards"].groupBy("decline_code", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("decline_code", "status",
                F.try_element_at(reasons, strip_ws(F.col("decline_code"))).alias("reason"), "rows")
    )


def convert_to_usd(spark, data_dir):
    """Per stored currency: events, amount, rate and per-event truncated USD."""
    return A.usd_by_currency(events(spark, data_dir), rates(spark, data_dir))


# ---------------------------------------------------------------- legacy ----

def check_legacy_contract(spark, data_dir):
    """v1 contract violations of every legacy event."""
    checked = legacy_contract(legacy(spark, data_dir))
    return checked.select("event_id", "violations", (F.size("violations") == 0).alias("is_valid"))


def upgrade_legacy(spark, data_dir):
    """Every legacy event upgraded to a canonical v2 event."""
    return upgrade(legacy(spark, data_dir), INGESTED_AT)


def migrate_legacy_store(spark, data_dir):
    """Migrate the whole legacy store, all or nothing; one row with the count."""
    ensure_session_settings(spark)
    folders = new_run_folders(spark)
    n = jobs.migrate_store(legacy(spark, data_dir), folders.migrated, INGESTED_AT)
    return spark.createDataFrame([(n,)], "migrated_rows bigint")


# ------------------------------------------------------------- analytics ----

def daily_volume(spark, data_dir):
    return A.daily_volume(events(spark, data_dir), AS_OF, 30)


def daily_volume_approx(spark, data_dir):
    return A.daily_volume_approx(events(spark, data_dir), AS_OF, 30)


def _breakdown(spark, data_dir):
    return A.failure_breakdown(events(spark, data_dir), AS_OF, 7, 50)


def failure_breakdown(spark, data_dir):
    return _breakdown(spark, data_dir)


def failure_share(spark, data_dir):
    return A.failure_share(_breakdown(spark, data_dir))


def settlement_latency(spark, data_dir):
    return A.settlement_latency(events(spark, data_dir))


def settlement_latency_approx(spark, data_dir):
    return A.settlement_latency_approx(events(spark, data_dir))


def latency_profile(spark, data_dir):
    return A.latency_profile(A.settlement_latency(events(spark, data_dir)))


def customer_360(spark, data_dir):
    return A.customer_360(events(spark, data_dir), 20)


def customer_product_volumes(spark, data_dir):
    return A.customer_product_volumes(A.customer_360(events(spark, data_dir), 20))


def cross_product_customers(spark, data_dir):
    return A.cross_product_customers(events(spark, data_dir))


def remittance_corridors(spark, data_dir):
    return A.remittance_corridors(events(spark, data_dir))


def store_summary(spark, data_dir):
    return M.store_summary(events(spark, data_dir), all_quarantine(spark, data_dir))


def sample_per_source(spark, data_dir):
    return A.sample_per_source(events(spark, data_dir))


def recover_raw_payload(spark, data_dir):
    return A.recover_raw_payload(events(spark, data_dir), "cards")


def payment_lifecycle(spark, data_dir):
    return A.payment_lifecycle(events(spark, data_dir))


def duplicate_events(spark, data_dir):
    return A.duplicate_events(events(spark, data_dir))


# ------------------------------------------------------------ monitoring ----

def filter_events(spark, data_dir):
    ev, _ = M.filter_events(events(spark, data_dir), None, FILTER_START, FILTER_END,
                            FILTER_SQUADS, FILTER_STATUSES)
    return ev.select("event_id", "source_squad", "status", "event_date", "event_timestamp",
                     "amount_minor", "currency", "amount_usd_minor", "customer_id")


def filter_domains(spark, data_dir):
    return M.filter_domains(events(spark, data_dir))


def _classified_history(spark, data_dir):
    return M.classify_quarantine(quarantine_history(spark, data_dir))


def classify_quarantine(spark, data_dir):
    return _classified_history(spark, data_dir).select("run_ts", "squad", "error_class", "raw_preview")


def quarantine_rate(spark, data_dir):
    return M.quarantine_rate(events(spark, data_dir), all_quarantine(spark, data_dir))


def health_status(spark, data_dir):
    return M.health_status(events(spark, data_dir), all_quarantine(spark, data_dir), AS_OF)


def headline_kpis(spark, data_dir):
    return M.headline_kpis(events(spark, data_dir), INGESTED_AT)


def period_over_period(spark, data_dir):
    return M.period_over_period(events(spark, data_dir), PERIOD_END, 7)


def daily_ingestion(spark, data_dir):
    return M.daily_ingestion(events(spark, data_dir))


def status_mix(spark, data_dir):
    return M.status_mix(events(spark, data_dir))


def settled_volume_by_type(spark, data_dir):
    return M.settled_volume_by_type(events(spark, data_dir))


def quarantine_by_class(spark, data_dir):
    return M.quarantine_by_class(_classified_history(spark, data_dir))


def quarantine_by_squad(spark, data_dir):
    return M.quarantine_by_squad(all_quarantine(spark, data_dir))


def quarantine_preview(spark, data_dir):
    return M.quarantine_preview(_classified_history(spark, data_dir), 50)


def currency_mix(spark, data_dir):
    return M.currency_mix(events(spark, data_dir))


def event_type_mix(spark, data_dir):
    return M.event_type_mix(events(spark, data_dir))


def fx_coverage_gaps(spark, data_dir):
    return M.fx_coverage_gaps(events(spark, data_dir))


def open_authorizations(spark, data_dir):
    return M.open_authorizations(events(spark, data_dir), 20)


def pending_transfers(spark, data_dir):
    return M.pending_transfers(events(spark, data_dir), 20)


def overdue_bills(spark, data_dir):
    return M.overdue_bills(events(spark, data_dir), AS_OF, 20)


def latest_events(spark, data_dir):
    return M.latest_events(events(spark, data_dir), 50)


# -------------------------------------------------------------- streaming ----

def _feed_streams(spark, data_dir, squads=None):
    base = data_dir.rstrip("/")
    wanted = squads or list(FEED_TABLES)
    return {
        squad: read_feed_stream(spark, table_files(spark, f"{base}/{FEED_TABLES[squad]}.parquet"),
                                S.FEED_COLUMNS[squad], max_bytes_per_trigger=STREAM_BATCH)
        for squad in wanted
    }


def _cores(spark) -> int:
    """The session's parallelism: the table files here are single files."""
    return spark.sparkContext.defaultParallelism


def _stream_root(spark) -> str:
    ensure_session_settings(spark)
    return f"{new_run_folders(spark).root}/stream"


def stream_ingest_feeds(spark, data_dir):
    """Ingest the feeds as streams; final counts per squad once caught up.

    Input rows are counted from the feed files, stored and quarantined rows
    from what the two streaming sinks committed.
    """
    root = _stream_root(spark)
    folders = StreamFolders(f"{root}/canonical", f"{root}/quarantine", f"{root}/checkpoints")
    run_until_caught_up(start_stream_ingest(_feed_streams(spark, data_dir), rates(spark, data_dir),
                                            folders, INGESTED_AT, spread_partitions=_cores(spark)))
    marks = [raw.select(F.lit(squad).alias("squad"), F.lit(1).alias("i"), F.lit(0).alias("v"),
                        F.lit(0).alias("q"))
             for squad, raw in feeds(spark, data_dir).items()]
    marks.append(scan_canonical(spark, folders.store).select(
        F.col("source_squad").alias("squad"), F.lit(0).alias("i"), F.lit(1).alias("v"), F.lit(0).alias("q")))
    marks.append(scan_quarantine(spark, folders.quarantine).select(
        "squad", F.lit(0).alias("i"), F.lit(0).alias("v"), F.lit(1).alias("q")))
    stacked = marks[0]
    for m in marks[1:]:
        stacked = stacked.unionByName(m)
    return (stacked.groupBy("squad")
            .agg(F.sum("i").cast("bigint").alias("input_rows"), F.sum("v").cast("bigint").alias("valid_rows"),
                 F.sum("q").cast("bigint").alias("quarantined_rows"))
            .where(F.col("input_rows") > 0).orderBy("squad"))


def stream_daily_volume(spark, data_dir):
    """Daily settled volume per payment type, summed up batch by batch as rows stream in."""
    root = _stream_root(spark)
    events = valid_event_stream(routed_stream(_feed_streams(spark, data_dir), rates(spark, data_dir),
                                              INGESTED_AT, spread_partitions=_cores(spark)))
    run_until_caught_up([start_daily_volume(events, f"{root}/daily_volume",
                                            f"{root}/checkpoints/daily_volume")])
    return daily_volume_view(spark, f"{root}/daily_volume")


def stream_open_authorizations(spark, data_dir):
    """Authorizations with no capture so far, maintained from the card stream."""
    root = _stream_root(spark)
    cards = valid_event_stream(routed_stream(_feed_streams(spark, data_dir, ["cards"]),
                                             rates(spark, data_dir), INGESTED_AT,
                                             spread_partitions=_cores(spark)))
    run_until_caught_up([start_open_authorizations(cards, f"{root}/open_authorizations",
                                                   f"{root}/checkpoints/open_authorizations")])
    return open_authorizations_view(spark, f"{root}/open_authorizations")


def stream_authorization_outcomes(spark, data_dir):
    """What became of each card authorization, followed on the card stream until capture or expiry."""
    root = _stream_root(spark)
    cards = valid_event_stream(routed_stream(_feed_streams(spark, data_dir, ["cards"]), rates(spark, data_dir),
                                             INGESTED_AT, spread_partitions=_cores(spark)))
    run_until_caught_up(start_authorization_outcomes(cards, f"{root}/outcomes", f"{root}/checkpoints/outcomes"))
    return authorization_outcomes(spark, f"{root}/outcomes", INGESTED_AT)


def quarantine_reasons(spark, data_dir):
    """This run's rejected rows per squad, stage and error code."""
    return M.quarantine_reasons(run_quarantine(spark, data_dir))


def settlement_latency_by_day(spark, data_dir):
    """Capture latency figures per UTC day of capture, with exact percentiles."""
    return A.settlement_latency_by_day(events(spark, data_dir))


def monitor_selection(spark, data_dir):
    """Health and open authorizations of the events and rejects a monitoring user selected."""
    squads = ("cards", "bill_payments")
    selected, _ = M.filter_events(events(spark, data_dir), None, FILTER_START, FILTER_END, squads,
                                  ("authorized", "settled", "pending"))
    rejects = M.filter_quarantine(all_quarantine(spark, data_dir), squads, jobs.run_label(INGESTED_AT))
    return M.selection_health(selected, rejects, AS_OF)


def customer_first_seen(spark, data_dir):
    """First and latest event of each customer in each product."""
    return A.customer_first_seen(events(spark, data_dir))


def customer_category_spend(spark, data_dir):
    """Each customer's settled spending per merchant or biller category."""
    return A.customer_category_spend(events(spark, data_dir))


def quarantine_rows_checked(spark, data_dir):
    """The rows the ingest run rejected, each with the codes of what is wrong with it."""
    return run_quarantine(spark, data_dir).select("run_ts", "squad", "raw", "error_stage", "error_codes")


# ----------------------------------------------------------------- upkeep ----

def _own_store(spark, data_dir) -> RunFolders:
    """Folders with a copy of the store that a job may change."""
    folders = new_run_folders(spark)
    write_canonical(events(spark, data_dir), folders.store, placed=True)
    return folders


def backfill_days(spark, data_dir):
    """Rebuild a week of a stored run; events, amounts and ingest time of every day and payment type afterwards."""
    folders = _own_store(spark, data_dir)
    upkeep.backfill_days(feeds(spark, data_dir), rates(spark, data_dir), folders.store, *BACKFILL_DAYS,
                         BACKFILLED_AT, f"{folders.root}/backfill")
    return scan_canonical(spark, folders.store).groupBy("event_date", "payment_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount_minor").alias("amount_minor"),
        F.max("ingested_at").alias("ingested_at"))


def deduplicate_store(spark, data_dir):
    """Write a copy of the store without repeated events; what the repeats had added per squad."""
    return upkeep.deduplicate_store(events(spark, data_dir), f"{new_run_folders(spark).root}/clean")


def replay_quarantine(spark, data_dir):
    """Replay the rejects of earlier runs after the vocabulary of states was extended."""
    folders = _own_store(spark, data_dir)
    return upkeep.replay_quarantine(quarantine_history(spark, data_dir), folders.store, rates(spark, data_dir),
                                    INGESTED_AT, CORRECTED_STATES, f"{folders.root}/replayed")


def migrate_legacy_archive(spark, data_dir):
    """Migrate the archive of legacy events, or list every row that blocks it."""
    ensure_session_settings(spark)
    folders = new_run_folders(spark)
    archive = scan_legacy(spark, f"{data_dir.rstrip('/')}/legacy_archive.parquet")
    return upkeep.migrate_archive(archive, folders.migrated, f"{folders.root}/blockers", INGESTED_AT)


def ingest_exports(spark: SparkSession, exports: Mapping[str, str], fx_rates: DataFrame) -> DataFrame:
    """Ingest folders of CSV exports, keyed by squad; rows, stored amount and customers per squad."""
    ensure_session_settings(spark)
    folders = new_run_folders(spark)
    report = jobs.ingest({squad: scan_raw_csv(spark, path) for squad, path in exports.items()}, fx_rates,
                         folders.store, folders.quarantine, INGESTED_AT)
    stored = scan_canonical(spark, folders.store).groupBy(F.col("source_squad").alias("squad")).agg(
        F.sum("amount_minor").alias("amount"), F.count_distinct("customer_id").alias("found"))
    return report.join(stored, "squad", "left").select(
        "squad", "input_rows", "valid_rows", "quarantined_rows",
        F.coalesce("amount", F.lit(0)).alias("stored_amount_minor"), F.coalesce("found", F.lit(0)).alias("customers"))


# ----------------------------------------------------------------- trends ----

def card_velocity(spark, data_dir):
    """Card attempts with how often and for how much the customer tried in the day before each."""
    return T.card_velocity(events(spark, data_dir))


def vocabulary_drift(spark, data_dir):
    """Weekly shifts in the statuses, event types and currencies of each squad."""
    return T.vocabulary_drift(events(spark, data_dir))


def quarantine_spikes(spark, data_dir):
    """Run dates on which a squad had unusually many rows rejected."""
    return T.quarantine_spikes(all_quarantine(spark, data_dir))


def active_customers(spark, data_dir):
    """Daily, weekly and monthly active customers, answered from stored daily summaries."""
    stored = write_shared(activity.summarize_customers(events(spark, data_dir)), "daily-customers")
    return activity.active_customers(stored)
