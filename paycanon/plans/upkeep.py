"""Jobs on a store that already exists: backfill, deduplication, replay of rejects, archive migration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.bags import text_fields
from ..functions.timestamps import as_date
from ..operators.adapters import ORIGINAL_RECORD
from ..operators.contracts import check_contract, routed_where
from ..operators.migration import upgrade_legacy
from ..operators.upkeep import deduplication_report, one_event_per_key
from ..sources.store import (
    append_canonical,
    empty_partition,
    replace_partitions,
    scan_canonical,
    with_event_date,
    write_canonical,
    write_migrated,
)
from .jobs import validated_rows

#: Feed column that holds the state of a payment.
STATUS_COLUMNS = {"cards": "status", "transfers": "state", "bill_payments": "status"}


def backfill_days(feeds: Mapping[str, DataFrame], rates: DataFrame, store_root: str, first_day, last_day,
                  ingested_at, staging: str) -> None:
    """Rebuild the event dates ``first_day`` to ``last_day`` (both included) of the store from the whole feeds.

    An event belongs to the day of its own time, wherever it stands in the
    feeds.  The days are first written to the new folder ``staging``, so a
    failure before the swap leaves the store as it was.  Running the backfill
    again gives the same store.
    """
    spark = rates.sparkSession
    days = F.col("event_date").between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))
    valid = routed_where(validated_rows(feeds, rates, ingested_at), True).select(*S.CANONICAL_COLUMNS)
    write_canonical(with_event_date(valid).where(days), staging)
    rebuilt = scan_canonical(spark, staging)
    # At most one row per day and payment type.
    stored, new = (set(map(tuple, ev.where(days).select(*S.STORE_PARTITION_COLUMNS).distinct().collect()))
                   for ev in (scan_canonical(spark, store_root), rebuilt))
    replace_partitions(rebuilt, store_root, placed=True)
    for event_date, payment_type in stored - new:
        empty_partition(spark, store_root, event_date, payment_type)


def deduplicate_store(events: DataFrame, clean_root: str) -> DataFrame:
    """Write a copy of ``events`` with one event per idempotency key; report per squad what the copies had added."""
    write_canonical(one_event_per_key(events), clean_root)
    return deduplication_report(events, scan_canonical(events.sparkSession, clean_root))


def _corrected(value: Column, corrections: Mapping[str, str]) -> Column:
    return F.coalesce(*[F.when(value == old, F.lit(new)) for old, new in corrections.items()], value)


def replay_quarantine(history: DataFrame, store_root: str, rates: DataFrame, ingested_at,
                      corrections: Mapping[str, Mapping[str, str]], replayed: str) -> DataFrame:
    """Map rejected records again, with corrected states, and store those that now pass.

    ``history`` needs ``run_ts``, ``squad`` and ``raw``; each distinct record of
    a squad is replayed once.  ``corrections`` maps a squad's exact old state
    values to new ones.  Returns one row per record with its ``outcome``:
    ``rejected``, ``already_stored`` (the store holds its idempotency key) or
    ``recovered``.  Judged events are written to the new folder ``replayed``
    before the store changes.  A second replay recovers nothing.
    """
    spark = history.sparkSession
    records = history.groupBy("squad", "raw").agg(F.count_distinct("run_ts").alias("runs"))
    readable = records.select("squad", "raw", text_fields(F.col("raw")).alias("fields")).where("fields IS NOT NULL")

    def feed(squad: str) -> DataFrame:
        values = {c: F.try_element_at("fields", F.lit(c)) for c in S.FEED_COLUMNS[squad]}
        state = STATUS_COLUMNS[squad]
        values[state] = _corrected(values[state], corrections.get(squad, {}))
        return readable.where(F.col("squad") == squad).select(
            *[v.alias(c) for c, v in values.items()], F.col("raw").alias(ORIGINAL_RECORD))

    routed = validated_rows({squad: feed(squad) for squad in S.FEED_COLUMNS}, rates, ingested_at)
    known = scan_canonical(spark, store_root).select("idempotency_key").distinct().withColumn("known", F.lit(True))
    outcome = F.when(F.col("known"), "already_stored").otherwise("recovered")
    (routed_where(routed, True).select(*S.CANONICAL_COLUMNS).join(known, "idempotency_key", "left")
     .select(*S.CANONICAL_COLUMNS, outcome.alias("outcome")).write.parquet(replayed))
    judged = spark.read.parquet(replayed)
    append_canonical(judged.where("outcome = 'recovered'"), store_root)
    found = judged.select(F.col("source_squad").alias("squad"), F.col("raw_payload").alias("raw"), "outcome",
                          "event_id", "event_type", "status", "amount_minor")
    return records.join(found, ["squad", "raw"], "left").select(
        "squad", "raw", "runs", F.coalesce("outcome", F.lit("rejected")).alias("outcome"),
        "event_id", "event_type", "status", "amount_minor")


def migrate_archive(archive: DataFrame, migrated_root: str, blockers_root: str, ingested_at) -> DataFrame:
    """Upgrade an unchecked archive of legacy events and write it, all or nothing.

    Every upgraded row is checked first.  Rows that break the contract are
    written to the new folder ``blockers_root`` and returned with their
    ``violations``; only if there are none are the events written.
    """
    upgraded = upgrade_legacy(archive, ingested_at)
    (check_contract(upgraded).where(F.size("violations") > 0)
     .select("event_id", "source_squad", "violations").write.parquet(blockers_root))
    blockers = archive.sparkSession.read.parquet(blockers_root)
    if blockers.isEmpty():
        write_migrated(upgraded, migrated_root)
    return blockers
