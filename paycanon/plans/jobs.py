"""Whole jobs: ingest, legacy migration and store revalidation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.timestamps import as_instant
from ..operators.adapters import NULL_WITH, Adapter, unify_feeds
from ..operators.contracts import check_contract, route_rows, split_quarantine
from ..operators.fx import convert_to_usd
from ..operators.migration import upgrade_legacy
from ..sources.feeds import by_day, spread
from ..sources.store import scan_canonical, scan_quarantine, write_canonical, write_migrated, write_quarantine

REPORT_SCHEMA = "squad string, input_rows bigint, valid_rows bigint, quarantined_rows bigint"


def run_label(ingested_at) -> str:
    """The quarantine run label of an ingest time, like ``2026-04-27T12-00-00Z``."""
    return as_instant(ingested_at).strftime("%Y-%m-%dT%H-%M-%SZ")


def validated_rows(feeds: Mapping[str, DataFrame], rates: DataFrame, ingested_at,
                   adapters: Mapping[str, Adapter] | None = None, grouped: bool = False) -> DataFrame:
    """Every feed row adapted, converted, checked and routed (one row each).

    With ``grouped``, rows of a day are mapped together, ready to be written to the store.

    Columns: the 27 canonical columns, ``violations``, ``error``,
    ``error_stage`` and ``error_codes``; the error columns are null for a
    valid event.
    """
    spread_feeds = {squad: by_day(raw, squad) if grouped else spread(raw) for squad, raw in feeds.items()}
    adapted = unify_feeds(spread_feeds, ingested_at, adapters)
    converted = convert_to_usd(adapted, rates, ingested_at)
    extra = ("adapter_error", "adapter_error_code")
    # The adapters write the bags with to_json of a struct (or a literal "{}").
    checked = check_contract(converted.select(*S.CANONICAL_COLUMNS, *extra), ignore=extra,
                             built_json=S.JSON_COLUMNS, null_with=NULL_WITH if adapters is None else None)
    return route_rows(checked).drop(*extra)


def ingest(feeds: Mapping[str, DataFrame], rates: DataFrame, store_root: str,
           quarantine_root: str, ingested_at,
           adapters: Mapping[str, Adapter] | None = None) -> DataFrame:
    """Read, adapt, validate and write both outputs; report counts per squad.

    The canonical store at ``store_root`` is replaced as a whole; this run's
    rejects are written under ``quarantine_root`` next to earlier runs.
    A bad row never fails the run.  Each output is mapped from the feeds on its
    own, so no wide row is kept between them and a lost executor costs only its
    own tasks.  Returns one row per squad with input: input_rows, valid_rows and
    quarantined_rows, which always add up; they are counted in what was written.
    """
    spark = next(iter(feeds.values())).sparkSession
    label = run_label(ingested_at)
    grouped = feeds.keys() <= S.FEED_TIME_COLUMNS.keys()
    events, _ = split_quarantine(validated_rows(feeds, rates, ingested_at, adapters, grouped), label)
    write_canonical(events, store_root, placed=grouped)
    _, rejects = split_quarantine(validated_rows(feeds, rates, ingested_at, adapters), label)
    write_quarantine(rejects, quarantine_root, label)
    return count_stored(scan_canonical(spark, store_root),
                        scan_quarantine(spark, quarantine_root).where(F.col("run_ts") == label))


def count_stored(events: DataFrame, rejects: DataFrame) -> DataFrame:
    """The run report, counted now: per squad the rows of both, those stored and those set aside."""
    counts = (
        events.select(F.col("source_squad").alias("squad"), F.lit(1).alias("valid"))
        .unionByName(rejects.select("squad", F.lit(0).alias("valid")))
        .groupBy("squad")
        .agg(F.count(F.lit(1)), F.count_if(F.col("valid") == 1), F.count_if(F.col("valid") == 0))
        .collect()
    )
    # One row per registered feed at most, so the report is tiny.
    return events.sparkSession.createDataFrame([tuple(r) for r in counts], REPORT_SCHEMA).orderBy("squad")


class MigrationRefused(RuntimeError):
    """Raised when an upgraded legacy row breaks the canonical contract."""


def migrate_store(legacy: DataFrame, dst: str, ingested_at) -> int:
    """Upgrade every legacy row, check all of them, then write them; all or nothing.

    The source is only read.  One invalid upgraded row refuses the whole
    migration before anything is written.  Returns the number of rows
    written, equal to the legacy row count.
    """
    upgraded = upgrade_legacy(legacy, ingested_at)
    checked = check_contract(upgraded)
    gate = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("violations") > 0).alias("invalid"),
        F.max(F.when(F.size("violations") > 0, F.array_join("violations", ","))).alias("sample"),
    ).first()
    if gate["invalid"]:
        raise MigrationRefused(
            f"{gate['invalid']} of {gate['rows']} upgraded rows break the contract "
            f"(for example: {gate['sample']}); nothing was written"
        )
    write_migrated(upgraded, dst)
    return int(gate["rows"])


def revalidate_store(events: DataFrame) -> DataFrame:
    """Audit stored rows against the current contract: one row, valid and invalid.

    The store's event_date is ignored; bags that are not JSON objects,
    including text that does not parse, make the row invalid.
    """
    checked = check_contract(events, ignore=("event_date",))
    return checked.agg(
        F.count_if(F.size("violations") == 0).alias("valid"),
        F.count_if(F.size("violations") > 0).alias("invalid"),
    )

