"""Data-quality monitoring views over canonical events and quarantine.

Each view is an independent DataFrame.  Totals that repeat on every row
(``open_total``, ``distinct_classes``...) come from a one-row global
aggregate used as a scalar subquery: Spark runs it once and uses its value,
so no join, and nothing but that one value, is involved.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import as_date, as_instant, epoch_seconds, utc_midnight
from ..sources.store import written_once
from .analytics import SETTLED, usd, usd_sum_or_zero

# Health thresholds: quarantine rate target and critical level (percent),
# and the number of overdue bills above which health is at least ``warn``.
QUARANTINE_TARGET_PCT = 2.0
QUARANTINE_CRITICAL_PCT = 5.0
OVERDUE_LIMIT = 30

SINGLE_CONTRACT_CLASS = "single contract violation"


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``totals`` aggregate to every row of ``rows``."""
    return rows.withColumns({c: totals.select(c).scalar() for c in totals.columns})


def _event_date(ev: DataFrame) -> Column:
    return F.col("event_date") if "event_date" in ev.columns else F.to_date("event_timestamp")


def _in(col: str, values) -> Column:
    values = list(values)
    return F.col(col).isin(*values) if values else F.lit(False)


def filter_events(ev: DataFrame, q: DataFrame | None, start, end, squads, statuses):
    """Events of an inclusive event-date range, squads and statuses.

    The quarantine side is filtered by squad only (it has no event date).
    An empty squad or status list selects nothing.  Returns (events, q).
    """
    d = _event_date(ev)
    events = ev.where(d.between(F.lit(as_date(start)), F.lit(as_date(end)))
                      & _in("source_squad", squads) & _in("status", statuses))
    quarantine = None if q is None else q.where(_in("squad", squads))
    return events, quarantine


def filter_quarantine(q: DataFrame, squads, run: str | None = None) -> DataFrame:
    """Quarantined rows of the given squads, and of one run if ``run`` is its label.

    Reruns store their rejects again, so a rate over all runs overstates.
    """
    chosen = q.where(_in("squad", squads))
    return chosen if run is None else chosen.where(F.col("run_ts") == run)


def selection_health(ev: DataFrame, q: DataFrame, as_of) -> DataFrame:
    """One row of health figures over selected events and rejects only.

    An authorization is open if no capture of it is selected, even where one
    is stored.
    """
    health = health_status(ev, q, as_of)
    totals = attach_totals(_counts(ev, q), _open_auths(ev).agg(F.count(F.lit(1)).alias("open_authorizations")))
    return attach_totals(totals, health).select(
        "events", "quarantined", "quarantine_rate_pct", "overdue_bills", "open_authorizations", "status", "issues")


def filter_domains(ev: DataFrame) -> DataFrame:
    """Date bounds and the sorted distinct squads and statuses present.

    Squads and statuses are closed vocabularies in a valid store, so the
    collected sets hold a few values.
    """
    d = _event_date(ev)
    return ev.agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.sort_array(F.collect_set("source_squad")).alias("squads"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )


def classify_quarantine(q: DataFrame, width: int = 90, preview: int = 180) -> DataFrame:
    """Add ``error_class`` and ``raw_preview`` to quarantine rows.

    Rows whose error is a single contract violation share one class; other
    rows are classed by the first ``width`` characters of the error's first
    line.  The preview is the first ``preview`` characters of the raw record.
    """
    line = F.substring_index(F.col("error"), "\n", 1)
    return q.withColumns({
        "error_class": F.when(line.startswith("1 validation error"), F.lit(SINGLE_CONTRACT_CLASS))
                        .otherwise(F.substring(line, 1, width)),
        "raw_preview": F.substring(F.col("raw"), 1, preview),
    })


def _counts(ev: DataFrame, q: DataFrame) -> DataFrame:
    """One row: events and quarantined, from one pass over a marker union."""
    marks = ev.select(F.lit(1).alias("_e"), F.lit(0).alias("_q")).unionByName(
        q.select(F.lit(0).alias("_e"), F.lit(1).alias("_q")))
    return marks.agg(F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("events"),
                     F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("quarantined"))


def _rate(events: Column, quarantined: Column) -> Column:
    total = events + quarantined
    return F.when(total == 0, F.lit(0.0)).otherwise(quarantined * F.lit(100.0) / total)


def quarantine_rate(ev: DataFrame, q: DataFrame) -> DataFrame:
    """100 x quarantined / (events + quarantined); 0 when both are empty."""
    return _counts(ev, q).select(
        "events", "quarantined", _rate(F.col("events"), F.col("quarantined")).alias("quarantine_rate_pct"))


def overdue(ev: DataFrame, as_of) -> DataFrame:
    """Pending bills whose due date (UTC date of initiated_at) is before as_of."""
    return ev.where((F.col("payment_type") == "bill_payment") & (F.col("status") == "pending")
                    & (F.to_date("initiated_at") < F.lit(as_date(as_of))))


def health_status(ev: DataFrame, q: DataFrame, as_of,
                  target: float = QUARANTINE_TARGET_PCT, critical: float = QUARANTINE_CRITICAL_PCT,
                  overdue_limit: int = OVERDUE_LIMIT) -> DataFrame:
    """ok, warn or crit from the quarantine rate and the overdue bills.

    crit at a rate of ``critical`` or more; warn at ``target`` or more, or
    with more than ``overdue_limit`` overdue bills.  Issues list the codes,
    the rate first.
    """
    rate = quarantine_rate(ev, q).select("quarantine_rate_pct")
    late = overdue(ev, as_of).agg(F.count(F.lit(1)).alias("overdue_bills"))
    r, n = F.col("quarantine_rate_pct"), F.col("overdue_bills")
    issues = F.array_compact(F.array(
        F.when(r >= critical, F.lit("quarantine_critical"))
         .when(r >= target, F.lit("quarantine_above_target")),
        F.when(n > overdue_limit, F.lit("overdue_bills")),
    ))
    status = (F.when(r >= critical, F.lit("crit"))
              .when((r >= target) | (n > overdue_limit), F.lit("warn"))
              .otherwise(F.lit("ok")))
    return attach_totals(rate, late).select(
        status.alias("status"), "quarantine_rate_pct", "overdue_bills", issues.alias("issues"))


def headline_kpis(ev: DataFrame, now) -> DataFrame:
    """Events, settled events and USD, customers, latest event, hours since it."""
    is_settled = F.col("status") == SETTLED
    now_seconds = as_instant(now).timestamp()
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_settled).alias("settled_events"),
        usd_sum_or_zero(F.when(is_settled, F.col("amount_usd_minor"))).alias("settled_usd"),
        F.count_distinct("customer_id").alias("customers"),
        F.max("event_timestamp").alias("latest_event"),
    ).withColumn(
        "hours_since_latest", (F.lit(now_seconds) - epoch_seconds(F.col("latest_event"))) / F.lit(3600.0))


def _change_pct(recent: Column, prior: Column) -> Column:
    return F.when(prior == 0, F.lit(0.0)).otherwise((recent - prior) * F.lit(100.0) / prior)


def period_over_period(ev: DataFrame, end_date, days: int = 7) -> DataFrame:
    """The ``days`` before 00:00 UTC of ``end_date`` against the ``days`` before that.

    recent: e - days <= t <= e; prior: e - 2 x days <= t < e - days.
    """
    e_day = as_date(end_date)
    e, mid, lo = utc_midnight(e_day), utc_midnight(e_day - timedelta(days=days)), \
        utc_midnight(e_day - timedelta(days=2 * days))
    t = F.col("event_timestamp")
    rows = ev.where((t >= lo) & (t <= e))
    if "event_date" in ev.columns:
        rows = rows.where(F.col("event_date").between(
            F.lit(e_day - timedelta(days=2 * days)), F.lit(e_day)))
    recent, prior = t >= mid, t < mid
    is_settled = F.col("status") == SETTLED
    sums = rows.agg(
        F.count_if(recent).alias("recent_events"),
        F.count_if(prior).alias("prior_events"),
        F.coalesce(F.sum(F.when(recent & is_settled, F.col("amount_usd_minor"))), F.lit(0)).alias("_r"),
        F.coalesce(F.sum(F.when(prior & is_settled, F.col("amount_usd_minor"))), F.lit(0)).alias("_p"),
    )
    return sums.select(
        "recent_events", "prior_events",
        _change_pct(F.col("recent_events"), F.col("prior_events")).alias("events_change_pct"),
        usd(F.col("_r")).alias("recent_settled_usd"),
        usd(F.col("_p")).alias("prior_settled_usd"),
        _change_pct(F.col("_r"), F.col("_p")).alias("volume_change_pct"),
    )


def daily_ingestion(ev: DataFrame) -> DataFrame:
    """Events per UTC event date and squad, any status."""
    return ev.groupBy(F.to_date("event_timestamp").alias("event_date"), "source_squad").agg(
        F.count(F.lit(1)).alias("events")).orderBy("event_date", "source_squad")


def _mix(ev: DataFrame, *keys: str) -> DataFrame:
    return ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("events")).orderBy(*keys)


def status_mix(ev: DataFrame) -> DataFrame:
    """Events per squad and status."""
    return _mix(ev, "source_squad", "status")


def currency_mix(ev: DataFrame) -> DataFrame:
    """Events per squad and currency as exact text."""
    return _mix(ev, "source_squad", "currency")


def event_type_mix(ev: DataFrame) -> DataFrame:
    """Events per squad and event type."""
    return _mix(ev, "source_squad", "event_type")


def settled_volume_by_type(ev: DataFrame) -> DataFrame:
    """Settled USD per payment type and its share of all settled USD.

    The share's window spans the grouped rows, one per payment type.
    """
    per_type = ev.where(F.col("status") == SETTLED).groupBy("payment_type").agg(
        F.coalesce(F.sum("amount_usd_minor"), F.lit(0)).alias("_usd"))
    total = F.sum("_usd").over(Window.partitionBy())
    return per_type.select(
        "payment_type", usd(F.col("_usd")).alias("settled_usd"),
        F.when(total != 0, F.col("_usd") * F.lit(100.0) / total).alias("share_pct"),
    ).orderBy("payment_type")


def quarantine_by_class(classified: DataFrame) -> DataFrame:
    """Rejected rows per squad and error class, and the number of classes."""
    grouped = classified.groupBy("squad", "error_class").agg(F.count(F.lit(1)).alias("rejected"))
    classes = classified.agg(F.count_distinct("error_class").alias("distinct_classes"))
    return attach_totals(grouped, classes).orderBy("squad", "error_class")


def quarantine_by_squad(q: DataFrame) -> DataFrame:
    """Rejected rows per squad and each squad's share of all rejected rows."""
    grouped = q.groupBy("squad").agg(F.count(F.lit(1)).alias("rejected"))
    total = q.agg(F.count(F.lit(1)).alias("_total"))
    return attach_totals(grouped, total).select(
        "squad", "rejected", (F.col("rejected") * F.lit(100.0) / F.col("_total")).alias("share_pct"),
    ).orderBy("squad")


def quarantine_preview(classified: DataFrame, limit: int = 50) -> DataFrame:
    """The newest run's rejected rows first (labels sort as time), ``limit`` rows."""
    return classified.orderBy(
        F.col("run_ts").desc(), "squad", "raw_preview", "error_class"
    ).limit(limit).select("run_ts", "squad", "error_class", "raw_preview")


def fx_coverage_gaps(ev: DataFrame) -> DataFrame:
    """Events without a USD amount per squad and currency, and their total."""
    gaps = ev.where(F.col("amount_usd_minor").isNull())
    grouped = gaps.groupBy("source_squad", "currency").agg(F.count(F.lit(1)).alias("events"))
    total = gaps.agg(F.count(F.lit(1)).alias("total_unrated"))
    return attach_totals(grouped, total).orderBy("source_squad", "currency")


def _top_with_total(rows: DataFrame, order: list, columns: list, total_name: str,
                    limit: int) -> DataFrame:
    top = rows.orderBy(*order).limit(limit).select(*columns)
    total = rows.agg(F.count(F.lit(1)).alias(total_name))
    return attach_totals(top, total).orderBy(*order)


def _open_auths(ev: DataFrame) -> DataFrame:
    cards = ev.where(F.col("payment_type") == "card")  # a partition of the store
    auths = cards.where((F.col("event_type") == "card_auth") & (F.col("status") == "authorized"))
    captures = cards.where(F.col("event_type") == "card_capture").select("correlation_id").distinct()
    return auths.join(captures, "correlation_id", "left_anti")


def open_authorizations(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Authorized card auths with no capture of the same correlation id.

    A reversal does not close an authorization.  Capture ids are made
    distinct before the anti-join, so a busy payment is combined per task.
    Returns the newest ``limit`` open auths and the count of all of them.
    The open auths are written to the shared work folder once, as six narrow
    columns, so that the count and the newest come from a single anti-join.
    """
    cols = ["initiated_at", "customer_id", "counterparty_name", "amount_minor", "currency",
            "correlation_id"]
    open_auths = written_once(_open_auths(ev).select(*cols), "open-authorizations")
    order = [F.col("initiated_at").desc(), F.col("correlation_id"), F.col("customer_id"),
             F.col("amount_minor")]
    return _top_with_total(open_auths, order, cols, "open_total", limit)


def pending_transfers(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Transfer events still pending: the newest ``limit`` and the count of all."""
    rows = ev.where((F.col("payment_type") == "transfer") & (F.col("status") == "pending"))
    order = [F.col("initiated_at").desc(), F.col("event_id"), F.col("customer_id"),
             F.col("amount_minor")]
    cols = ["initiated_at", "customer_id", "counterparty_id", "amount_minor", "currency",
            "event_id"]
    out = _top_with_total(rows, order, cols, "pending_total", limit)
    return out.select("initiated_at", "customer_id", "counterparty_id", "amount_minor",
                      "currency", "pending_total")


def overdue_bills(ev: DataFrame, as_of, limit: int = 20) -> DataFrame:
    """Pending bills due before ``as_of``: the oldest ``limit`` and the count of all."""
    rows = overdue(ev, as_of)
    order = [F.col("initiated_at"), F.col("event_id"), F.col("customer_id"), F.col("amount_minor")]
    cols = [F.to_date("initiated_at").alias("scheduled"), "customer_id", "counterparty_name",
            "amount_minor", "currency", "initiated_at", "event_id"]
    out = _top_with_total(rows, order, cols, "overdue_total", limit)
    return out.select("scheduled", "customer_id", "counterparty_name", "amount_minor",
                      "currency", "overdue_total")


LATEST_EVENT_COLUMNS = (
    "event_timestamp", "source_squad", "event_type", "status", "amount_minor", "currency",
    "amount_usd_minor", "customer_id", "counterparty_id", "counterparty_name", "correlation_id",
)


def latest_events(ev: DataFrame, n: int = 50, include_raw: bool = False) -> DataFrame:
    """The newest ``n`` events with their key fields (planned as a top-k).

    The time of the ``n``-th newest is found first, so the raw payloads that
    break ties are read only where events as new as that can be.  Events
    without a time come last.
    """
    cols = list(LATEST_EVENT_COLUMNS) + (["raw_payload"] if include_raw else [])
    at = F.col("event_timestamp")
    cutoff = ev.select(at).orderBy(at.desc()).limit(n).agg(F.min(at)).scalar()
    return ev.where((at >= cutoff) | at.isNull()).orderBy(F.col("event_timestamp").desc(), "event_id", "raw_payload").limit(n).select(*cols)


def load_quarantine(history: DataFrame | None, current: DataFrame | None) -> DataFrame:
    """All quarantined rows: earlier runs plus the current one, repeats kept."""
    cols = ["run_ts", "squad", "raw", "error"]
    parts = [df.select(*cols) for df in (history, current) if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_summary(ev: DataFrame, q: DataFrame) -> DataFrame:
    """One row for the whole store and the accumulated quarantine."""
    is_settled = F.col("status") == SETTLED
    store = ev.agg(
        F.count(F.lit(1)).alias("events"),
        usd_sum_or_zero(F.when(is_settled, F.col("amount_usd_minor"))).alias("settled_usd"),
        F.count_distinct("customer_id").alias("customers"),
        # A handful of names: a set spares the second distinct count, which would double every row.
        F.size(F.collect_set("source_squad")).cast("bigint").alias("squads"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    rejected = q.agg(F.count(F.lit(1)).alias("quarantined"))
    return attach_totals(store, rejected).select(
        "events", "settled_usd", "customers", "squads", "first_event", "last_event", "quarantined",
        _rate(F.col("events"), F.col("quarantined")).alias("quarantine_rate_pct"),
    )



def quarantine_reasons(q: DataFrame) -> DataFrame:
    """Rejected rows per squad, stage and error code.

    Codes come from a closed set (one per contract rule or adapter check),
    so unlike message-text classes they do not split by the offending value.
    A row with several contract violations counts once under each code.
    """
    return (
        q.where(F.col("error_codes").isNotNull())
        .select("squad", "error_stage", F.explode("error_codes").alias("error_code"))
        .groupBy("squad", "error_stage", "error_code")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy("squad", "error_stage", "error_code")
    )
