"""Business analytics over canonical events.

USD volume is always ``sum(amount_usd_minor) / 100``: events without a rate
count as events but add no volume.  Money stays in integers (or exact
decimals) until the one final division.  Every limit follows a total order,
so results do not depend on scan order.  Date-bounded views also filter the
``event_date`` partition column when it is present, so a store scan reads
only the partitions it needs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.bags import parsed_bag
from ..functions.timestamps import as_date, epoch_seconds, utc_midnight
from .fx import checked_rates

SETTLED = "settled"

# Destination corridors of transfers by the first two letters of the
# receiving account.
CORRIDORS = (
    ("AE", "UAE (domestic)"),
    ("IN", "India"),
    ("PH", "Philippines"),
    ("PK", "Pakistan"),
    ("BD", "Bangladesh"),
    ("EG", "Egypt"),
)
OTHER_CORRIDOR = "Other"
# AED per USD, the peg used for the AED-equivalent volume.
AED_PER_USD = "3.67"


def usd(col: Column) -> Column:
    """Hundredths to units as a double."""
    return col / F.lit(100.0)


def usd_sum(col: Column | None = None) -> Column:
    """Sum of USD hundredths as units; null when no row has a rate."""
    return usd(F.sum(F.col("amount_usd_minor") if col is None else col))


def usd_sum_or_zero(col: Column | None = None) -> Column:
    """Sum of USD hundredths as units; 0 when no row has a rate."""
    return usd(F.coalesce(F.sum(F.col("amount_usd_minor") if col is None else col), F.lit(0)))


def since(ev: DataFrame, start_day) -> DataFrame:
    """Events with event_timestamp at or after 00:00 UTC of ``start_day``."""
    d = as_date(start_day)
    out = ev.where(F.col("event_timestamp") >= utc_midnight(d))
    if "event_date" in ev.columns:
        out = out.where(F.col("event_date") >= F.lit(d))
    return out


def settled(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("status") == SETTLED)


def daily_volume(ev: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Settled events per UTC day and payment type since ``as_of - days``.

    No upper bound on time.  event_count, gross_volume_usd and the exact
    number of distinct customers; newest day first, then payment type.
    """
    start = as_date(as_of) - timedelta(days=days)
    rows = settled(since(ev, start))
    return (
        rows.groupBy(F.to_date("event_timestamp").alias("event_date"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            usd_sum().alias("gross_volume_usd"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
        .orderBy(F.col("event_date").desc(), F.col("payment_type").asc())
    )


def daily_volume_approx(ev: DataFrame, as_of, days: int = 30, rsd: float = 0.01) -> DataFrame:
    """daily_volume with a HyperLogLog++ estimate of distinct customers.

    The estimate needs a fixed few kilobytes per group instead of the set of
    customers, so it scales to any number of customers per day.
    """
    start = as_date(as_of) - timedelta(days=days)
    rows = settled(since(ev, start))
    return (
        rows.groupBy(F.to_date("event_timestamp").alias("event_date"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            usd_sum().alias("gross_volume_usd"),
            F.approx_count_distinct("customer_id", rsd).alias("distinct_customers_approx"),
        )
        .orderBy(F.col("event_date").desc(), F.col("payment_type").asc())
    )


def _pct_half_up(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded half up to 2 decimals, exactly, as double."""
    hundredths = F.floor((part * F.lit(20000) + whole) / (whole * F.lit(2)))
    return hundredths / F.lit(100.0)


def failure_breakdown(ev: DataFrame, as_of, days: int = 7, limit: int = 50) -> DataFrame:
    """Failures per squad and reason since ``as_of - days``, most failures first.

    Any status counts toward total_events; only groups with a failure are
    kept.  The rate is per reason, so a decline reason usually shows 100.
    """
    start = as_date(as_of) - timedelta(days=days)
    grouped = (
        since(ev, start)
        .groupBy("source_squad", F.coalesce("status_reason", F.lit("(none)")).alias("status_reason"))
        .agg(
            F.count_if(F.col("status") == "failed").alias("failures"),
            F.count(F.lit(1)).alias("total_events"),
        )
        .where(F.col("failures") > 0)
    )
    return (
        grouped.withColumn("failure_rate_pct", _pct_half_up(F.col("failures"), F.col("total_events")))
        .orderBy(F.col("failures").desc(), "source_squad", "status_reason")
        .limit(limit)
    )


def failure_share(breakdown: DataFrame) -> DataFrame:
    """Each listed failure group's share of all listed failures.

    The window spans the rows of a failure breakdown, which is limited, so
    it runs over a handful of rows.
    """
    total = F.sum("failures").over(Window.partitionBy())
    return breakdown.select(
        F.concat_ws(" | ", "source_squad", "status_reason").alias("label"),
        "failures",
        (F.col("failures") * F.lit(100.0) / total).alias("share_pct"),
    )


def capture_latencies(ev: DataFrame) -> DataFrame:
    """Card captures with both times set and their latency in seconds.

    Each capture row stands alone: its own initiation and completion times.
    """
    return ev.where(
        (F.col("payment_type") == "card")
        & (F.col("event_type") == "card_capture")
        & F.col("initiated_at").isNotNull()
        & F.col("completed_at").isNotNull()
    ).select((epoch_seconds(F.col("completed_at")) - epoch_seconds(F.col("initiated_at"))).alias("latency"))


def _latency_row(lat: DataFrame, quantiles: Column) -> DataFrame:
    return lat.agg(
        F.count(F.lit(1)).alias("captured_events"),
        F.min("latency").alias("_min"),
        quantiles.alias("_q"),
        F.max("latency").alias("_max"),
    ).select(
        "captured_events",
        F.round("_min", 2).alias("min_seconds"),
        F.round(F.col("_q")[0], 2).alias("p50_seconds"),
        F.round(F.col("_q")[1], 2).alias("p95_seconds"),
        F.round(F.col("_q")[2], 2).alias("p99_seconds"),
        F.round("_max", 2).alias("max_seconds"),
    )


def _cut_points(col: str, ps: list[float], margin: float) -> Column:
    """Approximate values a little below and above each percentile."""
    around = [min(max(p + side, 0.0), 1.0) for p in ps for side in (-margin, margin)]
    return F.percentile_approx(col, around, 10_000)


def bracket(value: Column, cuts: Column, ps: list[float]) -> Column:
    """Number of cut points below ``value``: values between the same two cuts share a bracket."""
    return sum((F.when(value > F.get(cuts, F.lit(i)), 1).otherwise(0) for i in range(2 * len(ps))), F.lit(0))


def _wanted_ranks(ps: list[float], n: Column) -> tuple[list[Column], Column]:
    """The positions p x (n-1), and the ranks on both sides of each."""
    positions = [F.lit(p) * (n - F.lit(1)) for p in ps]
    return positions, F.array(*[F.floor(pos) for pos in positions], *[F.ceil(pos) for pos in positions])


def _interpolated(found: Column, positions: list[Column]) -> Column:
    """Percentiles from a map of rank to value."""
    low = [F.element_at(found, F.floor(pos)) for pos in positions]
    high = [F.element_at(found, F.ceil(pos)) for pos in positions]
    return F.array(*[x + (pos - F.floor(pos)) * (y - x) for x, y, pos in zip(low, high, positions)])


def exact_percentiles(values: DataFrame, col: str, ps, margin: float = 0.0005) -> DataFrame:
    """Exact continuous percentiles of ``col`` without gathering the values.

    One row: ``n``, ``min``, ``max`` and ``q`` (the percentiles, in the order
    of ``ps``).  Each percentile is read at position p x (n-1) of the sorted
    values and interpolated linearly, as the ``percentile`` aggregate does.

    Approximate percentiles ``margin`` below and above each wanted one cut the
    values into brackets.  Exact counts per bracket tell which hold the wanted
    ranks, and only the distinct values of those are ranked: a share of about
    twice ``margin`` each, however the values are spread.  A poor approximation
    would make a bracket larger, never the result wrong.
    """
    ps = [float(p) for p in ps]
    v = F.col(col)
    stats = values.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                       _cut_points(col, ps, margin).alias("cuts"))
    n, lo, hi, cuts = (stats.select(c).scalar() for c in ("n", "lo", "hi", "cuts"))
    per_value = (values.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("c"))
                 .withColumn("b", bracket(F.col("x"), cuts, ps)))
    positions, wanted = _wanted_ranks(ps, n)
    # One row per bracket, so these ordered windows are tiny.
    starts = per_value.groupBy("b").agg(F.sum("c").alias("bc")).withColumns({
        "start": F.coalesce(F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)),
        "wanted": wanted,
    })
    holding = starts.where(F.exists("wanted", lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("bc"))))
    ranked = per_value.join(F.broadcast(holding.select("b", "start", "wanted")), "b").withColumn(
        "first", F.col("start") + F.coalesce(
            F.sum("c").over(Window.partitionBy("b").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    # Each wanted rank r falls in exactly one distinct value's rank range.
    hits = ranked.select("x", F.explode(F.filter(
        "wanted", lambda r: (r >= F.col("first")) & (r < F.col("first") + F.col("c")))).alias("r"))
    picks = hits.groupBy("r").agg(F.min("x").alias("x")).agg(
        F.map_from_entries(F.collect_list(F.struct("r", "x"))).alias("m"))
    return picks.select(n.alias("n"), lo.alias("min"), hi.alias("max"),
                        F.when(n > 0, _interpolated(F.col("m"), positions)).alias("q"))


def exact_percentiles_by(values: DataFrame, keys: list[str], col: str, ps,
                         margin: float = 0.0005) -> DataFrame:
    """:func:`exact_percentiles` per group of ``keys``: ``n``, ``min``, ``max``, ``q``.

    The same steps run inside each group.  Rows are counted per distinct value
    before the group's cut points are joined to them.
    """
    ps = [float(p) for p in ps]
    present = values.where(F.col(col).isNotNull()).select(*keys, F.col(col).alias("x"))
    stats = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        _cut_points("x", ps, margin).alias("cuts"))
    per_value = (present.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("c"))
                 .join(stats.select(*keys, "cuts"), keys)
                 .select(*keys, "x", "c", bracket(F.col("x"), F.col("cuts"), ps).alias("b")))
    positions, wanted = _wanted_ranks(ps, F.col("n"))
    starts = (per_value.groupBy(*keys, "b").agg(F.sum("c").alias("bc"))
              .withColumn("start", F.coalesce(F.sum("bc").over(
                  Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .join(stats.select(*keys, "n"), keys)
              .withColumn("wanted", wanted))
    holding = starts.where(F.exists("wanted", lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("bc"))))
    ranked = per_value.join(holding.select(*keys, "b", "start", "wanted"), [*keys, "b"]).withColumn(
        "first", F.col("start") + F.coalesce(F.sum("c").over(
            Window.partitionBy(*keys, "b").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    hits = ranked.select(*keys, "x", F.explode(F.filter(
        "wanted", lambda r: (r >= F.col("first")) & (r < F.col("first") + F.col("c")))).alias("r"))
    picks = (hits.groupBy(*keys, "r").agg(F.min("x").alias("x"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("r", "x"))).alias("m")))
    return stats.join(picks, keys).select(
        *keys, "n", F.col("lo").alias("min"), F.col("hi").alias("max"),
        _interpolated(F.col("m"), positions).alias("q"))


def settlement_latency_by_day(ev: DataFrame) -> DataFrame:
    """settlement_latency per UTC day of capture (the completion time), newest day first."""
    caps = ev.where(
        (F.col("payment_type") == "card") & (F.col("event_type") == "card_capture")
        & F.col("initiated_at").isNotNull() & F.col("completed_at").isNotNull()
    ).select(
        F.to_date("completed_at").alias("capture_date"),
        (epoch_seconds(F.col("completed_at")) - epoch_seconds(F.col("initiated_at"))).alias("latency"),
    )
    q = exact_percentiles_by(caps, ["capture_date"], "latency", [0.5, 0.95, 0.99])
    return q.select(
        "capture_date",
        F.col("n").alias("captured_events"),
        F.round("min", 2).alias("min_seconds"),
        F.round(F.col("q")[0], 2).alias("p50_seconds"),
        F.round(F.col("q")[1], 2).alias("p95_seconds"),
        F.round(F.col("q")[2], 2).alias("p99_seconds"),
        F.round("max", 2).alias("max_seconds"),
    ).orderBy(F.col("capture_date").desc())


def settlement_latency(ev: DataFrame) -> DataFrame:
    """Authorization-to-capture latency: count, min, p50, p95, p99, max.

    Percentiles are exact and continuous (linear interpolation at
    p x (n-1)), computed without gathering the latencies (see
    :func:`exact_percentiles`); values are rounded half away from zero to 2
    decimals.
    """
    q = exact_percentiles(capture_latencies(ev), "latency", [0.5, 0.95, 0.99])
    return q.select(
        F.col("n").alias("captured_events"),
        F.round("min", 2).alias("min_seconds"),
        F.round(F.col("q")[0], 2).alias("p50_seconds"),
        F.round(F.col("q")[1], 2).alias("p95_seconds"),
        F.round(F.col("q")[2], 2).alias("p99_seconds"),
        F.round("max", 2).alias("max_seconds"),
    )


def settlement_latency_approx(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """settlement_latency with approximate percentiles in bounded memory.

    Each percentile is an observed latency whose rank is within n/accuracy
    of the exact rank; min and max stay exact.
    """
    lat = capture_latencies(ev)
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return _latency_row(lat, q)


def latency_profile(latency: DataFrame) -> DataFrame:
    """The latency row in long form: metric and seconds, five rows."""
    return latency.select(
        F.col("min_seconds").alias("Min"), F.col("p50_seconds").alias("p50"),
        F.col("p95_seconds").alias("p95"), F.col("p99_seconds").alias("p99"),
        F.col("max_seconds").alias("Max"),
    ).unpivot([], ["Min", "p50", "p95", "p99", "Max"], "metric", "seconds")


def _per_type(payment_type: str) -> tuple[Column, Column]:
    is_type = F.col("payment_type") == payment_type
    events = F.count_if(is_type)
    volume = usd_sum_or_zero(F.when(is_type, F.col("amount_usd_minor")))
    return events, volume


def _products_used() -> Column:
    """Number of payment types met, from one flag each: no distinct phase is needed."""
    flags = (F.max(F.when(F.col("payment_type") == kind, 1).otherwise(0)) for kind in S.PAYMENT_TYPES)
    return sum(flags, F.lit(0)).cast("bigint")


def customer_activity(ev: DataFrame) -> DataFrame:
    """Settled activity per customer across the three products, every customer.

    One grouping with conditional aggregates; partial aggregation combines a
    hot customer's rows inside each task before the shuffle.
    """
    card_n, card_v = _per_type("card")
    transfer_n, transfer_v = _per_type("transfer")
    bill_n, bill_v = _per_type("bill_payment")
    return (
        settled(ev).groupBy("customer_id").agg(
            card_n.alias("card_events"), card_v.alias("card_volume_usd"),
            transfer_n.alias("transfer_events"), transfer_v.alias("transfer_volume_usd"),
            bill_n.alias("bill_events"), bill_v.alias("bill_volume_usd"),
            F.count(F.lit(1)).alias("total_events"),
            usd_sum().alias("total_volume_usd"),
            _products_used().alias("products_used"),
        )
    )


def customer_360(ev: DataFrame, limit: int = 20) -> DataFrame:
    """The customers with the largest settled USD volume across products."""
    return customer_activity(ev).orderBy(
        F.col("total_volume_usd").desc_nulls_last(), F.col("customer_id").asc()
    ).limit(limit)


def customer_product_volumes(c360: DataFrame) -> DataFrame:
    """Customer rows in long form: one row per customer and payment type."""
    return c360.select(
        "customer_id", "products_used",
        F.col("card_volume_usd").alias("card"),
        F.col("transfer_volume_usd").alias("transfer"),
        F.col("bill_volume_usd").alias("bill_payment"),
    ).unpivot(["customer_id", "products_used"], ["card", "transfer", "bill_payment"],
              "payment_type", "volume_usd")


def cross_product_customers(ev: DataFrame) -> DataFrame:
    """Customers and their settled USD volume by number of products used."""
    per_customer = settled(ev).groupBy("customer_id").agg(
        _products_used().alias("products_used"),
        F.sum("amount_usd_minor").alias("usd_minor"),
    )
    return (
        per_customer.groupBy("products_used")
        .agg(F.count(F.lit(1)).alias("customers"), usd_sum_or_zero(F.col("usd_minor")).alias("volume_usd"))
        .orderBy("products_used")
    )


def corridor(counterparty_id: Column) -> Column:
    code = F.upper(F.substring(counterparty_id, 1, 2))
    expr = None
    for prefix, name in CORRIDORS:
        expr = (F.when(code == prefix, F.lit(name)) if expr is None
                else expr.when(code == prefix, F.lit(name)))
    return expr.otherwise(F.lit(OTHER_CORRIDOR))


def remittance_corridors(ev: DataFrame) -> DataFrame:
    """Weekly settled transfers per destination corridor, in USD and AED.

    week_start is Monday 00:00 UTC.  The AED equivalent takes AED amounts as
    they are and other amounts as USD x 3.67, summed exactly in decimals and
    rounded half up to 2 places.
    """
    rows = ev.where((F.col("payment_type") == "transfer") & (F.col("status") == SETTLED))
    # In ten-thousandths of AED, so the sum is an exact integer.
    aed_10k = F.when(
        F.col("currency") == "AED", F.col("amount_minor").cast("decimal(38,0)") * F.lit(100)
    ).otherwise(F.col("amount_usd_minor").cast("decimal(38,0)") * F.lit(int(AED_PER_USD.replace(".", ""))))
    return (
        rows.groupBy(F.date_trunc("week", "event_timestamp").alias("week_start"),
                     corridor(F.col("counterparty_id")).alias("destination"))
        .agg(
            F.count(F.lit(1)).alias("transfer_count"),
            usd_sum().alias("volume_usd"),
            F.sum(aed_10k).alias("_aed_10k"),
        )
        .select(
            "week_start", "destination", "transfer_count", "volume_usd",
            F.round(F.col("_aed_10k") / F.lit(10000), 2).cast("double").alias("volume_aed_equiv"),
        )
        .orderBy(F.col("week_start").desc(), F.col("volume_usd").desc_nulls_last(), "destination")
    )


def sample_per_source(ev: DataFrame) -> DataFrame:
    """The earliest event of each squad (ties: smallest event_id, raw payload).

    The earliest times are found first, so the wide columns that break ties
    are read only where events as early as those can be.
    """
    fields = ["event_type", "amount_minor", "currency", "amount_usd_minor", "status",
              "customer_id", "counterparty_type", "counterparty_id"]
    earliest = ev.groupBy("source_squad").agg(F.min("event_timestamp").alias("event_timestamp"))
    early = ev.where(F.col("event_timestamp") <= earliest.agg(F.max("event_timestamp")).scalar())
    first = F.min_by(F.struct(*fields), F.struct("event_id", "raw_payload"))
    return (
        early.join(F.broadcast(earliest), ["source_squad", "event_timestamp"])  # one row per squad
        .groupBy("source_squad").agg(first.alias("_first"))
        .select("source_squad", *[F.col("_first")[f].alias(f) for f in fields])
        .orderBy("source_squad")
    )


def recover_raw_payload(ev: DataFrame, squad: str = "cards", limit: int | None = None) -> DataFrame:
    """A squad's original feed fields read back from the stored raw payloads.

    Values come back as text: null where the source field was null, the
    empty string where it was empty.  With ``limit``, the first rows by
    event_id are returned, for a quick look.
    """
    cols = S.FEED_COLUMNS[squad]
    schema = S.text_schema(cols)
    rows = ev.where(F.col("source_squad") == squad)
    if limit is not None:
        rows = rows.orderBy("event_id", "raw_payload").limit(limit)
    parsed = F.from_json("raw_payload", schema)
    return rows.select(parsed.alias("_raw")).select(*[F.col("_raw")[c].alias(c) for c in cols])


def usd_by_currency(ev: DataFrame, rates: DataFrame) -> DataFrame:
    """Per stored currency: events, amount, rate and USD hundredths.

    USD is recomputed per event from the rate table and truncated toward
    zero before summing; a currency without a rate has a null rate and USD.
    """
    typed, small = checked_rates(rates)
    lookup = F.broadcast(typed) if small else typed
    per_event = ev.select("currency", "amount_minor").join(lookup, "currency", "left").select(
        "currency", "amount_minor", "rate",
        (F.col("amount_minor").cast("decimal(20,0)") * F.col("rate")).try_cast("bigint").alias("usd"),
    )
    return per_event.groupBy("currency").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("amount_minor").alias("amount_minor"),
        F.first("rate", ignorenulls=True).alias("rate"),
        F.sum("usd").alias("usd_minor"),
    ).orderBy("currency")


def payment_lifecycle(ev: DataFrame) -> DataFrame:
    """Each payment rebuilt from the events sharing its correlation id.

    First and last event are chosen by (event_timestamp, event_type,
    event_id); a full tie on that tuple takes the smallest status.  Built
    from min/max-by aggregates, so the events of a busy payment are combined
    inside each task before the shuffle, never gathered into one list.
    """
    order = ["event_timestamp", "event_type", "event_id"]
    # Statuses rank in text order; the latest event prefers the smallest.
    status_rank = F.array_position(F.array(*[F.lit(x) for x in sorted(S.STATUSES)]), F.col("status"))
    first_key = F.struct(*order, "status", "customer_id")
    last_key = F.struct(*order, (-status_rank).alias("_rank"), "amount_minor")
    return ev.groupBy("correlation_id").agg(
        F.min("source_squad").alias("source_squad"),
        F.min(first_key).alias("_first"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("status", last_key).alias("last_status"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.max(last_key)["amount_minor"].alias("amount_minor"),
        F.max(F.col("status") == SETTLED).alias("settled"),
    ).select(
        "correlation_id", "source_squad",
        F.col("_first")["customer_id"].alias("customer_id"),
        "events",
        F.col("_first")["status"].alias("first_status"),
        "last_status", "first_at", "last_at", "amount_minor", "settled",
        (epoch_seconds(F.col("last_at")) - epoch_seconds(F.col("first_at"))).alias("span_seconds"),
    )


def duplicate_events(ev: DataFrame) -> DataFrame:
    """Idempotency keys held by more than one event, with how many are identical.

    identical_copies = copies minus the number of distinct rows among them,
    comparing every column but raw_payload, the two bags as parsed objects.
    Only keys are shuffled to find the repeated ones; whole rows are compared
    only for those keys, reached by a semi-join.  Both groupings combine a
    key's rows inside each task before the shuffle.
    """
    bags = ("counterparty_metadata", "payment_method_details")
    plain = [c for c in S.CANONICAL_COLUMNS if c not in S.JSON_COLUMNS]
    repeated = (
        ev.groupBy("idempotency_key")
        .agg(F.min("source_squad").alias("source_squad"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = ev.join(repeated.select("idempotency_key"), "idempotency_key", "left_semi")
    distinct_rows = (
        rows.select(*plain, *[parsed_bag(c).alias(c) for c in bags]).distinct()
        .groupBy("idempotency_key").agg(F.count(F.lit(1)).alias("_distinct"))
    )
    return repeated.join(distinct_rows, "idempotency_key").select(
        "idempotency_key", "source_squad", "copies",
        (F.col("copies") - F.col("_distinct")).alias("identical_copies"),
    )


def customer_first_seen(ev: DataFrame) -> DataFrame:
    """First and latest event of each customer in each product, and the order of adoption.

    Of several events at the same time the smallest ``event_id`` is named.
    Products taken up at the same time share their place in the order.
    """
    micros = F.unix_micros("event_timestamp")
    seen = ev.groupBy("customer_id", "payment_type").agg(
        F.min(F.struct(micros.alias("at"), "event_id")).alias("first"),
        F.min(F.struct((-micros).alias("at"), "event_id")).alias("last"),
        F.count(F.lit(1)).alias("events"),
    )
    order = Window.partitionBy("customer_id").orderBy("first.at")  # one row per product
    return seen.select(
        "customer_id", "payment_type",
        F.timestamp_micros("first.at").alias("first_at"), F.col("first.event_id").alias("first_event_id"),
        F.timestamp_micros(-F.col("last.at")).alias("last_at"), F.col("last.event_id").alias("last_event_id"),
        "events", F.rank().over(order).cast("bigint").alias("adoption_order"))


def customer_category_spend(ev: DataFrame) -> DataFrame:
    """Each customer's settled card and bill spending per merchant or biller category.

    The category is the merchant code of a card event and the biller's category
    of a bill; events without one form a group of their own.  ``share_pct`` is
    the part of all the customer's spending, null when that is 0.
    """
    category = F.when(F.col("payment_type") == "card", F.get_json_object("counterparty_metadata", "$.mcc")).otherwise(
        F.get_json_object("counterparty_metadata", "$.biller_category"))
    spent = (
        settled(ev).where(F.col("payment_type").isin("card", "bill_payment"))
        .groupBy("customer_id", "payment_type", category.alias("category"))
        .agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("amount_usd_minor"), F.lit(0)).alias("minor"))
    )
    total = F.sum("minor").over(Window.partitionBy("customer_id"))  # one row per category
    return spent.select("customer_id", "payment_type", "category", "events", usd(F.col("minor")).alias("volume_usd"),
                        F.when(total != 0, 100 * F.col("minor") / total).alias("share_pct"))
