"""Views that measure a period or a moment against what came before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRIFT_FIELDS = ("status", "event_type", "currency")
#: Half the summed change of shares beyond which a week is reported, in tenths.
DRIFT_ALARM_TENTHS = 1
#: Earlier run dates that a day's rejects are measured against, and how many deviations are unusual.
BASELINE_DATES, SPIKE_DEVIATIONS = 14, 5


def card_velocity(ev: DataFrame, hours: int = 24) -> DataFrame:
    """How often and for how much each customer tried to pay by card in the ``hours`` up to each attempt.

    An attempt is a customer, correlation id and time of initiation; its value is the largest
    USD amount among its events, 0 without one.  The window is open at its older end.

    Attempts are dealt by customer and stretch of ``hours``, and each also goes to the next
    stretch, where it counts until ``hours`` after it.  So a customer with very many attempts is worked
    on by many tasks, and none of them sorts more than two stretches.  Every task keeps running totals,
    to which an attempt is added at its time and from which it is taken when it is too old.
    """
    width = hours * 3_600_000_000
    attempts = ev.where(F.col("payment_type") == "card").groupBy("customer_id", "correlation_id", "initiated_at").agg(
        F.coalesce(F.max("amount_usd_minor"), F.lit(0)).alias("value"))
    at = F.unix_micros("initiated_at")

    def change(stretches_later: int, delay: int, sign: int) -> Column:
        return F.struct((F.floor(at / F.lit(width)) + stretches_later).alias("stretch"), (at + delay).alias("at"), F.lit(sign).alias("sign"),
                        F.lit(stretches_later == 0).alias("own"))

    changes = attempts.select("*", F.inline(F.array(change(0, 0, 1), change(1, 0, 1), change(1, width, -1))))
    so_far = Window.partitionBy("customer_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.withColumns({"attempts_24h": F.sum("sign").over(so_far), "usd_minor_24h": F.sum(F.col("sign") * F.col("value")).over(so_far)})
        .where("own").select("customer_id", "correlation_id", "initiated_at", "attempts_24h", "usd_minor_24h")
    )


def vocabulary_drift(ev: DataFrame) -> DataFrame:
    """How far each squad's statuses, event types and currencies moved from its last week with events.

    ``drift`` is half the summed change of the values' shares: 0 for equal shares, 1 for no common
    value, null in the first week.  ``new_values`` are values that the squad never had before.
    ``alarm`` is decided on exact fractions.  Weeks start on Monday.
    """
    week = F.to_date(F.date_trunc("week", F.col("event_date").cast("timestamp")))
    together = ev.groupBy("source_squad", week.alias("week_start"), *DRIFT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    field = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in DRIFT_FIELDS]))
    counts = together.select("source_squad", "week_start", "n", field.alias("f")).groupBy(
        "source_squad", "f.field", "week_start", "f.value").agg(F.sum("n").alias("n"))
    key = ["source_squad", "field"]
    in_order = Window.partitionBy(*key).orderBy("week_start")
    weeks = counts.groupBy(*key, "week_start").agg(F.sum("n").alias("events")).withColumns({
        "events_before": F.lag("events").over(in_order), "next_week": F.lead("week_start").over(in_order)})
    placed = counts.join(weeks.select(*key, "week_start", "next_week"), [*key, "week_start"])
    # Each count stands in its own week and, as what was there before, in the next one.
    both = placed.select(*key, "week_start", "value", "n", F.lit(0).alias("before")).unionByName(
        placed.where("next_week IS NOT NULL").select(*key, F.col("next_week").alias("week_start"), "value", F.lit(0).alias("n"), F.col("n").alias("before")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    moved = (
        both.groupBy(*key, "week_start", "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
        .join(weeks, [*key, "week_start"])
        .groupBy(*key, "week_start", "events", "events_before")
        .agg(F.sum(F.abs(exact("n") * exact("events_before") - exact("before") * exact("events"))).alias("moved"))
    )
    first = counts.groupBy(*key, "value").agg(F.min("week_start").alias("week_start"))
    new = first.groupBy(*key, "week_start").agg(F.sort_array(F.collect_set("value")).alias("new"))
    known = F.col("events_before").isNotNull()
    whole = exact("events") * exact("events_before") * 2
    return moved.join(new, [*key, "week_start"], "left").withColumn(
        "new_values", F.when(known & F.col("new").isNotNull(), F.col("new")).otherwise(F.array().cast("array<string>"))).select(
        *key, "week_start", "events", (F.col("moved").cast("double") / whole.cast("double")).alias("drift"), "new_values",
        (known & ((F.col("moved") * 10 > whole * DRIFT_ALARM_TENTHS) | (F.size("new_values") > 0))).alias("alarm"))


def quarantine_spikes(q: DataFrame) -> DataFrame:
    """Days on which a squad had far more rows rejected than on the run dates before.

    The baseline is the median of up to 14 earlier run dates, the deviation the median distance
    from it; both withstand single bad days.  A date on which only other squads had rejects
    counts as 0.  A few rows per date are windowed, not the rejected rows.
    """
    counts = q.groupBy(F.substring("run_ts", 1, 10).alias("run_date"), "squad").agg(F.count(F.lit(1)).alias("n"))
    squads = counts.agg(F.collect_set("squad")).scalar()  # a few names
    grid = counts.select("run_date").distinct().select("run_date", F.explode(squads).alias("squad"))
    before = Window.partitionBy("squad").orderBy("run_date").rowsBetween(-BASELINE_DATES, -1)
    daily = grid.join(counts, ["run_date", "squad"], "left").select("run_date", "squad", F.coalesce("n", F.lit(0)).alias("rejected"))
    measured = daily.withColumn("earlier", F.collect_list("rejected").over(before)).withColumn("baseline", _median(F.col("earlier")))
    distances = F.transform("earlier", lambda n: F.abs(n - F.col("baseline")))
    return measured.withColumn("deviation", _median(distances)).select(
        "run_date", "squad", "rejected", "baseline", "deviation",
        F.coalesce(F.col("rejected") > F.col("baseline") + SPIKE_DEVIATIONS * F.greatest("deviation", F.lit(1.0)), F.lit(False)).alias("spike"))


def _median(values: Column) -> Column:
    """Median of a short array, null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = [F.get(ordered, F.floor(x / 2).cast("int")) for x in (n - 1, n)]
    return F.when(n > 0, (middle[0] + middle[1]) / F.lit(2.0))
