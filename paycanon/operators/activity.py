"""Active customers of any date range, from small daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2 ** SKETCH_BITS registers (4 KB); its standard error is then about 1.6 percent,
#: and counts up to some hundred customers are exact but for rare hash collisions.
SKETCH_BITS = 12
EVERY_SQUAD = "all"


def summarize_customers(ev: DataFrame) -> DataFrame:
    """One mergeable sketch of the customers of each ``event_date`` and ``source_squad``.

    Sketches of the same day can be stored side by side: those of late or repeated events are
    appended, and what was counted before is not counted twice.
    """
    # Hashed first, as a sketch would ignore an empty customer id.
    customer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return ev.groupBy("event_date", "source_squad").agg(F.hll_sketch_agg(customer, SKETCH_BITS).alias("customers"))


def active_customers(summaries: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct customers in the last ``days`` up to each date with events.

    One row for each date and squad that has a summary, and one for each date and all squads
    together.  A summary is handed on to each later date whose ranges it belongs to; sketches are
    merged before and after the shuffle.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age")
    handed_on = summaries.select("event_date", "customers", F.explode(F.array("source_squad", F.lit(EVERY_SQUAD))).alias("source_squad")).select(
        "*", age).withColumn("event_date", F.date_add("event_date", F.col("age")))
    merged = handed_on.groupBy("event_date", "source_squad").agg(F.min("age").alias("newest"), *[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"customers_{n}d") for n in days])
    return merged.where("newest = 0").drop("newest")
