"""Readers of the raw feeds, the legacy store and the rate table.

Feeds are text: every column is read as a nullable string and bound by its
header name, never by position, so ``05`` keeps its zero and a reordered
export still maps correctly.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text, names and order kept."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a feed that arrives as a few large files over the cluster.

    A file with one row group is read by one task, which would run the whole
    feed's parsing on one core.  When the input has fewer partitions than the
    cluster's parallelism it is redistributed round-robin; large inputs,
    which already have many partitions, pass through without a shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def by_day(df: DataFrame, squad: str, tasks: int | None = None, tasks_per_day: int = 1) -> DataFrame:
    """Feed rows grouped by the day that their time text names, and spread over the cluster.

    A raw row is a fraction of the event made of it, so grouping the feed moves far less
    than grouping its events.  The day only decides where a row is mapped: another
    offset from UTC, or text that is no time, puts an event in one more file of its day.

    Adaptive execution finds the number of tasks.  ``tasks`` sets it for streams; a day is
    then dealt to at most ``tasks_per_day`` of them.
    """
    times = [F.nullif(F.col(f"`{c}`"), F.lit("")) for c in S.FEED_TIME_COLUMNS[squad] if c in df.columns]
    day = "".join(["day", *df.columns])  # longer than any column's name
    dated = df.withColumn(day, F.substring(F.coalesce(*times, F.lit("")), 1, 10))
    if tasks:
        part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(tasks_per_day))
        return dated.repartition(tasks, day, part).drop(day)
    return dated.hint("rebalance", day).drop(day)


def scan_raw_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Headered CSV exports, one file or a folder of them, as text columns; empty fields are null, quoted or not.

    Every file is bound by its own header, so files may differ in column order
    and one may lack a column, which is then null.  No type inference; doubled
    quotes inside quoted fields.  A file in which a quoted field holds a line
    break is read by one task, any other is split over tasks.  One pass over the
    plain lines finds the headers and these files; ``multi_line`` states for all
    files whether they hold such fields.
    """
    by_kind: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for uri, header, broken_header, broken in _csv_files(spark, path):
        file = unquote(uri)
        if broken_header:
            header = spark.read.option("multiLine", "true").option("escape", '"').csv(file).first()
        else:
            header = next(csv.reader([header]))
        names = tuple(name or "" for name in header)
        by_kind.setdefault((names, broken if multi_line is None else multi_line), []).append(file)
    if not by_kind:
        raise ValueError(f"no CSV file with a header under {path}")
    parts = [
        spark.read.schema(S.text_schema([name.removeprefix("\ufeff") for name in header])).option("header", "true")
        .option("escape", '"').option("multiLine", str(whole).lower()).option("mode", "PERMISSIVE").csv(same)
        for (header, whole), same in by_kind.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def _csv_files(spark: SparkSession, path: str) -> list[Row]:
    """Each file that is not empty: its path, its first line, and whether this line, or any, ends inside a quoted field."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), place.alias("place"), "value",
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd"))
    # A field that spans lines leaves an odd number of quotes on the first of them.
    return (
        lines.groupBy("file")
        .agg(F.min_by("value", "place"), F.min_by("odd", "place"), F.bool_or("odd"))
        .orderBy("file").collect()
    )


def scan_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A feed exported as a Parquet table, as text columns."""
    return as_text_columns(spark.read.parquet(path))


def scan_legacy(spark: SparkSession, path: str) -> DataFrame:
    """The legacy v1 events of one folder (or file), cast to the v1 schema.

    Files are read with their own schema and cast afterwards: an all-null
    column can be stored without a string type, which a declared schema
    would refuse.
    """
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    present = set(df.columns)
    return df.select(*[
        (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype, _ in S.LEGACY_FIELDS
    ])


def scan_rates(spark: SparkSession, path: str) -> DataFrame:
    """A rate table: ``currency`` and ``rate`` as decimal(17,8)."""
    return spark.read.parquet(path).select(
        F.col("currency").cast("string"), F.col("rate").cast(S.FX_RATE_TYPE)
    )
