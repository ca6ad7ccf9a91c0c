"""The canonical store, the quarantine table and the migrated table.

* Canonical store: Parquet partitioned by ``event_date`` and
  ``payment_type``, replaced as a whole by each ingest run.
* Quarantine: JSON lines partitioned by ``run_ts`` and ``squad``; a run
  replaces only its own partitions, earlier runs stay, and a squad with no
  rejects writes nothing.
* Migrated table: unpartitioned Parquet, written apart from its source.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas as S
from ..session import shared_work_dir

# Rows per output file; keeps files of a very large day bounded.
MAX_RECORDS_PER_FILE = 2_000_000

#: How much a task reads of rows that it sorts and writes itself: some 200,000 events, so that the sort fits in memory.
PLACED_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB", "spark.sql.files.maxPartitionBytes": "16MB"}


#: Spark splits generated code above this size into methods that the JVM compiles; larger ones it only interprets.
#: Mapping a feed to whole events makes such code.
COMPILED = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def write_settings(spark: SparkSession, more: Mapping[str, str] | None = None):
    """Write timestamps as INT64 micros, so later reads can push filters down, with ``more`` settings for this write."""
    wanted = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"} | dict(more or {})
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a finished table in the shared work folder, for results that several steps read."""
    folder = f"{shared_work_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    with write_settings(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_event_date(events: DataFrame) -> DataFrame:
    """The 27 canonical columns plus the UTC date of event_timestamp."""
    return events.select(*S.CANONICAL_COLUMNS, F.to_date("event_timestamp").alias("event_date"))


def write_canonical(events: DataFrame, root: str, placed: bool = False) -> None:
    """Replace the whole store at ``root`` with ``events``.

    ``placed`` says that events of a day already lie together, as in another store or
    in feeds grouped by ``sources.feeds.by_day``; the wide events are then not moved again.
    """
    _write_store(events, root, "overwrite", "static", placed)


def append_canonical(events: DataFrame, root: str) -> None:
    """Add ``events`` to the store at ``root``."""
    _write_store(events, root, "append", "static")


def replace_partitions(events: DataFrame, root: str, placed: bool = False) -> None:
    """Replace just the days and payment types that ``events`` hold; all others stay as they are."""
    _write_store(events, root, "overwrite", "dynamic", placed)


def empty_partition(spark: SparkSession, root: str, event_date, payment_type: str) -> None:
    """Leave no event in one partition of the store."""
    columns = [f for f in S.STORE_SCHEMA.fields if f.name not in S.STORE_PARTITION_COLUMNS]
    spark.createDataFrame([], StructType(columns)).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/event_date={event_date}/payment_type={payment_type}")


def _write_store(events: DataFrame, root: str, mode: str, overwrite: str, placed: bool = False) -> None:
    """Write ``events`` partitioned by day and payment type.

    Unless they are ``placed``, rows are rebalanced on the partition columns, so each task writes few
    partition folders, while adaptive execution splits a very large day into
    several tasks instead of sending it to one.  Sorting by event time inside
    a file gives tight min/max statistics for time filters.
    """
    spark = events.sparkSession
    dated = with_event_date(events)
    out = (
        (dated if placed else dated.hint("rebalance", *S.STORE_PARTITION_COLUMNS))
        .sortWithinPartitions(*S.STORE_PARTITION_COLUMNS, "event_timestamp")
    )
    with write_settings(spark, COMPILED | (PLACED_SETTINGS if placed else {})):
        (out.write.mode(mode)
            .option("partitionOverwriteMode", overwrite)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("compression", "zstd")
            .partitionBy(*S.STORE_PARTITION_COLUMNS)
            .parquet(root))


def scan_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of the store, in canonical column order plus event_date."""
    df = spark.read.schema(S.STORE_SCHEMA).parquet(root)
    return df.select(*S.CANONICAL_COLUMNS, "event_date")


def write_quarantine(rejects: DataFrame, root: str, label: str) -> None:
    """Write the rejects of the run ``label`` under ``root/run_ts=<label>/squad=...``.

    The run's folder is replaced as a whole, so a rerun with the same label
    leaves no reject of a row that has been mended since.  Other runs stay.
    """
    out = rejects.select(*[c for c in S.QUARANTINE_COLUMNS if c != "run_ts"]).hint("rebalance", "squad")
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("squad")
        .json(f"{root.rstrip('/')}/run_ts={label}"))


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All rejected rows under ``root``; empty when nothing was written yet."""
    try:
        df = spark.read.schema(S.QUARANTINE_SCHEMA).json(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], S.QUARANTINE_SCHEMA)
    return df.select(*S.QUARANTINE_COLUMNS)


def scan_quarantine_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows kept as ``root/<run>/<squad>.json`` files of JSON arrays.

    This is the layout of one JSON array of ``{raw, error}`` objects per run
    and squad; the run label and squad come from each file's path.  Rows
    come back in the quarantine table's columns, ``raw`` as JSON text.
    """
    try:
        df = (spark.read.option("multiLine", "true")
              .schema("raw map<string,string>, error string")
              .json(f"{root.rstrip('/')}/*/*.json"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], S.QUARANTINE_SCHEMA).select(*S.QUARANTINE_COLUMNS)
    path = F.col("_metadata.file_path")
    layout = r"/([^/]+)/([^/]+)\.json$"
    return df.select(
        F.regexp_extract(path, layout, 1).alias("run_ts"),
        F.regexp_extract(path, layout, 2).alias("squad"),
        F.to_json("raw").alias("raw"),
        "error",
        F.lit(None).cast("string").alias("error_stage"),
        F.lit(None).cast("array<string>").alias("error_codes"),
    )


def write_migrated(events: DataFrame, path: str) -> None:
    """Write upgraded events unpartitioned, without event_date."""
    with write_settings(events.sparkSession):
        (events.select(*S.CANONICAL_COLUMNS).write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))


def scan_migrated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.CANONICAL_SCHEMA).parquet(path).select(*S.CANONICAL_COLUMNS)
