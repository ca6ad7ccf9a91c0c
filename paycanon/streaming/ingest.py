"""The ingest job as Structured Streaming queries.

Feeds arrive as files of text rows; each micro-batch is adapted, converted
and checked exactly as the batch job does (the adapters are stateless
projections), with one fixed ingest time.  Two file-sink queries write the
outputs:

* events  -> Parquet partitioned by event_date and payment_type;
* rejects -> JSON lines partitioned by run_ts and squad.

The file sink records every committed batch in the output's
``_spark_metadata`` log and each query records its progress under its own
checkpoint folder, so a query stopped at any point restarts where it left
off: no row is lost and none is written twice.  Readers of the outputs see
only committed files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas as S
from ..operators.adapters import NULL_WITH, Adapter, unify_feeds
from ..operators.contracts import check_contract, route_rows, routed_where
from ..operators.fx import convert_to_usd
from ..plans.jobs import run_label
from ..sources.feeds import by_day
from ..sources.store import COMPILED, with_event_date, write_settings


#: Tasks that may write one day and payment type of a micro-batch.
WRITERS_PER_DAY = 4
#: Tasks for each core that map and write the events of a feed in a micro-batch, so that each can sort its own in memory.
WRITERS_PER_CORE = 8


@dataclass(frozen=True)
class FeedFiles:
    """Where a feed's files arrive: a folder and a file-name pattern."""
    folder: str
    pattern: str = "*.parquet"
    file_format: str = "parquet"


def table_files(spark: SparkSession, path: str) -> FeedFiles:
    """The files of a Parquet table that is either a folder of part files or one file.

    Spark streams folders only, so a single file is taken from its folder by name.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.getFileStatus(hadoop_path).isDirectory():
        return FeedFiles(path)
    folder, name = path.rsplit("/", 1)
    return FeedFiles(folder, name)


def read_feed_stream(spark: SparkSession, files: FeedFiles, columns,
                     max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A feed as an unbounded stream of text rows with a declared schema.

    At most one of the two limits of a micro-batch may be given.  A limit in bytes
    keeps the number of batches low when a feed arrives as many small files.
    """
    reader = spark.readStream.schema(S.text_schema(columns)).option("pathGlobFilter", files.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if files.file_format == "csv":
        # With enforceSchema off, a file whose header has another order is refused, not misread.
        reader = (reader.option("header", "true").option("escape", '"').option("multiLine", "true")
                  .option("enforceSchema", "false"))
    return reader.format(files.file_format).load(files.folder)


def routed_stream(feeds: Mapping[str, DataFrame], rates: DataFrame, ingested_at,
                  adapters: Mapping[str, Adapter] | None = None,
                  spread_partitions: int | None = None) -> DataFrame:
    """Streamed feed rows adapted, converted with the static rate table, checked and routed.

    ``spread_partitions`` redistributes each micro-batch round-robin before
    parsing, for feeds that arrive as a few large files (one task each).
    """
    if spread_partitions:
        feeds = {squad: raw.repartition(spread_partitions) for squad, raw in feeds.items()}
    adapted = unify_feeds(feeds, ingested_at, adapters)
    converted = convert_to_usd(adapted, rates, ingested_at)
    extra = ("adapter_error", "adapter_error_code")
    # The adapters write the bags with to_json of a struct (or a literal "{}").
    checked = check_contract(converted.select(*S.CANONICAL_COLUMNS, *extra), ignore=extra,
                             built_json=S.JSON_COLUMNS, null_with=NULL_WITH if adapters is None else None)
    return route_rows(checked)


def valid_event_stream(routed: DataFrame) -> DataFrame:
    """The canonical events of a routed stream."""
    return routed_where(routed, True).select(*S.CANONICAL_COLUMNS)


@dataclass(frozen=True)
class StreamFolders:
    store: str
    quarantine: str
    checkpoints: str


def start_stream_ingest(feeds: Mapping[str, DataFrame], rates: DataFrame, folders: StreamFolders,
                        ingested_at, available_now: bool = True,
                        processing_time: str | None = None,
                        spread_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the events and rejects queries; returns both handles.

    With ``available_now`` the queries process what has arrived and stop;
    otherwise they run on ``processing_time`` triggers until stopped.
    """
    # Raw rows are grouped by day, so each task writes few partition folders and the wide events stay where they are made.
    cores = spread_partitions or rates.sparkSession.sparkContext.defaultParallelism
    grouped = {squad: by_day(raw, squad, cores * WRITERS_PER_CORE, WRITERS_PER_DAY) for squad, raw in feeds.items()}
    events = with_event_date(valid_event_stream(routed_stream(grouped, rates, ingested_at)))
    rejects = routed_where(routed_stream(feeds, rates, ingested_at, spread_partitions=spread_partitions), False).select(
        F.lit(run_label(ingested_at)).alias("run_ts"),
        F.col("source_squad").alias("squad"),
        F.col("raw_payload").alias("raw"),
        "error", "error_stage", "error_codes",
    )

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "30 seconds")

    with write_settings(rates.sparkSession, COMPILED):  # a query keeps the settings it was started with
        q_events = trigger(
            events.writeStream.format("parquet")
            .option("checkpointLocation", f"{folders.checkpoints}/events")
            .partitionBy(*S.STORE_PARTITION_COLUMNS)
            .outputMode("append")
        ).start(folders.store)
    q_rejects = trigger(
        rejects.writeStream.format("json")
        .option("checkpointLocation", f"{folders.checkpoints}/rejects")
        .partitionBy("run_ts", "squad")
        .outputMode("append")
    ).start(folders.quarantine)
    return [q_events, q_rejects]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
