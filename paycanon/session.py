"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "paycanon", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured as the jobs expect (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Generated methods above 8000 bytes of bytecode are never JIT-compiled
        # by HotSpot; the adapters' wide projections fall back to split code.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_session_settings(spark)
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Pin what results depend on: UTC dates and micro-second Parquet times.

    Event dates, week starts and day filters are UTC by definition, so the
    session zone must be UTC.  TIMESTAMP_MICROS lets Parquet readers push
    time filters down, which INT96 does not.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream progress.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local session without one gets
    a fresh private folder, which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "written tables and stream progress are kept there"
        )
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="paycanon-")
        sc.setCheckpointDir(folder)
        _LOCAL_WORK_DIRS[key] = folder
    return _LOCAL_WORK_DIRS[key]
