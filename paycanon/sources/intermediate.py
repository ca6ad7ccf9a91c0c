"""Intermediate tables of a job, kept on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import shared_work_dir


def write_shared(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    Later steps then read a finished table: a lost executor costs no
    recomputation of what led to it, and the plan starts anew.
    """
    folder = f"{shared_work_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
