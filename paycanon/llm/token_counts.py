"""Token counts of documents, kept in a cache by content and tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycanon.llm.tables import with_small_side, write_shared
from paycanon.llm.word_arrays import slices

_CACHE = "digest binary, n_tokens long"


def count_tokens(documents: DataFrame, model: str, cache: str) -> DataFrame:
    """Count the SentencePiece tokens of every text, encoding only content not seen before.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model`` is
    the path of a SentencePiece model, present on every machine.  ``cache`` is a folder on
    shared storage that this job reads and appends to; it need not exist.  Returns one row
    per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin and end
    tokens.

    Contents are told apart by their SHA-256, tokenizers by that of the model file, so a
    count is never taken from another version.  A null text counts as the empty one; any
    further normalisation could change the count.  Repeated content is encoded once.
    """
    spark = documents.sparkSession
    with open(model, "rb") as f:
        folder = f"{cache.rstrip('/')}/{hashlib.file_digest(f, 'sha256').hexdigest()}"
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    keys = write_shared(
        documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")), "digests")
    wanted = keys.groupBy("digest").agg(F.min("doc_id").alias("wanted"))
    misses = write_shared(wanted.join(_stored(spark, folder), "digest", "left_anti").select("wanted"), "misses")
    n = misses.count()
    if n:
        (
            documents.join(with_small_side(misses, n), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
            .select(digest.alias("digest"), text.alias("text"))
            .mapInArrow(_counter(model), _CACHE).write.mode("append").parquet(folder)
        )
    return keys.join(_stored(spark, folder), "digest").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The cached counts, one for each content; jobs that ran side by side may both have added it."""
    try:
        found = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        found = spark.createDataFrame([], _CACHE)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


@lru_cache(maxsize=2)
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def _counter(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            for start, end in slices(batch.column(1)):
                counts += map(len, _processor(model).encode(batch.column(1).slice(start, end - start).to_pylist(), num_threads=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(counts, dtype=np.int64))], names=["digest", "n_tokens"])

    return run
