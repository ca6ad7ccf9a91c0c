"""Token ids on disk as compressed bit or byte planes with a chunk index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from paycanon.llm.encoders import ENCODED_BYTES, wordwise_encoder
from paycanon.llm.word_arrays import slices

#: Ids transposed and compressed together.
CHUNK_IDS = 1 << 16
#: A row of the file is closed once it holds so many ids; it always holds whole documents.
ROW_IDS = 1 << 19

_FORMAT = ("shard int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
           "planes int, chunk_ids int, plane_ends array<long>, data binary")


def write_token_planes(documents: DataFrame, tokenizer: str, folder: str, end_id: int, planes: str = "byte") -> None:
    """Encode every text and write the ids to ``folder`` in ascending order of ``doc_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer``
    is the path of a tokenizer file that drops white space, present on every machine.
    ``end_id`` closes each document, so null and empty texts have one id.  Rows without a
    ``doc_id`` come first, repeated ones follow each other, ordered by text.

    The format is a Parquet table: Spark commits it whole, on any storage.  Each row holds
    the ids of some whole documents, cut into chunks of ``CHUNK_IDS`` (the last is shorter).
    A chunk's ids, as 32-bit integers, are transposed into 4 byte or 32 bit planes, each
    compressed with zstandard and laid end to end in ``data``.  ``plane_ends`` is the chunk
    index: plane ``p`` of chunk ``c`` ends at entry ``c * planes + p``.  ``first_id`` counts
    the ids before the row in its ``shard``; shards follow each other in ``doc_id`` order.
    """
    width = {"byte": 4, "bit": 32}[planes]
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_packer(tokenizer, end_id, width), _FORMAT)
        .write.parquet(folder)
    )


def read_token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    rows = spark.read.schema(_FORMAT).parquet(folder)
    # One row for each writing task, so the running sum is over a few thousand rows at most.
    shards = rows.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        (F.col("base") + F.col("first_id")).alias("first_id"), "doc_ids", "doc_sizes", "planes", "chunk_ids", "plane_ends", "data",
    ).mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids binary")


def transpose(ids: np.ndarray, planes: int) -> np.ndarray:
    """The ids' byte planes (4) or bit planes (32), lowest byte first, one row each."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == 4:
        return np.ascontiguousarray(octets.T)
    return np.packbits(np.unpackbits(octets, axis=1).T, axis=1)


def restore(rows: np.ndarray, n: int) -> np.ndarray:
    """The inverse of ``transpose`` for ``n`` ids."""
    if len(rows) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1).T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _packer(tokenizer: str, end_id: int, planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, compress = wordwise_encoder(tokenizer), zstandard.ZstdCompressor(level=3).compress
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            blobs = [compress(plane.tobytes()) for k in range(0, len(ids), CHUNK_IDS)
                     for plane in transpose(ids[k:k + CHUNK_IDS], planes)]
            row = {"shard": shard, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids,
                   "doc_sizes": np.concatenate(sizes), "planes": planes, "chunk_ids": CHUNK_IDS,
                   "plane_ends": np.cumsum([len(b) for b in blobs]), "data": b"".join(blobs)}
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int32(),
                     pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for start, end in slices(batch.column(1), ENCODED_BYTES):
                ids, counts = encoder.encode(batch.column(1).slice(start, end - start))
                parts.append(np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32))
                sizes.append(counts + 1)
                doc_ids += batch.column(0).slice(start, end - start).to_pylist()
                held += len(parts[-1])
                if held >= ROW_IDS:
                    yield close()
                    first, held, doc_ids, sizes, parts = first + held, 0, [], [], []
        if parts:
            yield close()

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            sizes = row["doc_sizes"].values.to_numpy()
            data, ends = memoryview(row["data"].as_buffer()), [0, *row["plane_ends"].values.to_pylist()]
            planes, width, left = row["planes"].as_py(), row["chunk_ids"].as_py(), int(sizes.sum())
            chunks = []
            for at in range(0, len(ends) - 1, planes):
                raw = [np.frombuffer(decompress(data[ends[p]:ends[p + 1]]), dtype=np.uint8) for p in range(at, at + planes)]
                chunks.append(restore(np.vstack(raw), min(width, left)))
                left -= len(chunks[-1])
            before = np.concatenate(([0], np.cumsum(sizes)))
            ids = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((before * 4).astype(np.int32)), pa.py_buffer(np.concatenate(chunks))])
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(row["first_id"].as_py() + before[:-1]), pa.array(sizes), ids],
                names=["doc_id", "start", "n_tokens", "ids"])
