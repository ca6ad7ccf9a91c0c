"""Pack documents into training sequences, best fit first, keeping conflicting ones apart."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycanon.llm.encoders import ENCODED_BYTES, wordwise_encoder
from paycanon.llm.word_arrays import slices

#: Documents packed together; more fill sequences slightly better and take longer.
GROUP_DOCUMENTS = 4096


def token_lengths(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with its text replaced by ``n_tokens``, the token count with one end token.

    The last column must be ``text``; null and empty texts have only the end token.
    """
    others = documents.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(len(others)), []
            for start, end in slices(texts, ENCODED_BYTES):
                counts += (wordwise_encoder(tokenizer).encode(texts.slice(start, end - start))[1] + 1).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*others, "n_tokens"])

    return documents.mapInArrow(run, documents.select(*others, F.lit(0).cast("long").alias("n_tokens")).schema)


def pack_sequences(lengths: DataFrame, capacity: int, apart: Sequence[str] = ("source", "cluster")) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``lengths`` needs ``doc_id``, ``n_tokens`` and the columns named in ``apart``.  Two
    documents that agree in one of these never share a sequence; nulls agree with nothing.
    A document longer than a sequence is cut: it fills whole sequences of its own and its
    rest is placed like a short document.  Null, zero and negative lengths take no room but
    are placed too.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``sequence_id``, ``start`` (place in the sequence) and ``length``.

    Rows are dealt evenly whatever their columns hold, and packed in groups of
    ``GROUP_DOCUMENTS``, longest first.  Open sequences are ordered by the room left and
    carry a bitmap of the sources and clusters in them; the search starts at the tightest
    one with enough room and goes on to the next until none of the document's bits is set.
    """
    keys = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.lit(k), F.col(f"`{c}`"))) for k, c in enumerate(apart)]
    partitions = int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lengths.select("doc_id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("n_tokens"),
                       F.array_compact(F.array(*keys)).cast("array<long>").alias("keys"))
        .repartition(partitions).sortWithinPartitions("doc_id", "n_tokens")  # reruns then pack alike
        .mapInArrow(_packer(capacity), "doc_id long, piece int, sequence_id long, start int, length int")
    )


def _packer(capacity: int):
    names = ["doc_id", "piece", "sequence_id", "start", "length"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal first
            placed, sequences = best_fit(rows, capacity)
            columns = list(zip(*placed)) or [()] * 5
            columns[2] = [first + s for s in columns[2]]
            first += sequences
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            waiting += zip(*(column.to_pylist() for column in batch.columns))
            while len(waiting) >= GROUP_DOCUMENTS:
                yield pack(waiting[:GROUP_DOCUMENTS])
                del waiting[:GROUP_DOCUMENTS]
        if waiting:
            yield pack(waiting)

    return run


def best_fit(rows: list[tuple[int | None, int, list[int]]], capacity: int) -> tuple[list[tuple], int]:
    """Place ``(doc_id, tokens, keys)`` rows; returns the pieces and the number of sequences."""
    shared = [k for k, n in Counter(k for _, _, keys in rows for k in set(keys)).items() if n > 1]
    bits = {k: 1 << i for i, k in enumerate(shared)}
    placed, rests, sequences = [], [], 0
    for doc, tokens, keys in rows:
        whole, rest = divmod(tokens, capacity)
        for piece in range(whole):
            placed.append((doc, piece, sequences, 0, capacity))
            sequences += 1
        if rest or not whole:
            rests.append((rest, whole, doc, sum(bits.get(k, 0) for k in set(keys))))
    rests.sort(key=lambda r: -r[0])
    open_by_room: list[tuple[int, int]] = []  # (room left, sequence)
    held: dict[int, int] = {}
    for length, piece, doc, mask in rests:
        at = bisect_left(open_by_room, (length, -1))
        while at < len(open_by_room) and held[open_by_room[at][1]] & mask:
            at += 1
        if at < len(open_by_room):
            room, sequence = open_by_room.pop(at)
        else:
            room, sequence = capacity, sequences
            sequences += 1
        placed.append((doc, piece, sequence, capacity - room, length))
        held[sequence] = held.get(sequence, 0) | mask
        insort(open_by_room, (room - length, sequence))
    return placed, sequences
