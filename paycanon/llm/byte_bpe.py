"""Byte-level BPE ids of whole texts, and texts from ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycanon.llm.merge_transducer import transducer
from paycanon.llm.word_arrays import slices

#: How texts are cut before encoding: contractions, then words, numbers and marks with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces kept by one worker (about 60 MB), and the longest of these in characters.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 300_000, 40


def encode_texts(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text as column ``ids``: unsigned 32-bit integers, little-endian, in a row.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks`` is the path
    of a rank file (lines of base64 token and rank), present on every machine.  Each match of
    ``pattern`` is encoded by itself; what no match covers is left out.  A null text counts as
    empty and has no ids.  Returns ``doc_id``, ``n_tokens`` and ``ids``, one row per input row.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary"
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_encoder(ranks, pattern), schema)


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add the column ``text`` to rows with ``ids`` as `encode_texts` gives them.

    Bytes that form no character become U+FFFD.  Null ids give an empty text.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop("text").schema)
    return encoded.drop("text").mapInArrow(_decoder(ranks), f"{schema}, text string")


class _Pieces:
    """The ids of pieces; new ones are encoded together."""

    def __init__(self, ranks: str):
        self._encode_all = transducer(ranks).encode_all
        self._ids: dict[str, bytes] = {}

    def of_texts(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        known = self._ids
        new = list({p for pieces in texts for p in pieces if p not in known})
        known.update(zip(new, self._encode_all([p.encode() for p in new])))
        found = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        else:
            for p in new:
                if len(p) > REMEMBERED_LENGTH:
                    del known[p]
        return found


@lru_cache(maxsize=2)
def _pieces(ranks: str) -> _Pieces:
    return _Pieces(ranks)


def _encoder(ranks: str, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, ids_of = regex.compile(pattern).findall, _pieces(ranks).of_texts
        for batch in batches:
            for start, end in slices(batch.column("text")):
                some = batch.slice(start, end - start)
                found = ids_of([split(text) for text in some.column("text").to_pylist()])
                counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(counts), pa.array(found, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return run


def _decoder(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(ranks).decode
        for batch in batches:
            for start, end in slices(batch.column("ids")):
                some = batch.slice(start, end - start)
                texts = ["".join(decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in some.column("ids")]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=[*some.schema.names, "text"])

    return run
