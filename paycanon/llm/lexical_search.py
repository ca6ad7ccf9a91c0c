"""Ranked search for many items at once, by scanning the texts for all their terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paycanon.llm.word_arrays import slices

#: Bytes of item texts searched for in one scan; their automaton is sent to every executor (some ten times as large).
ITEM_BYTES = 4 << 20
#: Most scores of documents for items worked out at a time.
SCORES = 1 << 21
#: Letters and digits, and all bytes of other alphabets; anything else parts terms.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stand for "documents with terms" and "all terms" among the counted terms.
_DOCUMENTS, _TERMS = -1, -2


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item by weighted term frequency.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; documents
    without a term of the item are left out, and equal scores are ordered by ``doc_id``, null last.

    A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, where ``df`` of the ``N`` documents
    with terms hold it.  It adds ``w * (1e9 tf div (1000 tf + 12 m))`` to the score, as often as it
    stands in the item; ``m`` is 100 for a document of average length, 75 of which do not depend
    on the length.

    No index is made.  One automaton finds the terms of all items, each guarded by a boundary on
    both sides, while the texts are read: once for the counts, once for the scores.  Each task
    keeps the best ``k`` for each item.  Items of more than ``ITEM_BYTES`` are searched for in
    several rounds.  Rows of ``items`` that are alike count once; further texts under one
    ``item_id`` are added to its terms.  Null texts have no terms.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type, doc_type = (df.schema[c].dataType.simpleString() for df, c in ((items, "item_id"), (documents, "doc_id")))
    schema = f"item_id {id_type}, doc_id {doc_type}, score long"
    found = spark.createDataFrame([], schema)
    for group in _groups(items):
        terms = spark.sparkContext.broadcast(_Terms(group))
        counted = texts.mapInArrow(_counter(terms), "term long, n long").groupBy("term").agg(F.sum("n"))
        counts = dict(map(tuple, counted.collect()))  # a row for each term of the items at most
        if counts.get(_DOCUMENTS):
            found = found.union(texts.mapInArrow(_scorer(terms, counts, k, items), schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _groups(items: DataFrame) -> Iterator[dict]:
    """The terms of each item with their repeats, in groups of bounded size."""
    rows = items.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    group: dict = {}
    size = 0
    for item, text in rows.toLocalIterator():
        if size + len(text) > ITEM_BYTES and group and item not in group:
            yield group
            group, size = {}, 0
        group.setdefault(item, Counter()).update(text.encode().translate(_BYTES).split())
        size += len(text)
    if group:
        yield group


class _Terms:
    """An automaton of all terms, and the items that hold each of them."""

    def __init__(self, items: dict):
        self.items = list(items)
        number: dict[bytes, int] = {}
        held = [(number.setdefault(t, len(number)), i, n) for i, terms in enumerate(items.values()) for t, n in terms.items()]
        held.sort()
        term, self.item, self.times = np.array(held, dtype=np.int64).reshape(-1, 3).T
        self.begins = np.searchsorted(term, np.arange(len(number) + 1))
        self.automaton = ahocorasick.Automaton()
        for t, k in number.items():
            self.automaton.add_word(f" {t.decode('latin-1')} ", k)
        self.automaton.make_automaton()

    def __len__(self) -> int:
        return len(self.begins) - 1

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has; and text, term and frequency of the items' terms in them."""
        line = b" ".join([b"", *texts, b""]).translate(_BYTES)
        ends = np.cumsum([len(t) + 1 for t in texts])
        spaces = np.frombuffer(line, dtype=np.uint8) == 32
        begun = np.concatenate(([0], np.cumsum(spaces[:-1] & ~spaces[1:])))
        sizes = np.diff(begun[ends], prepend=0)
        if not len(self):
            return sizes, *np.zeros((3, 0), dtype=np.int64)
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(line.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
        pairs, tf = np.unique(np.searchsorted(ends, hits[:, 0]) * len(self) + hits[:, 1], return_counts=True)
        return sizes, *np.divmod(pairs, len(self)), tf

    def add_up(self, text: np.ndarray, term: np.ndarray, worth: np.ndarray, texts: int) -> np.ndarray:
        """Sums of what the terms in each text are worth to each item."""
        holders = self.begins[term + 1] - self.begins[term]
        before = np.cumsum(holders) - holders
        held = np.repeat(self.begins[term] - before, holders) + np.arange(holders.sum())
        sums = np.zeros(texts * len(self.items), dtype=np.int64)
        np.add.at(sums, np.repeat(text * len(self.items), holders) + self.item[held], np.repeat(worth, holders) * self.times[held])
        return sums.reshape(texts, -1)


def _scans(terms: _Terms, texts: pa.Array) -> Iterator[tuple]:
    rows = max(1, SCORES // len(terms.items))
    for first, last in slices(texts):
        for start in range(first, last, rows):
            some = texts.slice(start, min(rows, last - start))
            yield start, start + len(some), *terms.scan(some.cast(pa.binary()).to_pylist())


def _counter(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        df, documents, total = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for _, _, sizes, _, term, _ in _scans(terms, batch.column("text")):
                df += np.bincount(term, minlength=len(terms))
                documents += int(np.count_nonzero(sizes))
                total += int(sizes.sum())
        names = np.append(np.flatnonzero(df), [_DOCUMENTS, _TERMS])
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.append(df[df > 0], [documents, total]))], names=["term", "n"])

    return run


def _scorer(shared: Broadcast, counts: dict[int, int], k: int, items: DataFrame):
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    n_documents, n_terms = counts[_DOCUMENTS], counts[_TERMS]
    weights = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in counts.items() if t >= 0}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        weight = np.zeros(len(terms), dtype=np.int64)
        weight[list(weights)] = list(weights.values())
        best: list[list[tuple]] = [[] for _ in terms.items]  # for each item: (-score, whether the id is null, id)
        least = np.zeros(len(best), dtype=np.int64)
        doc_type = None
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            ids, doc_type = batch.column("doc_id"), batch.schema.field("doc_id").type
            for start, end, sizes, text, term, tf in _scans(terms, batch.column("text")):
                length = 75 + 25 * sizes * n_documents // n_terms
                worth = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[text]))
                scores = terms.add_up(text, term, worth, end - start)
                # equal scores stay in the order of ids, so the first k hold all that can matter
                first = np.argsort(-scores, axis=0, kind="stable")[:k]
                found = np.take_along_axis(scores, first, axis=0)
                for row, item in np.argwhere((found > 0) & (found >= least)):
                    i = ids[start + int(first[row, item])].as_py()
                    best[item].append((-int(found[row, item]), i is None, i))
                for item in np.flatnonzero(((found > 0) & (found >= least)).any(axis=0)):
                    best[item] = sorted(best[item], key=lambda x: x[:2] if x[1] else x)[:k]
                    if len(best[item]) == k:
                        least[item] = -best[item][-1][0]
        if doc_type is not None:
            item, doc, score = zip(*((terms.items[n], i, -s) for n, rows in enumerate(best) for s, _, i in rows)) if any(best) else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(item, item_type), pa.array(doc, doc_type), pa.array(score, pa.int64())],
                                             names=["item_id", "doc_id", "score"])

    return run
