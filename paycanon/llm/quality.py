"""A quality classifier: an additive model with pairwise interactions over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycanon.llm.tables import with_small_side, write_shared
from paycanon.llm.word_arrays import slices, word_hashes

FEATURES = (
    "log_words", "mean_word_bytes", "upper_share", "digit_share", "symbol_share", "bar_share", "exclamation_share",
    "full_stop_share", "comma_share", "line_share", "repeated_word_share", "distinct_word_share", "top_word_share",
)
#: Documents scored at or above this are predicted good.
KEEP_SCORE = 0.3
#: Labelled documents the model is fitted on at most; they are chosen by a hash of their id.
TRAINING_ROWS = 30_000
BINS, ROUNDS, RATE, PAIRS = 32, 150, 0.2, 6

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KINDS = np.zeros(256, dtype=np.uint8)  # one kind for each byte that a share counts
for _kind, _bytes in enumerate((range(65, 91), range(48, 58), b"#$%&*+<=>@[\\]^_`{}~", b"|", b"!", b".", b",", b"\n"), 1):
    _KINDS[list(_bytes)] = _kind


class Model(NamedTuple):
    """Lookup tables over feature bins; a score is the logistic function of the sum of their entries."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray


def features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every whole text, as an array; a null text counts as an empty one."""
    return documents.select("doc_id", "text").mapInArrow(
        _measure, documents.select("doc_id", F.array(F.lit(0.0)).alias("features")).schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document for quality, after learning from labelled ones.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``
    (1 good, 0 bad; others are ignored); other columns of both are ignored.  Only text
    statistics enter a score.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``KEEP_SCORE``).  Held-out
    labels are not learned from.  Without labels of both kinds every score is the share of
    good ones, or 1 if there are none at all.
    """
    measured = write_shared(features(documents), "text-features")
    return measured.mapInArrow(
        _scorer(train(measured, labels, max_rows)),
        measured.select("doc_id", F.lit(0.0).alias("score")).schema,
    ).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``documents`` without those predicted bad; rows without a ``doc_id`` stay."""
    bad = write_shared(score_quality(documents, labels, max_rows).where("predicted = 0").select("doc_id").distinct(), "rejected")
    return documents.join(with_small_side(bad, bad.count()), "doc_id", "left_anti").select(documents.columns)


def train(measured: DataFrame, labels: DataFrame, max_rows: int) -> Model:
    """Fit a model on at most ``max_rows`` labelled rows outside the held-out fifth."""
    known = labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    rows = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("features", "quality").toPandas()
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy(dtype=float))


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost shallow trees over one feature after another, then over the pairs that still explain most."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for column in x.T]
    tables, pair_tables = np.zeros((x.shape[1], BINS)), np.zeros((PAIRS, BINS, BINS))
    share = y.mean() if len(y) else 1.0
    base = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    if share in (0.0, 1.0):
        return Model(base, edges, tables, [], pair_tables[:0])
    bins = _binned(x, edges)
    logits = np.full(len(y), base)
    for _ in range(ROUNDS):
        for f in range(x.shape[1]):
            change = RATE * _tree(*_sums(bins[:, f], BINS, logits, y))
            tables[f] += change
            logits += change[bins[:, f]]
    pairs = _strongest_pairs(bins, logits, y)
    for _ in range(ROUNDS // 3):
        for p, (f, g) in enumerate(pairs):
            cell = bins[:, f] * BINS + bins[:, g]
            gradient, weight = (s.reshape(BINS, BINS) for s in _sums(cell, BINS * BINS, logits, y))
            change = RATE * _quadrants(gradient, weight)[1]
            pair_tables[p] += change
            logits += change.ravel()[cell]
    return Model(base, edges, tables, pairs, pair_tables)


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """Scores of feature rows: a sum of table entries each."""
    bins = _binned(x, model.edges)
    logits = np.full(len(x), model.base)
    for f, table in enumerate(model.tables):
        logits += table[bins[:, f]]
    for (f, g), table in zip(model.pairs, model.pair_tables):
        logits += table[bins[:, f], bins[:, g]]
    return 1 / (1 + np.exp(-logits))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)], axis=1)


def _sums(cell: np.ndarray, cells: int, logits: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residuals and weights of the logistic loss, summed by cell."""
    p = 1 / (1 + np.exp(-logits))
    return np.bincount(cell, y - p, cells), np.bincount(cell, p * (1 - p), cells)


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a tree of the given depth over ordered bins."""
    total = np.full(len(gradient), _step(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return total
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right, right_weight = gradient.sum() - left, weight.sum() - left_weight
    cut = int(np.argmax(left * _step(left, left_weight) + right * _step(right, right_weight))) + 1
    return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid in both directions: its gain and the steps of its four quadrants."""
    def corners(values: np.ndarray) -> np.ndarray:
        low = values.cumsum(0).cumsum(1)
        a, row, column, total = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        return np.stack([a, row - a, column - a, total - row - column + a])

    g, w = corners(gradient), corners(weight)
    steps = _step(g, w)
    gains = (g * steps).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    change = np.empty_like(gradient)
    change[:i + 1, :j + 1], change[:i + 1, j + 1:], change[i + 1:, :j + 1], change[i + 1:, j + 1:] = steps[:, i, j]
    return float(gains[i, j]), change


def _strongest_pairs(bins: np.ndarray, logits: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    gains = {}
    for f in range(bins.shape[1]):
        for g in range(f + 1, bins.shape[1]):
            sums = _sums(bins[:, f] * BINS + bins[:, g], BINS * BINS, logits, y)
            gains[f, g] = _quadrants(*(s.reshape(BINS, BINS) for s in sums))[0]
    return sorted(gains, key=gains.get, reverse=True)[:PAIRS]


def _scorer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(model, x))], names=["doc_id", "score"])

    return run


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).fill_null("")
        rows = [_features_of(texts.slice(start, end - start)) for start, end in slices(texts)]
        values = np.concatenate([*rows, np.empty((0, len(FEATURES)))])
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values.ravel())], names=["doc_id", "features"])


def _features_of(texts: pa.Array) -> np.ndarray:
    words, begins = word_hashes(texts)
    sizes = np.asarray(texts.cast(pa.binary()).to_numpy(zero_copy_only=False), dtype=object)
    raw = np.frombuffer(b"".join(sizes), dtype=np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sizes]))).astype(np.int64)

    def per_text(mask: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[limits])

    kinds = _KINDS[raw]
    upper, digit, symbol, bar, shout, stop, comma, line = (per_text(kinds == k, bounds) for k in range(1, 9))
    letters, size = per_text(_LETTERS[raw], bounds), np.maximum(np.diff(bounds), 1)
    n = np.diff(begins)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[begins[:-1][n > 0]] = False
    distinct, top = np.ones(len(n)), np.zeros(len(n))
    for i in np.flatnonzero(n):
        counts = np.unique(words[begins[i]:begins[i + 1]], return_counts=True)[1]
        distinct[i], top[i] = len(counts) / n[i], counts.max() / n[i]
    some = np.maximum(n, 1)
    return np.stack([
        np.log1p(n), letters / some, upper / np.maximum(letters, 1), digit / size, symbol / size, bar / some, shout / some,
        stop / some, comma / some, line / some, per_text(again, begins) / some, distinct, top,
    ], axis=1)
