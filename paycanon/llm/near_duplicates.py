"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycanon.operators.components import connected_components
from paycanon.llm.tables import with_small_side, write_shared
from paycanon.llm.word_arrays import mix, shingle_sets

#: A band of 4 equal minima out of 32 bands: at a similarity of 0.75 a pair shares
#: no band, and so is missed, with a chance of 5 in a million.
BANDS, BAND_ROWS = 32, 4


class Sketch(NamedTuple):
    """How many minima of a text are kept, and how many low bits of each."""

    minima: int
    bits: int


#: Every text has a short sketch; only those in buckets of several components get a long one.
SHORT, LONG = Sketch(256, 4), Sketch(2048, 1)
#: Long sketches made at a time; each takes some 40 KB while it is made.
LONG_AT_ONCE = 256
#: Pairs are confirmed on full sets if their estimate is at most this many standard errors below the threshold.
STANDARD_ERRORS = 4.25

_rng = np.random.Generator(np.random.PCG64(7))
_FACTORS = _rng.integers(0, 1 << 32, LONG.minima, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, LONG.minima, dtype=np.uint32)
_BAND_CODES = _rng.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, set_key1 long, set_key2 long, bands array<long>, sketch array<long>"


def near_duplicates(documents: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than ASCII white space, with A-Z lower-cased.  A text of
    fewer than ``width`` words is one shingle; a null or blank text has none and is
    linked with nothing, as is a row without a ``doc_id``.  Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``kept`` (whether the row is its component's smallest).

    Documents with equal sets are folded into one first.  The others meet in buckets of
    equal MinHash bands.  Everyone is first compared with the most central document it
    meets; then just the buckets that still hold several components are compared member
    by member, across components.  No link is lost by that, and a large group of copies
    costs a few comparisons per member.  Candidates are first judged by the packed low
    bits of their minima, then confirmed on their full sets.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = write_shared(texts.mapInArrow(_signatures(width), _SIGNATURE), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "set_key1", "set_key2"]
    folded = write_shared(usable.groupBy(same).agg(F.min("doc_id").alias("leader")), "equal-sets")
    leaders = write_shared(
        usable.join(folded.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "bands", "sketch"), "leaders",
    )

    buckets = _shared_buckets(leaders)
    tested = _confirm(texts, _worth_testing(_star_pairs(buckets), leaders, threshold), threshold, width)
    links = tested.where("linked").select("a", "b")
    groups = connected_components(links)
    across = _pairs_across(texts, buckets, groups, threshold, width).join(tested, ["a", "b"], "left_anti")
    more = _confirm(texts, across, threshold, width).where("linked").select("a", "b")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    labels = folded.join(groups, F.col("leader") == F.col("node"), "left").select(
        *same, F.coalesce("component", "leader").alias("component_id"))
    return (
        signed.select("doc_id", *same).join(labels, same, "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(documents: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``documents`` without the near-duplicates of a document with a smaller ``doc_id``."""
    groups = near_duplicates(documents, threshold, width)
    dropped = write_shared(groups.where("NOT kept").select("doc_id").distinct(), "dropped")
    return documents.join(with_small_side(dropped, dropped.count()), "doc_id", "left_anti").select(documents.columns)


def estimated_similarity(a: Column, b: Column, sketch: Sketch) -> Column:
    """Jaccard similarity from two packed sketches, corrected for low bits that agree by chance."""
    differing = F.lit(0)
    for word in range(0, sketch.minima // 64 * sketch.bits, sketch.bits):
        planes = [F.get(a, F.lit(word + p)).bitwiseXOR(F.get(b, F.lit(word + p))) for p in range(sketch.bits)]
        differing = differing + F.bit_count(reduce(Column.bitwiseOR, planes))
    chance = 0.5 ** sketch.bits
    return ((1 - differing / F.lit(sketch.minima)) - chance) / (1 - chance)


def _signatures(width: int):
    """Per text: set size, two keys of the whole set, band keys and the packed low bits of the minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), dtype=np.int64)
            keys = np.zeros((len(batch), 2), dtype=np.uint64)
            minima = np.zeros((len(batch), SHORT.minima), dtype=np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1), width)):
                sizes[i] = len(shingles)
                if len(shingles):
                    keys[i] = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
                    minima[i] = _minima(shingles, SHORT.minima)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(keys[:, k].view(np.int64)) for k in (0, 1)),
                 _as_lists(_band_keys(minima)), _as_lists(_pack_low_bits(minima, SHORT.bits))],
                names=["doc_id", "n_shingles", "set_key1", "set_key2", "bands", "sketch"],
            )

    return run


def _long_sketches(width: int):
    """Per text with words: set size and the packed low bits of many minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in batched(shingle_sets(batch.column(1), width), LONG_AT_ONCE):
                minima = np.array([_minima(s, LONG.minima) for s in sets], dtype=np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     _as_lists(_pack_low_bits(minima, LONG.bits))],
                    names=["doc_id", "n_shingles", "sketch"],
                )
                done += len(sets)

    return run


def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 512):
        part = values[start:start + 512, None] * _FACTORS[:count] + _SHIFTS[:count]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(len(minima), BANDS, BAND_ROWS)
    return mix(mix((rows * _BAND_CODES).sum(axis=2, dtype=np.uint64)) + np.arange(BANDS, dtype=np.uint64))


def _scramble(x: np.ndarray) -> np.ndarray:
    """Scramble 32-bit values one to one."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def _pack_low_bits(minima: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of the low bits, 64 minima to a word: the planes of the first 64, then of the next.

    The minima are scrambled first: their own low bits depend only on those of the shingle,
    so two shingles would agree under every hash or under none.
    """
    minima = _scramble(minima)
    words = [
        np.packbits((minima[:, k:k + 64] >> np.uint32(p) & np.uint32(1)).astype(np.uint8), axis=1).view(np.uint64)
        for k in range(0, minima.shape[1], 64) for p in range(bits)
    ]
    return np.hstack(words) if len(minima) else np.zeros((0, len(words)), dtype=np.uint64)


def _as_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).view(np.int64).ravel())


def _shared_buckets(leaders: DataFrame) -> DataFrame:
    """Who is in which bucket, for buckets of at least two, with the number of members."""
    members = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return write_shared(members.join(sizes, "bucket"), "shared-buckets")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each document with one partner: of all it meets, the one that itself meets most over its buckets.

    Copies of one document resemble it more than each other, so the original is
    the partner of most of them and links them, whatever its ``doc_id``.
    """
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    best = F.max(F.struct("company", (-F.col("doc_id")).alias("id")))
    centres = buckets.join(company, "doc_id").groupBy("bucket").agg(best.alias("centre"))
    partners = (
        buckets.join(centres, "bucket").where("doc_id <> -centre.id")
        .groupBy("doc_id").agg((-F.max("centre")["id"]).alias("partner"))
    )
    return partners.select(F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).distinct()


def _similar_enough(a: str, b: str, threshold: float, sketch: Sketch) -> Column:
    """Set sizes and sketches leave a similarity of ``threshold`` possible."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    chance = 0.5 ** sketch.bits
    agree = chance + (1 - chance) * threshold
    error = math.sqrt(agree * (1 - agree) / sketch.minima) / (1 - chance)
    estimate = estimated_similarity(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"), sketch)
    return (F.least(n, m) >= threshold * F.greatest(n, m)) & (estimate >= threshold - STANDARD_ERRORS * error)


def _worth_testing(pairs: DataFrame, leaders: DataFrame, threshold: float) -> DataFrame:
    return (
        pairs.alias("p").join(leaders.alias("y"), F.col("p.b") == F.col("y.doc_id"))
        .join(leaders.alias("x"), F.col("p.a") == F.col("x.doc_id"))
        .where(_similar_enough("x", "y", threshold, SHORT)).select("p.a", "p.b")
    )


def _pairs_across(texts: DataFrame, buckets: DataFrame, groups: DataFrame, threshold: float, width: int) -> DataFrame:
    """Pairs that share a bucket but not yet a component, and whose long sketches are similar.

    A pair is judged in the first of the buckets that it shares, so it is found once.
    """
    placed = buckets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    meeting = write_shared(placed.join(mixed.where("low < high"), "bucket", "left_semi"), "open-buckets")
    own = write_shared(meeting.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets")), "open-ids")
    ids = own.select("doc_id")
    sketches = texts.join(with_small_side(ids, ids.count()), "doc_id", "left_semi").mapInArrow(
        _long_sketches(width), "doc_id long, n_shingles long, sketch array<long>")
    open_rows = write_shared(meeting.join(own.join(sketches, "doc_id"), "doc_id"), "sketched-buckets")
    first_shared = F.array_min(F.array_intersect("x.buckets", "y.buckets"))
    x, y = open_rows.alias("x"), open_rows.alias("y")
    return x.join(
        y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.component") != F.col("y.component")) & _similar_enough("x", "y", threshold, LONG)
        & (F.col("x.bucket") == first_shared),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def _confirm(texts: DataFrame, pairs: DataFrame, threshold: float, width: int) -> DataFrame:
    """``pairs`` with ``linked``: whether their full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([*sets, np.empty(0, dtype=np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)],
                                             names=["doc_id", "shingles"])

    pairs = write_shared(pairs, "candidates")
    ids = write_shared(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = write_shared(
        texts.join(with_small_side(ids, ids.count()), "doc_id", "left_semi")
        .mapInArrow(run, "doc_id long, shingles array<long>"), "shingle-sets",
    )
    x, y = sets.alias("x"), sets.alias("y")
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    either = F.size("x.shingles") + F.size("y.shingles") - shared
    compared = (
        pairs.join(y, F.col("b") == F.col("y.doc_id")).join(x, F.col("a") == F.col("x.doc_id"))
        .select("a", "b", (shared >= threshold * either).alias("linked"))
    )
    return write_shared(compared, "compared")
