"""Nearest neighbours by cosine over balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycanon.llm.tables import write_shared

#: Vectors that the lists' centres are fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: Vectors a list should hold, and most lists: their centres are sent to every task.
LIST_ROWS, MAX_LISTS = 256, 8192
#: A vector also joins lists whose centre is up to this factor farther than its nearest one.
COPY_RATIO, MAX_COPIES = 1.1, 4
#: Share of the true neighbours that the searched lists must hold, and the queries this is measured on at most.
RECALL, TRIED = 0.95, 256
#: Vectors compared with a list's queries in one group; longer lists are split.
BLOCK_ROWS = 8192


class Centres(NamedTuple):
    """Unit centres of the posting lists and, for each, its linked neighbours."""

    vectors: np.ndarray
    links: np.ndarray


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that ``queries`` selects, its ``k`` nearest other rows by cosine.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that
    are null or zero, or hold nulls, NaN or infinities, take no part, nor do rows without a
    ``vec_id`` and vectors whose length is not the most common one.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision; equal scores
    are ranked by ``vec_id``.  Fewer rows come back only if there are no more vectors.

    The search is approximate: a query is compared with all vectors of the posting lists near
    it.  Lists are cut from a sample so that each gets equal shares; vectors near a border are
    held by several.  A graph over the centres finds the lists of vectors and queries.  How many
    lists a query searches depends on the vectors: some queries are compared with all of them,
    and the rest search as many lists as those would have needed.  Equal vectors are searched
    as one, of which the ``k + 1`` smallest ids can be results.
    """
    usable = _usable(vectors)
    same = Window.partitionBy("key1", "key2").orderBy("vec_id")
    keyed = usable.select("vec_id", "embedding", F.xxhash64("embedding").alias("key1"), F.hash("embedding").alias("key2"))
    members = write_shared(keyed.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1), "vector-members")
    distinct = members.where("place = 1").select("vec_id", "embedding")
    asked = write_shared(keyed.where(queries).select(F.col("vec_id").alias("query_id"), "key1", "key2"), "vector-queries")
    wanted = members.where("place = 1").join(asked.select("key1", "key2").distinct(), ["key1", "key2"], "left_semi").select("vec_id", "embedding")

    found = write_shared(_search(distinct, wanted, k + 1), "vector-matches")
    ids = members.select("key1", "key2", F.col("vec_id").alias("member")).join(
        members.where("place = 1").select("key1", "key2", F.col("vec_id").alias("match")), ["key1", "key2"])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    answers = found.join(ids.select("match", "member"), "match").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    askers = asked.join(members.where("place = 1").select("key1", "key2", F.col("vec_id").alias("query")), ["key1", "key2"])
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (
        askers.join(answers, "query").where("query_id <> member")
        .select("query_id", F.row_number().over(ranked).alias("rank"), F.col("member").alias("vec_id"), "score")
        .where(F.col("rank") <= k)
    )


def _usable(vectors: DataFrame) -> DataFrame:
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound & some).select(F.col("vec_id").cast("long"), "embedding")
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``vectors`` found for each of ``queries``: ``query``, ``match``, ``score``."""
    centres = _fit(vectors)
    placed = write_shared(vectors.mapInArrow(_lists_of(centres, COPY_RATIO, MAX_COPIES), _placed_schema(vectors)), "posting-lists")
    sizes = {r["list"]: r["count"] for r in placed.groupBy("list").count().collect()}  # at most MAX_LISTS rows
    blocks = np.ones(len(centres.vectors), dtype=np.int64)
    for number, size in sizes.items():
        blocks[number] = -(-size // BLOCK_ROWS)
    count = F.get(F.lit(blocks.tolist()), F.col("list"))
    held = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), count))
    searched = _lists_needed(placed, queries, centres, k)
    asked = queries.mapInArrow(_lists_of(centres, None, searched), _placed_schema(queries)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))

    def compare(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query": [], "match": [], "score": []})
        ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(float)
        lengths, parts = np.sqrt((rows * rows).sum(axis=1)), []
        for start in range(0, len(queries), 512):
            part = queries.iloc[start:start + 512]
            q = np.stack(part["embedding"]).astype(float)
            scores = (q @ rows.T) / (np.sqrt((q * q).sum(axis=1))[:, None] * lengths)
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            i, j = np.nonzero(scores >= least[:, None])
            order = np.lexsort((ids[j], -scores[i, j], i))
            order = order[np.arange(len(i)) - np.searchsorted(i, i) < k]  # i is sorted before and after
            i, j = i[order], j[order]
            parts.append(pd.DataFrame({"query": part["vec_id"].to_numpy()[i], "match": ids[j], "score": scores[i, j]}))
        return pd.concat(parts)

    matches = held.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInPandas(
        compare, "query long, match long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "match")
    return (
        matches.groupBy("query", "match").agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
    )


def _lists_needed(placed: DataFrame, queries: DataFrame, centres: Centres, k: int) -> int:
    """How many of the lists nearest to a query hold ``RECALL`` of the true neighbours, by comparing some queries with all vectors."""
    tried = queries.orderBy(F.xxhash64("vec_id")).limit(TRIED).toPandas()
    if tried.empty:
        return 1
    units, rows = _units(np.stack(tried["embedding"])), k * MAX_COPIES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((len(units), 0), dtype=kind) for kind in (np.float32, np.int64, np.int32)]
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                ids, vectors, lists = batch.slice(start, BLOCK_ROWS).columns
                scores = units @ _units(np.stack(vectors.to_numpy(zero_copy_only=False))).T
                fresh = scores, *(np.broadcast_to(x.to_numpy(), scores.shape) for x in (ids, lists))
                best = [np.hstack(pair) for pair in zip(best, fresh, strict=True)]
                top = np.argpartition(-best[0], min(rows, best[0].shape[1]) - 1, axis=1)[:, :rows]
                best = [np.take_along_axis(x, top, axis=1) for x in best]
        query = np.repeat(np.arange(len(units)), best[0].shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(x.ravel()) for x in best)], names=["query", "score", "match", "list"])

    closest = Window.partitionBy("query").orderBy(F.desc("score"), "match")
    true = (
        placed.select("vec_id", "embedding", "list").mapInArrow(run, "query long, score float, match long, list int")
        .groupBy("query", "match").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists"))
        .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k).select("query", "match", "lists").collect()
    )  # at most k rows for each query tried
    ranks = np.argsort(np.argsort(-(units @ centres.vectors.T), axis=1), axis=1)
    ids = tried["vec_id"].to_numpy()
    needed = sorted(ranks[r["query"], r["lists"]].min() + 1 for r in true if r["match"] != ids[r["query"]])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if needed else 1


def _fit(vectors: DataFrame) -> Centres:
    """Cut a sample into equal cells; their means are the centres."""
    n = vectors.count()
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if not len(rows):
        return Centres(np.zeros((1, 1), dtype=np.float32), np.zeros((1, 1), dtype=np.int64))
    units = _units(np.stack(rows))
    lists = min(MAX_LISTS, max(1, n // LIST_ROWS), max(1, len(units) // 2))
    centres = _units(np.stack([units[cell].mean(axis=0) for cell in _cells(units, np.arange(len(units)), lists)]) + 1e-12)
    near = np.argsort(-(centres @ centres.T), axis=1)[:, 1:17]
    far = np.random.default_rng(0).integers(0, len(centres), (len(centres), 4))
    return Centres(centres, np.hstack([near, far]))


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))).astype(np.float32)


def _cells(units: np.ndarray, rows: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Split rows in two by their place between two opposite means, in proportion, until there are ``cells``."""
    if cells == 1:
        yield rows
        return
    part = units[rows]
    a, b = part[0], part[int(np.argmin(part @ part[0]))]
    for _ in range(4):
        nearer = part @ a >= part @ b
        if nearer.all() or not nearer.any():
            break
        a, b = part[nearer].mean(axis=0), part[~nearer].mean(axis=0)
    order, left = np.argsort(part @ (a - b), kind="stable"), cells // 2
    cut = len(rows) * left // cells
    yield from _cells(units, rows[order[:cut]], left)
    yield from _cells(units, rows[order[cut:]], cells - left)


def nearest_centres(units: np.ndarray, centres: Centres, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest centres of each row and their cosines, best first, by a walk over the graph.

    From a few entry points each row goes on to the neighbours of its best centres not yet
    visited, until its ``count`` best have all been visited.
    """
    n, count = len(centres.vectors), min(count, len(centres.vectors))
    cosines = np.full((len(units), n), -np.inf, dtype=np.float32)
    visited = np.zeros((len(units), n), dtype=bool)
    entries = np.linspace(0, n - 1, min(n, 32)).astype(np.int64)
    cosines[:, entries] = units @ centres.vectors[entries].T
    rows = np.arange(len(units))
    while True:
        best = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(cosines, best, axis=1)
        value = np.where(np.take_along_axis(visited, best, axis=1), -np.inf, value)
        chosen = np.argsort(-value, axis=1)[:, :max(4, count // 8)]
        open_ = np.take_along_axis(value, chosen, axis=1) > -np.inf
        if not open_.any():
            break
        at, nodes = np.repeat(rows, open_.sum(axis=1)), np.take_along_axis(best, chosen, axis=1)[open_]
        visited[at, nodes] = True
        fresh = np.zeros_like(visited)
        fresh[np.repeat(at, centres.links.shape[1]), centres.links[nodes].ravel()] = True
        i, j = np.nonzero(fresh & np.isneginf(cosines))
        cosines[i, j] = np.einsum("nd,nd->n", units[i], centres.vectors[j])
    value = np.take_along_axis(cosines, best, axis=1)
    order = np.argsort(-value, axis=1)
    return np.take_along_axis(best, order, axis=1), np.take_along_axis(value, order, axis=1)


def _placed_schema(vectors: DataFrame):
    return vectors.select("vec_id", "embedding", F.lit(0).alias("list")).schema


def _lists_of(centres: Centres, ratio: float | None, most: int):
    """Repeat each vector for its ``most`` nearest lists, or those of them whose centre is up to ``ratio`` times as far as the nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                units = _units(np.stack(part.column(1).to_numpy(zero_copy_only=False)))
                lists, cosines = nearest_centres(units, centres, most)
                distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                near = np.isfinite(cosines) if ratio is None else distance <= ratio * distance[:, :1] + 1e-6
                row, place = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(pa.array(row)) for column in part.columns), pa.array(lists[row, place].astype(np.int32))],
                    names=["vec_id", "embedding", "list"])

    return run
