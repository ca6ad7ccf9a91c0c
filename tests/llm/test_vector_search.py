"""Found neighbours against all pairs, and the rules for odd vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paycanon.llm import vector_search
from paycanon.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, score string, place int"


def _brute(rows, asked, k):
    """Exact answers among vectors of equal length without odd components."""
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    out = {}
    for i in np.flatnonzero(np.isin(ids, asked)):
        scores = np.round(unit @ unit[i], 12)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("size", ["sf0.1"])
def test_recall_on_the_embeddings_table(spark, data_root, size):
    table = spark.read.parquet(f"{data_root}/{size}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and any(r.embedding)]
    expected = _brute(rows, [i for i, _ in rows if i % 50 == 0], 5)
    found = _found(nearest(table, F.col("vec_id") % 50 == 0))
    assert found.keys() == expected.keys() and all(len(v) == 5 for v in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected), hits / 5 / len(expected)


def test_recall_with_many_lists_and_no_clusters(spark, scratch, monkeypatch):
    """Made-up vectors in all directions: their neighbours are spread over many of the 1,250 lists."""
    monkeypatch.setattr(vector_search, "LIST_ROWS", 16)
    rows = np.random.default_rng(5).normal(size=(20_000, 64)).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)})
    pq.write_table(table, f"{scratch}/vectors.parquet")
    expected = _brute(list(enumerate(rows)), range(0, len(rows), 50), 5)
    found = _found(nearest(spark.read.parquet(f"{scratch}/vectors.parquet"), F.col("vec_id") % 50 == 0))
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected), hits / 5 / len(expected)


def test_equal_vectors_ties_and_split_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    rows = [(k, [1.0, 2.0, 3.0] if k % 3 == 0 else rng.normal(size=3).tolist(), "", 0) for k in range(300)]
    found = _found(nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0))
    assert found == _brute(rows, range(0, 300, 10), 5)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 1.0, 1.0]]
    rows = [(k, v, "", 0) for k, v in enumerate(odd)] + [(10, [1.0, 0.0], "", 0), (11, [1.0, 1.0], "", 0), (12, [-3.0, 0.0], "", 0), (None, [1.0, 0.0], "", 0)]
    found = _found(nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True)))
    assert {q: [i for i, _ in v] for q, v in found.items()} == {10: [11, 12], 11: [10, 12], 12: [11, 10]}
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
