"""The quality model on held-out documents, and its behaviour on odd tables."""

import numpy as np
from pyspark.sql import functions as F

from paycanon.llm import quality

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int, text string"


def _area(scores, labels):
    """Chance that a good document scores above a bad one."""
    good, bad = np.sort(scores[labels == 1]), scores[labels == 0]
    return ((np.searchsorted(good, bad, "right") + np.searchsorted(good, bad, "left")) / 2 / len(good)).mean() * -1 + 1


def test_held_out_documents_are_told_apart(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality.score_quality(documents, labels)
    assert scored.count() == documents.count()
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    assert _area(rows["score"].to_numpy(), rows["quality"].to_numpy()) > 0.95
    kept = rows[rows["quality"] == 1]["predicted"].mean()
    caught = 1 - rows[rows["quality"] == 0]["predicted"].mean()
    assert kept > 0.97 and caught > 0.8, (kept, caught)


def test_pairs_learn_what_no_single_feature_shows():
    x = np.random.default_rng(0).random((4000, len(quality.FEATURES)))
    y = ((x[:, 1] > 0.5) ^ (x[:, 4] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert (1, 4) in model.pairs
    assert ((quality.predict(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_odd_rows_get_a_score(spark):
    texts = [None, "", " ", "\n", "word", "é" * 100_000, "a b " * 50_000, "???"]
    documents = spark.createDataFrame([*enumerate(texts), (None, "no id"), (4, "word")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    some = spark.createDataFrame([(k, k % 2, "") for k in range(8)] + [(1, None, ""), (None, 1, ""), (2, 7, "")], LABELS)
    for labels in (some, spark.createDataFrame([], LABELS), spark.createDataFrame([(1, 1, "")], LABELS)):
        rows = quality.score_quality(documents, labels).collect()
        assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_good(documents, spark.createDataFrame([], LABELS)).columns == documents.columns
    assert quality.score_quality(spark.createDataFrame([], DOCS), some).count() == 0
