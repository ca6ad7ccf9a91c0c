"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from paycanon.llm import lexical_search
from paycanon.llm.lexical_search import rank_documents

DOCUMENTS, ITEMS = "doc_id long, text string, item_id string", "item_id string, text string, doc_id string"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(documents, items, k):
    terms = {n: Counter(_terms(t)) for n, (_, t) in enumerate(documents)}
    some = [c for c in terms.values() if c]
    df, total = Counter(t for c in some for t in c), sum(map(Counter.total, some))
    found = []
    for item, text in items:
        scores = []
        for n, c in terms.items():
            if c:
                m = 100 - 25 + 25 * c.total() * len(some) // total
                score = sum(math.floor(1000 * math.log((2 * len(some) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text))
                scores += [(-score, documents[n][0])] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("item_bytes, scores", [(lexical_search.ITEM_BYTES, lexical_search.SCORES), (40, 30)])
def test_ranks_equal_scores_worked_out_one_by_one(spark, monkeypatch, item_bytes, scores):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "SCORES", scores)
    rng = random.Random(4)
    words = ["The", "the", "Señor", "señor", "x1", "日本", "É", "no-one", "re_read", "rare", "end.", "\x00nul", "a", "b"]
    text = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=n))
    documents = [(k, text(rng.randint(0, 30))) for k in range(200)] + [(500 + k, "copy of the rare one") for k in range(40)]
    documents += [(900, None), (901, ""), (902, "?!"), (903, "the " * 40_000)]
    items = [(f"i{k}", text(rng.randint(1, 8))) for k in range(12)] + [("none", "?"), ("null", None), ("absent", "zebra")]
    rng.shuffle(documents)
    found = rank_documents(
        spark.createDataFrame([(*d, "clash") for d in documents], DOCUMENTS).repartition(4),
        spark.createDataFrame([(*i, "clash") for i in items + items[:3]], ITEMS), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(documents, items, 7)


def test_null_ids_and_empty_tables(spark):
    no_items, no_documents = spark.createDataFrame([], ITEMS), spark.createDataFrame([], DOCUMENTS)
    documents = spark.createDataFrame([(None, "one word", ""), (None, "one word", ""), (2, "one word", ""), (3, "other", "")], DOCUMENTS)
    items = spark.createDataFrame([(None, "word", ""), ("a", "gone", "")], ITEMS)
    assert [rank_documents(*tables).count() for tables in ((no_documents, items), (documents, no_items))] == [0, 0]
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(documents, items).orderBy("rank").collect()] == [
        (None, 1, 2), (None, 2, None), (None, 3, None)]
