"""Benchmark passages in documents against a plain search."""

import hashlib
import random
import re

from paycanon.llm import decontamination
from paycanon.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, words string, item_id int"
ITEMS = "item_id long, text string, doc_id long"


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def _expected(docs, items):
    windows = []
    for item, text, _ in items:
        words = _words(text)
        windows += [(item, words[k:k + 13]) for k in range(max(1, len(words) - 12)) if words]
    out = {}
    for doc, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        names = sorted(str(i) for i in found if i is not None)
        out[doc] = (len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words))
    return out


def _tables():
    """Made-up words; documents quote whole items, parts of them, and near misses."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ünïon", "x1", "word"] + [f"v{k}" for k in range(60)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.randint(1, 40)), 0) for k in range(6, 30)]
    items += [(3, "the the the the the the the the the the the the the the", 0), (4, "of", 0), (5, "lone pair", 0),
              (30, None, 0), (31, "", 0), (32, "...", 0), (None, text(15), 0), (10, items[0][1], 0), (6, items[0][1], 0)]
    docs = []
    for k in range(60):
        quoted = (rng.choice(items)[1] or "").split()
        cut = quoted[rng.randint(0, 3):len(quoted) - rng.randint(0, 3)]
        docs.append((k, f"{text(rng.randint(0, 150))}, {' - '.join(cut).upper()}! {text(rng.randint(0, 80))}", "clash", 1))
    docs += [(100, None, "", 1), (101, "", "", 1), (102, "?!", "", 1), (103, "the " * 20_000, "", 1)]
    return docs, items


def _found(df):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in df.collect()}


def test_equals_plain_search(spark):
    docs, items = _tables()
    d, b = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    expected = _expected(docs, items)
    assert _found(contamination(d, b)) == expected
    kept = without_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in expected.items() if not v[4]}


def test_several_passes_give_the_same(spark, monkeypatch):
    docs, items = _tables()
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 120)
    assert _found(contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))) == _expected(docs, items)


def test_empty_tables(spark):
    none, empty = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = _tables()
    assert contamination(none, spark.createDataFrame(items, ITEMS)).count() == 0
    assert _found(contamination(spark.createDataFrame(docs, DOCS), empty)) == _expected(docs, [])
