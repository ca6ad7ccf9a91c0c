"""Packed sequences: nothing lost, nothing overfull, conflicts apart, tightest fit taken."""

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from paycanon.llm import packing
from paycanon.llm.packing import best_fit, pack_sequences, token_lengths
from paycanon.llm.queries import packed_documents


def test_every_token_is_placed_once_and_conflicts_stay_apart(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(k, rng.choice([None, 0, -3, 5, 99, 100, 101, 250, rng.randint(1, 60)]), rng.choice(["hot", "hot", "b", "c", None]),
             rng.choice([None, k, k // 4]), "clash") for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens int, source string, cluster long, length string")
    pieces = pack_sequences(df, 100).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    facts = {r[0]: r for r in rows}
    assert set(documents) == set(facts)
    for doc, parts in documents.items():
        assert sum(p.length for p in parts) == max(facts[doc][1] or 0, 0)
        assert sorted(p.piece for p in parts) == list(range(len(parts)))
    for parts in sequences.values():
        parts.sort(key=lambda p: (p.start, p.length))
        assert parts[0].start == 0 and parts[-1].start + parts[-1].length <= 100
        assert all(a.start + a.length == b.start for a, b in zip(parts, parts[1:]))
        for column in (2, 3):
            values = [facts[p.doc_id][column] for p in parts if facts[p.doc_id][column] is not None]
            assert len(values) == len(set(values))


def test_near_copies_from_different_sources_stay_apart(spark, scratch):
    """Made-up texts that differ in their last word."""
    words = " ".join(f"w{k}" for k in range(40))
    rows = [(k, f"{words} end{k}", f"source{k}") for k in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    where = {p.doc_id: p.sequence_id for p in packed_documents(spark, scratch).collect()}
    assert len(where) == len(set(where.values())) == 12


def test_search_goes_on_to_the_tightest_compatible_sequence():
    rows = [(1, 70, [7]), (2, 60, [8]), (3, 50, [9]), (4, 30, [7])]
    placed, sequences = best_fit(rows, 100)
    where = {doc: sequence for doc, _, sequence, _, _ in placed}
    assert sequences == 3 and where[4] == where[2]  # the tightest, with document 1, conflicts


def test_no_rows(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, n_tokens long, source string, cluster long"), 8).count() == 0


def test_lengths_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some words, some more.", "", None, "x " * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {k: 1 + len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_lengths(df, path).collect()} == expected
