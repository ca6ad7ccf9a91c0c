"""Token files read back, cached counts and wordwise encoding against the libraries' own results."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paycanon.llm import token_counts, token_planes
from paycanon.llm.encoders import WordwiseEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string"


def _texts():
    """Made-up texts: odd white space, control characters, special strings, combining marks, long ones."""
    rng = random.Random(11)
    odd = ["", None, " ", "a\x1cb\x85c　d", "<|endoftext|> x<|startoftext|>y", "é ́ ΣΑΣ it's 12'34", "﻿\x00z",
           "don't stop", "word " * 50_000, "x" * 70_000, "日本語 テキスト", "👩‍👩‍👧 ok"]
    return odd + ["".join(rng.choice("abé '\n\t1.Σ") for _ in range(rng.randint(0, 300))) for _ in range(200)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=4))
def test_wordwise_ids_equal_whole_text_ids(texts):
    ids, counts = WordwiseEncoder(WORDS).encode(texts)
    whole = [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(x) for x in whole]


def test_tokenizer_that_keeps_spaces_is_refused():
    with pytest.raises(ValueError):
        WordwiseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(["two words"])


@pytest.mark.parametrize("planes", [4, 32])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(planes, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert token_planes.restore(token_planes.transpose(ids, planes), n).tolist() == ids.tolist()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_files_hold_every_text_in_order(spark, scratch, monkeypatch, planes):
    texts = _texts()
    rows = [(3 * k, t, "clash") for k, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    folder = f"{scratch}/tokens"
    token_planes.write_token_planes(spark.createDataFrame(rows, SCHEMA).repartition(5), WORDS, folder, 2, planes)
    found = token_planes.read_token_planes(spark, folder).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    assert len(found) == len(texts)
    for k, row in enumerate(found):
        expected = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (3 * k, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_token_files_of_no_rows_and_odd_ids(spark, scratch):
    token_planes.write_token_planes(spark.createDataFrame([], SCHEMA), WORDS, f"{scratch}/none", 2)
    assert token_planes.read_token_planes(spark, f"{scratch}/none").count() == 0
    rows = [(5, "b", ""), (None, "a b c", ""), (5, "b", ""), (5, None, "")]
    token_planes.write_token_planes(spark.createDataFrame(rows, SCHEMA), WORDS, f"{scratch}/odd", 2)
    found = token_planes.read_token_planes(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 4), (5, 4, 1), (5, 5, 2), (5, 7, 2)]


def test_counts_equal_the_library_and_are_encoded_once(spark, scratch, monkeypatch):
    texts = _texts()
    rows = [(k, t, "") for k, t in enumerate(texts + texts[:50])] + [(None, "no id", ""), (None, "no id either", ""), (3, "again", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in rows)
    listed = lambda df: sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in df.collect())
    assert listed(token_counts.count_tokens(documents, PIECES, f"{scratch}/cache")) == expected

    def refuse(model):
        raise AssertionError("everything is in the cache")

    monkeypatch.setattr(token_counts, "_counter", refuse)
    assert listed(token_counts.count_tokens(documents, PIECES, f"{scratch}/cache")) == expected


def test_counts_of_no_rows(spark, scratch):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), PIECES, f"{scratch}/cache").count() == 0
