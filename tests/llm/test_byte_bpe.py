"""Byte-level BPE against the library that the rank files come from."""

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paycanon.llm import merge_transducer
from paycanon.llm.byte_bpe import SPLIT_PATTERN, decode_texts, encode_texts
from paycanon.llm.merge_transducer import MergeTransducer, transducer

RANKS = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_{name}.tiktoken") for name in ("multi_50k", "50k")]
SCHEMA = "doc_id long, text string, ids string"


def _library(path):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=transducer(path).ranks, special_tokens={})


@pytest.mark.parametrize("path", RANKS)
def test_pieces_of_any_bytes(path, monkeypatch):
    monkeypatch.setattr(merge_transducer, "MOST_STATES", 5_000)  # so that it starts afresh now and then
    own, library, rng = MergeTransducer(transducer(path).ranks), _library(path), random.Random(5)
    tokens, pieces = list(own.ranks), []
    for k in range(20_000):
        few = rng.choice([b"aetn- \xc3\xa9", b"\xe3\x81\x84\x82=", bytes(range(256))])
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 6))) if k % 2 else bytes(rng.choices(few, k=rng.randint(1, 40)))
        pieces.append(piece)
    for some in range(0, len(pieces), 1_000):
        ids = own.encode_all(pieces[some:some + 1_000])
        for piece, found in zip(pieces[some:], ids):
            assert np.frombuffer(found, "<u4").tolist() == own.encode(piece) == library._encode_single_piece(piece), piece
    for piece in (b"x" * 70_000, b"-=" * 40_000, "日本語".encode() * 20_000):
        assert own.encode(piece) == library._encode_single_piece(piece)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60), st.integers(1, 5))
def test_text_comes_back_whatever_the_chunks(text, chunk):
    own = transducer(RANKS[0])
    ids = [i for b in text.encode() for i in own.encode(bytes((b,)))]  # characters cut into single bytes
    whole, merge_transducer.CHUNK_IDS = merge_transducer.CHUNK_IDS, chunk
    try:
        assert "".join(own.decode(ids)) == text
    finally:
        merge_transducer.CHUNK_IDS = whole


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "it's  12'34\r\n\n x ", "<|endoftext|>", "a\x1cb\x85c　d᠎​", "👩‍👩‍👧 é ñandú", "word " * 5_000, "x" * 30_000,
             *("".join(rng.choices("abé '\n\t1.Σ日", k=rng.randint(0, 200))) for _ in range(300))]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, "no id", ""), (3, "again", "")]
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), RANKS[0])
    found = decode_texts(encoded, RANKS[0]).collect()
    library = _library(RANKS[0])
    expected = sorted((-1 if i is None else i, library.encode_ordinary(t or ""), t or "") for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == expected
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)


def test_no_documents_and_null_ids(spark):
    assert decode_texts(encode_texts(spark.createDataFrame([], SCHEMA), RANKS[0]), RANKS[0]).count() == 0
    assert decode_texts(spark.createDataFrame([(1, None)], "doc_id long, ids binary"), RANKS[0]).first().text == ""
