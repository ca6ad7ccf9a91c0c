"""Token ids of whole texts, found by way of their distinct words."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words, and as many parts of words, that one Python worker remembers before it starts afresh (some 100 MB each).
REMEMBERED_WORDS = 500_000
#: Bytes of text to encode at a time: the more, the fewer words are looked up again.
ENCODED_BYTES = 1 << 23

#: Words with one of these are encoded whole: contractions, special tokens and characters beyond ASCII.
_UNCUT = re.compile(r"['\x80-\U0010ffff]|<\|")
_parts = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+").findall


class _Memory:
    """Ids of strings seen before, numbered in the order in which they were added."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self._starts = np.zeros(1, dtype=np.int64)
        self._ids = np.empty(0, dtype=np.uint32)

    def missing(self, keys: Sequence[str]) -> list[str]:
        return [k for k in dict.fromkeys(keys) if k not in self.numbers]

    def add(self, keys: Sequence[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(keys, range(len(self.numbers), len(self.numbers) + len(keys))))
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(sizes)))
        self._ids = np.concatenate((self._ids, ids.astype(np.uint32)))

    def find(self, keys: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, keys), dtype=np.int64, count=len(keys))

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``numbers`` in a row, and how many come before each of them and in all."""
        starts = self._starts[numbers]
        sizes = self._starts[numbers + 1] - starts
        before = np.concatenate(([0], np.cumsum(sizes)))
        return self._ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])], before


class WordwiseEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    For such a tokenizer a text's ids are its words' ids in a row, so the library
    encodes each distinct word once and texts are put together from them.  The ids are
    exactly those of encoding the whole text; the first text is encoded both ways, and
    a tokenizer for which they differ is refused.

    A tokenizer that also ignores case and parts letters, digits and other signs learns
    plain words by these parts, of which there are far fewer than words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self._path = path
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._checked = False
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        sample = "aBC12d.,(E)-f3"
        self._cuts = self._whole([sample])[0].tolist() == self._whole(_parts(sample.lower()))[0].tolist()
        self._words, self._pieces = _Memory(), _Memory()

    def encode(self, texts: pa.Array | Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; a null text has none."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self._words.numbers) > REMEMBERED_WORDS:
            self._words = _Memory()
        self._learn(self._words.missing(distinct))
        ids, before = self._words.ids(self._words.find(distinct)[words.indices.to_numpy()])
        counts = np.diff(before[split.offsets.to_numpy()])
        if not self._checked and len(ids):
            self._check(texts, ids, counts)
        return ids, counts

    def _learn(self, words: list[str]) -> None:
        whole, cut = [], []
        for word in words:
            (cut if self._cuts and not _UNCUT.search(word) else whole).append(word)
        self._words.add(whole, *self._whole(whole))
        parts = [_parts(w.lower()) for w in cut]
        flat = [p for ps in parts for p in ps]
        if len(self._pieces.numbers) > REMEMBERED_WORDS:
            self._pieces = _Memory()
        new = self._pieces.missing(flat)
        self._pieces.add(new, *self._together(new))
        ids, before = self._pieces.ids(self._pieces.find(flat))
        ends = np.cumsum([0, *map(len, parts)])
        self._words.add(cut, ids, np.diff(before[ends]))

    def _whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words encoded one by one, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of words, encoded as one text: each ends with the only id that marks an end."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, dtype=np.int64)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(parts):
            return self._whole(parts)
        return ids, np.diff(ends, prepend=0)

    def _check(self, texts: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        k = int(np.argmax(counts > 0))
        if self._tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids != ids[:counts[k]].tolist():
            raise ValueError(f"{self._path} does not encode texts word by word")
        self._checked = True


@lru_cache(maxsize=2)
def wordwise_encoder(path: str) -> WordwiseEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordwiseEncoder(path)
