"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; each needs some tens of bytes of working memory.
SLICE_BYTES = 1 << 21

_ODD = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"
_rng = np.random.Generator(np.random.PCG64(20_240_501))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BYTE_CODES[list(_SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_PLACE_CODES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(_ODD, -1, 1 << 64))
    up, down = np.full(n, _ODD, dtype=np.uint64), np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text stands alone."""
    sizes = np.frombuffer(_offsets(texts), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(sizes, sizes[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def _offsets(texts: pa.Array) -> bytes:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    return raw.astype(np.int64).tobytes()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice of texts, and where each text's words begin.

    A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
    Null texts have none.  Text ``i`` has the words ``[begins[i], begins[i + 1])``.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    bounds = np.frombuffer(_offsets(texts), dtype=np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    if first == last:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    bounds = bounds - first
    solid = ~_IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    begins = np.flatnonzero(solid & (edge[:-1] | np.concatenate(([True], ~solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate((~solid[1:], [True])))) + 1
    up, down = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up, out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    for start, end in slices(texts):
        words, begins = word_hashes(texts.slice(start, end - start))
        runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + len(runs)] * _PLACE_CODES[k]
        runs = mix(runs)
        for i in range(end - start):
            low, high = begins[i], begins[i + 1]
            if high - low >= width:
                yield np.unique(runs[low:high - width + 1])
            elif high > low:
                short = (words[low:high] * _PLACE_CODES[:high - low]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(high - low)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
