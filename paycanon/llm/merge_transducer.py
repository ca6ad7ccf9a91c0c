"""Byte-level BPE as a transducer: reads bytes, writes token ids once later bytes cannot change them."""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np

#: Most states kept by one worker; beyond them it starts afresh (about 100 MB).
MOST_STATES = 200_000
#: Most pairs of tokens whose fit is remembered.
MOST_PAIRS = 500_000
#: Ids decoded at a time.
CHUNK_IDS = 1 << 14
#: Longer pieces are encoded one by one.
SHORT_BYTES = 64


class MergeTransducer:
    """Encodes byte strings as merging the pair of lowest rank, again and again, would.

    Tokens stand side by side in an encoding exactly if merging the two of them alone leaves
    them apart.  So the last token of each prefix follows from the last tokens of shorter
    prefixes, and a token is final once the encodings of all prefixes from which a longer token
    could still start have it in common.

    A state stands for the bytes after the last final token; what follows that token is encoded
    as if it stood alone.  States and moves are built when first needed; a string then takes one
    look-up for each byte, whatever its length.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._apart: dict[int, bool] = {}
        self._forget()

    @cached_property
    def _openings(self) -> set[bytes]:
        return {t[:k] for t in self.ranks for k in range(1, len(t))}

    def _forget(self) -> None:
        # Each state has the bytes that are not final and the last token of the encoding up to each of them.
        self._states: list[tuple[bytes, list[int]]] = []
        self._numbers: dict[bytes, int] = {}
        # What moves write, and what is left to write in each state, by number.
        self._writings: list[tuple[int, ...]] = []
        self._writing_numbers: dict[tuple[int, ...], int] = {}
        self._rests: list[int] = []
        # By state and byte: the next state in the low 32 bits, what is written in the high ones.
        self._moves: dict[int, int] = {}
        self._table = np.zeros((2, 0), dtype=np.int64)
        self._write(())
        self._state(b"", [])

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        state, ids = 0, []
        for byte in piece:
            move = self._moves.get(state << 8 | byte) or self._add(state << 8 | byte)
            state = move & 0xFFFFFFFF
            if move > state:
                ids += self._writings[move >> 32]
        ids += self._writings[self._rests[state]]
        return ids

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit integers in a row.

        Short pieces all take their first move together, then their second, and so on.
        """
        if len(self._states) > MOST_STATES:
            self._forget()
        out = [array("I", self.encode(p)).tobytes() if len(p) > SHORT_BYTES else b"" for p in pieces]
        order = sorted((k for k, p in enumerate(pieces) if len(p) <= SHORT_BYTES), key=lambda k: -len(pieces[k]))
        if not order:
            return out
        sizes = np.array([len(pieces[k]) for k in order], dtype=np.int64)
        text = np.frombuffer(b"".join([pieces[k] for k in order]), dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        state = np.zeros(len(order), dtype=np.int64)
        writers, writings = [], []
        for place in range(int(sizes[0])):
            longer = int(np.searchsorted(-sizes, -place))
            move = self._look_up(state[:longer] << 8 | text[begins[:longer] + place])
            state[:longer] = move & 0xFFFFFFFF
            writers.append(np.flatnonzero(move >> 32))
            writings.append((move >> 32)[writers[-1]])
        writer = np.concatenate([*writers, np.arange(len(order))])
        writing = np.concatenate([*writings, np.array(self._rests)[state]])[np.argsort(writer, kind="stable")]
        lengths = np.fromiter(map(len, self._writings), dtype=np.int64, count=len(self._writings))
        flat = np.fromiter(chain.from_iterable(self._writings), dtype=np.uint32, count=int(lengths.sum()))
        size = lengths[writing]
        before = np.cumsum(size) - size
        ids = flat[np.repeat((np.cumsum(lengths) - lengths)[writing] - before, size) + np.arange(size.sum())].tobytes()
        ends = 4 * np.cumsum(np.bincount(np.sort(writer), weights=size)).astype(np.int64)
        for k, start, end in zip(order, [0, *ends.tolist()], ends.tolist()):
            out[k] = ids[start:end]
        return out

    def _look_up(self, moves: np.ndarray) -> np.ndarray:
        for _ in range(2):
            known, found = self._table
            at = np.searchsorted(known, moves)
            new = np.ones(len(moves), dtype=bool)
            inside = at < len(known)
            new[inside] = known[at[inside]] != moves[inside]
            if not new.any():
                return found[at]
            added = np.unique(moves[new])
            found_now = [self._moves.get(move) or self._add(move) for move in added.tolist()]
            self._table = np.insert(self._table, np.searchsorted(known, added), np.array([added, found_now]), axis=1)
        raise AssertionError("all moves are known by now")

    def _add(self, move: int) -> int:
        pending, lasts = self._states[move >> 8]
        text = pending + bytes((move & 255,))
        end = len(text)
        lasts = [*lasts, self._last(text, lasts)]
        open_ends = {k for k in range(end) if text[k:] in self._openings} | {end}
        while len(open_ends) > 1:  # step back until all share an end
            k = max(open_ends)
            open_ends.remove(k)
            open_ends.add(k - len(self.tokens[lasts[k - 1]]))
        shared = open_ends.pop()
        written = self._write(self._path(lasts, shared))
        if shared:
            text, lasts = text[shared:], []
            for k in range(1, len(text) + 1):
                lasts.append(self._last(text[:k], lasts))
        self._moves[move] = written << 32 | self._state(text, lasts)
        return self._moves[move]

    def _state(self, text: bytes, lasts: list[int]) -> int:
        if text not in self._numbers:
            self._numbers[text] = len(self._states)
            self._states.append((text, lasts))
            self._rests.append(self._write(self._path(lasts, len(lasts))))
        return self._numbers[text]

    def _write(self, ids: tuple[int, ...]) -> int:
        if ids not in self._writing_numbers:
            self._writing_numbers[ids] = len(self._writings)
            self._writings.append(ids)
        return self._writing_numbers[ids]

    def _last(self, text: bytes, lasts: list[int]) -> int:
        """The last token of the encoding of ``text``, given those of its shorter prefixes."""
        for start in range(len(text)):
            last = self.ranks.get(text[start:])
            if last is not None and self._stay_apart(lasts[start - 1] if start else None, last):
                return last
        raise ValueError("the ranks lack a single byte or were not learned by merging")

    def _path(self, lasts: list[int], end: int) -> tuple[int, ...]:
        found = []
        while end:
            found.append(lasts[end - 1])
            end -= len(self.tokens[found[-1]])
        return tuple(reversed(found))

    def _stay_apart(self, left: int | None, right: int) -> bool:
        key = right if left is None else (left + 1) << 32 | right
        if key not in self._apart:
            if len(self._apart) > MOST_PAIRS:
                self._apart.clear()
            pair = [self.tokens[i] for i in (left, right) if i is not None]
            self._apart[key] = self._merge(b"".join(pair)) == pair
        return self._apart[key]

    def _merge(self, text: bytes) -> list[bytes]:
        parts = [text[k:k + 1] for k in range(len(text))]
        none = len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == none:
                break
            k = ranks.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids`` as it becomes known: a character is given when its last byte is there."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        chunk: list[bytes] = []
        for i in ids:
            chunk.append(self.tokens[i])
            if len(chunk) == CHUNK_IDS:
                yield reader.decode(b"".join(chunk))
                chunk.clear()
        yield reader.decode(b"".join(chunk), final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> MergeTransducer:
    """One transducer for each worker process and rank file (lines of base64 token and rank)."""
    with open(path, "rb") as f:
        return MergeTransducer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})
