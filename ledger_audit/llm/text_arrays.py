"""Words of many texts at once, read straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Every
word, line or other byte range gets a 64-bit hash from one running sum over the
slice, so no Python object is made per word.  Two different ranges share a hash
with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE_HASH = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` (nulls as empty texts) cut into runs of at most ``max_bytes``; a longer text stands alone."""
    texts = pc.fill_null(texts, "")
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mix(keys: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@dataclass
class TextSlice:
    """Bytes of some texts, and where each text starts and ends in them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextSlice:
        offsets = _offsets(texts)
        buffer = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])

    def words(self) -> Words:
        inside = ~_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[edges] = inside[edges]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Words(starts, ends, np.repeat(np.arange(len(self)), counts), counts)

    def hasher(self, data: np.ndarray | None = None) -> RangeHash:
        """``data`` stands for the slice's own bytes, e.g. in lower case."""
        return RangeHash(self.data if data is None else data)


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray


class RangeHash:
    """Hashes of byte ranges; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, len(data).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_HASH[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def join_words(part: TextSlice, words: Words, kept: np.ndarray) -> pa.Array:
    """Per text its words with the numbers ``kept`` (rising, counted over the slice), joined by single blanks."""
    data = np.append(part.data, np.uint8(32))
    sizes = words.ends[kept] - words.starts[kept] + 1  # each with the byte after it, which becomes a blank
    ends = np.cumsum(sizes)
    text = data[np.arange(int(sizes.sum())) + np.repeat(words.starts[kept] - (ends - sizes), sizes)]
    text[ends - 1] = 32
    edges = np.concatenate(([0], np.cumsum(words.counts)))
    cuts, text = np.concatenate(([0], ends))[np.searchsorted(kept, edges)].tolist(), text.tobytes()
    return pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


def stretches(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` words in a row, from one running sum, whatever text they lie in."""
    powers, inverse = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)))
    count = max(0, len(hashes) - n + 1)
    return mix((sums[n : n + count] - sums[:count]) * inverse[:count])


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that these words have as ranges of a text."""
    table = TextSlice.of(pa.array(words, pa.string()))
    return table.hasher()(table.offsets[:-1], table.offsets[1:])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def windows(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each run of ``n`` words that lies in one text."""
    count = max(0, len(hashes) - n + 1)
    at = np.flatnonzero(text[:count] == text[n - 1 :]) if count else np.zeros(0, np.int64)
    keys = np.zeros(len(at), np.uint64)
    for k in range(n):
        keys = mix(keys * np.uint64(3) + hashes[at + k])
    return at, keys
