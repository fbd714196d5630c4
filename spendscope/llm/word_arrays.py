"""Words of many texts at once, as numpy arrays over one Arrow text column.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. All words are hashed side by side, eight bytes of each at a
time. A running sum of word hashes times powers of a constant gives the hash of any
number of consecutive words as the difference of two sums. No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are held as arrays at a time; a longer text is one piece.
SLICE_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection for each seed)."""
    x = x + np.uint64((seed * _FACTOR + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A"):ord("Z") + 1] += 32

_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept up to one slice's length."""
    have = _powers[base]
    if len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_FACTOR, len(values)), out=sums[1:])
    return sums


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash of each stretch ``starts`` to ``ends`` of the bytes.

    Each step scrambles all bits before the next eight bytes come in, so no pattern in
    the bytes cancels out.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each byte on
    left = ends - starts
    out = mixed(left.astype(np.uint64), seed)
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        out[todo] = mixed(out[todo] ^ (eight[at] << unused), seed + 1)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


@dataclass
class Words:
    """Words of some texts. Text ``d`` has the words ``first[d]`` to ``first[d + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def runs(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on; runs that leave their text count for nothing.

        Hashes of different seeds are independent of each other.
        """
        if len(self.starts) < n:
            return np.zeros(0, np.uint64)
        if seed not in self._hashes:
            self._hashes[seed] = _sums(_hashed(self.data, self.starts, self.ends, 1000 * seed))
        sums = self._hashes[seed]
        at = len(sums) - n
        return mixed((sums[n:] - sums[:at]) * _power(_INVERSE, at), seed + n)

    def __post_init__(self):
        self._hashes: dict[int, np.ndarray] = {}


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of a text column, as (first row, texts); null becomes empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of texts without nulls; ``lower`` treats A-Z as a-z."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    edge[1:] |= ~inside
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:] = False
    edge[at] = True
    edge[:-1] |= ~inside
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, at), _LOWERED[data] if lower else data)
