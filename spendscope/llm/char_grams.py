"""Hashed character n-grams of texts, as numpy arrays.

Letters count in lower case, and every run of other characters counts as one
blank, so punctuation, digits and layout do not hide a word. Texts are read
whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from spendscope.llm.word_arrays import text_slices


@cache
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for anything that is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x20000):  # all scripts with upper and lower case lie below
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    table[0x20000:0x33480] = np.arange(0x20000, 0x33480)
    return table


def letters_of(text: str) -> np.ndarray:
    """The text's letters in lower case with a 0 for each gap, before the first and after the last."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.zeros(len(codes) + 2, np.uint32)
    found[1:-1] = _letters()[codes]
    gap = found == 0
    keep = ~gap
    keep[0] = True
    keep[1:] |= gap[1:] & ~gap[:-1]
    return found[keep]


def grams(letters: np.ndarray, sizes: Sequence[int], buckets: int) -> np.ndarray:
    """Bucket of every n-gram of the given sizes, repeats included; ``buckets`` is a power of two."""
    found = []
    for n in sizes:
        if len(letters) < n:
            continue
        h = np.full(len(letters) - n + 1, n, np.uint32)
        for k in range(n):
            h = (h ^ letters[k:len(letters) - n + 1 + k]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found.append(h & np.uint32(buckets - 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def gram_rows(texts: pa.Array, sizes: Sequence[int], buckets: int) -> Iterator[np.ndarray]:
    """:func:`grams` of each text; null, and text without letters, has none."""
    for _, part in text_slices(texts):
        for text in part.to_pylist():
            letters = letters_of(text)
            yield grams(letters, sizes, buckets) if letters.any() else np.zeros(0, np.uint32)
