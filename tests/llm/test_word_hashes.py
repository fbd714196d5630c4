"""Words that a weak hash takes for equal; all texts are made up for these tests."""

import random

import numpy as np
import pyarrow as pa

from spendscope.llm import near_dedup, substring_dedup, word_arrays


def _opposites(length: int) -> list[str]:
    """Two words whose letters alternate by the number of ones in their place, and its complement."""
    return ["".join("ab"[(i.bit_count() + k) % 2] for i in range(length)) for k in range(2)]


def test_equal_hashes_mean_equal_words():
    rnd = random.Random(1)
    words = [*_opposites(1024), *_opposites(2048), *("a" * n for n in range(1, 40)),
             *("".join(rnd.choice("abé") for _ in range(rnd.randrange(1, 20))) for _ in range(5000))]
    for seed in (0, 1):
        found = word_arrays.words_of(pa.array([" ".join(words)])).runs(1, seed)
        assert len(found) == len(words) and len(np.unique(found)) == len(set(words))
        assert len({(w, int(h)) for w, h in zip(words, found)}) == len(set(words))
    low = word_arrays.words_of(pa.array(["aBÉ", "AbÉ abé"]), lower=True).runs(1)
    assert low[0] == low[1] != low[2]


def test_documents_of_alike_long_words_stay_whole_and_apart(spark):
    one, other = (" ".join([word] * 60) for word in _opposites(1024))
    docs = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string")
    assert {r.n_removed for r in substring_dedup.without_repeated_passages(docs).collect()} == {0}
    assert all(r.kept for r in near_dedup.near_duplicates(docs).collect())
