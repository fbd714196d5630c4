"""Families of texts whose similarities lie around the threshold, against a brute-force version."""

import random

import pytest

from spendscope.llm import near_dedup


def _families(seed: int) -> list[tuple[int, str]]:
    """Made-up texts: variants of a few originals, each with some words replaced."""
    pick = random.Random(seed)
    texts = []
    for family in range(3):
        original = [f"w{family}x{pick.randrange(10_000)}" for _ in range(400)]
        for _ in range(30):
            words = list(original)
            for at in pick.sample(range(400), pick.randrange(2, 12)):
                words[at] = f"n{pick.randrange(1 << 30)}"
            texts.append(" ".join(words))
    pick.shuffle(texts)
    return list(enumerate(texts, 1))


def _components(texts: list[tuple[int, str]]) -> dict[int, int]:
    sets = {}
    for doc_id, text in texts:
        words = text.split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return component


@pytest.mark.parametrize("block", [7, 500])
def test_families_near_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = _families(3)
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), percent=85).collect()
    expected = _components(texts)
    assert 3 < len(set(expected.values())) < len(texts)
    assert {r.doc_id: r.component_id for r in found} == expected


def test_corpus_drops_copies_from_a_similarity_of_four_fifths(spark):
    # Made-up texts: 100 shingles each, of which 90 are common to both (90 / 110 = 0.82).
    words = [f"w{i}" for i in range(104)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:94], *[f"n{i}" for i in range(10)]]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.doc_id for r in near_dedup.without_near_duplicates(docs).collect()] == [1]
    assert near_dedup.without_near_duplicates(docs, percent=85).count() == 2
