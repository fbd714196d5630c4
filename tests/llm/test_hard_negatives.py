"""Hard negatives against a brute-force version, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size string"


def _expected(rows: dict[int, tuple[np.ndarray, int]], anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        vector, label = rows[a]
        ranked = sorted((-int(vector @ v), i, other) for i, (v, other) in rows.items() if i != a and len(v) == len(vector))
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and -30 * s <= -100 * r[0] <= -90 * s][:10]
            out |= {(a, p, rank + 1, i, -s, -t) for rank, (t, i, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("shard_rows", [37, 10_000])
def test_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    rnd = np.random.default_rng(2)
    # Few different values, so that scores tie; two vector lengths, neither a multiple of eight.
    vectors = {i: rnd.integers(-2, 5, 11 if i % 9 else 3) / 4 for i in range(220)}
    rows = [(i, v.tolist(), i % 4, "x") for i, v in vectors.items()]
    odd = [(300, None, 1, "x"), (310, [1.0, None] + [0.0] * 9, 1, "x"), (320, [float("nan")] * 11, 1, "x"),
           (330, [1.0] * 11, None, "x"), (None, [1.0] * 11, 1, "x"), (340, [], 1, "x"), (350, [3.0] * 5, 1, "x")]
    df = spark.createDataFrame(rows + odd + rows[:5], SCHEMA).repartition(4)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    whole = {i: (np.floor(v * 256).astype(int), i % 4) for i, v in vectors.items()}
    expected = _expected(whole, list(range(0, 220, 10)))
    assert len(expected) > 300 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_scores_are_exact_for_any_size_of_number():
    rnd = np.random.default_rng(3)
    for most in (0, 1, 255, 256, 2**20):
        rows, anchors = rnd.integers(-most, most + 1, (50, 9)), rnd.integers(-most, most + 1, (4, 9))
        assert (hard_negatives.BitPlanes(rows).scores(anchors) == rows @ anchors.T).all()


def test_empty_table_and_no_anchor(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
