"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed 6-grams. Each n-gram's value is the logarithm
of how much more often it occurs in toxic than in other texts, counted over
every labelled row; a logistic regression on these values then decides how far
each n-gram is to be trusted. It is fitted on a sample of at most about
``sample`` labelled rows, in one task.

Sets, not counts or shares, make one insult weigh the same in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendscope.llm import linear_model
from spendscope.llm.char_grams import gram_rows
from spendscope.llm.storage import hash_sample

SIZES = (6,)
BUCKETS = 1 << 20


class _Distinct:
    """Removes repeats in linear time, reusing one table."""

    def __init__(self):
        self.last = np.zeros(BUCKETS, np.int64)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        order = np.arange(len(found))
        self.last[found] = order
        return found[self.last[found] == order]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    distinct, seen = _Distinct(), np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for toxic, found in zip(labels, gram_rows(batch.column(0), SIZES, BUCKETS)):
            seen[int(toxic), distinct(found)] += 1
    at = np.flatnonzero(seen.any(axis=0))
    yield pa.record_batch({"gram": at.astype(np.int32), "clean": seen[0, at].astype(np.int64),
                           "toxic": seen[1, at].astype(np.int64)})


class ToxicityModel:
    """Fitted model; :meth:`score` is a column expression, so it runs inside any query."""

    def __init__(self, spark: SparkSession, weights: np.ndarray, bias: float):
        self._model = spark.sparkContext.broadcast((weights, bias))

    def score(self, text: Column) -> Column:
        """Probability that the text is toxic. Null and empty texts get the model's base rate."""
        model = self._model

        @arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            weights, bias = model.value
            distinct = _Distinct()
            sums = np.array([weights[distinct(found)].sum(dtype=np.float64)
                             for found in gram_rows(texts, SIZES, BUCKETS)])
            return pa.array(1 / (1 + np.exp(-np.clip(sums + bias, -500, 500))), pa.float64())

        return scored(text)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          id_col: str = "doc_id", sample: int = 8_000) -> ToxicityModel:
    """Fit on the rows of ``labelled`` whose label is 0 or 1; null text counts as empty.

    With no labelled row, or with one label only, scores are the smoothed base rate.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(label_col).isin(0, 1))
    total, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(label_col), F.lit(0))).first()
    base = float(np.log((toxic + 1) / (total - toxic + 1)))
    if not 0 < toxic < total:
        return ToxicityModel(spark, np.zeros(BUCKETS, np.float32), base)
    toxic_share = F.log((F.sum("toxic") + 1) / F.lit(float(toxic + 2)))
    clean_share = F.log((F.sum("clean") + 1) / F.lit(float(total - toxic + 2)))
    counted = (known.select(text_col, label_col)
               .mapInArrow(_counts, "gram int, clean long, toxic long")
               .groupBy("gram").agg((toxic_share - clean_share).cast("float").alias("ratio"))
               .toArrow())
    ratio = np.zeros(BUCKETS, np.float32)
    ratio[counted["gram"].to_numpy()] = counted["ratio"].to_numpy()
    del counted
    ratios = spark.sparkContext.broadcast(ratio)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, distinct = [], [], _Distinct()
        for batch in batches:
            for found in gram_rows(batch.column(0), SIZES, BUCKETS):
                at = distinct(found)
                rows.append((at, ratios.value[at]))
            labels += batch.column(1).to_pylist()
        weights, bias = linear_model.fit(rows, np.array(labels, np.int64), BUCKETS, 2,
                                         rate=0.5, l1=3.0, l2=0.1, epochs=5)
        both = (weights[:, 1] - weights[:, 0]) * ratios.value
        at = np.flatnonzero(both)
        yield pa.record_batch({"gram": pa.array([at.astype(np.int32).tobytes()], pa.binary()),
                               "weight": pa.array([both[at].astype(np.float32).tobytes()], pa.binary()),
                               "bias": pa.array([float(bias[1] - bias[0])])})

    chosen = hash_sample(known, id_col, sample / total)
    model = (chosen.select(text_col, F.col(label_col).cast("int")).repartition(1)
             .mapInArrow(fitted, "gram binary, weight binary, bias double").first())
    weights = np.zeros(BUCKETS, np.float32)
    weights[np.frombuffer(model["gram"], np.int32)] = np.frombuffer(model["weight"], np.float32)
    return ToxicityModel(spark, weights, model["bias"])
