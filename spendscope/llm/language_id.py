"""Language identification from character n-grams.

A text becomes a TF-IDF vector of its hashed 1- to 3-grams. A multinomial
logistic regression with elastic-net penalty, trained by
follow-the-regularised-leader, scores the languages, and a temperature fitted on
rows that the training did not see turns scores into probabilities.

Document frequencies come from every labelled row. The regression is fitted on
a sample of at most about ``sample`` of them, in one task. The languages share the
sample evenly, so a rare language is learned from all its rows.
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

SIZES = (1, 2, 3)
BUCKETS = 1 << 15

#: The answer for text without a letter.
UNDETERMINED = "und"


def _vector(found: np.ndarray, idf: np.ndarray) -> linear_model.Row:
    counts = np.bincount(found, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    values = counts[at] * idf[at]
    return at, values / max(float(np.sqrt(values @ values)), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for found in gram_rows(batch.column(0), SIZES, BUCKETS):
            mark = np.zeros(BUCKETS, bool)
            mark[found] = True
            seen += mark
    at = np.flatnonzero(seen)
    yield pa.record_batch({"gram": at.astype(np.int32), "texts": seen[at]})


def _sample_shares(counts: dict[str, int], sample: int) -> dict[str, float]:
    """Share of each label's rows to take; what a small label leaves over goes to the larger ones."""
    shares, left = {}, float(sample)
    for done, label in enumerate(sorted(counts, key=counts.get)):
        taken = min(counts[label], left / (len(counts) - done))
        shares[label] = taken / counts[label]
        left -= taken
    return shares


class LanguageModel:
    """Fitted model; :meth:`predict` is a column expression, so it runs inside any query."""

    def __init__(self, spark: SparkSession, languages: list[str], idf: np.ndarray,
                 weights: np.ndarray, bias: np.ndarray):
        self.languages = languages
        self._model = spark.sparkContext.broadcast((languages, idf, weights, bias))

    def predict(self, text: Column) -> Column:
        """Struct of the likeliest language and its probability.

        Null, and text without a letter, is ``und`` with probability 0.
        """
        model = self._model

        @arrow_udf("struct<language: string, probability: double>")
        def predicted(texts: pa.Array) -> pa.Array:
            languages, idf, weights, bias = model.value
            names, sure = [], []
            for found in gram_rows(texts, SIZES, BUCKETS):
                if not len(found) or not languages:
                    names.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                at, values = _vector(found, idf)
                p = linear_model.softmax(values @ weights[at] + bias)
                names.append(languages[int(p.argmax())])
                sure.append(float(p.max()))
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                ["language", "probability"])

        return predicted(text)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
          id_col: str = "doc_id", sample: int = 6_000) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a label and a text.

    A fifth of the sample is kept apart to fit the temperature. Without any
    labelled row, the model answers ``und`` for everything.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().toLocalIterator()}
    if not counts:
        return LanguageModel(spark, [], np.zeros(BUCKETS), np.zeros((BUCKETS, 1)), np.zeros(1))
    rows = sum(counts.values())
    frequencies = (known.select(text_col).mapInArrow(_document_frequencies, "gram int, texts long")
                   .groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow())
    idf = np.full(BUCKETS, np.log(1.0 + rows) + 1)
    idf[frequencies["gram"].to_numpy()] = np.log((1 + rows) / (1 + frequencies["texts"].to_numpy())) + 1

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels = [], []
        for batch in batches:
            vectors += [_vector(found, idf) for found in gram_rows(batch.column(0), SIZES, BUCKETS)]
            labels += batch.column(1).to_pylist()
        names = sorted(set(labels))
        y = np.array([names.index(label) for label in labels], np.int64)
        apart = np.arange(len(y)) % 5 == 4
        weights, bias = linear_model.fit(
            [v for v, a in zip(vectors, apart) if not a], y[~apart], BUCKETS, len(names),
            l1=0.02, l2=0.01)
        scores = np.array([x @ weights[at] + bias for (at, x), a in zip(vectors, apart) if a])
        t = linear_model.temperature(scores, y[apart])
        yield pa.record_batch({
            "languages": pa.array([names], pa.list_(pa.string())),
            "weights": pa.array([(weights / t).astype(np.float32).tobytes()], pa.binary()),
            "bias": pa.array([(bias / t).tobytes()], pa.binary())})

    shares = F.create_map(*[F.lit(x) for pair in _sample_shares(counts, sample).items() for x in pair])
    chosen = hash_sample(known, id_col, F.element_at(shares, F.col(label_col)))
    model = (chosen.select(text_col, label_col).repartition(1)
             .mapInArrow(fitted, "languages array<string>, weights binary, bias binary").first())
    names = list(model["languages"])
    return LanguageModel(spark, names, idf,
                         np.frombuffer(model["weights"], np.float32).reshape(BUCKETS, len(names)),
                         np.frombuffer(model["bias"]))
