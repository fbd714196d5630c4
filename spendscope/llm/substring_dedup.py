"""Remove passages that repeat across documents, in two passes over the texts.

A window is ``length`` consecutive words. The first pass estimates how many
documents hold each window with a count-min sketch, sized by the amount of text: every
task counts its own documents, and the tasks' counters are added up. A window is counted under the
smallest hash of the 8-word runs inside it, which neighbouring windows mostly
share, so a text adds one count per twenty words or so. Equal windows always
share it; the estimate can be too high, never too low.

The second pass groups exactly those windows whose estimate is two documents or
more, by 96 bits of two independent hashes of their words, and finds the smallest document that
holds each. No repeated window is lost, whatever the size of the sketch: a
fuller sketch only lets more windows through to the exact step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendscope.llm.storage import broadcast_if_small, stored
from spendscope.llm.word_arrays import Words, mixed, text_slices, words_of

#: Counters per row of the sketch: one for so many bytes of text, and at most so many. The
#: bits of both rows are broadcast, 128 MB at most.
BYTES_PER_COUNTER = 32
MOST_COUNTERS = 1 << 29
#: Windows that hold one in so many of all repeated places have their rows spread over
#: ``SALTS`` tasks. There are never more such windows than this number.
SPREAD_SHARE = 10_000
SALTS = 64
_INNER = 8
_BLOCK_BITS = 16


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each ``n`` neighbours."""
    reach = 1
    while reach * 2 <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (n - reach)], values[n - reach:]) if n > reach else values


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text number of each window within one text, and its smallest inner hash."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if len(text) < length:
        return text[:0], text[:0], np.zeros(0, np.uint64)
    starts = np.flatnonzero(text[:len(text) - length + 1] == text[length - 1:])
    inner = min(_INNER, length)
    return starts, text[starts], _smallest(words.runs(inner), length - inner + 1)[starts]


def _cells(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each key in both rows of the sketch; ``width`` is a power of two."""
    mask = np.uint64(width - 1)
    return (keys & mask).astype(np.int64), (mixed(keys, 3) & mask).astype(np.int64) + width


def _width(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_COUNTERS, 1 << max(_BLOCK_BITS, (size // BYTES_PER_COUNTER).bit_length()))


def _repeated_cells(docs: DataFrame, length: int, width: int) -> np.ndarray:
    """The merged sketch as bits: set where a counter says two documents or more."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                _, text, keys = _windows(words_of(texts), length)
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                first = np.ones(len(keys), bool)
                first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                # Only counters in use are sent; those of all slices are added up before the shuffle.
                cells, documents = np.unique(np.concatenate(_cells(keys[first], width)), return_counts=True)
                yield pa.record_batch({"cell": cells, "documents": documents.astype(np.int64)})

    def packed(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _BLOCK_BITS, bool)
        bits[group["cell"].to_numpy() & ((1 << _BLOCK_BITS) - 1)] = True
        return pa.table({"block": group["block"][:1],
                         "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    blocks = (docs.select("text").mapInArrow(counted, "cell long, documents long")
              .groupBy("cell").agg(F.sum("documents").alias("documents")).where("documents > 1")
              .select(F.shiftright("cell", _BLOCK_BITS).alias("block"), "cell")
              .groupBy("block").applyInArrow(packed, "block long, bits binary").toArrow())
    sketch = np.zeros((2 * width >> _BLOCK_BITS, 1 << _BLOCK_BITS - 3), np.uint8)
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"]):
        sketch[block] = np.frombuffer(bits.as_buffer(), np.uint8)
    return sketch.reshape(-1)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at): windows whose words also occur in a document with a smaller id.

    ``docs`` has (doc_id, text); ``at`` is the number of the window's first word.
    """
    width = _width(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs, length, width))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in text_slices(batch.column(1)):
                words = words_of(texts)
                starts, text, keys = _windows(words, length)
                held = np.ones(len(keys), bool)
                for cells in _cells(keys, width):
                    held &= (bits[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)
                starts, text = starts[held], text[held]
                yield pa.record_batch({
                    "low": words.runs(length, 1)[starts].view(np.int64),
                    "high": words.runs(length, 2)[starts].astype(np.int32),
                    "doc_id": ids[row + text].astype(np.int64),
                    "at": (starts - words.first[text]).astype(np.int32)})

    found = docs.mapInArrow(candidates, "low long, high int, doc_id long, at int")
    firsts = stored(found.groupBy("low", "high")
                    .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                         F.count(F.lit(1)).alias("places"))
                    .where("first < last").drop("last"), "first-windows")
    places = firsts.agg(F.sum("places")).first()[0] or 0
    # A passage that a third of all documents share must not fill one task.
    common = F.col("places") * SPREAD_SHARE >= places
    spread = F.broadcast(firsts.where(common).select("low", "high", F.lit(True).alias("common")))
    salted = (found.join(spread, ["low", "high"], "left")
              .withColumn("salt", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
                          .otherwise(0).cast("int")))
    salts = F.when(common, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return (salted.join(firsts.withColumn("salt", F.explode(salts)), ["low", "high", "salt"])
            .where(F.col("doc_id") > F.col("first")).select("doc_id", "at"))


def _kept(text: Column, at: Column, length: int) -> Column:
    @arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        total, removed, out = [], [], []
        for value, windows in zip(texts, starts):
            words = (value.as_py() or "").encode().split()  # splits at the same six bytes
            total.append(len(words))
            covered = np.zeros(len(words) + 1, np.int32)
            if windows.is_valid and len(windows):
                at = windows.values.to_numpy()
                at = at[at + length <= len(words)]
                covered[at] += 1
                np.subtract.at(covered, at + length, 1)
                left = np.cumsum(covered[:-1]) == 0
                words = list(compress(words, left))
            removed.append(total[-1] - len(words))
            out.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(out, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])
    return kept.asNondeterministic()(text, at)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              length: int = 50) -> DataFrame:
    """Each document with the words removed that a repeated window covers.

    A window of document d is repeated if its word sequence also starts in a
    document with a smaller id. Windows are judged on the input texts. Returns
    (doc_id, n_words, n_removed, text), where ``text`` is the words that stay,
    joined by one blank. Null text has no words. A row without an id stays
    whole and removes nothing elsewhere. Rows that repeat an id count as one
    document and lose the same word positions.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    covered = stored(repeated_windows(rows.where(F.col("doc_id").isNotNull()), length)
                     .groupBy("doc_id").agg(F.collect_set("at").alias("at")), "repeated-windows")
    # Texts without repeats need not be shuffled to meet their windows.
    found = broadcast_if_small(covered.select(F.col("doc_id").alias("_id")))
    nothing = F.lit(None).cast("array<int>")
    whole = rows.join(found, F.col("doc_id") == F.col("_id"), "left_anti").withColumn("at", nothing)
    cut = rows.join(found, F.col("doc_id") == F.col("_id"), "left_semi").join(covered, "doc_id")
    return (whole.union(cut)
            .select("doc_id", _kept(F.col("text"), F.col("at"), length).alias("kept"))
            .select("doc_id", "kept.n_words", "kept.n_removed", "kept.text"))
