"""Hard negatives for contrastive training, from exact scores by subset-sum tables.

For an anchor, the closest rows with its label are positives. A hard negative is a
row with another label that scores close to a positive, but not so close that it is
likely to be a mislabelled positive.

Scores are exact integer inner products, computed without multiplying. Dimensions
are taken eight at a time. For each group of eight, an anchor gets a table of the
256 sums that its eight components can form. A candidate's components are stored as
bit planes: plane ``b`` holds bit ``b`` of eight components in one byte. That byte
picks the sum that the plane adds to the score; sums of higher planes are shifted
left. Many anchors are looked up at once, as their tables lie side by side.

Candidates are dealt into shards, one per task, and every anchor visits every shard:
first to find its positives, then, knowing their scores, its negatives. A task holds
one shard and a batch of anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.storage import stored
from spendscope.llm.vector_search import integer_vector

#: Candidates per shard.
SHARD_ROWS = 10_000
#: Anchors whose tables are looked up together, and candidates scored at a time.
ANCHORS = 64
ROWS = 2_048

_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _in_eights(vectors: np.ndarray) -> np.ndarray:
    """Vectors as (row, group, 8), zeros after the last dimension."""
    rows, size = vectors.shape
    out = np.zeros((rows, -(-size // 8) * 8), np.int64)
    out[:, :size] = vectors
    return out.reshape(rows, -1, 8)


class BitPlanes:
    """Integer vectors as bytes of bit planes, the highest plane being the sign."""

    def __init__(self, vectors: np.ndarray):
        eights = _in_eights(vectors)
        self.largest = int(max(eights.max(initial=0), -eights.min(initial=0)))
        n = self.largest.bit_length() + 1
        # (plane, group, row), from the sign down.
        self.planes = [np.packbits((eights >> b & 1).astype(np.uint8), axis=2)[:, :, 0].T.copy()
                       for b in range(n - 1, -1, -1)]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of every row with every anchor, as (row, anchor)."""
        eights = _in_eights(anchors)
        most = self.largest * int(np.abs(eights).sum(axis=(1, 2)).max(initial=0))
        sums = np.einsum("sk,agk->gsa", _SUBSETS, eights).astype(np.int32 if 4 * most < 1 << 31 else np.int64)
        rows = self.planes[0].shape[1]
        out = np.empty((rows, len(anchors)), sums.dtype)
        for start in range(0, rows, ROWS):
            part = slice(start, start + ROWS)
            total = out[part]
            found = np.empty_like(total)
            for i, plane in enumerate(self.planes):
                # The sign's plane counts as negative; each later plane is worth half the one before.
                total[:] = 0 if i == 0 else total << 1
                for table, picked in zip(sums, plane):
                    np.take(table, picked[part], axis=0, out=found, mode="clip")
                    total += found
                if i == 0:
                    np.negative(total, out=total)
        return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        # All that tie with the k-th take part in the final order.
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near].astype(np.int64)))[:k]]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, BitPlanes, pa.RecordBatch]]:
    """(candidates, their bit planes, some anchors) for all anchors of each vector size.

    Batches come sorted by vector size, candidates before anchors.
    """
    size, held, packed = None, [], None
    for batch in batches:
        kinds = np.stack([batch["size"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
        edges = np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *edges], [*edges, len(batch)]):
            part = batch.slice(start, stop - start)
            if not len(part):
                continue
            if part["size"][0].as_py() != size:
                size, held, packed = part["size"][0].as_py(), [], None
            if not part["asks"][0].as_py():
                held.append(part)
                continue
            if held and packed is None:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                packed = rows, BitPlanes(_vectors(rows["vector"]))
            if packed:
                for at in range(0, len(part), ANCHORS):
                    yield *packed, part.slice(at, ANCHORS)


def _visited(rows: DataFrame, anchors: DataFrame, shards: int, schema: str,
             chosen: Callable[[np.ndarray, np.ndarray, np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
    """``chosen(scores, ids, labels, anchor)`` of each anchor in each shard, as rows of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates, planes, some in _visits(batches):
            ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
            asked = some.select(["id", "label", "positives"]).to_pylist()
            out = [row for scores, anchor in zip(planes.scores(_vectors(some["vector"])).T, asked)
                   for row in chosen(np.ascontiguousarray(scores), ids, labels, anchor)]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = (rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
            .withColumn("asks", F.lit(False))
            .unionByName(everywhere.withColumn("asks", F.lit(True)), allowMissingColumns=True))
    return (both.repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "asks")
            .select("size", "asks", "id", "label", "vector", "positives").mapInArrow(scored, schema))


def _ranked(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels.

    Components become ``floor(scale * x)``. A negative's score lies between
    ``lowest`` and ``highest`` percent of the positive's. Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score), ties to the
    smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part. Vectors are compared with vectors of their own length. Of rows that
    repeat an id, one is used. An empty table gives no rows.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                                 integer_vector(F.col(vector_col), scale).cast("array<long>").alias("vector"))
                  .where("id is not null and label is not null and vector is not null")
                  .dropDuplicates(["id"]).withColumn("size", F.size("vector")), "labelled-vectors")
    shards = -(-rows.count() // SHARD_ROWS) or 1
    candidates = rows.drop("anchor")
    anchors = rows.where("anchor").drop("anchor")

    def closest(scores, ids, labels, anchor):
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for i in own[best(scores[own], ids[own], positives)].tolist():
            yield anchor["id"], ids[i], scores[i]

    def hardest(scores, ids, labels, anchor):
        other = np.flatnonzero(labels != anchor["label"])
        scores, ids = scores[other], ids[other]
        for positive in anchor["positives"]:
            # 100 * score <= highest * positive, and so on, in whole numbers.
            low, high = -(-lowest * positive["score"] // 100), highest * positive["score"] // 100
            fit = np.flatnonzero((scores >= low) & (scores <= high))
            for i in fit[best(scores[fit], ids[fit], negatives)].tolist():
                yield anchor["id"], positive["id"], ids[i], positive["score"], scores[i]

    no_positives = F.lit(None).cast("array<struct<id: long, score: long>>")
    near = _visited(candidates, anchors.withColumn("positives", no_positives), shards,
                    "anchor long, id long, score long", closest)
    known = (_ranked(near, ["anchor"], "score", "id", positives)
             .groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asking = stored(anchors.join(known, F.col("id") == F.col("anchor")).drop("anchor"), "anchors")
    found = _visited(candidates, asking, shards, "anchor_id long, positive_id long, negative_id long, "
                                                 "positive_score long, negative_score long", hardest)
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
