"""Exact top-k search by inner product with a KD-tree per shard of vectors.

Vectors are dealt into shards of bounded size. Each shard's tree splits at the
median of its widest dimension and keeps a tight bounding box per node, which
limits the score that any vector inside can reach with a query. The search opens
the most promising node first and stops when no box can beat the k-th score.

A query first searches the shard that it lies in. The k-th score found there goes
along to all other shards, where most boxes then need no look.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard, and queries that a shard's tree serves in one task.
SHARD_ROWS = 20_000
QUERY_BLOCK = 20_000
_LEAF = 128

_RESULT = "query_id long, vec_id long, score long"


class KdTree:
    """Boxes and children of a median-split tree over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.low, self.high, self.below = [], [], [], []
        todo = [(np.arange(len(vectors)), -1)]
        while todo:
            rows, parent = todo.pop()
            node, inside = len(self.rows), vectors[rows]
            low, high = inside.min(axis=0), inside.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.rows.append(rows)
            self.below.append([])
            if parent >= 0:
                self.below[parent].append(node)
            axis = int(np.argmax(high - low))
            if len(rows) > _LEAF and high[axis] > low[axis]:
                order = np.argpartition(inside[:, axis], len(rows) // 2)
                todo += [(rows[order[:len(rows) // 2]], node), (rows[order[len(rows) // 2:]], node)]

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product possible in each node's box, per query."""
        return np.maximum(queries, 0) @ np.array(self.high).T + np.minimum(queries, 0) @ np.array(self.low).T


def _best(tree: KdTree, reach: np.ndarray, query: np.ndarray, own: int, least: float,
          ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows that score ``least`` or more."""
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    ahead = [(-reach[0], 0)]
    while ahead and -ahead[0][0] >= least:
        _, node = heappop(ahead)
        if tree.below[node]:
            for child in tree.below[node]:
                heappush(ahead, (-reach[child], child))
            continue
        rows = tree.rows[node]
        score = vectors[rows] @ query
        good = (score >= least) & (ids[rows] != own)
        found = np.concatenate([found, ids[rows[good]]])
        scores = np.concatenate([scores, score[good]])
        order = np.lexsort((found, -scores))[:k]
        found, scores = found[order], scores[order]
        if len(found) == k:
            least = max(least, scores[-1])
    return found, scores


def _rows_of(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors of its shard for every row of ``queries``."""
    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = ([], [], [])
        if len(shard) and len(block):
            ids, inside, wanted = shard["vec_id"].to_numpy(), _rows_of(shard["vector"]), _rows_of(block["vector"])
            tree = KdTree(inside)
            for own, query, least, reach in zip(block["query_id"].to_pylist(), wanted,
                                                block["least"].to_pylist(), tree.reach(wanted)):
                found, scores = _best(tree, reach, query, own, least, ids, inside, k)
                for column, values in zip(out, ([own] * len(found), found.tolist(), scores.astype(np.int64).tolist())):
                    column.extend(values)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), out)})

    keys = ["size", "shard", "block"]
    # New column names tell Spark that the two sides are different tables.
    asked = queries.select(*[F.col(c).alias(f"q_{c}" if c in keys else c)
                             for c in (*keys, "query_id", "vector", "least")])
    return vectors.groupBy(*keys).cogroup(asked.groupBy(*[f"q_{c}" for c in keys])).applyInArrow(searched, _RESULT)


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` other rows with the highest integer inner product, for each query row.

    Returns (query_id, rank, vec_id, score), ties to the smaller id; a query with
    fewer than ``k`` candidates gets all of them. Rows without an id, without a
    vector, or with a null or non-finite component take no part. Vectors are
    compared with vectors of their own length. Rows that repeat the query's id
    are not its candidates.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), is_query.alias("asks"),
                          integer_vector(F.col(vector_col), scale).alias("vector")) \
        .where("vec_id is not null and vector is not null")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asking // QUERY_BLOCK) or 1
    dealt = rows.withColumn("size", F.size("vector")) \
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    copies = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (dealt.where("asks").dropDuplicates(["vec_id"])
               .withColumnRenamed("vec_id", "query_id")
               .withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int")))
    near = _search(copies, queries.withColumn("least", F.lit(float("-inf"))), k)
    found = near
    if shards > 1:
        worst = (near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"))
                 .select("query_id", F.when(F.col("n") == k, F.col("low").cast("double")).alias("least")))
        others = (queries.join(worst, "query_id", "left")
                  .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .where("other <> shard").drop("shard").withColumnRenamed("other", "shard")
                  .withColumn("shard", F.col("shard").cast("long")))
        found = near.union(_search(copies, others, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
