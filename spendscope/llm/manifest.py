"""Merkle manifest of a dataset: one root hash for all rows, and a short proof for each row.

Rows are leaves of one tree per group (such as a language), in key order. Every
``fanout`` consecutive nodes are hashed into their parent until one is left, the
group's root. The groups' roots are the leaves of a last tree, whose root stands for
the whole table. A row's proof is the siblings on its way up: with them, anyone who
knows the root can check the row alone.

The tree is built by a butterfly exchange. Leaves are cut into blocks of equal size,
and each block hashes its own subtree. Then the blocks swap roots round by round: in
round r, those that differ only in digit r of their number (base ``fanout``) form a
group, so every group has ``fanout`` members at most. Each member learns the others'
hashes, notes them in its proof, and hashes their parent itself. After the last round
every block holds the root and its whole upper proof, so nothing is sent back down.

Digests travel as text, and a hash covers its inputs one after another. Texts are
hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.storage import stored
from spendscope.operators.joins import small_side
from spendscope.operators.ordering import number_rows

#: Leaves of one block are the largest power of the fanout up to this.
BLOCK_LEAVES = 1 << 14

_STEP = "struct<before: string, after: string>"


def row_hash(*values: Column) -> Column:
    """Digest of some values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    shown = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in shown]), 256)


def proof_hash(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _height(leaves: int, fanout: int) -> int:
    height, reach = 0, 1
    while reach < leaves:
        height, reach = height + 1, reach * fanout
    return height


def _levels(leaves: list[str], height: int, fanout: int) -> list[list[str]]:
    """All levels of a block's subtree, leaves first."""
    levels = [leaves]
    for _ in range(height):
        nodes = levels[-1]
        levels.append([hashlib.sha256("".join(nodes[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(nodes), fanout)])
    return levels


def _exchanged(blocks: DataFrame, fanout: int, rounds: int) -> DataFrame:
    """``blocks`` (tree, block, blocks, node) with the tree's root as ``node`` and the upper proof."""
    state = blocks.withColumn("proof", F.array().cast(f"array<{_STEP}>"))
    for r in range(rounds):
        reach = F.lit(fanout ** r)
        low, up = F.col("block") % reach, F.floor(F.col("block") / (reach * fanout))
        # The last stretch may hold fewer blocks than the others: its blocks then also
        # answer in the groups where a partner is missing.
        present = F.least(reach, F.col("blocks") - (F.col("block") - low))
        sent = state.select(
            "tree", up.alias("up"), F.explode(F.sequence(low, reach - 1, present)).alias("low"),
            F.struct(F.floor(F.col("block") / reach).alias("place"), "node", "block", "blocks", "proof",
                     low.alias("own")).alias("member"))
        groups = sent.groupBy("tree", "up", "low").agg(F.sort_array(F.collect_list("member")).alias("members"))
        me, nodes = F.col("me"), F.col("members")

        def joined(test) -> Column:
            return F.array_join(F.transform(F.filter(nodes, test), lambda m: m["node"]), "")

        step = F.struct(joined(lambda m: m["place"] < me["place"]).alias("before"),
                        joined(lambda m: m["place"] > me["place"]).alias("after"))
        growing = me["blocks"] > reach  # smaller trees are complete
        state = (groups.select("tree", "low", "members", F.explode("members").alias("me"))
                 .where(me["own"] == F.col("low"))
                 .select("tree", me["block"].alias("block"), me["blocks"].alias("blocks"),
                         F.when(growing, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(me["node"]).alias("node"),
                         F.when(growing, F.concat(me["proof"], F.array(step))).otherwise(me["proof"]).alias("proof")))
    return state


def _trees(leaves: DataFrame, order: Sequence[Column], fanout: int) -> tuple[DataFrame, DataFrame]:
    """(``leaves`` with ``subroot`` and ``proof``, the trees' roots) for leaves (tree, leaf, row)."""
    block_height = _height(BLOCK_LEAVES + 1, fanout) - 1 or 1
    size = fanout ** block_height
    numbered = number_rows(leaves, [F.col("tree").asc_nulls_first(), *order], "place")
    spans = small_side(numbered.groupBy(F.col("tree").alias("_tree"))
                       .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves")))
    place = F.col("place") - F.col("first")
    placed = numbered.join(spans, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        "tree", F.floor(place / size).alias("block"), place.alias("place"), "leaves", "leaf", "row")

    def levels(group: pa.Table) -> list[list[str]]:
        n = group["leaves"][0].as_py()
        return _levels(group["leaf"].to_pylist(), min(block_height, _height(n, fanout)), fanout)

    def root(group: pa.Table) -> pa.Table:
        return pa.table({"tree": group["tree"][:1], "block": group["block"][:1],
                         "blocks": pa.array([-(-group["leaves"][0].as_py() // size)], pa.int64()),
                         "node": levels(group.sort_by("place"))[-1]})

    def proven(group: pa.Table, upper: pa.Table) -> pa.Table:
        group, above = group.sort_by("place"), upper["proof"][0].as_py()
        below = levels(group)[:-1]
        before, after = [], []
        for i in range(len(group)):
            for nodes in below:
                start = i - i % fanout
                before.append("".join(nodes[start:i]))
                after.append("".join(nodes[i + 1:start + fanout]))
                i //= fanout
            before += [step["before"] for step in above]
            after += [step["after"] for step in above]
        ends = np.arange(len(group) + 1, dtype=np.int32) * (len(below) + len(above))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           ["before", "after"])
        return pa.table({"tree": group["tree"], "leaf": group["leaf"], "row": group["row"],
                         "subroot": pa.array([upper["node"][0].as_py()] * len(group), pa.string()),
                         "proof": pa.ListArray.from_arrays(ends, steps)})

    by_block = placed.groupBy("tree", "block")
    own = leaves.select("tree", "leaf", "row").schema
    roots = stored(placed.drop("row").groupBy("tree", "block").applyInArrow(root, T.StructType(
        [own["tree"], *T.StructType.fromDDL("block long, blocks long, node string")])), "block-roots")
    most = roots.agg(F.max("blocks")).first()[0] or 1
    upper = stored(_exchanged(roots, fanout, _height(most, fanout)), "block-proofs")
    found = by_block.cogroup(upper.groupBy("tree", "block")).applyInArrow(proven, T.StructType(
        [*own, *T.StructType.fromDDL(f"subroot string, proof array<{_STEP}>")]))
    return found, upper.where("block = 0").select("tree", "node")


def manifest(leaves: DataFrame, key_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
             fanout: int = 2) -> DataFrame:
    """``leaves`` with ``subroot`` of the row's group, ``root`` of the table, and ``proof``.

    ``leaves`` holds a key, a group and a leaf hash per row (see :func:`row_hash`);
    other columns pass through, but for those named like a result. Leaves ascend by key, then hash; groups ascend as
    bytes. Null keys and the null group come first. ``proof`` lists, from the leaf up
    to the root, the digests to the left and to the right on each level; a last node
    without siblings has empty ones. An empty table gives no rows and has no root.
    """
    names = [c for c in leaves.columns if c not in (group_col, leaf_col, "subroot", "root", "proof")]
    rows = leaves.select(F.col(group_col).alias("tree"), F.col(leaf_col).alias("leaf"), F.struct(*names).alias("row"))
    found, roots = _trees(rows, [F.col("row")[key_col].asc_nulls_first(), F.col("leaf")], fanout)
    groups = roots.select(F.lit(0).alias("tree"), F.col("node").alias("leaf"), F.struct("tree").alias("row"))
    tops, _ = _trees(groups, [F.col("row.tree").asc_nulls_first()], fanout)
    tops = small_side(tops.select(F.col("row.tree").alias("_group"), F.col("subroot").alias("_root"),
                                  F.col("proof").alias("_above")))
    return (found.join(tops, F.col("tree").eqNullSafe(F.col("_group")))
            .select(*[F.col("row")[c].alias(c) for c in names], F.col("tree").alias(group_col),
                    F.col("leaf").alias(leaf_col), "subroot", F.col("_root").alias("root"),
                    F.concat("proof", "_above").alias("proof")))
