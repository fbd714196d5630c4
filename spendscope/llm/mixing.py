"""Mix the sources of a corpus to target weights, with a limit on repetition.

Targets come from water-filling. Every source first gets its weight's share of
all words. A source whose share exceeds ``max_epochs`` times its size is clamped
there, and the excess is shared out again by weight among the others, until no
source is above its limit. A document is then repeated as often as its source's
target needs: every document the whole number of times, plus once more for the
documents that come first in a seeded order, until the target is reached.

All steps are DataFrame operations. The one table that later steps share has a
row per source. Each document's repetitions follow from that row and the
document's own id, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.storage import stored
from spendscope.operators.ordering import number_rows

#: A word is a run of characters other than blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"

# The seeded order of a source's documents is cut into this many stretches;
# only the stretch in which the target is reached has its rows put in order.
_STRETCH_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(doc_id: Column, seed: int) -> Column:
    """The document's place in the seeded order, 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def _level(sources: DataFrame) -> float:
    """Words per unit of weight at which the unclamped sources' targets settle."""
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = (total or 0) / (weights or 1), 0
    while True:
        over = F.col("limit") <= F.col("weight") * F.lit(level)
        n, taken, rest = sources.agg(
            F.count_if(over), F.sum(F.when(over, F.col("limit"))),
            F.sum(F.when(~over, F.col("weight")))).first()
        if n == clamped or not rest:
            return level
        level, clamped = (total - taken) / rest, n


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """One row per source: its size, target, whole repetitions and the last place repeated once more.

    ``sizes`` has (doc_id, source, size). Sources in code-point order, null
    last, take the ``weights`` in turn. A source without words has target 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = number_rows(per_source, [F.col("source").asc_nulls_last()], name="turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(turn.select(
        "source", "source_size", weight.alias("weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("limit")), "mix-sources")
    share = F.col("weight") * F.lit(_level(sources))
    target = F.least("limit", share)
    ratio = F.when(F.col("source_size") == 0, 0.0) \
        .when(F.col("limit") <= share, float(max_epochs)).otherwise(target / F.col("source_size"))
    targets = sources.select(
        "source", "source_size", target.alias("target"), F.floor(ratio).alias("whole"),
        ((ratio - F.floor(ratio)) * F.col("source_size")).alias("wanted"))

    placed = sizes.select("source", "size", _place(F.col("doc_id"), seed).alias("place"))
    stretch = F.shiftright("place", 63 - _STRETCH_BITS)
    by_source = Window.partitionBy("source")
    running = by_source.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # The stretch in which each source reaches its wanted words, and what is still missing there.
    last = (placed.groupBy("source", stretch.alias("stretch")).agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .join(targets.select(F.col("source").alias("_source"), "wanted"),
                  F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("before") < F.col("wanted"))
                   & (F.col("wanted") <= F.col("before") + F.col("words")))
            .select("_source", F.col("stretch").alias("_stretch"),
                    (F.col("wanted") - F.col("before")).alias("missing")))
    in_order = by_source.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # A document at the border is taken if that comes closer to the target than leaving it.
    taken = (F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2
             <= F.col("missing"))
    border = (placed.join(last, F.col("source").eqNullSafe(F.col("_source"))
                          & (stretch == F.col("_stretch")))
              .select("source", "_stretch", "place", taken.alias("taken"))
              .groupBy("source")
              .agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("place"),
                   (F.shiftleft(F.max("_stretch"), 63 - _STRETCH_BITS) - 1).alias("earlier"))
              .select(F.col("source").alias("_source"),
                      F.coalesce("place", "earlier").alias("last_place")))
    plan = (targets.join(border, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "whole",
                    F.coalesce("last_place", F.lit(-1)).alias("last_place")))
    return stored(plan, "mix-plan")


def _with_plan(docs: DataFrame, plan: DataFrame, id_col: str, source_col: str,
               seed: int) -> tuple[DataFrame, Column]:
    renamed = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    repeats = (F.col("_mix_whole")
               + (_place(docs[id_col], seed) <= F.col("_mix_last_place")).cast("long"))
    return docs.join(renamed, docs[source_col].eqNullSafe(F.col("_mix_source"))), repeats


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source", weights: Sequence[float] = (5, 2, 1),
            max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document; one row per input row.

    Returns (doc_id, size, source_size, target, repeats). Null text has size 0,
    and null is a source of its own. Rows that repeat an id are repeated alike.
    An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    plan = mixing_plan(sizes, weights, max_epochs, seed)
    joined, repeats = _with_plan(sizes, plan, "doc_id", "source", seed)
    return joined.select("doc_id", "size", F.col("_mix_source_size").alias("source_size"),
                         F.col("_mix_target").alias("target"), repeats.alias("repeats"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", weights: Sequence[float] = (5, 2, 1),
                    max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    plan = mixing_plan(sizes, weights, max_epochs, seed)
    joined, repeats = _with_plan(docs, plan, id_col, source_col, seed)
    times = F.explode(F.array_repeat(F.lit(True), repeats.cast("int")))
    return joined.select(*[docs[c] for c in docs.columns], times.alias("_mix_copy")).drop("_mix_copy")
