"""Near-duplicate texts, from bottom-k sketches of their word shingles.

A text is the set of its distinct runs of ``words`` words. Its sketch is the
``size`` smallest hashes of that set, all from one hash function.

1. Inverted lists (retained value, text) generate overlaps. Two similar texts
   share most retained values, so they also share one among the few that are
   rarest in each of them; only those are listed. Boilerplate that many texts
   share therefore makes no candidates.
2. Each text of a list is compared with the list's smallest text. The sketches'
   union estimates the similarity; pairs that may reach the threshold are
   confirmed on their full sets.
3. Lists whose other members are not all connected by then are compared in
   full, in blocks: short sketches show which texts may be similar to one that
   they are not connected with, and only those are compared on their full sets. A block returns
   no more links than it has texts, so no group ever produces all its pairs.

Texts with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.components import connected_components
from spendscope.llm.storage import broadcast_if_small, stored
from spendscope.llm.word_arrays import text_slices, words_of

# Standard deviations by which two sketches' overlap may fall short of what the
# threshold leads to expect; at 5, about one pair at the very threshold in three
# million is missed.
_SPREAD = 5.0
#: Texts of one list that are compared with each other in one group.
BLOCK = 500
#: Retained values by which texts of a block are compared before their full sets are fetched.
SHORT = 64
#: Texts whose retained values are counted together to find the common ones.
COUNTED = 4096
#: A value that one in so many texts retains is common. With sketches of 256 values there
#: are at most 256 times as many common values, whatever the number of texts.
COMMON = 64
_SALTS = 256


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    for _, part in text_slices(texts):
        table = words_of(part, lower=True)
        runs = {n: table.runs(n) for n in range(1, words + 1)}
        for start, stop in zip(table.first[:-1], table.first[1:]):
            n = min(words, int(stop - start))
            yield np.unique(runs[n][start:stop - n + 1]) if n else np.zeros(0, np.uint64)


def _listed(kept: int, full: int, percent: int, size: int) -> int:
    """How many of its rarest retained values a text must list to meet every similar text."""
    share = percent / 100
    if full <= size * share:  # the sketches of both texts are complete
        return kept - int(np.ceil(share * kept - 1e-9)) + 1
    union = full / share
    spread = np.sqrt(kept * share * (1 - share) * max(0.0, 1 - kept / union))
    return kept - int(share * kept - _SPREAD * spread) + 1


def _often_retained(sketches: list[np.ndarray]) -> list[dict[str, int]]:
    """Values that one in ``COMMON`` of some texts retains, and how many of them do."""
    values, texts = np.unique(np.concatenate(sketches), return_counts=True)
    often = (texts > 1) & (COMMON * texts >= len(sketches))
    return [{"value": v, "texts": n} for v, n in zip(values[often].view(np.int64).tolist(), texts[often].tolist())]


def _common_values(known: DataFrame) -> DataFrame:
    """(value, common) for every value that one in ``COMMON`` texts or more surely retains.

    ``known`` holds the counts of :func:`_often_retained` for all texts, part by part. A
    value that twice as many texts retain reaches the limit even without the parts that
    did not report it.
    """
    texts = known.where("n_shingles is not null").count()
    return (known.select(F.explode("often").alias("part")).groupBy("part.value")
            .agg(F.sum("part.texts").alias("texts")).where(F.col("texts") * COMMON >= texts)
            .select("value", F.lit(True).alias("common")))


def _rare_values(docs: DataFrame, common: DataFrame, words: int, percent: int, size: int) -> DataFrame:
    """Inverted lists (value, doc_id) of the rarest retained values that at least two texts hold.

    Common values come last in every text, in the order of their hashes, so nobody has
    to count them, and their rows are spread over many tasks.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            ids, spare, sketches = [], [], []
            for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                key = xxhash.xxh3_128_digest(found.tobytes())
                if len(found) and key not in seen:  # copies within a task are one node anyway
                    seen.add(key)
                    ids.append(doc_id)
                    sketches.append(found[:size].view(np.int64))
                    kept = min(size, len(found))
                    spare.append(_listed(kept, len(found), percent, size) - kept)
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "spare": pa.array(spare, pa.int32()),
                "sketch": pa.ListArray.from_arrays(ends, np.concatenate([*sketches, np.zeros(0, np.int64)]))})

    values = (docs.mapInArrow(sketched, "doc_id long, spare int, sketch array<long>")
              .select("doc_id", "spare", F.explode("sketch").alias("value"))
              .join(F.broadcast(common), "value", "left")
              .withColumn("salt", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))).otherwise(0)))
    held = F.count(F.lit(1)).over(Window.partitionBy("value", "salt"))
    shared = (values.withColumn("texts", held)
              .withColumn("texts", F.when(F.col("common"), F.lit((1 << 63) - 1)).otherwise(F.col("texts")))
              .where("texts > 1"))
    # The order, by frequency and then value, is the same in every text. Values
    # that a text holds alone come first and fill places without making a list;
    # ``spare`` is the number of places less that of all values.
    per_text = (shared.groupBy("doc_id", "spare")
                .agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("shared"))
                .withColumn("places", F.col("spare") + F.size("shared"))
                .where("places > 0"))
    return per_text.select("doc_id", F.explode(F.expr("slice(shared, 1, places).value")).alias("value"))


def _similar(a: np.ndarray, b: np.ndarray, percent: int, size: int) -> bool:
    """Whether two shingle sets reach the threshold: first by their sketches' union, then exactly."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    union = np.union1d(a[:size], b[:size])[:size]
    k, share = len(union), percent / 100
    both = np.isin(union, a[:size], assume_unique=True) & np.isin(union, b[:size], assume_unique=True)
    if both.sum() < share * k - _SPREAD * np.sqrt(k * share * (1 - share)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                             percent, size)
                    for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(checked, "a long, b long"))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets of a block."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[value] > 1
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], value[a:b] - low] = 1
        common += held @ held.T
    return common


def _promising(group: pa.Table, percent: int) -> pa.Table:
    """The texts of one block that, by short sketches, may link their component to another one."""
    sketches = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["sketch"]]
    # Up to the lowest point where a sketch ends, all of them are complete.
    ends = [s[-1] for s, n in zip(sketches, group["n"].to_pylist()) if n > len(s)]
    if ends:
        sketches = [s[:np.searchsorted(s, min(ends), "right")] for s in sketches]
    sizes, common, share = np.array([len(s) for s in sketches]), _common(sketches), percent / 100
    union = sizes[:, None] + sizes - common
    near = common >= share * union - _SPREAD * np.sqrt(union * share * (1 - share))
    component = group["component"].to_numpy()
    near &= component[:, None] != component
    # Two texts that share several lists are compared in the first of them only.
    here = group["key"][0].as_py()
    earlier = [keys[keys < here] for keys in (k.values.to_numpy() for k in group["keys"])]
    near &= _common(earlier) == 0
    return group.select(["value", "band", "i", "j", "doc_id"]).filter(pa.array(near.any(axis=1)))


def _forest(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar texts of one block, fewer than it has texts."""
    ids = group["doc_id"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
    sizes, common = np.array([len(s) for s in sets], np.int64), _common(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    found, left = [], np.ones(len(sets), bool)
    while left.any():
        todo = [int(np.argmax(left))]
        left[todo] = False
        while todo:
            i = todo.pop()
            more = np.flatnonzero(linked[i] & left)
            left[more] = False
            todo += more.tolist()
            found += [(ids[i], ids[j]) for j in more]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _links_within_lists(lists: DataFrame, first: DataFrame, links: DataFrame, sets: DataFrame,
                        percent: int) -> DataFrame:
    """Links of texts that share a list and are not connected yet, on their full sets.

    ``first`` names the smallest text ``a`` of each list.
    """
    parts = connected_components(links)
    # Similar sets have similar sizes: the larger is at most one band above the smaller.
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)) + 1e-9)
    placed = (lists.join(parts.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
              .join(sets.select("doc_id", band.alias("band")).distinct(), "doc_id")
              # The smallest text has been compared with all others, so it needs no second look.
              .join(first, "value").where("a < doc_id")
              .select("value", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), "doc_id",
                      F.coalesce("component", "doc_id").alias("component")))
    open_lists = (placed.groupBy("value", "band")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                       F.count(F.lit(1)).alias("texts"),
                       F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
                  .where("low < high")
                  # Lists with the same members need one comparison.
                  .groupBy("texts", "members").agg(F.min(F.struct("value", "band")).alias("list")))
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    inside = stored(placed.join(open_lists.select("list.*", blocks.alias("blocks")), ["value", "band"])
                    .withColumn("key", F.xxhash64("value", "band")), "near-open-lists")
    members = (inside.withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("value", "band", F.least("block", "other").alias("i"),
                       F.greatest("block", "other").alias("j"), "doc_id", "component", "key"))
    block = ["value", "band", "i", "j"]
    short = sets.select("doc_id", "n", F.substring("shingles", 1, 8 * SHORT).alias("sketch"))
    keys = inside.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    promising = stored(members.join(short, "doc_id").join(keys, "doc_id").groupBy(*block).applyInArrow(
        lambda group: _promising(group, percent), "value long, band long, i int, j int, doc_id long"), "near-blocks")
    return (promising.join(sets.drop("n"), "doc_id").groupBy(*block)
            .applyInArrow(lambda group: _forest(group, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, words: int = 5, size: int = 256) -> DataFrame:
    """The group of near-duplicates that each row belongs to; one row per input row.

    Texts are linked if their shingle sets' intersection is at least ``percent``
    percent of their union; A-Z count as a-z. Returns (doc_id, n_shingles,
    component_id, kept): ``component_id`` is the smallest id reachable over
    links, and the row with that id is kept. A text without words is linked with
    nothing, and neither is a row without an id. Rows that repeat an id are one
    document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    often = pa.list_(pa.struct([("value", pa.int64()), ("texts", pa.int64())]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text; rows without ``n_shingles`` carry counts of retained values."""
        def result(ids: pa.Array, sizes: list, same: list, counts: list) -> pa.RecordBatch:
            return pa.record_batch({"doc_id": ids, "n_shingles": pa.array(sizes, pa.int64()),
                                    "same": pa.array(same, pa.binary()), "often": pa.array(counts, often)})

        nobody, sketches = pa.nulls(1, pa.int64()), []
        for batch in batches:
            sizes, same = [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(found[:size].copy())
                if len(sketches) == COUNTED:
                    yield result(nobody, [None], [None], [_often_retained(sketches)])
                    sketches = []
            yield result(batch.column(0), sizes, same, [None] * len(sizes))
        if sketches:
            yield result(nobody, [None], [None], [_often_retained(sketches)])

    measures = stored(rows.mapInArrow(
        measured, "doc_id long, n_shingles long, same binary, often array<struct<value: long, texts: long>>"),
        "near-sets")
    known = measures.where("n_shingles is not null").drop("often")
    named = rows.where(F.col("doc_id").isNotNull())
    common = stored(_common_values(measures), "near-common")
    lists = stored(_rare_values(named, common, words, percent, size), "near-lists")

    first = stored(lists.groupBy("value").agg(F.min("doc_id").alias("a")), "near-first")
    pairs = stored(lists.join(first, "value").where("a < doc_id")
                   .select("a", F.col("doc_id").alias("b")).distinct(), "near-pairs")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.record_batch({"doc_id": batch.column(0), "shingles": pa.array(found, pa.binary()),
                                   "n": pa.array([len(s) // 8 for s in found], pa.int64())})

    needed = broadcast_if_small(lists.select("doc_id").distinct())
    sets = stored(named.join(needed, "doc_id").mapInArrow(whole, "doc_id long, shingles binary, n long"),
                  "near-shingles")
    equal = (known.where("same is not null and doc_id is not null")
             .groupBy("same").agg(F.min("doc_id").alias("a")))
    copies = (known.join(equal, "same").where("a < doc_id").select("a", F.col("doc_id").alias("b")))
    links = stored(_confirmed(pairs, sets, percent, size).union(copies), "near-links")
    more = _links_within_lists(lists, first, links, sets, percent)
    parts = connected_components(links.union(more))
    component = F.coalesce("component", "doc_id")
    return (known.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, all columns unchanged."""
    kept = near_duplicates(docs, id_col, text_col, percent).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
