"""Merkle manifest against a brute-force version, on rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spendscope.llm import manifest, queries


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings from the leaf up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % fanout
            paths[leaf] += [n for k, n in enumerate(nodes[start:start + fanout], start) if k != i]
            at[leaf] = i // fanout
        nodes = [_h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def _value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


@pytest.mark.parametrize("block, fanout", [(2, 2), (4, 2), (9, 3), (1 << 14, 2)])
def test_equals_brute_force(spark, monkeypatch, block, fanout):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    sizes = {None: 13, "": 1, "de": 2, "en": 37, "é": 3, "zz": 16}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 1009, lang, f"tëxt {n}" if n % 5 else None, "x"))
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(5)
    leaves = df.withColumn("leaf", manifest.row_hash(F.col("doc_id"), F.col("text")))
    out = manifest.manifest(leaves, fanout=fanout)
    found = {r.doc_id: r for r in out.withColumn("digest", manifest.proof_hash(F.col("proof")))
             .withColumn("again", manifest.root_of(F.col("leaf"), F.col("proof"))).collect()}

    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in order:
        own = sorted((i, text) for i, la, text, _ in rows if la == lang)
        hashes = [_h(_value(i), _value(text)) for i, text in own]
        trees[lang] = [i for i, _ in own], hashes, *_tree(hashes, fanout)
    root, above = _tree([trees[lang][2] for lang in order], fanout)
    assert len(found) == len(rows)
    for lang, top in zip(order, above):
        for i, leaf, path in zip(trees[lang][0], trees[lang][1], trees[lang][3]):
            r = found[i]
            assert (r.lang, r.leaf, r.subroot, r.root) == (lang, leaf, trees[lang][2], root)
            assert r.digest == _h(*path, *top) and r.again == root


def test_changed_rows_are_found(spark):
    rows = [(i, None, "en" if i % 3 else None, i if i % 4 else None, "text", i + (i == 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, sent long")
    found = queries.verified_rows(df.where("n_chars is not null"), {"n_chars": "sent"}).collect()
    assert [r.doc_id for r in found if not r.verified] == [5] and len(found) == 15


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "b")], "doc_id long, lang string, leaf string")
    found = manifest.manifest(df).select(manifest.root_of(F.col("leaf"), F.col("proof")).alias("again"), "root").collect()
    assert len(found) == 3 and all(r.again == r.root for r in found)
    assert manifest.manifest(df.limit(0)).count() == 0
