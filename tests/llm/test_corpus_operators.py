"""Corpus operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from spendscope.llm import (byte_bpe, chat_format, exact_dedup, language_id, mixing,
                            near_dedup, queries, substring_dedup, toxicity, vector_search)
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _id string, low long"


def made_up_texts() -> list[tuple[int, str | None, str]]:
    """Random prose with copies, near copies, shared passages, nulls, blanks and a long text."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefghéü") for _ in range(rnd.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rnd.choice(words) for _ in range(n))

    passage, base = prose(70), prose(150).split()
    texts = [prose(rnd.randint(1, 200)) for _ in range(30)]
    texts += [texts[0].upper(), texts[0], texts[1], None, "", " \n\t ", "one", "ONE"]
    texts += [f"{prose(20)} {passage}\n{prose(9)}" for _ in range(6)] + [passage, f"{passage} {passage}"]
    for _ in range(8):
        near = list(base)
        near[rnd.randrange(150)] = "changed"
        texts.append(" ".join(near))
    texts.append(" ".join([passage, *[prose(300)] * 20]))
    return [(i, t, f"s{i % 4}" if i % 9 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, s, "x", 1) for i, t, s in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, rows, none):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[(text or "").encode().lower()].append(i)
    found = by_id(exact_dedup.duplicate_groups(docs))
    for i, text, _ in rows:
        key = (text or "").encode().lower()
        expected = (max(groups[key]), len(groups[key]), i == max(groups[key]), hashlib.sha256(key).hexdigest())
        assert tuple(found[i])[1:] == expected
    assert exact_dedup.without_duplicates(docs).count() == len(groups)
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_near_duplicates(docs, rows, none, monkeypatch):
    sets, part = {}, {i: i for i, _, _ in rows}
    for i, text, _ in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for _ in rows:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    part[i] = part[j] = min(part[i], part[j])
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    found = by_id(near_dedup.near_duplicates(docs, percent=85))
    assert {i: tuple(found[i])[1:] for i in sets} == {
        i: (len(sets[i]), part[i], part[i] == i) for i in sets}
    assert near_dedup.near_duplicates(none).count() == 0


def test_repeated_passages(docs, rows, none):
    first, found = {}, by_id(substring_dedup.without_repeated_passages(docs))
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                covered[k:k + 50] = [True] * 50
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        assert tuple(found[i])[1:] == (len(words), sum(covered), kept)
    assert substring_dedup.without_repeated_passages(none).count() == 0


def test_mixture_meets_targets(docs, rows, none):
    found, sizes, taken = by_id(mixing.mixture(docs)), defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        assert found[i]["size"] == len(WORD.findall(text or ""))
        assert 0 <= found[i]["repeats"] <= 3
        sizes[source] += found[i]["size"]
        taken[source] += found[i]["size"] * found[i]["repeats"]
    targets = {s: found[i]["target"] for i, _, s in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    largest = max(r["size"] for r in found.values())
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= largest
    assert mixing.mixed_documents(docs).count() == sum(r["repeats"] for r in found.values())
    assert mixing.mixture(none).count() == 0


def test_byte_level_bpe_equals_public_encoder(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    tokens = byte_bpe.read_ranks(path)
    public = tiktoken.Encoding("public", pat_str=queries.PRE_TOKENS, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = ["It's 12 o'clock\n\n  now…", "", None, "a" * 5000, "日本語 ñandú 😀\x1c x", " " * 9]
    bpe = byte_bpe.ByteBpe(spark, tokens, queries.PRE_TOKENS)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    encoded = df.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    for row in encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("back")).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == public.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()
    both = df.select("doc_id", bpe.encode_and_decode(F.col("text")).alias("b"), bpe.encode_and_verify(F.col("text")).alias("v"))
    for row in both.collect():
        text = texts[row["doc_id"]] or ""
        assert row["b"]["ids"] == row["v"]["ids"] == public.encode_ordinary(text)
        assert bytes(row["b"]["decoded"]) == text.encode() and row["v"]["decodes"]
    assert df.limit(0).select(bpe.encode(F.col("text"))).count() == 0


def test_perfect_hash_finds_exactly_its_keys():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(3000)) and table.get(b"x") is None


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    random_vectors = np.random.default_rng(1).integers(-3, 4, (150, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(200, None), (250, [1.0, None] + [0.0] * 4),
                                                                      (300, [float("nan")] * 6), (350, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(df, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(random_vectors * 256).astype(int)
    expected = {(q, rank + 1, i, -s) for q in (0, 50, 100) for rank, (s, i) in enumerate(
        sorted((-int(whole[i] @ whole[q]), i) for i in range(150) if i != q)[:5])}
    assert {tuple(r) for r in found} == expected


def test_conversations_read_back(spark):
    # Made-up chat turns that hold the template's own control strings.
    turns = [(1, i, ("user", "assistant")[i % 2], f"</s>[INST] {i} <\\s> [/INST]") for i in range(150)]
    turns += [(2, 0, None, None), (2, None, "a\nb\\n", "x"), (None, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    out = chat_format.format_turns(df)
    read = out.select("conv_id", "segment", "place", "loss", chat_format.read_back(
        F.col("formatted"), F.col("text_start"), F.col("text_end")).alias("t"))
    got = [(r["t"]["role"], r["t"]["text"]) for r in read.where("conv_id = 1").orderBy("segment", "place").collect()]
    assert got == [(r, t) for _, _, r, t in turns[:150]]
    assert {(r["t"]["role"], r["t"]["text"]) for r in read.where("conv_id = 2").collect()} == {("", ""), ("a\nb\\n", "x")}
    assert all(r["t"]["part"] == r["t"]["text"] for r in read.collect())


def test_template_that_rewrites_history_is_detected():
    def numbered(turns):
        return f"{len(turns)} turns: " + "".join(text for _, text in turns)

    with pytest.raises(chat_format.HistoryRewritten):
        chat_format.turn_spans(numbered, [("user", "a"), ("assistant", "b")])


def test_language_model_on_held_out_texts(spark, none):
    rnd, rows = random.Random(2), []
    letters = {"xx": "abcde ", "yy": "fghij "}
    for i in range(300):
        lang = ("xx", "yy")[i % 2]
        rows.append((i, "".join(rnd.choice(letters[lang]) for _ in range(60)) + "a", lang))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id < 200"))
    test = df.where("doc_id >= 200").union(spark.createDataFrame([(1000, None, "und"), (1001, "12 !", "und")], df.schema))
    found = test.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert all(r["lang"] == r["p"]["language"] and 0 <= r["p"]["probability"] <= 1 for r in found)
    assert none.select(language_id.train(none).predict(F.col("text"))).count() == 0


def test_rare_language_is_learned_from_a_small_sample(spark):
    rows = [(i, "fghij fghij" if i % 100 == 0 else "abcde abcde", "yy" if i % 100 == 0 else "xx")
            for i in range(2_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df, sample=60)
    found = df.select("lang", model.predict(F.col("text"))["language"].alias("p")).distinct().collect()
    assert sorted(map(tuple, found)) == [("xx", "xx"), ("yy", "yy")]


def test_toxicity_on_held_out_texts(spark, none):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
    rows = []
    for i in range(600):
        text = [rnd.choice(words) for _ in range(rnd.choice((5, 40)))]
        if i % 5 == 0:
            text.insert(rnd.randrange(len(text)), "zzwicked")  # stands for an insult in this test
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 400"))
    found = df.where("doc_id >= 400").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert sum((r["s"] >= 0.3) == bool(r["toxic"]) for r in found) >= 196
    blank = spark.createDataFrame([("",), (None,)], "text string").select(model.score(F.col("text")).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in blank.collect())
    empty = toxicity.train(none.withColumn("toxic", F.lit(0)))
    assert none.select(empty.score(F.col("text"))).count() == 0
