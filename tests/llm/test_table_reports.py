"""Reports over whole tables against plain Python, digests included; all rows are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import tiktoken
from spendscope.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river runs past old houses where people walk and talk about weather number {} and {}"
SPANISH = "el perro corre por la calle mientras los vecinos hablan sobre fiestas numero {} y {}"
RUDE = "you are a worthless stupid idiot and nobody wants your nonsense {}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    texts = [((SPANISH if i % 2 else ENGLISH).format(i * 7919, i * 104729), "es" if i % 2 else "en") for i in range(80)]
    passage = " ".join(f"shared{k}" for k in range(60))
    texts += [(f"{passage} one", "en"), (f"before {passage} two", "en"), (texts[0][0].upper(), "en"),
              (None, "en"), ("", None), ("12345 !!!", None)]
    return [(i, t, lang, ("web", "books", None)[i % 3], len(t or "")) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def found(df) -> dict:
    listed = df.collect()
    by_id = {r["doc_id"]: r for r in listed}
    assert len(by_id) == len(listed)
    return by_id


def test_token_digests(spark, folder, rows):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    public = tiktoken.Encoding("public", pat_str=queries.PRE_TOKENS, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(tokens)})
    result = found(queries.tokenized_documents(spark, folder))
    for i, text, *_ in rows:
        ids = public.encode_ordinary(text or "")
        assert tuple(result[i]) == (i, len(ids), sha(",".join(map(str, ids))), sha(text or ""))


def test_kept_word_digests(spark, folder, rows):
    result, first = found(queries.repeated_passages(spark, folder)), {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        covered = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                covered.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        assert tuple(result[i]) == (i, len(words), len(covered), sha(kept))
    assert result[81]["n_removed"] == 60


def test_languages_learn_nothing_from_held_out_rows(spark, folder, rows):
    result = found(queries.document_languages(spark, folder))
    for i, text, lang, *_ in rows:
        assert result[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= result[i]["score"] <= 1
        assert result[i]["lang_pred"] == (lang if re.search("[a-z]", text or "", re.I) else "und")


def test_toxicity_threshold_and_split(spark, tmp_path):
    texts = [(i, (RUDE if i % 4 == 0 else ENGLISH).format(i, i), "en", "web", 0) for i in range(120)]
    spark.createDataFrame(texts, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    # Labels of held-out rows are wrong on purpose: a model that read them would do worse.
    labels = [(i, int((i % 4 == 0) != (zlib.crc32(str(i).encode()) % 4 == 2))) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for i, row in found(queries.toxicity_scores(spark, str(tmp_path))).items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert row["predicted"] == int(row["score"] >= 0.3) == int(i % 4 == 0)
