"""Line-first cleaning against a brute-force version; all texts are made up for these tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendscope.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text: str) -> tuple[int, ...]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = ["", None, " \n\t", "a a a a", "a b c", "a b c a b c", "é\x1cü x y\r\nz\r\nz\r\n", "x " * 50_000]
    texts += ["".join(rnd.choice(["a", "b", "é", "|", " ", " ", "\n", "\n\n"]) for _ in range(rnd.randrange(400)))
              for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in df.select("doc_id", line_quality.line_report(F.col("text")).alias("r")).collect():
        assert tuple(row.r)[:5] == _expected(texts[row.doc_id] or "")


@pytest.mark.parametrize("line, rule", [
    ("Home | News | Sport | Contact", "navigation"), ("Start › Shop › Shoes", "navigation"),
    ("© 2020 Example. All rights reserved.", "boilerplate"), ("Read more", "punctuation"),
    ("BUY!! NOW!! CHEAP!! OFFERS!! HERE!!", "punctuation"), ("She closed the door.", None), ("„Schon gut“, sagte er.", None),
    ("It cost 12.50 (about 10% less), he said.", None), ("a long line of plain words that goes on and on without any mark", None)])
def test_rule_of_a_line(line, rule):
    assert line_quality.failed_rule(line, len(line.split())) == rule


def test_documents_lose_bad_lines_or_are_rejected(spark):
    body = "\n".join(f"Word{i} and thing{i} make line{i} that ends here{i}, as it{i} should." for i in range(10))
    menu = "\n".join(f"Page{i} | Shop{i} | News{i} | Help{i}" for i in range(12))
    texts = [body, f"Home | News | Shop\n{body}\nAll rights reserved.", f"{menu}\n{body[:300]}", "Too short.", None, ""]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    kept = line_quality.good_documents(df)
    assert kept.columns == df.columns
    assert {r.doc_id: (r.text, r.n_words) for r in kept.collect()} == {0: (body, 7), 1: (body, 7)}
    assert line_quality.good_documents(df.limit(0)).count() == 0
