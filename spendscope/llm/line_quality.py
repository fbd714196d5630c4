"""Clean texts line by line, then reject documents that lose too much of their text.

Every line is judged on its own, so a good article keeps its body when only its
menu and footer are bad. A line fails by the first of these rules:

* ``boilerplate``: a short line with a stock phrase of web pages or licences;
* ``navigation``: a line of entries set apart by bars, arrows or bullets;
* ``punctuation``: a line with more marks than writing has, or a short line
  that no closing mark ends, such as a caption or a button.

Failing lines are removed. The whole text is also checked for length and for
sequences of three words that recur, which no single line shows.
"""

from __future__ import annotations

import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendscope.llm.word_arrays import text_slices

#: What separates words.
SPACES = " \t\n\v\f\r"
#: Characters that writing seldom needs.
SYMBOLS = "#*$%&|<>"
#: Marks that may close a sentence, also inside quotes or brackets.
CLOSING = tuple(".!?:;…。！？：；،؟।\"'”’»)]")

_BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy|"
    r"cookie|javascript|lorem ipsum|subscribe to our|sign up for|log ?in to|click here|powered by|copyright ©",
    re.IGNORECASE)
_SEPARATOR = re.compile(r"[|»›→•·>]")
_MARK = re.compile(r"[^\w\s]")

#: Words up to which a line counts as short.
SHORT_LINE = 12
#: Share of a line's characters that may be marks.
MOST_MARKS = 0.2

RULES = ("boilerplate", "navigation", "punctuation")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(f"n_{r}_lines" for r in RULES),
           "n_words_left")
_RESULT = f"struct<{', '.join(f'{c}: long' for c in _COUNTS)}, text: string>"


def failed_rule(line: str, n_words: int) -> str | None:
    """The first rule that a line of ``n_words`` words breaks, or None."""
    if n_words <= 2 * SHORT_LINE and _BOILERPLATE.search(line):
        return "boilerplate"
    if 4 * (separators := len(_SEPARATOR.findall(line))) >= n_words - separators and separators:
        return "navigation"
    shown = line.strip(SPACES)
    if len(_MARK.findall(shown)) > max(2, MOST_MARKS * len(shown)):
        return "punctuation"
    if n_words <= SHORT_LINE and not shown.endswith(CLOSING):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a sequence of three words found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    # Each word is named by where it first occurs, so equal numbers mean equal words.
    first: dict[bytes, int] = {}
    name = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    pairs = np.unique(name[:-1] * n + name[1:], return_inverse=True)[1]
    _, which, found = np.unique(pairs[:-1] * n + name[2:], return_inverse=True, return_counts=True)
    again = found[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def _measured(text: str) -> tuple[list[int], str]:
    """The counts of one text in the order of ``_COUNTS``, and its lines that stay."""
    words = text.encode().split()  # splits at the same six characters as SPACES
    seen: set[str] = set()
    repeats, kept, left, failed = 0, [], 0, dict.fromkeys(RULES, 0)
    for line in text.split("\n"):
        n = len(line.encode().split())
        if not n:
            kept.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        if rule := failed_rule(line, n):
            failed[rule] += 1
        else:
            left += n
            kept.append(line)
    letters = len(text) - sum(map(text.count, SPACES))
    return [len(words), letters, sum(map(text.count, SYMBOLS)), repeats, repeated_words(words),
            *failed.values(), left], "\n".join(kept)


def _reported(texts: pa.Array) -> pa.Array:
    rows, cleaned = [], []
    for _, part in text_slices(texts):
        for text in part:
            counts, left = _measured(text.as_py())
            rows.append(counts)
            cleaned.append(left)
    columns = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
    return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(cleaned, pa.string())],
                                      [*_COUNTS, "text"])


def line_report(text: Column) -> Column:
    """Struct of a text's counts and, as ``text``, its lines that pass every rule.

    * ``n_words``, ``word_chars``, ``n_symbols``: words, their characters, and symbols;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in a sequence of three that recurs in the text;
    * ``n_boilerplate_lines``, ``n_navigation_lines``, ``n_punctuation_lines``: failing lines;
    * ``n_words_left``: words of the lines that pass.

    Null counts as an empty text. Blank lines always pass.
    """
    # Spark may otherwise measure anew for every column that uses the struct.
    return arrow_udf(_reported, _RESULT).asNondeterministic()(text)


def too_short_or_repetitive(report: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """True if a text has too few words, or more than ``most_repeated`` percent in recurring sequences."""
    return ((report["n_words"] < least_words)
            | (100 * report["n_repeat_words"] > most_repeated * report["n_words"]))


def loses_too_much(report: Column, most_lost: int = 50) -> Column:
    """True if the failing lines hold more than ``most_lost`` percent of a text's words."""
    return 100 * (report["n_words"] - report["n_words_left"]) > most_lost * report["n_words"]


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without rejected documents, failing lines removed from the others' texts.

    Other columns stay as they are. Documents without text are rejected; an empty
    table gives an empty table.
    """
    report = F.col("_line_report")
    judged = docs.withColumn("_line_report", line_report(F.col(text_col)))
    return (judged.where(~too_short_or_repetitive(report) & ~loses_too_much(report))
            .withColumn(text_col, report["text"]).drop("_line_report"))
