"""Format conversations for training with any chat template, and find each turn in the result.

A template is used as a black box that turns a list of turns into one string.
Rendering ever longer beginnings of a conversation and comparing each result
with the one before shows which stretch a turn added. A template that changes
what it had written for earlier turns is detected, since no span would then hold.
A second rendering with a marker in place of the text shows where in its stretch
the text lies; for assistant turns that is the part under the loss mask.

Long conversations are cut into segments of ``SEGMENT`` turns, so that neither
the quadratic cost of growing beginnings nor one huge conversation grows with the
data. Every segment but the first is rendered behind the conversation's opening turn
and its latest turns. It is rendered again behind the whole segment before it; a
template whose output then differs looks further back, and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Turn = tuple[str, str]  # role, text
Template = Callable[[Sequence[Turn]], str]

#: Turns that are rendered together.
SEGMENT = 64
_MARKER = "\ue000"  # private-use character that templates have no reason to write

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


class HistoryRewritten(ValueError):
    """The template changes its output for earlier turns, or what it adds depends on turns far back."""


def escape(text: str) -> str:
    """Text in which no control string of :func:`instruct_template` occurs; reversible."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruct_template(turns: Sequence[Turn]) -> str:
    """Assistant turns end in ``</s>``; all others are ``<s>[INST]role``, a line end, text, ``[/INST]``."""
    return "".join(
        f"{escape(text)}</s>" if role == "assistant" else
        f"<s>[INST]{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}"
        f"\n{escape(text)}[/INST]"
        for role, text in turns)


def read_turn(formatted: str) -> Turn:
    """Role and text of one turn as :func:`instruct_template` wrote it."""
    if not formatted.startswith("<s>[INST]"):
        return "assistant", unescape(formatted[:-len("</s>")])
    role, text = formatted[len("<s>[INST]"):-len("[/INST]")].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def turn_spans(template: Template, turns: Sequence[Turn], before: Sequence[Turn] = ()) -> list[tuple[str, int, int]]:
    """What each turn adds to the output, with start and end of its text in that.

    The turns continue a conversation that holds the turns ``before``.
    """
    done, found = template(before) if before else "", []
    for i, (role, text) in enumerate(turns):
        shown = template([*before, *turns[:i + 1]])
        marked = template([*before, *turns[:i], (role, _MARKER)])
        if not shown.startswith(done) or not marked.startswith(done):
            raise HistoryRewritten(f"the template rewrites its output when turn {i + 1} is added")
        start = marked.index(_MARKER, len(done))
        found.append((shown[len(done):], start - len(done), len(shown) - (len(marked) - start - 1) - len(done)))
        done = shown
    return found


def later_spans(template: Template, opening: Sequence[Turn], previous: Sequence[Turn],
                turns: Sequence[Turn]) -> list[tuple[str, int, int]]:
    """:func:`turn_spans` of a later segment, from the conversation's first turns and the segment before.

    The history shown begins with the opening turn and goes on with a turn of the
    second one's role, so roles that alternate still do.
    """
    second = (opening[1:] or previous[:1] or opening)[0][0]
    starts = [i for i, (role, _) in enumerate(previous) if role == second] or [0, max(0, len(previous) - 1)]
    long, short = ([opening[0], *previous[i:]] for i in (starts[0], starts[-1]))
    spans = turn_spans(template, turns, short)
    if template([*long, *turns]) != template(long) + "".join(added for added, _, _ in spans):
        raise HistoryRewritten("the template's output for a turn depends on how much came before it")
    return spans


def _with_history(turns: DataFrame) -> DataFrame:
    """``turns`` (part 2), and for each later segment the one before it (1) and the opening turns (0).

    The second segment has no part 0, since the segment before it begins with the opening turns.
    """
    order = Window.partitionBy("conv_id").orderBy("segment")
    follow = (turns.select("conv_id", "segment").distinct()
              .select(F.col("conv_id").alias("_conv"), F.col("segment").alias("_of"),
                      F.lead("segment").over(order).alias("_next"), F.min("segment").over(order).alias("_first"))
              .where("_next is not null"))
    earlier = turns.join(follow, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("segment") == F.col("_of")))
    opening = (earlier.where("_of = _first").groupBy("conv_id")
               .agg(F.slice(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), 1, 2).alias("opening")))
    later = follow.where("_of > _first").select("_conv", "_next")
    opening = (opening.join(later, F.col("conv_id").eqNullSafe(F.col("_conv")))
               .select("conv_id", "_next", F.explode("opening").alias("o"))
               .select("conv_id", "o.turn", "o.role", "o.text", F.col("_next").alias("segment"), F.lit(0).alias("part")))
    previous = earlier.select("conv_id", "turn", "role", "text", F.col("_next").alias("segment"), F.lit(1).alias("part"))
    return turns.withColumn("part", F.lit(2)).unionByName(previous).unionByName(opening)


def format_turns(conversations: DataFrame, template: Template = instruct_template) -> DataFrame:
    """Each turn as the template writes it; joined in order, the turns give the conversation.

    Reads (conv_id, turn, role, text). Returns (conv_id, segment, place,
    formatted, text_start, text_end, loss), one row per input row in the order
    of (segment, place); positions count code points, and ``loss`` is true for
    assistant turns. Turns go by number, null first, and turns of one number by
    role and text. Null role or text counts as empty; a null conv_id is a
    conversation of its own.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 40))).alias("segment"))

    def formatted(group: pa.Table) -> pa.Table:
        group = group.sort_by([("turn", "ascending"), ("role", "ascending"), ("text", "ascending")])
        numbers, parts = group["turn"].to_pylist(), group["part"].to_pylist()
        order = sorted(range(len(numbers)), key=lambda i: (parts[i], numbers[i] is not None, numbers[i] or 0))
        group = group.take(order)
        shown = list(zip(group["role"].to_pylist(), group["text"].to_pylist()))
        own, previous = len(parts) - parts.count(2), parts.count(0)
        if previous:
            spans = later_spans(template, shown[:previous], shown[previous:own], shown[own:])
        elif own:
            spans = later_spans(template, shown[:own][:2], shown[1:own], shown[own:])
        else:
            spans = turn_spans(template, shown)
        group, roles = group.slice(own), [role for role, _ in shown[own:]]
        return pa.table({
            "conv_id": group["conv_id"], "segment": group["segment"],
            "place": pa.array(range(len(spans)), pa.int32()),
            "formatted": pa.array([s for s, _, _ in spans], pa.string()),
            "text_start": pa.array([a for _, a, _ in spans], pa.int64()),
            "text_end": pa.array([b for _, _, b in spans], pa.int64()),
            "loss": pa.array([r == "assistant" for r in roles], pa.bool_())})

    return _with_history(turns).groupBy("conv_id", "segment").applyInArrow(
        formatted, "conv_id long, segment long, place int, formatted string, text_start long, "
                   "text_end long, loss boolean")


def read_back(formatted: Column, start: Column, end: Column) -> Column:
    """Struct of role, text and the unescaped stretch from ``start`` to ``end``, by the default template."""
    @arrow_udf("struct<role: string, text: string, part: string>")
    def read(values: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for value, a, b in zip(values.to_pylist(), starts.to_pylist(), ends.to_pylist()):
            role, text = read_turn(value)
            rows.append({"role": role, "text": text, "part": unescape(value[a:b])})
        return pa.array(rows, pa.struct([("role", pa.string()), ("text", pa.string()), ("part", pa.string())]))
    return read.asNondeterministic()(formatted, start, end)
