"""Conversations of several segments, with templates that look at earlier turns; all turns are made up."""

import pytest

from spendscope.llm import chat_format


def _conversation(spark, system):
    roles = ["system"] * system + ["user", "assistant"] * 100
    turns = [(role, f"text {i}") for i, role in enumerate(roles)]
    return turns, spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)],
                                        "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("system", [0, 1])
def test_alternating_roles_hold_at_every_border(spark, system):
    def alternating(turns):
        """Accepts a system turn first, then user and assistant in turn, and nothing else."""
        rest = turns[1:] if turns[0][0] == "system" else turns
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(rest)):
            raise ValueError("roles must alternate")
        return "".join(f"<{role}>{text}" for role, text in turns)

    turns, df = _conversation(spark, system)
    found = chat_format.format_turns(df, alternating).orderBy("segment", "place").collect()
    assert "".join(r.formatted for r in found) == alternating(turns)


def test_template_that_numbers_turns_is_reported(spark):
    def numbered(turns):
        return "".join(f"{i}. {text}" for i, (_, text) in enumerate(turns))

    with pytest.raises(Exception, match="HistoryRewritten"):
        chat_format.format_turns(_conversation(spark, 0)[1], numbered).collect()
