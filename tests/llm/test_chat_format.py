"""Formatted conversations, read back and compared with plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from chartwise.llm.chat_format import CHAT_TEMPLATE, ChatTemplate, format_chats, read_turns, trained_text
from chartwise.llm.queries import chat_digests
from tests.llm.made_up import text

SCHEMA = "conv_id long, turn int, role string, text string, said string, blocks string, formatted string"


def chats(spark, rows):
    """Turns with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "s", "b", "f") for row in rows], SCHEMA)


def made_up_turns(seed: int) -> list[tuple]:
    # Made-up turns: control strings whole, cut and already escaped, odd roles, ties and repeated rows.
    rng = random.Random(seed)
    marks = ["<|im_start|>", "<|im_end|>", "<\\|im_sep|>", "<\\\\|im_next|>", "</s>", "[INST]", "[\\/INST]", "<", "\\", "<|", "|im_end|>", "\n", "东京", " "]
    said = lambda: rng.choice([None, "", text(rng, 5), "".join(rng.choice(marks) for _ in range(rng.randint(1, 12)))])
    roles = ["user", "assistant", "assistant", "system", None, "", "a<|im_sep|>b"]
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, *range(5)]), rng.choice(roles), said()) for _ in range(300)]
    return rows + rows[:9] + [(99, k, "user" if k % 3 else "assistant", text(rng, 3)) for k in range(3000)] + [(98, 0, "assistant", text(rng, 60_000))]


def in_order(rows):
    found = {}
    for conv, turn, role, said in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (said or "").encode()))
    return {conv: [(role.decode(), said.decode()) for _, _, role, said in sorted(turns)] for conv, turns in found.items()}


def test_turns_are_read_back_unchanged(spark):
    rows = made_up_turns(1)
    formatted = format_chats(chats(spark, rows))
    assert formatted.columns == ["conv_id", "formatted", "pieces"]
    expected = in_order(rows)
    got = formatted.select("*", read_turns(formatted.formatted).alias("turns"), trained_text(formatted.pieces).alias("loss")).collect()
    assert len(got) == len(expected)
    for row in got:
        turns = expected[row["conv_id"]]
        assert [tuple(turn) for turn in row["turns"]] == turns
        assert row["loss"] == "".join(said for role, said in turns if role == "assistant")
        assert row["formatted"] == "".join(piece["text"] for piece in row["pieces"])
        merged = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert row["formatted"].count(CHAT_TEMPLATE.start) == row["formatted"].count(CHAT_TEMPLATE.end) == merged
        assert not any(mark in row["formatted"] for mark in CHAT_TEMPLATE.others)


def test_digests(spark):
    rows = made_up_turns(2)
    found = chat_digests(chats(spark, rows))
    assert found.columns == ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    expected = in_order(rows)
    sha = lambda said: hashlib.sha256(said.encode()).hexdigest()
    for row in found.collect():
        turns = expected[row["conv_id"]]
        loss = "".join(said for role, said in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), sha(loss))


def test_no_turns_and_other_templates(spark):
    assert format_chats(chats(spark, [])).count() == 0
    template = ChatTemplate("[a]", "[b]", "[c]", "[d]", others=(), trained_roles=("user",))
    row = format_chats(chats(spark, [(1, 1, "user", "x [d]"), (1, 2, "user", "y"), (1, 3, "assistant", "z")]), template).first()
    assert row["formatted"] == "[a]user[b]x [\\d][c]y[d][a]assistant[b]z[d]"
    assert [piece["text"] for piece in row["pieces"] if piece["trained"]] == ["x [\\d]", "y"]
    with pytest.raises(ValueError):
        ChatTemplate(end="<|im_start|>")
