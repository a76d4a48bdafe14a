"""Chat conversations as single texts for training, built from Spark expressions only.

The turns of a conversation are collected, sorted and merged: neighbouring turns
of one role share one header.  A template's control strings mark headers and
ends; where a text itself contains one, a backslash after its first character
makes it harmless, and reading the text back removes it again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around roles and texts.

    ``others`` are control strings that a tokenizer knows but the template doesn't
    use; they are made harmless in texts as well.
    """

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    next_text: str = "<|im_next|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks, firsts = self._marks(), self._firsts()
        if len(set(marks)) < len(marks) or any(len(mark) < 2 or set(mark[1:]) & (firsts | {"\\"}) for mark in marks):
            raise ValueError("control strings must differ, and have a rest without backslashes and first characters of control strings")

    def _marks(self) -> list[str]:
        return [self.start, self.role_end, self.next_text, self.end, *self.others]

    def _firsts(self) -> set[str]:
        return {mark[0] for mark in self._marks()}

    def _pattern(self, backslashes: str) -> str:
        """A first character and its backslashes, before the rest of a control string."""
        firsts = "".join(re.escape(c) for c in sorted(self._firsts()))
        rests = "|".join(re.escape(mark[1:]) for mark in self._marks())
        return rf"([{firsts}]){backslashes}(?={rests})"

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2")


CHAT_TEMPLATE = ChatTemplate()


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One text per conversation, and which of its pieces are trained on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``formatted`` and ``pieces``: the formatted text
    cut into (``text``, ``trained``), the loss mask.  Texts of the trained roles
    are the trained pieces, one per turn.

    Null and empty roles and texts are empty strings, rows without ``conv_id`` form
    one conversation, and turns without a number come first.  Turns with equal
    numbers are ordered by role and text; repeated rows are turns of their own.  No
    rows give no rows.  A conversation of any length becomes one text, so it has to
    fit in a row (2 GB).
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def starts_block(turn: Column, at: Column) -> Column:
        return ~turn["role"].eqNullSafe(F.get("said", at - 1)["role"])

    numbered = F.transform("said", lambda turn, at: F.when(starts_block(turn, at), at))
    blocks = sorted_turns.withColumn("starts", F.array_compact(numbered)).withColumn(
        "blocks",
        F.transform("starts", lambda at, k: F.slice("said", at + 1, F.coalesce(F.get("starts", k + 1), F.size("said")) - at)),
    )

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces_of(block: Column) -> Column:
        role = block[0]["role"]
        header = F.concat(F.lit(template.start), template.escaped(role), F.lit(template.role_end))
        texts = F.transform(
            block,
            lambda turn, k: F.array(
                piece(F.when(k == 0, header).otherwise(F.lit(template.next_text)), F.lit(False)),
                piece(template.escaped(turn["text"]), role.isin(*template.trained_roles)),
            ),
        )
        return F.concat(F.flatten(texts), F.array(piece(F.lit(template.end), F.lit(False))))

    cut = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces_of)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns of a formatted conversation in order: an array of (``role``, ``text``)."""

    def split(text: Column, mark: str) -> Column:
        return F.split(text, re.escape(mark))

    def turns_of(block: Column) -> Column:
        parts = split(split(block, template.end)[0], template.role_end)
        texts = split(parts[1], template.next_text)
        return F.transform(texts, lambda text: F.struct(template.unescaped(parts[0]).alias("role"), template.unescaped(text).alias("text")))

    blocks = split(formatted, template.start)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns_of))


def trained_text(pieces: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """All text that is trained on, as it was before formatting."""
    trained = F.filter(pieces, lambda piece: piece["trained"])
    return F.array_join(F.transform(trained, lambda piece: template.unescaped(piece["text"])), "")
