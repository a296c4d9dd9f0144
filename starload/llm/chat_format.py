"""Format conversations for training: one text each, with the parts a model learns from flagged.

A :class:`ChatTemplate` declares the marks around a turn, a finite-state machine over
the roles, and the roles whose words are learned. Conversations whose turns leave the
machine without a move, such as an answer without a question, are formatted like all
others and flagged by ``valid``. Everything runs as Spark expressions.

Control strings inside a text (the template's own marks and those of other common
templates) get a backslash after their first character, and one more if backslashes
already stand there, so that the original text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import narrow


def _question_and_answer() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, turn order and learned roles of a chat format.

    A turn is written as ``turn_start role role_end text turn_end``. ``moves`` holds the
    state machine: for each state, the roles that may speak and the state each leads to,
    beginning in ``start``. ``reserved`` lists further control strings to escape in texts.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    moves: Mapping[str, Mapping[str, str]] = field(default_factory=_question_and_answer)

    def __post_init__(self):
        # A first character that stands nowhere else keeps control strings from
        # overlapping, with each other or across the edge of a text.
        openers = {c[:1] for c in self.controls}
        if "" in openers or any(set(c[1:]) & (openers | {"\\"}) or len(c) < 2 for c in self.controls):
            raise ValueError("a control string's first character may not occur later in any control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _openings(self) -> dict[str, str]:
        """For each first character, a pattern of what follows it in a control string."""
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return {re.escape(first): "|".join(rest) for first, rest in rests.items()}

    def escaped(self, text: Column) -> Column:
        """``text`` without any control string."""
        pattern = "|".join(rf"{first}(?=\\*+(?:{rest}))" for first, rest in self._openings().items())
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """The text that :meth:`escaped` was given."""
        pattern = "|".join(rf"(?<={first})\\(?=\\*+(?:{rest}))" for first, rest in self._openings().items())
        return F.regexp_replace(text, pattern, "")

    def in_order(self, turns: Column) -> Column:
        """Whether the machine has a move for every turn; ``turns`` is an array with a field ``role``."""
        moves = F.create_map(*[
            F.lit(part) for state, roles in self.moves.items() for role, after in roles.items()
            for part in (f"{state}\n{role}", after)
        ])
        step = lambda state, turn: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit("\n"), turn["role"])), F.lit(""))
        return F.aggregate(turns, F.lit("start"), step) != ""


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, valid, text, segments``: every conversation of ``turns`` (``conv_id, turn, role, text``) as one text.

    ``segments`` are the pieces of ``text`` in order, each with a flag ``loss`` that is true
    where a model learns: on the words of learned roles, not on marks. Turns are sorted by
    ``turn``; rows that repeat a number all count, by role and text. A null role or text is
    written as empty; a null role is in no order. Other input columns are ignored. A
    conversation is one row of the result, so it has to fit into a task's memory.
    """
    rows = narrow(turns, "conv_id", "turn", "role", "text")
    spoken = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def marked(turn: Column) -> Column:
        role = template.escaped(F.coalesce(turn["role"], F.lit("")))
        text = template.escaped(F.coalesce(turn["text"], F.lit("")))
        learned = F.coalesce(turn["role"].isin(*template.learned), F.lit(False))
        pieces = (
            (F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)), F.lit(False)),
            (text, learned),
            (F.lit(template.turn_end), F.lit(False)),
        )
        return F.array(*[F.struct(piece.alias("text"), loss.alias("loss")) for piece, loss in pieces])

    segments = spoken.select(
        "conv_id", template.in_order(F.col("turns")).alias("valid"),
        F.flatten(F.transform("turns", marked)).alias("segments"),
    )
    return segments.select("conv_id", "valid", F.array_join("segments.text", "").alias("text"), "segments")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text: an array of ``role, text``, as they were before formatting."""
    start, middle, end = (re.escape(m) for m in (template.turn_start, template.role_end, template.turn_end))
    turn = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
    return F.zip_with(
        F.regexp_extract_all(text, turn, F.lit(1)), F.regexp_extract_all(text, turn, F.lit(2)),
        lambda role, words: F.struct(template.unescaped(role).alias("role"), template.unescaped(words).alias("text")),
    )


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that a model learns from, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescaped(s["text"])), "")


def formatting_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``turns`` and describe each conversation by what can be read back from the result.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, valid``:
    the first hash covers role, line feed, text and line feed of every turn, the second
    the learned text. Two stores with equal digests hold the same conversations.
    """
    done = format_conversations(turns, template).select(
        "conv_id", "valid", F.char_length("text").cast("long").alias("formatted_chars"),
        read_turns(F.col("text"), template).alias("turns"), learned_text(F.col("segments"), template).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "valid",
    )
