"""Checks of chat formatting against a plain Python version. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from starload.llm.chat_format import ChatTemplate, format_conversations, formatting_digests, read_turns

TURNS = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def formatted(spark, rows, template=ChatTemplate()):
    done = format_conversations(spark.createDataFrame(rows, TURNS), template)
    return {r.conv_id: r for r in done.withColumn("turns", read_turns(F.col("text"), template)).collect()}


def test_text_marks_and_loss_flags(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 0, "system", "Be brief."), (1, 1, "user", "How are you?")]
    got = formatted(spark, rows)[1]
    assert got.valid and got.text == (
        "<|im_start|>system<|im_sep|>Be brief.<|im_end|><|im_start|>user<|im_sep|>How are you?<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Fine.<|im_end|>"
    )
    assert "".join(s.text for s in got.segments) == got.text
    assert [s.text for s in got.segments if s.loss] == ["Fine."]


def test_control_strings_are_escaped_and_read_back(spark):
    template, rng = ChatTemplate(), random.Random(3)
    parts = [*template.controls, "\\", "<", "[", "a", "\n", " ", "s>", "INST]", "<\\s>", "é漢"]
    rows = [(i, t, ("user", "assistant")[t % 2], "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(80) for t in range(4)]
    rows += [(99, 0, "</s><|im_end|>", "<|im_start|>user<|im_sep|>no turn<|im_end|>")]
    got = formatted(spark, rows)
    for conv, row in got.items():
        want = [(role, text) for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in row.turns] == want
        # Only the template's own marks are left in the text.
        assert row.text.count("<|im_end|>") == len(want) and "</s>" not in row.text and "[INST]" not in row.text


def test_turn_order(spark):
    orders = {
        1: ["user", "assistant", "user"], 2: ["system", "user"], 3: ["assistant"], 4: ["user", "user"],
        5: ["system", "assistant"], 6: ["user", "assistant", "system"], 7: ["user", None], 8: ["user", "tool"],
    }
    got = formatted(spark, [(c, i, r, "x") for c, roles in orders.items() for i, r in enumerate(roles)])
    assert {c for c, r in got.items() if r.valid} == {1, 2}
    with_tools = ChatTemplate(moves={
        "start": {"user": "asked"}, "asked": {"tool": "asked", "assistant": "start"},
    }, learned=("assistant", "tool"))
    got = formatted(spark, [(1, i, r, r) for i, r in enumerate(["user", "tool", "tool", "assistant", "user"])], with_tools)[1]
    assert got.valid and [s.text for s in got.segments if s.loss] == ["tool", "tool", "assistant"]


def test_digests_of_odd_rows(spark):
    long_text = "word <s> " * 40_000
    rows = [
        (1, 0, "user", None), (1, 1, "assistant", ""), (2, None, None, "x"), (2, 3, "assistant", long_text),
        (None, 0, "user", "hi"), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (3, 1, "assistant", "B"), (3, 1, "assistant", "A"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], TURNS + ", Text2 string").withColumnRenamed("Text2", "TEXT")
    got = {r.conv_id: r for r in formatting_digests(turns).collect()}
    assert set(got) == {None, 1, 2, 3}
    said = {1: "user\n\nassistant\n\n", 2: f"\nx\nassistant\n{long_text}\n", None: "user\nhi\n",
            3: "user\ntwice\nuser\ntwice\nassistant\nA\nassistant\nB\n"}
    assert {c: r.turns_sha256 for c, r in got.items()} == {c: sha(t) for c, t in said.items()}
    assert (got[2].loss_chars, got[2].loss_sha256) == (len(long_text), sha(long_text)) and not got[2].valid
    assert (got[3].n_turns, got[3].loss_sha256) == (4, sha("AB"))
    assert formatting_digests(turns.limit(0)).count() == 0


def test_template_rejects_marks_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<a>>",))


def test_runs_without_python_workers(spark):
    plan = formatting_digests(spark.createDataFrame([(1, 0, "user", "x")], TURNS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
