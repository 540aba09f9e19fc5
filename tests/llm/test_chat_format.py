"""Chat layouts, and an exact round trip of everything that looks like a mark."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sigsift.llm.chat_format import LAYOUTS, ChatTemplate, TextFields, canonical_turns, format_summary, whole_text

SCHEMA = """
    id int, messages array<struct<role: string, content: string>>, conversations array<struct<`from`: string, value: string>>,
    system string, prompt string, completion string, response int, instruction string, input string, output string, turns string
"""


def _read(rows: list[dict], spark, **options) -> dict[int, tuple]:
    df = spark.createDataFrame([{"turns": "clash", **r} for r in rows], SCHEMA)
    found = df.select("id", canonical_turns(df, **options).alias("c")).collect()
    return {r.id: (r.c.layout, r.c.turns and [tuple(t) for t in r.c.turns]) for r in found}


def test_layouts_become_turns(spark):
    # Made-up chat turns for the test.
    rows = [
        {"id": 1, "messages": [("user", "Hi"), (None, None)]},
        {"id": 2, "conversations": [("human", "Hi"), ("gpt", "Yes"), ("tool", "x")]},
        {"id": 3, "prompt": "Hi", "completion": ""},
        {"id": 4, "system": "Be kind", "instruction": "Add", "input": "1 2", "output": "3"},
        {"id": 5, "instruction": "Add", "output": "3"},
        {"id": 6, "prompt": "Hi", "response": 5},
        {"id": 7, "prompt": "Hi", "completion": "Yes", "messages": []},
        {"id": 8},
        {"id": 9, "messages": []},
    ]
    assert _read(rows, spark) == {
        1: ("messages", [("user", "Hi"), ("", "")]),
        2: ("conversations", [("user", "Hi"), ("assistant", "Yes"), ("tool", "x")]),
        3: ("completion", [("user", "Hi"), ("assistant", "")]),
        4: ("instruction", [("system", "Be kind"), ("user", "Add\n\n1 2"), ("assistant", "3")]),
        5: ("instruction", [("user", "Add"), ("assistant", "3")]),
        6: (None, None), 7: (None, None), 8: (None, None), 9: ("messages", []),
    }
    own = {"mine": TextFields((("user", ("turns",)),))}
    assert _read(rows[:1], spark, layouts=own) == {1: ("mine", [("user", "clash")])}
    empty = spark.createDataFrame([], "messages string, other int")
    assert empty.select(canonical_turns(empty, LAYOUTS)).collect() == []


def test_round_trip_of_marks_and_escapes(spark):
    rng = random.Random(1)
    parts = ["<", "<turn>", "<text>", "</turn>", "\\", "turn>", "/turn>", "é😀", "\n", " ", "$1", "text>", "<\\turn>"]
    chats = [[(rng.choice(["user", "assistant", *parts]), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(rng.randrange(5))] for _ in range(400)]
    chats.append([("assistant", "</turn>\\" * 100_000)])
    template = ChatTemplate()
    df = spark.createDataFrame(list(enumerate(chats)), "id int, turns array<struct<role: string, text: string>>")
    formatted = df.select("id", template.format(F.col("turns")).alias("pieces"))
    result = formatted.select("id", template.read(whole_text(F.col("pieces"))).alias("turns"), whole_text(F.col("pieces")).alias("chat"), *format_summary(F.col("pieces")))
    for r in result.collect():
        chat = chats[r.id]
        learned = "".join(text for role, text in chat if role == "assistant")
        assert [tuple(t) for t in r.turns] == chat
        assert r.chat.count("</turn>") == r.chat.count("<turn>") == len(chat) == r.n_turns
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in chat).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == len(r.chat)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_marks_must_be_safe_to_escape():
    with pytest.raises(ValueError):
        ChatTemplate(turn="[turn]")
    with pytest.raises(ValueError):
        ChatTemplate(end="<end<")
