"""Conversation repair against a search over all edit sequences."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from sigsift.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
FORM = re.compile("(s?(ua)+)?")


def _fault(text: str, seen: bool) -> str | None:
    body = text.strip(" \t\n\x0b\x0c\r")
    return "blank" if not body else "duplicate" if seen else "truncated" if body[-1] not in ".!?" else None


def _best_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits of a short conversation, found by trying them all."""
    found = []
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    faults = [_fault(text, (role, text) in rows[:i]) for i, (role, text) in enumerate(rows)]

    def walk(i: int, cost: int, audit: str, out: list[tuple[str, str]]) -> None:
        if found and cost > min(found)[0]:
            return
        for extra in inserts:
            spent, letters, so_far = cost + 5 * len(extra), audit + "I" * len(extra), out + [(r, "") for r in extra]
            if i == len(rows):
                if FORM.fullmatch("".join(r[:1] for r, _ in so_far)):
                    found.append((spent, letters, [f"{r}:{t}" for r, t in so_far]))
                continue
            (role, text), late = rows[i], 5 if faults[i] == "truncated" else 0
            if faults[i] not in ("blank", "duplicate"):
                walk(i + 1, spent + late, letters + "K", so_far + [(role, text)])
                for other in ("user", "assistant"):
                    walk(i + 1, spent + late + 1, letters + "R", so_far + [(other, text)])
            walk(i + 1, spent + 2, letters + "D", so_far)

    walk(0, 0, "", [])
    return min(found)


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up chat turns for the test, damaged in every way.
    rng = random.Random(5)
    texts = ["Hello.", "Yes!", "cut off", "  ", "", "Why?\n", "no end \t"]
    chats = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, 3 * t, role, text, "clash") for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    report = {r.conversation: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert report.keys() == chats.keys()
    for i, chat in chats.items():
        cost, audit, repaired = _best_repair(chat)
        faults = [_fault(text, (role, text) in chat[:k]) for k, (role, text) in enumerate(chat)]
        initials = [role[0] for role, _ in chat]
        expected = (
            i, 2 * (len(chat) - 1), *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest(),
        )
        assert tuple(report[i]) == expected


def test_all_ways_of_a_kind(spark):
    every = [[(role, text) for role, text in zip(roles, ("One.", "two", "Three."))] for roles in product(["user", "assistant", "system"], repeat=3)]
    rows = [(i, t, role, text, None) for i, chat in enumerate(every) for t, (role, text) in enumerate(chat)]
    report = {r.conversation: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(report[i].cost, report[i].audit) for i in range(27)] == [_best_repair(chat)[:2] for chat in every]


def test_long_conversation_crosses_batches(spark):
    n = 30_001  # three Arrow batches; the last user turn has no answer
    rows = spark.range(n).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    result = repair_report(rows.repartition(5)).collect()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n - 1))
    assert [(r.audit, r.cost, r.illegal, r.gaps) for r in result] == [("K" * (n - 1) + "D", 2, 0, 0)]
    assert result[0].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hi.", None), (None, 2, "assistant", "Hi.", None),
        (1, None, "user", "First.", None), (1, 4, "assistant", "Then.", None), (1, 4, "assistant", "Then.", None),
        (2, None, None, None, None), (3, 1, "user", "long " * 100_000 + ".", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    turns = {}
    for r in repair_conversations(df).orderBy("conversation", "step").collect():
        turns.setdefault(r.conversation, []).append((r.edit, r.fault, r.role, len(r.text)))
    assert turns == {
        None: [("K", None, "user", 3), ("K", None, "assistant", 3)],
        1: [("K", None, "user", 6), ("K", None, "assistant", 5), ("D", "duplicate", "assistant", 5)],
        2: [("D", "blank", "", 0)],
        3: [("D", None, "user", 500_001)],
    }
    assert repair_report(df.limit(0)).collect() == [] and repair_conversations(df.limit(0)).count() == 0
