"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation is empty, or holds an optional system turn and then pairs of a
user and an assistant turn. Roles are told by their first letter. Edits and their costs:

- K, keep a turn: 0
- R, give a turn the role user or assistant: 1
- D, delete a turn: 2; blank and repeated turns must go
- I, insert an empty user or assistant turn: 5

Keeping a turn whose text breaks off costs 5 more. Among the cheapest repairs the one whose
letters come first in ASCII order is taken.

Conversations can be longer than memory, so none is ever gathered. Turns are dealt by
conversation and sorted, last turn first. One Python pass then carries the cheapest cost of
repairing the rest of the conversation, one number per state of the grammar, from turn to
turn and across Arrow batches, and adds the best edit for each state to the turn: two bits
each, one small number per turn. Spark's own sort, which spills to disk, turns the rows
round, and a second pass follows those edits from the first turn on. A lost executor costs
only its own partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANKS = " \t\n\x0b\x0c\r"
EDITS = "DIKR"  # in ASCII order: the first of several equally cheap edits wins
INSERT_COST, DELETE_COST, RENAME_COST, TRUNCATED_COST = 5, 2, 1, 5

# States of the grammar: nothing kept yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)  # the only role that can be inserted or given in a state
NEVER = 1 << 40
REPAIRED = (
    "conversation string, step long, edit string, fault string, role string, text string, "
    "cost long, missing_turns long, bad_order boolean"
)
REPORT = (
    "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def _with_inserts(consume: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost per state if turns may be inserted before going on at ``consume``."""
    best = consume
    for _ in range(2):  # no repair needs more than two inserted turns in a row
        best = tuple(min(c, INSERT_COST + best[NEXT_ROLE[s]]) for s, c in enumerate(consume))
    return best


FINISH = _with_inserts((0, NEVER, NEVER, 0))


@lru_cache(maxsize=None)
def _step_back(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Cheapest cost per state from one turn on, and the edits that reach it, two bits per state.

    ``rest`` holds the costs after this turn, less the smallest, so few cases exist.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        cost = {"D": DELETE_COST + rest[state]}
        if fault not in ("blank", "duplicate"):
            cost["R"] = RENAME_COST + extra + rest[NEXT_ROLE[state]]
            if initial == "s" and state == START:
                cost["K"] = extra + rest[SYSTEM]
            elif initial == ("a" if state == USER else "u"):
                cost["K"] = extra + rest[NEXT_ROLE[state]]
        options.append(cost)
    best = _with_inserts(tuple(min(cost.values()) for cost in options))
    choices = 0
    for state, cost in enumerate(options):
        cost["I"] = INSERT_COST + best[NEXT_ROLE[state]]
        edit = min(e for e, c in cost.items() if c == best[state])
        choices |= EDITS.index(edit) << 2 * state
    least = min(best)
    return tuple(c - least for c in best), choices


def _choose_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``choices`` to turns that arrive last turn first, conversation by conversation."""
    rest = FINISH
    for batch in batches:
        found = []
        for initial, fault, last in zip(batch["initial"], batch["fault"], batch["is_last"]):
            rest, choices = _step_back(FINISH if last else rest, initial, fault or None)
            found.append(choices)
        yield batch.assign(choices=found)


def _apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The REPAIRED rows of turns that arrive in order, conversation by conversation."""
    columns = [c.split()[0] for c in REPAIRED.split(", ")]
    conversation, state, step = None, START, 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, step
        state, step = NEXT_ROLE[state], step + 1
        role = "user" if state == USER else "assistant"
        out.append((conversation, step, "I", None, role, "", INSERT_COST, 0, False))

    def finish() -> None:
        while state in (SYSTEM, USER):
            insert()

    for batch in batches:
        fields = (batch[c] for c in ("conversation", "position", "choices", "initial", "fault", "role", "text", "missing_turns", "bad_order"))
        for key, position, choices, initial, fault, role, text, missing, bad_order in zip(*fields):
            if position == 1:
                finish()
                conversation, state, step = key, START, 0
            while (edit := EDITS[choices >> 2 * state & 3]) == "I":
                insert()
            cost = DELETE_COST
            if edit != "D":
                state = SYSTEM if edit == "K" and initial == "s" else NEXT_ROLE[state]
                cost = TRUNCATED_COST if fault == "truncated" else 0
                if edit == "R":
                    role, cost = "user" if state == USER else "assistant", cost + RENAME_COST
            step += 1
            out.append((key, step, edit, fault or None, role, text, cost, missing, bad_order))
        yield pd.DataFrame(out, columns=columns)
        out.clear()
    finish()
    yield pd.DataFrame(out, columns=columns)


def _report(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One REPORT row per conversation of REPAIRED rows in order; texts are hashed as they pass."""
    columns = [c.split()[0] for c in REPORT.split(", ")]
    faults = ("blank", "duplicate", "truncated")
    key, counts, edits, digest, kept = None, None, [], None, False

    def result() -> list[tuple]:
        if counts is None:
            return []
        numbers = [counts[c] for c in ("gaps", *faults, "illegal", "cost")]
        return [(key, *numbers, "".join(edits), digest.hexdigest())]

    for batch in rows:
        done = []
        for conversation, step, edit, fault, role, text, cost, missing, bad_order in batch.itertuples(index=False):
            if step == 1:
                done += result()
                key, edits, digest, kept = conversation, [], hashlib.sha256(), False
                counts = dict.fromkeys(("gaps", *faults, "illegal", "cost"), 0)
            edits.append(edit)
            counts["gaps"] += missing
            counts["illegal"] += bool(bad_order)
            counts["cost"] += cost
            if fault:
                counts[fault] += 1
            if edit != "D":
                digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                kept = True
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame(result(), columns=columns)


def _find_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its position in the conversation, first letter of its role and its fault.

    All windows lie within a conversation, so the turns are shuffled once.
    """
    def known(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = turns.select(
        F.col(conversation).cast("string").alias("conversation"), F.col(turn).alias("turn"),
        known(role).alias("role"), known(text).alias("text"),
    ).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text", "copy")
    ending = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    missing = F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0))
    return rows.select(
        "conversation",
        F.row_number().over(order).alias("position"),
        F.lead("copy").over(order).isNull().alias("is_last"),
        initial.alias("initial"),
        fault.alias("fault"),
        "role",
        "text",
        F.coalesce(missing, F.lit(0)).cast("long").alias("missing_turns"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("bad_order"),
    )


def _turns_with_choices(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    rows = _find_faults(turns, *names)
    backwards = rows.sortWithinPartitions("conversation", F.col("position").desc())
    schema = ", ".join(f"{name} {kind}" for name, kind in [*rows.dtypes, ("choices", "int")])
    return backwards.mapInPandas(_choose_edits, schema).sortWithinPartitions("conversation", "position")


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn of the repaired conversations, and every deleted one, in the columns REPAIRED.

    ``step`` numbers the edits of a conversation from 1; rows whose ``edit`` is not D, in that
    order, are the repaired conversation. ``fault`` is NULL, blank, duplicate (role and text
    seen before) or truncated (the text does not end in a full stop, exclamation or question
    mark). ``missing_turns`` is the gap in turn numbers before a turn, and ``bad_order`` marks a
    turn whose role cannot follow the one before it.

    A NULL role or text counts as an empty one, a turn without a number comes first, and turns
    with equal numbers are ordered by role and text. All rows without a conversation form one.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = _turns_with_choices(turns, (conversation, turn, role, text))
    repaired = rows.mapInPandas(_apply_edits, REPAIRED)
    return repaired.withColumn("conversation", F.col("conversation").cast(turns.schema[conversation].dataType))


def repair_report(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation of ``turns`` in the columns REPORT, read from its repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the turns
    in bad order, ``audit`` strings the edits together, and ``repaired_sha256`` is the hash of
    the repaired conversation, ``role:text`` per line. Odd rows count as in ``repair_conversations``.
    """
    rows = _turns_with_choices(turns, (conversation, turn, role, text))
    report = rows.mapInPandas(lambda batches: _report(_apply_edits(batches)), REPORT)
    return report.withColumn("conversation", F.col("conversation").cast(turns.schema[conversation].dataType))
