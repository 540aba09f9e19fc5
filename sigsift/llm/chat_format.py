"""Brings chat records of many layouts into one, and formats them for training.

Collections keep chats as lists of messages, as a prompt and its completion, or as an
instruction with an answer. Read together they form one table in which every record fills
only the fields of its own layout. The nested paths of the fields a record fills are hashed
into a fingerprint, and the fingerprint selects the LAYOUTS entry that says where the turns
lie. A new layout is a new entry, not new code.

A template then marks the turns. Strings in the texts that look like its marks are escaped, so
nobody can forge a turn, and the turns can be read back exactly. Everything is built from SQL
functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class MessageList:
    """One array with a struct per turn; ``names`` translates role names."""

    array: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[list[str]]:
        return [sorted([f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"])]

    def turns(self, known: set[str]) -> Column:
        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            for name, canonical in self.names.items():
                role = F.when(message[self.role] == name, canonical).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(F.col(self.array), turn)


@dataclass(frozen=True)
class TextFields:
    """One field per turn, or several that are joined by an empty line, as (role, fields).

    Records may lack the ``optional`` fields; a turn without any field is left out.
    """

    parts: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> list[list[str]]:
        needed = [f for _, fields in self.parts for f in fields if f not in self.optional]
        subsets = (some for n in range(len(self.optional) + 1) for some in combinations(self.optional, n))
        return [sorted([*needed, *some]) for some in subsets]

    def turns(self, known: set[str]) -> Column:
        turns = []
        for role, fields in self.parts:
            texts = [F.col(f) for f in fields if f in known]
            if texts:
                text = F.when(F.coalesce(*texts).isNotNull(), F.concat_ws("\n\n", *texts))
                turns.append(F.struct(F.lit(role).alias("role"), text.alias("text")))
        return F.filter(F.array(*turns), lambda t: t.text.isNotNull())


LAYOUTS: dict[str, MessageList | TextFields] = {
    "messages": MessageList("messages", "role", "content"),
    "conversations": MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "completion": TextFields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "response": TextFields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "instruction": TextFields(
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")
    ),
    "question": TextFields((("user", ("question",)), ("assistant", ("answer",)))),
}


def field_paths(kind: DataType, column: str = "", prefix: str = "") -> Iterator[tuple[str, str]]:
    """(nested path, column that must be filled for it to count) of every text field of a schema."""
    if isinstance(kind, StructType):
        for f in kind.fields:
            name = f"{prefix}.{f.name}" if prefix else f.name
            yield from field_paths(f.dataType, column or f.name, name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, column, f"{prefix}[]")
    elif isinstance(kind, StringType):
        yield prefix, column


def canonical_turns(records: DataFrame, layouts: dict[str, MessageList | TextFields] = LAYOUTS) -> Column:
    """The layout and turns of every record as a struct (layout string, turns array of role and text).

    Only fields that some layout names count, so others may hold anything; a field of another
    type than text, or a list of texts where a list of messages is meant, counts as missing. A
    record that fits no layout stays, with both parts NULL. NULL roles and texts inside a list
    of messages become empty ones.
    """
    wanted = {path for layout in layouts.values() for paths in layout.paths() for path in paths}
    filled = {path: column for path, column in field_paths(records.schema) if path in wanted}
    present = [F.when(F.col(filled[path]).isNotNull(), path) for path in sorted(filled)]
    fingerprint = F.xxhash64(F.concat_ws(",", *present))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for label, layout in layouts.items():
        known = [paths for paths in layout.paths() if filled.keys() >= set(paths)]
        if known:
            fits = fingerprint.isin([F.xxhash64(F.lit(",".join(paths))) for paths in known])
            name = F.when(fits, label).otherwise(name)
            turns = F.when(fits, layout.turns(set(filled)).cast(TURNS)).otherwise(turns)
    return F.struct(name.alias("layout"), turns.alias("turns"))


@dataclass(frozen=True)
class ChatTemplate:
    r"""Marks around the role and the text of every turn: ``<turn>user<text>Hello</turn>``.

    All marks start with the same character, which none repeats. In roles and texts a
    backslash is doubled, and one is put behind the first character of every mark, so that no
    mark survives there.
    """

    turn: str = "<turn>"
    text: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        first = self.turn[0]
        marks = (self.turn, self.text, self.end)
        if first == "\\" or any(not m.startswith(first) or first in m[1:] or len(m) < 2 or "\\" in m for m in marks):
            raise ValueError("all marks must start with one character, which is found nowhere else in them")

    def escape(self, text: Column) -> Column:
        rest = "|".join(rf"\Q{mark[1:]}\E" for mark in (self.turn, self.text, self.end))
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(doubled, rf"(?<=\Q{self.turn[0]}\E)(?={rest})", r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(self, turns: Column, learned: Sequence[str] = ("assistant",)) -> Column:
        """The formatted chat in pieces, an array of (text, loss); joined they are the whole chat.

        ``loss`` is true for the texts a model should learn to write, those of the roles ``learned``.
        NULL turns give NULL, no turns an empty array.
        """
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        def pieces(turn: Column) -> Column:
            head = F.concat(F.lit(self.turn), self.escape(turn.role), F.lit(self.text))
            body = piece(self.escape(turn.text), turn.role.isin(*learned))
            return F.array(piece(head, F.lit(False)), body, piece(F.lit(self.end), F.lit(False)))

        return F.flatten(F.transform(turns, pieces))

    def read(self, chat: Column) -> Column:
        """The turns of a formatted chat, as they were before ``format``."""
        def turn(part: Column) -> Column:
            role_and_text = F.split(F.substr(part, F.lit(len(self.turn) + 1)), rf"\Q{self.text}\E")
            return F.struct(self.unescape(role_and_text[0]).alias("role"), self.unescape(role_and_text[1]).alias("text"))

        parts = F.split(chat, rf"\Q{self.end}\E")
        return F.transform(F.filter(parts, lambda p: p != ""), turn)


def whole_text(pieces: Column, learned_only: bool = False) -> Column:
    """The formatted chat as one text, or only what a model should learn to write."""
    kept = F.filter(pieces, lambda p: p.loss) if learned_only else pieces
    return F.array_join(F.transform(kept, lambda p: p.text), "")


def format_summary(pieces: Column, template: ChatTemplate = ChatTemplate()) -> list[Column]:
    """Describes formatted chats by what can be read back from them, in plain columns.

    n_turns; turns_sha256 over role and text of each turn, one line each; loss_chars and
    loss_sha256 of the text to be learned, without escapes; formatted_chars.
    """
    chat = whole_text(pieces)
    turns = template.read(chat)
    lines = F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = template.unescape(whole_text(pieces, learned_only=True))
    return [
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length(chat).cast("long").alias("formatted_chars"),
    ]
