"""Splitting text where byte-level BPE can never merge, so that pieces can be cached.

Byte-level BPE vocabularies of the GPT-2 family cut a text into pre-tokens with a
pattern that attaches one blank to the front of the next word. A cut before a blank
that is followed by a non-blank is therefore always a pre-token border: encoding the
pieces one by one gives the same ids as encoding the whole text. Real text repeats its
pieces, so each worker encodes a piece once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

# The split pattern of the GPT-2 family, which cuts a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST = 48
_CUT = re.compile(r" (?=\S)")
_BLANK_RUN = re.compile(r" (?:\s|\Z)")


def split_units(text: str) -> list[str]:
    """Pieces of ``text``; every piece but the first had one blank before it, now removed."""
    return _CUT.split(text) if _BLANK_RUN.search(text) else text.split(" ")


class UnitCache(dict):
    """Results of ``encode(" " + piece)`` by piece.

    Once ``limit`` results are held they become the older generation, and the one before it
    is dropped. Pieces still in use move on to the new generation without being encoded
    again, so rare ones make room for common ones. Pieces of more than LONGEST characters, such as
    whole sentences in scripts without blanks, hardly come again and are not kept. Both bounds
    together hold a cache to some 80 MB on any input. Results in ``seed`` always stay.
    """

    def __init__(self, encode: Callable[[str], Any], seed: dict | None = None, limit: int = 200_000):
        self._seed, self._older = seed or {}, {}
        super().__init__(self._seed)
        self._encode, self._limit = encode, limit + len(self._seed)

    def __missing__(self, piece: str) -> Any:
        if len(piece) > LONGEST:
            return self._encode(" " + piece)
        value = self._older.pop(piece, None)
        if value is None:
            value = self._encode(" " + piece)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
            self.update(self._seed)
        self[piece] = value
        return value

    def of(self, text: str) -> list[Any]:
        """The result of each piece of ``text``, in order."""
        first, *others = split_units(text)
        return [self._encode(first), *map(self.__getitem__, others)]
