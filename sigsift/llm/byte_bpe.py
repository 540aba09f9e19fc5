"""Byte-level BPE encoding and decoding from a file of ranks.

A text is cut into pre-tokens by the split pattern of the GPT-2 family. Each pre-token
is looked up in two tiers. A minimal perfect hash over the vocabulary resolves those
that are tokens themselves with one probe and one comparison. For the rest, the bytes
form a linked list and a heap hands out the pair to merge next, so that even a
pre-token of a million bytes takes n log n steps. Results equal those of the tiktoken
library for the same ranks and pattern.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import read_table, text_of
from sigsift.llm.perfect_hash import PerfectHash
from sigsift.llm.units import PATTERN, UnitCache

def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``piece`` after merging the lowest-ranked pair again and again.

    ``end[i]`` is where the part that starts at byte i ends, ``before[i]`` the start of the
    part in front of it, and ``pair[i]`` the rank of that part joined with the next one.
    The heap holds rank * n + i; entries whose pair has changed since are skipped.
    """
    n, find = len(piece), ranks.get
    end, before = list(range(1, n + 1)), list(range(-1, n))
    pair = [find(piece[i : i + 2]) for i in range(n - 1)] + [None]
    heap = [r * n + i for i, r in enumerate(pair) if r is not None]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), n)
        if pair[start] != rank:
            continue
        middle = end[start]
        stop = end[start] = end[middle]
        pair[middle] = pair[start] = None
        if stop < n:
            before[stop] = start
            pair[start] = rank = find(piece[start : end[stop]])
            if rank is not None:
                heappush(heap, rank * n + start)
        if start:
            left = before[start]
            pair[left] = rank = find(piece[left:stop])
            if rank is not None:
                heappush(heap, rank * n + left)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks, self._split = ranks, regex.compile(pattern).findall
        tokens = list(ranks)
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], dtype=np.uint64)
        self._hash = PerfectHash.build(hashes)
        self._slots = [(b"", b"")] * len(tokens)
        for token, slot in zip(tokens, self._hash.slots(hashes).tolist(), strict=True):
            self._slots[slot] = token, struct.pack("<I", ranks[token])
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._cache = UnitCache(self._encode_unit)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _encode_unit(self, unit: str) -> bytes:
        """Ids of a text piece as little-endian unsigned 32-bit integers.

        A word with punctuation behind it takes the word's ids from the cache.
        """
        pieces = self._split(unit)
        if len(pieces) == 1:
            return self._encode_piece(unit.encode())
        cached = self._cache.__getitem__
        return b"".join(cached(p[1:]) if p[0] == " " and len(p) > 1 else self._encode_piece(p.encode()) for p in pieces)

    def _encode_piece(self, piece: bytes) -> bytes:
        """Ids of one pre-token: a token of the vocabulary, or else merged from its bytes."""
        token, packed = self._slots[self._hash.slot(xxhash.xxh3_64_intdigest(piece))]
        return packed if token == piece else struct.pack(f"<{len(ids := merge_pairs(piece, self._ranks))}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(self._cache.of(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; unknown ids raise KeyError."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for a rank file, kept with its cache for later tasks of the same worker."""
    return ByteBpe.from_file(path)


def encode(text: str | Column, ranks_path: str) -> Column:
    """Token ids of each text as binary (little-endian uint32); NULL and empty texts give none."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(load(ranks_path).encode)

    return encoded(text_of(text))


def decode(ids: str | Column, ranks_path: str) -> Column:
    """UTF-8 bytes of each id sequence that :func:`encode` made."""

    @F.pandas_udf("binary")
    def decoded(values: pd.Series) -> pd.Series:
        return values.map(load(ranks_path).decode)

    return decoded(ids)


def round_trip(text: str | Column, ranks_path: str) -> Column:
    """Token ids of each text and the bytes they decode to, as a struct (ids, decoded), in one pass."""

    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = load(ranks_path)
        ids = [bpe.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]}, dtype=object)

    return coded(text_of(text))


def ids_array(ids: str | Column) -> Column:
    """The binary ids as an array of integers."""

    @F.pandas_udf("array<int>")
    def unpacked(values: pd.Series) -> pd.Series:
        return values.map(lambda v: np.frombuffer(v, dtype="<u4").astype(np.int32))

    return unpacked(ids)


def document_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every text of the ``documents`` table.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian uint32) and
    decoded_sha256 (of the decoded bytes), one row per input row, repeated rows included.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    coded = read_table(spark, data_dir, "documents").select("doc_id", round_trip("text", path).alias("both"))
    return coded.select(
        "doc_id",
        (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )
