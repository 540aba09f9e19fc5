"""Tokenised documents as raw ids in shards, with constant-time access by document key.

A shard is one row of a Parquet folder, so shards can live in any store that Spark
reads, are written by all executors at once and are committed together. Its ``payload``
holds the raw ids of consecutive documents as little-endian unsigned integers of
``width`` bytes. Its index is a minimal perfect hash over the document keys: each slot
stores the offset of a document's ids, their number, and a fingerprint of the key that
tells apart keys the shard does not hold.

Documents lie in ascending doc_id order over the shards (``part``, then ``seq``). A
doc_id that repeats keeps all its rows; they are told apart by a copy number from 0.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigsift.llm.frames import read_table, text_of
from sigsift.llm.perfect_hash import PerfectHash, mix
from sigsift.llm.token_counts import cuts_at_blanks, piece_encoder
from sigsift.llm.units import UnitCache
from sigsift.session import shared_dir

SHARD_SCHEMA = (
    "part int, seq int, n_docs long, n_ids long, first_doc long, last_doc long, width int, "
    "doc_ids binary, payload binary, displacements binary, offsets binary, lengths binary, fingerprints binary"
)
_COPY_STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def text_encoder(path: str, width: int):
    """A function from a text to its packed ids, equal to the tokenizers library's for the file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=f"<u{width}").tobytes()

    if not cuts_at_blanks(tokenizer.to_str()):
        return encoded
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    ids, code = piece_encoder(tokenizer), "H" if width == 2 else "I"
    cache = UnitCache(lambda piece: struct.pack(f"<{len(found := ids(piece))}{code}", *found))
    return lambda text: encoded(text) if any(s in text for s in special) else b"".join(cache.of(text))


def id_width(path: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 up to 65,536 entries, else 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else 4


def key_hashes(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit hash of each (doc_id, copy number)."""
    return mix(mix(doc_ids.astype(np.uint64)) + copies.astype(np.uint64) * np.uint64(_COPY_STEP))


def copy_numbers(doc_ids: np.ndarray) -> np.ndarray:
    """For ascending ``doc_ids``: how many equal ones come before each."""
    index = np.arange(len(doc_ids))
    first = np.r_[True, doc_ids[1:] != doc_ids[:-1]][: len(doc_ids)]
    return index - np.maximum.accumulate(np.where(first, index, 0)) if len(doc_ids) else index


def build_shard(doc_ids: list[int], encoded: list[bytes], width: int) -> dict:
    """The columns of one shard but for ``part`` and ``seq``; doc_ids ascend."""
    docs = np.array(doc_ids, dtype=np.int64)
    lengths = np.array([len(e) // width for e in encoded], dtype=np.int64)
    hashes = key_hashes(docs, copy_numbers(docs))
    index = PerfectHash.build(hashes)
    slots = index.slots(hashes)
    by_slot = np.empty((3, len(docs)), dtype=np.int64)
    by_slot[:, slots] = np.cumsum(lengths) - lengths, lengths, (hashes >> np.uint64(32)).astype(np.int64)
    return {
        "n_docs": len(docs), "n_ids": int(lengths.sum()), "first_doc": doc_ids[0], "last_doc": doc_ids[-1], "width": width,
        "doc_ids": docs.tobytes(), "payload": b"".join(encoded), "displacements": index.displacements.tobytes(),
        "offsets": by_slot[0].tobytes(), "lengths": by_slot[1].tobytes(), "fingerprints": by_slot[2].astype(np.uint32).tobytes(),
    }


class Shard:
    """Keyed access to the documents of one shard row."""

    def __init__(self, row):
        self.ids = np.frombuffer(row["payload"], dtype=f"<u{row['width']}")
        self.doc_ids = np.frombuffer(row["doc_ids"], dtype=np.int64)
        self._index = PerfectHash(row["n_docs"], np.frombuffer(row["displacements"], dtype=np.int32))
        self._offsets, self._lengths = (np.frombuffer(row[k], dtype=np.int64) for k in ("offsets", "lengths"))
        self._fingerprints = np.frombuffer(row["fingerprints"], dtype=np.uint32)

    def spans(self, doc_ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and number of ids of each key; -1 for keys whose fingerprint differs."""
        hashes = key_hashes(doc_ids, copies)
        slots = self._index.slots(hashes)
        known = self._fingerprints[slots] == (hashes >> np.uint64(32)).astype(np.uint32)
        return np.where(known, self._offsets[slots], -1), np.where(known, self._lengths[slots], -1)

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """The ids of one document, or None if the shard does not hold it."""
        (start,), (n,) = self.spans(np.array([doc_id]), np.array([copy]))
        return None if start < 0 else self.ids[start : start + n]


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, shard_bytes: int = 4 << 20, text_bytes_per_task: int = 64 << 20) -> None:
    """Encodes every text and writes the shards of all documents to the new folder ``path``.

    Each document ends with ``end_id``; NULL and empty texts hold it alone. Rows without
    a doc_id come first, under the key -2**63. A shard closes once it holds
    ``shard_bytes`` of ids, so a longer document gets a shard to itself.
    """
    width = id_width(tokenizer_path)
    end = np.array([end_id], dtype=f"<u{width}").tobytes()
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), text_of("text").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // text_bytes_per_task), min(docs.sparkSession.sparkContext.defaultParallelism, size >> 20))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, part, seq, keys, encoded, held = text_encoder(tokenizer_path, width), TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame([{"part": part, "seq": seq} | build_shard(keys, encoded, width)])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                keys.append(doc_id)
                encoded.append(encode(text) + end)
                held += len(encoded[-1])
                if held >= shard_bytes:
                    yield closed()
                    seq, keys, encoded, held = seq + 1, [], [], 0
        if keys:
            yield closed()

    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shards at ``path`` hold of each document, read through their indexes.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                shard = Shard(row)
                starts, lengths = shard.spans(shard.doc_ids, copy_numbers(shard.doc_ids))
                sums = [zlib.crc32(shard.ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(starts, lengths, strict=True)]
                yield pd.DataFrame({"part": row["part"], "seq": row["seq"], "doc_id": shard.doc_ids, "offset": starts, "n_tokens": lengths, "ids_crc32": sums})

    found = shards.mapInPandas(documents, "part int, seq int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    sizes = shards.select("part", "seq", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    earlier_parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("seq")
    begins = sizes.withColumn("before", F.sum("n_ids").over(within) - F.col("n_ids")).join(earlier_parts, "part")
    return found.join(begins, ["part", "seq"]).select(
        "doc_id", (F.col("parts_before") + F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Writes the ``documents`` table as token shards and returns what reading them back finds.

    ``output_dir`` must not exist yet; without it a new folder under the session's
    checkpoint folder is used.
    """
    path = output_dir or f"{shared_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    write_shards(read_table(spark, data_dir, "documents"), path, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return read_documents(spark, path)
