"""Near-duplicate documents by SimHash fingerprints, joined through Golay-code keys.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most four.
The bits are cut into segments of 21, 21 and 22. By the pigeonhole principle a linked
pair has either two segments with at most one differing bit each, or one equal segment
next to one with two differing bits. Keys made of two segments' codewords (or of one
raw segment and one codeword) therefore meet for every linked pair; candidates that
share a key are verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.components import connected_components
from sigsift.llm.frames import fresh_name, read_table, text_of
from sigsift.llm.golay import nearest, neighbourhood
from sigsift.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. Each run of
    ``shingle_words`` words, repeats included, votes with the bits of its XXH64 hash
    (seed 42); a bit is set if more than half the votes set it. Fewer words form one
    run; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(1, len(words) - shingle_words + 1)
    starts, stops = np.r_[0, ends[: runs - 1] + 1], ends[-runs:]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, runs, 50_000):
        some = slice(at, at + 50_000)
        hashes = [hashed(joined[a:b], 42) for a, b in zip(starts[some].tolist(), stops[some].tolist(), strict=True)]
        votes += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > runs).view(">i8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of each text (long); NULL counts as the empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")

    return hashed(text_of(text))


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each fingerprint, about 46: positions in ``prints`` and keys.

    Any two fingerprints that differ in at most four bits share a key. For a segment that
    may differ in one bit, values of even weight only give their own codeword: a partner
    one bit away has odd weight and gives its whole neighbourhood.
    """
    bits = prints.view(np.uint64)
    segments = [(bits >> np.uint64(43)), (bits >> np.uint64(22)) & np.uint64(0x1FFFFF), bits & np.uint64(0x3FFFFF)]
    segments = [s.astype(np.int64) for s in segments]
    near = [neighbourhood(s) for s in segments]
    close = []
    for segment, (codes, counts) in zip(segments, near, strict=True):
        even = np.bitwise_count(segment) % 2 == 0
        codes, counts = codes.copy(), counts.copy()
        codes[even, 0], counts[even, 1:] = nearest(segment[even]), False
        close.append((codes, counts))
    rows, keys = [], []
    for kind, (one, other) in enumerate(((0, 1), (1, 2), (0, 2))):
        both = (close[one][0][:, :, None] << 12) | close[other][0][:, None, :]
        counts = close[one][1][:, :, None] & close[other][1][:, None, :]
        rows.append(np.nonzero(counts)[0])
        keys.append(both[counts] | (kind << 40))
    for kind, (equal, other) in enumerate(((0, 1), (1, 2), (2, 0)), start=3):
        codes, counts = near[other]
        rows.append(np.nonzero(counts)[0])
        keys.append(((segments[equal][:, None] << 12) | codes)[counts] | (kind << 40))
    return np.concatenate(rows), np.concatenate(keys)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distance of signed 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``max_bits`` connects among distinct ``prints``.

    A walk over the neighbours: each fingerprint is reached once, so a group of m near
    copies gives m - 1 links instead of all its pairs.
    """
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = differing_bits(rest, here) <= max_bits
            yield from ((int(here), int(there)) for there in rest[near])
            reached.extend(rest[near])
            rest = rest[~near]


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) among the distinct longs of the only column, enough for all components.

    ``max_bits`` may be at most 4, which the keys guarantee.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.iloc[:, 0].to_numpy(dtype=np.int64)
            for at in range(0, len(values), 5000):
                rows, keys = candidate_keys(values[at : at + 5000])
                yield pd.DataFrame({"key": keys, "print": values[at : at + 5000][rows]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((2, 0), dtype=np.int64)  # the last key's rows, which may go on in the next batch
        for batch in batches:
            held = np.hstack([held, batch[["key", "print"]].to_numpy(dtype=np.int64).T])
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            yield links_by_key(held[0, :whole], held[1, :whole])
            held = held[:, whole:]
        yield links_by_key(held[0], held[1])

    def links_by_key(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        sizes = np.diff(np.r_[starts, len(keys)])
        first = starts[sizes == 2]
        near = first[differing_bits(values[first], values[first + 1]) <= max_bits]
        more = [e for a, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True) for e in spanning_links(values[a : a + n], max_bits)]
        pairs = np.vstack([np.column_stack([values[near], values[near + 1]]), np.array(more, dtype=np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.sort(pairs, axis=1), columns=["a", "b"]).drop_duplicates()

    keys = prints.mapInPandas(keyed, "key long, print long")
    return keys.repartition("key").sortWithinPartitions("key").mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id reachable over links, itself included. One row
    per input row; texts without words all have fingerprint 0 and are linked like any
    others. Rows without a doc_id take part; their group is NULL if no member has one.
    """
    prints = materialize(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their group of near copies.

    Repeated rows of one doc_id leave one row; rows without a doc_id are kept as they are.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    mark = fresh_name(docs, "first_of_group")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(mark)).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col(mark), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table: doc_id, fingerprint (hex), component_id."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
