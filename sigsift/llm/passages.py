"""Finds passages that repeat, wherever they stand and however they are broken into lines.

Cutting texts at fixed places would miss passages that stand in different surroundings. So every
ten neighbouring ten-word shingles give their MinHash, which is the same wherever those words
stand, and overlapping surroundings mostly share it: about one shingle in every 5.5 words is left.
Such shingles that occur twice are exact matches already, and neighbouring ones are joined into
passages. Each passage is kept at the place that comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigsift.llm.frames import text_of
from sigsift.session import materialize, scratch_tables

SHINGLE_WORDS = 10
NEIGHBOURS = 10  # shingles that give one MinHash together
GAP_WORDS = 2 * NEIGHBOURS  # a changed word, and what may go unseen on both sides of it
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MARK_SCHEMA = "doc_id long, version int, at int, mark long"
EDGE_SCHEMA = "doc_id long, version int, at int, line int, before array<long>, starts array<int>, after array<long>, ends array<int>"


def word_hashes(text: str) -> np.ndarray:
    """A hash of each lower-cased word."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    count = max(0, len(words) - n + 1)
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def marks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles with the smallest hash among their neighbours."""
    shingles = run_hashes(words, SHINGLE_WORDS)
    if len(shingles) < NEIGHBOURS:
        return np.array([], dtype=np.int64), shingles[:0]
    lowest = np.lib.stride_tricks.sliding_window_view(shingles, NEIGHBOURS).argmin(axis=1)
    at = np.unique(lowest + np.arange(len(lowest)))
    return at, shingles[at]


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, start and end (code points) of each word."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, BLANKS[raw], True].astype(np.int8)))
    points = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
    return np.r_[0, np.cumsum(raw == 10)][edges[::2]], points[edges[::2]], points[edges[1::2]]


def edges_of(text: str, places: np.ndarray) -> list[tuple]:
    """For each word number in ``places``: its line, and the words next to it on either side.

    The words before it come nearest first, with where they start; those from it on with where
    they end. Both lists of code points begin with the place itself.
    """
    words = word_hashes(text).view(np.int64)
    line, start, end = word_places(text)
    found = []
    for at in places.tolist():
        low, high = max(0, at - NEIGHBOURS + 1), min(len(words), at + NEIGHBOURS - 1)
        starts = start[low : at + 1][::-1] if at < len(words) else []
        found.append((at, line[min(at, len(words) - 1)], words[low:at][::-1], starts, words[at:high], end[at - 1 : high] if at else []))
    return found


def equal_words(a: str, b: str) -> Column:
    """How many elements the arrays ``a`` and ``b`` share from their beginning."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def passages_of(found: DataFrame, min_words: int) -> DataFrame:
    """Neighbouring marks that stand elsewhere too, joined into passages that may reach ``min_words``.

    head and tail are the places of a passage's first mark and behind its last one, head_other and
    tail_other those of the same words elsewhere; removed tells whether that is where they stay.
    """
    place = F.struct("doc_id", "version", "at")
    groups = found.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    same_text = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    removed = ~(same_text & (F.col("at") - F.col("first.at") < SHINGLE_WORDS))
    found = found.join(groups, "mark").select("doc_id", "version", "at", removed.alias("removed"), F.when(removed, F.col("first")).otherwise(F.col("last")).alias("other"))

    in_text = Window.partitionBy("doc_id", "version", "removed").orderBy("at")
    found = found.withColumn("step", F.col("at") - F.lag("at").over(in_text)).where("step IS NULL OR step > 0")
    begins = F.coalesce(F.col("step") > SHINGLE_WORDS + GAP_WORDS, F.lit(True))
    found = found.withColumn("passage", F.sum(begins.cast("int")).over(in_text))
    equal = F.sum(F.when(begins, SHINGLE_WORDS).otherwise(F.least("step", F.lit(SHINGLE_WORDS))))
    ends = [f(F.struct("at", "other")).alias(name) for f, name in ((F.min, "head"), (F.max, "tail"))]
    passages = found.groupBy("doc_id", "version", "removed", "passage").agg(*ends, equal.alias("equal"))
    seen = min_words - 2 * (NEIGHBOURS - 1)
    length = F.col("tail.at") - F.col("head.at") + SHINGLE_WORDS
    long_enough = (length >= seen) & (2 * F.col("equal") >= length)
    behind = lambda place: F.struct(f"{place}.doc_id", f"{place}.version", (F.col(f"{place}.at") + SHINGLE_WORDS).alias("at"))
    return passages.where(long_enough).select(
        "removed", F.struct("doc_id", "version", "head.at").alias("head"), F.col("head.other").alias("head_other"),
        F.struct("doc_id", "version", (F.col("tail.at") + SHINGLE_WORDS).alias("at")).alias("tail"), behind("tail.other").alias("tail_other"),
    )


def repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """Every passage of ``min_words`` words or more that repeats, and the places that come first.

    doc_id, paragraph (number of the line it begins in), start and end (code points),
    kept_doc_id and kept_paragraph (where its first words stand first, by doc_id, then place)
    and removed (whether that is another place than this one). Single changed words don't end a
    passage; equal passages are found without exception from 19 words on, those with changes
    mostly. NULL and short texts have no passages, equal rows count as one, and rows without a
    doc_id are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    texts = texts.withColumn("version", F.hash("text"))  # a doc_id may come with several texts

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [marks(word_hashes(t)) for t in batch["text"]]
            counts = [len(at) for at, _ in found]
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts), "version": np.repeat(batch["version"].to_numpy(), counts),
                "at": np.concatenate([at for at, _ in found]), "mark": np.concatenate([m for _, m in found]).view(np.int64),
            })

    with scratch_tables(docs.sparkSession) as keep:
        found = keep(texts.mapInPandas(marked, MARK_SCHEMA), "passage-marks")
        passages = materialize(passages_of(found, min_words), "passages")

    # Marks stand up to nine words inside a passage: compare the words beyond them.
    sides = ("head", "head_other", "tail", "tail_other")
    wanted = passages.select(F.explode(F.array(*sides)).alias("place")).select("place.*")
    wanted = wanted.groupBy("doc_id", "version").agg(F.collect_set("at").alias("places"))

    def read_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in EDGE_SCHEMA.split(", ")]
        for batch in batches:
            rows = zip(batch["doc_id"], batch["version"], batch["text"], batch["places"], strict=True)
            yield pd.DataFrame([(d, v, *edge) for d, v, text, places in rows for edge in edges_of(text, places)], columns=names)

    edges = texts.join(wanted, ["doc_id", "version"]).mapInPandas(read_edges, EDGE_SCHEMA).dropDuplicates(["doc_id", "version", "at"])
    edges = materialize(edges, "passage-edges").select(F.struct("doc_id", "version", "at").alias("place"), F.struct("line", "before", "starts", "after", "ends").alias("edge"))
    for side in sides:
        passages = passages.join(edges.select(F.col("place").alias(side), F.col("edge").alias(f"{side}_edge")), side)
    before, after = (equal_words(f"{a}_edge.{c}", f"{a}_other_edge.{c}") for a, c in (("head", "before"), ("tail", "after")))
    passages = passages.withColumns({"n_before": before, "n_after": after})
    passages = passages.where(F.col("tail.at") + F.col("n_after") - F.col("head.at") + F.col("n_before") >= min_words)
    kept_doc, kept_line = (F.when(F.col("removed"), F.col(f"head_other{c}")).otherwise(F.col(f"head{c}")) for c in (".doc_id", "_edge.line"))
    return passages.select(
        F.col("head.doc_id").alias("doc_id"), F.col("head_edge.line").alias("paragraph"), F.get("head_edge.starts", F.col("n_before")).alias("start"), F.get("tail_edge.ends", F.col("n_after")).alias("end"),
        kept_doc.alias("kept_doc_id"), kept_line.alias("kept_paragraph"), "removed",
    )
