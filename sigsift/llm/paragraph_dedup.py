"""Finds paragraphs that repeat across documents, exactly or nearly.

A paragraph is a line of 40 words or more. Equal paragraphs are one text from the start.
Different ones are compared by their sets of five-word shingles: MinHash values are grouped
into bands, as many as it takes to catch 99.5 % of pairs with a Jaccard similarity of 0.8;
paragraphs that share a band are verified by their exact similarity, and verified links are
closed into classes by connected components. Each class keeps its first paragraph.

Passages that repeat inside longer lines, or broken over shorter ones, are added to these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.components import connected_components
from sigsift.llm.frames import read_table, text_of
from sigsift.llm.passages import repeated_passages
from sigsift.session import materialize, scratch_tables

SHINGLE_WORDS = 5
ROWS_PER_BAND = 4
PARAGRAPH_SCHEMA = "doc_id long, version long, paragraph int, start int, end int, content binary, bands array<long>"


def bands_for(similarity: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """The fewest bands of ``rows`` MinHash values that catch pairs of ``similarity`` with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def min_hashes(shingles: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values for each run of shingle hashes that begins at one of ``starts``."""
    draws = np.random.default_rng(42).integers(1, 2**63, size=(2, n), dtype=np.uint64)
    factors, shifts = draws[0] | np.uint64(1), draws[1]
    at_once = max(1, 4_000_000 // len(shingles))
    parts = []
    for i in range(0, n, at_once):
        mixed = shingles[:, None] * factors[i : i + at_once] + shifts[i : i + at_once]
        parts.append(np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts, axis=0))
    return np.hstack(parts)


def paragraphs_of(text: str, min_words: int, n_bands: int) -> list[tuple]:
    """Number, start, end, content hash and band keys of each paragraph of ``text``."""
    found, shingles, starts, at = [], [], [], 0
    hashed = xxhash.xxh3_64_intdigest
    for number, line in enumerate(text.split("\n")):
        start, at = at, at + len(line) + 1
        words = line.encode().lower().split() if len(line) >= 2 * min_words - 1 else ()
        if len(words) < max(min_words, SHINGLE_WORDS):
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        begins = np.r_[0, ends[: -SHINGLE_WORDS] + 1]
        starts.append(len(shingles))
        shingles += [hashed(joined[a:b]) for a, b in zip(begins.tolist(), ends[SHINGLE_WORDS - 1 :].tolist(), strict=True)]
        found.append((number, start, start + len(line), xxhash.xxh3_128_digest(joined)))
    if not found:
        return []
    values = min_hashes(np.array(shingles, dtype=np.uint64), np.array(starts), n_bands * ROWS_PER_BAND)
    keys = np.arange(n_bands, dtype=np.uint64) + np.zeros((len(found), 1), dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + values[:, row::ROWS_PER_BAND]
    return [(*f, k) for f, k in zip(found, keys.view(np.int64), strict=True)]


def shingle_set(paragraph: str) -> frozenset[tuple[bytes, ...]]:
    """The distinct five-word shingles of a paragraph."""
    words = paragraph.encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


def verified_links(members: list[tuple[bytes, str]], similarity: float) -> Iterator[tuple[bytes, bytes]]:
    """Links among (content, text) pairs, enough to connect whatever ``similarity`` connects.

    Each member is reached once, so near copies in great number don't give all their pairs.
    """
    rest = [(content, shingle_set(text)) for content, text in dict(members).items()]
    while len(rest) > 1:
        reached = [rest.pop()]
        while reached and rest:
            here, own = reached.pop()
            near, far = [], []
            for other in rest:
                both = len(own & other[1])
                (near if both >= similarity * (len(own) + len(other[1]) - both) else far).append(other)
            yield from ((here, there) for there, _ in near)
            reached, rest = reached + near, far


def repeated_paragraphs(docs: DataFrame, min_words: int = 40, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Every paragraph that belongs to a class of two or more.

    doc_id, paragraph (line number from 0), start and end (code points), kept_doc_id and
    kept_paragraph (the first of the class by doc_id, then line), and removed (whether it is
    another one than that). NULL texts have no paragraphs; rows without a doc_id are left
    out; repeated rows of a doc_id repeat their paragraphs in the result.
    """
    n_bands = bands_for(similarity, recall)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))  # a doc_id may come with several texts

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PARAGRAPH_SCHEMA.split(", ")]
        for batch in batches:
            rows = [(d, v, *p) for d, v, t in zip(batch["doc_id"], batch["version"], batch["text"], strict=True) for p in paragraphs_of(t, min_words, n_bands)]
            yield pd.DataFrame(rows, columns=names)

    with scratch_tables(docs.sparkSession) as keep:
        paragraphs = keep(texts.mapInPandas(cut, PARAGRAPH_SCHEMA), "paragraphs")
        place = F.struct("doc_id", "paragraph", "start", "end", "version")
        contents = keep(paragraphs.groupBy("content").agg(F.min(F.struct(place.alias("place"), "bands")).alias("first")), "paragraph-contents")
        keyed = contents.select("content", F.explode("first.bands").alias("band"))
        members = keyed.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("members"))
        shared = members.where("n > 1").groupBy("n", "members").agg(F.min("band").alias("band")).select("band")  # equal bands once
        candidates = keep(keyed.join(shared, "band"), "band-members")

        wanted = contents.join(candidates, "content", "left_semi").select("content", "first.place.*")
        line = F.expr("substring(text, start + 1, end - start)")
        lines = texts.join(wanted, ["doc_id", "version"]).select("content", line.alias("line")).dropDuplicates(["content"])

        def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            band, members = None, []
            for batch in batches:
                links = []
                for key, content, text in zip(batch["band"].tolist(), batch["content"], batch["line"], strict=True):
                    if key != band:
                        links += verified_links(members, similarity)
                        band, members = key, []
                    members.append((content, text))
                yield pd.DataFrame(links, columns=["a", "b"])
            yield pd.DataFrame(list(verified_links(members, similarity)), columns=["a", "b"])

        grouped = candidates.select("band", "content").join(lines, "content").repartition("band").sortWithinPartitions("band")
        classes = connected_components(grouped.mapInPandas(verified, "a binary, b binary"))
        placed = paragraphs.drop("bands").join(classes, F.col("content") == F.col("node"), "left")
        placed = placed.withColumn("class", F.coalesce("component", "content")).drop("node", "component", "content")
        firsts = placed.groupBy("class").agg(F.min(F.struct("doc_id", "paragraph")).alias("kept"), F.count("*").alias("n")).where("n > 1")
        kept_doc, kept_line = F.col("kept.doc_id"), F.col("kept.paragraph")
        result = placed.join(firsts, "class").select(
            "doc_id", "paragraph", "start", "end", kept_doc.alias("kept_doc_id"), kept_line.alias("kept_paragraph"),
            ((F.col("doc_id") != kept_doc) | (F.col("paragraph") != kept_line)).alias("removed"),
        )
        return materialize(result, "repeated-lines")


def repeated_text(docs: DataFrame) -> DataFrame:
    """:func:`repeated_paragraphs`, and the :func:`repeated_passages` that no such paragraph holds.

    Spans may overlap. What is removed always stands at an earlier place that keeps it.
    """
    lines = repeated_paragraphs(docs)
    held = lines.select(F.col("doc_id").alias("line_doc"), F.col("start").alias("line_start"), F.col("end").alias("line_end"), F.col("removed").alias("line_removed"))
    inside = (F.col("start") >= F.col("line_start")) & (F.col("end") <= F.col("line_end")) & (F.col("removed") == F.col("line_removed"))
    return lines.unionByName(repeated_passages(docs).join(held, (F.col("doc_id") == F.col("line_doc")) & inside, "left_anti"))


def document_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated paragraphs and passages of the ``documents`` table, with the place that keeps each."""
    return repeated_text(read_table(spark, data_dir, "documents"))
