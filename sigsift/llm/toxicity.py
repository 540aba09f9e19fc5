"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary text, one on
toxic text. Every window of a document is compressed with both. The toxic dictionary holds
the ordinary one and, in front of it, the pieces of words that toxic documents use far more
often than ordinary ones, so it only saves bytes where such pieces occur, also inside words
never seen before. The share of windows with a saving and the largest saving are turned into
a probability by a logistic curve fitted on labelled documents that the dictionaries have not
seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import crc32_mod, first_in_hash_order, read_table, text_of
from sigsift.session import materialize

WINDOW_WORDS = 12
LIFT = 12.0  # how many times more common a word must be in toxic documents
# Uses in toxic documents for a piece to count: a number, so that small languages keep theirs. With
# fewer than a hundred toxic documents a tenth of them is enough, but never fewer than three.
LEAST_USES = 10
PIECE_BYTES = (5, 6, 7, 8)
USUAL_CURVE = (-4.0, 1.0, 3.0)  # rounded weights of curves fitted on some hundred toxic documents


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the weights of the logistic curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def _pieces(word: str) -> set[bytes]:
    padded = b" " + word.encode() + b" "
    return {padded[i : i + n] for n in PIECE_BYTES for i in range(len(padded) - n + 1)}


def overused_pieces(words: pd.DataFrame, n_toxic: int, n_ordinary: int) -> list[bytes]:
    """Pieces of words that mark toxic text, from a table of word, toxic and ordinary document counts.

    Words found in three toxic documents or more, LIFT times as often as in ordinary ones,
    propose their pieces. A piece stays if enough toxic documents use it (copies of one document
    don't make its words toxic), if documents of toxic text hold its words LIFT times as often as
    ordinary ones, and if no kept piece overlaps it by all but a byte. Both classes are compared
    by shares of their documents, so the mix of labels does not matter.
    """
    share = words["toxic"] / max(1, n_toxic), (words["ordinary"] + 0.5) / max(1, n_ordinary)
    overused = words[(words["toxic"] >= 3) & (share[0] > LIFT * share[1])]
    support: Counter[bytes] = Counter()
    for word, count in zip(overused["word"], overused["toxic"].tolist(), strict=True):
        support.update(dict.fromkeys(_pieces(word), count))
    least = min(LEAST_USES, max(3, n_toxic // 10))
    wanted = {p: n for p, n in support.items() if n >= least}
    uses = {column: Counter() for column in ("toxic", "ordinary")}
    for word, *counts in words[["word", "toxic", "ordinary"]].itertuples(index=False):
        for piece in _pieces(word) & wanted.keys():
            for column, count in zip(uses, counts):
                uses[column][piece] += count
    kept: list[bytes] = []
    for piece, _ in sorted(wanted.items(), key=lambda item: (-item[1] * (len(item[0]) - 3), item[0])):
        if any(piece[1:] in k or piece[:-1] in k or k in piece for k in kept):
            continue
        if uses["toxic"][piece] * max(1, n_ordinary) > LIFT * (uses["ordinary"][piece] + 0.5) * n_toxic:
            kept.append(piece)
    return kept


@lru_cache(maxsize=2)
def _compressors(model: ToxicityModel) -> list[zstd.ZstdCompressor]:
    level = zstd.ZstdCompressionParameters.from_level(6, min_match=5, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionaries = [zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT) for d in (model.ordinary, model.toxic)]
    for dictionary in dictionaries:
        dictionary.precompute_compress(compression_params=level)
    return [zstd.ZstdCompressor(compression_params=level, dict_data=d) for d in dictionaries]


def compression_evidence(text: str, model: ToxicityModel) -> tuple[float, float]:
    """Share of the text's windows that the toxic dictionary shortens, and the most bytes saved."""
    words = text.encode().lower().split()
    if not words:
        return 0.0, 0.0
    windows = [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
    lengths = np.fromiter(map(len, windows), np.uint64, len(windows))
    places = np.column_stack([np.cumsum(lengths) - lengths, lengths]).astype(np.uint64)
    source = zstd.BufferWithSegments(b"".join(windows), places.tobytes())
    plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(source, threads=1)), np.int64, len(windows)) for c in _compressors(model))
    saved = plain - toxic
    return float((saved > 0).mean()), float(max(0, saved.max()))


def _inputs(share, most):
    return np.column_stack([np.ones(len(share)), np.log1p(1000 * np.asarray(share)), np.minimum(most, 10) / 10])


def evidence(text: str | Column, model: ToxicityModel) -> Column:
    """:func:`compression_evidence` of each text as a struct (share, most)."""

    @F.pandas_udf("share double, most double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compression_evidence(t, model) for t in texts], columns=["share", "most"], dtype=float)

    return measured(text_of(text))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic, 0 to 1. Texts without words get the lowest one."""

    @F.pandas_udf("double")
    def scored(found: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-_inputs(found["share"], found["most"]) @ np.array(model.weights))))

    return scored(evidence(text, model))


def fit_curve(inputs: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[float, ...]:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method.

    The penalty draws towards USUAL_CURVE, which decides where hardly any labels exist, and more
    evidence never lowers a score.
    """
    weights, ridge = np.array(USUAL_CURVE), 0.3 * np.eye(inputs.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - p) - ridge @ (weights - USUAL_CURVE)
        weights = weights + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge, slope)
    return float(weights[0]), *np.maximum(weights[1:], 0).tolist()


def fit_toxicity(labelled: DataFrame, max_rows: int = 6000) -> ToxicityModel:
    """Trains on rows of (doc_id, text, toxic), those with the ``max_rows`` first doc_ids in hash order.

    Three quarters train the dictionaries, one quarter the curve. Repeated texts count
    once and rows with a NULL label are left out. The driver receives the words of the sample with their document counts.
    """
    usable = labelled.where("toxic IS NOT NULL").select("doc_id", text_of("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = materialize(first_in_hash_order(usable, "doc_id", max_rows).dropDuplicates(["text"]), "labelled-sample")
    seen = (F.xxhash64("doc_id") % 4) != 0
    classes = {r.toxic: r["count"] for r in sample.where(seen).groupBy("toxic").count().collect()}
    split = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    words = sample.where(seen).select("toxic", F.explode(split).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).orderBy("word").toPandas()
    pieces = overused_pieces(counts, classes.get(1, 0), classes.get(0, 0))
    common = counts[counts["ordinary"] > 0].sort_values(["ordinary", "word"]).tail(2000)["word"]
    ordinary = f" {' '.join(common)} ".encode()
    model = ToxicityModel(ordinary, b"\0".join([*pieces, ordinary]))
    unseen = sample.where(~seen).select("toxic", evidence("text", model).alias("e")).select("toxic", "e.*").toPandas()
    weights = fit_curve(_inputs(unseen["share"], unseen["most"]), unseen["toxic"].to_numpy(dtype=float))
    return ToxicityModel(model.ordinary, model.toxic, weights)


def document_toxicity(spark: SparkSession, data_dir: str, max_rows: int = 6000) -> DataFrame:
    """Scores the ``documents`` table with a model trained on its labelled rows.

    Returns doc_id, held_out (crc32 of doc_id modulo 4 is 2; such rows never train), score
    and predicted (1 from a score of 0.3). One row per input row. The ``max_rows`` training rows are
    chosen among the labels, so that only their texts are looked up.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    held_out = crc32_mod("doc_id", 4) == 2
    chosen = first_in_hash_order(labels.where(~held_out & F.col("toxic").isNotNull()), "doc_id", max_rows)
    model = fit_toxicity(docs.join(F.broadcast(chosen), "doc_id"), max_rows)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
