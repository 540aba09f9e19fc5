"""PPM scores against a direct model over all training text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sigsift.llm.ppm import ORDER, block_needs, block_scores, document_scores, score_texts, tokens_of


def predictions(tokens: list[bytes]) -> list[bytes]:
    text = b" " + b" ".join(tokens)
    return [text[max(0, i - ORDER) : i + 1] for i in range(1, len(text))]


def direct_model(texts: list[str]):
    counts: dict[bytes, Counter] = defaultdict(Counter)
    for text in texts:
        for prediction in predictions(tokens_of(text)):
            for start in range(len(prediction)):
                counts[prediction[start:-1]][prediction[-1]] += 1

    def probability(context: bytes, byte: int, ruled_out=frozenset()) -> float:
        left = {b: n for b, n in counts[context].items() if b not in ruled_out}
        total = sum(left.values()) + len(left)
        if byte in left:
            return left[byte] / total
        escape = len(left) / total if left else 1.0
        if context:
            return escape * probability(context[1:], byte, ruled_out | left.keys())
        return escape / (256 - len(ruled_out | left.keys()))

    return probability


def test_scores_by_definition(spark, monkeypatch):
    monkeypatch.setattr("sigsift.llm.ppm.PREDICTIONS_AT_ONCE", 50)
    monkeypatch.setattr("sigsift.llm.ppm.TEXT_AT_ONCE", 100)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["The", "then", "thin", "été", "a", "b" * 9]) + rng.choice(["", "x", "n"]) for _ in range(rng.randint(0, 30))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "unseen Ωords qqq"}
    frame = spark.createDataFrame([(k, v, 1.0) for k, v in texts.items()] + [(5, texts[5], 1.0)], "doc_id long, text string, score double")
    train = [texts[k] or "" for k in [*texts, 5] if k % 3 != 2]
    words = Counter(t for text in train for t in tokens_of(text))
    n, v, model = sum(words.values()), len(words), direct_model(train)
    rows = score_texts(frame, F.col("doc_id") % 3 == 2, block_bytes=700).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        tokens = tokens_of(texts[r.doc_id] or "")
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 3 == 2, len(tokens), sum(t in words for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((words[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(model(p[:-1], p[-1])) for p in predictions(tokens)))
    assert score_texts(frame.limit(0), F.lit(False)).count() == 0


def test_held_out_text_compresses(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.octet_length("text").alias("n_bytes"))
    held = document_scores(spark, sf001).where("held_out").join(docs, "doc_id").agg(F.sum("score"), F.sum("n_bytes")).first()
    assert -held[0] / math.log10(2) / held[1] < 3  # bits per byte


def test_order_of_words_counts(spark):
    prose = "the cat sat on the mat and the dog lay by the door"
    shuffled = "door the the by mat lay sat the dog and cat on the"
    frame = spark.createDataFrame([*((i, prose) for i in range(20)), (100, prose), (101, shuffled)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(frame, F.col("doc_id") >= 100).collect()}
    assert score[100] > score[101] + 5


def test_words_of_a_block_stay_out_of_python_objects(monkeypatch):
    monkeypatch.setattr("sigsift.llm.ppm.TEXT_AT_ONCE", 10_000)
    texts = [" ".join(f"{n:06d}" for n in range(start, start + 100)) for start in range(0, 50_000, 100)]  # made up for the test
    docs = pa.table({"doc_id": range(len(texts)), "text": texts, "held_out": [False] * len(texts), "block": [0] * len(texts)})
    tracemalloc.start()
    try:
        needs = block_needs(docs)
        answers = needs.drop_columns("n").append_column("value", needs["n"].cast("double"))
        scores = block_scores(docs, answers)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores["n_known"].to_pylist() == [101] * len(texts)
    assert peak < 100 * len(answers)  # with words in a dictionary it was 191


def test_equal_predictions_are_looked_up_once(monkeypatch):
    docs = pa.table({"doc_id": range(50), "text": ["to be or not to be"] * 50, "held_out": [False] * 50, "block": [0] * 50})
    needs = block_needs(docs)
    looked_up, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda keys, wanted: looked_up.append(np.size(wanted)) or search(keys, wanted))
    scores = block_scores(docs, needs.drop_columns("n").append_column("value", needs["n"].cast("double")))
    assert sum(looked_up) == needs["word"].null_count
    uses = Counter(predictions(tokens_of("to be or not to be"))).values()
    assert scores["score"].to_pylist() == [sum(50 * n * n for n in uses)] * 50
