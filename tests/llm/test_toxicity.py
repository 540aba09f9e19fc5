"""Toxicity scores on labelled documents that were held out of training."""

from __future__ import annotations

import pandas as pd

from sigsift.llm.toxicity import ToxicityModel, document_toxicity, fit_toxicity, overused_pieces, toxicity


def test_held_out_accuracy(spark, data_root):
    scores = document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert wins / (len(toxic) * len(clean)) > 0.94
    right = sum(r.predicted and r.toxic for r in rows)
    assert right / len(toxic) > 0.85 and right / sum(r.predicted for r in rows) > 0.7


def test_odd_rows(spark):
    # Made-up insults and plain sentences, for the test only.
    bad, good = "you utter blockhead number{0} go away", "a calm note number{0} about tea"
    rows = [(i, (bad if i % 3 == 0 else good).format(i), int(i % 3 == 0)) for i in range(300)] + [(900, None, 0), (901, "x", None)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a blockhead again " * 50), (3, "calm tea")], "score long, text string")
    found = [r.s for r in docs.select(toxicity("text", model).alias("s")).collect()]
    assert found[0] == found[1] == found[3] < 0.5 < found[2]
    assert docs.limit(0).select(toxicity("text", model)).count() == 0


def test_training_without_labels(spark):
    model = fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert isinstance(model, ToxicityModel)


def test_small_language_keeps_its_pieces():
    # Made-up counts: one insult of a large language, one of a language with few documents.
    plain = [(f"w{i}", 0, 5) for i in range(500)]
    words = pd.DataFrame([("blockhead", 400, 0), ("zopenco", 15, 0), *plain], columns=["word", "toxic", "ordinary"])
    pieces = overused_pieces(words, 415, 4000)
    assert any(p in b" blockhead " for p in pieces) and any(p in b" zopenco " for p in pieces)


def test_the_mix_of_labels_does_not_matter():
    # Made-up counts: the same words per document, with few, as many, or more toxic documents.
    def pieces(n_toxic: int, n_ordinary: int) -> list[bytes]:
        plain = [(f"word{i}", n_toxic // 20, n_ordinary // 20) for i in range(300)]
        bad = [(w, n_toxic // 4, 0) for w in ("blockhead", "nitwitted", "zopenco")]
        return overused_pieces(pd.DataFrame(bad + plain, columns=["word", "toxic", "ordinary"]), n_toxic, n_ordinary)

    assert pieces(40, 4000) == pieces(2000, 2000) == pieces(4000, 400)
    assert len(pieces(40, 4000)) >= 3


def test_small_tables_still_tell_texts_apart(spark, data_root):
    assert document_toxicity(spark, f"{data_root}/sf0.001").select("score").distinct().count() > 1
