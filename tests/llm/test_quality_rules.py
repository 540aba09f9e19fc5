"""Quality measures by definition, and the verdicts against held labels."""

from __future__ import annotations

import re

from sigsift.llm.quality_rules import document_quality, keep_good_documents, measure_text


def by_definition(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_by_definition():
    for text in ("", " \n ", "a b c a b c a", "x\nx\n\n \nx ", "é#ü$ \x85 a\x1fb | <b>", "a b c d " * 5, "one\r\none\r\n"):
        assert measure_text(text)[:5] == by_definition(text)


def test_verdicts_agree_with_labels(spark, data_root):
    verdicts = document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    counts = {(r.quality, r.kept): r["count"] for r in verdicts.where("NOT base_failed").join(labels, "doc_id").groupBy(labels.quality, "kept").count().collect()}
    assert counts.get((1, False), 0) < 0.01 * counts[1, True]
    assert counts.get((0, True), 0) < 0.1 * counts[0, False]


def test_odd_rows(spark):
    good = " ".join(f"word{i} and item{i}" for i in range(40))
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, good, "c"), (3, good, "c"), (None, good, "d")], "doc_id long, text string, measured string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.measured for r in kept.collect()) == ["c", "c", "d"]
    assert keep_good_documents(docs.limit(0)).count() == 0
