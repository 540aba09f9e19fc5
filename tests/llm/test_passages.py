"""Repeated passages in other surroundings and other line breaks."""

from __future__ import annotations

import random

from sigsift.llm.paragraph_dedup import repeated_text
from sigsift.llm.passages import repeated_passages


def test_passages_meet_wherever_they_stand(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"語w{rng.randrange(10**6)}" for _ in range(n)]
    passage, n = fresh(60), 200
    changed = [*passage[:30], "changed", *passage[31:]]
    broken = lambda words: "\n".join(" ".join(words[i : i + 7]) for i in range(0, len(words), 7))
    forms = [" ".join(passage), broken(passage), " ".join(passage).upper(), broken(changed)]
    docs = {i: " ".join(fresh(n)) + " " + forms[i % 4] + " " + " ".join(fresh(n)) for i in range(12)}
    docs |= {50: None, 51: "", 52: " ".join(fresh(500)), 53: "\n".join([" ".join(passage[:25]), *fresh(40)])}
    frame = spark.createDataFrame([*docs.items(), (None, docs[1])], "doc_id long, text string")
    removed = {r.doc_id: r for r in repeated_text(frame).where("removed").collect()}
    assert set(removed) == set(range(1, 12))
    for i, r in removed.items():
        assert docs[i][r.start : r.end].lower().split() == (changed if i % 4 == 3 else passage)
        assert r.paragraph == 0 and (r.kept_doc_id, r.kept_paragraph) == (0, 0)
    assert repeated_text(frame.limit(0)).count() == 0


def test_long_and_repeated_rows(spark):
    alone = " ".join(f"w{i}" for i in range(80))
    rows = [(1, "spam " * 50_000), (2, alone), (2, alone), (3, " ".join(f"v{i}" for i in range(39))), (4, " ".join(f"v{i}" for i in range(39)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    # The first ten words stay; equal rows and passages under 40 words are no repeats.
    assert [(r.doc_id, r.start, r.end, r.kept_doc_id) for r in found] == [(1, 50, 249_999, 1)]
