"""Repeated paragraphs against exact comparison of all pairs."""

from __future__ import annotations

import random

from sigsift.llm.paragraph_dedup import bands_for, repeated_paragraphs, shingle_set


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.995), (0.9, 0.99), (0.8, 0.9)):
        n = bands_for(similarity, recall)
        assert 1 - (1 - similarity**4) ** n >= recall > 1 - (1 - similarity**4) ** (n - 1)


def test_classes_match_all_pairs(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    base = [fresh(rng.randint(60, 120)) for _ in range(25)]
    docs: dict[int, str | None] = {900: None, 901: "", 902: "short line\n" * 50}
    for i in range(120):
        passage = list(rng.choice(base))
        for _ in range(i % 3):
            passage[rng.randrange(len(passage))] = "changed"
        docs[i] = "\n".join([" ".join(fresh(50)), "Title", " ".join(passage).upper() if i % 5 == 0 else " ".join(passage), "a b c"])
    lines = {(d, n): shingle_set(t) for d, text in docs.items() for n, t in enumerate((text or "").split("\n")) if len(t.split()) >= 40}
    parent = {k: k for k in lines}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in lines:
        for b in lines:
            if a < b and len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    classes = {k: root(k) for k in lines}
    expected = {k: c for k, c in classes.items() if list(classes.values()).count(c) > 1}
    frame = spark.createDataFrame([(k, v, 0) for k, v in docs.items()] + [(None, docs[1], 0)], "doc_id long, text string, start int")
    found = repeated_paragraphs(frame).collect()
    got = {(r.doc_id, r.paragraph): (r.kept_doc_id, r.kept_paragraph) for r in found}
    assert got == expected
    assert all(r.removed == ((r.doc_id, r.paragraph) != (r.kept_doc_id, r.kept_paragraph)) for r in found)
    assert all(shingle_set(docs[r.doc_id][r.start : r.end]) == lines[r.doc_id, r.paragraph] for r in found)
    assert repeated_paragraphs(frame.limit(0)).count() == 0


def test_doc_id_with_several_texts(spark):
    lines = [[f"w{i}x{n}" for n in range(100)] for i in range(6)]
    near = [[*line[:50], "changed", *line[51:]] for line in lines]
    rows = [(1, "title\n" * i + " ".join(line)) for i, line in enumerate(lines)] + [(10 + i, " ".join(line)) for i, line in enumerate(near)]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id, r.kept_paragraph) for r in found if r.removed} == {(10 + i, 1, i) for i in range(6)}
