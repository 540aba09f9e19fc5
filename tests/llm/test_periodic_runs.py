"""Periodic runs against a search over every period."""

from __future__ import annotations

import hashlib

import numpy as np

from sigsift.llm.periodic_runs import find_runs, periodic_runs, run_summary


def _all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch, found by trying each period at each word."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            first = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - first >= max(least, 2 * p):
                found.setdefault((first, i + p), p)
            i += 1
    return sorted((first, end - first, p) for (first, end), p in found.items())


def _numbered(texts: list[list[int]]) -> np.ndarray:
    return np.array([w for i, text in enumerate(texts) for w in [*(x + 10_000 for x in text), i]], dtype=np.int64)


def test_equals_a_search_over_all_periods():
    rng = np.random.default_rng(3)
    for case in range(1500):
        n, letters = int(rng.integers(1, 150)), int(rng.integers(1, 4))
        text = rng.integers(0, letters, n).tolist()
        if case % 3 == 0:  # long periods with a fault somewhere
            phrase = rng.integers(0, 50, int(rng.integers(1, 40))).tolist()
            text = (text[:20] + phrase * 6)[: n + 30]
            text[int(rng.integers(0, len(text)))] = 99
        for least in (12, 2, 5, 31):
            assert find_runs(_numbered([text]), len(text), least) == _all_runs(text, least), (text, least)


def test_texts_side_by_side_stay_apart():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 2, int(rng.integers(0, 60))).tolist() for _ in range(200)]
    expected, start = [], 0
    for text in texts:
        expected += [(start + s, n, p) for s, n, p in _all_runs(text, 12)]
        start += len(text) + 1
    assert find_runs(_numbered(texts), max(map(len, texts))) == expected


def test_one_word_a_million_times():
    line = np.array([7] * 1_000_000 + [0], dtype=np.int64)
    assert find_runs(line, 1_000_000) == [(0, 1_000_000, 1)]


def test_columns_and_odd_rows(spark):
    chorus = "la la la boom " * 5
    texts = [None, "", " \n\t ", "just a few words", chorus, f"so {chorus} ends here " + "x " * 12, "w " * 50_000, chorus]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    assert docs.limit(0).select(periodic_runs("text").alias("f")).collect() == []
    found = docs.select("*", periodic_runs("text").alias("f"))
    for r in found.select("text", "f.collapsed", *run_summary("f")).collect():
        words = (r.text or "").encode().split()
        runs = _all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        assert r.collapsed == kept.decode()
        assert tuple(r)[2:] == (
            len(runs), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4),
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
            hashlib.sha256(kept).hexdigest(),
        )
