"""Secret spans against the plain patterns, the tagger against brute force. All secrets here are made up."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from sigsift.llm.secret_scan import (
    OUTSIDE, SecretTagger, all_spans, chains, document_secrets, fit_tagger, known_spans, mask_secrets, secrets, train_tagger,
)

KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
TEXTS = [f'line {i}\nAPI_KEY = "Zx9{i}kQ7vLm2Pw8Rt4" and more\nserial 12345678{i} at 10.20.30.{i}\n{KEY}{i}' for i in range(40)]


@pytest.fixture(scope="module")
def tagger() -> SecretTagger:
    return train_tagger(TEXTS)


def test_known_spans_by_definition():
    text = f'é Token=token : abcdefgh PassWord: "ab.c=12" AKIAAKIA{"A1" * 8} AKIA12 {KEY} x ſecret=abcdefgh apikey:short'
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|secret|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) > 5]
    expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    assert known_spans(text) == sorted(expected, key=lambda s: s[1])
    assert len(expected) == 3


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    for _ in range(50):
        tagger, features = SecretTagger(rng.normal(size=(4, 3)), rng.normal(size=(3, 3))), rng.normal(size=(rng.integers(1, 5), 4))

        def score(tags, tagger=tagger, features=features):
            path = (OUTSIDE, *tags, OUTSIDE)
            if any(a == OUTSIDE and b == 1 for a, b in zip(path, path[1:])):
                return -np.inf
            return sum((features @ tagger.emit)[i, t] for i, t in enumerate(tags)) + sum(tagger.move[a, b] for a, b in zip(path, path[1:]))

        assert tuple(tagger.tags(features)) == max(product(range(3), repeat=len(features)), key=score)


def test_tagger_adds_secrets_without_a_keyword(tagger):
    found = all_spans('credential "Qw7Er5Ty3Ui1Op9As8" beside 123456789 and plain words', tagger)
    assert found == [("crf", 12, 30)]
    assert [places for places, _ in chains("plain words\nwithout numbers")] == [[(0, 5), (6, 11)], [(12, 19), (20, 27)]]


def test_tagger_decides_on_words_without_digits():
    value = "QwErTyUiOpAsDfGhJkLz"
    texts = [f'line of plain words\napi_key = "{value[i:]}{value[:i]}" and more words' for i in range(20)]
    assert all_spans(f'credential "{value}" beside plain words', train_tagger(texts)) == [("crf", 12, 32)]


def test_words_left_out_of_chains_are_outside_on_the_best_path():
    rng = np.random.default_rng(5)
    n_left_out = 0
    for _ in range(200):
        tagger, features = SecretTagger(2 * rng.normal(size=(4, 3)), rng.normal(size=(3, 3))), rng.normal(size=(12, 4))
        left_out = ~tagger.undecided(features)
        n_left_out += left_out.sum()
        assert {tag for tag, out in zip(tagger.tags(features), left_out) if out} <= {OUTSIDE}
    assert n_left_out > 100


def test_columns(spark, tagger):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, f"a {KEY} b", 99), (3, f"a {KEY} b", 99)], "doc_id long, text string, n_chars long")
    rows = docs.select(secrets("text", tagger).alias("s")).collect()
    assert [[tuple(s) for s in r.s] for r in rows] == [[], [], [("hex", 2, 34)], [("hex", 2, 34)]]
    masked = mask_secrets(docs, tagger)
    assert [tuple(r)[1:] for r in masked.collect()] == [(None, None), ("", 0), ("a [SECRET] b", 12), ("a [SECRET] b", 12)]
    assert mask_secrets(docs.limit(0), fit_tagger(docs.limit(0))).count() == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the three fixed patterns, each found on its own."""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_secrets_keep_all_plain_matches(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    expected = []
    for doc_id, text in docs.collect():
        spans = _plain_spans(text or "")
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        expected.append((doc_id, *([k for k, _, _ in spans].count(kind) for kind in ("assign", "access", "hex")), digest))
    rows = document_secrets(spark, f"{data_root}/{folder}").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert sum(n for _, *counts, _ in expected for n in counts) > 0
    for r in rows:
        assert [s.split(":")[0] != "crf" for s in r.spans.split(",") if s].count(True) == r.n_assign + r.n_access + r.n_hex
