"""Benchmark leaks against a brute-force search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sigsift.llm.decontamination import drop_leaking_documents, leak_report


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_definition(text: str | None, items: dict) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items.items():
        parts = words(item)
        n = min(10, len(parts))
        for window in {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else ():
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    joined = ",".join(sorted(found)).encode()
    return len(own), len(hit), len(found), hashlib.sha256(joined).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta,", "gamma", "été", "ÉTÉ", "x-1", "delta"]) for _ in range(n))
    items = {f"i{k}": text(rng.randint(10, 40)) for k in range(30)} | {"s3": "three Short words", "s9": text(9), "none": "?!", "null": None}
    docs = {}
    for k in range(60):
        part = items[f"i{rng.randrange(30)}"].split()
        cut = rng.randrange(len(part))
        docs[k] = " ".join([text(rng.randint(0, 30)), *part[cut : cut + rng.randint(5, 40)], text(5)]).upper() if k % 2 else text(80)
    return items, docs | {100: None, 101: "", 102: "a three short WORDS b", 103: "...", 104: items["i1"], 105: items["s9"]}


def test_every_shared_window_is_found(spark, cases):
    items, docs = cases
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = [(k, v, "x") for k, v in docs.items()]
    frame = spark.createDataFrame([*rows, rows[1], (None, docs[104], "y")], "doc_id long, text string, item_id string")
    found = leak_report(frame, benchmark).collect()
    assert len(found) == len(docs) + 1
    assert {r.doc_id: tuple(r)[1:] for r in found} == {k: by_definition(v, items) for k, v in docs.items()} | {None: by_definition(docs[104], items)}
    clean = drop_leaking_documents(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in docs.items() if not by_definition(v, items)[-1]}


def test_empty_tables(spark, cases):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r)[:4] for r in leak_report(docs, nothing).collect()] == [(1, 2, 0, 0)]
    assert leak_report(docs.limit(0), nothing).count() == 0
