"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from sigsift.llm.components import connected_components
from sigsift.llm.simhash import candidate_keys, keep_one_per_group, near_duplicates, simhash, similar_fingerprints


def components_of(nodes, edges) -> dict:
    """Smallest reachable node by plain union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprint_by_definition():
    text = "One two\tTHREE four  five\nsix"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(text) % 2**64 == expected
    assert simhash("One Two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash("") == simhash(" \n") == 0


def test_keys_meet_for_every_pair_within_four_bits():
    rng = random.Random(5)
    left = [rng.getrandbits(64) for _ in range(4000)]
    right = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for v in left]
    rows, keys = candidate_keys(np.array(left + right, dtype=np.uint64).view(np.int64))
    sets = [set() for _ in range(8000)]
    for row, key in zip(rows.tolist(), keys.tolist(), strict=True):
        sets[row].add(key)
    assert all(sets[i] & sets[i + 4000] for i in range(4000))
    assert len(keys) / 8000 < 60


def test_links_keep_all_components(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) - 2**63 for _ in range(300)}
    for value in list(values)[:60]:
        for _ in range(rng.randint(1, 12)):
            value ^= 1 << rng.randrange(63)
            value ^= 1 << rng.randrange(63)
            values.add(value)
    every = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "v long").repartition(3)).collect()
    assert {tuple(r) for r in links} <= set(every)
    assert components_of(values, map(tuple, links)) == components_of(values, every)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 140)}, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(99)) for _ in range(400)) for _ in range(12)]
    texts = base + [t.upper() for t in base[:4]] + [t + " tail" for t in base[:6]] + ["", None, "  "]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = {i * 3: simhash(t or "") for i, t in enumerate(texts)}
    every = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 4]
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == prints
    groups = components_of(prints, every)
    assert {r.doc_id: r.component_id for r in rows} == groups
    kept = keep_one_per_group(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == docs.columns
