"""Distances between a group's values and all values, on rows built for the test."""

from __future__ import annotations

import random

import pytest

from sigsift.operators import drift
from sigsift.operators.drift import distribution_distance
from sigsift.session import materialize


def _distance(own: list[float], every: list[float]) -> float:
    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    return max(abs(share(own, x) - share(every, x)) for x in every)


def test_equals_the_definition_with_one_large_group_and_ties(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), float(rng.randrange(30)), rng.random() ** 3, float("nan")) for _ in range(1500)]
    rows += [(4, None, 0.5, None), (5, float("nan"), -9.0, 1.0)]
    df = spark.createDataFrame(rows, "run long, tied double, smooth double, rare double")
    found = {(r.run, r.feature): (r.n_rows, r.distance) for r in distribution_distance(df, "run", ["tied", "smooth", "rare"]).collect()}
    assert len(found) == 18
    for (run, feature), (n, distance) in found.items():
        at = 1 + ["tied", "smooth", "rare"].index(feature)
        known = [r for r in rows if r[at] is not None and r[at] == r[at]]
        own = [r[at] for r in known if r[0] == run]
        assert n == sum(r[0] == run for r in rows)
        assert distance == (pytest.approx(_distance(own, [r[at] for r in known])) if own else None)


def test_a_single_group_does_not_drift_and_order_is_all_that_counts(spark):
    df = spark.range(500).selectExpr("1 as run", "sqrt(id % 90) as x", "exp(-sqrt(id % 90)) as falling", "if(id < 250, 1, 2) as half")
    assert [r.distance for r in distribution_distance(df, "run", ["x", "falling"]).collect()] == [0.0, 0.0]
    halves = distribution_distance(df.selectExpr("half", "x", "exp(x) as grown"), "half", ["x", "grown"])
    a, b = ({r.half: r.distance for r in halves.filter(f"feature = '{c}'").collect()} for c in ("x", "grown"))
    assert a == b
    assert distribution_distance(df.limit(0), "run", ["x"]).count() == 0


def test_more_values_make_more_ranges_not_larger_ones(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(drift, "COUNTS_PER_RANGE", 200, raising=False)
    monkeypatch.setattr(drift, "materialize", lambda df, name: written.setdefault(name, materialize(df, name)))
    df = spark.range(4000).selectExpr("id % 2 as run", "cast(id as double) as x")
    assert [r.distance for r in distribution_distance(df, "run", ["x"]).collect()] == pytest.approx([1 / 4000] * 2)
    sizes = [r["count"] for t in written.values() if "range" in t.columns for r in t.groupBy("range").count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) <= 400
