import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sigsift.operators.roc import auc, binned_auc, roc_curve, roc_table

# Made-up (label, score) rows with a tie across classes and a tie within a class.
EXAMPLE = [(1.0, 0.9), (1.0, 0.8), (0.0, 0.8), (1.0, 0.6), (0.0, 0.4), (0.0, 0.4)]


def _frame(spark, rows, by=None):
    if by is None:
        return spark.createDataFrame(rows, "label double, score double")
    return spark.createDataFrame(rows, "g string, label double, score double")


def test_exact_auc_with_ties(spark):
    r = auc(_frame(spark, EXAMPLE), "score", "label").first()
    assert (r.n_pos, r.n_neg) == (3, 3)
    assert r.auc == pytest.approx(5 / 6, abs=1e-12)


def test_curve_points(spark):
    pts = roc_curve(_frame(spark, EXAMPLE), "score", "label").collect()
    got = sorted((r.fpr, r.tpr) for r in pts)
    assert got == sorted([(0.0, 0.0), (0.0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1.0), (1.0, 1.0)])
    origin = [r for r in pts if r.threshold is None]
    assert len(origin) == 1 and origin[0].tp == 0 and origin[0].fp == 0


def test_degenerate_inputs_give_null(spark):
    assert auc(spark.createDataFrame([], "label double, score double"), "score", "label").first().auc is None
    one_class = _frame(spark, [(1.0, 0.3), (1.0, 0.5)])
    r = auc(one_class, "score", "label").first()
    assert r.auc is None and r.n_pos == 2 and r.n_neg == 0
    rates = {r.threshold: r.fpr for r in roc_curve(one_class, "score", "label").collect()}
    assert all(v is None for v in rates.values())


def test_null_and_nan_rows_are_left_out(spark):
    rows = EXAMPLE + [(1.0, None), (None, 0.1), (0.0, float("nan")), (float("nan"), 0.5)]
    assert auc(_frame(spark, rows), "score", "label").first().auc == pytest.approx(5 / 6)


def _brute(rows):
    pos = [s for y, s in rows if y == 1.0]
    neg = [s for y, s in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(Fraction(1) if p > n else Fraction(1, 2) if p == n else 0 for p in pos for n in neg)
    return float(wins / (len(pos) * len(neg)))


def test_bucketed_ranking_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            y = 1.0 if rng.random() < 0.5 else 0.0
            s = round(rng.gauss(0.3 * y, 1.0), 1 if g == "a" else 4)
            rows.append((g, y, s))
    df = _frame(spark, rows, by=True)
    # Force many buckets so running counts cross bucket boundaries.
    out = {r.g: r.auc for r in auc(df, "score", "label", ["g"], rows_per_bucket=40).collect()}
    for g in ("a", "b", "c"):
        assert out[g] == pytest.approx(_brute([(y, s) for gg, y, s in rows if gg == g]), abs=1e-12)
    one = {r.g: r.auc for r in auc(df, "score", "label", ["g"]).collect()}
    assert one == pytest.approx(out, abs=1e-12)


def test_curve_is_monotone_and_trapezoid_equals_auc(spark):
    rng = random.Random(3)
    rows = [("m", float(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(500)]
    table = roc_table(_frame(spark, rows, by=True), "score", "label", ["g"], rows_per_bucket=50)
    pts = sorted(((r.fpr, r.tpr) for r in table.collect()))
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert all(b[1] >= a[1] for a, b in zip(pts, pts[1:]))
    assert table.first().auc == pytest.approx(area, abs=1e-12)


def test_binned_auc_is_exact_without_reduction_and_close_with_it(spark):
    rng = random.Random(11)
    rows = [("m", float(rng.random() < 0.5), rng.random() + 0.2 * i % 3) for i in range(3000)]
    df = _frame(spark, rows, by=True)
    exact = auc(df, "score", "label", ["g"]).first().auc
    coarse = binned_auc(df, "score", "label", ["g"], num_bins=100).first().auc
    fine = binned_auc(df, "score", "label", ["g"], num_bins=5000).first().auc
    assert fine == pytest.approx(exact, abs=1e-12)
    assert abs(coarse - exact) < 0.01


def test_auc_plan_keeps_python_out(spark):
    df = _frame(spark, EXAMPLE)
    plan = auc(df, "score", "label")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_groups_without_usable_scores_stay(spark):
    rows = [("a", *r) for r in EXAMPLE] + [("b", 1.0, None), ("b", 0.0, float("nan"))]
    df = _frame(spark, rows, by="g")
    areas = {r.g: (r.n_pos, r.n_neg, r.auc) for r in auc(df, "score", "label", ["g"]).collect()}
    assert areas == {"a": (3, 3, pytest.approx(5 / 6)), "b": (0, 0, None)}
    assert {r.g: r.auc for r in binned_auc(df, "score", "label", ["g"]).collect()} == {"a": pytest.approx(5 / 6), "b": None}
    lone = [r for r in roc_table(df, "score", "label", ["g"]).collect() if r.g == "b"]
    assert [(r.auc, r.threshold, r.tp, r.fp, r.tpr, r.fpr) for r in lone] == [(None, None, 0, 0, None, None)]
    assert len(roc_curve(_frame(spark, [(1.0, None)]), "score", "label").collect()) == 1
