"""Model presets, stacking and evaluation on the sf0.01 collision events.

Scores depend on training, so these tests check properties: parameters, ranges,
row counts, planted signal and AUC floors, not exact values.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigsift.layout import FEATURES
from sigsift.operators.models import PRESETS, estimator, fit, score
from sigsift.operators.roc import auc
from sigsift.operators.stacking import StackingClassifier
from sigsift.plans import training
from sigsift.plans.prepare import prepare_events
from sigsift.sources.events import read_collision_events


@pytest.fixture(scope="module")
def prep(spark, sf001):
    p = prepare_events(read_collision_events(spark, sf001)).persist()
    yield p
    p.unpersist()


def test_preset_parameters(spark):
    gbt = estimator("gbt_baseline", 32)
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getSubsamplingRate(), gbt.getSeed()) == (30, 5, 0.1, 1.0, 42)
    rf = estimator("random_forest", 32)
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getImpurity(), rf.getFeatureSubsetStrategy()) == (100, 8, "gini", "auto")
    weighted = estimator("gbt_weighted", 32)
    assert (weighted.getMaxIter(), weighted.getMaxDepth(), weighted.getStepSize(), weighted.getSubsamplingRate()) == (60, 6, 0.08, 0.9)
    assert weighted.getWeightCol() == "weight"
    tuned = estimator("gbt_tuned", 32)
    assert (tuned.getMaxIter(), tuned.getMaxDepth(), tuned.getSubsamplingRate()) == (50, 8, 0.8)
    mlp = estimator("neural_network", 32)
    assert mlp.getLayers() == [32, 64, 32, 2] and mlp.getMaxIter() == 100
    lr = estimator("logistic", 32)
    assert (lr.getRegParam(), lr.getElasticNetParam(), lr.getMaxIter()) == (0.01, 0.0, 100)
    assert PRESETS["stack_meta"].params["maxIter"] == 40


def test_split_is_keyed_and_test_rows_never_touch_the_scaler(spark, prep, sf001):
    sizes = {r.split: r["count"] for r in prep.table.groupBy("split").count().collect()}
    assert sizes["train"] + sizes["test"] == prep.table.count()
    # Refitting on train rows alone gives the same statistics.
    from sigsift.operators.scale import fit_standardizer
    from sigsift.operators.split import keyed_split
    from sigsift.plans.prepare import featured_events

    train = keyed_split(featured_events(read_collision_events(spark, sf001))).filter(F.col("split") == "train")
    again = fit_standardizer(train, FEATURES)
    assert again.means == pytest.approx(prep.standardizer.means)
    scaled = prep.train().select([F.col("scaled")[i].alias(c) for i, c in enumerate(FEATURES)])
    stats = scaled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)]).first()
    assert all(abs(v) < 1e-9 for v in stats)
    assert list(scaled.agg(*[F.stddev_samp(c) for c in FEATURES]).first()) == pytest.approx([1.0] * len(FEATURES))


def test_baseline_gbt_scores_and_importances(spark, prep):
    model = fit(prep.train(), "gbt_baseline")
    scored = score(model, prep.test(), keep=["event_id", "label"])
    assert scored.count() == prep.test().count()
    bounds = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert auc(scored, "probability", "label").first().auc > 0.65
    importances = training.importance_frame(spark, model, FEATURES)
    assert sum(r.importance for r in importances.collect()) == pytest.approx(1.0)
    top5 = {r.feature for r in training.top_features(importances, 5).collect()}
    assert top5 & {"f25", "f26", "f27"}
    top = training.top_features(importances).collect()
    assert [r.rank for r in top] == list(range(1, 16))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_stacking_meta_features_are_each_bases_own_scores(spark, prep):
    clf = StackingClassifier()
    model = clf.fit(prep.train())
    test = prep.test().select("event_id", "label", "scaled")
    meta = model.meta_features(test).select("event_id", "rf_prob", "gbt_prob", "lr_prob")
    (col, gbt_model) = model.bases[1]
    own = score(gbt_model, test, keep=["event_id"]).select("event_id", F.col("probability").alias("own"))
    joined = meta.join(own, "event_id")
    assert joined.filter(F.abs(F.col("gbt_prob") - F.col("own")) > 1e-12).count() == 0
    plan = model.transform(test, keep=["event_id"])._jdf.queryExecution().executedPlan().toString()
    above_cache = plan.split("InMemoryRelation")[0]
    assert "Join" not in above_cache and "Exchange" not in above_cache
    scored = model.transform(test, keep=["event_id", "label"])
    assert scored.count() == test.count()
    assert auc(scored, "probability", "label").first().auc > 0.65


def test_logistic_coefficients_equal_the_exact_minimiser(spark, prep, sf001):
    coefs = {r.position: r for r in training.fit_logistic_table(spark, sf001).collect()}
    assert [coefs[i].term for i in range(-1, 32)] == ["intercept", *FEATURES]
    rows = prep.train().select("label", "scaled").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.stack(rows["scaled"])])
    weights, ridge = np.zeros(33), 0.01 * np.diag([0.0] + [1.0] * 32)
    for _ in range(20):  # Newton's method on mean log-loss plus 0.01 / 2 times the squared weights
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - rows["label"].to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, slope)
    assert [coefs[i].coefficient for i in range(-1, 32)] == pytest.approx(weights.tolist(), abs=0.01)


def test_boosted_trees_rank_alike_on_raw_scores_and_probabilities(prep):
    raw, probability = (training.compare_models(prep, ["gbt_baseline"], by).first().auc for by in ("raw_score", "probability"))
    assert raw == pytest.approx(probability, abs=1e-6)


def test_mean_policy_keeps_events_with_missing_features(spark, prep, sf001):
    kept = prepare_events(read_collision_events(spark, sf001), policy="mean").table
    assert kept.count() > prep.table.count()
    assert kept.where(F.exists("features", lambda v: v.isNull() | F.isnan(v) | (v == -999.0))).count() == 0


def test_keyless_event_file_runs_the_whole_workflow(spark, sf001, scratch_dir):
    # A headerless event file without keys, as raw event files arrive.
    from sigsift.layout import VALUE_COLUMNS
    from sigsift.sources.events import read_events_csv

    path = f"{scratch_dir}/events_csv"
    read_collision_events(spark, sf001).select(*VALUE_COLUMNS).write.csv(path)
    raw = read_events_csv(spark, path)
    prep = prepare_events(raw).persist()
    n = prep.table.count()
    assert n == raw.count() - raw.filter(" OR ".join(f"{c} = -999.0" for c in VALUE_COLUMNS)).count()
    assert prep.table.select("event_id").distinct().count() == n
    model = fit(prep.train(), "gbt_baseline")
    scored = score(model, prep.test(), keep=["label"])
    assert auc(scored, "probability", "label").first().auc > 0.65
    prep.unpersist()
