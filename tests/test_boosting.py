"""Boosted trees fitted on blocks of events must be the trees that MLlib fits."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sigsift.operators import boosting, models
from sigsift.operators.models import Preset, fit, score


@pytest.fixture(scope="module")
def events(spark):
    """Events of few distinct values, so that bins don't depend on a sample."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 20, (3000, 5)) / 4
    label = (values[:, 0] * values[:, 1] + values[:, 2] + rng.normal(0, 2, 3000) > 9).astype(float)
    rows = [(i, float(y), [float(v) for v in x]) for i, (y, x) in enumerate(zip(label, values))]
    return spark.createDataFrame(rows, "event_id long, label double, scaled array<double>").repartition(3, "event_id").persist()


@pytest.mark.parametrize("weighted", [False, True])
def test_block_fits_equal_mllibs(monkeypatch, events, weighted):
    preset = Preset("gbt", dict(maxIter=6, maxDepth=4, stepSize=0.1, featureSubsetStrategy="all", seed=1), weighted=weighted)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    expected = fit(events, preset)
    monkeypatch.setattr(models, "MANY_EVENTS", 0)
    model = fit(events, preset)
    assert model.featureImportances.toArray() == pytest.approx(expected.featureImportances.toArray(), abs=1e-6)
    scores = [dict(score(m, events, keep=["event_id"]).select("event_id", "probability").collect()) for m in (model, expected)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_rounds_on_samples_and_vectors_separate_as_well(monkeypatch, events):
    preset = Preset("gbt", dict(maxIter=8, maxDepth=5, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="all", seed=1))
    rows = events.withColumn("scaled", array_to_vector("scaled"))
    right = []
    for many in (10**9, 0):
        monkeypatch.setattr(models, "MANY_EVENTS", many)
        right.append(score(fit(rows, preset), rows, keep=["label"]).agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0])
    assert right[1] == pytest.approx(right[0], abs=0.02)


def test_bounds_lie_midway_and_deal_values_evenly():
    assert boosting.bin_bounds(np.array([3.0, 1.0, 1.0, 2.0]), 4).tolist() == [1.5, 2.5]
    assert boosting.bin_bounds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert boosting.bin_bounds(np.zeros(5), 4).tolist() == []
