"""Networks fitted with numpy gradients must be the networks that MLlib knows, and as good."""

import numpy as np
import pytest

from sigsift.operators import models
from sigsift.operators.models import Preset, fit, score
from sigsift.operators.network import lbfgs, loss_and_slope
from sigsift.operators.roc import auc

SIZES = (3, 4, 3, 2)


def test_slope_is_that_of_the_loss():
    rng = np.random.default_rng(2)
    weights, values, label = rng.normal(size=4 * 4 + 5 * 3 + 4 * 2), rng.normal(size=(50, 3)), rng.integers(0, 2, 50)
    _, slope = loss_and_slope(weights, SIZES, values, label)
    nudges = 1e-6 * np.eye(len(weights))
    expected = [(loss_and_slope(weights + d, SIZES, values, label)[0] - loss_and_slope(weights - d, SIZES, values, label)[0]) / 2e-6 for d in nudges]
    assert slope == pytest.approx(expected, abs=1e-5)


def test_search_finds_the_bottom_of_a_narrow_valley():
    def valley(w):
        return (1 - w[0]) ** 2 + 100 * (w[1] - w[0] ** 2) ** 2, np.array([2 * (w[0] - 1) - 400 * w[0] * (w[1] - w[0] ** 2), 200 * (w[1] - w[0] ** 2)])

    assert lbfgs(valley, np.array([-1.2, 1.0]), 100, 0.0) == pytest.approx([1, 1], abs=1e-5)


def test_network_fits_agree_with_mllibs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(2000, 3))
    label = (values[:, 0] * values[:, 1] + values[:, 2] + rng.normal(0, 0.5, 2000) > 0).astype(float)
    rows = [(i, float(y), [float(v) for v in x]) for i, (y, x) in enumerate(zip(label, values))]
    events = spark.createDataFrame(rows, "event_id long, label double, scaled array<double>").repartition(3, "event_id").persist()
    preset, areas = Preset("mlp", dict(maxIter=60, solver="l-bfgs", seed=4), hidden=(8, 4)), []
    for many in (10**9, 0):
        monkeypatch.setattr(models, "MANY_EVENTS", many)
        model = fit(events, preset)
        areas.append(auc(score(model, events, keep=["label"]), "probability", "label").first().auc)
    assert areas[0] > 0.9 and areas[1] == pytest.approx(areas[0], abs=0.01)
    weights = model.weights.toArray()  # as MLlib reads them, they give the same probabilities
    x, own = values[:20], dict(score(model, events, keep=["event_id"]).select("event_id", "probability").collect())
    losses = [loss_and_slope(weights, (3, 8, 4, 2), x[i : i + 1], np.array([1]))[0] for i in range(20)]
    assert np.exp(-np.array(losses)) == pytest.approx([own[i] for i in range(20)], abs=1e-9)
