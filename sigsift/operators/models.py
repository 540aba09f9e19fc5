"""Classifier presets, fitting and batch scoring on MLlib.

Each preset fixes an MLlib estimator and its parameters; ``fit`` trains it on an
``array<double>`` (or vector) feature column and ``score`` appends the positive-class
raw score, probability and predicted class as plain double columns. Training is
distributed by MLlib (histogram aggregation for trees, distributed gradients for
L-BFGS); scoring is a projection with no shuffle.

Preset notes:

- ``gbt_tuned`` is a fixed parameter set; no search is run.
- ``gbt_weighted`` weighs signal rows double during training only ("class-weighted
  loss"); evaluation is unweighted.
- ``neural_network`` uses L-BFGS, under which a step size has no effect; its input
  width follows the feature count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sigsift.functions.physics import class_weight
from sigsift.functions.vectors import vector_element
from sigsift.operators.boosting import fit_boosted_trees
from sigsift.operators.network import fit_network

SEED = 42


@dataclass(frozen=True)
class Preset:
    """An estimator kind with fixed parameters."""

    kind: str
    params: dict[str, Any] = field(default_factory=dict)
    weighted: bool = False
    hidden: tuple[int, ...] = ()


PRESETS: dict[str, Preset] = {
    # Boosted trees, logistic loss: 30 rounds, depth 5, learning rate 0.1, all rows and features.
    "gbt_baseline": Preset(
        "gbt",
        dict(maxIter=30, maxDepth=5, stepSize=0.1, subsamplingRate=1.0, featureSubsetStrategy="all", seed=SEED),
    ),
    # Random forest: 100 trees of depth 8, Gini impurity, bootstrap, sqrt feature subsets.
    "random_forest": Preset(
        "rf",
        dict(numTrees=100, maxDepth=8, impurity="gini", bootstrap=True, featureSubsetStrategy="auto", seed=SEED),
    ),
    # L2 logistic regression: regularisation 0.01, at most 100 iterations, intercept unpenalised.
    "logistic": Preset("lr", dict(maxIter=100, regParam=0.01, elasticNetParam=0.0, standardization=False)),
    # Feed-forward network: hidden layers 64 and 32 (sigmoid), softmax output, 100 iterations.
    "neural_network": Preset("mlp", dict(maxIter=100, stepSize=0.03, solver="l-bfgs", seed=SEED), hidden=(64, 32)),
    # Class-weighted boosted trees: signal rows weigh 2.0; 60 rounds, depth 6, rate 0.08, 90% rows.
    "gbt_weighted": Preset(
        "gbt",
        dict(maxIter=60, maxDepth=6, stepSize=0.08, subsamplingRate=0.9, featureSubsetStrategy="all", seed=SEED),
        weighted=True,
    ),
    # Tuned boosted trees (fixed parameters): 50 rounds, depth 8, rate 0.1, 80% rows.
    "gbt_tuned": Preset(
        "gbt",
        dict(maxIter=50, maxDepth=8, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="all", seed=SEED),
    ),
    # Stacking base learners and meta-learner.
    "stack_rf": Preset("rf", dict(numTrees=50, maxDepth=6, seed=SEED)),
    "stack_gbt": Preset("gbt", dict(maxIter=25, maxDepth=4, stepSize=0.15, featureSubsetStrategy="all", seed=SEED)),
    "stack_lr": Preset("lr", dict(maxIter=100, regParam=0.01, elasticNetParam=0.0, standardization=False)),
    "stack_meta": Preset("gbt", dict(maxIter=40, maxDepth=6, stepSize=0.1, featureSubsetStrategy="all", seed=SEED)),
}

WEIGHT_COL = "weight"
MANY_EVENTS = 1_000_000  # from here on, fits on blocks of events take less time than MLlib's own
_VECTOR = "__features"
_OUTPUTS = ("rawPrediction", "probability", "prediction")


def estimator(preset: str | Preset, n_features: int, features_col: str = _VECTOR, label_col: str = "label"):
    """The configured MLlib estimator of a preset."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    common = dict(featuresCol=features_col, labelCol=label_col)
    if p.kind == "gbt":
        extra = dict(weightCol=WEIGHT_COL) if p.weighted else {}
        return GBTClassifier(lossType="logistic", **common, **extra, **p.params)
    if p.kind == "rf":
        return RandomForestClassifier(**common, **p.params)
    if p.kind == "lr":
        return LogisticRegression(family="binomial", fitIntercept=True, **common, **p.params)
    if p.kind == "mlp":
        layers = [n_features, *p.hidden, 2]
        return MultilayerPerceptronClassifier(layers=layers, **common, **p.params)
    raise ValueError(f"unknown estimator kind {p.kind!r}")


def with_vector(df: DataFrame, features_col: str) -> DataFrame:
    """Add the MLlib vector view of ``features_col`` (array columns are converted in the JVM)."""
    source = F.col(features_col)
    if isinstance(df.schema[features_col].dataType, ArrayType):
        source = array_to_vector(source)
    return df.withColumn(_VECTOR, source)


def feature_width(df: DataFrame, features_col: str) -> int:
    """Number of features in the first row of ``features_col``."""
    if not isinstance(df.schema[features_col].dataType, ArrayType):
        raise ValueError("the feature width of a vector column is not known; pass n_features")
    row = df.select(F.size(F.col(features_col)).alias("n")).first()
    if row is None:
        raise ValueError("cannot tell the feature width of an empty frame; pass n_features")
    return int(row["n"])


def fit(
    train: DataFrame,
    preset: str | Preset,
    features_col: str = "scaled",
    label_col: str = "label",
    n_features: int | None = None,
):
    """Fit a preset on ``train``; the model reads ``features_col`` (array or vector).

    Weighted presets derive their row weights from the label (2.0 for signal).
    """
    p = PRESETS[preset] if isinstance(preset, str) else preset
    frame = with_vector(train, features_col)
    if p.weighted:
        frame = frame.withColumn(WEIGHT_COL, class_weight(label_col))
    width = n_features or (feature_width(train, features_col) if p.kind == "mlp" else 0)
    configured = estimator(p, width, _VECTOR, label_col)
    if p.kind in ("gbt", "mlp") and train.count() >= MANY_EVENTS:
        weight = F.col(WEIGHT_COL) if p.weighted else F.lit(1.0)
        values = F.col(features_col) if isinstance(train.schema[features_col].dataType, ArrayType) else vector_to_array(features_col)
        events = frame.select(F.col(label_col).alias("label"), weight.alias("weight"), values.alias("features"))
        return fit_boosted_trees(configured, events) if p.kind == "gbt" else fit_network(configured, events, frame)
    return configured.fit(frame)


def score(model, df: DataFrame, features_col: str = "scaled", keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``raw_score``, ``probability`` and ``prediction`` (doubles) to ``df``.

    ``raw_score`` is the positive-class raw output (a margin, or a vote share for a
    forest) and ``probability`` the positive-class probability; ``prediction`` is
    1.0 exactly when that probability exceeds 0.5. ``keep`` limits the passed-through
    columns.
    """
    scored = model.transform(with_vector(df, features_col))
    cols = list(keep) if keep is not None else [c for c in df.columns]
    prob = vector_element("probability", 1)
    return scored.select(
        *cols,
        vector_element("rawPrediction", 1).alias("raw_score"),
        prob.alias("probability"),
        (prob > F.lit(0.5)).cast("double").alias("prediction"),
    )


SCORE_VECTORS = {"probability": "probability", "raw_score": "rawPrediction"}


def positive_score(
    model, df: DataFrame, output: str, features_col: str = "scaled", by_score: str = "probability"
) -> DataFrame:
    """Append only the positive-class probability or raw score of ``model`` as ``output``.

    The model's own output columns are dropped again, so several models can be
    chained over one frame without a join.
    """
    scored = model.transform(with_vector(df, features_col))
    return scored.withColumn(output, vector_element(SCORE_VECTORS[by_score], 1)).drop(_VECTOR, *_OUTPUTS)


def save_fitted(model, path: str) -> str:
    """Save a fitted MLlib model under ``path`` (replacing an earlier one); returns the path."""
    model.write().overwrite().save(path)
    return path


def load_fitted(preset: str | Preset, path: str):
    """Load a model saved by ``save_fitted`` for the given preset's estimator kind."""
    from pyspark.ml.classification import (
        GBTClassificationModel,
        LogisticRegressionModel,
        MultilayerPerceptronClassificationModel,
        RandomForestClassificationModel,
    )

    kind = (PRESETS[preset] if isinstance(preset, str) else preset).kind
    loader = {
        "gbt": GBTClassificationModel,
        "rf": RandomForestClassificationModel,
        "lr": LogisticRegressionModel,
        "mlp": MultilayerPerceptronClassificationModel,
    }[kind]
    return loader.load(path)
