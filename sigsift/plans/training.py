"""Training jobs: fit presets on prepared events, score held-out events, compare models.

Preparation runs once per job and its table is persisted while models read it; the
keyed split makes the train/test assignment a function of event_id alone. Held-out
AUCs come from the distributed exact ROC operator, so evaluation never gathers a
model's scores on one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigsift.layout import EVENT_ID, LABEL
from sigsift.operators.models import fit, score
from sigsift.operators.roc import auc, roc_table
from sigsift.operators.stacking import DEFAULT_BASES, StackingClassifier, StackingModel, add_base_scores
from sigsift.plans.prepare import PreparedEvents, prepare_events
from sigsift.plans.scores import rank_models
from sigsift.session import fresh_dir, materialize, run_concurrently
from sigsift.sources.events import read_collision_events
from sigsift.sources.results import read_csv_report, results_table, write_csv

STACKING = "stacking_ensemble"
ENSEMBLE_SUITE = ("gbt_baseline", "random_forest", STACKING)
ADVANCED_SUITE = ("neural_network", "gbt_weighted", "gbt_tuned")
ALL_MODELS = ENSEMBLE_SUITE + ADVANCED_SUITE
TAGS = {**{m: "ensemble" for m in ENSEMBLE_SUITE}, **{m: "advanced" for m in ADVANCED_SUITE}}

SCORED_COLUMNS = [EVENT_ID, LABEL, "probability", "prediction"]


def prepared(spark: SparkSession, data_dir: str) -> PreparedEvents:
    """Prepared events of ``data_dir``, persisted for reuse by several fits."""
    return prepare_events(read_collision_events(spark, data_dir)).persist_scaled()


def fit_model(prep: PreparedEvents, model: str):
    """Fit a preset, or the stacking ensemble, on the prepared train rows."""
    train = prep.train().select(LABEL, "scaled")
    if model == STACKING:
        return StackingClassifier().fit(train)
    return fit(train, model, "scaled", LABEL, n_features=len(prep.standardizer.cols))


def score_model(fitted, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score ``df`` with a fitted preset or stacking model, keeping ``keep`` columns."""
    if isinstance(fitted, StackingModel):
        return fitted.transform(df, keep=keep)
    return score(fitted, df, "scaled", keep=keep)


def held_out_scores(prep: PreparedEvents, model: str, fitted=None) -> DataFrame:
    """Per test event: event_id, label, probability and prediction of ``model``."""
    fitted = fitted or fit_model(prep, model)
    return score_model(fitted, prep.test(), [EVENT_ID, LABEL]).select(*SCORED_COLUMNS)


def _fit_and_score(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    prep = prepared(spark, data_dir)
    fitted = fit_model(prep, model)
    prep.unpersist()
    return held_out_scores(prep, model, fitted)


def fit_gbt_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline boosted trees (30 rounds, depth 5, rate 0.1) scored on held-out events."""
    return _fit_and_score(spark, data_dir, "gbt_baseline")


def fit_random_forest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 8) scored on held-out events."""
    return _fit_and_score(spark, data_dir, "random_forest")


def fit_neural_network_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (hidden 64 and 32) scored on held-out events."""
    return _fit_and_score(spark, data_dir, "neural_network")


def fit_gbt_weighted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees (signal weighs 2.0 in training) scored on held-out events."""
    return _fit_and_score(spark, data_dir, "gbt_weighted")


def fit_gbt_tuned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned boosted-tree preset (fixed parameters) scored on held-out events."""
    return _fit_and_score(spark, data_dir, "gbt_tuned")


def stacking_ensemble_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacking ensemble end to end, scored on held-out events."""
    return _fit_and_score(spark, data_dir, STACKING)


def fit_logistic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on standardised train events: intercept and 32 coefficients."""
    prep = prepared(spark, data_dir)
    model = fit(prep.train(), "logistic", "scaled", LABEL)
    names = list(prep.standardizer.cols)
    rows = [("intercept", -1, float(model.intercept))] + [
        (name, i, float(w)) for i, (name, w) in enumerate(zip(names, model.coefficients.toArray()))
    ]
    prep.unpersist()
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def batch_score_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline boosted trees applied to every prepared event, train and test."""
    prep = prepared(spark, data_dir)
    model = fit_model(prep, "gbt_baseline")
    prep.unpersist()
    return score(model, prep.table, "scaled", keep=[EVENT_ID, "split"])


def importance_frame(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """A fitted tree ensemble's importances paired with feature names and positions.

    Accepts the bare model or a fitted pipeline ending in one.
    """
    if hasattr(model, "stages"):
        model = model.stages[-1]
    weights = model.featureImportances.toArray()
    rows = [(name, i, float(weights[i])) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def feature_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 32 features in the fitted baseline boosted trees."""
    prep = prepared(spark, data_dir)
    model = fit_model(prep, "gbt_baseline")
    prep.unpersist()
    return importance_frame(spark, model, prep.standardizer.cols)


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest importances, ranked; ties ordered by feature position."""
    order = Window.orderBy(F.col("importance").desc(), F.col("position").asc())
    return (
        importances.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", "importance")
    )


def top_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most important features of the fitted baseline boosted trees."""
    return top_features(feature_importance_table(spark, data_dir))


def stacking_base_learners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of each of the three stacking base learners."""
    prep = prepared(spark, data_dir)
    test = prep.test().select(EVENT_ID, LABEL, "scaled")
    def scored(preset: str) -> DataFrame:
        fitted = fit(prep.train(), preset, "scaled", LABEL)
        out = score(fitted, test, "scaled", keep=[LABEL]).select(F.lit(preset).alias("base"), LABEL, "probability")
        return materialize(out)

    parts = run_concurrently(scored, [preset for preset, _ in DEFAULT_BASES])
    prep.unpersist()
    return auc(reduce(DataFrame.unionByName, parts), "probability", LABEL, ["base"]).select("base", "auc")


def stacking_meta_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared event's label beside the three base learners' probabilities."""
    prep = prepared(spark, data_dir)
    bases = StackingClassifier().fit_bases(prep.train())
    prep.unpersist()
    out = add_base_scores(prep.table, bases)
    return out.select(EVENT_ID, "split", LABEL, "rf_prob", "gbt_prob", "lr_prob")


def stacking_meta_learner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted meta-learner: per meta-feature its scaling divisor and importance."""
    prep = prepared(spark, data_dir)
    model = StackingClassifier().fit(prep.train())
    prep.unpersist()
    weights = model.meta.featureImportances.toArray()
    rows = [
        (column, i, model.scaler.stds[i], float(weights[i]))
        for i, column in enumerate(model.meta_columns)
    ]
    return spark.createDataFrame(rows, "meta_feature string, position int, stddev double, importance double")


def model_scores(prep: PreparedEvents, models: Sequence[str], fitted: dict[str, object] | None = None) -> DataFrame:
    """Held-out scores of several models in one long table (model, event_id, label, raw_score, probability).

    Each model's scores are written to the shared checkpoint folder as soon as it is
    fitted, so the union reads small materialised tables instead of re-running every
    model inside one plan. ``fitted`` holds models that need no fitting, by name.
    """
    ready = fitted or {}

    def scored(m: str) -> DataFrame:
        scores = score_model(ready.get(m) or fit_model(prep, m), prep.test(), [EVENT_ID, LABEL])
        return materialize(scores.select(F.lit(m).alias("model"), EVENT_ID, LABEL, "raw_score", "probability"))

    return reduce(DataFrame.unionByName, run_concurrently(scored, models))


def compare_models(prep: PreparedEvents, models: Sequence[str], by_score: str = "probability") -> DataFrame:
    """Exact held-out AUC of each model (model, auc), one ranking job for all of them."""
    return auc(model_scores(prep, models), by_score, LABEL, ["model"]).select("model", "auc")


def trained_models_roc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the six trained models on the same held-out events, with each AUC."""
    prep = prepared(spark, data_dir)
    table = roc_table(model_scores(prep, ALL_MODELS), "probability", LABEL, ["model"])
    prep.unpersist()
    return table.select("model", "auc", "threshold", "tpr", "fpr")


SUITES = {"ensemble": ENSEMBLE_SUITE, "advanced": ADVANCED_SUITE, "all": ALL_MODELS}


def compare(
    events: DataFrame, suite: str = "all", output_dir: str | None = None, policy: str = "zero_then_drop", by_score: str = "probability"
) -> DataFrame:
    """Prepare delivered events once, fit a suite of models and report held-out AUC.

    ``suite`` is ``ensemble`` (baseline GBT, random forest, stacking), ``advanced``
    (neural network, weighted GBT, tuned GBT) or ``all`` (the six, ranked, with their
    suite tag). The table is written as one CSV file with a header under
    ``output_dir`` (replacing earlier output) and returned as read back. Works on any
    event frame, keyed event records or a plain event file. ``policy`` chooses how missing
    values are cleaned. ``by_score`` is what models are ranked on, ``probability`` or
    ``raw_score``.
    """
    spark = events.sparkSession
    models = SUITES[suite]
    prep = prepare_events(events, policy=policy).persist_scaled()
    try:
        by_model = {r["model"]: r["auc"] for r in compare_models(prep, models, by_score).collect()}
    finally:
        prep.unpersist()
    path = output_dir or fresh_dir(spark, f"{suite}_model_suite")
    if suite == "all":
        rows = [(m, by_model.get(m), TAGS[m]) for m in models]
        board = rank_models(results_table(spark, rows)).select("model", "tag", "auc", "rank").orderBy("rank")
        write_csv(board, path, single_file=True)
        return read_csv_report(spark, path, "model STRING, tag STRING, auc DOUBLE, rank INT")
    result = spark.createDataFrame([(m, by_model.get(m)) for m in models], "model string, auc double")
    write_csv(result, path, single_file=True)
    return read_csv_report(spark, path, "model STRING, auc DOUBLE")


def ensemble_model_suite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tree suite: baseline GBT, random forest and stacking; held-out AUC written as CSV."""
    path = output_dir or fresh_dir(spark, "ensemble_model_suite")
    return compare(read_collision_events(spark, data_dir), "ensemble", path)


def advanced_model_suite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Advanced suite: neural network, weighted GBT and tuned GBT; held-out AUC written as CSV."""
    path = output_dir or fresh_dir(spark, "advanced_model_suite")
    return compare(read_collision_events(spark, data_dir), "advanced", path)


def six_model_comparison(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare once, train all six models, rank them by held-out AUC and write the leaderboard."""
    path = output_dir or fresh_dir(spark, "six_model_comparison")
    return compare(read_collision_events(spark, data_dir), "all", path)


def baseline_gbt_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest end-to-end job: baseline GBT held-out AUC with exact split sizes."""
    prep = prepared(spark, data_dir)
    sizes = prep.table.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    area = compare_models(prep, ["gbt_baseline"]).first()
    prep.unpersist()
    return spark.createDataFrame(
        [("gbt_baseline", sizes["n_train"], sizes["n_test"], area["auc"] if area else None)],
        "model string, n_train bigint, n_test bigint, auc double",
    )

