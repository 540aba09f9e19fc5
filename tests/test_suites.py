"""Order, tags, ranks and written tables of the model suites, with made-up areas in place of fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sigsift.layout import FEATURES
from sigsift.operators.scale import assemble
from sigsift.operators.split import cap_rows
from sigsift.plans import training

AREAS = {"gbt_baseline": 0.7, "random_forest": 0.8, "stacking_ensemble": 0.9, "neural_network": 0.8, "gbt_weighted": 0.6, "gbt_tuned": None}


@pytest.fixture()
def compared(spark, monkeypatch):
    asked = []

    def areas(prep, models, by_score="probability"):
        asked.append((tuple(models), by_score))
        return spark.createDataFrame([(m, AREAS[m]) for m in reversed(models)], "model string, auc double")

    monkeypatch.setattr(training, "compare_models", areas)
    return asked


def test_all_six_models_are_ranked_and_tagged(spark, sf001, scratch_dir, compared):
    board = training.six_model_comparison(spark, sf001, f"{scratch_dir}/board")
    assert [tuple(r) for r in board.collect()] == [
        ("stacking_ensemble", "ensemble", 0.9, 1),
        ("neural_network", "advanced", 0.8, 2),
        ("random_forest", "ensemble", 0.8, 3),
        ("gbt_baseline", "ensemble", 0.7, 4),
        ("gbt_weighted", "advanced", 0.6, 5),
        ("gbt_tuned", "advanced", None, 6),
    ]
    assert compared == [(tuple(AREAS), "probability")]
    written = spark.read.text(f"{scratch_dir}/board").collect()
    assert written[0].value == "model,tag,auc,rank" and written[1].value == "stacking_ensemble,ensemble,0.9,1" and len(written) == 7


def test_suites_report_their_three_models_in_order(spark, sf001, scratch_dir, compared):
    for suite, models in ((training.ensemble_model_suite, list(AREAS)[:3]), (training.advanced_model_suite, list(AREAS)[3:])):
        path = f"{scratch_dir}/{suite.__name__}"
        assert [tuple(r) for r in suite(spark, sf001, path).collect()] == [(m, AREAS[m]) for m in models]
        assert spark.read.text(path).first().value == "model,auc"


def test_assembled_features_keep_their_order_and_refuse_missing_values(spark):
    row = {name: float(i) for i, name in enumerate(FEATURES)}
    df = spark.createDataFrame([row]).select(*sorted(FEATURES))
    assert list(assemble(df, FEATURES).first().features) == [float(i) for i in range(32)]
    for bad in (F.lit(float("nan")), F.lit(None).cast("double")):
        with pytest.raises(Exception):
            assemble(df.withColumn("f7", bad), FEATURES).collect()


def test_capped_rows_are_spread_again(spark):
    kept = cap_rows(spark.range(0, 10_000, 1, 8), 4000)
    assert kept.distinct().count() == 4000
    assert kept.groupBy(F.spark_partition_id()).count().count() > 1
