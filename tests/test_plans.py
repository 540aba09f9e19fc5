"""Plan checks: Python stays out of the executors, filters reach the scan, and
row-level windows are always partitioned."""

import re

import pytest
from pyspark.sql import functions as F

from sigsift.operators.scale import Standardizer
from sigsift.plans import events, ingest, prepare, scores

ROW_LEVEL = {
    "clean_events": events.clean_events_table,
    "physics_features": events.physics_features_table,
    "prepare_event_table": events.prepare_event_table,
    "keyed_split": events.keyed_split_table,
    "parse_event_csv": ingest.parse_event_csv_table,
    "roc_curve": scores.roc_curve_table,
    "auc_by_run_and_model": scores.auc_by_run_and_model_table,
    "approx_auc_binned": scores.approx_auc_binned_table,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_no_python_and_partitioned_windows(spark, sf001, name):
    plan = _plan(ROW_LEVEL[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for window in re.findall(r"Window \[.*", plan):
        unpartitioned = re.search(r"windowspecdefinition\(([a-z_]+)#\d+ (?:ASC|DESC)", window)
        # Only the per-bucket totals (at most a few thousand rows) may be ordered
        # without a partition key.
        assert unpartitioned is None or unpartitioned.group(1) == "bucket", window


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    rows = scores.distinct_scores(spark, sf001).filter((F.col("scoring_run") == "r") & (F.col("model") == "m"))
    plan = _plan(rows.select("label", "probability"))
    assert "EqualTo(scoring_run" in plan and "EqualTo(model" in plan
    assert "raw_score" not in plan.split("ReadSchema")[1].split("\n")[0]
    clean = _plan(events.lepton_energy_table(spark, sf001))
    assert "source_file" not in clean.split("ReadSchema")[1].split("\n")[0]


def test_persisted_events_fill_all_cores_evenly(spark, monkeypatch):
    monkeypatch.setattr(prepare, "MOST_ROWS_PER_PART", 100, raising=False)
    table = spark.range(0, 3000, 1, 3).selectExpr("id as event_id", "'train' as split", "1D as label", "array(1D) as features", "array(0D) as scaled")
    kept = prepare.PreparedEvents(table, Standardizer(("f0",), (1.0,), (1.0,))).persist_scaled()
    sizes = [r["count"] for r in kept.table.groupBy(F.spark_partition_id()).count().collect()]
    kept.unpersist()
    cores = spark.sparkContext.defaultParallelism
    assert len(sizes) % cores == 0
    assert sum(sizes) == 3000
    assert max(sizes) < 200
