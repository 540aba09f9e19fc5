import math

from pyspark.sql import functions as F

from sigsift.operators.clean import (
    clean,
    column_means,
    drop_incomplete,
    fill_constant,
    impute_mean,
    missing_value_report,
    null_sentinel,
)
from sigsift.operators.versions import current_events

SCHEMA = "id int, label double, x double"
# Made-up rows: one feature column through each policy (NULL, NaN, the sentinel, an ordinary value).
ROWS = [(1, 1.0, None), (2, 0.0, float("nan")), (3, 1.0, -999.0), (4, 0.0, 2.0)]


def _x(df):
    return {r["id"]: r["x"] for r in df.collect()}


def test_fill_constant(spark):
    out = _x(fill_constant(spark.createDataFrame(ROWS, SCHEMA), 0.0, ["label", "x"]))
    assert out == {1: 0.0, 2: 0.0, 3: -999.0, 4: 2.0}


def test_null_sentinel(spark):
    out = _x(null_sentinel(spark.createDataFrame(ROWS, SCHEMA), cols=["label", "x"]))
    assert out[1] is None and math.isnan(out[2]) and out[3] is None and out[4] == 2.0


def test_drop_incomplete_keeps_sentinel(spark):
    out = _x(drop_incomplete(spark.createDataFrame(ROWS, SCHEMA), ["label", "x"]))
    assert out == {3: -999.0, 4: 2.0}


def test_default_clean_fills_then_drops_sentinel(spark):
    out = _x(clean(spark.createDataFrame(ROWS, SCHEMA), cols=["label", "x"]))
    assert out == {1: 0.0, 2: 0.0, 4: 2.0}


def test_mean_policy(spark):
    out = _x(clean(spark.createDataFrame(ROWS, SCHEMA), policy="mean", cols=["label", "x"]))
    assert out == {1: 2.0, 2: 2.0, 3: 2.0, 4: 2.0}


def test_mean_policy_drops_unlabelled_and_keeps_all_null_column_null(spark):
    rows = [(1, None, 1.0, None), (2, 1.0, 3.0, None), (3, 0.0, -999.0, None)]
    df = spark.createDataFrame(rows, "id int, label double, x double, y double")
    out = {r["id"]: (r["x"], r["y"]) for r in impute_mean(df, ["x", "y"]).collect()}
    assert out == {2: (3.0, None), 3: (3.0, None)}


def test_column_means_and_report(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    means = {r["column"]: r["mean"] for r in column_means(df, ["label", "x"]).collect()}
    assert means["label"] == 0.5
    report = {r["column"]: r for r in missing_value_report(df, ["label", "x"]).collect()}
    x = report["x"]
    assert (x.n_rows, x.n_null, x.n_nan, x.n_sentinel, x.n_ok) == (4, 1, 1, 1, 1)


def test_current_events_takes_highest_version_and_collapses_copies(spark):
    # Copies of (event, version) are identical; version 2 supersedes version 1.
    rows = [
        (10, 1, 0.5, "a"),
        (10, 1, 0.5, "a"),
        (10, 2, 0.7, "b"),
        (11, 1, None, "c"),
        (11, 1, None, "c"),
        (12, 2, -999.0, "d"),
        (12, 1, 1.0, "e"),
    ]
    df = spark.createDataFrame(rows, "event_id long, reco_version int, x double, src string")
    out = {r["event_id"]: (r["reco_version"], r["x"], r["src"]) for r in current_events(df).collect()}
    assert out == {10: (2, 0.7, "b"), 11: (1, None, "c"), 12: (2, -999.0, "d")}
    # A sentinel in the newest version removes the event, even if an older version was clean.
    cleaned = clean(current_events(df, ["event_id", "x"]), cols=["x"])
    assert sorted(r["event_id"] for r in cleaned.collect()) == [10, 11]


def test_current_events_plan_combines_map_side(spark):
    df = spark.createDataFrame([(1, 1, 0.1)], "event_id long, reco_version int, x double")
    plan = current_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Exchange" in plan


def test_current_events_numeric_path_keeps_nulls_of_the_latest_version(spark):
    rows = [(1, 1, 5.0, 1.0), (1, 2, None, float("nan")), (1, 2, None, float("nan")), (2, 1, 3.0, None)]
    df = spark.createDataFrame(rows, "event_id long, reco_version int, x double, y double")
    out = {r["event_id"]: (r["reco_version"], r["x"], r["y"]) for r in current_events(df).collect()}
    assert out[1][0] == 2 and out[1][1] is None and math.isnan(out[1][2])
    assert out[2] == (1, 3.0, None)
    plan = current_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
