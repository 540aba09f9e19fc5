"""Jobs over stored classifier scores: ROC curves, exact and binned AUC, leaderboards.

``model_scores`` holds one row per (scoring run, model, event) plus retried copies.
Every job first removes the copies, then works on the positive-class probability
(or the raw score where asked) with the distributed ROC operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigsift.operators.roc import auc, binned_auc, roc_curve, roc_table, usable_scores
from sigsift.operators.scale import fit_standardizer
from sigsift.session import fresh_dir, materialize
from sigsift.sources.events import read_model_scores
from sigsift.sources.results import read_csv_report, write_csv

RUN_KEY = ["scoring_run", "model", "event_id"]
DEFAULT_RUN = "sr-2026-06-02-0815"
SECOND_RUN = "sr-2026-06-09-1340"


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores with retried copies removed: one row per (scoring_run, model, event_id)."""
    return read_model_scores(spark, data_dir).dropDuplicates(RUN_KEY)


def label_score_pairs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored event: its label beside the stored probability, from the same row."""
    return distinct_scores(spark, data_dir).select(
        *RUN_KEY, "label", F.col("probability").alias("score")
    )


def roc_auc_table(
    spark: SparkSession,
    data_dir: str,
    scoring_run: str = DEFAULT_RUN,
    model: str = "gbt_baseline",
    score: str = "probability",
) -> DataFrame:
    """Exact AUC of one model in one run on ``score`` (probability or raw_score)."""
    if score not in ("probability", "raw_score"):
        raise ValueError(f"score must be probability or raw_score, not {score!r}")
    rows = distinct_scores(spark, data_dir).filter(
        (F.col("scoring_run") == scoring_run) & (F.col("model") == model)
    )
    return auc(rows, score, "label").select(
        F.lit(scoring_run).alias("scoring_run"), F.lit(model).alias("model"), "n_pos", "n_neg", "auc"
    )


def auc_by_run_and_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC on probability for every (scoring_run, model) pair, in one job."""
    return auc(distinct_scores(spark, data_dir), "probability", "label", ["scoring_run", "model"])


def roc_curve_table(
    spark: SparkSession, data_dir: str, scoring_run: str = DEFAULT_RUN, model: str = "gbt_baseline"
) -> DataFrame:
    """Exact ROC curve of one model in one run, origin row included."""
    rows = distinct_scores(spark, data_dir).filter(
        (F.col("scoring_run") == scoring_run) & (F.col("model") == model)
    )
    return roc_curve(rows, "probability", "label")


def roc_table_table(spark: SparkSession, data_dir: str, scoring_run: str = DEFAULT_RUN) -> DataFrame:
    """ROC curves of every model in one run, each row labelled with its model's AUC."""
    rows = distinct_scores(spark, data_dir).filter(F.col("scoring_run") == scoring_run)
    return roc_table(rows, "probability", "label", ["model"])


def approx_auc_binned_table(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """AUC per (scoring_run, model) from a curve reduced to about ``num_bins`` points."""
    return binned_auc(
        distinct_scores(spark, data_dir), "probability", "label", ["scoring_run", "model"], num_bins
    ).select("scoring_run", "model", "auc")


def auc_raw_vs_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (scoring_run, model): AUC on probability, AUC on raw score, and whether they differ.

    Both score columns are stacked into one long table so a single ranking job
    computes both areas.
    """
    rows = distinct_scores(spark, data_dir)
    long = rows.select(
        "scoring_run",
        "model",
        "label",
        F.expr("stack(2, 'probability', probability, 'raw_score', raw_score) as (score_column, score)"),
    )
    areas = auc(long, "score", "label", ["scoring_run", "model", "score_column"])
    out = areas.groupBy("scoring_run", "model").agg(
        F.max(F.when(F.col("score_column") == "probability", F.col("auc"))).alias("auc_probability"),
        F.max(F.when(F.col("score_column") == "raw_score", F.col("auc"))).alias("auc_raw"),
    )
    return out.select(
        "scoring_run",
        "model",
        "auc_probability",
        "auc_raw",
        F.coalesce(F.abs(F.col("auc_probability") - F.col("auc_raw")) > 1e-9, F.lit(False)).alias("differs"),
    )


def compare_scoring_runs_table(
    spark: SparkSession, data_dir: str, run_a: str = DEFAULT_RUN, run_b: str = SECOND_RUN
) -> DataFrame:
    """Per model scored in either run: AUC in each run and the change from run_a to run_b."""
    rows = distinct_scores(spark, data_dir).filter(F.col("scoring_run").isin(run_a, run_b))
    areas = auc(rows, "probability", "label", ["scoring_run", "model"])
    wide = areas.groupBy("model").agg(
        F.max(F.when(F.col("scoring_run") == run_a, F.col("auc"))).alias("auc_a"),
        F.max(F.when(F.col("scoring_run") == run_b, F.col("auc"))).alias("auc_b"),
    )
    return wide.select(
        "model", "auc_a", "auc_b", (F.col("auc_b") - F.col("auc_a")).alias("delta")
    )


def rank_models(results: DataFrame, score: str = "auc", name: str = "model") -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties broken by name, NULL scores last.

    Meant for leaderboards of one row per model: the window has no partition key, so
    its input must already be that small.
    """
    order = Window.orderBy(F.col(score).desc_nulls_last(), F.col(name).asc())
    return results.withColumn("rank", F.row_number().over(order).cast("int"))


LEADERBOARD_SCHEMA = "rank INT, model STRING, auc DOUBLE"


def write_leaderboard_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_run: str = DEFAULT_RUN,
) -> DataFrame:
    """Rank one run's models by exact AUC and write the leaderboard as a CSV folder.

    A second write to the same folder replaces the first. Returns the leaderboard as
    read back from the written folder. ``output_dir`` defaults to a folder under the
    session's shared checkpoint folder.
    """
    path = output_dir or fresh_dir(spark, "leaderboard")
    rows = distinct_scores(spark, data_dir).filter(F.col("scoring_run") == scoring_run)
    areas = auc(rows, "probability", "label", ["model"]).select("model", "auc")
    board = rank_models(areas).select("rank", "model", "auc").orderBy("rank")
    write_csv(board, path, single_file=True)
    return read_csv_report(spark, path, LEADERBOARD_SCHEMA)


META_MODELS = (("random_forest", "rf_prob"), ("gbt_baseline", "gbt_prob"), ("neural_network", "nn_prob"))


def scale_meta_features_table(spark: SparkSession, data_dir: str, scoring_run: str = DEFAULT_RUN) -> DataFrame:
    """Per event scored by all three stacking inputs: their probabilities divided by each
    column's sample deviation over the output events (no centring).

    The three stored models play the base learners; the pivot is a grouped aggregate
    on event_id, and the three deviations come from one global aggregate.
    """
    names = [m for m, _ in META_MODELS]
    rows = usable_scores(
        distinct_scores(spark, data_dir).filter(
            (F.col("scoring_run") == scoring_run) & F.col("model").isin(*names)
        ),
        "probability",
        "label",
    )
    wide = rows.groupBy("event_id").agg(
        F.max("label").alias("label"),
        *[F.max(F.when(F.col("model") == m, F.col("probability"))).alias(c) for m, c in META_MODELS],
    )
    complete = wide.filter(F.col("rf_prob").isNotNull() & F.col("gbt_prob").isNotNull() & F.col("nn_prob").isNotNull())
    complete = materialize(complete, "complete-scores")  # read for the deviations and for the result
    cols = [c for _, c in META_MODELS]
    scaler = fit_standardizer(complete, cols, center=False)
    return complete.select("event_id", "label", *[v.alias(c) for c, v in zip(cols, scaler.scaled_columns())])


def calibration_by_model_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table: per (scoring_run, model, probability bin) the row count, mean
    probability and observed signal share.

    Bins are equal-width over [0, 1] (a probability of exactly 1 joins the top bin), so
    the job is one grouped aggregate with map-side combining; well-calibrated models
    have mean probability close to the signal share in every bin.
    """
    rows = usable_scores(distinct_scores(spark, data_dir), "probability", "label")
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (
        rows.withColumn("bin", b)
        .groupBy("scoring_run", "model", "bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("signal_share"),
        )
        .select(
            "scoring_run",
            "model",
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            "n",
            "mean_probability",
            "signal_share",
        )
    )


# ---------------------------------------------------------------- result SQL

# Stored scores without retried copies.
DISTINCT_SCORES_SQL = "SELECT DISTINCT * FROM model_scores"

LABEL_SCORE_PAIRS_SQL = f"""
SELECT scoring_run, model, event_id, label, probability AS score FROM ({DISTINCT_SCORES_SQL})
"""


def _rank_sum_auc_sql(score: str, where: str, groups: list[str]) -> str:
    """Exact AUC by the rank-sum (Mann-Whitney) rule: midranks give ties half credit."""
    g = ", ".join(groups)
    sel = f"{g}, " if groups else ""
    by_group = f"PARTITION BY {g}" if groups else ""
    by_tie = f"PARTITION BY {g}, score" if groups else "PARTITION BY score"
    n_pos = "count(*) FILTER (WHERE label = 1.0)"
    n_neg = "count(*) FILTER (WHERE label = 0.0)"
    areas = f"""
WITH s AS (
  SELECT {sel}label, {score} AS score FROM ({DISTINCT_SCORES_SQL})
  WHERE {where} label IN (0.0, 1.0) AND {score} IS NOT NULL AND NOT (isnan({score}) OR CAST({score} AS VARCHAR) LIKE '%nan')
), r AS (
  SELECT *, rank() OVER ({by_group} ORDER BY score) + (count(*) OVER ({by_tie}) - 1) / 2.0 AS midrank FROM s
)
SELECT {sel}{n_pos} AS n_pos, {n_neg} AS n_neg,
  CASE WHEN {n_pos} > 0 AND {n_neg} > 0 THEN
    (sum(midrank) FILTER (WHERE label = 1.0) - {n_pos} * ({n_pos} + 1) / 2.0) / ({n_pos} * {n_neg})
  END AS auc
FROM r {"GROUP BY " + g if groups else ""}
"""
    if not groups:
        return areas
    among = f"WHERE {where.removesuffix('AND')}" if where else ""
    return f"""
SELECT {g}, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT DISTINCT {g} FROM model_scores {among}) LEFT JOIN ({areas}) USING ({g})
"""


ROC_AUC_SQL = (
    f"SELECT '{DEFAULT_RUN}' AS scoring_run, 'gbt_baseline' AS model, n_pos, n_neg, auc FROM ("
    + _rank_sum_auc_sql("probability", f"scoring_run = '{DEFAULT_RUN}' AND model = 'gbt_baseline' AND", [])
    + ")"
)

AUC_BY_RUN_AND_MODEL_SQL = _rank_sum_auc_sql("probability", "", ["scoring_run", "model"])

AUC_RAW_VS_PROBABILITY_SQL = f"""
WITH p AS ({_rank_sum_auc_sql("probability", "", ["scoring_run", "model"])}),
     r AS ({_rank_sum_auc_sql("raw_score", "", ["scoring_run", "model"])}),
     k AS (SELECT DISTINCT scoring_run, model FROM model_scores)
SELECT k.scoring_run, k.model, p.auc AS auc_probability, r.auc AS auc_raw,
  coalesce(abs(p.auc - r.auc) > 1e-9, false) AS differs
FROM k LEFT JOIN p USING (scoring_run, model) LEFT JOIN r USING (scoring_run, model)
"""

COMPARE_SCORING_RUNS_SQL = f"""
WITH a AS ({_rank_sum_auc_sql("probability", f"scoring_run = '{DEFAULT_RUN}' AND", ["model"])}),
     b AS ({_rank_sum_auc_sql("probability", f"scoring_run = '{SECOND_RUN}' AND", ["model"])}),
     k AS (SELECT DISTINCT model FROM model_scores WHERE scoring_run IN ('{DEFAULT_RUN}', '{SECOND_RUN}'))
SELECT k.model, a.auc AS auc_a, b.auc AS auc_b, b.auc - a.auc AS delta
FROM k LEFT JOIN a USING (model) LEFT JOIN b USING (model)
"""

WRITE_LEADERBOARD_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS INTEGER) AS rank, model, auc
FROM ({_rank_sum_auc_sql("probability", f"scoring_run = '{DEFAULT_RUN}' AND", ["model"])})
"""


def _curve_sql(where: str, groups: list[str], with_auc: bool) -> str:
    """ROC points by cumulative counts from the highest score down, plus an origin row."""
    g = ", ".join(groups)
    sel = f"{g}, " if groups else ""
    by_group = f"PARTITION BY {g}" if groups else ""
    area = f"a.auc, " if with_auc else ""
    every = f"(SELECT DISTINCT {g} FROM model_scores WHERE {where.removesuffix('AND')})"
    origin = f"{every} LEFT JOIN t USING ({g})" if groups else "t"
    join = f"JOIN ({_rank_sum_auc_sql('probability', where, groups)}) a USING ({g})" if with_auc else ""
    return f"""
WITH s AS (
  SELECT {sel}label, probability AS score FROM ({DISTINCT_SCORES_SQL})
  WHERE {where} label IS NOT NULL AND NOT (isnan(label) OR CAST(label AS VARCHAR) LIKE '%nan') AND probability IS NOT NULL AND NOT (isnan(probability) OR CAST(probability AS VARCHAR) LIKE '%nan')
), c AS (
  SELECT {sel}score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM s GROUP BY {sel}score
), t AS (
  SELECT {sel}score,
    CAST(sum(pos) OVER ({by_group}) AS BIGINT) AS p_all, CAST(sum(neg) OVER ({by_group}) AS BIGINT) AS n_all,
    CAST(sum(pos) OVER ({by_group} ORDER BY score DESC) AS BIGINT) AS tp,
    CAST(sum(neg) OVER ({by_group} ORDER BY score DESC) AS BIGINT) AS fp
  FROM c
), pts AS (
  SELECT {sel}score AS threshold, tp, fp,
    CASE WHEN p_all > 0 THEN tp / p_all END AS tpr, CASE WHEN n_all > 0 THEN fp / n_all END AS fpr
  FROM t
  UNION ALL
  SELECT {sel}NULL::DOUBLE, 0::BIGINT, 0::BIGINT,
    CASE WHEN max(p_all) > 0 THEN 0.0 END, CASE WHEN max(n_all) > 0 THEN 0.0 END
  FROM {origin} {"GROUP BY " + g if groups else ""}
)
SELECT {sel}{area}threshold, tp, fp, tpr, fpr FROM pts {join}
"""


ROC_CURVE_SQL = _curve_sql(f"scoring_run = '{DEFAULT_RUN}' AND model = 'gbt_baseline' AND", [], False)

ROC_TABLE_SQL = _curve_sql(f"scoring_run = '{DEFAULT_RUN}' AND", ["model"], True)

APPROX_AUC_BINNED_SQL = f"""
WITH s AS (
  SELECT scoring_run, model, label, probability AS score FROM ({DISTINCT_SCORES_SQL})
  WHERE label IS NOT NULL AND NOT (isnan(label) OR CAST(label AS VARCHAR) LIKE '%nan') AND probability IS NOT NULL AND NOT (isnan(probability) OR CAST(probability AS VARCHAR) LIKE '%nan')
), c AS (
  SELECT scoring_run, model, score, count(*) FILTER (WHERE label = 1.0) AS pos,
    count(*) FILTER (WHERE label = 0.0) AS neg
  FROM s GROUP BY ALL
), t AS (
  SELECT *, row_number() OVER (PARTITION BY scoring_run, model ORDER BY score DESC) - 1 AS k,
    count(*) OVER (PARTITION BY scoring_run, model) AS d,
    sum(pos) OVER (PARTITION BY scoring_run, model) AS p_all, sum(neg) OVER (PARTITION BY scoring_run, model) AS n_all,
    sum(pos) OVER (PARTITION BY scoring_run, model ORDER BY score DESC) AS tp,
    sum(neg) OVER (PARTITION BY scoring_run, model ORDER BY score DESC) AS fp
  FROM c
), kept AS (
  SELECT *, d // 1000 AS g FROM t
), pts AS (
  SELECT scoring_run, model, k, p_all, n_all, tp / p_all AS tpr, fp / n_all AS fpr FROM kept
  WHERE g < 2 OR k % g = g - 1 OR k = d - 1
), areas AS (
  SELECT scoring_run, model, p_all, n_all,
    (fpr - coalesce(lag(fpr) OVER w, 0)) * (tpr + coalesce(lag(tpr) OVER w, 0)) / 2 AS a
  FROM pts WINDOW w AS (PARTITION BY scoring_run, model ORDER BY k)
)
SELECT scoring_run, model, CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(a) END AS auc
FROM (SELECT DISTINCT scoring_run, model FROM model_scores) LEFT JOIN areas USING (scoring_run, model) GROUP BY ALL
"""

SCALE_META_FEATURES_SQL = f"""
WITH s AS (
  SELECT * FROM ({DISTINCT_SCORES_SQL})
  WHERE scoring_run = '{DEFAULT_RUN}' AND model IN ('random_forest', 'gbt_baseline', 'neural_network')
    AND label IS NOT NULL AND NOT (isnan(label) OR CAST(label AS VARCHAR) LIKE '%nan') AND probability IS NOT NULL AND NOT (isnan(probability) OR CAST(probability AS VARCHAR) LIKE '%nan')
), w AS (
  SELECT event_id, max(label) AS label,
    max(probability) FILTER (WHERE model = 'random_forest') AS rf,
    max(probability) FILTER (WHERE model = 'gbt_baseline') AS gbt,
    max(probability) FILTER (WHERE model = 'neural_network') AS nn
  FROM s GROUP BY event_id
), c AS (SELECT * FROM w WHERE rf IS NOT NULL AND gbt IS NOT NULL AND nn IS NOT NULL),
sd AS (SELECT stddev_samp(rf) AS s_rf, stddev_samp(gbt) AS s_gbt, stddev_samp(nn) AS s_nn FROM c)
SELECT event_id, label,
  CASE WHEN coalesce(s_rf, 0) = 0 THEN 0.0 ELSE rf / s_rf END AS rf_prob,
  CASE WHEN coalesce(s_gbt, 0) = 0 THEN 0.0 ELSE gbt / s_gbt END AS gbt_prob,
  CASE WHEN coalesce(s_nn, 0) = 0 THEN 0.0 ELSE nn / s_nn END AS nn_prob
FROM c, sd
"""

CALIBRATION_BY_MODEL_SQL = f"""
WITH s AS (
  SELECT * FROM ({DISTINCT_SCORES_SQL})
  WHERE label IS NOT NULL AND NOT (isnan(label) OR CAST(label AS VARCHAR) LIKE '%nan') AND probability IS NOT NULL AND NOT (isnan(probability) OR CAST(probability AS VARCHAR) LIKE '%nan')
)
SELECT scoring_run, model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin,
  least(floor(probability * 10), 9) / 10.0 AS lower, (least(floor(probability * 10), 9) + 1) / 10.0 AS upper,
  count(*) AS n, avg(probability) AS mean_probability,
  avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS signal_share
FROM s GROUP BY ALL
"""
