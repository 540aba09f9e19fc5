"""Jobs over delivered event records: versions, cleaning, features, splits, scaling.

Every job reads ``collision_events`` from ``data_dir`` and returns a DataFrame. The
SQL constants beside them state the same results in portable SQL over a view named
``collision_events``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.functions.physics import class_weight
from sigsift.layout import EVENT_ID, FEATURES, LABEL, RAW_FEATURES, VALUE_COLUMNS
from sigsift.operators.clean import (
    clean,
    column_means,
    drop_incomplete,
    fill_constant,
    impute_mean,
    missing_value_report,
    null_sentinel,
)
from sigsift.operators.drift import distribution_distance
from sigsift.operators.features import add_physics_features
from sigsift.operators.scale import assemble, feature_stats_frame
from sigsift.operators.split import SPLIT_SALT, cap_rows, keyed_split, random_split
from sigsift.operators.versions import current_events
from sigsift.plans.prepare import cleaned_events, featured_events, prepare_events
from sigsift.session import materialize
from sigsift.sources.events import read_collision_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collision_events(spark, data_dir)


def _current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_events(_events(spark, data_dir), [EVENT_ID] + VALUE_COLUMNS)


# ---------------------------------------------------------------- versions and cleaning


def fill_missing_zero_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events with NULL and NaN in label and f0-f27 replaced by 0.0; no row dropped."""
    return fill_constant(_current_values(spark, data_dir))


def sentinel_to_null_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events with every exact -999.0 in label and f0-f27 turned into NULL."""
    return null_sentinel(_current_values(spark, data_dir))


def drop_incomplete_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events with no NULL or NaN in label and f0-f27 (the sentinel counts as a value)."""
    return drop_incomplete(_current_values(spark, data_dir))


def clean_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default cleaning: NULL/NaN to 0.0, then events holding -999.0 dropped."""
    return cleaned_events(_events(spark, data_dir))


def impute_feature_means_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean policy: sentinels are missing, unlabelled events dropped, gaps take column means."""
    current = materialize(_current_values(spark, data_dir), "current-events")  # read for the means and for the result
    return impute_mean(current, RAW_FEATURES)


def missing_value_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value column of current events: counts of NULL, NaN, sentinel and ordinary values."""
    return missing_value_report(_current_values(spark, data_dir))


def column_means_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the label and each raw feature over cleaned current events, in one pass."""
    return column_means(cleaned_events(_events(spark, data_dir)))


def dataset_shape_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned event count, value-column count and keyed train/test sizes, in one aggregate."""
    split = keyed_split(cleaned_events(_events(spark, data_dir)))
    return split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(VALUE_COLUMNS)).alias("n_columns"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )


def cap_events_table(spark: SparkSession, data_dir: str, n: int = 500_000) -> DataFrame:
    """Any ``n`` delivered rows, unchanged, taken before cleaning or deduplication."""
    return cap_rows(_events(spark, data_dir), n)


# ---------------------------------------------------------------- features


def physics_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current events with lepton_energy, ht, mt_lep_met and n_bjets appended."""
    return featured_events(_events(spark, data_dir))


def lepton_energy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: sqrt(f0^2 + 0.105^2)."""
    return featured_events(_events(spark, data_dir)).select(EVENT_ID, "lepton_energy")


def hadronic_ht_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: ht = f5 + f9 + f13 + f17 + f21."""
    return featured_events(_events(spark, data_dir)).select(EVENT_ID, "ht")


def transverse_mass_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: sqrt(2 f0 f3 (1 - cos(f2 - f4))); NaN for a negative radicand."""
    return featured_events(_events(spark, data_dir)).select(EVENT_ID, "mt_lep_met")


def bjet_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: how many of the four b-tags exceed 0.5."""
    return featured_events(_events(spark, data_dir)).select(EVENT_ID, "n_bjets")


def class_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train event: label and weight (2.0 for signal, else 1.0)."""
    split = keyed_split(cleaned_events(_events(spark, data_dir)))
    return split.filter(F.col("split") == "train").select(
        EVENT_ID, LABEL, class_weight(LABEL).alias("weight")
    )


# ---------------------------------------------------------------- splits and scaling


def keyed_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct event_id: its md5 draw u and split ('train' when u < 0.8)."""
    ids = _events(spark, data_dir).select(EVENT_ID).distinct()
    return keyed_split(ids, with_draw=True).select(EVENT_ID, "u", "split")


def random_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: a seeded (42) independent 80/20 draw, reproducible on the same input."""
    return random_split(cleaned_events(_events(spark, data_dir))).select(EVENT_ID, "split")


def scaler_statistics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: mean and sample deviation over train events only (NaN skipped)."""
    featured = keyed_split(featured_events(_events(spark, data_dir)))
    return feature_stats_frame(featured.filter(F.col("split") == "train"), FEATURES)


def prepare_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared events: event_id, split, label, 32 features and their standardised values."""
    return prepare_events(_events(spark, data_dir)).table


def assemble_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned event: the 32 model inputs as one array; NULL or NaN stops the job."""
    return assemble(featured_events(_events(spark, data_dir)), FEATURES).select(EVENT_ID, "features")


def standardize_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared event: split and the scaled array (train statistics applied to all rows)."""
    return prepare_events(_events(spark, data_dir)).table.select(EVENT_ID, "split", "scaled")


# ---------------------------------------------------------------- delivery monitoring


def late_arrivals_by_run_table(spark: SparkSession, data_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per detector run: delivered records, distinct events, late and reprocessed records.

    Repeated rows count once. A record is late when it landed more than
    ``late_after_hours`` after the collision was recorded. One grouped aggregate on
    run_number with map-side combining, so a run holding a large share of all
    records is reduced on every input partition; the distinct-event count is
    computed by Spark's two-level distinct aggregation, keyed by (run, event).
    """
    records = _events(spark, data_dir).select(
        "run_number", EVENT_ID, "reco_version", "recorded_at", "ingested_at"
    ).dropDuplicates([EVENT_ID, "reco_version"])
    delay_hours = (F.unix_micros("ingested_at") - F.unix_micros("recorded_at")) / F.lit(3.6e9)
    return (
        records.groupBy("run_number")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct(EVENT_ID).alias("n_events"),
            F.count_if(delay_hours > F.lit(late_after_hours)).alias("n_late"),
            F.count_if(F.col("reco_version") > 1).alias("n_reprocessed"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_records"))
        .select("run_number", "n_records", "n_events", "n_late", "late_share", "n_reprocessed", "max_delay_hours")
    )


def feature_drift_by_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector run and feature: cleaned events and how far the run lies from all runs.

    The distance is the largest difference between the cumulative shares of the run's values
    and of all values, from 0 (alike) towards 1.
    """
    values = current_events(_events(spark, data_dir), [EVENT_ID, "run_number", *VALUE_COLUMNS])
    featured = add_physics_features(clean(values))
    return distribution_distance(featured, "run_number", FEATURES).withColumnRenamed("n_rows", "n_events")


# ---------------------------------------------------------------- result SQL

_VALUES = ", ".join(VALUE_COLUMNS)
_FILLED = ", ".join(f"coalesce(CASE WHEN (isnan({c}) OR CAST({c} AS VARCHAR) LIKE '%nan') THEN 0.0 ELSE {c} END, 0.0) AS {c}" for c in VALUE_COLUMNS)
_HAS_SENTINEL = " OR ".join(f"{c} = -999.0" for c in VALUE_COLUMNS)
_SPLIT_DRAW = (
    "CAST(CAST('0x' || substr(md5(CAST(event_id AS VARCHAR) || ':" + SPLIT_SALT + "'), 1, 8) AS BIGINT)"
    " AS DOUBLE) / 4294967296.0"
)

# Current events: per event_id the highest reco_version (copies are identical).
CURRENT_EVENTS_SQL = f"""
SELECT event_id, {_VALUES} FROM collision_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reco_version DESC) = 1
"""

# Default cleaning of current events.
CLEAN_EVENTS_SQL = f"""
SELECT * FROM (SELECT event_id, {_FILLED} FROM ({CURRENT_EVENTS_SQL}))
WHERE NOT ({_HAS_SENTINEL})
"""

FILL_MISSING_ZERO_SQL = f"SELECT event_id, {_FILLED} FROM ({CURRENT_EVENTS_SQL})"

SENTINEL_TO_NULL_SQL = "SELECT event_id, " + ", ".join(
    f"CASE WHEN {c} = -999.0 THEN NULL ELSE {c} END AS {c}" for c in VALUE_COLUMNS
) + f" FROM ({CURRENT_EVENTS_SQL})"

DROP_INCOMPLETE_EVENTS_SQL = f"SELECT * FROM ({CURRENT_EVENTS_SQL}) WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT (isnan({c}) OR CAST({c} AS VARCHAR) LIKE '%nan')" for c in VALUE_COLUMNS
)

_MISSING = {c: f"({c} IS NULL OR (isnan({c}) OR CAST({c} AS VARCHAR) LIKE '%nan') OR {c} = -999.0)" for c in VALUE_COLUMNS}
IMPUTE_FEATURE_MEANS_SQL = f"""
WITH kept AS (
  SELECT event_id, label, {", ".join(f"CASE WHEN {_MISSING[c]} THEN NULL ELSE {c} END AS {c}" for c in RAW_FEATURES)}
  FROM ({CURRENT_EVENTS_SQL}) WHERE NOT {_MISSING["label"]}
), means AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in RAW_FEATURES)} FROM kept)
SELECT event_id, label, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in RAW_FEATURES)}
FROM kept, means
"""

MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE (isnan({c}) OR CAST({c} AS VARCHAR) LIKE '%nan')) AS n_nan,
  count(*) FILTER (WHERE {c} = -999.0) AS n_sentinel,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (isnan({c}) OR CAST({c} AS VARCHAR) LIKE '%nan') AND {c} <> -999.0) AS n_ok
FROM ({CURRENT_EVENTS_SQL})"""
    for c in VALUE_COLUMNS
)

COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, avg({c}) AS mean FROM ({CLEAN_EVENTS_SQL})" for c in VALUE_COLUMNS
)

DATASET_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, 29 AS n_columns,
  count(*) FILTER (WHERE {_SPLIT_DRAW} < 0.8) AS n_train,
  count(*) FILTER (WHERE {_SPLIT_DRAW} >= 0.8) AS n_test
FROM ({CLEAN_EVENTS_SQL})
"""

_DERIVED = """sqrt(f0 * f0 + 0.011025) AS lepton_energy,
  f5 + f9 + f13 + f17 + f21 AS ht,
  CASE WHEN 2.0 * f0 * f3 * (1.0 - cos(f2 - f4)) < 0 THEN 'NaN'::DOUBLE
       ELSE sqrt(2.0 * f0 * f3 * (1.0 - cos(f2 - f4))) END AS mt_lep_met,
  CAST((f8 > 0.5)::INT + (f12 > 0.5)::INT + (f16 > 0.5)::INT + (f20 > 0.5)::INT AS INTEGER) AS n_bjets"""

PHYSICS_FEATURES_SQL = f"SELECT *, {_DERIVED} FROM ({CLEAN_EVENTS_SQL})"
LEPTON_ENERGY_SQL = f"SELECT event_id, lepton_energy FROM ({PHYSICS_FEATURES_SQL})"
HADRONIC_HT_SQL = f"SELECT event_id, ht FROM ({PHYSICS_FEATURES_SQL})"
TRANSVERSE_MASS_SQL = f"SELECT event_id, mt_lep_met FROM ({PHYSICS_FEATURES_SQL})"
BJET_COUNT_SQL = f"SELECT event_id, n_bjets FROM ({PHYSICS_FEATURES_SQL})"

KEYED_SPLIT_SQL = f"""
SELECT event_id, {_SPLIT_DRAW} AS u,
  CASE WHEN {_SPLIT_DRAW} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT event_id FROM collision_events)
"""

CLASS_WEIGHTS_SQL = f"""
SELECT event_id, label, CASE WHEN label = 1.0 THEN 2.0 ELSE 1.0 END AS weight
FROM ({CLEAN_EVENTS_SQL}) WHERE {_SPLIT_DRAW} < 0.8
"""

SCALER_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {i} AS position,
  avg(CASE WHEN (isnan({c}::DOUBLE) OR CAST({c}::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE {c}::DOUBLE END) AS mean,
  stddev_samp(CASE WHEN (isnan({c}::DOUBLE) OR CAST({c}::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE {c}::DOUBLE END) AS stddev
FROM ({PHYSICS_FEATURES_SQL}) WHERE {_SPLIT_DRAW} < 0.8"""
    for i, c in enumerate(FEATURES)
)

LATE_ARRIVALS_BY_RUN_SQL = """
WITH r AS (
  SELECT DISTINCT run_number, event_id, reco_version, recorded_at, ingested_at FROM collision_events
), d AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us(recorded_at)) / 3.6e9 AS delay_hours FROM r
)
SELECT run_number, count(*) AS n_records, count(DISTINCT event_id) AS n_events,
  count(*) FILTER (WHERE delay_hours > 24.0) AS n_late,
  count(*) FILTER (WHERE delay_hours > 24.0) / count(*) AS late_share,
  count(*) FILTER (WHERE reco_version > 1) AS n_reprocessed,
  max(delay_hours) AS max_delay_hours
FROM d GROUP BY run_number
"""

# Every run's share of values up to x against the share of all runs, at every value x there is.
FEATURE_DRIFT_BY_RUN_SQL = f"""
WITH current AS (
  SELECT run_number, event_id, {_FILLED} FROM collision_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reco_version DESC) = 1
), featured AS (SELECT *, {_DERIVED} FROM current WHERE NOT ({_HAS_SENTINEL})),
long AS ({" UNION ALL ".join(f"SELECT run_number, '{c}' AS feature, {c}::DOUBLE AS x FROM featured" for c in FEATURES)}),
present AS (SELECT * FROM long WHERE NOT (isnan(x) OR CAST(x AS VARCHAR) LIKE '%nan')),
counts AS (SELECT run_number, feature, x, count(*) AS n FROM present GROUP BY ALL),
grid AS (
  SELECT r.run_number, v.feature, v.x, v.n AS n_all, coalesce(c.n, 0) AS n_run
  FROM (SELECT DISTINCT run_number, feature FROM present) r
  JOIN (SELECT feature, x, sum(n) AS n FROM counts GROUP BY ALL) v USING (feature)
  LEFT JOIN counts c ON c.run_number = r.run_number AND c.feature = v.feature AND c.x = v.x
), shares AS (
  SELECT run_number, feature, abs(
    sum(n_run) OVER w / sum(n_run) OVER (PARTITION BY run_number, feature)
    - sum(n_all) OVER w / sum(n_all) OVER (PARTITION BY run_number, feature)) AS gap
  FROM grid WINDOW w AS (PARTITION BY run_number, feature ORDER BY x)
)
SELECT run_number, feature, any_value(n_events) AS n_events, max(gap) AS distance
FROM (SELECT run_number, feature, count(*) AS n_events FROM long GROUP BY ALL) LEFT JOIN shares USING (run_number, feature)
GROUP BY ALL
"""
