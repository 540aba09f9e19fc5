"""Streaming ingestion, preparation and scoring of arriving records.

- Ingestion parses arriving event-file lines and appends good rows and quarantined
  lines to keyed tables.
- Preparation cleans, features and splits every arriving event record; readers see the
  highest reconstruction version of each event.
- Scoring applies a model fitted beforehand (and stored) to every arriving record
  and keeps the score of each event's highest version.

Micro-batches only add the records that are not stored yet, and versions are resolved when
reading, so replays after a restart and repeated arrivals change nothing. To go on where an earlier run
stopped, name its ``output_dir``; without one a job starts over in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.layout import DERIVED_FEATURES, EVENT_ID, VALUE_COLUMNS, VERSION
from sigsift.operators.clean import fill_constant, holds_sentinel
from sigsift.operators.features import add_physics_features
from sigsift.operators.merge import append, missing_rows, read_latest
from sigsift.operators.split import keyed_split
from sigsift.plans.ingest import IngestTarget, ingest_lines
from sigsift.plans.scoring import score_records, stored_baseline
from sigsift.session import fresh_dir
from sigsift.sources.lines import LINE_KEY
from sigsift.streaming.sources import run_until_caught_up, stored_table, stream_table

PREPARED_COLUMNS = [EVENT_ID, VERSION, "split", *VALUE_COLUMNS, *DERIVED_FEATURES]


def stream_ingest_event_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream event-file lines into the typed event table and the quarantine.

    Returns the event table after all available input is processed.
    """
    target = IngestTarget(output_dir or fresh_dir(spark, "stream_ingest_event_lines"))
    stream = stream_table(spark, data_dir, "event_lines", max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _id: ingest_lines(batch, target), f"{target.root}/_progress")
    return read_latest(spark, target.events, LINE_KEY, None).select(*LINE_KEY, *VALUE_COLUMNS)


def prepared_rows(records: DataFrame) -> DataFrame:
    """Each record on its own, cleaned, featured and split, with ``kept``.

    ``kept`` is false for a record that holds the sentinel: default cleaning drops it, so
    a newer dirty version removes the event from the result.
    """
    values = fill_constant(records.select(EVENT_ID, VERSION, *VALUE_COLUMNS))
    flagged = values.withColumn("kept", ~holds_sentinel())
    return keyed_split(add_physics_features(flagged)).select(*PREPARED_COLUMNS, "kept")


def stream_prepare_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a prepared event table up to date from arriving records; return its kept rows.

    Preparation looks at one record at a time, so each micro-batch is prepared and appended
    by itself; the highest version of each event is the one returned.
    """
    root = output_dir or fresh_dir(spark, "stream_prepare_events")
    prepared_path = f"{root}/prepared"

    def add(batch: DataFrame, _id: int) -> None:
        append(prepared_rows(missing_rows(batch, prepared_path)), prepared_path)

    run_until_caught_up(stream_table(spark, data_dir, "collision_events", max_files_per_trigger), add, f"{root}/_progress")
    return read_latest(spark, prepared_path).filter(F.col("kept")).select(*PREPARED_COLUMNS)


def stream_score_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    training: DataFrame | None = None,
) -> DataFrame:
    """Score arriving records with the stored baseline model; keep one current score per event.

    The model is trained on the event records ``training``, by default on everything delivered
    to ``data_dir`` by the first start.

    Model, scores and progress lie in ``output_dir``. A later session that names the same
    folder goes on where this one stopped, with the same model.
    """
    root = output_dir or fresh_dir(spark, "stream_score_events")
    if training is None:
        training = stored_table(spark, data_dir, "collision_events")
    model, standardizer = stored_baseline(training, f"{root}/models")
    scores_path = f"{root}/scores"

    def add(batch: DataFrame, _id: int) -> None:
        append(score_records(missing_rows(batch, scores_path), model, standardizer), scores_path)

    run_until_caught_up(stream_table(spark, data_dir, "collision_events", max_files_per_trigger), add, f"{root}/_progress")
    return (
        read_latest(spark, scores_path)
        .filter(F.col("kept"))
        .select(EVENT_ID, VERSION, "probability", "prediction")
    )


# ---------------------------------------------------------------- result SQL

def _prepared_sql() -> str:
    from sigsift.plans.events import _DERIVED, _FILLED, _HAS_SENTINEL, _SPLIT_DRAW

    return f"""
WITH cur AS (
  SELECT * FROM collision_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reco_version DESC) = 1
), filled AS (SELECT event_id, reco_version, {_FILLED} FROM cur),
clean AS (SELECT * FROM filled WHERE NOT ({_HAS_SENTINEL}))
SELECT event_id, reco_version, CASE WHEN {_SPLIT_DRAW} < 0.8 THEN 'train' ELSE 'test' END AS split,
  {", ".join(VALUE_COLUMNS)}, {_DERIVED}
FROM clean
"""


STREAM_PREPARE_EVENTS_SQL = _prepared_sql()
