"""Scoring of arriving records with a model that is trained once and kept.

Every record is cleaned, featured, scaled with the statistics of the training events and scored
by itself, so its score does not depend on what arrives with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.layout import EVENT_ID, FEATURES, LABEL, VALUE_COLUMNS, VERSION
from sigsift.operators.clean import fill_constant, holds_sentinel
from sigsift.operators.features import add_physics_features
from sigsift.operators.merge import append, missing_rows, read_latest, visible_files
from sigsift.operators.models import fit, load_fitted, save_fitted, score
from sigsift.operators.scale import Standardizer, load_standardizer, save_standardizer
from sigsift.plans.ingest import IngestTarget, ingest_lines
from sigsift.plans.prepare import prepare_events
from sigsift.session import fresh_dir
from sigsift.sources.events import read_collision_events, read_event_lines
from sigsift.sources.lines import LINE_KEY


def stored_baseline(events: DataFrame, store: str):
    """The baseline boosted trees and the standardisation fitted on the train rows of ``events``.

    Fitted once and kept in a folder of their own under ``store``; later calls load them. The
    statistics are saved last, so a folder without them was left by a crash and is passed over.
    """
    spark = events.sparkSession
    finished = [f"{store}/{name}" for name in visible_files(spark, store) if visible_files(spark, f"{store}/{name}/standardizer")]
    if not finished:
        prep = prepare_events(events)
        model = fit(prep.train(), "gbt_baseline", "scaled", LABEL, n_features=len(FEATURES))
        finished = [f"{store}/{uuid.uuid4().hex}"]
        save_fitted(model, f"{finished[0]}/model")
        save_standardizer(spark, prep.standardizer, f"{finished[0]}/standardizer")
    return load_fitted("gbt_baseline", f"{finished[0]}/model"), load_standardizer(spark, f"{finished[0]}/standardizer")


def score_records(records: DataFrame, model, standardizer: Standardizer, key: Sequence[str] = (EVENT_ID, VERSION)) -> DataFrame:
    """Score each record on its own: the ``key`` columns, kept, label, probability and prediction.

    ``kept`` is false for a record that default cleaning would drop (it holds the
    sentinel); such a record carries no score but still supersedes older versions.
    """
    values = fill_constant(records.select(*key, *VALUE_COLUMNS))
    flagged = values.withColumn("kept", ~holds_sentinel())
    featured = standardizer.transform(add_physics_features(flagged), "scaled")
    scored = score(model, featured, "scaled", keep=[*key, "kept", LABEL])
    return scored.select(*key, "kept", LABEL, *[F.when(F.col("kept"), F.col(c)).alias(c) for c in ("probability", "prediction")])


def score_event_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the good event lines of ``data_dir`` with boosted trees trained on its event store.

    Lines are loaded and quarantined as by ``ingest_event_files``; those that default cleaning
    keeps are scored. ``output_dir`` keeps the loaded lines, the quarantine, the model, which
    later calls use again, and the scores. Scoring a file again adds nothing. Columns:
    source_file, line_no, label (cleaned), probability and prediction.
    """
    root = output_dir or fresh_dir(spark, "score_event_files")
    model, standardizer = stored_baseline(read_collision_events(spark, data_dir), f"{root}/models")
    target, scores = IngestTarget(root), f"{root}/scores"
    ingest_lines(read_event_lines(spark, data_dir), target)
    lines = read_latest(spark, target.events, LINE_KEY, None).filter(~holds_sentinel())
    new = missing_rows(lines, scores, LINE_KEY, None)
    append(score_records(new, model, standardizer, LINE_KEY).drop("kept"), scores)
    return read_latest(spark, scores, LINE_KEY, None).select(*LINE_KEY, LABEL, "probability", "prediction")
