"""Loading and scoring the same data again leaves the stored tables as they are."""

from __future__ import annotations

import os

from row_sets import same_rows
from sigsift.operators.merge import append, missing_rows
from sigsift.operators.roc import auc
from sigsift.plans import ingest, scoring


def _stored(spark, *folders: str) -> list[int]:
    return [spark.read.parquet(folder).count() for folder in folders]


def test_repeated_loads_add_nothing(spark, data_root, scratch_dir):
    odd, lines, events = f"{data_root}/odd", f"{scratch_dir}/lines", f"{scratch_dir}/events"
    sizes = []
    for _ in range(2):
        loaded = ingest.ingest_event_files(spark, odd, lines).count()
        current = ingest.upsert_event_versions(spark, odd, events).count()
        sizes.append(_stored(spark, f"{lines}/events", f"{lines}/quarantine", events))
    assert sizes[0] == sizes[1]
    assert sizes[0][0] == loaded and sizes[0][2] >= current


def test_a_half_written_table_gets_only_what_it_lacks(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id as event_id", "1 as reco_version", "id * 0.5 as x").repartition(4)
    append(rows, scratch_dir + "/t")
    parts = sorted(f for f in os.listdir(scratch_dir + "/t") if f.startswith("part"))
    # As a crash leaves it: some files arrived, and the job was never marked as done.
    for name in [parts[0], "." + parts[0] + ".crc", "_SUCCESS"]:
        os.remove(f"{scratch_dir}/t/{name}")
    append(missing_rows(rows, scratch_dir + "/t"), scratch_dir + "/t")
    assert same_rows(spark.read.parquet(scratch_dir + "/t").collect(), rows.collect())


def test_files_are_scored_once_and_by_themselves(spark, sf001, scratch_dir):
    whole = scoring.score_event_files(spark, sf001, f"{scratch_dir}/a")
    first = whole.collect()
    assert auc(whole, "probability", "label").first().auc > 0.6
    size = _stored(spark, f"{scratch_dir}/a/scores")
    assert same_rows(scoring.score_event_files(spark, sf001, f"{scratch_dir}/a").collect(), first)
    assert _stored(spark, f"{scratch_dir}/a/scores") == size == [len(first)]
    good = ingest.ingest_event_files(spark, sf001)
    assert len(first) == good.where("NOT coalesce(array_contains(array(label, " + ", ".join(f"f{i}" for i in range(28)) + "), -999.0D), false)").count()

    # One file alone gets the scores it got among the others.
    one = min(r.source_file for r in first)
    alone = f"{scratch_dir}/alone"
    spark.read.parquet(f"{sf001}/event_lines.parquet").where(f"source_file = '{one}'").write.parquet(f"{alone}/event_lines.parquet")
    spark.read.parquet(f"{sf001}/collision_events.parquet").coalesce(1).write.parquet(f"{alone}/collision_events.parquet")
    assert same_rows(scoring.score_event_files(spark, alone).collect(), [r for r in first if r.source_file == one])
