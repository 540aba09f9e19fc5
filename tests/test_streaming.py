"""Streaming jobs over a landing folder that receives files in several deliveries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from row_sets import same_rows
from sigsift.streaming.sources import run_until_caught_up, stream_table
from sigsift.operators.merge import append, compact, missing_rows, read_latest
from sigsift.plans import ingest
from sigsift.streaming import jobs


def _deliver(source: str, table: str, landing: str, parts: int, start: int, stop: int, tag: str = ""):
    """Write slices ``start``..``stop`` of a table into the landing folder, one file each."""
    data = pq.read_table(source)
    n = data.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(data.slice(lo, hi - lo), os.path.join(landing, f"{table}-{i}{tag}.parquet"))


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    src = os.path.join(sf001, "event_lines.parquet")
    _deliver(src, "event_lines", landing, 4, 0, 2)
    jobs.stream_ingest_event_lines(spark, landing, out, max_files_per_trigger=1)
    # After a stop: the rest arrives, and one earlier delivery arrives again.
    _deliver(src, "event_lines", landing, 4, 2, 4)
    _deliver(src, "event_lines", landing, 4, 0, 1, tag="-again")
    result = jobs.stream_ingest_event_lines(spark, landing, out, max_files_per_trigger=1)
    batch = ingest.ingest_event_files(spark, sf001, os.path.join(scratch_dir, "batch"))
    assert same_rows(result.collect(), batch.collect())


def test_stream_prepare_and_score_match_batch(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "prep")
    first = jobs.stream_prepare_events(spark, sf001, out)
    again = jobs.stream_prepare_events(spark, sf001, out)
    assert same_rows(first.collect(), again.collect())
    scored = jobs.stream_score_events(spark, sf001, os.path.join(scratch_dir, "score"))
    assert scored.count() == first.count()
    from sigsift.operators.models import score
    from sigsift.plans.prepare import prepare_events
    from sigsift.plans.scoring import stored_baseline
    from sigsift.sources.events import read_collision_events

    model, standardizer = stored_baseline(read_collision_events(spark, sf001), os.path.join(scratch_dir, "score", "models"))

    batch = score(model, prepare_events(read_collision_events(spark, sf001)).table, keep=["event_id"])
    joined = scored.join(batch.select("event_id", F.col("probability").alias("b")), "event_id")
    assert joined.count() == scored.count()
    assert joined.filter(F.abs(F.col("probability") - F.col("b")) > 1e-9).count() == 0


def test_scoring_starts_on_several_deliveries_and_after_a_crash_while_saving(spark, sf001, scratch_dir, monkeypatch):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _deliver(os.path.join(sf001, "collision_events.parquet"), "collision_events", landing, 3, 0, 3)

    def stop(*args):
        raise RuntimeError("stopped while saving")

    with monkeypatch.context() as broken:
        broken.setattr("sigsift.plans.scoring.save_standardizer", stop)
        with pytest.raises(RuntimeError, match="stopped while saving"):
            jobs.stream_score_events(spark, landing, out)
    scored = jobs.stream_score_events(spark, landing, out)
    assert scored.count() == jobs.stream_prepare_events(spark, landing).count()


def test_appended_versions_are_order_independent_and_idempotent(spark, scratch_dir):
    rows = [(1, 1, 0.1), (1, 2, 0.2), (2, 1, 0.3), (3, 2, 0.4), (3, 1, 0.5)]
    schema = "event_id long, reco_version int, x double"
    a = os.path.join(scratch_dir, "a")
    b = os.path.join(scratch_dir, "b")
    append(missing_rows(spark.createDataFrame(rows, schema), a), a)
    for r in reversed(rows):
        append(missing_rows(spark.createDataFrame([r], schema), b), b)
    append(missing_rows(spark.createDataFrame(rows[:2], schema), b), b)
    got_a = sorted(tuple(r) for r in read_latest(spark, a).select("event_id", "reco_version", "x").collect())
    got_b = sorted(tuple(r) for r in read_latest(spark, b).select("event_id", "reco_version", "x").collect())
    assert got_a == got_b == [(1, 2, 0.2), (2, 1, 0.3), (3, 2, 0.4)]
    compact(spark, b, os.path.join(scratch_dir, "c"))
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, "c")).collect()) == got_b


def test_a_crash_after_writing_loses_and_repeats_nothing(spark, sf001, scratch_dir, monkeypatch):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _deliver(os.path.join(sf001, "collision_events.parquet"), "collision_events", landing, 3, 0, 3)

    def write_then_fail(*args):
        append(*args)
        raise RuntimeError("stopped before the batch was recorded as done")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "append", write_then_fail)
        with pytest.raises(Exception, match="stopped before"):
            jobs.stream_prepare_events(spark, landing, out, max_files_per_trigger=1)
    resumed = jobs.stream_prepare_events(spark, landing, out, max_files_per_trigger=1)
    assert same_rows(resumed.collect(), jobs.stream_prepare_events(spark, sf001).collect())
    records = spark.read.parquet(f"{sf001}/collision_events.parquet").select("event_id", "reco_version").distinct()
    assert spark.read.parquet(f"{out}/prepared").count() == records.count()


def _event_file(path: str, rows: list[tuple[int, int, float]]):
    """Write made-up event records (event_id, reco_version, f5) as one Parquet file."""
    import datetime

    import pyarrow as pa

    from sigsift.layout import VALUE_COLUMNS

    t = datetime.datetime(2026, 5, 1, 12, 0, 0)
    cols = {
        "event_id": pa.array([r[0] for r in rows], pa.int64()),
        "run_number": pa.array([1] * len(rows), pa.int64()),
        "lumi_block": pa.array([1] * len(rows), pa.int32()),
        "recorded_at": pa.array([t] * len(rows), pa.timestamp("us")),
        "ingested_at": pa.array([t] * len(rows), pa.timestamp("us")),
        "reco_version": pa.array([r[1] for r in rows], pa.int32()),
        "source_file": pa.array(["made-up.csv"] * len(rows), pa.string()),
    }
    for c in VALUE_COLUMNS:
        cols[c] = pa.array([r[2] if c == "f5" else 1.0 for r in rows], pa.float64())
    pq.write_table(pa.table(cols), path)


def test_stream_prepare_applies_newer_versions_and_removals(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "events")
    out = os.path.join(scratch_dir, "prepared")
    os.makedirs(landing)
    _event_file(os.path.join(landing, "collision_events-1.parquet"), [(1, 1, 0.5), (2, 1, 0.5), (3, 2, 0.7)])
    jobs.stream_prepare_events(spark, landing, out)
    # Later: event 1 gets a dirty version 2, event 2 a clean version 2, event 3 an older
    # version 1 and event 2's first version arrives again.
    _event_file(os.path.join(landing, "collision_events-2.parquet"), [(1, 2, -999.0), (2, 2, 0.9), (3, 1, 0.1), (2, 1, 0.5)])
    result = {r.event_id: (r.reco_version, r.f5) for r in jobs.stream_prepare_events(spark, landing, out).collect()}
    assert result == {2: (2, 0.9), 3: (2, 0.7)}


def test_stream_reads_single_files_folders_and_later_deliveries(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    expected = lines.select("source_file", "line_no").distinct().count()
    landing = f"{scratch_dir}/landing"
    lines.filter("line_no % 2 = 0").repartition(3).write.parquet(f"{landing}/event_lines.parquet")
    lines.filter("line_no % 2 = 1").coalesce(1).write.parquet(f"{landing}/event_lines-later.parquet")
    seen = []
    stream = stream_table(spark, landing, "event_lines")
    run_until_caught_up(stream, lambda batch, _id: seen.extend(batch.select("source_file", "line_no").distinct().collect()), f"{scratch_dir}/progress")
    assert len(set(seen)) == expected
