"""Streaming reads of Parquet tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigsift.sources.events import TABLE_SCHEMAS


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's files as a stream of arriving rows, with the table's fixed schema.

    Everything named ``<table>*.parquet`` in ``data_dir`` is picked up as it lands, single
    files and folders of part files alike, so later deliveries can sit beside the first; ``max_files_per_trigger`` bounds
    the size of one micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All that ``stream_table`` would pick up now, as an ordinary table."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    ``handler(batch_df, batch_id)`` must be idempotent: after a failure Spark replays
    the last uncommitted batch from the checkpoint.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
