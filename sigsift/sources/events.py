"""Reading event tables.

Event tables are read with their stored schema (Parquet) or a fixed schema (CSV);
types are never inferred. Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sigsift.layout import VALUE_COLUMNS
from sigsift.session import table_path


# Stored layouts of the delivered tables, used wherever types must not be inferred.
COLLISION_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_number", T.LongType()),
        T.StructField("lumi_block", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("reco_version", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)
EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("scoring_run", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("event_id", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ("label", "raw_score", "probability", "prediction")]
)
TABLE_SCHEMAS = {
    "collision_events": COLLISION_EVENTS_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}


def event_schema(columns: list[str] | None = None) -> T.StructType:
    """Headerless event-file schema: nullable doubles, label first by default."""
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in (columns or VALUE_COLUMNS)])


def read_events_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Permissive typed read of headerless comma-separated event files.

    Fields that do not parse as doubles and missing trailing fields become NULL;
    fields beyond the schema are ignored. ``path`` may be any Hadoop URI or glob.
    """
    return (
        spark.read.schema(event_schema(columns))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered event records (``collision_events``) under ``data_dir``."""
    return read_table(spark, data_dir, "collision_events")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored classifier scores (``model_scores``) under ``data_dir``."""
    return read_table(spark, data_dir, "model_scores")


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered event-file lines (``event_lines``) under ``data_dir``."""
    return read_table(spark, data_dir, "event_lines")
