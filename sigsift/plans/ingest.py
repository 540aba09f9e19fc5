"""Loading raw event files: permissive parsing, quarantine and idempotent ingestion.

Raw lines arrive as (source_file, line_no, line) rows. Ingestion classifies every
line, writes good lines as typed rows to the event table and bad lines with their
reason to a quarantine table. Both tables are keyed by (source_file, line_no) and only get lines
they lack, so loading a re-delivered file, or rerunning a load interrupted at any point, adds
no line twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.layout import VALUE_COLUMNS
from sigsift.operators.merge import append, missing_rows, read_latest
from sigsift.session import fresh_dir
from sigsift.sources.events import read_collision_events, read_event_lines
from sigsift.sources.lines import LINE_KEY, line_reason, parse_lines, typed_values, with_fields


@dataclass(frozen=True)
class IngestTarget:
    """Folders of the event table and the quarantine table of one ingestion target."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def ingest_lines(lines: DataFrame, target: IngestTarget, columns: list[str] | None = None) -> None:
    """Classify the raw lines that the target lacks and add them to its good rows or its quarantine.

    The classified frame is persisted so both outputs read the input once.
    """
    for table in (target.events, target.quarantine):
        lines = missing_rows(lines, table, LINE_KEY, None)
    columns = columns or VALUE_COLUMNS
    classified = with_fields(lines).withColumn("__reason", line_reason(len(columns)))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = classified.filter(F.col("__reason").isNull()).select(*LINE_KEY, *typed_values(columns))
        bad = classified.filter(F.col("__reason").isNotNull()).select(
            *LINE_KEY, "line", F.col("__reason").alias("reason")
        )
        append(good, target.events)
        append(bad, target.quarantine)
    finally:
        classified.unpersist()


def parse_event_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permissive typed read of event lines: 29 nullable doubles per non-blank line."""
    return parse_lines(read_event_lines(spark, data_dir))


def ingest_event_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the event lines of ``data_dir`` into the typed event table and the quarantine.

    Returns the event table: one row per (source_file, line_no) holding a good line.
    """
    target = IngestTarget(output_dir or fresh_dir(spark, "ingest_event_files"))
    ingest_lines(read_event_lines(spark, data_dir), target)
    return read_latest(spark, target.events, LINE_KEY, None).select(*LINE_KEY, *VALUE_COLUMNS)


def quarantine_event_lines_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the event lines and return the quarantine: every line that is not good, with its reason."""
    target = IngestTarget(output_dir or fresh_dir(spark, "ingest_event_files"))
    ingest_lines(read_event_lines(spark, data_dir), target)
    return read_latest(spark, target.quarantine, LINE_KEY, None).select(*LINE_KEY, "line", "reason")


def upsert_event_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge delivered event records into the current-events table keyed by event_id.

    The highest reco_version of each event wins; values are kept as delivered.
    """
    path = output_dir or fresh_dir(spark, "current_events")
    events = read_collision_events(spark, data_dir)
    append(missing_rows(events, path), path)
    return read_latest(spark, path).select(*events.columns)


# ---------------------------------------------------------------- result SQL

_TRIM_SQL = "regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
_NUMBER_SQL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_CLASSIFIED_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, line_no, line FROM event_lines),
f AS (
  SELECT source_file, line_no, line,
    {_TRIM_SQL.format(x="line")} = '' AS blank,
    list_transform(string_split(line, ','), lambda x: {_TRIM_SQL.format(x="x")}) AS fields
  FROM d
)
SELECT *,
  CASE WHEN blank THEN 'blank'
       WHEN len(fields) <> 29 THEN 'field_count'
       WHEN NOT list_bool_and(list_transform(fields, lambda x: x = '' OR x = 'NaN' OR regexp_full_match(x, '{_NUMBER_SQL}')))
         THEN 'bad_value'
  END AS reason
FROM f
"""

_VALUES_SQL = ", ".join(
    f"""CASE WHEN fields[{i + 1}] = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(coalesce(fields[{i + 1}], ''), '{_NUMBER_SQL}') THEN TRY_CAST(fields[{i + 1}] AS DOUBLE)
    END AS {c}"""
    for i, c in enumerate(VALUE_COLUMNS)
)

PARSE_EVENT_CSV_SQL = f"SELECT source_file, line_no, {_VALUES_SQL} FROM ({_CLASSIFIED_SQL}) WHERE NOT blank"

INGEST_EVENT_FILES_SQL = f"SELECT source_file, line_no, {_VALUES_SQL} FROM ({_CLASSIFIED_SQL}) WHERE reason IS NULL"

QUARANTINE_EVENT_LINES_SQL = f"SELECT source_file, line_no, line, reason FROM ({_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"

UPSERT_EVENT_VERSIONS_SQL = """
SELECT * REPLACE (timezone('UTC', recorded_at) AS recorded_at, timezone('UTC', ingested_at) AS ingested_at)
FROM collision_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reco_version DESC) = 1
"""
