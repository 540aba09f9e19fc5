"""Validation and typed parsing of raw comma-separated event lines.

A delivered event file is headerless: 29 fields per line, the label and then f0-f27.
Lines are checked and parsed with built-in string functions only, so the work stays
in the JVM and scales with the number of lines:

- a line is blank when nothing remains after trimming spaces, tabs and carriage
  returns;
- fields are split at every comma and trimmed the same way;
- a field is valid when empty (a missing value), exactly ``NaN``, or an ASCII
  decimal number with optional sign, point and exponent;
- a line is good when not blank, with exactly 29 fields, all valid.

Quarantine reasons, checked in this order: ``blank``, ``field_count``, ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigsift.layout import VALUE_COLUMNS

LINE_KEY = ["source_file", "line_no"]

# Characters trimmed from lines and fields: space, tab, carriage return.
_TRIM = r"^[ \t\r]+|[ \t\r]+\z"
# ASCII decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def _field_valid(f: Column) -> Column:
    return (f == F.lit("")) | (f == F.lit("NaN")) | f.rlike(NUMBER_PATTERN)


def _field_value(f: Column) -> Column:
    """NULL for empty or invalid fields, NaN for ``NaN``, else the nearest double."""
    return F.when(f == F.lit("NaN"), F.lit(float("nan"))).when(f.rlike(NUMBER_PATTERN), f.try_cast("double"))


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``__blank`` (bool) and ``__fields`` (trimmed fields) to raw lines."""
    trimmed = _trim(F.col(line))
    return lines.withColumns(
        {
            "__blank": trimmed == F.lit(""),
            "__fields": F.transform(F.split(F.col(line), ",", -1), _trim),
        }
    )


def line_reason(n_fields: int = len(VALUE_COLUMNS)) -> Column:
    """Quarantine reason of a line prepared by ``with_fields``, or NULL for a good line."""
    fields = F.col("__fields")
    all_valid = F.forall(fields, _field_valid)
    return (
        F.when(F.col("__blank"), F.lit("blank"))
        .when(F.size(fields) != F.lit(n_fields), F.lit("field_count"))
        .when(~all_valid, F.lit("bad_value"))
    )


def typed_values(columns: list[str] | None = None) -> list[Column]:
    """The first ``len(columns)`` fields as doubles; missing fields give NULL."""
    columns = columns or VALUE_COLUMNS
    fields = F.col("__fields")
    return [_field_value(F.try_element_at(fields, F.lit(i + 1))).alias(c) for i, c in enumerate(columns)]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); re-delivered files count once."""
    return lines.dropDuplicates(LINE_KEY)


def parse_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Permissive typed parse of every non-blank line: source_file, line_no and the values.

    Bad or missing fields become NULL and fields after the last column are ignored,
    so header and junk lines give rows of mostly NULL values.
    """
    prepared = with_fields(distinct_lines(lines))
    return prepared.filter(~F.col("__blank")).select(*LINE_KEY, *typed_values(columns))


def split_lines(lines: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(good rows typed, quarantined lines with reason) from raw lines.

    Good rows: source_file, line_no and the values. Quarantine: source_file, line_no,
    the line exactly as delivered and its reason. Both derive from one
    deduplicated, classified frame; persist it when both outputs are written.
    """
    columns = columns or VALUE_COLUMNS
    classified = with_fields(distinct_lines(lines)).withColumn("__reason", line_reason(len(columns)))
    good = classified.filter(F.col("__reason").isNull()).select(*LINE_KEY, *typed_values(columns))
    bad = classified.filter(F.col("__reason").isNotNull()).select(
        *LINE_KEY, "line", F.col("__reason").alias("reason")
    )
    return good, bad
