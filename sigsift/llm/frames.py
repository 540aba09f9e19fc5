"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.session import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet (case ignored)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def text_of(column: str | Column) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def crc32_mod(column: str, divisor: int) -> Column:
    """crc32 of the column's text form modulo ``divisor``: a split that survives reruns."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def first_in_hash_order(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Rows with the ``max_rows`` smallest distinct hashes of ``key``: a sample that survives reruns.

    Only hashes are sorted, so other columns, such as long texts, stay where they are. Rows
    with equal keys come together.
    """
    hashes = df.select(F.xxhash64(key).alias("h")).distinct().orderBy("h").limit(max_rows)
    last = hashes.agg(F.max("h")).first()[0]
    return df.where(F.xxhash64(key) <= F.lit(last).cast("long"))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` (narrow) rows, else as it is.

    Counts the rows, so ``df`` should be a table that is already written.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
