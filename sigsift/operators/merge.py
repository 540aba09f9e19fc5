"""Keyed tables that only grow: append what is new, resolve versions when reading.

A delivery adds the rows whose key and version are not stored yet; nothing that is stored gets
rewritten. A delivery that arrives again, or is repeated after a crash at any point, therefore
adds nothing, or just the rows that were still missing. Readers see one row per key, that of the
highest version. One job at a time may append to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigsift.operators.versions import current_events


def visible_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, in order, without hidden ones such as unfinished
    output; none if it does not exist. Works on any Hadoop filesystem."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(n for n in names if n[0] not in "._")


def missing_rows(
    updates: DataFrame, path: str, key: str | list[str] = "event_id", version: str | None = "reco_version"
) -> DataFrame:
    """The rows of ``updates`` that the table at ``path`` lacks: all, if it does not exist.

    Rows equal in key and version are copies, and one of them is returned; neither may be NULL.
    Only the key columns of the stored table are read. They are first reduced to those of the
    delivery, which the planner can broadcast if it is small, so that a large table is not shuffled.

    Ask for missing rows before deriving columns from them: what is stored already is then not
    computed again, and the joins stay easy to plan.
    """
    ids = ([key] if isinstance(key, str) else list(key)) + ([version] if version else [])
    rows = updates.dropDuplicates(ids)
    if not visible_files(updates.sparkSession, path):
        return rows
    stored = updates.sparkSession.read.parquet(path).select(*ids)
    return rows.join(stored.join(updates.select(*ids), ids, "left_semi"), ids, "left_anti")


def append(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path``, which is created if it does not exist."""
    rows.write.mode("append").parquet(path)


def read_latest(
    spark: SparkSession, path: str, key: str | list[str] = "event_id", version: str | None = "reco_version"
) -> DataFrame:
    """One row per key of the table at ``path``: the row of its highest version.

    ``key`` is a column or a list of columns. Without a version, rows equal in the key are
    copies, and one of them is returned.
    """
    stored = spark.read.parquet(path)
    return current_events(stored, stored.columns, key=key, version=version)


def compact(
    spark: SparkSession, path: str, new_path: str, key: str | list[str] = "event_id", version: str | None = "reco_version"
) -> None:
    """Write the current rows of the table at ``path`` to the new folder ``new_path``.

    The old table stays as it is. Point readers and writers to the new one once this
    returns; run it while nothing is being appended.
    """
    read_latest(spark, path, key, version).write.parquet(new_path)
