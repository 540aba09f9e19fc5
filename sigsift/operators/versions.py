"""Current versions of delivered event records.

Event stores receive exact re-deliveries and later reprocessed versions of the same
event. The current event is the row with the highest reconstruction version; rows
equal in (event_id, version) are copies, so which copy wins does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.layout import EVENT_ID, VERSION


_FIXED_WIDTH = {"double", "float", "bigint", "int", "smallint", "tinyint", "boolean", "timestamp", "date"}


def current_events(
    df: DataFrame,
    columns: list[str] | None = None,
    key: str | list[str] = EVENT_ID,
    version: str | None = VERSION,
    keep_version: bool = False,
) -> DataFrame:
    """One row per key: the requested columns of the highest-version row.

    Built as a single grouped aggregate (per-column ``max_by`` of the version for
    fixed-width columns, else ``max`` over a struct led by the version), so Spark
    combines copies map-side before the shuffle; a key holding a large share of all
    rows is reduced on every input partition instead of landing on one task. Only
    ``columns`` travel through the shuffle.

    ``key`` is a column or a list of columns. ``columns`` defaults to every column.
    The version column is returned when it is among ``columns`` or ``keep_version``
    is set. Without a version, rows equal in the key must be copies, and one of
    them is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = [c for c in (columns or df.columns) if c not in keys]
    if version is None:
        return df.select(*keys, *wanted).dropDuplicates(keys)
    carried = [c for c in wanted if c != version]
    keep = version in wanted or keep_version
    types = dict(df.dtypes)
    if all(types[c] in _FIXED_WIDTH for c in carried):
        # Fixed-width columns: one max_by per column keeps the aggregation hash-based,
        # so copies are combined map-side without sorting the input.
        values = [F.max_by(F.col(c), F.col(version)).alias(c) for c in carried]
        out = df.groupBy(*keys).agg(F.max(version).alias(version), *values)
        return out.select(*keys, *[c for c in ([version] if keep and version not in wanted else []) + wanted])
    latest = F.max(F.struct(F.col(version).alias("__version"), *[F.col(c) for c in carried]))
    out = df.groupBy(*keys).agg(latest.alias("__row"))
    fields = [F.col(k) for k in keys] + [
        F.col("__row.__version").alias(version) if c == version else F.col(f"__row.{c}").alias(c)
        for c in ([version] if keep and version not in wanted else []) + wanted
    ]
    return out.select(*fields)
