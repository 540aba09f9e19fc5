"""Missing-value handling and column summaries for event tables.

Missing measurements arrive three ways: NULL, NaN and the sentinel -999.0. The
default cleaning policy of the workflow fills NULL and NaN with 0.0 (the label
included, so an unlabelled event becomes background) and then drops every event
that still holds the sentinel. The mean policy treats all three as missing, drops
unlabelled events and imputes each feature with its column mean.

All transformations are projections and filters that Catalyst fuses into one stage;
the summaries are single-pass global aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigsift.layout import LABEL, RAW_FEATURES, SENTINEL, VALUE_COLUMNS


def _is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def fill_constant(df: DataFrame, value: float = 0.0, cols: list[str] | None = None) -> DataFrame:
    """NULL and NaN become ``value`` in ``cols`` (default: label and raw features)."""
    cols = cols or VALUE_COLUMNS
    filled = {c: F.coalesce(F.nanvl(F.col(c), F.lit(value)), F.lit(value)) for c in cols}
    return df.withColumns(filled)


def null_sentinel(
    df: DataFrame, sentinel: float = SENTINEL, cols: list[str] | None = None
) -> DataFrame:
    """Values exactly equal to ``sentinel`` become NULL; NULL and NaN stay as they are."""
    cols = cols or VALUE_COLUMNS
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), F.lit(None).cast("double")).otherwise(F.col(c)) for c in cols}
    )


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL and no NaN in ``cols``; the sentinel counts as a value."""
    cols = cols or VALUE_COLUMNS
    values = F.array(*[F.col(c).cast("double") for c in cols])
    return df.filter(~F.exists(values, _is_missing))


def holds_sentinel(sentinel: float = SENTINEL, cols: list[str] | None = None) -> Column:
    """True where any of ``cols`` equals ``sentinel`` (NULL never matches).

    One array test instead of a wide OR keeps both planning and generated code small.
    """
    cols = cols or VALUE_COLUMNS
    values = F.array(*[F.col(c).cast("double") for c in cols])
    return F.coalesce(F.array_contains(values, F.lit(float(sentinel))), F.lit(False))


def drop_sentinel(
    df: DataFrame, sentinel: float = SENTINEL, cols: list[str] | None = None
) -> DataFrame:
    """Drop rows holding ``sentinel`` in any of ``cols``."""
    return df.filter(~holds_sentinel(sentinel, cols))


def clean(
    df: DataFrame,
    policy: str = "zero_then_drop",
    cols: list[str] | None = None,
    label: str = LABEL,
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Apply a cleaning policy to the label and feature columns.

    ``zero_then_drop`` (default): NULL and NaN become 0.0, then rows holding the
    sentinel are dropped. Every event without a sentinel is kept.

    ``mean``: sentinel, NULL and NaN are missing; rows with a missing label are
    dropped; each missing feature becomes its column mean over the kept rows.
    """
    cols = cols or VALUE_COLUMNS
    if policy == "zero_then_drop":
        return drop_sentinel(fill_constant(df, 0.0, cols), sentinel, cols)
    if policy == "mean":
        features = [c for c in cols if c != label]
        return impute_mean(df, features, label=label, sentinel=sentinel)
    raise ValueError(f"unknown cleaning policy {policy!r}")


def impute_mean(
    df: DataFrame,
    cols: list[str] | None = None,
    label: str | None = LABEL,
    sentinel: float | None = SENTINEL,
    means: dict[str, float | None] | None = None,
) -> DataFrame:
    """Mean imputation: missing values of ``cols`` take their column's mean.

    Missing means NULL, NaN or (when given) the sentinel. Rows with a missing label
    are dropped first when ``label`` is given. Means come from one global aggregate
    over the kept rows unless passed in; a column without any present value has a
    NULL mean and stays NULL. Only the per-column means (one number each) reach the
    driver.
    """
    cols = cols or RAW_FEATURES

    def missing(c: Column) -> Column:
        m = _is_missing(c)
        return m | (c == F.lit(sentinel)) if sentinel is not None else m

    normalised = df.withColumns(
        {c: F.when(missing(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)) for c in cols}
    )
    if label is not None:
        normalised = normalised.withColumn(
            label, F.when(missing(F.col(label)), F.lit(None).cast("double")).otherwise(F.col(label))
        ).filter(F.col(label).isNotNull())
    if means is None:
        means = column_means_dict(normalised, cols)
    return normalised.withColumns(
        {c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in cols}
    )


def column_means_dict(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Means of ``cols`` in one pass, returned to the driver (one number per column)."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def column_means(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column`` and its ``mean``, from a single global aggregate.

    The aggregate runs as one partial and one final stage; the wide result is turned
    into rows with ``stack`` so nothing is collected.
    """
    cols = cols or VALUE_COLUMNS
    wide = df.agg(*[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column, mean)")


def missing_value_report(
    df: DataFrame, cols: list[str] | None = None, sentinel: float = SENTINEL
) -> DataFrame:
    """Per column: rows, NULLs, NaNs, sentinels and the remaining ordinary values.

    One global aggregate computes every count in a single pass; ``stack`` then
    turns the wide row into one row per column.
    """
    cols = cols or VALUE_COLUMNS
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"null{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
            F.count_if(x == F.lit(sentinel)).alias(f"sent{i}"),
        ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', null{i}, nan{i}, sent{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        "n_rows", f"stack({len(cols)}, {pairs}) as (column, n_null, n_nan, n_sentinel)"
    ).select(
        "column",
        "n_rows",
        "n_null",
        "n_nan",
        "n_sentinel",
        (F.col("n_rows") - F.col("n_null") - F.col("n_nan") - F.col("n_sentinel")).alias("n_ok"),
    )
