"""Feature vectors and standardisation.

Statistics are fitted on training rows only with one global aggregate (mean and
sample standard deviation per feature, map-side partial aggregation). Only those
two numbers per feature reach the driver; applying them is a projection of
literals, so scaling adds no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigsift.layout import FEATURES


def _present(c: Column) -> Column:
    """The value, with NaN treated as absent so aggregates skip it."""
    return F.when(~F.isnan(c), c)


def assemble(df: DataFrame, cols: list[str] | None = None, output: str = "features") -> DataFrame:
    """Gather ``cols`` in order into one ``array<double>`` column.

    A NULL or NaN input stops the job with an error naming the column, as a vector
    assembler does, instead of feeding a silent gap to a model.
    """
    cols = cols or FEATURES
    items = []
    for c in cols:
        x = F.col(c).cast("double")
        items.append(
            F.when(
                x.isNull() | F.isnan(x),
                F.raise_error(F.lit(f"column {c} holds NULL or NaN; clean the input before assembling")),
            ).otherwise(x)
        )
    return df.withColumn(output, F.array(*items))


def feature_stats_frame(train: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per feature: ``feature``, ``position``, ``mean`` and ``stddev``.

    ``stddev`` is the sample standard deviation (divisor n - 1); NaN values are left
    out of both statistics. One global aggregate, reshaped with ``stack``.
    """
    cols = cols or FEATURES
    aggs = []
    for i, c in enumerate(cols):
        x = _present(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = train.agg(*aggs)
    rows = ", ".join(f"'{c}', {i}, m{i}, s{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {rows}) as (feature, position, mean, stddev)")


@dataclass(frozen=True)
class Standardizer:
    """Fitted per-feature statistics; ``transform`` applies them to any frame."""

    cols: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    center: bool = True

    def scaled_columns(self, source: str | None = None) -> list[Column]:
        """Scaled value of each feature, read from the columns or from array ``source``."""
        out = []
        for i, c in enumerate(self.cols):
            x = F.col(source)[i] if source else F.col(c).cast("double")
            mean, std = self.means[i], self.stds[i]
            if not std:
                out.append(F.lit(0.0))
                continue
            shifted = x - F.lit(mean) if self.center and mean is not None else x
            out.append(shifted / F.lit(std))
        return out

    def transform(self, df: DataFrame, output: str = "scaled", source: str | None = None) -> DataFrame:
        """Append ``output``: an ``array<double>`` of scaled values in feature order.

        A feature whose fitted deviation is zero (or undefined) scales to 0.0.
        """
        return df.withColumn(output, F.array(*self.scaled_columns(source)))


def fit_standardizer(
    train: DataFrame, cols: list[str] | None = None, center: bool = True
) -> Standardizer:
    """Fit means and sample deviations of ``cols`` on ``train`` in one aggregate.

    With ``center=False`` values are only divided by their deviation, as for the
    stacking meta-features.
    """
    cols = list(cols or FEATURES)
    aggs = []
    for i, c in enumerate(cols):
        x = _present(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = tuple(row[f"m{i}"] for i in range(len(cols)))
    stds = tuple(row[f"s{i}"] for i in range(len(cols)))
    return Standardizer(tuple(cols), means, stds, center)


def fit_standardizer_array(
    train: DataFrame, array_col: str, cols: list[str], center: bool = True
) -> Standardizer:
    """Fit means and sample deviations of the elements of an ``array<double>`` column.

    The array is unpivoted with ``posexplode`` and aggregated by position, NaN left
    out: each map task emits one partial row per feature, so the shuffle is bounded
    by the feature count and the generated code stays small. ``cols`` names the
    positions. Use it on a materialised frame: over a long derivation chain the
    optimiser inlines every element into the generator.
    """
    long = train.select(F.posexplode(F.col(array_col)).alias("position", "value"))
    present = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = present.groupBy("position").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    found = {r["position"]: (r["m"], r["s"]) for r in stats.collect()}
    means = tuple(found.get(i, (None, None))[0] for i in range(len(cols)))
    stds = tuple(found.get(i, (None, None))[1] for i in range(len(cols)))
    return Standardizer(tuple(cols), means, stds, center)


def save_standardizer(spark, standardizer: Standardizer, path: str) -> str:
    """Write the fitted statistics as a small Parquet table (one row per feature)."""
    rows = [
        (c, i, standardizer.means[i], standardizer.stds[i], standardizer.center)
        for i, c in enumerate(standardizer.cols)
    ]
    frame = spark.createDataFrame(rows, "feature string, position int, mean double, stddev double, center boolean")
    frame.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_standardizer(spark, path: str) -> Standardizer:
    """Read statistics written by ``save_standardizer`` (one small row per feature)."""
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    return Standardizer(
        tuple(r["feature"] for r in rows),
        tuple(r["mean"] for r in rows),
        tuple(r["stddev"] for r in rows),
        bool(rows[0]["center"]) if rows else True,
    )
