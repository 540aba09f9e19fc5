"""Row caps and train/test splits.

Keyed splits decide each row from its key alone, so they are reproducible across
runs, partitionings and engines and survive recomputation after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigsift.functions.draws import hash_uniform, keyed_uniform
from sigsift.layout import EVENT_ID

SPLIT_SALT = "split42"
FOLD_SALT = "fold42"


def cap_rows(df: DataFrame, n: int = 500_000, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows, unchanged; any rows unless ``order_by`` fixes which.

    Spark takes up to ``n`` rows per partition and then ``n`` overall, so no row
    appears more often than in the input. The kept rows pass through one task on the way,
    so ``n`` must stay modest; they are spread again for what follows.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n).repartition(df.sparkSession.sparkContext.defaultParallelism)


def keyed_split(
    df: DataFrame,
    key: str = EVENT_ID,
    train_fraction: float = 0.8,
    salt: str = SPLIT_SALT,
    with_draw: bool = False,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') from an md5 draw of the key.

    A row is train when ``keyed_uniform(key, salt) < train_fraction``. With
    ``with_draw`` the draw is kept as column ``u``.
    """
    u = keyed_uniform(key, salt)
    out = df.withColumn("u", u) if with_draw else df
    draw = F.col("u") if with_draw else u
    return out.withColumn(
        "split", F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = EVENT_ID,
) -> DataFrame:
    """Add ``split`` with an independent seeded draw per row, not stratified.

    With a key, the draw is a 64-bit hash of (key, seed): the same stored input and
    seed always give the same assignment whatever the partitioning. Without a key,
    Spark's per-partition generator is used on a locally sorted frame, which is
    reproducible only for the same partitioning.
    """
    train_share = weights[0] / float(sum(weights))
    if key is not None:
        draw = hash_uniform(key, seed)
    else:
        df = df.sortWithinPartitions(*df.columns)
        draw = F.rand(seed)
    return df.withColumn(
        "split", F.when(draw < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def fold_of(key: str = EVENT_ID, folds: int = 5, salt: str = FOLD_SALT) -> Column:
    """Fold 0 to ``folds - 1`` of a row, about equally many rows each, from its key alone."""
    return F.floor(keyed_uniform(key, salt) * folds).cast("int")
