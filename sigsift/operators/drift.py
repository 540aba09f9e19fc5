"""Compares the distribution of many columns in each group of rows with that of all rows.

The distance is the largest difference between the two cumulative shares (the Kolmogorov-Smirnov
statistic). It needs every column's values in order, but no task sorts a whole column:

1. Equal values of a column are counted per group, combined before the shuffle.
2. The counts are dealt to partitions by ranges of (column, value) and written with the number
   of their range. Spark's sampling sets the borders, so ranges stay even whatever the scales
   of the columns, and a group with a large share of all rows is spread over all of them.
   More counts make more ranges, not larger ones, so a task sorts about as much at any size.
3. Running counts are taken within each range; what lies in lower ranges comes from a table
   with one row per column, range and group.

Between two neighbouring values of a group only the share of all rows grows, so the largest
difference lies at a value of the group or just below one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigsift.session import materialize

COUNTS_PER_RANGE = 500_000


def distribution_distance(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``group`` and column: ``n_rows`` of the group and its ``distance`` from all rows.

    The column's name is in ``feature``. NULL and NaN count in ``n_rows`` only; the distance is
    NULL where a group has no other values. Rows without a group form one of their own.
    """
    pairs = ", ".join(f"'{c}', cast(nanvl(`{c}`, NULL) as double)" for c in columns)
    # As the field of a struct, a missing group equals itself in joins.
    long = df.select(F.struct(group).alias("who"), F.expr(f"stack({len(columns)}, {pairs}) as (feature, value)"))
    counts = long.groupBy("who", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counts, "value-counts")  # read for their number, the borders and the ranges
    ranges = math.ceil(max(1, counted.count()) / COUNTS_PER_RANGE)
    dealt = counted.repartitionByRange(ranges, "feature", "value").withColumn("range", F.spark_partition_id())
    written = materialize(dealt, "value-ranges")

    def running(*keys: str) -> list[Column]:
        """Rows in lower ranges and in all ranges, per key."""
        lower = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum("rows").over(lower), F.lit(0)), F.sum("rows").over(Window.partitionBy(*keys))]

    known = written.filter(F.col("value").isNotNull())
    here = ["feature", "range"]
    of_group = known.groupBy("who", *here).agg(F.sum("n").alias("rows"))
    of_all = of_group.groupBy(*here).agg(F.sum("rows").alias("rows"))
    group_before, group_total = running("who", "feature")
    all_before, all_total = running("feature")
    placed = (
        known.repartitionByRange(ranges, "range").select(
            "who", *here, "n",
            F.sum("n").over(Window.partitionBy(*here).orderBy("value")).alias("all_upto"),  # equal values included
            F.sum("n").over(Window.partitionBy(*here, "value")).alias("all_at"),
            F.sum("n").over(Window.partitionBy(*here, "who").orderBy("value")).alias("group_upto"),
        )
        .join(of_group.select("who", *here, group_before.alias("group_before"), group_total.alias("group_total")), ["who", *here])
        .join(of_all.select(*here, all_before.alias("all_before"), all_total.alias("all_total")), here)
    )

    def gap(group_count: Column, all_count: Column) -> Column:
        return F.abs((F.col("group_before") + group_count) / F.col("group_total") - (F.col("all_before") + all_count) / F.col("all_total"))

    at = gap(F.col("group_upto"), F.col("all_upto"))
    below = gap(F.col("group_upto") - F.col("n"), F.col("all_upto") - F.col("all_at"))
    distances = placed.groupBy("who", "feature").agg(F.max(F.greatest(at, below)).alias("distance"))
    sizes = written.groupBy("who", "feature").agg(F.sum("n").alias("n_rows"))
    return sizes.join(distances, ["who", "feature"], "left").select("who.*", "feature", "n_rows", "distance")
