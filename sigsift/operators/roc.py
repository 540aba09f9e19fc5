"""Exact, distributed ROC curves and areas under them.

The area under the ROC curve is the chance that a random positive row scores higher
than a random negative row, ties counting half:

    AUC = sum over distinct scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)

where ``neg_below(s)`` counts negatives scoring strictly below ``s``. Computing the
running counts needs the scores in order, but one window over a whole model's scores
would put all of them on one task. Instead:

1. Rows are counted per (group, distinct score) in one pass over the input;
   map-side combining absorbs ties, so a heavily repeated score costs one row. The
   counts are checkpointed, so the input is read once.
2. The counts are counted, and a quantile sketch of the scores (map-side partial
   sketches) gives the bucket boundaries. Only these reach the driver: one number
   per ``rows_per_bucket`` distinct scores.
3. Each distinct score gets a bucket from those boundaries (a JVM-side binary
   search), so a bucket holds about ``rows_per_bucket`` distinct scores whatever
   the group sizes.
4. Running counts are computed by a window within each (group, bucket), and bucket
   offsets by a window over the small per-bucket totals table. Joining the two
   gives, for every distinct score, the exact counts of positives and negatives
   below it, plus its rank among the group's distinct scores.

Everything downstream (curve points, exact area, the binned area of MLlib's
evaluator) is a projection or a grouped aggregate over those points.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigsift.session import materialize

ROWS_PER_BUCKET = 2_000_000


def usable_scores(df: DataFrame, score: str, label: str) -> DataFrame:
    """Rows whose label and score are both present and not NaN."""
    s, y = F.col(score), F.col(label)
    return df.filter(s.isNotNull() & ~F.isnan(s) & y.isNotNull() & ~F.isnan(y))


def _bucket_splits(base: DataFrame, rows_per_bucket: int) -> list[float] | None:
    """Score boundaries giving buckets of about ``rows_per_bucket`` rows of ``base``, or None."""
    buckets = math.ceil(base.count() / rows_per_bucket)
    if buckets <= 1:
        return None
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(base.agg(F.percentile_approx("score", shares, buckets * 8)).first()[0]))
    return [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]


def score_ranks(
    df: DataFrame,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Per group and distinct score: counts at, and strictly below, that score.

    Rows with a NULL or NaN score or label don't count; label 1.0 is positive and 0.0
    negative, other labels are ignored. Each group also has one row with a NULL score and
    no counts, so that groups without any usable row stay in the result. Output columns:
    the ``by`` columns, ``score``, ``pos``, ``neg``, ``pos_below``, ``neg_below``,
    ``rank_below`` (distinct scores below in the group), and group totals ``P``,
    ``N`` and ``D`` (distinct scores). The ``by`` columns must not be NULL.
    """
    by = list(by)
    s, y = F.col(score).cast("double"), F.col(label)
    usable = s.isNotNull() & ~F.isnan(s) & y.isNotNull() & ~F.isnan(y)
    base = df.select(*[F.col(c) for c in by], F.when(usable, s).alias("score"), F.when(usable, y).alias("__y"))
    # One pass over the input: positives and negatives per (group, distinct score),
    # written to the checkpoint folder so every later step reads this smaller table.
    written = materialize(
        base.groupBy(*by, "score").agg(
            F.count_if(F.col("__y") == 1.0).alias("pos"),
            F.count_if(F.col("__y") == 0.0).alias("neg"),
        )
    )
    counts = written.filter(F.col("score").isNotNull())
    groups = written.select(*by).distinct() if by else df.sparkSession.range(1).select()
    # Few rows still go through the bucketizer (all finite scores in one bucket), so
    # the offsets join below stays an equi-join on a computed key.
    splits = _bucket_splits(counts, rows_per_bucket) or [-math.inf, sys.float_info.max, math.inf]
    counts = Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(counts)
    no_score, none = F.lit(None).cast("double").alias("score"), F.lit(0).cast("long")
    marks = groups.select(*by, no_score, none.alias("pos"), none.alias("neg"), F.lit(-1.0).alias("bucket"))
    counts = counts.unionByName(marks)

    running = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = counts.select(
        *by,
        "bucket",
        "score",
        "pos",
        "neg",
        (F.sum("pos").over(running) - F.col("pos")).alias("pos_in"),
        (F.sum("neg").over(running) - F.col("neg")).alias("neg_in"),
        (F.row_number().over(Window.partitionBy(*by, "bucket").orderBy("score")) - 1).alias("rank_in"),
    )

    totals = counts.groupBy(*by, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count("score").alias("b_n")
    )
    lower = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "bucket",
        (F.sum("b_pos").over(lower) - F.col("b_pos")).alias("pos_lower"),
        (F.sum("b_neg").over(lower) - F.col("b_neg")).alias("neg_lower"),
        (F.sum("b_n").over(lower) - F.col("b_n")).alias("rank_lower"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"),
        F.sum("b_n").over(whole).alias("D"),
    )
    # offsets has one row per (group, bucket): small, so the planner broadcasts it
    # once its measured size is known.
    joined = within.join(offsets, [*by, "bucket"])
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("pos_lower") + F.col("pos_in")).alias("pos_below"),
        (F.col("neg_lower") + F.col("neg_in")).alias("neg_below"),
        (F.col("rank_lower") + F.col("rank_in")).alias("rank_below"),
        "P",
        "N",
        "D",
    )


def _rate(count: Column, total: Column) -> Column:
    return F.when(total > 0, count.cast("double") / total.cast("double"))


def auc_from_ranks(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_pos``, ``n_neg`` and the exact ``auc`` (NULL without both classes)."""
    by = list(by)
    agg = points.groupBy(*by).agg(
        F.max("P").alias("n_pos"),
        F.max("N").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2.0)).alias("__u"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    return agg.select(
        *by,
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        F.when((n_pos > 0) & (n_neg > 0), F.col("__u") / (n_pos.cast("double") * n_neg.cast("double"))).alias("auc"),
    )


def auc(
    df: DataFrame,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = (),
    **bucketing,
) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    Rows with a NULL or NaN score or label are left out. One row per group present
    (one row in all for no groups), with ``n_pos``, ``n_neg`` and ``auc``.
    """
    points = score_ranks(df, score, label, by, **bucketing)
    return auc_from_ranks(points, by)


def curve_from_ranks(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points: one row per distinct score plus a NULL-threshold origin per group.

    At threshold t, ``tp`` and ``fp`` count positives and negatives scoring at least
    t; ``tpr = tp / P`` and ``fpr = fp / N`` (NULL when that class is absent).
    """
    by = list(by)
    origin = F.col("score").isNull()  # the row without a score that every group has
    tp = F.when(origin, 0).otherwise(F.col("P") - F.col("pos_below"))
    fp = F.when(origin, 0).otherwise(F.col("N") - F.col("neg_below"))
    return points.select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        _rate(tp, F.col("P")).alias("tpr"),
        _rate(fp, F.col("N")).alias("fpr"),
    )


def roc_curve(
    df: DataFrame,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = (),
    **bucketing,
) -> DataFrame:
    """Exact ROC curve per group (see ``curve_from_ranks``)."""
    points = score_ranks(df, score, label, by, **bucketing)
    return curve_from_ranks(points, by)


def roc_table(
    df: DataFrame,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = ("model",),
    **bucketing,
) -> DataFrame:
    """ROC points of every group, each row labelled with its group's exact ``auc``.

    Scores are ranked once and written; the per-group areas are a small aggregate of the
    ranked points, joined back on the group columns.
    """
    by = list(by)
    points = materialize(score_ranks(df, score, label, by, **bucketing), "ranked-scores")
    areas = auc_from_ranks(points, by).select(*by, "auc")
    return curve_from_ranks(points, by).join(areas, by).select(*by, "auc", "threshold", "tp", "fp", "tpr", "fpr")


def binned_auc_from_ranks(points: DataFrame, by: Sequence[str] = (), num_bins: int = 1000) -> DataFrame:
    """Area under a ROC curve reduced to about ``num_bins`` points, per group.

    Mirrors MLlib's binary evaluator: distinct scores in descending order are cut
    into runs of ``D // num_bins`` consecutive scores (no reduction when that is
    below 2); each run contributes the curve point at its lowest score; the area is
    the trapezoid sum from (0, 0) through those points. Each group keeps at most
    about ``num_bins`` points, so the final window is small.
    """
    by = list(by)
    grouping = F.floor(F.col("D") / F.lit(num_bins))
    desc_rank = F.col("D") - F.lit(1) - F.col("rank_below")
    step = F.greatest(grouping, F.lit(1))
    start = F.col("score").isNull()  # the origin, which every group has
    keep = start | (grouping < 2) | (F.pmod(desc_rank, step) == step - 1) | (F.col("rank_below") == 0)
    pts = points.filter(keep).select(
        *by,
        F.when(start, -1).otherwise(desc_rank).alias("k"),
        "P",
        "N",
        F.when(start, 0.0).otherwise(_rate(F.col("P") - F.col("pos_below"), F.col("P"))).alias("tpr"),
        F.when(start, 0.0).otherwise(_rate(F.col("N") - F.col("neg_below"), F.col("N"))).alias("fpr"),
    )
    order = Window.partitionBy(*by).orderBy("k")
    prev_tpr = F.coalesce(F.lag("tpr").over(order), F.lit(0.0))
    prev_fpr = F.coalesce(F.lag("fpr").over(order), F.lit(0.0))
    trapezoids = pts.withColumn("__a", (F.col("fpr") - prev_fpr) * (F.col("tpr") + prev_tpr) / 2.0)
    return trapezoids.groupBy(*by).agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.sum("__a")).alias("auc")
    )


def binned_auc(
    df: DataFrame,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = (),
    num_bins: int = 1000,
    **bucketing,
) -> DataFrame:
    """Approximate AUC per group as a binned evaluator computes it."""
    points = score_ranks(df, score, label, by, **bucketing)
    return binned_auc_from_ranks(points, by, num_bins)
