"""Tells whether one model separates better than another on the same events.

The area under the ROC curve is the mean placement of the positive events: the share of
negative events that the model scores lower, ties counting half. Two models scored on the same
events have correlated areas, so the variance of their difference comes from each event's
difference of placements (DeLong's method).

Placements are looked up in the ranked distinct scores of ``score_ranks``, which no task holds
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.operators.roc import score_ranks, usable_scores
from sigsift.session import materialize

_PAIRS = """
flatten(transform(scores, a -> transform(
  filter(scores, b -> a.model < b.model AND a.label = b.label),
  b -> struct(a.model AS model_a, b.model AS model_b, a.label AS label, a.score AS score_a, b.score AS score_b)
)))
"""


def auc_differences(
    scores: DataFrame, by: Sequence[str] = ("scoring_run",), event: str = "event_id", score: str = "probability", z: float = 1.96
) -> DataFrame:
    """Interval of the difference of areas for every two models of a group.

    ``scores`` holds one row per group, ``model`` and event, with a ``label``. A pair uses the
    events where both models have a score and the same label, 1.0 or 0.0. Columns: ``by``,
    model_a < model_b, n_pos, n_neg, auc_a, auc_b, low and high (the difference a - b, less and
    plus ``z`` standard errors) and differs (0 lies outside). Areas are NULL without both
    classes, the interval when a class has fewer than two events.
    """
    by = list(by)
    pair = [*by, "model_a", "model_b"]
    rows = usable_scores(scores, score, "label").filter(F.col("label").isin(0.0, 1.0))
    # An event has one score per model, so the list is as short as the list of models.
    of_event = rows.groupBy(*by, event).agg(F.collect_list(F.struct("model", "label", F.col(score).alias("score"))).alias("scores"))
    events = materialize(of_event.select(*by, F.explode(F.expr(_PAIRS)).alias("p")).select(*by, "p.*"), "model-pairs")

    long = events.select(*pair, "label", F.expr("stack(2, 'a', score_a, 'b', score_b) as (side, score)"))
    ranks = score_ranks(long, "score", "label", [*pair, "side"])
    among_neg = (F.col("neg_below") + F.col("neg") / 2) / F.nullif("N", F.lit(0))
    among_pos = (F.col("P") - F.col("pos_below") - F.col("pos") / 2) / F.nullif("P", F.lit(0))
    placements = materialize(ranks.filter("score IS NOT NULL").select(*pair, "side", "score", among_neg.alias("pos"), among_pos.alias("neg")), "placements")

    placed = events
    for side in ("a", "b"):
        mine = placements.filter(F.col("side") == side).select(*pair, F.col("score").alias(f"score_{side}"), F.struct("pos", "neg").alias(side))
        placed = placed.join(mine, [*pair, f"score_{side}"])
    positive = F.col("label") == 1.0
    place = {side: F.when(positive, F.col(f"{side}.pos")).otherwise(F.col(f"{side}.neg")) for side in ("a", "b")}
    stats = placed.withColumns({"at_a": place["a"], "at_b": place["b"]}).groupBy(*pair).agg(
        F.count_if(positive).alias("n_pos"),
        F.count_if(~positive).alias("n_neg"),
        *[F.avg(F.when(positive, F.col(f"at_{side}"))).alias(f"auc_{side}") for side in ("a", "b")],
        *[F.var_samp(F.when(c, F.col("at_a") - F.col("at_b"))).alias(v) for v, c in (("var1", positive), ("var0", ~positive))],
    )
    models = scores.select(*by, "model").distinct()
    pairs = models.withColumnRenamed("model", "model_a").join(models.withColumnRenamed("model", "model_b"), by).filter("model_a < model_b")
    error = F.lit(z) * F.sqrt(F.col("var1") / F.col("n_pos") + F.col("var0") / F.col("n_neg"))
    difference = F.col("auc_a") - F.col("auc_b")
    enough = (F.col("n_pos") > 1) & (F.col("n_neg") > 1)
    out = pairs.join(stats, pair, "left").fillna(0, ["n_pos", "n_neg"])
    out = out.withColumn("low", F.when(enough, difference - error)).withColumn("high", F.when(enough, difference + error))
    differs = (F.col("low") > 0) | (F.col("high") < 0)
    return out.select(*pair, "n_pos", "n_neg", "auc_a", "auc_b", "low", "high", differs.alias("differs"))
