"""Stacking ensemble: base learners, meta-features and a boosted-tree meta-learner.

Meta-features are each base's positive-class probability, or its raw score, added by chaining
the bases' transforms over the same frame (no join, no shuffle), then divided by their training
sample deviations without centring. The meta-learner is trained on meta-features of the
training rows, which come from one of two places:

- The bases fitted on all training rows score those same rows. This is the original workflow
  and the default; the meta-learner then sees in-sample scores.
- ``out_of_fold`` fits the bases once per fold on the other folds, so that no row is scored by
  a base that has seen its label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.operators.models import fit, positive_score, score
from sigsift.operators.scale import Standardizer, fit_standardizer
from sigsift.session import materialize, run_concurrently

# (preset, meta-feature column) of each base learner, in meta-feature order.
DEFAULT_BASES = (("stack_rf", "rf_prob"), ("stack_gbt", "gbt_prob"), ("stack_lr", "lr_prob"))
META_PRESET = "stack_meta"
META_SCALED = "meta_scaled"

Bases = list[tuple[str, object]]


def add_base_scores(df: DataFrame, bases: Bases, features_col: str = "scaled", by_score: str = "probability") -> DataFrame:
    """Append each fitted base's positive-class score, chaining the bases over ``df``."""
    for column, model in bases:
        df = positive_score(model, df, column, features_col, by_score)
    return df


@dataclass
class StackingModel:
    """Fitted bases, meta-feature scaling and meta-learner."""

    bases: Bases
    scaler: Standardizer
    meta: object
    features_col: str = "scaled"
    by_score: str = "probability"

    @property
    def meta_columns(self) -> list[str]:
        return [c for c, _ in self.bases]

    def meta_features(self, df: DataFrame) -> DataFrame:
        """Append the meta-features of ``df``, one column per base."""
        return add_base_scores(df, self.bases, self.features_col, self.by_score)

    def transform(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Score ``df``: ``raw_score``, ``probability`` and ``prediction`` from the meta-learner."""
        return self.combine(self.meta_features(df), list(keep) if keep is not None else df.columns)

    def combine(self, meta: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score rows that hold their meta-features already."""
        return score(self.meta, self.scaler.transform(meta, META_SCALED), META_SCALED, keep=keep)


@dataclass
class StackingClassifier:
    """Estimator for the stacking ensemble.

    ``by_score`` chooses what the meta-learner reads of each base: its ``probability`` or its
    ``raw_score``.
    """

    bases: Sequence[tuple[str, str]] = DEFAULT_BASES
    meta: str = META_PRESET
    features_col: str = "scaled"
    label_col: str = "label"
    by_score: str = "probability"

    def fit_bases(self, train: DataFrame) -> Bases:
        """Fit every base learner once on ``train``; the fits run as concurrent jobs."""
        return self._fit_on([train])[0]

    def _fit_on(self, frames: Sequence[DataFrame]) -> list[Bases]:
        """The bases fitted on each of ``frames``, all of them as concurrent jobs."""
        wanted = [(frame, preset) for frame in frames for preset, _ in self.bases]
        models = iter(run_concurrently(lambda w: fit(*w, self.features_col, self.label_col), wanted))
        return [[(column, next(models)) for _, column in self.bases] for _ in frames]

    def out_of_fold(self, train: DataFrame, fold: str, folds: int) -> DataFrame:
        """``train`` with meta-features from bases that never saw the row's fold.

        ``fold`` holds 0 to ``folds - 1``. The result is written once, so that later readers
        don't score it again.
        """
        others = [train.filter(F.col(fold) != k) for k in range(folds)]
        scored = [
            add_base_scores(train.filter(F.col(fold) == k), bases, self.features_col, self.by_score)
            for k, bases in enumerate(self._fit_on(others))
        ]
        return materialize(reduce(DataFrame.unionByName, scored), "out-of-fold")

    def fit(self, train: DataFrame, bases: Bases | None = None, meta_features: DataFrame | None = None) -> StackingModel:
        """Fit bases (unless given), the meta-feature scaling and the meta-learner.

        ``meta_features`` holds the label and the meta-features of training rows, such as those
        of ``out_of_fold``; by default the bases score ``train``. That frame is small (a few
        doubles per row) and is persisted while the scaler and meta-learner read it.
        """
        bases = bases or self.fit_bases(train)
        columns = [c for c, _ in bases]
        if meta_features is None:
            rows = train.select(self.label_col, self.features_col)
            meta_features = add_base_scores(rows, bases, self.features_col, self.by_score)
        meta_train = meta_features.select(self.label_col, *columns).persist()
        try:
            scaler = fit_standardizer(meta_train, columns, center=False)
            meta = fit(scaler.transform(meta_train, META_SCALED), self.meta, META_SCALED, self.label_col)
        finally:
            meta_train.unpersist()
        return StackingModel(bases, scaler, meta, self.features_col, self.by_score)
