"""Shared preparation of delivered events for modelling.

current events -> default cleaning -> physics features -> keyed 80/20 split ->
checkpoint -> standardisation fitted on train rows only.

Every step is a deterministic function of the stored rows (the split is a hash of
event_id), so lost partitions are recomputed identically and a rerun reproduces the
same table. The only driver round trip is the standardisation fit: two numbers per
feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.layout import EVENT_ID, FEATURES, LABEL, VALUE_COLUMNS
from sigsift.operators.clean import clean
from sigsift.operators.features import add_physics_features
from sigsift.operators.scale import Standardizer, fit_standardizer_array
from sigsift.session import materialize
from sigsift.operators.split import keyed_split, random_split
from sigsift.operators.versions import current_events

MOST_ROWS_PER_PART = 500_000


def cleaned_events(events: DataFrame, policy: str = "zero_then_drop") -> DataFrame:
    """Current events (highest version per event_id) cleaned by ``policy``.

    Superseded versions and repeated rows are removed before cleaning, so a newer
    version holding the sentinel removes the event even if an older one was clean.
    Columns: event_id, label, f0..f27.
    """
    current = current_events(events, [EVENT_ID] + VALUE_COLUMNS)
    if policy == "mean":
        current = materialize(current, "current-events")  # read for the means and for the result
    return clean(current, policy)


def featured_events(events: DataFrame, policy: str = "zero_then_drop") -> DataFrame:
    """Current events cleaned by ``policy``, with the four physics features appended."""
    return add_physics_features(cleaned_events(events, policy))


@dataclass
class PreparedEvents:
    """The prepared event table and the standardisation fitted on its train rows.

    ``table`` columns: event_id, split, label, features (32 doubles in feature
    order) and scaled (the same, standardised with train statistics).
    """

    table: DataFrame
    standardizer: Standardizer

    def train(self) -> DataFrame:
        return self.table.filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.table.filter(F.col("split") == "test")

    def persist_scaled(self) -> "PreparedEvents":
        """These events without the unscaled features, which models don't read, and persisted.

        A fit passes over them hundreds of times, each pass as long as its slowest core. So they
        are dealt evenly to a multiple of the cores, and no core gets a second part while others idle.
        """
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        parts = cores * math.ceil(max(1, self.table.count()) / (cores * MOST_ROWS_PER_PART))
        return PreparedEvents(self.table.drop("features").repartition(parts, EVENT_ID), self.standardizer).persist()

    def only(self, cols: Sequence[str]) -> "PreparedEvents":
        """These events as models see them that get no other scaled features than ``cols``."""
        fitted = self.standardizer
        at = [fitted.cols.index(c) for c in cols]
        means, stds = (tuple(values[i] for i in at) for values in (fitted.means, fitted.stds))
        table = self.table.select(EVENT_ID, "split", LABEL, F.array(*[F.col("scaled")[i] for i in at]).alias("scaled"))
        return PreparedEvents(table, Standardizer(tuple(cols), means, stds, fitted.center))

    def persist(self) -> "PreparedEvents":
        """Keep the table for reuse by several fits (memory, spilling to disk).

        Cached blocks lost with an executor are recomputed from the deterministic
        lineage.
        """
        self.table.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.table.unpersist()


def prepare_events(events: DataFrame, cols: list[str] | None = None, policy: str = "zero_then_drop") -> PreparedEvents:
    """Run the shared preparation over delivered event records, cleaned by ``policy``.

    The featured and split rows are written once to the shared checkpoint folder;
    the statistics and the scaled table both read that copy, so the input is
    deduplicated and cleaned once, and later stages never recompute it.

    Input without an event_id (a plain headerless event file read with
    ``read_events_csv``) has no versions to resolve: its rows are cleaned as they
    are, numbered when written, and split by a seeded draw of that number (80/20,
    seed 42), so the split is fixed once the rows are written.
    """
    cols = list(cols or FEATURES)
    features = F.array(*[F.col(c).cast("double") for c in cols]).alias("features")
    if EVENT_ID not in events.columns:
        featured = add_physics_features(clean(events.select(*VALUE_COLUMNS), policy))
        numbered = materialize(featured.select(F.monotonically_increasing_id().alias(EVENT_ID), LABEL, features))
        base = random_split(numbered, seed=42, key=EVENT_ID).select(EVENT_ID, "split", LABEL, "features")
    else:
        featured = keyed_split(featured_events(events, policy))
        base = materialize(featured.select(EVENT_ID, "split", LABEL, features))
    standardizer = fit_standardizer_array(base.filter(F.col("split") == "train"), "features", cols)
    table = standardizer.transform(base, "scaled", source="features")
    return PreparedEvents(table, standardizer)
