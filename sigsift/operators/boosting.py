"""Boosted trees for many events: MLlib's method and models, on a compact copy of the events.

Boosting reads all events once for every level of every tree, hundreds of times in all. MLlib
keeps each event as Java objects and adds it to its histograms value by value. Here Spark keeps
blocks of events whose features are bin numbers, one byte each; tasks count a block at a time
with numpy, and only sums by node, feature and bin reach the driver, which chooses the splits.
The result is an MLlib model, which scores, saves and ranks features as any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.session import fresh_dir

BLOCK_ROWS = 1 << 16
SAMPLE_ROWS = 10_000  # for the bounds of bins only, as in MLlib

NODES = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
    "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class Tree:
    """A tree by levels: every node sends bins up to its cut to the left, a leaf all of them."""

    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    sums: list[np.ndarray] = field(default_factory=list)  # weight and weighted target by node, with one level more

    def places(self, bins: np.ndarray) -> np.ndarray:
        """The node, on the lowest level so far, of every event of a block."""
        rows = np.arange(bins.shape[1])
        node = np.zeros(bins.shape[1], np.int64)
        for feature, cut in zip(self.features, self.cuts):
            node = 2 * node + (bins.ravel().take(feature[node] * len(rows) + rows) > cut[node])
        return node

    def values(self) -> list[np.ndarray]:
        """The mean target of every node."""
        return [np.divide(total, weight, out=np.zeros(len(weight)), where=weight > 0) for weight, total in self.sums]


@dataclass
class Block:
    """Some events: bin numbers by feature, the class as -1 or 1, the weight and the margin so far."""

    number: tuple[int, int]
    bins: np.ndarray
    sign: np.ndarray
    weight: np.ndarray
    margin: np.ndarray

    def plus(self, tree: Tree, rate: float) -> "Block":
        return Block(self.number, self.bins, self.sign, self.weight, self.margin + rate * tree.values()[-1][tree.places(self.bins)])


def bin_bounds(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 bounds midway between neighbouring values, with about equally many values between them."""
    distinct, counts = np.unique(values, return_counts=True)
    middles, below = (distinct[1:] + distinct[:-1]) / 2, np.cumsum(counts)[:-1]
    if len(middles) < bins:
        return middles
    wanted = len(values) * np.arange(1, bins) / bins
    return middles[np.unique(np.abs(below[:, None] - wanted).argmin(axis=0))]


def matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long lists as one row per event."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def event_blocks(events: DataFrame, bounds: list[np.ndarray]) -> RDD:
    """``events`` (label, weight, features) as blocks of binned events, spread as they are."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            values = matrix(batch.column("features")) if len(batch) else np.empty((0, len(bounds)))
            bins = np.stack([np.searchsorted(b, values[:, i]) for i, b in enumerate(bounds)]).astype(np.uint8)
            waiting.append((bins, *(batch.column(c).to_numpy() for c in ("label", "weight"))))
            rows += len(batch)
            if rows >= BLOCK_ROWS:
                yield packed(waiting)
                waiting, rows = [], 0
        if rows:
            yield packed(waiting)

    def packed(waiting: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(parts, axis=-1).tobytes() for parts in zip(*waiting)]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["bins", "label", "weight"])

    def blocks(part: int, rows: Iterator) -> Iterator[Block]:
        for i, row in enumerate(rows):
            label, weight = np.frombuffer(row.label), np.frombuffer(row.weight)
            bins = np.frombuffer(row.bins, np.uint8).reshape(len(bounds), -1)
            yield Block((part, i), bins, np.where(label > 0, 1.0, -1.0), weight, np.zeros(len(label)))

    return events.mapInArrow(binned, "bins binary, label binary, weight binary").rdd.mapPartitionsWithIndex(blocks)


def level_sums(blocks: RDD, tree: Tree, smaller: np.ndarray | None, shape: tuple[int, int], number: int, share: float, seed: int) -> np.ndarray:
    """Weight and weighted target by node, feature and bin, over the events of tree ``number``.

    The first tree's targets are the classes, later ones' the slope of the logistic loss. Below
    the root, only the ``smaller`` child (0 or 1) of every parent is counted.
    """
    n_features, n_bins = shape
    parents = 1 if smaller is None else len(smaller)

    def counted(part: Iterator[Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((2, n_features, parents * n_bins))
        for block in part:
            node = tree.places(block.bins)
            chosen = np.ones(len(node), bool) if smaller is None else smaller[node >> 1] == (node & 1)
            if share < 1:
                chosen &= np.random.default_rng([seed, number, *block.number]).random(len(node), np.float32) < share
            rows = np.flatnonzero(chosen)
            sign, weight = block.sign[rows], block.weight[rows]
            target = weight * (sign if number == 0 else 4 * sign / (1 + np.exp(2 * sign * block.margin[rows])))
            first = (node[rows] >> 1) * n_bins
            for i in range(n_features):
                place = first + block.bins[i].take(rows)
                sums[0, i] += np.bincount(place, weight, parents * n_bins)
                sums[1, i] += np.bincount(place, target, parents * n_bins)
        yield sums

    total = blocks.mapPartitions(counted).reduce(np.add)
    return total.reshape(2, n_features, parents, n_bins).transpose(0, 2, 1, 3)


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature, last bin on the left, gain and the children's sums for every node.

    The gain is the fall of the target's variance. A node that gains nothing sends all events left.
    """
    left = sums.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]) / whole[0]
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0).reshape(sums.shape[1], -1)
    nodes, best = np.arange(len(gain)), gain.argmax(axis=1)
    gain = gain[nodes, best]
    feature, cut = np.divmod(np.where(gain > 1e-12, best, sums.shape[-1] - 1), sums.shape[-1])
    children = np.stack([left[:, nodes, feature, cut], right[:, nodes, feature, cut]], axis=-1)
    return feature, cut, gain, children.reshape(2, -1)


def grow(blocks: RDD, depth: int, shape: tuple[int, int], number: int, share: float, seed: int) -> Tree:
    """One tree, level by level. A larger child's sums are what its sibling leaves of the parent's."""
    tree, sums, smaller = Tree(), None, None
    for _ in range(depth):
        counted = level_sums(blocks, tree, smaller, shape, number, share, seed)
        if smaller is None:
            sums = counted
            tree.sums.append(sums[:, :, 0].sum(axis=-1))
        else:
            first = (smaller == 0)[:, None, None]
            pair = np.where(first, counted, sums - counted), np.where(first, sums - counted, counted)
            sums = np.stack(pair, axis=2).reshape(2, -1, *shape)
        feature, cut, gain, children = best_splits(sums)
        for known, new in zip((tree.features, tree.cuts, tree.gains, tree.sums), (feature, cut, gain, children)):
            known.append(new)
        smaller = (children[0, 1::2] < children[0, ::2]).astype(np.int64)
    return tree


def node_rows(number: int, tree: Tree, bounds: list[np.ndarray]) -> list[tuple]:
    """The nodes of a tree in MLlib's order, parents first. Impurities, which only growing needs, are left at 0."""
    values, rows = tree.values(), []

    def add(level: int, node: int) -> int:
        at = len(rows)
        rows.append(None)
        weight, total = (float(v) for v in tree.sums[level][:, node])
        gain, children, split = -1.0, (-1, -1), (-1, [], -1)
        if level < len(tree.cuts) and tree.gains[level][node] > 1e-12:
            feature, cut = int(tree.features[level][node]), tree.cuts[level][node]
            gain, split = float(tree.gains[level][node]), (feature, [float(bounds[feature][cut])], -1)
            children = add(level + 1, 2 * node), add(level + 1, 2 * node + 1)
        value = float(values[level][node])
        rows[at] = (number, (at, value, 0.0, [weight, total, total * value], round(weight), gain, *children, split))
        return at

    add(0, 0)
    return rows


def as_model(estimator: GBTClassifier, trees: list[Tree], rates: list[float], bounds: list[np.ndarray], events: DataFrame) -> GBTClassificationModel:
    """The trees as a model of ``estimator``, by way of MLlib's format for saved models."""
    spark = events.sparkSession
    path = fresh_dir(spark, "boosted-trees")

    def described(kind: str, uid: str, **more) -> str:
        known = {p.name: v for p, v in estimator.extractParamMap().items()}
        if kind.startswith("regression"):
            known = {k: v for k, v in known.items() if k in ("featuresCol", "labelCol", "predictionCol", "maxDepth", "maxBins", "seed")}
        about = {"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid}
        return json.dumps({**about, "paramMap": known, "defaultParamMap": {}, **more})

    about = described("classification.GBTClassificationModel", estimator.uid, numFeatures=len(bounds), numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    kinds = [(i, described("regression.DecisionTreeRegressionModel", f"{estimator.uid}_{i}"), float(r)) for i, r in enumerate(rates)]
    spark.createDataFrame(kinds, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [row for i, tree in enumerate(trees) for row in node_rows(i, tree, bounds)]
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def fit_boosted_trees(estimator: GBTClassifier, events: DataFrame) -> GBTClassificationModel:
    """Fits ``estimator``, with all features in every node, on ``events`` (label, weight, features as an array)."""
    wanted = min(1.0, 1.2 * SAMPLE_ROWS / max(1, events.count()))
    sample = np.array([r.features for r in events.select("features").sample(wanted, estimator.getSeed()).collect()])
    bounds = [bin_bounds(values, estimator.getMaxBins()) for values in sample.T]
    shape = len(bounds), estimator.getMaxBins()
    blocks = event_blocks(events, bounds).persist(StorageLevel.MEMORY_AND_DISK)
    trees, rates, before = [], [], None
    for number in range(estimator.getMaxIter()):
        if trees:  # margins change once per tree; the root's count stores them
            before, blocks = blocks, blocks.map(lambda b, tree=trees[-1], rate=rates[-1]: b.plus(tree, rate)).persist(StorageLevel.MEMORY_AND_DISK)
        trees.append(grow(blocks, estimator.getMaxDepth(), shape, number, estimator.getSubsamplingRate(), estimator.getSeed()))
        rates.append(estimator.getStepSize() if number else 1.0)
        if before:
            before.unpersist()
    blocks.unpersist()
    return as_model(estimator, trees, rates, bounds, events)
