"""Feed-forward networks for many events: MLlib's model, with gradients from numpy.

Every iteration needs the loss and its slope over all events. Here tasks compute them for
hundreds of events at once with matrix products in single precision, and Spark adds them up in
double; the search for better weights (L-BFGS) needs only such sums. MLlib's own estimator then takes the weights found, so the
result is an MLlib model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from sigsift.operators.boosting import matrix

CHUNK_ROWS = 512  # events of one matrix product, whose results stay in the processor's cache
MEMORY = 10  # earlier steps that L-BFGS learns the curvature from, as in MLlib

Layer = tuple[np.ndarray, np.ndarray]
Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def layers_of(weights: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Views of each layer's matrix (inputs by outputs) and offsets, in MLlib's order."""
    layers, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        layers.append((weights[at : at + n_in * n_out].reshape(n_in, n_out), weights[at + n_in * n_out : at + (n_in + 1) * n_out]))
        at += (n_in + 1) * n_out
    return layers


def loss_and_slope(weights: np.ndarray, sizes: Sequence[int], values: np.ndarray, label: np.ndarray) -> tuple[float, np.ndarray]:
    """Cross-entropy of sigmoid layers with a softmax at the end, summed over events, and its slope."""
    layers, slope = layers_of(weights, sizes), np.empty_like(weights)
    outputs = [values]
    for matrix_, offsets in layers:
        z = outputs[-1] @ matrix_ + offsets
        outputs.append(1 / (1 + np.exp(-z)) if len(outputs) < len(layers) else z - z.max(axis=1, keepdims=True))
    z, rows = outputs.pop(), np.arange(len(label))
    total = np.exp(z).sum(axis=1, keepdims=True)
    loss = float((np.log(total[:, 0]) - z[rows, label]).sum(dtype=np.float64))
    delta = np.exp(z) / total
    delta[rows, label] -= 1
    for (matrix_, _), (to_matrix, to_offsets), inputs in reversed(list(zip(layers, layers_of(slope, sizes), outputs))):
        to_matrix[:], to_offsets[:] = inputs.T @ delta, delta.sum(axis=0)
        delta = (delta @ matrix_.T) * inputs * (1 - inputs)
    return loss, slope


def lbfgs(loss: Loss, start: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Weights after up to ``steps`` steps downhill; fewer when the loss hardly falls any more."""
    weights, (value, slope) = start, loss(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, parts = -slope, []
        for move, change in reversed(moves):
            part = move @ direction / (move @ change)
            direction = direction - part * change
            parts.append(part)
        if moves:
            direction = direction * (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1])
        for (move, change), part in zip(moves, reversed(parts)):
            direction = direction + move * (part - change @ direction / (move @ change))
        step, low, high = (1.0 if moves else 1 / max(np.linalg.norm(slope), 1e-300)), 0.0, np.inf
        for _ in range(20):  # until the loss falls enough and its slope flattens (Wolfe's conditions)
            found, new_slope = loss(weights + step * direction)
            if not found <= value + 1e-4 * step * (slope @ direction):
                high = step
            elif new_slope @ direction < 0.9 * (slope @ direction):
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * low
        if not found < value:
            break
        moves = [*moves, (step * direction, new_slope - slope)][-MEMORY:]
        moves = [(move, change) for move, change in moves if move @ change > 0]
        weights, fallen, value, slope = weights + step * direction, value - found, found, new_slope
        if fallen <= tolerance * max(abs(value), 1e-300):
            break
    return weights


def event_chunks(events: DataFrame) -> RDD:
    """``events`` (label, features) as pairs of a matrix and class numbers, spread as they are."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data = [matrix(batch.column("features")).astype(np.float32).tobytes(), batch.column("label").to_numpy().tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([d], pa.binary()) for d in data], ["features", "label"])

    def unpacked(row) -> tuple[np.ndarray, np.ndarray]:
        label = np.frombuffer(row.label).astype(np.int64)
        return np.frombuffer(row.features, np.float32).reshape(len(label), -1), label

    return events.mapInArrow(packed, "features binary, label binary").rdd.map(unpacked)


def fit_network(estimator: MultilayerPerceptronClassifier, events: DataFrame, frame: DataFrame) -> MultilayerPerceptronClassificationModel:
    """Fits ``estimator`` on ``events`` (label, features as an array); ``frame`` holds the columns that it reads itself."""
    sizes = estimator.getLayers()
    chunks = event_chunks(events).persist(StorageLevel.MEMORY_AND_DISK)
    n = events.count()

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def summed(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            sums, single = np.zeros(len(weights) + 1), weights.astype(np.float32)
            for values, label in part:
                for at in range(0, len(label), CHUNK_ROWS):
                    value, slope = loss_and_slope(single, sizes, values[at : at + CHUNK_ROWS], label[at : at + CHUNK_ROWS])
                    sums[:-1] += slope
                    sums[-1] += value
            yield sums

        total = chunks.mapPartitions(summed).reduce(np.add) / n
        return float(total[-1]), total[:-1]

    few = frame.limit(1)
    first = estimator.copy({estimator.maxIter: 0}).fit(few).weights.toArray()  # MLlib's random start
    found = lbfgs(loss, first, estimator.getMaxIter(), estimator.getTol())
    chunks.unpersist()
    return estimator.copy({estimator.maxIter: 0, estimator.initialWeights: Vectors.dense(found)}).fit(few)
