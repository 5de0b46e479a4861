"""A feed-forward classifier trained by all tasks at once.

In every pass each task takes a copy of the weights through its own rows, in small batches with Adam.
The tasks' changes are then averaged, part by part, into the weights of the next pass. So one copy
of the weights in single precision is all that any process but the training tasks has to hold. Weights
and changes travel in half precision, and the averaged changes are fetched one part after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from campanile.session import scratch_path
from campanile.sources.tables import materialize

BATCH_ROWS = 64
LEARNING_RATE = 5e-4
#: A task with fewer rows adds little to a pass but as many weights to average as any other.
ROWS_PER_TASK = 250
PART_VALUES = 1 << 20
_STORED = "part int, layers array<int>, weights binary"


def _layers(weights: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Views of flat weights, one matrix per layer; its last row is the bias."""
    views, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        views.append(weights[at:at + (n_in + 1) * n_out].reshape(n_in + 1, n_out))
        at += (n_in + 1) * n_out
    return views


def _activations(layers: list[np.ndarray], rows: np.ndarray) -> list[np.ndarray]:
    """The input and every layer's output: rectified, and class probabilities at the end."""
    found = [rows]
    for layer in layers[:-1]:
        found.append(np.maximum(found[-1] @ layer[:-1] + layer[-1], 0))
    scores = (found[-1] @ layers[-1][:-1] + layers[-1][-1]).astype(np.float64)
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return [*found, scores / scores.sum(1, keepdims=True)]


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(batch.num_rows, -1)


class _Adam:
    """Takes weights against their gradient, by steps scaled to the gradient's usual size."""

    def __init__(self, layers: list[np.ndarray]):
        self.layers, self.steps = layers, 0
        self.mean, self.square = ([np.zeros_like(w) for w in layers] for _ in range(2))

    def learn(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.steps += 1
        rate = np.float32(LEARNING_RATE * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps))
        *inputs, chance = _activations(self.layers, rows)
        chance[np.arange(len(labels)), labels] -= 1
        error = (chance / len(labels)).astype(np.float32)
        for k in reversed(range(len(self.layers))):
            weights, mean, square = self.layers[k], self.mean[k], self.square[k]
            slope = np.vstack([inputs[k].T @ error, error.sum(0)])
            if k:
                error = (error @ weights[:-1].T) * (inputs[k] > 0)
            mean += np.float32(0.1) * (slope - mean)
            slope *= slope
            square += np.float32(0.001) * (slope - square)
            np.sqrt(square, out=slope)
            slope += np.float32(1e-7)
            np.divide(mean, slope, out=slope)
            slope *= rate
            weights -= slope


@dataclass(frozen=True)
class Network:
    """Layer sizes from the features to the classes, and all weights."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    @staticmethod
    def new(sizes: tuple[int, ...], seed: int) -> Network:
        """Random weights that keep the size of values from layer to layer."""
        weights = np.zeros(sum((a + 1) * b for a, b in zip(sizes, sizes[1:])), np.float32)
        random = np.random.default_rng(seed)
        for layer in _layers(weights, sizes):
            layer[:-1] = random.standard_normal(layer[:-1].shape, np.float32) * np.sqrt(2 / (len(layer) - 1))
        return Network(tuple(sizes), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network as a table, replacing one already at ``path``."""
        sizes, shared = list(self.sizes), spark.sparkContext.broadcast(self.weights)

        def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in batch.column("id").to_pylist()):
                own = shared.value[part * PART_VALUES:(part + 1) * PART_VALUES].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sizes], pa.list_(pa.int32())), pa.array([own])],
                                                 ["part", "layers", "weights"])

        spark.range(-(-len(self.weights) // PART_VALUES)).mapInArrow(stored, _STORED).write.mode("overwrite").parquet(path)
        shared.destroy()

    @staticmethod
    def load(spark: SparkSession, path: str) -> Network:
        parts = spark.read.schema(_STORED).parquet(path).orderBy("part").toArrow()
        return Network(tuple(parts.column("layers")[0].as_py()),
                       np.frombuffer(b"".join(parts.column("weights").to_pylist()), np.float32))

    def transform(self, rows: DataFrame) -> DataFrame:
        """(doc_id, label, probability: vector) for rows with a ``features`` vector."""
        sizes, shared = self.sizes, rows.sparkSession.sparkContext.broadcast(self.weights)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layers = _layers(shared.value, sizes)
            for whole in batches:
                for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                    chances = _activations(layers, _rows(batch))[-1]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(chances))],
                                                     ["doc_id", "label", "probability"])

        scored = rows.select("doc_id", F.col("label").cast("int"), vector_to_array("features", "float32").alias("features")) \
            .mapInArrow(score, "doc_id string, label int, probability array<double>")
        return scored.withColumn("probability", array_to_vector("probability"))


def train(network: Network, rows: DataFrame, passes: int) -> Network:
    """Take ``network`` through all ``rows`` (label, features: vector) ``passes`` times."""
    spark, sizes = rows.sparkSession, network.sizes
    rows = rows.select(F.col("label").cast("int"), vector_to_array("features", "float32").alias("features"))
    tasks = min(max(rows.count() // ROWS_PER_TASK, 2), spark.sparkContext.defaultParallelism)
    # A small table may come in one piece, which a single task would read in every pass.
    rows = materialize(rows.repartition(tasks), scratch_path(spark, "network-rows")).coalesce(tasks)
    weights = network.weights.copy()
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(weights.astype(np.float16))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value.astype(np.float32), 0
            adam, random = _Adam(_layers(own, sizes)), np.random.default_rng(len(own))
            for batch in batches:
                features, labels = _rows(batch), batch.column("label").to_numpy()
                order = random.permutation(len(labels))
                for at in range(0, len(order), BATCH_ROWS):
                    chosen = order[at:at + BATCH_ROWS]
                    adam.learn(features[chosen], labels[chosen])
                seen += len(labels)
            if seen:
                own -= shared.value
                for part, at in enumerate(range(0, len(own), PART_VALUES)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([seen], pa.int64()),
                         pa.array([own[at:at + PART_VALUES].astype(np.float16).tobytes()])], ["part", "seen", "change"])

        def average(table: pa.Table) -> pa.Table:
            seen = table.column("seen").to_numpy()
            total = sum(np.frombuffer(change, np.float16).astype(np.float32) * np.float32(n / seen.sum())
                        for change, n in zip(table.column("change").to_pylist(), seen))
            return pa.table({"part": table.column("part")[:1], "change": [total.astype(np.float16).tobytes()]})

        changes = rows.mapInArrow(learn, "part int, seen long, change binary").groupBy("part").applyInArrow(
            average, "part int, change binary")
        for part, change in changes.toLocalIterator():
            weights[part * PART_VALUES:(part + 1) * PART_VALUES] += np.frombuffer(change, np.float16)
        shared.destroy()
    return Network(sizes, weights)
