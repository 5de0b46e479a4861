"""Text classifiers over averaged hashed subword embeddings.

A document is the average of the embeddings of its hashed byte n-grams (and words, if asked
for), followed by a linear softmax. The model is trained by stochastic gradient descent in
numpy on a bounded number of labelled rows, which reach the driver as n-gram counts, and is
applied to whole texts inside Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campanile.llm.hashing import LOWER_ASCII, WHITE_SPACE, chunks, text_bytes, word_hashes

MAX_TRAINING_ROWS = 5000
_KEEP_CASE = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class Features:
    """What is hashed: byte n-grams of these lengths and runs of these numbers of words."""

    bytes: tuple[int, ...] = (2, 3, 4)
    words: tuple[int, ...] = ()
    fold_case: bool = True
    buckets: int = 1 << 14

    def hashed(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per kind of feature, the buckets in text order and where each text starts."""
        fold = LOWER_ASCII if self.fold_case else _KEEP_CASE
        data, offsets = text_bytes(column)
        data, shift = fold[data].astype(np.uint32), np.uint32(32 - self.buckets.bit_length() + 1)
        for n in self.bytes:
            size = max(len(data) - n + 1, 0)
            code = np.full(size, n, np.uint32)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ data[k:k + size]
            # An n-gram may run on into the next text; the bounds below leave those out.
            ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])
            yield code * np.uint32(0x9E3779B1) >> shift, np.stack([offsets[:-1], ends], 1)
        if self.words:
            hashes, at = word_hashes(column, WHITE_SPACE, fold)
            for n in self.words:
                size = max(len(hashes) - n + 1, 0)
                code = np.zeros(size, np.uint64)
                for k in range(n):
                    code = code * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + size]
                ends = np.maximum(at[1:] - n + 1, at[:-1])
                yield (code * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32) >> shift, \
                    np.stack([at[:-1], ends], 1)


@dataclass(frozen=True)
class TextClassifier:
    """Scores per bucket and label (embedding times output weights), bias and temperature."""

    features: Features
    labels: list
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Calibrated probability of every label for every text; an empty text gets the bias alone."""
        total, count = np.zeros((len(column), len(self.labels))), np.zeros(len(column))
        for buckets, bounds in self.features.hashed(column):
            sums = np.zeros((len(buckets) + 1, len(self.labels)))
            np.cumsum(self.table[buckets], axis=0, dtype=np.float64, out=sums[1:])
            bounds = np.minimum(bounds, len(buckets))
            total += sums[bounds[:, 1]] - sums[bounds[:, 0]]
            count += bounds[:, 1] - bounds[:, 0]
        return softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _bags(rows: DataFrame, features: Features) -> DataFrame:
    """Each text's share of every bucket that it has, as two arrays; at most ``buckets`` long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            kinds = list(features.hashed(part.column("text")))
            found, shares = [], []
            for i in range(part.num_rows):
                own = np.concatenate([b[at[i, 0]:at[i, 1]] for b, at in kinds])
                buckets, counts = np.unique(own, return_counts=True)
                found.append(buckets.astype(np.int32))
                shares.append((counts / max(len(own), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                ["label", "buckets", "shares"])
    kind = rows.schema["label"].dataType.simpleString()
    return rows.select("text", "label").mapInArrow(run, f"label {kind}, buckets array<int>, shares array<float>")


def train(docs: DataFrame, labels: DataFrame, features: Features, max_rows: int = MAX_TRAINING_ROWS,
          size: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 11) -> TextClassifier:
    """Fit a classifier to texts (doc_id, text) with labels (doc_id, label).

    At most ``max_rows`` labels are used, those with the smallest hashes of their doc_id, so the
    choice does not depend on partitioning; only their texts are read. A fifth of them is held
    back to set the temperature at which the probabilities fit best. Rows without a label or a
    doc_id are not learnt from; with several labels for one doc_id, the smallest counts. Without any
    labelled row, the classifier knows only the label None.
    """
    chosen = (labels.where("label is not null and doc_id is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows).groupBy("doc_id").agg(F.min("label").alias("label")))
    # At most max_rows small rows.
    bags = _bags(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), features).toArrow()
    names = bags.column("label").to_pylist()
    labels = sorted(set(names))
    if not labels:
        return TextClassifier(features, [None], np.zeros((features.buckets, 1), np.float32), np.zeros(1, np.float32))
    target = np.array([labels.index(x) for x in names])
    # Flat Arrow buffers, one slice per text: as Python lists they would take ten times the memory.
    buckets, shares = ([piece.values.to_numpy()[a:b] for piece in bags.column(name).chunks
                        for a, b in zip(piece.offsets.to_pylist(), piece.offsets.to_pylist()[1:])]
                       for name in ("buckets", "shares"))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / np.sqrt(size), (features.buckets, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(labels)), np.float32), np.zeros(len(labels), np.float32)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), features.buckets), np.float32)
        for i, k in enumerate(chosen):
            x[i, buckets[k]] = shares[k]
        return x

    held = np.arange(len(target)) % 5 == 4
    own = np.flatnonzero(~held)
    scale = float(np.sqrt(features.buckets)) / 4
    steps = epochs * max(1, -(-len(own) // 32))
    step = 0
    for _ in range(epochs):
        random.shuffle(own)
        for start in range(0, len(own), 32):
            chosen = own[start:start + 32]
            x = dense(chosen)
            hidden = scale * (x @ vectors)
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error *= rate * (1 - step / steps) / len(chosen)
            back = error @ weights.T
            weights -= hidden.T @ error
            bias -= error.sum(0)
            used = np.flatnonzero(x.any(0))
            vectors[used] -= scale * (x[:, used].T @ back)
            step += 1
    table = (scale * vectors @ weights).astype(np.float32)
    temperature = 1.0
    if held.any():
        tested = np.flatnonzero(held)
        logits = np.stack([shares[k] @ table[buckets[k]] for k in tested]) + bias
        fits = {t: -np.log(softmax(logits / t)[np.arange(len(tested)), target[tested]] + 1e-12).mean()
                for t in np.geomspace(0.25, 8, 31)}
        temperature = float(min(fits, key=fits.get))
    return TextClassifier(features, labels, table, bias, temperature)
