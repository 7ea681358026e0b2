"""Scores the quality of documents with random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's vector is the sum of
the random vectors of the words around it over the whole corpus, so words
used alike have similar vectors.  A document's features are pooled from
its words' vectors; a two-layer network turns them into a
probability, whose temperature is calibrated on labelled rows that were not
trained on.

Words are hashed to a fixed number of buckets.  The word vectors therefore
have a fixed size, whatever the corpus, and each task contributes one partial
sum of that size at most.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.staging import staged, uniform_sample

#: Words of one bucket share a vector, so there are many.
BUCKETS = 65_536
DIMENSIONS = 32
NONZERO = 2
WINDOW = 2
#: Rows of the vector table that travel together.
SLICE = 256
#: Tasks that share the first addition of each slice.
FIRST_SUMS = 64
#: Most labelled documents that the network is trained on.
SAMPLE_DOCUMENTS = 20_000
HIDDEN = 32
FEATURES = 2 * DIMENSIONS + 3
SEED = 11

# Letters, digits and runs of other marks are words of their own; case counts.
_TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


def buckets(text: str | None) -> np.ndarray:
    """The hashed words of a text, in order."""
    return np.fromiter(map(zlib.crc32, _TOKEN.findall((text or "").encode())), np.int64) % BUCKETS


@functools.lru_cache(maxsize=1)
def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of each bucket's random vector."""
    rng = np.random.default_rng(SEED)
    return rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def context_sums(words: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of the random vectors of its neighbours; the last column counts its words."""
    at, sign = random_vectors()
    total = np.zeros(BUCKETS * DIMENSIONS)
    for step in range(1, WINDOW + 1):
        for word, other in ((words[step:], words[:-step]), (words[:-step], words[step:])):
            for k in range(NONZERO):
                total += np.bincount(word * DIMENSIONS + at[other, k], weights=sign[other, k], minlength=len(total))
    return np.column_stack([total.reshape(BUCKETS, DIMENSIONS), np.bincount(words, minlength=BUCKETS)])


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Unit vectors of the buckets: their own random vector and their context."""
    at, sign = random_vectors()
    own = np.zeros((BUCKETS, DIMENSIONS))
    np.add.at(own, (np.arange(BUCKETS)[:, None], at), sign)
    context = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    context -= (sums[:, :-1].sum(axis=0) / max(sums[:, -1].sum(), 1))  # what all words share says nothing
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    return (unit(own) + unit(context)).astype(np.float32)


def features(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, their number, variety, and how often a word follows itself."""
    words = buckets(text)
    if not len(words):
        return np.zeros(FEATURES, np.float32)
    used, count = np.unique(words, return_counts=True)
    own, weight = vectors[used], (count / len(words)).astype(np.float32)
    mean = weight @ own
    return np.concatenate([mean, np.sqrt(np.maximum(weight @ (own * own) - mean * mean, 0)), [
        np.log1p(len(words)), len(used) / len(words), np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0]]).astype(np.float32)


@dataclass
class Classifier:
    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((x - self.center) / self.scale) @ a + b) @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 1500, batch: int = 256) -> Classifier:
    """A two-layer network (Adam), its temperature fitted on the fifth of the rows it was not trained on."""
    rng = np.random.default_rng(SEED)
    model = Classifier(x.mean(axis=0) if len(x) else 0.0, x.std(axis=0) + 1e-3 if len(x) else 1.0, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    if not len(x):
        return model
    order = rng.permutation(len(x))
    held, rest = order[:len(x) // 5], order[len(x) // 5:]
    z = (x - model.center) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, steps + 1):
        rows = rng.choice(rest, batch)
        a, b, c, d = model.weights
        h = np.tanh(z[rows] @ a + b)
        error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - y[rows]) / batch
        d_h = np.outer(error, c) * (1 - h * h)
        gradients = [z[rows].T @ d_h + 1e-4 * a, d_h.sum(axis=0), h.T @ error, error.sum()]
        for i, (g, (m, v)) in enumerate(zip(gradients, moments)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            model.weights[i] = model.weights[i] - 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (
                np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(x[held]), y[held]
        loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return model


def fit_vectors(documents: DataFrame) -> np.ndarray:
    """Word vectors from every text of ``documents``.

    Each task adds up what it reads and sends one table, in slices.  The slices are added up in two steps, so that no task
    receives those of all others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS + 1))
        for batch in batches:
            texts = [w for w in (buckets(t.as_py()) for t in batch.column(0)) if len(w)]
            if texts:
                total += context_sums(np.concatenate(texts))
        used = [i for i in range(0, BUCKETS, SLICE) if total[i:i + SLICE, -1].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
            [total[i:i + SLICE].astype(np.float32).tobytes() for i in used], pa.binary())], names=["slice", "sums"])

    def add(of: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for key, sums in zip(*(c.to_pylist() for c in batch.columns)):
                    total[key] = total.get(key, 0.0) + np.frombuffer(sums, of).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
                [t.tobytes() for t in total.values()], pa.binary())], names=["slice", "sums"])

        return up

    kind = "slice int, sums binary"
    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, kind)
    first = counted.withColumn("share", F.spark_partition_id() % FIRST_SUMS).repartition("slice", "share").drop("share").mapInArrow(
        add(np.float32), kind)
    parts = first.repartition("slice").mapInArrow(add(np.float64), kind)
    sums = np.zeros((BUCKETS, DIMENSIONS + 1))
    for row in parts.collect():
        sums[row.slice:row.slice + SLICE] = np.frombuffer(row.sums).reshape(SLICE, -1)
    return word_vectors(sums)


def with_features(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(row, features)``: each document's other columns than ``text`` and its features as packed 32-bit floats."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
                            F.col("text").cast("string").alias("text"))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [features(t.as_py(), vectors).tobytes() for t in batch.column(1)], pa.binary())], names=["row", "features"])

    return rows.mapInArrow(pool, f"row {rows.schema['row'].dataType.simpleString()}, features binary")


def fit_classifier(labelled: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Classifier:
    """A classifier for ``labelled (doc_id, features, label)``, from a uniform sample of at most ``most`` rows.

    Without rows, every document scores one half.
    """
    sample = labelled.where("features is not null and label is not null").select("doc_id", "features", F.col("label").cast("double"))
    # With the id in the hash, copies of a text are drawn one by one.
    rows = uniform_sample(sample, F.xxhash64("doc_id", "features", "label"), most, sample.count()).collect()
    x = np.array([np.frombuffer(r.features, np.float32) for r in rows], float).reshape(-1, FEATURES)
    return train(x, np.array([r.label for r in rows]))


def with_scores(pooled: DataFrame, model: Classifier) -> DataFrame:
    """``(row, score)``: the probability that each document is good."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.broadcast_to(model.score(x), len(x)))],
                                             names=["row", "score"])

    return pooled.mapInArrow(score, f"row {pooled.schema['row'].dataType.simpleString()}, score double")


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(row, score)`` for ``documents (doc_id, text, ...)``, learned from ``labels (doc_id, label)``.

    Null and empty texts have features of their own (all zero) and a score like any other.
    """
    pooled = staged(with_features(documents, fit_vectors(documents)), "quality-features")
    known = pooled.join(labels.select("doc_id", "label"), F.col("row.doc_id") == F.col("doc_id"))
    return with_scores(pooled, fit_classifier(known))
