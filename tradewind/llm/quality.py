"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import codes_of, pieces, words
from tradewind.llm.samples import labelled_sample

BITS = 15
DIMENSIONS = 32
FEATURES = 4 * DIMENSIONS
#: Runs of lower-case letters, capitals, digits and each kind of mark are words of their own.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[list(b" \t\n\r\x0b\x0c")] = 0
_KINDS[[b for b in range(256) if b >= 128 or chr(b).islower()]] = 1
_KINDS[[b for b in range(128) if chr(b).isupper()]] = 2
_KINDS[[b for b in range(128) if chr(b).isdigit()]] = 3


def word_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of a text's words in order, piece by piece."""
    for piece in pieces((text or "").encode("utf-8", "replace")):
        yield (words(codes_of(piece), _KINDS).hashes() >> np.uint64(64 - BITS)).astype(np.int64)


def index_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs for each bucket: its sparse random index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMENSIONS, (2, 1 << BITS)), rng.choice([-1.0, 1.0], (2, 1 << BITS))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, the sum of its neighbours' index vectors over a task's texts."""
    places, signs = index_vectors()
    sums = np.zeros((1 << BITS) * DIMENSIONS)

    def add(waiting: list[np.ndarray]) -> None:
        near = np.concatenate([np.stack([b[:-1], b[1:]]) for b in waiting], 1)
        for word, context in (near, near[::-1]):
            for place, sign in zip(places, signs, strict=True):
                sums[:] += np.bincount(word * DIMENSIONS + place[context], sign[context], len(sums))

    waiting, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            for buckets in word_buckets(text.as_py()):
                if len(buckets) > 1:
                    waiting.append(buckets)
                    size += len(buckets)
                if size > 1 << 20:
                    add(waiting)
                    waiting, size = [], 0
    if waiting:
        add(waiting)
    table = sums.reshape(-1, DIMENSIONS)
    rows = np.flatnonzero(table.any(1))
    columns = [pa.array(rows)] + [pa.array(table[rows, d]) for d in range(DIMENSIONS)]
    yield pa.RecordBatch.from_arrays(columns, ["bucket", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, from the neighbours of every word in every text.

    The result has a fixed size (2**15 rows), whatever the corpus.
    """
    schema = "bucket long, " + ", ".join(f"d{d} double" for d in range(DIMENSIONS))
    sums = docs.select("text").mapInArrow(_neighbour_sums, schema).groupBy("bucket")
    found = sums.agg(*(F.sum(f"d{d}").cast("float").alias(f"d{d}") for d in range(DIMENSIONS))).toArrow()
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)
    vectors[found["bucket"].to_numpy()] = np.stack([found[f"d{d}"].to_numpy() for d in range(DIMENSIONS)], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and spread of a text's word vectors, and how they agree with those one and two words on."""
    sums, count = np.zeros((4, DIMENSIONS)), 0
    for buckets in word_buckets(text):
        v = vectors[buckets]
        sums += [v.sum(0), (v * v).sum(0), (v[1:] * v[:-1]).sum(0), (v[2:] * v[:-2]).sum(0)]
        count += len(buckets)
    mean = sums / max(1, count)
    mean[1] = np.sqrt(np.maximum(mean[1] - mean[0] ** 2, 0))
    return mean.ravel().astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a two-layer network over the pooled, standardised vectors."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh(with_one((x - self.centre) / self.spread) @ self.hidden)
        return with_one(h) @ self.out

    def score(self, text: Column) -> Column:
        """Calibrated probability (``double``) that a whole text is good; null counts as empty."""

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                x = np.array([pooled(self.vectors, t) for t in texts]).reshape(-1, FEATURES)
                yield pd.Series(probability(self.logits(x) / self.temperature))

        return scored(text)


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def train(
    vectors: np.ndarray, x: np.ndarray, good: np.ndarray, units: int = 24, epochs: int = 60, seed: int = 7
) -> QualityModel:
    """Fit the network with Adam; a fifth of the rows is kept back to choose the temperature.

    Without labelled rows every text scores one half.
    """
    rng = np.random.default_rng(seed)
    hidden, out = rng.normal(0, 0.1, (FEATURES + 1, units)), np.zeros(units + 1)
    if not len(x):
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), hidden, out)
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-3, hidden, out)
    z, y = with_one((x - model.centre) / model.spread), good.astype(float)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (hidden, out)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            step += 1
            h = np.tanh(z[rows] @ hidden)
            error = (probability(with_one(h) @ out) - y[rows]) / len(rows)
            back = np.outer(error, out[:-1]) * (1 - h**2)
            slopes = (z[rows].T @ back + 1e-4 * hidden, with_one(h).T @ error + 1e-4 * out)
            for w, g, m in zip((hidden, out), slopes, moments, strict=True):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    if not len(held):
        return model
    logits = model.logits(x[held])

    def loss(t: float) -> float:
        return np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean()

    temperature = float(min(np.geomspace(0.5, 5, 40), key=loss))
    return QualityModel(vectors, model.centre, model.spread, hidden, out, temperature)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8000, max_chars: int = 10_000
) -> QualityModel:
    """Word vectors of all ``docs``; the network learns from a bounded sample of labelled ones.

    ``labels`` has one row for each doc_id: ``doc_id`` and ``label``, 1 for good.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, max_docs, max_chars)
    x = np.array([pooled(vectors, t) for t in sample["text"].to_pylist()]).reshape(-1, FEATURES)
    return train(vectors, x, sample["label"].to_numpy())
