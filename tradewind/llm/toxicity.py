"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import codes_of, pieces, words
from tradewind.llm.samples import labelled_sample

BITS = 18
#: A word counts whole and by its first bytes, so that unseen endings of a known stem are recognised.
STEMS = (None, 4, 5, 6)
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)], np.uint8)
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one piece of lower-case text: hash buckets of the words that each sentence
    has (a row each, repeats counted once), their sentence numbers, and the
    sentences' bounds (one more than sentences)."""
    codes = codes_of(data)
    found = words(codes, _LETTERS)
    buckets = np.stack([found.hashes(n) >> np.uint64(64 - BITS) for n in STEMS], 1).astype(np.int64)
    ends = np.flatnonzero(_ENDS[codes]) + 1
    bounds = np.unique(np.concatenate([[0], ends, [len(codes)]]))
    sentence = np.searchsorted(bounds, found.starts, "right") - 1
    _, once = np.unique(sentence << BITS | buckets[:, 0], return_index=True)
    return buckets[once].astype(np.int32), sentence[once].astype(np.int32), bounds


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus the sum of its words' weights."""

    weights: np.ndarray
    bias: float
    threshold: float = 0.7

    def judge(self, text: str | None) -> tuple[float, list[str]]:
        """Noisy-or of the sentences' probabilities, and the sentences likelier toxic than not."""
        clean, offending = 0.0, []
        for piece in pieces((text or "").encode("utf-8", "replace")):
            buckets, sentence, bounds = sentence_features(piece.lower())
            own = np.bincount(sentence, self.weights[buckets].sum(1), len(bounds) - 1)
            # a sentence without words says nothing
            p = sigmoid(self.bias + own) * (np.bincount(sentence, minlength=len(own)) > 0)
            clean += np.log1p(-np.minimum(p, 1 - 1e-15)).sum()
            offending += [piece[bounds[i] : bounds[i + 1]].decode("utf-8", "replace").strip() for i in np.flatnonzero(p >= 0.5)]
        return float(-np.expm1(clean)), offending

    def score(self, text: Column) -> Column:
        """``struct<score, toxic, offending>`` of each whole text.

        ``toxic`` is true from ``threshold`` on; ``offending`` lists the
        sentences behind it.  Null and empty texts score 0.
        """

        @F.pandas_udf("score double, toxic boolean, offending array<string>")
        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = [self.judge(t) for t in texts]
                yield pd.DataFrame({
                    "score": [s for s, _ in rows],
                    "toxic": [s >= self.threshold for s, _ in rows],
                    "offending": [o for _, o in rows],
                })

        return judged(text)


def train(
    texts: list[str], toxic: list[int], epochs: int = 15, batch: int = 32, rate: float = 0.6, seed: int = 7
) -> ToxicityModel:
    """Fit word weights so that the noisy-or over sentences matches the document labels.

    Weights never go below zero: harmless words can't outweigh an insult, however
    long its sentence.  The low bias keeps thousands of harmless sentences harmless.
    A fifth of the documents is kept back to calibrate the sentences' logits.
    """
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(1 << BITS), -10.0
    if not texts:
        return ToxicityModel(weights.astype(np.float32), bias)
    bags = [sentence_features(t.lower().encode("utf-8", "replace")) for t in texts]
    y = np.array(toxic, float)
    seen = np.full(1 << BITS, 1e-3)
    order = rng.permutation(len(bags))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            first = np.cumsum([0, *(len(bags[i][2]) for i in rows)])
            buckets = np.concatenate([bags[i][0] for i in rows])
            sentence = np.concatenate([bags[i][1] + f for i, f in zip(rows, first, strict=False)])
            doc = np.repeat(np.arange(len(rows)), np.diff(first))
            filled = np.bincount(sentence, minlength=first[-1]) > 0
            p = sigmoid(bias + np.bincount(sentence, weights[buckets].sum(1), first[-1])) * filled
            any_toxic = np.maximum(-np.expm1(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(rows))), 1e-6)
            pull = p * (1 - y[rows][doc] / any_toxic[doc])  # of the log loss, by each sentence's logit
            slope = np.bincount(buckets.ravel(), np.repeat(pull[sentence], buckets.shape[1]), 1 << BITS)
            slope += 1e-4 * weights * (slope != 0)
            seen += slope**2
            weights = np.maximum(weights - rate * slope / np.sqrt(seen), 0)

    sums = [np.bincount(s, weights[b].sum(1), len(e) - 1) for b, s, e in (bags[i] for i in held)]

    def loss(scale: float, shift: float) -> float:
        clean = np.array([-np.logaddexp(0, scale * (bias + x) + shift).sum() for x in sums])
        p = np.clip(-np.expm1(clean), 1e-6, 1 - 1e-6)
        return -np.log(np.where(y[held] > 0, p, 1 - p)).mean()

    scale, shift = 1.0, 0.0
    if 0 < y[held].sum() < len(held):
        grid = [(a, b) for a in (1.0, 1.5, 2.0, 3.0) for b in np.arange(-2.0, 10.0, 1.0)]
        scale, shift = min(grid, key=lambda x: loss(*x))
    return ToxicityModel((scale * weights).astype(np.float32), scale * bias + shift)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_chars: int = 10_000
) -> ToxicityModel:
    """Learn from a bounded sample of ``docs`` and their ``labels`` (``doc_id``, ``label`` 0 or 1)."""
    sample = labelled_sample(docs, labels, max_docs, max_chars)
    return train(sample["text"].to_pylist(), sample["label"].to_pylist())
