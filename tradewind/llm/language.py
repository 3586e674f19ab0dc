"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import PIECE, codes_of
from tradewind.llm.samples import labelled_sample

UNDETERMINED = "und"
BITS = 15
ORDERS = (2, 3, 4)
#: Letters stay (all bytes of non-ASCII characters count as letters), the rest separates words.
_CODES = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint32)


def subwords(data: bytes) -> np.ndarray:
    """Hash buckets of the 2- to 4-byte subwords of lower-case UTF-8 text, word ends included."""
    codes = _CODES[codes_of(b" " + data + b" ")]
    letter = codes != 32
    letter[1:] |= letter[:-1].copy()  # one separator stays after each word
    codes = codes[letter]
    found, gram = [np.zeros(0, np.uint32)], codes
    for order in range(2, max(ORDERS) + 1):
        if len(gram) < 2:
            break
        gram = gram[:-1] * np.uint32(0x01000193) ^ codes[order - 1 :]
        if order in ORDERS:
            found.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(found)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each subword's share of every language's logit, already multiplied out."""

    names: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        data, total, count = text.lower().encode("utf-8", "replace"), np.zeros(len(self.names)), 0
        for at in range(0, len(data), PIECE):
            found = subwords(data[at : at + PIECE])
            total += self.table[found].sum(0, dtype=np.float64)
            count += len(found)
        return softmax((total / max(1, count) + self.bias) / self.temperature)

    def identify(self, text: Column) -> Column:
        """``struct<lang, score, accepted>`` of each whole text.

        Null texts and texts without letters are ``und`` with score 0 and not
        accepted.  Others get the likeliest learned language and its
        probability; they are accepted from ``least_score`` on.  A model that
        learned no language calls everything ``und`` and accepts it.
        """

        @F.pandas_udf("lang string, score double, accepted boolean")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for t in texts:
                    if not self.names or not has_letters(t):
                        rows.append((UNDETERMINED, 0.0, not self.names))
                        continue
                    p = self.probabilities(t)
                    best = int(p.argmax())
                    rows.append((self.names[best], float(p[best]), bool(p[best] >= self.least_score)))
                yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

        return found(text)


def _bags(examples: list[np.ndarray]) -> np.ndarray:
    """Each example's share of every bucket: multiplied with the embeddings, their average."""
    bags = np.zeros((len(examples), 1 << BITS), np.float32)
    for bag, x in zip(bags, examples, strict=True):
        bag[:] = np.bincount(x, minlength=1 << BITS) / max(1, len(x))
    return bags


def train(
    texts: list[str],
    langs: list[str],
    dimensions: int = 16,
    epochs: int = 8,
    rate: float = 20.0,
    batch: int = 64,
    rejected_share: float = 0.001,
    seed: int = 7,
) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent.

    Each step sees fragments of random length, so that short texts are learned
    as well as long ones.  A fifth of the texts is kept back to choose the
    temperature, and the score below which at most ``rejected_share`` of texts
    in a learned language fall.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    y = np.array([names.index(x) for x in langs])
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    order = rng.permutation(len(data))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]

    def fragment(d: bytes) -> np.ndarray:
        size = min(len(d), int(np.exp(rng.uniform(np.log(12), np.log(3000)))))
        at = int(rng.integers(0, len(d) - size + 1))
        return subwords(d[at : at + size])

    emb = rng.uniform(-1, 1, (1 << BITS, dimensions)).astype(np.float32) / dimensions
    out, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps = [used[i : i + batch] for _ in range(epochs) for i in range(0, len(used), batch)]
    for n, rows in enumerate(steps):
        x = _bags([fragment(data[i]) for i in rows])
        hidden = x @ emb
        error = softmax(hidden @ out + bias)
        error[np.arange(len(rows)), y[rows]] -= 1
        error *= (1 - n / len(steps)) / len(rows)
        back = error @ out.T
        out -= rate * 0.2 * hidden.T @ error
        bias -= 0.1 * error.sum(0)
        emb -= rate * 10 * x.T @ back
    table = emb @ out
    if not len(held):
        return LanguageModel(names, table, bias)
    held = np.tile(held, 3)
    parts = [held[i : i + batch] for i in range(0, len(held), batch)]
    z = np.concatenate([_bags([fragment(data[i]) for i in rows]) @ table + bias for rows in parts])
    truth = y[held]

    def loss(t: float) -> float:
        return -np.log(softmax(z / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    model = LanguageModel(names, table, bias, temperature)
    scores = [model.probabilities(texts[i]).max() for i in set(held.tolist()) if has_letters(texts[i])]
    least = min(0.5, float(np.quantile(scores, rejected_share))) if scores else 0.0
    return LanguageModel(names, table, bias, temperature, least)


def fit_language_model(docs: DataFrame, max_docs: int = 3000, max_chars: int = 20_000) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``) from a bounded sample."""
    labels = docs.where("lang is not null").groupBy("doc_id").agg(F.max("lang").alias("label"))
    sample = labelled_sample(docs, labels, max_docs, max_chars)
    return train(sample["text"].to_pylist(), sample["label"].to_pylist())
