"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 20


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a split that holds at any data size."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """One label for each doc_id: the largest if a document is labelled repeatedly; nulls are left out."""
    named = labels.select("doc_id", F.col(label).alias("label"))
    return named.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> pa.Table:
    """Texts and labels of about ``max_docs`` labelled documents (``text``, ``label``).

    ``labels`` has one row for each doc_id.  Documents are drawn by a hash of
    their id.  Null texts and texts of over ``max_chars`` characters are not
    drawn, so the sample has at most ``max_docs * max_chars`` characters.  It is the
    same, in the same order, however the rows lie in files.
    """
    share = 0.95 * max_docs / max(1, labels.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(SCALE)) < F.lit(int(SCALE * min(1.0, share)) or 1)
    texts = docs.select("doc_id", "text").where(drawn & (F.length("text") <= max_chars))
    labelled = texts.join(labels.where(drawn), "doc_id").orderBy("doc_id", "text").limit(max_docs)
    return labelled.select("text", "label").toArrow()
