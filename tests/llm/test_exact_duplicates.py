"""Exact duplicates against plain Python; all texts are made up."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tradewind.llm.exact_duplicates import exact_duplicates

TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\x0b\x0cb", "a b", " a b", "A b", "é" * 9, "x " * 50_000, "x\r\n" * 50_000]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(str(i), str(keep), len(ids), i == keep, digest) for i in ids]
    return sorted(found)


def found(df):
    assert df.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")]
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in df.collect())


def test_matches_plain_grouping(spark):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(7, "a b"), (7, "a b"), (None, "a b"), (None, "nameless"), (None, "nameless")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hash string, group_size long")
    assert found(exact_duplicates(docs.repartition(3))) == expected(rows)


def test_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr("tradewind.llm.exact_duplicates.LARGE", 4)
    rows = [(i, "common" if i % 3 else f"pair {i // 6}") for i in range(300)]
    assert found(exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_colliding_hashes_keep_texts_apart(spark):
    rows = [(i, t) for i, t in enumerate(["ab", "cd", "ab", "e", "f g", "f\tg", "cd"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(exact_duplicates(docs, lambda text: F.length(text).cast("string").cast("binary"))) == expected(rows)


def test_no_rows(spark):
    assert found(exact_duplicates(spark.createDataFrame([], "doc_id long, text string"))) == []
