"""Merkle manifests against a plain tree; records are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradewind.llm import merkle


def H(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and each leaf's neighbours upwards as (digest, whether it comes first)."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, at):
            if i ^ 1 < len(leaves):
                path.append((leaves[i ^ 1], i % 2 == 1))
            else:
                path.append(("", False))
        leaves = [H("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
        at = [i // 2 for i in at]
    return leaves[0], paths


def expected(rows):
    parts = defaultdict(list)
    for part, key, digest, found in rows:
        parts[part].append((key is not None, key, digest, found))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([r[2] for r in sorted(parts[p])]) for p in names}
    root, above = tree([trees[p][0] for p in names])
    result = []
    for name, upper in zip(names, above):
        subroot, paths = trees[name]
        for (_, key, digest, found), path in zip(sorted(parts[name]), paths):
            for other, first in path + upper:
                found = H(other + found if first else found + other)
            proof = H("".join(d for d, _ in path + upper))
            result.append((key, digest, subroot, root, proof, found, found == root))
    return sorted(result, key=str)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_matches_a_plain_tree(spark, levels):
    sizes = {"en": 37, None: 3, "é": 1, "de": 8, "fr": 2, "": 5}
    rows = [(p, i, H(f"{p} {i}"), H(f"{p} {i}" + "!" * (i % 7 == 0))) for p, n in sizes.items() for i in range(n)]
    rows += [("en", 5, H("again"), H("again")), ("en", None, H("nameless"), H("nameless"))]
    records = spark.createDataFrame(rows, "part string, key long, digest string, found string").repartition(5)
    got = merkle.verify_records(records, levels)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_lone_record_and_none(spark):
    schema = "part string, key long, digest string, found string"
    assert merkle.verify_records(spark.createDataFrame([], schema)).collect() == []
    one = merkle.verify_records(spark.createDataFrame([(None, 1, H("a"), H("b"))], schema)).first()
    assert (one.leaf, one.subroot, one.root, one.proof_sha256, one.folded_root, one.verified) == (H("a"), H("a"), H("a"), H(""), H("b"), False)


def test_record_digest_counts_bytes(spark):
    row = spark.createDataFrame([(1, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(merkle.record_digest(*[F.col(c) for c in "abcd"])).first()[0] == H("1:12:é-0:")
