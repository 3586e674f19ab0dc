"""Prefix tries against a plain dictionary of openings; all conversations are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tradewind.llm import prefix_trie as pt


def expected(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    own = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    rows = []
    for p, m in members.items():
        below = [q for q in members if q[: len(p)] == p]
        inner = {q[:-1] for q in below if len(q) > len(p)}
        digest = sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()
        parent = min(members[p[:-1]]) if p else None
        rows.append((min(m), len(p), parent, len(m), sum(len(q) == len(p) + 1 for q in below), len(set(below) - inner), sum(own[q] for q in below), digest))
    return sorted(rows, key=str)


def made_up(rng, count):
    texts = ["hi", "é?", "", "tell me more", "x" * 50]
    found = {rng.randrange(10**6): [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([1, 1, 2, 3, 5, 8]))] for _ in range(count)}
    found |= {2_000_000 + i * 40_000: [("u", "hi"), ("a", "hello"), ("u", "bye")] for i in range(count // 2)}  # one conversation, many times
    return found | {3: [("u", "long")] * 300, 5: [("u", "long")] * 299 + [("u", "end")]}


def as_rows(conversations):
    return [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(("shard_turns", "merged_paths"), [(200_000, 10_000), (100, 10_000), (60, 9)])
def test_matches_plain_openings(spark, shard_turns, merged_paths):
    conversations = made_up(random.Random(shard_turns), 150)
    turns = spark.createDataFrame(as_rows(conversations), SCHEMA).repartition(3)
    got = pt.prefix_trie(pt.conversation_paths(turns), shard_turns, merged_paths)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "u", "first"), (2, 7, "", ""), (None, 0, "u", "x")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", path string")
    got = pt.prefix_trie(pt.conversation_paths(turns)).collect()
    start, empty = ("u", "first"), ("", "")
    assert sorted(map(tuple, got), key=str) == expected({1: [start, empty, empty], 2: [start, empty]})


def test_conversations_without_turns_and_none(spark):
    schema = pt.conversation_paths(spark.createDataFrame([], SCHEMA)).schema
    assert pt.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    got = pt.prefix_trie(spark.createDataFrame([(4, []), (2, [])], schema))
    assert list(map(tuple, got.collect())) == expected({4: [], 2: []})


def test_closing_parentheses():
    rng, bits, open_ = random.Random(1), [1], 1
    while open_:
        grow = rng.random() < (0.6 if len(bits) < 3000 else 0.2)
        bits.append(int(grow))
        open_ += 1 if grow else -1
    stack, pairs = [], {}
    for i, b in enumerate(bits):
        if b:
            stack.append(i)
        else:
            pairs[stack.pop()] = i
    tree = pt.Parentheses(np.array(bits))
    assert dict(zip(tree.opens.tolist(), tree.find_close().tolist())) == pairs
