"""Queries over a small folder of tables against plain Python versions, column types included."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from tradewind.llm import bpe, queries, shards

WORDS = [f"w{i}" for i in range(300)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up texts: passages of test items, near and exact copies, short, empty and missing ones."""
    rng, path = random.Random(8), tempfile.mkdtemp(prefix="tw-queries-")
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (30, 12, 10, 3, 0)] + [None]
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [f"{texts[i]} {items[i % 4].upper()} end" for i in range(8)]  # passages in other case
    texts += [texts[i] for i in range(5)] + [f"{texts[i]} more" for i in range(20)] + ["", None, "ONE", "one", "  \t", "ein Süßes Wort 🙂"]
    write(spark, path, "documents", [(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    write(spark, path, "benchmark", [(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    return path


def texts_of(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_benchmark_leaks(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = word.findall(lower(item.text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item.item_id)
    want = {}
    for doc_id, text in texts_of(spark, folder).items():
        words, hit, items = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    found = queries.benchmark_leaks(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "bigint", "string", "boolean"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want and sum(w[4] for w in want.values()) >= 8


def test_duplicate_groups(spark, folder):
    sets = {}
    for doc_id, text in texts_of(spark, folder).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = queries.duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "boolean"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert max(Counter(group.values()).values()) > 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs rank files")
def test_token_round_trip(spark, folder):
    import tiktoken

    ranks = bpe.parse_ranks(bpe.read_ranks(queries.tokenizer_dir()))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for doc_id, text in texts_of(spark, folder).items():
        ids = plain.encode_ordinary(text or "")
        want[doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))
    found = queries.token_round_trip(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "string", "string"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_shards_stay_when_documents_arrive(spark):
    folder, rng = tempfile.mkdtemp(prefix="tw-shards-"), random.Random(1)
    rows = [(i, "é" * rng.randint(0, 40) if i % 50 else None, "x") for i in range(24000)]
    shard_of = []
    for count in (20000, 24000):
        write(spark, folder, "documents", rows[:count], "doc_id long, text string, place string")
        found = queries.document_shards(spark, folder)
        assert dict(found.dtypes)["slot"] == dict(found.dtypes)["size"] == "bigint"
        got, sizes, places = found.collect(), Counter(), defaultdict(list)
        for r in got:
            data = (rows[r.doc_id][1] or "").encode()
            assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
            sizes[r.shard] += r.size
            places[r.shard].append(r.slot)
        assert len(got) == count and set(sizes) == set(range(8))
        assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 8
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
        shard_of.append({r.virtual_slot: r.shard for r in got})
    before, after = shard_of
    assert sum(after[s] != shard for s, shard in before.items()) < 0.05 * shards.SLOTS


def test_slot_map_of_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="tw-shards-")
    write(spark, folder, "documents", [], "doc_id long, text string")
    assert queries.document_shards(spark, folder).isEmpty()
