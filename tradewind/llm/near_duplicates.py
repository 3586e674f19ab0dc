"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Texts with the same set of five-word shingles form one class.  Each class gets
128 minima: bands of up to four propose partners, and the minima's low four bits,
packed into eight longs, estimate the similarity of a proposed pair.  Pairs
that may reach the threshold are compared exactly.

Groups can be huge, so pairs inside a group are never listed.  Each round,
the members of a bucket are compared with one chosen member; those linked
become one component, and buckets inside one component are done.  In the
others, members of different components are compared: as pairs in small
buckets; in large ones, those outside the bucket's largest component are
compared with all members, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import WHITE, codes_of, mix, pieces, words
from tradewind.llm.storage import saved

SHINGLE = 5
MINIMA, BAND = 128, 4
LONGS = MINIMA * 4 // 64
#: Share of pairs at the threshold that may have no band in common.
MISSED = 1e-5
PIVOT_ROUNDS = 3
#: Buckets of more members are compared in blocks, which yield links and not pairs.
PAIRED_MEMBERS, BLOCK = 32, 300
#: Five standard deviations of the estimate below the threshold of 0.75.
LEAST_ESTIMATE = 0.55
#: Rows of (key, doc_id) that are surely small enough for every executor; more are shuffled.
BROADCAST_ROWS = 2_000_000
_KINDS = np.array([b not in WHITE for b in range(256)], np.uint8)
_rng = np.random.default_rng(2024)
_FACTORS = _rng.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, max(SHINGLE, BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct five-word shingles; a shorter text is one shingle."""
    data = (text or "").encode("utf-8", "replace").lower()
    found = np.concatenate([words(codes_of(p), _KINDS).hashes() for p in pieces(data)])
    if not len(found):
        return found
    size = min(SHINGLE, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total += found[i : len(found) - size + 1 + i] * _PLACES[i]
    return np.unique(mix(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of 128 permutations."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[at : at + 2048, None] * _FACTORS).min(0), out=least)
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, sixteen to a long."""
    nibbles = (least & np.uint64(15)).reshape(LONGS, 16)
    return (nibbles << np.arange(0, 64, 4, dtype=np.uint64)).sum(1, dtype=np.uint64)


def band_size(percent: int) -> int:
    """The most minima a band may have for pairs with a similarity of ``percent`` to meet in one."""
    for size in (BAND, BAND // 2, 1):
        if (1 - (percent / 100) ** size) ** (MINIMA // size) <= MISSED:
            return size
    raise ValueError(f"{MINIMA} minima can't find pairs with a similarity of {percent} percent")


def band_keys(least: np.ndarray, size: int = BAND) -> np.ndarray:
    """A hash of each ``size`` minima in a row, different for every band."""
    bands = least.reshape(-1, size)
    return mix((bands * _PLACES[:size]).sum(1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64))


def _signed(x: list[np.ndarray]) -> np.ndarray:
    return (np.concatenate(x) if x else np.zeros(0, np.uint64)).astype(np.uint64).view(np.int64)


def _lists(x: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)]).astype(np.int32), _signed(x))


def set_key(hashes: np.ndarray) -> np.ndarray:
    """One hash for the whole set."""
    return mix(np.array([mix(hashes + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(hashes))]))


BITS = [f"b{i}" for i in range(LONGS)]


def _sketches(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    nothing = np.zeros(0, np.uint64)
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column(1)]
        least = [minima(s) for s in sets]
        bits = np.stack([packed_bits(x) for x in least]) if least else np.zeros((0, LONGS), np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(_signed([set_key(s) for s in sets])),
                _lists([band_keys(x, band) if len(s) else nothing for x, s in zip(least, sets, strict=True)]),
                *(pa.array(np.ascontiguousarray(bits[:, i]).view(np.int64)) for i in range(LONGS)),
            ],
            ["doc_id", "n_shingles", "key", "bands", *BITS],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(_signed([set_key(s) for s in sets])), _lists(sets)], ["key", "shingles"])


def estimate(left: str, right: str) -> Column:
    """Similarity of two sketches: the share of equal four-bit groups, less those equal by chance."""
    differing = F.lit(0)
    for b in BITS:
        x = F.col(f"{left}.{b}").bitwiseXOR(F.col(f"{right}.{b}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    return (1 - differing / MINIMA - 1 / 16) / (1 - 1 / 16)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): ``node`` and the ``root`` its component shares.

    Every node hooks on to its least neighbour, then the links are redrawn
    between roots, until none is left.  Each pass shrinks the graph by a
    constant factor on average.
    """
    found = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        hooks = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "hooks")
        if found is None:
            found = hooks
        else:
            later = hooks.select(F.col("node").alias("root"), F.col("root").alias("last"))
            found = saved(found.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "roots")
        ends = links.join(hooks.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
        ends = ends.join(hooks.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        links = saved(ends.where("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
        if links.isEmpty():
            return found


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (keys ``a``, ``b``, labels ``la``, ``lb``), those whose full sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("sb"))
    common = pairs.join(left, "a").join(right, "b").select(
        "la", "lb", F.size(F.array_intersect("sa", "sb")).alias("n"), (F.size("sa") + F.size("sb")).alias("sizes")
    )
    return common.where(F.lit(100) * F.col("n") >= F.lit(percent) * (F.col("sizes") - F.col("n")))


def links_between(
    left: list[np.ndarray], left_labels: np.ndarray, right: list[np.ndarray], right_labels: np.ndarray, percent: int
) -> set[tuple[int, int]]:
    """Pairs of different labels that similar enough sets of two blocks link."""
    sizes = np.array([len(x) for x in right])
    values, owners = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    found: set[tuple[int, int]] = set()
    for shingled, label in zip(left, left_labels.tolist(), strict=True):
        if (right_labels == label).all():
            continue
        low, high = np.searchsorted(values, shingled), np.searchsorted(values, shingled, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(owners[at], minlength=len(right))
        close = (100 * common >= percent * (len(shingled) + sizes - common)) & (right_labels != label)
        found.update((min(label, x), max(label, x)) for x in set(right_labels[close].tolist()))
    return found


def dealt_blocks(members: DataFrame) -> DataFrame:
    """A row for each comparison of blocks, ``i`` with ``j``, that a bucket's member takes part in.

    The first blocks hold the members outside the bucket's commonest label and
    meet all blocks.  The others share a label, so they meet only the first.
    """
    labels = members.groupBy("band", "label").agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "label"))
    buckets = labels.groupBy("band").agg(most["label"].alias("common"), most["n"].alias("inside"), F.sum("n").alias("size"))
    outer, inner = (F.ceil(n / BLOCK).cast("int") for n in (F.col("size") - F.col("inside"), F.col("inside")))
    outside, place = F.col("label") != F.col("common"), F.xxhash64("key")
    dealt = members.select("band", "key", "label").join(buckets, "band")
    dealt = dealt.withColumn("block", F.when(outside, F.pmod(place, outer)).otherwise(outer + F.pmod(place, inner)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(outside, outer + inner).otherwise(outer) - 1)))
    return dealt.select("band", "key", "label", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (labels ``a``, ``b``) within large buckets of ``members``: ``band``, ``key`` and ``label``."""

    def compare(group: pa.Table) -> pa.Table:
        labels, block = group["label"].to_numpy(), group["block"].to_numpy()
        every = [x.values.to_numpy() for x in group["shingles"]]
        first, last = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        found: set[tuple[int, int]] = set()
        if i == j or block.min() != block.max():
            few, many = sorted((first, last), key=lambda x: len(set(labels[x].tolist())), reverse=True)
            found = links_between([every[k] for k in few], labels[few], [every[k] for k in many], labels[many], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    full = dealt_blocks(members).join(sets, "key").select("band", "i", "j", "block", "label", "shingles")
    return full.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Components of documents whose shingle sets have a similarity of ``percent`` or more.

    Takes ``doc_id`` (of any type that has an order) and ``text`` of ``docs``;
    other columns are ignored.
    Returns a row for each row: ``doc_id``, ``n_shingles``, ``component_id``
    (the least doc_id linked with it, directly or through others) and ``kept``
    (whether that is its own).  Letters A-Z count as small, words end at ASCII
    white space.  Null, empty and blank texts have no shingles and no links.
    Rows without a doc_id are linked, but never name a component unless all
    of it lacks ids.  A ``percent`` under 9 is refused, as pairs would be missed.
    """
    docs = docs.select("doc_id", "text")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, key long, bands array<long>, " + ", ".join(f"{b} long" for b in BITS)
    band = band_size(percent)
    sketches = saved(docs.mapInArrow(lambda batches: _sketches(batches, band), columns), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))

    rows = sketches.select(F.explode("bands").alias("band"), "key")
    shared = rows.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    members = saved(rows.join(shared.select("band"), "band").distinct().withColumn("label", F.col("key")), "members")

    firsts = saved(classes.join(members.select("key").distinct(), "key"), "firsts")
    ids = firsts.select(F.col("first_id").alias("doc_id")).distinct()
    few = firsts.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(ids) if few else ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    sets = saved(texts.select("text").mapInArrow(_sets, "key long, shingles array<long>"), "sets")
    if sets.count() > firsts.count():  # repeated ids
        sets = saved(sets.dropDuplicates(["key"]), "sets")
    bits = saved(sketches.select("key", *BITS).join(firsts.select("key"), "key", "left_semi").dropDuplicates(["key"]), "bits")

    def likely(pairs: DataFrame) -> DataFrame:
        a, b = (bits.select(F.col("key").alias(k), F.struct(*BITS).alias(f"bits_{k}")) for k in "ab")
        scored = pairs.join(a, "a").join(b, "b").withColumn("estimate", estimate("bits_a", "bits_b"))
        return scored.where(F.col("estimate") >= LEAST_ESTIMATE - (75 - percent) / 100).drop("bits_a", "bits_b")

    def confirmed_links(pairs: DataFrame) -> DataFrame:
        return confirmed(pairs, sets, percent).select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct()

    def merged(members: DataFrame, links: DataFrame) -> DataFrame:
        links = saved(links, "links")
        if links.isEmpty():
            return members
        roots = components(links).withColumnRenamed("node", "label")
        return saved(members.join(roots, "label", "left").select("band", "key", F.coalesce("root", "label").alias("label")), "members")

    def unsettled(members: DataFrame) -> DataFrame:
        size = F.count("*").alias("size")
        chosen = F.min(F.struct(F.xxhash64("key", F.lit(turn)).alias("turn"), "key", "label")).alias("pivot")
        return members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), size, chosen).where("low < high")

    for turn in range(PIVOT_ROUNDS):
        pivots = unsettled(members).select("band", F.col("pivot.key").alias("b"), F.col("pivot.label").alias("lb"))
        pairs = members.join(pivots, "band").where("label != lb").select(F.col("key").alias("a"), F.col("label").alias("la"), "b", "lb").distinct()
        best = likely(pairs).groupBy("a", "la").agg(F.max_by(F.struct("b", "lb"), "estimate").alias("best"))
        members = merged(members, confirmed_links(best.select("a", "la", "best.b", "best.lb")))
    left = saved(members.join(unsettled(members).select("band", "size"), "band"), "unsettled")
    few = left.where(F.col("size") <= PAIRED_MEMBERS)
    a, b = (few.select("band", F.col("key").alias(k), F.col("label").alias(f"l{k}")) for k in "ab")
    rest = likely(a.join(b, "band").where("la < lb").drop("band").distinct())
    large = block_links(left.where(F.col("size") > PAIRED_MEMBERS), sets, percent)
    members = merged(members, confirmed_links(rest).union(large))

    labels = members.select("key", "label").distinct()
    labelled = classes.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    roots = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    owners = saved(labelled.join(roots, "label").select("key", "component_id"), "owners")
    found = sketches.select("doc_id", "n_shingles", "key").join(owners, "key", "left")
    owner = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", owner.alias("component_id"), owner.eqNullSafe(F.col("doc_id")).alias("kept"))
