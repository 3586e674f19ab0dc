"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Distinct conversations are dealt to shards in the order of their turns, so each shard
holds a run of neighbouring branches.  A shard writes its part of the trie as balanced
parentheses; block minima of the excess find a node's closing parenthesis, which
delimits its subtree, and running sums over that range give the subtree's figures.
Only a shard's first and last path can go on in its neighbours.  These spines are
merged in the same way, with what hangs off them already summed up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import saved

#: Turns a shard holds, about, and paths that one task merges.
SHARD_TURNS, MERGED_PATHS = 200_000, 10_000
#: Conversation ids are written out in ranges of so many.
ID_RANGE = 1 << 16
EXCESS_BLOCK = 256
DIGEST = 16
_NONE = np.iinfo(np.int64).max

_FIGURE = pa.struct([*((n, pa.int64()) for n in ("depth", "n", "least", "children", "leaves", "saved")), ("ends", pa.string())])
_PATHS = pa.schema([("key", pa.binary()), ("sizes", pa.list_(pa.int64())), ("figures", pa.list_(_FIGURE))])
_NODES = pa.schema([
    *((n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")),
    ("ends_sha256", pa.string()), ("name", pa.binary()), ("parent_name", pa.binary()),
])
PATH = "key binary, sizes array<long>, figures array<struct<depth:long,n:long,least:long,children:long,leaves:long,saved:long,ends:string>>"
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
    "ends_sha256 string, name binary, parent_name binary"
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, a digest and the text's UTF-8 bytes for each turn, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null turns come first,
    equal ones in the order of their digests; a null role or text is empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    paths = turns.select("conv_id", step.alias("step")).groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("path"))
    return paths.withColumn("path", F.transform("path", lambda s: s.dropFields("turn")))


class Parentheses:
    """A tree in preorder as balanced parentheses (1 opens, 0 closes)."""

    def __init__(self, bits: np.ndarray) -> None:
        self.opens = np.flatnonzero(bits)
        self.before = np.concatenate([[0], np.cumsum(bits)])  # opening ones
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.lows = np.minimum.reduceat(self.excess, np.arange(0, len(bits), EXCESS_BLOCK))
        self.is_leaf = bits[self.opens + 1] == 0

    def find_close(self) -> np.ndarray:
        """Where each node closes: the next place whose excess is below that of its opening."""
        wanted, at = self.excess[self.opens] - 1, self.opens + 1

        def scan(left: np.ndarray) -> np.ndarray:
            """Go on to the place or to the block's end; return those that reach the end."""
            ended = []
            while len(left := left[self.excess[at[left]] > wanted[left]]):
                at[left] += 1
                over = at[left] % EXCESS_BLOCK == 0
                ended.append(left[over])
                left = left[~over]
            return np.concatenate(ended) if ended else left

        left = far = scan(np.arange(len(at)))
        while len(left := left[self.lows[at[left] // EXCESS_BLOCK] > wanted[left]]):
            at[left] += EXCESS_BLOCK
        scan(far)
        return at

    def subtree_ends(self) -> np.ndarray:
        """For each node, the number of the first node after its subtree."""
        return self.before[self.find_close()]


def _ranged(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node's subtree."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[ends] - sums[:-1]


def _names(key: bytes) -> list[bytes]:
    """Digests that name the nodes along a path, from the root on."""
    running, found = md5(), []
    for at in range(0, len(key) + 1, DIGEST):
        found.append(running.digest())
        running.update(key[at : at + DIGEST])
    return found


def merge_paths(paths: pa.Table, last: bool, merged: bool) -> tuple[pa.Table, pa.Table]:
    """The trie of sorted ``paths``: finished nodes, and the spines that neighbours may share.

    ``last`` says that there are no neighbours, ``merged`` that the paths are spines of shards.
    """
    keys = paths["key"].to_pylist()
    length = np.array([len(k) // DIGEST for k in keys]) + 1  # with the root
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(keys)), length)
    depth = np.arange(len(row)) - start[row]
    turns = depth > 0
    digest, size = np.zeros((len(row), 2), np.uint64), np.zeros(len(row), np.int64)
    digest[turns] = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    size[turns] = paths["sizes"].combine_chunks().flatten().to_numpy()

    # a path leaves the one before it at their first difference; what follows is new
    twin = start[row - 1] + depth
    same = (row > 0) & (depth < length[row - 1])
    same[same] = (digest[same] == digest[twin[same]]).all(1)
    first_new = np.minimum.reduceat(np.where(same, length[row], depth), start)
    new = depth >= first_new[row]
    n = int(new.sum())
    by_depth = np.argsort(depth, kind="stable")
    level = depth[by_depth] * (n + 1)
    node = np.empty(len(row), np.int64)
    node[by_depth] = np.maximum.accumulate(level + np.where(new, np.cumsum(new), 0)[by_depth]) - level - 1

    figures = paths["figures"].combine_chunks()
    given = dict(zip((f.name for f in figures.type.value_type), figures.flatten().flatten(), strict=True))
    at = node[start[np.repeat(np.arange(len(keys)), figures.value_lengths().to_numpy())] + given["depth"].to_numpy()]
    own = {}
    for name in ("n", "children", "leaves", "saved"):
        own[name] = np.zeros(n, np.int64)
        np.add.at(own[name], at, given[name].to_numpy())
    least = np.full(n, _NONE)
    np.minimum.at(least, at, given["least"].to_numpy())
    ended = np.flatnonzero(given["ends"].is_valid().to_numpy(zero_copy_only=False))
    ends_at = np.full(n, -1)
    ends_at[at[ended]] = ended
    ends = given["ends"].take(pa.array(ends_at, mask=ends_at < 0))

    closed = np.concatenate([[0], length[:-1] - first_new[1:]])
    bits = np.repeat(np.tile([0, 1], len(keys)), np.stack([closed, length - first_new], 1).ravel())
    tree = Parentheses(np.concatenate([bits, np.zeros(length[-1], int)]))
    stop = tree.subtree_ends()
    node_depth, node_size = depth[new], size[new]
    parent = np.concatenate([[-1], node[np.flatnonzero(new)[1:] - 1]])
    for children in reversed(np.split(by_depth[new[by_depth]], np.cumsum(np.bincount(node_depth))[:-1])[1:]):
        np.minimum.at(least, parent[node[children]], least[node[children]])
    count = _ranged(own["n"], stop)
    leaves = _ranged(own["leaves"] + (tree.is_leaf & (own["children"] == 0)), stop)
    gain = _ranged(own["saved"] + (count - 1) * node_size, stop)
    children = own["children"] + np.bincount(parent[1:], minlength=n)

    spine = np.zeros(n, bool)
    ends_of_shard = [] if last else sorted({0, len(keys) - 1})
    for r in ends_of_shard:
        spine[node[start[r] : start[r] + length[r]]] = True
    names: list[bytes | None] = [None] * n
    for r in range(len(keys)) if merged else ends_of_shard:
        for k, name in enumerate(_names(keys[r])):
            names[node[start[r] + k]] = name
    done = np.flatnonzero(~spine)
    above = parent[done]
    waits = (above >= 0) & spine[above]
    nodes = pa.table(
        {
            "conv_id": least[done],
            "depth": node_depth[done],
            "parent_conv_id": pa.array(least[above], mask=waits | (above < 0)),
            "n_convs": count[done],
            "n_children": children[done],
            "n_leaves": leaves[done],
            "saved": gain[done],
            "ends_sha256": ends.take(pa.array(done)),
            "name": pa.array([names[i] for i in done], pa.binary()),
            "parent_name": pa.array([names[i] if w else None for i, w in zip(above, waits, strict=True)], pa.binary()),
        }
    )

    hanging, under = done[waits], above[waits]
    for name, total in (("n", count), ("leaves", leaves), ("saved", gain), ("children", np.ones(n, np.int64))):
        np.add.at(own[name], under, total[hanging])
    texts, shown, left = ends.to_pylist(), set(), []
    for r in ends_of_shard:
        path = [int(i) for i in node[start[r] : start[r] + length[r]]]
        figures = [
            {"depth": k, "least": int(least[i]), "ends": texts[i], **{name: int(own[name][i]) for name in own}}
            for k, i in enumerate(path)
            if i not in shown
        ]
        shown.update(path)
        left.append({"key": keys[r], "sizes": size[start[r] + 1 : start[r] + length[r]].tolist(), "figures": figures})
    return nodes, pa.Table.from_pylist(left, _PATHS)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """A row for each different path, with the digest of the ids of the conversations that take it.

    Ids are written out by ranges, in which a path has a bounded number, and one after another hashed.
    """
    key = F.unhex(F.array_join(F.transform("path.digest", F.hex), ""))
    keyed = paths.select("conv_id", key.alias("key"), F.col("path.size").alias("sizes"))
    part = F.floor(F.col("conv_id") / ID_RANGE)
    parts = keyed.groupBy("key", part.alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("sizes").alias("sizes"))
    parts = parts.select("key", "part", "sizes", F.array_join("ids", ",").alias("ids"), F.size("ids").alias("n"), F.col("ids")[0].alias("least"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        path, figures, digest = None, {}, sha256()

        def finish() -> list[dict]:
            return [] if path is None else [{**path, "figures": [{**figures, "ends": digest.hexdigest()}]}]

        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if path is None or r["key"] != path["key"]:
                    found += finish()
                    path, digest = {"key": r["key"], "sizes": r["sizes"]}, sha256()
                    figures = {"depth": len(r["sizes"]), "n": 0, "least": r["least"], "children": 0, "leaves": 0, "saved": 0}
                else:
                    digest.update(b",")
                figures["n"] += r["n"]
                digest.update(r["ids"].encode())
            yield pa.RecordBatch.from_pylist(found, _PATHS)
        yield pa.RecordBatch.from_pylist(finish(), _PATHS)

    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(joined, PATH)


def shard_builder(last: bool, merged: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if filled := [b for b in batches if b.num_rows]:
            for table in merge_paths(pa.Table.from_batches(filled), last, merged):
                wanted = pa.schema([*_NODES, *_PATHS])
                columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(table.num_rows, f.type) for f in wanted]
                yield from pa.table(columns, schema=wanted).to_batches(10_000)

    return build


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS, merged_paths: int = MERGED_PATHS) -> DataFrame:
    """A row for each distinct opening of the conversations in ``paths`` (see ``conversation_paths``).

    The root is the empty opening.  Returns ``conv_id`` (the least that starts so),
    ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (of the subtree), ``saved`` (bytes of text in the subtree that need storing
    once instead of for each conversation) and ``ends_sha256`` (of the ids of conversations
    that end here, ascending and comma-joined).  ``conv_id`` is unique in ``paths``; rows
    without one, or without a path, are left out.  A conversation's digests are held together.
    """
    left = saved(distinct_paths(paths.where("conv_id is not null and path is not null")), "paths")
    turns = left.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards, found = turns // shard_turns + 1, []
    while True:
        last = shards == 1
        dealt = left.coalesce(1) if last else left.repartitionByRange(shards, "key")
        built = saved(dealt.sortWithinPartitions("key").mapInArrow(shard_builder(last, bool(found)), f"{NODE}, {PATH}"), "trie")
        found.append(built.where("depth is not null").drop("key", "sizes", "figures"))
        if last:
            break
        left = built.where("depth is null").select("key", "sizes", "figures")
        shards = left.count() // merged_paths + 1
    nodes = reduce(DataFrame.unionByName, found)
    if found[1:]:  # nodes under a spine learn its least conversation
        spines = reduce(DataFrame.unionByName, found[1:]).select(F.col("name").alias("parent_name"), F.col("conv_id").alias("spine_id"))
        nodes = nodes.join(spines, "parent_name", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_id"))
    none = F.sha2(F.lit(""), 256)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
