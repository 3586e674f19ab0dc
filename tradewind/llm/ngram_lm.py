"""Stupid-backoff language-model scores, computed relationally.

Words are known by 63-bit hashes, so that a corpus of any size keeps them apart.
The commonest words are numbered by rank; every task holds their counts and
those of the very commonest bigrams, which would fill single partitions.  The
uses of all other words and bigrams are counted in parts, by hash.  A use goes to
its part in a packed block, and what it adds to its document's score comes back.
A bigram is counted with its rare word, and with each of two rare ones, so that a
part knows the counts of its words as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import WHITE, codes_of, mix, pieces, words
from tradewind.llm.storage import saved

#: Every task holds the counts of words that make up at least this part of all words.
LISTED = 1 << 17
#: Bigrams of so many of the commonest words are counted in a table that every task holds.
COMMON = 256
BACKOFF = 0.4
#: Stands for the word before a text's first; above the number of any listed word.
START = 1 << 20
#: About how many words are in a task's memory at once.
LOAD = 1 << 21
_HASHED = np.uint64(1 << 63)
_KINDS = np.array([b not in WHITE for b in range(256)], np.uint8)


def word_ids(text: str | None) -> np.ndarray:
    """A negative number for each word, from its hash."""
    data = (text or "").encode("utf-8", "replace").lower()
    found = [words(codes_of(p), _KINDS).hashes() | _HASHED for p in pieces(data)]
    return np.concatenate(found).astype(np.uint64).view(np.int64)


def _loads(batches: Iterator[pa.RecordBatch], numbered: Callable, load: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and the words of each one's text, cut after about ``load`` words."""
    for batch in batches:
        start, found, size = 0, [], 0
        for at, text in enumerate(batch.column("text"), 1):
            found.append(numbered(text.as_py()))
            size += len(found[-1])
            if size >= load or at == batch.num_rows:
                yield batch.slice(start, at - start), found
                start, found, size = at, [], 0


def _packed(*columns: np.ndarray) -> bytes:
    """Compressed columns; bytes of equal weight lie together, so small numbers take little room."""
    weights = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return pa.compress(b"".join(weights), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, *types: type) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    weights = np.frombuffer(pa.decompress(data, size * sum(widths), codec="zstd"), np.uint8).reshape(sum(widths), size)
    return [np.ascontiguousarray(w.T).view(t).ravel() for w, t in zip(np.split(weights, np.cumsum(widths)[:-1]), types)]


@dataclass(frozen=True)
class Common:
    """The listed words, which are numbered from the commonest on."""

    ids: np.ndarray  # sorted
    rank: np.ndarray  # of each id
    log_count: np.ndarray  # by rank
    log_all: float

    def numbered(self, text: str | None) -> np.ndarray:
        """The text's words: ranks of listed ones, negative ids of others."""
        found = word_ids(text)
        if not len(self.ids):
            return found
        at = np.minimum(np.searchsorted(self.ids, found), len(self.ids) - 1)
        return np.where(self.ids[at] == found, self.rank[at], found)

    def log_counts(self, numbers: np.ndarray) -> np.ndarray:
        """Log counts of listed words, 0 for others."""
        listed = (numbers >= 0) & (numbers < len(self.log_count))
        found = np.zeros(len(numbers))
        found[listed] = self.log_count[numbers[listed]]
        return found


def _common_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number of each bigram of two of the commonest words, -1 for other bigrams."""
    both = (first >= 0) & (first < COMMON) & (second >= 0) & (second < COMMON)
    return np.where(both, first * COMMON + second, -1)


def count_words(docs: DataFrame) -> tuple[int, Common]:
    """The number of all words, and the counts of the listed ones."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _loads(batches, word_ids, LOAD):
            ids, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["id", "n"])

    counts = docs.select("text").mapInArrow(partial, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = saved(counts, "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * LISTED >= total).toArrow()
    ids, n = common["id"].to_numpy(), common["n"].to_numpy()
    order = np.lexsort((ids, -n))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    by_id = np.argsort(ids)
    return total, Common(ids[by_id], rank[by_id], np.log(n[order]), float(np.log(max(1, total))))


def count_common_pairs(docs: DataFrame, shared) -> np.ndarray:
    """How often each bigram of the commonest words occurs in all texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COMMON**2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                numbers = shared.value.numbered(text.as_py())
                pairs = _common_pairs(numbers[:-1], numbers[1:])
                np.add.at(total, pairs[pairs >= 0], 1)
        rows = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows])], ["pair", "n"])

    counted = docs.select("text").mapInArrow(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COMMON**2, np.int64)
    total[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return total


def _rows(id_type: pa.DataType, **columns) -> pa.RecordBatch:
    """Rows of the one table that holds both texts and blocks of numbers; columns not given are null."""
    types = dict.fromkeys(["part", "batch", "doc", "size", "data", "doc_id", "n_words", "score"], pa.int64())
    types |= {"data": pa.binary(), "doc_id": id_type, "score": pa.float64()}
    size = len(columns["batch"])
    arrays = [pa.nulls(size, t) if name not in columns else columns[name] if name == "doc_id" else pa.array(columns[name], t) for name, t in types.items()]
    return pa.RecordBatch.from_arrays(arrays, list(types))


def _uses(before: np.ndarray, word: np.ndarray, doc: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, other word and document of each use that is counted by hash.

    The key is a rare word, and the other word's lowest bit tells whether it comes
    before (1) or after it; or the key numbers a bigram of two listed words.
    """

    def other(numbers: np.ndarray) -> np.ndarray:
        return np.where(numbers < 0, numbers & ~1, numbers << 1)

    second, first = word < 0, before < 0
    pair = ~second & ~first & (before != START) & (_common_pairs(before, word) < 0)
    keys = np.concatenate([before[pair] * listed + word[pair], word[second], before[first]])
    others = np.concatenate([np.zeros(pair.sum(), np.int64), other(before[second]) | 1, other(word[first])])
    return keys.view(np.uint64), others, np.concatenate([doc[pair], doc[second], doc[first]])


def _gains(common: Common, seen: float, key: np.ndarray, other: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """What each use adds to its document's score, from all uses of the same keys; ``doc`` is -1 without an id."""
    order = np.lexsort((other, key))
    key, other, doc = key[order], other[order], doc[order]
    new_key = np.append(True, key[1:] != key[:-1])
    starts = np.flatnonzero(new_key | np.append(True, other[1:] != other[:-1]))
    n = np.diff(starts, append=len(key))
    high = np.maximum.reduceat(doc, starts)
    low = np.minimum.reduceat(np.where(doc < 0, np.iinfo(np.int64).max, doc), starts)
    key, other, new_key = key[starts], other[starts], np.flatnonzero(new_key[starts])
    second, rare = other & 1 == 1, key >= _HASHED
    # each occurrence of a rare word has one word, or the start, before it
    count = np.add.reduceat(np.where(second, n, 0), new_key)
    log_key = np.repeat(np.log(np.maximum(count, 1)), np.diff(new_key, append=len(key)))
    logs = log_key + common.log_counts(other >> 1)
    pair = key[~rare].astype(np.int64)
    if len(pair):
        logs[~rare] = common.log_counts(pair // len(common.ids)) + common.log_counts(pair % len(common.ids))
    # a bigram of two rare words is in two places, and its own count is added in one
    whole = np.where(~rare | second | (other >= 0), np.log(n) + seen, 0.0)
    elsewhere = (low < high) & (other != START << 1 | 1)
    gain = np.where(second, log_key, 0.0) + np.where(elsewhere, whole - logs, 0.0)
    found = np.empty(len(order))
    found[order] = np.repeat(gain, n)
    return found


def score_documents(docs: DataFrame) -> DataFrame:
    """Stupid-backoff score of each document's text by the bigrams of all ``docs``.

    A bigram scores the log of its share among its first word's occurrences if
    another document has it too, else 0.4 times its second word's share of all
    words.  Returns ``doc_id``, ``n_words``, ``log_score`` (the sum) and
    ``mean_log_score`` (a word; null without words).  Null texts have no words;
    texts that share a doc_id, or have none, are scored as one document.
    """
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    total, common = count_words(docs)
    shared = context.broadcast(common)  # 3 MB at most
    pair_counts = context.broadcast(count_common_pairs(docs, shared))
    seen = common.log_all - float(np.log(BACKOFF))  # what a bigram found elsewhere gains, besides its and its words' counts
    load, parts = LOAD, 1 + total // LOAD
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        # texts of one document follow each other
        together = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
        docs = docs.repartition(together).sortWithinPartitions("doc_id", "text")

    def own_scores(before: np.ndarray, word: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each text's score as far as it comes from listed words and the commonest bigrams."""
        common, counts = shared.value, pair_counts.value
        logs = common.log_counts(word)
        pair = _common_pairs(before, word)
        at = np.flatnonzero(pair >= 0)
        _, which, n = np.unique(text[at] * COMMON**2 + pair[at], return_inverse=True, return_counts=True)
        at = at[counts[pair[at]] > n[which]]
        logs[at] = np.log(counts[pair[at]]) - common.log_counts(before[at]) + seen
        return np.bincount(text, logs, len(sizes)) - sizes * seen - np.where(sizes > 0, np.log(BACKOFF), 0.0)  # the first has no context

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, and the uses in the texts, a block for each part."""
        start = TaskContext.get().partitionId() << 40
        last, last_doc = None, 0
        for rows, found in _loads(batches, shared.value.numbered, load):
            ids, sizes = rows.column(0), np.array([len(f) for f in found])
            # documents are numbered from 1 on; 0 has no id
            new = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True).to_numpy(zero_copy_only=False)
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            place = np.cumsum(np.append(True, new) & known) * known
            first_doc = last_doc if known[0] and ids[0].as_py() == last else start + 1
            last, last_doc = ids[-1].as_py(), first_doc if place[-1] == 1 else start + int(place[-1])

            word, text = np.concatenate(found), np.repeat(np.arange(len(sizes)), sizes)
            before = np.append(START, word[:-1])[: len(word)]
            before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
            scores = own_scores(before, word, text, sizes)
            batch = np.full(len(ids), start)
            yield _rows(ids.type, part=-1 - batch, batch=batch, doc=place, doc_id=ids, n_words=sizes, score=scores)

            key, other, doc = _uses(before, word, place[text].astype(np.int32), len(shared.value.ids))
            part = (mix(key) % np.uint64(parts)).astype(np.min_scalar_type(parts))  # small numbers sort fast
            order = np.argsort(key)
            order = order[np.argsort(part[order], kind="stable")]
            key, other, doc, part = key[order], other[order], doc[order], part[order].astype(np.int64)
            at = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(at[1:], len(part))
            data = [_packed(np.diff(key[a:b], prepend=np.uint64(0)), other[a:b], doc[a:b]) for a, b in zip(at, ends)]
            yield _rows(ids.type, part=part[at], batch=np.full(len(at), start), doc=np.full(len(at), first_doc), size=ends - at, data=data)
            start += len(ids)

    def weighed(table: pa.Table) -> pa.Table:
        """Blocks of what the uses in one part add to each document; rows of texts stay as they are."""
        if not table["data"][0].is_valid:
            return table
        blocks = table.select(["batch", "doc", "size", "data"]).to_pylist()
        uses = [_unpacked(b["data"], b["size"], np.uint64, np.int64, np.int32) for b in blocks]
        owners = [np.where(place > 1, place + np.int64(b["batch"]), np.where(place == 1, b["doc"], -1)) for b, (_, _, place) in zip(blocks, uses)]
        keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _, _ in uses])
        gains = _gains(shared.value, seen, keys, np.concatenate([other for _, other, _ in uses]), np.concatenate(owners))
        sizes, data = [], []
        for (_, _, place), gain in zip(uses, np.split(gains, np.cumsum([b["size"] for b in blocks])[:-1])):
            added = np.bincount(place, gain)
            places = np.flatnonzero(added)
            sizes.append(len(places))
            data.append(_packed(np.diff(places, prepend=0), added[places]))
        return pa.Table.from_batches([_rows(table["doc_id"].type, batch=[b["batch"] for b in blocks], size=sizes, data=data)])

    def summed(table: pa.Table) -> pa.Table:
        """The texts of one batch with their whole scores."""
        texts = table.filter(pc.is_null(table["data"]))
        place, score = texts["doc"].to_numpy(), texts["score"].to_numpy().copy()
        gains = np.zeros(place.max() + 1)
        for block in table.filter(pc.is_valid(table["data"])).select(["size", "data"]).to_pylist():
            steps, gain = _unpacked(block["data"], block["size"], np.int64, np.float64)
            gains[np.cumsum(steps)] += gain
        places, first = np.unique(place, return_index=True)
        score[first] += gains[places]
        return pa.table({"doc_id": texts["doc_id"], "n_words": texts["n_words"], "score": score})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"part long, batch long, doc long, size long, data binary, doc_id {id_type}, n_words long, score double"
    tasks = 2 * parts
    uses = docs.mapInArrow(blocks, columns).repartition(tasks, "part")
    gains = uses.groupBy("part").applyInArrow(weighed, columns).repartition(tasks, "batch")
    scores = gains.groupBy("batch").applyInArrow(summed, f"doc_id {id_type}, n_words long, score double")
    summed_up = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
    return summed_up.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
