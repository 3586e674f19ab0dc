"""Benchmark passages in documents: Wu-Manber search over words.

Items are cut into windows of ten consecutive words; a shorter item is one
window.  Windows of one length are searched together.  The search looks at
the last words under a window-sized frame: a shift table says how far the
frame can jump without skipping an occurrence, a suffix bucket lists the
windows that end in those words, and a direct comparison confirms them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import pieces

#: Digits, small letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
#: Benchmark bytes searched for in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 1 << 20


def word_chunks(text: str | None) -> Iterator[list[bytes]]:
    """A text's words with A-Z in lower case, in lists of bounded size."""
    return map(WORD.findall, pieces((text or "").encode("utf-8", "replace").lower()))


class Table(NamedTuple):
    """Windows of one length: shifts and suffix buckets by their last ``block`` words."""

    length: int
    block: int
    shift: dict[tuple[bytes, ...], int]
    ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]]


def search_tables(items: list[tuple[str, str]], window: int = WINDOW) -> list[Table]:
    """Tables for ``items`` (id, text), one for each window length."""
    lengths: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for name, text in items:
        words = [w for chunk in word_chunks(text) for w in chunk]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            lengths[size][tuple(words[i : i + size])].add(name)
    tables = []
    for length, windows in sorted(lengths.items()):
        block = min(2, length)
        shift: dict[tuple[bytes, ...], int] = {}
        ending: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for words, names in windows.items():
            for end in range(block, length + 1):
                part = words[end - block : end]
                shift[part] = min(shift.get(part, length), length - end)
            ending[words[-block:]][words] = names
        tables.append(Table(length, block, shift, dict(ending)))
    return tables


def occurrences(words: list[bytes], table: Table) -> Iterator[tuple[int, set[str]]]:
    """Start of each occurrence of the table's windows, and the items that hold it."""
    length, block, shift, ending = table
    jump, end, last, shift_of = length - block + 1, length, len(words), shift.get
    while end <= last:
        part = tuple(words[end - block : end])
        step = shift_of(part, jump)
        if step == 0:
            names = ending[part].get(tuple(words[end - length : end]))
            if names is not None:
                yield end - length, names
            step = 1
        end += step


def search(text: str | None, tables: list[Table]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Words of a text, spans ``(start, end)`` of its words inside occurrences, merged, and the items found."""
    held: list[bytes] = []
    first = count = 0
    longest = max((t.length for t in tables), default=1)
    spans: list[tuple[int, int]] = []
    found: set[str] = set()
    for chunk in word_chunks(text):
        count += len(chunk)
        held += chunk
        for table in tables:
            for start, names in occurrences(held, table):
                spans.append((first + start, first + start + table.length))
                found |= names
        keep = min(len(held), longest - 1)  # an occurrence may run into the next chunk
        first += len(held) - keep
        held = held[len(held) - keep :]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return count, merged, found


LEAKS = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def _block_search(text: Column, items: list[tuple[str, str]]) -> Column:
    @F.pandas_udf(LEAKS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = search_tables(items)
        for texts in batches:
            rows = [search(t, tables) for t in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in rows],
                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows],
                "items": [sorted(names) for _, _, names in rows],
            })

    return found(text)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[list[tuple[str, str]]]:
    """The stated benchmark (``item_id``, ``text``) in blocks of bounded size.

    Items without text hold no words.  Items without an id are searched for
    under an empty name.
    """
    blocks, size = [[]], 0
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for name, text in items.toLocalIterator():
        if size > block_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append((name, text))
        size += len(text)
    return blocks


def find_leaks(text: Column, blocks: list[list[tuple[str, str]]]) -> Column:
    """``struct<n_words, n_hit, spans, items>`` of each whole text.

    ``n_hit`` counts the words inside occurrences of benchmark windows,
    ``spans`` lists them by word number, ``items`` the items they come from.
    Null and empty texts have no words.
    """
    parts = [_block_search(text, items) for items in blocks]
    if len(parts) == 1:
        spans, items = parts[0]["spans"], parts[0]["items"]
    else:
        spans = F.array_sort(F.flatten(F.array(*(p["spans"] for p in parts))))
        items = F.array_distinct(F.flatten(F.array(*(p["items"] for p in parts))))
    covered = F.aggregate(  # spans of several blocks may overlap
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["to"]), F.lit(0))).alias("n"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    return F.struct(
        parts[0]["n_words"].alias("n_words"), covered.alias("n_hit"), spans.alias("spans"), items.alias("items")
    )
