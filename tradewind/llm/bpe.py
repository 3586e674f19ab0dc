"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split before merging; merges never cross a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A match of SPLIT never runs from a visible character into white space, so a
#: text can be cut there.  The excluded controls count as white space to one of
#: the two pattern libraries only.
SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\r\n])")
PIECE_CHARS = 200_000
#: Texts whose results are held at once.
SLICE = 100


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks of a rank file: one base64 token and its rank on each line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def _encoding(lines: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local-ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(lines), special_tokens={}
    )


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters that encode independently."""
    at = 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids as a compact array; lists of Python numbers would take nine times the memory."""
    found = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text)]
    return np.concatenate(found).astype(np.int32)


def encode(text: Column, ranks: str) -> Column:
    """Token ids (``array<int>``) of each whole text by ``ranks``, a rank file's content.

    Special tokens are ordinary text.  Null encodes as the empty text: no ids.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([encode_text(encoding, t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """Bytes (``binary``) that token ids stand for; null for null."""

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for rows in batches:
            yield pd.Series(
                [None if r is None else encoding.decode_bytes(r.tolist()) for r in rows], dtype=object
            )

    return data(ids)


def round_trip(text: Column, ranks: str) -> Column:
    """``struct<ids, decoded>``: token ids of each whole text and the bytes they decode to.

    Both steps run in one Python worker, text by text.  Null counts as empty.
    """

    @F.pandas_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks)
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                ids = [encode_text(encoding, t or "") for t in texts.iloc[at : at + SLICE]]
                decoded = [encoding.decode_bytes(i.tolist()) for i in ids]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return both(text)


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Content of a rank file, read once where the job starts and sent to the tasks."""
    with open(f"{folder}/{name}", encoding="ascii") as file:
        return file.read()
