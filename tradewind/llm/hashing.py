"""Vectorised hashes of the words of a UTF-8 text.

Words are runs of bytes of chosen kinds.  A word's hash is a polynomial over
its bytes modulo 2**64, read from running sums, so that any prefix of a word
costs one subtraction.  Long texts are worked through in pieces that end
between words, which bounds memory by the piece (or by the longest word).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE = b" \t\n\r\x0b\x0c"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words(NamedTuple):
    """Words of one piece: byte offsets, and what hashes them."""

    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Of whole words, or of their first ``length`` bytes (shorter words: whole)."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self.sums[ends] - self.sums[self.starts]) * self.inverse[self.starts])


def words(codes: np.ndarray, kinds: np.ndarray) -> Words:
    """Words of ``codes``: runs of one non-zero kind, by the 256 ``kinds`` of bytes."""
    kind = kinds[codes]
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    starts, ends = edge[:-1], edge[1:]
    inside = kind[starts] != 0
    size = 1 << max(12, int(len(codes)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return Words(starts[inside], ends[inside], sums, down)


def pieces(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut after white space only."""
    at = 0
    while len(data) - at > size:
        cut = max(data.rfind(bytes([w]), at, at + size) for w in WHITE) + 1
        if cut <= at:  # one word fills the piece
            found = [i for w in WHITE if (i := data.find(bytes([w]), at + size)) >= 0]
            cut = min(found, default=len(data) - 1) + 1
        yield data[at:cut]
        at = cut
    if at < len(data) or not data:
        yield data[at:]


def codes_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)
