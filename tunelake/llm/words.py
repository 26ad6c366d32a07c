"""Word boundaries and hashes of many texts at once, over Arrow string buffers.

Texts are read as UTF-8 bytes in blocks of about a megabyte, so memory stays bounded
however many rows a task has; one longer text forms a block of its own. Word hashes are 64
bits wide and the same on every machine: a polynomial over the word's bytes modulo 2^64,
taken from prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER = IDENTITY.copy()
LOWER[65:91] += 32
#: Bytes of words that white space ends: all but space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words of letters and digits, where every non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = have = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Texts ``lo`` to ``hi`` of an Arrow array; text i is data[offsets[i]:offsets[i + 1]]."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_texts: int = 1 << 31) -> Iterator[Block]:
    """Split an Arrow string array into blocks; a null reads as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        hi = min(hi, lo + max_texts)
        yield Block(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Spans:
    """Byte spans within a block; those of text i are number first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def spans(block: Block, inside: np.ndarray) -> Spans:
    """Longest runs of bytes for which the table ``inside`` is true, within each text."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Spans(none, none, np.zeros(len(block.offsets), dtype=np.int64))
    hit = inside[block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = False, hit[:-1]
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = False, hit[1:]
    start = np.flatnonzero(hit & (~before | edge[:n]))
    end = np.flatnonzero(hit & (~after | edge[1:])) + 1
    return Spans(start, end, np.searchsorted(start, block.offsets))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each span's bytes after the table ``fold`` (A-Z to a-z by default).

    Spans are in order and don't overlap; about a megabyte of them is in work at a time.
    """
    out = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + BLOCK_BYTES, "right")))
        part = data[start[lo]:end[hi - 1]]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((fold[part].astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(part)), out=total[1:])
        a, b = start[lo:hi] - start[lo], end[lo:hi] - start[lo]
        out[lo:hi] = (total[b] - total[a]) * _power(_INVERSE, len(part) + 1)[a]
        lo = hi
    return mix(out)


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + length]``, one after another."""
    return values[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))]


def chain(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring hashes; shorter than ``h`` by width - 1."""
    n = max(0, len(h) - width + 1)
    out = h[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + h[k:k + n]
    return mix(out)


def in_one_text(first: np.ndarray, width: int, total: int) -> np.ndarray:
    """Whether the run of ``width`` spans that starts at each span lies within one text."""
    n = max(0, total - width + 1)
    last = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + width <= last
