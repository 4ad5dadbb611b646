"""Vectorised text access for tasks: bounded blocks, word bounds and stable hashes.

A task receives Arrow batches; everything here works on their UTF-8 buffers with
numpy, a few megabytes at a time, so memory does not follow the batch size.
Words are runs of bytes other than space and tab to carriage return, with A-Z
lower-cased.  Hashes do not depend on the process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each; a longer single text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = raw(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more offset than rows); null reads as empty."""
    texts = pa.array([], pa.large_string()) if not len(texts) else texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    if bounds is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return content, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads nearby values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    return _powers(base, 1 << max(n, BLOCK_BYTES + 64).bit_length())[:n]


class SpanHash:
    """Hashes of any spans of one byte array: equal bytes give equal hashes wherever they stand."""

    def __init__(self, content: np.ndarray):
        n = len(content)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((content.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=self.sums[1:])
        self.back = powers(_UNBASE, n + 1)

    def plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes whose high bits are even only for spans of several elements."""
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.plain(starts, ends))


@dataclass
class Words:
    """Words of several texts: byte bounds, row of the text, hash; ``first`` has each row's first word."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array) -> Words:
    content, offsets = raw(texts)
    content = LOWER[content]
    inside = ~WHITE[content]
    edge = np.zeros(len(content) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(content, starts, ends, row, SpanHash(content)(starts, ends), first)


def shingles(found: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``n``-word runs per row, as (bounds by row, hashes sorted within a row).

    A text with fewer than ``n`` words has one shingle, its whole sequence; one without words has none.
    """
    counts = found.counts
    index = np.arange(len(found.starts))
    left = np.repeat(found.first[1:], counts) - index
    keep = (left >= n) | ((index == found.first[found.row]) if len(index) else left.astype(bool))
    at, left = index[keep], left[keep]
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        there = left > k
        total[there] += found.hashes[at[there] + k] * powers(_BASE, n + 1)[k + 1]
    total, row = mix(total + np.minimum(left, n).astype(np.uint64)), found.row[at]
    order = np.lexsort((total, row))
    total, row = total[order], row[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
    total, row = total[new], row[new]
    return np.searchsorted(row, np.arange(len(counts) + 1)), total
