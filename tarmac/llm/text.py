"""Whole documents as byte buffers: words, span fingerprints and content-chosen anchors in numpy.

Text operators read Arrow batches of strings. ``text_blocks`` cuts a batch into blocks of about
a megabyte, so a task's memory does not follow the batch, and never cuts a document. Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. A null text counts as an empty one.

A fingerprint is a polynomial hash modulo 2^64 over per-byte random values, mixed at the end.
Any span's value follows from prefix sums, so fingerprints of all overlapping spans cost one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POSITION = np.uint64((1 << 28) - 1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; grown on demand and kept per process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + (1 << 17)), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Spans:
    """Fingerprints of any spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts])


class Block:
    """A few whole documents in one buffer, each followed by a line feed."""

    def __init__(self, strings: pa.Array, first: int, lower: bool = False):
        text = pa.large_string()
        joined = pc.binary_join_element_wise(
            strings.cast(text), pa.scalar("", text), pa.scalar("\n", text),
            null_handling="replace", null_replacement="",
        )
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[: offsets[-1]]
        self.first = first
        self.data = _LOWER[data] if lower else data
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1

    def __len__(self) -> int:
        return len(self.starts)

    def byte_values(self) -> np.ndarray:
        return _BYTE_VALUES[self.data]

    def words(self) -> Words:
        return Words(self)


class Words:
    """The words of a block: byte ranges, and for each document its range of words."""

    def __init__(self, block: Block):
        inside = ~_SPACE[block.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.lo = np.searchsorted(self.starts, block.starts)
        self.hi = np.append(self.lo[1:], len(self.starts))
        self.block = block

    def documents(self) -> np.ndarray:
        """For each word the number of its document within the block."""
        return np.repeat(np.arange(len(self.lo)), self.hi - self.lo)

    def fingerprints(self) -> np.ndarray:
        return Spans(self.block.byte_values())(self.starts, self.ends)


def text_blocks(strings: pa.Array, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of consecutive documents, each of about ``limit`` bytes or of one longer document."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(strings), 0), dtype=np.int64) + 1
    ends = np.cumsum(sizes)
    lo = 0
    while lo < len(strings):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield Block(strings.slice(lo, hi - lo), lo, lower)
        lo = hi


def window_anchors(order: np.ndarray, spread: int) -> np.ndarray:
    """For each position the anchor of the window that starts there.

    The anchor is the position of the smallest value of ``order`` among the next ``spread`` ones,
    the first of equals, so equal windows have their anchors at the same place whatever surrounds
    them.
    """
    if len(order) > int(_POSITION):
        raise ValueError("a document is longer than the 268 million positions that anchors address")
    packed = (order & ~_POSITION) | np.arange(len(order), dtype=np.uint64)
    reach = 1
    while reach < spread:
        step = min(reach, spread - reach)
        packed[:-step] = np.minimum(packed[:-step], packed[step:])
        reach += step
    return (packed & _POSITION).astype(np.int64)
