"""Word shingles of whole documents and their MinHash minima."""

from __future__ import annotations

import numpy as np

from tarmac.llm.text import Block, Spans, mix

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, and the bounds of each document's share of them.

    A document with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = block.words()
    n = words.hi - words.lo
    sizes = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.repeat(words.lo - bounds[:-1], sizes) + np.arange(bounds[-1])
    return Spans(words.fingerprints())(starts, starts + np.repeat(np.minimum(n, size), sizes)), bounds


def permuted(fingerprints: np.ndarray, number: int) -> np.ndarray:
    """The fingerprints in the order of the hash function ``number``, to take minima of."""
    return fingerprints * _MULTIPLIERS[number]


def distinct(fingerprints: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's fingerprints without repeats, in their first order, and their bounds."""
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    _, first = np.unique(mix(fingerprints ^ mix(doc + np.uint64(1))), return_index=True)
    first.sort()
    return fingerprints[first], np.searchsorted(first, bounds)
