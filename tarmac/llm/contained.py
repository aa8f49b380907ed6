"""Benchmark decontamination: short test items found inside long documents.

An item is contained in a document if at least ``threshold`` of its distinct 5-word shingles occur
there, words lower-cased. MinHash compares sets of similar size, so both sides are partitioned by
size: items into classes of up to 16, 32, 64 ... shingles, and for each class documents are read in
overlapping passages of one and a half times the class size. An item that stands in a document lies
in one passage and has a Jaccard similarity of a quarter or more to it, so that among 48 minima one
agrees but once in a million. Items of up to 8 shingles are their own signature. Every candidate is
verified by exact containment in the whole document.

Items form a stated query set: they are sent to the executors in blocks of bounded size, and each
block reads the documents once. Nothing is shuffled.

Null and blank texts contain nothing and are contained nowhere. An item under five words is one shingle
and is looked for among the documents' shingles of its own length. Repeated rows give repeated pairs. An item spread over distant parts of a
document is not looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import distinct, permuted, shingles
from tarmac.llm.tables import documents
from tarmac.llm.text import Block, text_blocks

WORDS = 5
MINIMA = 48
SMALLEST = 8
BLOCK_OF_ITEMS = 16 << 20


class ItemIndex:
    """Signatures of a bounded block of items, by size class."""

    def __init__(self, texts: list[str]):
        self.items: list[np.ndarray] = []
        lengths = []
        for block in text_blocks(pa.array(texts, pa.string()), lower=True):
            prints, bounds = distinct(*shingles(block))
            self.items += [prints[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            words = block.words()
            lengths += (words.hi - words.lo).tolist()
        #: Items of one to four words, by their length.
        self.short = {
            n: self._sorted([(self.items[i][0], i) for i, length in enumerate(lengths) if length == n]) for n in range(1, WORDS) if n in lengths
        }
        sizes = np.array([len(item) if length >= WORDS else 0 for item, length in zip(self.items, lengths, strict=True)])
        small = np.flatnonzero((sizes > 0) & (sizes <= SMALLEST))
        self.small = self._sorted([(p, i) for i in small for p in self.items[i]])
        self.classes = {}
        top = SMALLEST
        while (sizes > top).any():
            members = np.flatnonzero((sizes > top) & (sizes <= 2 * top))
            if len(members):
                self.classes[top] = [
                    self._sorted([(permuted(self.items[i], k).min(), i) for i in members]) for k in range(MINIMA)
                ]
            top *= 2

    @staticmethod
    def _sorted(pairs: list[tuple[np.uint64, int]]) -> tuple[np.ndarray, np.ndarray]:
        values, items = np.array([p for p, _ in pairs], np.uint64), np.array([i for _, i in pairs], np.int64)
        order = np.argsort(values, kind="stable")
        return values[order], items[order]

    @staticmethod
    def _matches(wanted: tuple[np.ndarray, np.ndarray], minima: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a position in ``minima`` and an item with that value."""
        values, items = wanted
        if len(values):
            lo = np.searchsorted(values, minima)
            for at in np.flatnonzero(values[np.minimum(lo, len(values) - 1)] == minima):
                hi = np.searchsorted(values, minima[at], side="right")
                yield from ((int(at), int(i)) for i in items[lo[at] : hi])

    def short_pairs(self, block: Block) -> set[tuple[int, int]]:
        """Documents of the block and the items under five words that they contain."""
        pairs = set()
        for n, wanted in self.short.items():
            prints, bounds = shingles(block, n)
            pairs.update((int(np.searchsorted(bounds, at, side="right")) - 1, i) for at, i in self._matches(wanted, prints))
        return pairs

    def candidates(self, prints: np.ndarray) -> set[tuple[int, int, int]]:
        """Passages, as shingle ranges, and the items they may contain."""
        found = {(at, at + 1, i) for at, i in self._matches(self.small, prints)}
        if not self.classes:
            return found
        most = max(self.classes)
        padded = np.full(-(-len(prints) // most) * most, np.iinfo(np.uint64).max, dtype=np.uint64)
        for k in range(MINIMA):
            padded[: len(prints)] = permuted(prints, k)
            step, minima = SMALLEST, padded.reshape(-1, SMALLEST).min(axis=1)
            while step <= most:
                if step in self.classes:
                    passage = minima.copy()
                    passage[:-1] = np.minimum(passage[:-1], minima[1:])
                    passage[:-2] = np.minimum(passage[:-2], minima[2:])
                    found.update((at * step, (at + 3) * step, i) for at, i in self._matches(self.classes[step][k], passage))
                step *= 2
                if step <= most:
                    minima = minima.reshape(-1, 2).min(axis=1)
        return found


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the share of the item's shingles in the document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.
    """

    def search(ids: list[int | None], texts: list[str]):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts)
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for block in text_blocks(batch.column("text"), lower=True):
                    prints, bounds = shingles(block)
                    pairs = {
                        (doc, item)
                        for lo, hi, item in (index.candidates(prints) if len(prints) else ())
                        for doc in range(
                            int(np.searchsorted(bounds, lo, side="right")) - 1,
                            int(np.searchsorted(bounds, min(hi, len(prints)), side="left")),
                        )
                    }
                    found = [(doc_ids[block.first + doc].as_py(), ids[item], 1.0) for doc, item in sorted(index.short_pairs(block))]
                    for doc, item in sorted(pairs):
                        share = float(np.isin(index.items[item], prints[bounds[doc] : bounds[doc + 1]]).mean())
                        if share >= threshold:
                            found.append((doc_ids[block.first + doc].as_py(), ids[item], share))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                            names=["doc_id", "item_id", "containment"],
                        )

        return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, item_id long, containment double")

    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_OF_ITEMS + 1
    parts = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        parts.append(search([r.item_id for r in block], [r.text for r in block]))
    return reduce(DataFrame.unionAll, parts)


def run_find_contained(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_contained(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
