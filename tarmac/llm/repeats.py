"""Windows of a fixed length that occur more than once in a corpus, found without sending them all.

A window is ``length`` consecutive units (words or UTF-8 bytes) of one document. Sending every
window through a shuffle would multiply the corpus, so windows are represented by anchors: the
smallest gram among a window's first ``spread`` positions. Equal windows have equal anchors, and
one anchor serves up to ``spread`` neighbouring windows.

1. Each anchor sends the fingerprint of its core, the units from the anchor on that belong to all
   of its windows, and of its context, all units of all of its windows. An anchor whose core
   occurs once has no repeated window and leaves.
2. If a context occurs more than once, so do all of its windows.
3. Only the contexts that occur once under a repeated core, mostly edges of copied passages,
   have their windows compared one by one, with one copy of each other context of that core.

Groups are counted with partial aggregation and joined back, so a passage that a third of all
documents share is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import discard, stored
from tarmac.llm.text import Block, Spans, mix, text_blocks, window_anchors

WHOLE, TEST, SHOW = 0, 1, 2


class Windows:
    """The windows of a block's documents, in units of words or bytes."""

    def __init__(self, block: Block, unit: str, length: int, spread: int):
        self.length, self.spread = length, spread
        if unit == "word":
            words = block.words()
            values, self.lo, self.hi = words.fingerprints(), words.lo, words.hi
            order = values.copy()
            order[:-1] += values[1:] * np.uint64(3)
        else:
            values, self.lo, self.hi = block.byte_values(), block.starts, block.ends
            order = values.copy()
            if len(values) > 8:
                eight = np.ndarray(len(values) - 7, dtype="<u8", buffer=np.ascontiguousarray(block.data), strides=(1,))
                order[:-7] = eight
        self.spans = Spans(values)
        self._order = order

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Window starts and their anchors, both as positions in the block."""
        sizes = np.maximum(self.hi - self.lo - self.length + 1, 0)
        starts = np.repeat(self.lo - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        if not len(starts):
            return starts, starts
        return starts, window_anchors(mix(self._order), self.spread)[starts]

    def context(self, anchors: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.maximum(anchors - self.spread + 1, self.lo[doc]), np.minimum(anchors + self.length, self.hi[doc]))


def _as_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def shared_anchors(docs: DataFrame, unit: str, length: int, spread: int) -> DataFrame:
    """Anchors (``key``, ``pos``, ``core``, ``context``) whose core occurs more than once, stored."""

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for block in text_blocks(batch.column("text")):
                windows = Windows(block, unit, length, spread)
                _, at = windows.anchors()
                if not len(at):
                    continue
                at = at[np.append(True, at[1:] != at[:-1])]
                doc = np.searchsorted(windows.lo, at, side="right") - 1
                yield _as_batch(
                    key=keys[block.first + doc],
                    pos=(at - windows.lo[doc]).astype(np.int32),
                    core=windows.spans(at, at + length - spread + 1).view(np.int64),
                    context=windows.spans(*windows.context(at, doc)).view(np.int64),
                )

    anchors = stored(
        docs.select("key", "text").mapInArrow(anchor_rows, "key long, pos int, core long, context long"), "anchors"
    )
    # Written before the join, as Spark splits a hot key only between two plain shuffles.
    cores = stored(anchors.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "cores")
    shared = stored(anchors.join(cores, "core"), "shared-anchors")
    discard(anchors, cores)
    return shared


def counted_contexts(shared: DataFrame) -> DataFrame:
    """How often each context occurs and where first, stored."""
    return stored(
        shared.groupBy("core", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "pos")).alias("first")),
        "contexts",
    )


def mark(kind: int) -> Column:
    return F.struct(F.col("pos"), F.lit(kind).alias("kind")).alias("mark")


def edge_marks(contexts: DataFrame) -> DataFrame:
    """The anchors whose windows have to be compared one by one, as ``key`` and ``mark``."""
    several, once = contexts.where("n > 1"), contexts.where("n = 1")
    shown = several.join(once.select("core").distinct(), "core", "left_semi")
    return once.select("first.*").select("key", mark(TEST)).unionAll(shown.select("first.*").select("key", mark(SHOW)))


def repeated_edges(suspects: DataFrame, unit: str, length: int, spread: int) -> DataFrame:
    """Windows of anchors marked ``TEST`` that occur more than once among all marked anchors' windows.

    ``start`` and ``pos``, the anchor's place, count from the document's first unit.
    """

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks_column = batch.column("key").to_numpy(), batch.column("marks")
            for block in text_blocks(batch.column("text")):
                windows = Windows(block, unit, length, spread)
                starts, at = windows.anchors()
                doc, pos, kind = _flat(marks_column.slice(block.first, len(block)))
                kinds = np.zeros(len(windows._order) + 1, dtype=np.int8)
                kinds[windows.lo[doc[kind != WHOLE]] + pos[kind != WHOLE]] = kind[kind != WHOLE]
                chosen = kinds[at] > 0
                starts, at = starts[chosen], at[chosen]
                if not len(starts):
                    continue
                doc = np.searchsorted(windows.lo, starts, side="right") - 1
                yield _as_batch(
                    key=keys[block.first + doc],
                    start=(starts - windows.lo[doc]).astype(np.int32),
                    pos=(at - windows.lo[doc]).astype(np.int32),
                    window=windows.spans(starts, starts + length).view(np.int64),
                    test=kinds[at] == TEST,
                )

    rows = suspects.mapInArrow(window_rows, "key long, start int, pos int, window long, test boolean")
    repeated = stored(rows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated-windows")
    return rows.where("test").join(repeated, "window").select("key", "start", "pos", "window")


def repeated_windows(docs: DataFrame, unit: str, length: int, spread: int) -> DataFrame:
    """Documents that may hold repeated windows, with what is known of them.

    ``docs`` has ``key`` (long) and ``text``. The result adds ``marks``, anchors with their kind,
    and ``hits``, starts of repeated windows found one by one; ``covered`` turns both into spans.
    """
    shared = shared_anchors(docs, unit, length, spread)
    contexts = counted_contexts(shared)
    several = contexts.where("n > 1").select("core", "context")
    marks = (
        shared.join(several, ["core", "context"]).select("key", mark(WHOLE))
        .unionAll(edge_marks(contexts))
        .groupBy("key").agg(F.collect_set("mark").alias("marks"))
    )
    suspects = stored(docs.select("key", "text").join(marks, "key"), "suspects")
    discard(shared, contexts)
    hits = repeated_edges(suspects, unit, length, spread).groupBy("key").agg(F.collect_set("start").alias("hits"))
    return suspects.join(hits, "key", "left")


def _flat(marks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, position and kind of each mark of a list column."""
    counts = np.asarray(marks.value_lengths().fill_null(0))
    values = marks.flatten()
    return (
        np.repeat(np.arange(len(marks)), counts),
        values.field("pos").to_numpy().astype(np.int64),
        values.field("kind").to_numpy(),
    )


def covered(windows: Windows, marks: pa.Array, hits: pa.Array) -> np.ndarray:
    """For each unit of a block whether a repeated window covers it."""
    doc, pos, kind = _flat(marks)
    doc, pos = doc[kind == WHOLE], pos[kind == WHOLE]
    lo, hi = windows.context(windows.lo[doc] + pos, doc)
    counts = np.asarray(hits.value_lengths().fill_null(0))
    starts = np.repeat(windows.lo, counts) + hits.flatten().to_numpy().astype(np.int64)
    n = len(windows._order)
    change = np.bincount(np.concatenate([lo, starts]), minlength=n + 1) - np.bincount(
        np.concatenate([hi, starts + windows.length]), minlength=n + 1
    )
    return np.cumsum(change)[:n] > 0
