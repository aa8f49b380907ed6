"""Removal of repeated passages of words, located with Aho-Corasick automata.

Passages that occur again anywhere in the corpus are confirmed first. The documents that may hold
some are then dealt into shards of bounded size, and each shard is given one copy of every passage
confirmed in it. An automaton compiled from those copies reads all documents of its shard and finds
each occurrence, so a shard's automaton follows the shard's size and each document passes through
one automaton, however large the corpus.

The automaton looks for a passage's core, the words that all its windows share. A place counts if the
fingerprint of the passage, or of one of the confirmed windows around the core, agrees there. Words
enter it as single characters drawn from their fingerprints.

Nulls count as texts without words. Repeated rows are copies of each other, so all their words in
windows of the full length go. Texts shorter than a window keep every word. A text of over 268 million
words raises an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.repeats import Windows, counted_contexts, edge_marks, repeated_edges, shared_anchors
from tarmac.llm.tables import discard, documents, row_key, stored
from tarmac.llm.text import Block, Words, text_blocks

ANCHOR_SPREAD = 0.5
SHARD_BYTES = 4 << 20
WHOLE, WINDOW = 1, 2
RESULT = "key long, n_words long, n_removed long, kept_text string"
EMPTY = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]).empty_table()


def _locate(windows: Windows, values: np.ndarray, places: np.ndarray, kinds: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each word of a shard whether an occurrence of a confirmed passage covers it.

    One copy of each passage is given by the place of its core, its kind and its fingerprint.
    """
    length, spread = windows.length, windows.spread
    core = length - spread + 1
    letters = ((values % np.uint64(0xF0000)).astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    for place, kind in zip(places.tolist(), kinds.tolist(), strict=True):
        word = letters[place : place + core]
        automaton.add_word(word, automaton.get(word, 0) | kind)
    automaton.make_automaton()

    ends, found, docs = [], [], []
    for doc, (lo, hi) in enumerate(zip(windows.lo.tolist(), windows.hi.tolist(), strict=True)):
        before = len(ends)
        for end, kind in automaton.iter(letters[lo:hi]):
            ends.append(lo + end)
            found.append(kind)
        docs.append(len(ends) - before)
    at, found, doc = np.array(ends, dtype=np.int64) - core + 1, np.array(found, dtype=np.int64), np.repeat(np.arange(len(docs)), docs)

    lo, hi = windows.context(at, doc)
    agrees = (found & WHOLE > 0) & np.isin(windows.spans(lo, hi), prints[kinds == WHOLE])
    change = np.zeros(len(values) + 1, dtype=np.int64)
    np.add.at(change, lo[agrees], 1)
    np.add.at(change, hi[agrees], -1)
    at, doc = at[found & WINDOW > 0], doc[found & WINDOW > 0]
    for back in range(spread):
        starts = at - back
        starts = starts[(starts >= windows.lo[doc]) & (starts + length <= windows.hi[doc])]
        starts = starts[np.isin(windows.spans(starts, starts + length), prints[kinds == WINDOW])]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:-1] > 0


def _kept(block: Block, words: Words, keep: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one space."""
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    change[words.starts[keep]] += 1
    change[words.ends[keep] + 1] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = block.data.copy()
    data[words.ends] = 32
    sizes = np.concatenate([[0], np.cumsum(chosen)])
    joined = data[chosen].tobytes()
    return [joined[a : b - 1] if b > a else b"" for a, b in zip(sizes[block.starts], sizes[block.ends + 1], strict=True)]


def confirmed_passages(docs: DataFrame, length: int, spread: int) -> tuple[DataFrame, DataFrame]:
    """Documents that may hold repeated passages, and one copy of each passage for every shard with it.

    Documents have ``shard``, ``key`` and ``text``, repeated rows once. Passages have ``shard``, the
    ``key`` of the document that shows them, the place ``pos`` of their core, ``kind`` and ``print``.
    """
    shared = shared_anchors(docs, "word", length, spread)
    contexts = counted_contexts(shared)
    marks = (
        shared.select("key").distinct().withColumn("mark", F.lit(None)).unionAll(edge_marks(contexts))
        .groupBy("key").agg(F.collect_set("mark").alias("marks"))
    )
    suspects = stored(docs.select("key", "text").dropDuplicates(["key"]).join(marks, "key"), "suspects")
    size = suspects.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(size // SHARD_BYTES + 1)).alias("shard")

    def one_copy(found: DataFrame, kind: int, fingerprint: str) -> DataFrame:
        first = F.min(F.struct("key", "pos")).alias("first")
        return found.groupBy(shard, fingerprint).agg(first).select("shard", "first.*", F.lit(kind).alias("kind"), F.col(fingerprint).alias("print"))

    several = contexts.where("n > 1").select("core", "context")
    passages = stored(
        one_copy(shared.join(several, ["core", "context"]), WHOLE, "context")
        .unionAll(one_copy(repeated_edges(suspects, "word", length, spread), WINDOW, "window")),
        "passages",
    )
    discard(shared, contexts)
    return suspects.select(shard, "key", "text"), passages


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """For each document with removed words, by ``key``: word counts and the text that is left.

    ``docs`` has ``key`` (see ``row_key``) and ``text``; other columns are ignored. A word is
    removed if a window of ``length`` words covers it whose word sequence starts anywhere else too.
    Documents without such a window have no row.
    """
    spread = max(1, int(length * ANCHOR_SPREAD))

    def search(texts: pa.Table, passages: pa.Table) -> pa.Table:
        if not len(texts) or not len(passages):
            return EMPTY
        texts = texts.sort_by("key").combine_chunks()
        keys = texts.column("key").to_numpy()
        block = next(text_blocks(texts.column("text").combine_chunks(), limit=1 << 62))
        windows, words = Windows(block, "word", length, spread), block.words()
        shown = np.searchsorted(keys, passages.column("key").to_numpy())
        found = _locate(
            windows, words.fingerprints(), windows.lo[shown] + passages.column("pos").to_numpy(),
            passages.column("kind").to_numpy(), passages.column("print").to_numpy().view(np.uint64),
        )
        removed = np.concatenate([[0], np.cumsum(found)])
        removed = removed[words.hi] - removed[words.lo]
        return pa.table({
            "key": keys, "n_words": words.hi - words.lo, "n_removed": removed,
            "kept_text": pa.array(_kept(block, words, ~found), pa.binary()).cast(pa.string()),
        })

    texts, passages = confirmed_passages(docs, length, spread)
    return texts.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(search, RESULT).where("n_removed > 0")


def run_remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without its repeated passages."""
    docs = documents(spark, tables).select("doc_id", "text", row_key("doc_id", "text").alias("key"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                here, words = slice(block.first, block.first + len(block)), block.words()
                texts = _kept(block, words, np.ones(len(words.starts), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[here], batch.column("key")[here], pa.array(words.hi - words.lo),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                    names=["doc_id", "key", "n_words", "whole_sha256"],
                )

    left = remove_repeated_passages(docs).select("key", "n_removed", F.sha2("kept_text", 256).alias("left_sha256"))
    return (
        docs.mapInArrow(whole, "doc_id long, key long, n_words long, whole_sha256 string")
        .join(left, "key", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
            F.coalesce("left_sha256", "whole_sha256").alias("kept_sha256"),
        )
    )
