"""Packing of whole documents into training sequences, with certified sequence counts.

Documents become token pieces of at most one sequence length. Pieces are dealt into partitions of
bounded size and packed there, largest first, each into the fullest sequence that still takes it.
Dual feasible functions give a lower bound on the sequences a partition needs; one that meets its
bound is certified. In the others, sequences with gaps are opened and their pieces exchanged between
partitions and packed again, as long as that saves sequences.

A null text is an empty document. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import itertools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.tables import documents, stored, with_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_PARTITION = 50_000
PART, SETTLED = "__part", "__settled"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file of the tokenizers library.

    Merges of such a vocabulary are numbered in their order, so tiktoken gives the same ids several
    times faster. Added tokens, such as end marks, have their own ids where a text spells them. Texts it refuses, such as very long runs of blanks, go to the original.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._path = path

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except (ValueError, RuntimeError):
            whole = Tokenizer.from_file(self._path)
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's tokens and one end token, in pieces of ``capacity``; the first may be shorter."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteTokenizer(tokenizer)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    out.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]), schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(rows, PIECES)


SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each length its bin and its offset there."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := gaps >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[gap].pop()
            if not open_bins[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if rest := gap - length:
            open_bins[rest].append(chosen)
            gaps |= 1 << rest
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most bins that any of the dual feasible functions proves necessary.

    For a limit e, lengths over capacity - e count as a whole bin, those under e as nothing, others
    as themselves. For a divisor k, lengths are rounded to k-ths of a bin, unless they divide evenly.
    """
    counts, sizes = np.bincount(lengths, minlength=capacity + 1), np.arange(capacity + 1)
    total, number = np.cumsum(counts * sizes), np.cumsum(counts)
    limits = np.arange(0, capacity // 2 + 1)
    whole = number[capacity] - number[capacity - limits]
    middle = total[capacity - limits] - np.where(limits > 0, total[limits - 1], 0)
    best = int((whole + -(-middle // capacity)).max())
    for k in range(1, 60):
        scaled = sizes * (k + 1)
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence each one goes to and its offset there.

    ``pieces`` has ``length``; all its columns are kept. Lengths must lie between 1 and ``capacity``.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*columns)
    result = with_columns(pieces.schema, f"sequence_id long, offset long, {SETTLED} boolean")

    def packed(items: DataFrame, turn: int) -> DataFrame:
        parts = items.count() // PIECES_PER_PARTITION + 1

        def one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(list(order), kind="stable").reset_index(drop=True)
            lengths = group["length"].to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            certified = bins.max() + 1 == lower_bound(lengths, capacity)
            fill = np.bincount(bins, weights=lengths)
            last = fill == fill.min()
            settled = (fill == capacity) | (certified & ~last)
            return group.drop(columns=PART).assign(
                sequence_id=(turn << 56) + (int(key[0]) << 20) + bins, offset=offsets, **{SETTLED: settled[bins]}
            )

        order = [c for c in columns if c != "length"]
        part = F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(parts))
        return items.select(*columns, part.alias(PART)).groupBy(PART).applyInPandas(one, result)

    def sequences(df: DataFrame) -> int:
        return df.select("sequence_id").distinct().count()

    alone = pieces.where(F.col("length") == capacity)
    done = [alone.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    now = stored(packed(pieces.where(F.col("length") < capacity), 0), "packed")
    for turn in itertools.count(1):
        loose = now.where(~F.col(SETTLED))
        again = stored(packed(loose, turn), "packed")
        if sequences(again) >= sequences(loose):
            break
        done.append(now.where(SETTLED).drop(SETTLED))
        now = again
    done.append(now.drop(SETTLED))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def run_pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; the vocabulary file lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(documents(spark, tables), tokenizer), "pieces"))
