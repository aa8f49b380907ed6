"""Removal of repeated byte strings by a radix sort of suffixes that stops at a threshold depth.

Only suffixes that agree on ``length`` bytes matter, so they are ordered to that depth and no
further, most significant part first. The first pass deals suffixes by their leading bytes, up to
the depth that all suffixes of one anchor share; groups of one leave. The second pass orders the rest
by the bytes around them, which settles all suffixes inside long copies. The last pass orders each
suffix left at the edges of copies by all ``length`` bytes. Groups that are still equal then are
exactly the repeated strings. Parts are compared by 64-bit fingerprints, so no pass ships text.

Nulls count as empty texts. Repeated rows are copies of each other. Texts shorter than ``length``
bytes lose nothing. A cut may fall inside a character, so what is left is bytes, not text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.repeats import Windows, covered, repeated_windows
from tarmac.llm.tables import documents, row_key
from tarmac.llm.text import text_blocks

ANCHOR_SPREAD = 0.32


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """For each document with removed bytes, by ``key``: counts, removed runs and what is left.

    ``docs`` has ``key`` (see ``row_key``) and ``text``; other columns are ignored. A byte is
    removed if a string of ``length`` bytes covers it that starts anywhere else too. Documents
    without such a string have no row.
    """
    spread = max(1, int(length * ANCHOR_SPREAD))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                here = slice(block.first, block.first + len(block))
                windows = Windows(block, "byte", length, spread)
                mask = covered(windows, batch.column("marks")[here], batch.column("hits")[here])
                mask[block.ends] = False
                runs = np.concatenate([[0], np.cumsum(mask & ~np.append(False, mask[:-1]))])
                kept = np.concatenate([[0], np.cumsum(~mask)])
                left = block.data[~mask].tobytes()
                spans = [left[a:b] for a, b in zip(kept[block.starts], kept[block.ends], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[here], pa.array(block.ends - block.starts - np.array([len(s) for s in spans])),
                     pa.array(runs[block.ends] - runs[block.starts]), pa.array(spans, pa.binary())],
                    names=["key", "n_removed", "n_spans", "kept"],
                )

    found = repeated_windows(docs, "byte", length, spread).mapInArrow(
        rows, "key long, n_removed long, n_spans long, kept binary"
    )
    return found.where("n_removed > 0").dropDuplicates(["key"])


def run_remove_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document without its repeated strings."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables).select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    left = remove_repeated_bytes(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("left_sha256"))
    return (
        docs.select("doc_id", "key", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
        .join(left, "key", "left")
        .select(
            "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
            F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
            F.coalesce("left_sha256", "whole_sha256").alias("kept_sha256"),
        )
    )
