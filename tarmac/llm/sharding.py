"""A uniformly shuffled, sharded copy of a corpus, made with a two-pass external shuffle.

Pass one scatters records into buckets that fit a task's memory, by a seeded hash of their content
and their place in the input, and stores them. Pass two shuffles each bucket in memory (Fisher-Yates)
and writes it. A record's place in the overall order is its bucket's offset plus its place in the
bucket; dealing that order out in turn makes the shards' row counts differ by one at most.

The stored buckets fix the order, so a lost task repeats itself exactly; the same seed over the same
files, read in the same splits, gives the same order again. Nulls are ordinary values. Repeated rows are placed as often as they occur, and spread
over the buckets like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import discard, documents, stored, with_columns
from tarmac.session import work_path

BUCKET_BYTES = 32 << 20
BUCKETS_PER_TASK = 4
ROW_BYTES = 64
ORDER, BUCKET, TASK = "__order", "__bucket", "__task"


def scatter(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` as stored, with a bucket of about ``BUCKET_BYTES`` and an order within it for each row."""
    columns = docs.columns
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES).cast("long"))).first()[0] or 0
    place_in_input = F.monotonically_increasing_id()
    bucket = F.pmod(F.xxhash64(F.lit(~seed), *columns, place_in_input), F.lit(size // BUCKET_BYTES + 1))
    order = F.xxhash64(F.lit(seed), *columns, place_in_input)
    return stored(docs.withColumns({ORDER: order, BUCKET: bucket.cast("int")}), "scattered")


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Write ``docs`` to ``path`` in one folder per shard and return them as read from there.

    Adds ``shard`` and ``slot``, the record's place in its shard from 0 on; columns of these names
    in ``docs`` are replaced. ``text`` decides bucket sizes; other columns are carried along.
    """
    docs = docs.drop("shard", "slot")
    scattered = scatter(docs, seed)
    sizes = dict(scattered.groupBy(BUCKET).count().collect())
    counts = np.array([sizes.get(b, 0) for b in range(max(sizes, default=0) + 1)])
    starts = np.cumsum(counts) - counts

    def place(key: tuple, bucket: pa.Table) -> pa.Table:
        number = key[1].as_py()
        bucket = bucket.take(np.argsort(bucket.column(ORDER).to_numpy(), kind="stable"))
        order = np.random.default_rng([seed & 0xFFFFFFFF, number]).permutation(len(bucket))
        at = starts[number] + order
        return (
            bucket.drop_columns([ORDER, BUCKET, TASK])
            .append_column("shard", pa.array((at % shards).astype(np.int32)))
            .append_column("slot", pa.array(at // shards))
            .sort_by([("shard", "ascending"), ("slot", "ascending")])
        )

    schema = with_columns(docs.schema, "shard int, slot long")
    tasks = -(-len(counts) // BUCKETS_PER_TASK)
    dealt = scattered.withColumn(TASK, F.floor(F.col(BUCKET) / BUCKETS_PER_TASK).cast("int")).repartitionById(tasks, F.col(TASK))
    shuffled = dealt.groupBy(TASK, BUCKET).applyInArrow(place, schema)
    shuffled.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    discard(scattered)
    return docs.sparkSession.read.schema(schema).parquet(path)


def run_shuffle_into_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with a digest of each text written."""
    shuffled = shuffle_into_shards(documents(spark, tables).select("doc_id", "text"), work_path(spark, "shards"))
    return shuffled.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
