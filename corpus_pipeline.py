"""From raw documents to packed training sequences, in stages that are each written and read again.

Quality rules reject documents, one document of each group of near copies stays, documents that
hold benchmark items go, private values get pseudonyms, and the rest is packed into sequences. Each
function takes ``(spark, docs, sf_dir)``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contained import find_contained
from tarmac.llm.divergence import judge_quality
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import pack, token_pieces
from tarmac.llm.pseudonyms import corpus_key, pseudonymize
from tarmac.llm.tables import documents, row_key, stored


#: Shorter benchmark items stand in many documents by chance and prove no leak.
MIN_ITEM_WORDS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``row``, with the columns that operators read and a key made from the whole row."""
    return docs.select("doc_id", "text", row_key(*docs.columns).alias("key"), F.struct(*docs.columns).alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    rows = docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("key"))
    return judge_quality(rows).where("kept").select("key.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles agree to 0.8 or more; of repeated rows one."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, threshold=0.8).where("key <> first_key").select("key")
    copies = stored(groups.distinct(), "copies")
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item of ``MIN_ITEM_WORDS`` words or more."""
    keyed = _keyed(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    items = items.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= MIN_ITEM_WORDS)
    leaks = find_contained(keyed.select(F.col("key").alias("doc_id"), "text"), items)
    leaks = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    return keyed.join(leaks, "key", "left_anti").select("row.*")


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with pseudonyms for private values; CORPUS_KEY makes them the same in every run."""
    done = pseudonymize(docs, corpus_key())
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(docs, tokenizer), "pieces"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("private values", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
