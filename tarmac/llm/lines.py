"""Removal of lines that other documents hold too, such as menus, notices and licences.

Every line gets a key: its text without surrounding blanks and with A-Z in lower case, hashed. Keys of
``min_length`` characters or more that stand in ``min_documents`` documents lose all their lines,
except in the document of the smallest ``doc_id``. Documents are put together again from the lines
between the dropped ones. Only DataFrame functions are used.

A document sends each of its keys once, so a line that a text repeats a million times counts as one
row. Two joins follow: one finds the dropped lines, and Spark splits its partitions where one line is
very common; the other gives each document its line numbers. Only the second one moves text.

A null text counts as an empty one, and an empty text has one empty line. Repeated rows each count as a
document, and all rows of the smallest ``doc_id`` keep their lines. A null ``doc_id`` comes after all
others. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import documents

BLANKS = " \t\n\x0b\f\r"


def _line_keys(text: Column, min_length: int) -> Column:
    """One 128-bit key for each line of the text, null for lines too short to count."""

    def key(line: Column) -> Column:
        line = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(line) >= min_length, F.md5(line))

    return F.transform(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n"), key)


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines whose sorted numbers, from 0 on, are in ``dropped``."""

    def rest(lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), dropped)
        after = F.concat(dropped, F.array(F.size(lines)))
        runs = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        return F.array_join(F.flatten(runs), "\n")

    # The lines pass through an array of one, so that the text is split once and not for each run.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def drop_common_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without common lines, ``n_lines`` before dropping, and ``n_dropped``."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("version", F.xxhash64("text"))
    keys = docs.select("doc_id", "version", _line_keys(F.col("text"), min_length).alias("keys"))
    common = (
        keys.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        .groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where(F.col("n") >= min_documents)
    )
    dropped = (
        keys.select("doc_id", "version", F.posexplode("keys").alias("line", "key")).where("key is not null")
        .join(common, "key").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
        .select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "dropped")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return docs.join(dropped, same, "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def run_drop_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of every document without the lines that it shares with earlier ones."""
    left = drop_common_lines(documents(spark, tables))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
