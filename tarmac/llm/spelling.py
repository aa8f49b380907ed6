"""Spelling variants: words one edit apart, each led to the much more frequent form it stands for.

Words that differ by one inserted, deleted or replaced character are found with permuterm rotations.
A word with an end mark, ``house$``, is written in all its rotations, for example ``se$hou``. The last
character of a rotation is the one that an edit may touch; the rest, ``se$ho``, is what all words share
that differ only there. Sorted by that rest, the words ``house``, ``hoise`` and ``hose`` (whose own
rotation is ``se$ho``) lie side by side. Such a run holds a word for each character of the alphabet at
most, and each of its words needs only the run's size and its two most frequent words, so no pairs are
written.

Following forms takes few steps, since each one is at least ``factor`` times as frequent as the last.

Words are maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case. Null and
empty texts have none. Repeated rows count as often as they occur. Columns other than ``text`` are
ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other characters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of enough characters and occurrences."""
    pattern = re.compile(LETTERS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column("text"):
                counts.update(pattern.findall(lower_ascii(text.as_py() or "")))
            found = {word: n for word, n in counts.items() if len(word) >= min_length}
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

    counted = docs.select("text").mapInArrow(rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near`` and the most frequent one, ``near``.

    ``words`` has each ``word`` once, without the end mark ``$``, and ``n``. ``near`` is a struct of ``n`` and
    ``word``; of equally frequent ones it is the first in code-point order.
    """
    turned = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at")).select(
        "word", "n", F.expr("concat(substring(word, at + 1), '$', substring(word, 1, at))").alias("rotation")
    )
    whole = F.struct(F.col("rotation").alias("rest"), F.lit("").alias("edited"))
    skipping = F.expr("struct(left(rotation, length(rotation) - 1) as rest, right(rotation, 1) as edited)")
    entries = turned.select("word", "n", F.inline(F.array(whole, skipping))).where("edited <> '$'")

    run = Window.partitionBy("rest").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", "word")
    # Dropping any of several equal letters in a row gives one and the same word: the first of them counts.
    counted = (F.col("edited") != "") & (F.col("edited") != F.expr("right(rest, 1)"))
    seen = entries.select(
        "word", "edited", counted.alias("counted"),
        F.first(entry).over(run).alias("top"), F.nth_value(entry, 2).over(run).alias("next"),
        F.count_if(F.col("edited") != "").over(run).alias("edits"), F.count_if(counted).over(run).alias("shorter_by_one"),
        F.count_if(F.col("edited") == "").over(run).alias("wholes"),
    ).where("next is not null")
    near = F.when(F.col("edited") == "", F.col("shorter_by_one")).otherwise(
        F.col("edits") - 1 + F.when(F.col("counted"), F.col("wholes")).otherwise(0)
    )
    best = F.when(F.col("top.word") == F.col("word"), F.col("next")).otherwise(F.col("top"))
    return (
        seen.select("word", near.alias("near"), best.alias("best"))
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best.n")).alias("n"), "best.word")).alias("best"))
        .select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("near"))
    )


def follow(links: DataFrame, steps: int) -> DataFrame:
    """Where each ``word`` ends after following ``form`` up to ``steps`` times; every turn doubles the distance."""
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        ahead = links.select(F.col("word").alias("form"), F.col("form").alias("further"))
        links = links.join(ahead, "form", "left").select("word", F.coalesce("further", "form").alias("form"))
        links = stored(links, "forms")
    return links


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Each word with its near words and the form it stands for.

    ``words`` has each ``word`` once and its number of occurrences ``n``. ``form`` is the most frequent
    near word if it occurs at least ``factor`` times as often, otherwise null, as is ``form_n``. ``root`` is
    the last form on the way from the word, or the word itself.
    """
    near = words.join(near_words(words), "word", "left")
    linked = F.col("near.n") >= factor * F.col("n")
    found = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(linked, F.col("near.word")).alias("form"), F.when(linked, F.col("near.n")).alias("form_n"),
    ), "variants")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = follow(found.where("form is not null").select("word", "form"), int(math.log(most, factor)) + 1)
    return found.join(roots.withColumnRenamed("form", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """The words of whole texts, grouped by :func:`group_variants`."""
    return group_variants(stored(count_words(docs, min_length, min_count), "words"), factor)
