"""Collocations: phrases whose words stand together far more often than their parts suggest.

Every word starts a suffix, the next few words of its piece of text. Suffixes are dealt to buckets by
their leading words, so that one bucket holds all suffixes that can begin with the same phrase. In the
bucket, pointers to them are ordered by multikey three-way quicksort: each part of the pointers is
split at a pivot's word into smaller, equal and greater, and only the equal part moves on to the next
word. The size of an equal part is the count of its phrase. Parts smaller than ``min_count`` are given
up, so rare suffixes are never sorted out. All parts of a bucket are split at once, in numpy.

A suffix is dealt by its first word unless that word is common, then by the first two, and so on; its
common beginnings, such as ``of the``, are dealt apart. Equal entries of a block of text are merged first,
so a bucket gets no more of any phrase than one entry a block. Common words are those with a thousandth
of all words, and therefore at most a thousand: blocks report the words that fill a thousandth of the
block, and words with two thousandths of the corpus cannot escape all of them.

Texts are lower-cased in A-Z and split into pieces at ``.,;:!?`` and line ends, and those into words at
blanks and tabs. A null text is empty; a null ``lang`` counts as ``und``. Repeated rows count as often as
they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import documents, stored
from tarmac.llm.text import Block, Spans, mix, text_blocks

BLOCK_BYTES = 2 << 20
BUCKET_WORDS = 500_000
COMMON = 1000

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2


class Pieces:
    """The words of a block, joined by one space, with a line feed after the last word of a piece."""

    def __init__(self, block: Block):
        kind = _KIND[block.data]
        inside = kind == 0
        after = np.append(False, inside[:-1]) & ~inside
        ends = np.flatnonzero(after)
        starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
        breaks = np.append(0, np.cumsum(kind == 2))
        self.fingerprints = Spans(block.byte_values())(starts, ends)
        self.document = np.searchsorted(block.starts, starts, side="right") - 1
        self.last = breaks[np.append(starts[1:], len(kind))] > breaks[ends]
        kept = inside | after
        self.data = block.data[kept]
        self.ends = np.flatnonzero(after[kept])
        self.starts = np.append(0, self.ends[:-1] + 1)[: len(self.ends)]
        self.data[self.ends] = np.where(self.last, 10, 32)

    def lengths(self, most: int) -> np.ndarray:
        """How many words the suffix of each word has, up to ``most``."""
        n = np.ones(len(self.last), dtype=np.int64)
        going = ~self.last
        for ahead in range(1, most):
            n += going
            going = going & ~np.append(self.last[ahead:], np.ones(min(ahead, len(self.last)), dtype=bool))
        return n


def word_totals(docs: DataFrame) -> DataFrame:
    """Occurrences by ``lang``: of all words where ``word`` is null, else of a word common in some blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in text_blocks(batch.column("text"), lower=True, limit=BLOCK_BYTES):
                pieces = Pieces(block)
                each = np.bincount(pieces.document, minlength=len(block))
                words, n = np.unique(pieces.fingerprints, return_counts=True)
                common = n * COMMON >= len(pieces.fingerprints)
                yield pa.RecordBatch.from_arrays([
                    pa.array(langs[block.first : block.first + len(block)] + [None] * int(common.sum()), pa.string()),
                    pa.concat_arrays([pa.nulls(len(block), pa.int64()), pa.array(words[common].view(np.int64))]),
                    pa.array(np.append(each, n[common])),
                ], names=["lang", "word", "n"])

    return docs.mapInArrow(rows, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _deal(pieces: Pieces, langs: np.ndarray, common: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The block's distinct entries: word, first and last length that they count for, route and count."""
    at = np.arange(len(pieces.starts))
    size = pieces.lengths(most)
    spot = np.searchsorted(common, pieces.fingerprints)
    is_common = np.append(common, 0)[spot] == pieces.fingerprints if len(common) else np.zeros(len(at), dtype=bool)
    first = np.ones(len(at), dtype=np.int64)
    going = is_common
    for ahead in range(1, most):
        first += going & (size > ahead)
        going = going & np.append(is_common[ahead:], np.zeros(min(ahead, len(at)), dtype=bool))
    entries = [(at, first, size)]
    for length in range(1, most):
        short = at[first > length]
        entries.append((short, np.full(len(short), length), np.full(len(short), length)))
    at, first, size = (np.concatenate(c) for c in zip(*entries, strict=True))

    whole = mix(langs[pieces.document[at]] + first.astype(np.uint64))
    route = mix(langs[pieces.document[at]])
    for ahead in range(most):
        word = pieces.fingerprints[np.minimum(at + ahead, len(pieces.starts) - 1)]
        whole = np.where(size > ahead, mix(whole ^ word), whole)
        route = np.where(first > ahead, mix(route ^ word), route)
    _, kept, count = np.unique(whole, return_index=True, return_counts=True)
    return at[kept], first[kept], size[kept], route[kept], count


def _slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that share one buffer, cut at the given places in it."""
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def suffixes_by_bucket(docs: DataFrame, common: np.ndarray, buckets: int, most: int) -> DataFrame:
    """Suffixes of up to ``most`` words, packed: a row for each block of text, language and bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            seeds = Spans(Block(names.dictionary, 0).byte_values())(*_bounds(names.dictionary))
            for block in text_blocks(batch.column("text"), lower=True, limit=BLOCK_BYTES):
                pieces = Pieces(block)
                if not len(pieces.starts):
                    continue
                lang = codes[block.first : block.first + len(block)]
                at, first, size, route, count = _deal(pieces, seeds[lang], common, most)
                group = (route % np.uint64(buckets)).astype(np.int64) * len(seeds) + lang[pieces.document[at]]
                order = np.argsort(group, kind="stable")
                at, first, size, count, group = (c[order] for c in (at, first, size, count, group))
                lengths = pieces.ends[at + size - 1] + 1 - pieces.starts[at]
                ends = np.cumsum(lengths)
                text = pieces.data[np.repeat(pieces.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])]
                text[ends - 1] = 10
                cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
                yield pa.RecordBatch.from_arrays([
                    pa.array((group[cuts[:-1]] // len(seeds)).astype(np.int32)),
                    names.dictionary.take(pa.array(group[cuts[:-1]] % len(seeds))),
                    _slices(text, np.append(0, ends)[cuts]),
                    _slices(first.astype(np.uint8), cuts),
                    _slices(count.astype(np.int32), cuts * 4),
                ], names=["bucket", "lang", "phrases", "firsts", "counts"])

    return docs.mapInArrow(rows, "bucket int, lang string, phrases binary, firsts binary, counts binary")


def _bounds(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    block = Block(strings, 0)
    return block.starts, block.ends


def equal_parts(
    words: np.ndarray, at: np.ndarray, size: np.ndarray, first: np.ndarray, count: np.ndarray, group: np.ndarray, least: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of suffix pointers, as lengths, one pointer for each phrase, and counts.

    Suffix ``i`` is the words ``at[i]`` to ``at[i] + size[i]``, stands for ``count[i]`` equal ones and counts
    for phrases of ``first[i]`` words or more. Suffixes of different ``group`` stay apart. All parts are split
    in every turn; parts that stand for fewer than ``least`` suffixes are given up.
    """
    pointer = np.arange(len(at))
    part = np.zeros(len(at), dtype=np.int64)
    depth = np.zeros(1, dtype=np.int64)
    key = group.astype(np.int64)
    while len(pointer):
        bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        pivot = key[(bounds[:-1] + bounds[1:]) // 2]
        side = np.sign(key - pivot[part]) + 1
        target = part * 3 + side
        total = np.bincount(target, weights=count[pointer], minlength=3 * len(depth)).astype(np.int64)

        equal = np.flatnonzero(side == 1)
        counted = equal[first[pointer[equal]] <= depth[part[equal]]]
        n = np.bincount(part[counted], weights=count[pointer[counted]], minlength=len(depth)).astype(np.int64)
        some = np.zeros(len(depth), dtype=np.int64)
        some[part[equal]] = pointer[equal]
        for length in np.unique(depth[n >= least]):
            found = (depth == length) & (n >= least)
            if length:
                yield int(length), some[found], n[found]

        going = (total[target] >= least) & ((side != 1) | (size[pointer] > depth[part]))
        pointer, target, key = pointer[going], target[going], key[going]
        order = np.argsort(target, kind="stable")
        pointer, target, key = pointer[order], target[order], key[order]
        deeper = target % 3 == 1
        new = np.append(True, target[1:] != target[:-1])[: len(target)]
        depth = depth[target[new] // 3] + deeper[new]
        part = np.cumsum(new) - 1
        moved = np.flatnonzero(deeper)
        key[moved] = words[at[pointer[moved]] + depth[part[moved]] - 1]


def count_phrases(docs: DataFrame, common: np.ndarray, buckets: int, most: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, its ``words`` and its count ``n``, for all phrases of up to ``most`` words."""

    def count(bucket: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(bucket.column(name).to_pylist()), dtype=kind)
        text = join("phrases", np.uint8)
        ends = np.flatnonzero((text == 10) | (text == 32))
        last = np.flatnonzero(text[ends] == 10)
        starts = np.append(0, ends[:-1] + 1)
        tokens = _slices(np.where(text == 10, np.uint8(32), text), np.append(0, ends + 1))
        at = np.append(0, last[:-1] + 1)
        langs = bucket.column("lang").combine_chunks().dictionary_encode()
        each = [len(f) for f in bucket.column("firsts").to_pylist()]
        lang = np.repeat(langs.indices.to_numpy(), each)
        out = []
        words = tokens.dictionary_encode().indices.to_numpy().astype(np.int64)
        for length, pointer, n in equal_parts(words, at, last + 1 - at, join("firsts", np.uint8), join("counts", np.int32), lang, min_count):
            cut = zip(starts[at[pointer]], ends[at[pointer] + length - 1], strict=True)
            phrases = pa.array([text[a:b].tobytes() for a, b in cut], pa.binary()).cast(pa.string())
            names = langs.dictionary.take(pa.array(lang[pointer]))
            out.append(pa.table({"lang": names, "phrase": phrases, "words": pa.array(np.full(len(n), length, np.int32)), "n": n}))
        schema = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()})
        return pa.concat_tables([schema.empty_table(), *[t.cast(schema) for t in out]])

    packed = suffixes_by_bucket(docs, common, buckets, most)
    return packed.groupBy("bucket").applyInArrow(count, "lang string, phrase string, words int, n long")


def _scores(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: ``score`` and the counts of both parts."""
    part = lambda side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"n_{side}"))
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cut = phrases.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("each"), F.explode(F.expr("sequence(1, words - 1)")).alias("k")
    ).select(
        "lang", "phrase", "words", "a", "k", F.expr("concat_ws(' ', slice(each, 1, k))").alias("left"),
        F.expr("concat_ws(' ', slice(each, k + 1, words - k))").alias("right"),
    )
    joined = cut.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    joined = joined.withColumns({"a2": wide("a") * wide("a") * 1_000_000, "lr": wide("n_left") * wide("n_right")})
    weakest = F.min(F.struct(F.expr("a2 div lr").alias("score"), "k", F.col("n_left").alias("l"), F.col("n_right").alias("r")))
    return joined.groupBy("lang", "phrase", "words", "a").agg(weakest.alias("cut")).select("lang", "phrase", "words", "a", "cut.*").drop("k")


def _mostly_inside_longer(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that stand inside one longer phrase in at least ``share`` percent of their occurrences."""
    inner = phrases.where("words > 2").select("lang", "n", F.split("phrase", " ").alias("each"), F.explode(F.expr("sequence(2, words - 1)")).alias("length"))
    inner = inner.select("lang", "n", "each", "length", F.explode(F.expr("sequence(1, size(each) - length + 1)")).alias("start"))
    inner = inner.select("lang", F.expr("concat_ws(' ', slice(each, start, length))").alias("phrase"), "n")
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("n_longer"))
    return phrases.join(longest, ["lang", "phrase"]).where(F.col("n_longer") * 100 >= F.col("n") * share).select("lang", "phrase")


def collocations(docs: DataFrame, most: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together, best first by ``rank``.

    With ``a`` occurrences of a phrase, and ``l`` and ``r`` of its parts before and after a cut, the score is
    floor(1,000,000 a a / (l r)) at the cut where it is lowest. Phrases need ``min_count`` occurrences, and
    drop out if ``inside_percent`` of these lie in one longer phrase. ``n`` counts the language's words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    totals = stored(word_totals(docs), "word-totals")
    words = totals.where("word is null").select("lang", "n")
    n_words = words.agg(F.sum("n")).first()[0] or 0
    common = totals.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * COMMON >= n_words)
    common = np.sort(np.array([r.word for r in common.select("word").collect()], dtype=np.int64).view(np.uint64))
    phrases = stored(count_phrases(docs, common, n_words // BUCKET_WORDS + 1, most, min_count), "phrases")

    scored = _scores(phrases).join(_mostly_inside_longer(phrases.where("words > 1"), inside_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The first 2000 collocations of each language in all documents."""
    return collocations(documents(spark, tables))
