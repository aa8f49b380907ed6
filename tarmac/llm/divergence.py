"""Quality rules: documents whose characters and common words are spread unlike their language.

Two histograms describe a document: its characters by class, and its words by a short list of common
words of several languages, with one place for all others. References are learned for every language
of the corpus: the median share of each class over all its documents that pass the base rules and are
long enough, so that junk does not shift them. A document is rejected if the Jensen-Shannon distance
(base 2, between 0 and 1) to its language's reference is too large. Short texts have rough
histograms, so each distance is judged only from a minimum length on.

Texts are read twice, once to learn and once to judge, and nothing is stored or shuffled in between.

A null text has no words. A document without a language is compared with the nearest reference. One
whose language has no text long enough to learn from is judged by the base rules alone. Repeated rows are
judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import documents, with_columns
from tarmac.llm.text import _SPACE, Block, Spans, Words, mix, text_blocks

#: Common function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on are as with he be at by this from or had not but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par sur au pas plus ne se il ce avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero".split(),
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
SYMBOLS = b"#*$%&|<>"
MIN_WORDS_BASE, MAX_REPEAT_PERCENT = 10, 20

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True
#: Lower case, upper case, digits, blanks, punctuation, symbols, characters beyond ASCII.
_CLASSES = 7
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[_SPACE] = 0, 1, 2, 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[192:] = 6
_CLASS[128:192] = _CLASSES

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(prints: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint how often its document has it, and whether it is the first of its kind."""
    _, first, kind, counts = np.unique(
        mix(prints ^ mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True
    )
    is_first = np.zeros(len(prints), dtype=bool)
    is_first[first] = True
    return counts[kind], is_first


def _per_document(flags: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[hi] - sums[lo]


def _repeat_words(words: Words, prints: np.ndarray, size: int = 5) -> np.ndarray:
    sizes = np.maximum(words.hi - words.lo - size + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.repeat(words.lo - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    often, _ = _repeated(Spans(prints)(starts, starts + size), doc)
    starts = starts[often > 1]
    change = np.bincount(starts, minlength=len(prints) + 1) - np.bincount(starts + size, minlength=len(prints) + 1)
    return _per_document(np.cumsum(change)[:-1] > 0, words.lo, words.hi)


def _duplicate_lines(block: Block) -> np.ndarray:
    ends = np.flatnonzero(block.data == 10)
    starts = np.append(0, ends[:-1] + 1)
    inside = np.concatenate([[0], np.cumsum(~_SPACE[block.data])])
    some = inside[ends] > inside[starts]
    starts, ends = starts[some], ends[some]
    doc = np.searchsorted(block.starts, starts, side="right") - 1
    _, first = _repeated(Spans(block.byte_values())(starts, ends), doc)
    return np.bincount(doc[~first], minlength=len(block))


def _shares(bins: np.ndarray, doc: np.ndarray, docs: int, size: int) -> np.ndarray:
    counts = np.bincount(doc * size + bins, minlength=docs * size).reshape(docs, size).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _profiles(names: list[str]):
    common = Block(pa.array(WORDS, pa.string()), 0).words().fingerprints()
    order = np.argsort(common)
    common = common[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = block.words()
                prints, starts = words.fingerprints(), (block.data & 0xC0) != 0x80
                sizes = np.concatenate([[0], np.cumsum(starts)])
                letters = np.concatenate([[0], np.cumsum(sizes[words.ends] - sizes[words.starts])])
                lower = Block(batch.column("text")[block.first : block.first + len(block)], 0, lower=True).words().fingerprints()
                at = np.minimum(np.searchsorted(common, lower), len(common) - 1)
                kind = np.where(common[at] == lower, order[at], len(common))
                owner = np.repeat(np.arange(len(block)), block.ends - block.starts + 1)
                classes = _CLASS[block.data]
                real = classes < _CLASSES
                counts = [
                    words.hi - words.lo, letters[words.hi] - letters[words.lo],
                    _per_document(_IS_SYMBOL[block.data], block.starts, block.ends),
                    _duplicate_lines(block), _repeat_words(words, prints),
                ]
                shares = [
                    _shares(classes[real], owner[real], len(block), _CLASSES),
                    _shares(kind, words.documents(), len(block), len(common) + 1),
                ]
                lists = [
                    pa.ListArray.from_arrays(np.arange(len(s) + 1, dtype=np.int32) * s.shape[1], pa.array(s.ravel())) for s in shares
                ]
                here = slice(block.first, block.first + len(block))
                failed = (counts[0] < MIN_WORDS_BASE) | (100 * counts[-1] > MAX_REPEAT_PERCENT * counts[0])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n)[here] for n in names), *map(pa.array, counts), pa.array(failed), *lists],
                    names=[*names, *COUNTS, "base_failed", "characters", "common_words"],
                )

    return rows


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``shares`` to ``reference``."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1) for p in (shares, np.broadcast_to(reference, shares.shape))]
    return np.sqrt(np.maximum(sum(parts) / 2, 0))


_COUNTED = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean"


def learn_references(docs: DataFrame, min_words: int = 100) -> dict[str, list[np.ndarray]]:
    """For each language the median histograms of characters and of common words; one small row a language."""
    median = lambda name, size: F.array(*[F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(size)]).alias(name)
    profiles = docs.select("lang", "text").where("lang is not null").mapInArrow(
        _profiles(["lang"]), f"lang string, {_COUNTED}, characters array<float>, common_words array<float>"
    )
    learned = (
        profiles.where(~F.col("base_failed") & (F.col("n_words") >= min_words))
        .groupBy("lang").agg(median("characters", _CLASSES), median("common_words", len(WORDS) + 1)).collect()
    )
    return {r.lang: [np.array(h, dtype=np.float64) / max(sum(h), 1e-9) for h in (r.characters, r.common_words)] for r in learned}


def judge_quality(
    docs: DataFrame, max_character_distance: float = 0.18, max_word_distance: float = 0.45,
    min_words: int = 50, min_reference_words: int = 100,
) -> DataFrame:
    """Counts, distances and a verdict for each document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``key``, a column of any type that is carried along;
    other columns are ignored. ``base_failed`` marks documents under 10 words or with over a fifth of their
    words in repeated 5-word runs, ``kept`` those that pass these rules and both distances. Distances are
    null below ``min_words`` words and where there is no reference.
    """
    references = learn_references(docs, min_reference_words)
    codes = {lang: i for i, lang in enumerate(references)}
    # The last row stands for languages without a reference.
    tables = [np.array([r[i] for r in references.values()] + [np.zeros(size)]) for i, size in enumerate((_CLASSES, len(WORDS) + 1))]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            code = np.array([codes.get(lang, len(codes)) for lang in langs], dtype=np.int64)
            unnamed = np.array([lang is None for lang in langs], dtype=bool)
            found = []
            for name, table in zip(("characters", "common_words"), tables, strict=True):
                shares = batch.column(name).flatten().to_numpy().reshape(len(batch), table.shape[1]).astype(np.float64)
                far = distance(shares, table[code])
                if unnamed.any() and references:
                    far[unnamed] = np.min([distance(shares[unnamed], reference) for reference in table[:-1]], axis=0)
                found.append(far)
            unjudged = (batch.column("n_words").to_numpy() < min_words) | ((code == len(codes)) & ~(unnamed & bool(references)))
            near = (found[0] <= max_character_distance) & (found[1] <= max_word_distance)
            kept = ~np.asarray(batch.column("base_failed")) & (unjudged | near)
            columns = batch.select(["doc_id", "key", *COUNTS, "base_failed"])
            yield pa.RecordBatch.from_arrays(
                [*columns.columns, *(pa.array(f, mask=unjudged) for f in found), pa.array(kept)],
                names=[*columns.schema.names, "character_distance", "word_distance", "kept"],
            )

    carried = docs.select("doc_id", "key", "lang", "text")
    profiles = _profiles(["doc_id", "key", "lang"])
    out = with_columns(docs.select("doc_id", "key").schema, f"{_COUNTED}, character_distance double, word_distance double, kept boolean")
    return carried.mapInArrow(lambda batches: verdicts(profiles(batches)), out)


def run_judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = documents(spark, tables)
    return judge_quality(docs.withColumn("key", F.lit(0).cast("long"))).drop("key")
