"""Language-model scores by logistic context mixing over the bits of words.

A text is its lower-cased words, each spelled out byte by byte, and one end mark. Every bit is
predicted from hashed contexts inside its word: the last one, two, three and four bytes, and all
bytes since the word's start. Each context has counts of zeros and ones from the whole training
corpus. Their predictions are mixed in the logistic domain with weights chosen by a gate, how often
the word's start and its last bytes were seen. The weights learn online, each batch of words being predicted
before it is learned from, with the word's own occurrence taken out of the counts. A last table,
also filled online, corrects what the mix states too boldly or too timidly.

As contexts end at the word, each distinct word of the corpus is scored once, and documents sum over
their words. A second gate adapts to the document: it starts from the shares of the languages in the
training corpus and shifts with every word towards those that use the word more than others do. So a
document's probability is a mixture over languages, and its own language label is never read.

What the model holds grows with the training texts. Words lie in a Spark table where those that start
alike stand together, so the counts after a start of ``START`` characters or more are taken from its own
words, exactly. Where very many words share a start, as addresses of web pages do, they are parted by
longer starts, and no task gets them all. Shorter starts and the last few bytes have tables that every
task reads, each sized by the distinct contexts counted in the words.

Nulls count as empty texts, which have the end mark only. Repeated rows are counted as often as they
occur and scored alike.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import discard, documents, row_key, stored, with_columns
from tarmac.llm.text import mix, text_blocks

CONTEXTS = 5
START = 4
LEAST_BITS = 14
SAMPLED_BITS = 4
GATES = 12 * 4
STEPS = 33
CHUNK = 1 << 20
SLICE = 1 << 15
MODEL_PARTS = 64
LANGUAGES = ("en", "de", "fr", "es")
CLASSES = len(LANGUAGES) + 1


#: Counts travel as 16-bit logarithms, zeros in a slot's low half and ones in its high half.
_COUNT_OF = (np.exp2(np.arange(1 << 16) / 2048) - 1).astype(np.float32)


def _packed(counts: np.ndarray) -> np.ndarray:
    codes = np.rint(np.log2(counts + 1) * 2048).clip(0, 65535).astype(np.uint32).reshape(-1, 2)
    return codes[:, 0] | codes[:, 1] << 16


def _stretch(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Spelling:
    """Some words spelled byte by byte, each followed by a blank.

    Words that start alike share the bytes and contexts of that start, so only distinct starts are
    held; ``inside`` leads from every byte of every word to its start.
    """

    def __init__(self, words: pa.Array, counts: np.ndarray, depths: np.ndarray):
        block = next(text_blocks(words, limit=1 << 62))
        data = block.data.copy()
        data[block.ends] = 32
        self.starts, self.sizes = block.starts, block.ends - block.starts + 1
        place = np.arange(len(data)) - np.repeat(self.starts, self.sizes)
        letters = mix((data.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(letters, dtype=np.uint64)])
        before_word = np.repeat(sums[self.starts], self.sizes)
        _, first, self.inside = np.unique(sums[1:] - before_word, return_index=True, return_inverse=True)
        self.data, place = data[first], place[first]
        context, self.contexts = np.zeros(len(first), dtype=np.uint64), []
        for back in range(1, CONTEXTS):
            before = np.where(place >= back, data[first - np.minimum(back, place)], 0).astype(np.uint64)
            context = (context << np.uint64(8)) | before
            self.contexts.append(mix(context + np.uint64(back << 40)))
        self.contexts.append(mix(sums[first] - before_word[first]))
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        #: Whether all words that share the context are among these words.
        self.whole = (characters[1:] - np.repeat(characters[self.starts] + depths, self.sizes))[first] > 0
        #: How often each start occurs.
        self.weights = np.bincount(self.inside, weights=np.repeat(counts, self.sizes), minlength=len(self.data))

    def distinct(self) -> list[np.ndarray]:
        """For each context a sample, chosen by hash, of its distinct pairs with the byte that follows."""
        pairs = [mix(c + self.data) for c in self.contexts]
        pairs[-1] = pairs[-1][~self.whole]
        return [np.unique(p[p >> np.uint64(64 - SAMPLED_BITS) == 0]) for p in pairs]

    def bits(self, sizes: list[int]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each of a byte's eight bits its values and its slots in the contexts' tables.

        Then come the zeros and ones that these words have after each start. ``sizes`` has the tables'
        sizes as powers of two.
        """
        node = np.ones(len(self.data), dtype=np.uint64)
        offsets = np.cumsum([0, *(1 << b for b in sizes[:-1])])
        siblings = self.contexts[-1] & ~np.uint64(255) | self.data
        order = np.argsort(siblings)
        siblings, weights = siblings[order], self.weights[order]
        for shift in range(7, -1, -1):
            bit = (self.data >> shift) & 1
            spread = node * np.uint64(0x9E3779B97F4A7C15)
            slots = [
                ((c ^ spread) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - b)).astype(np.int64) + offset
                for c, b, offset in zip(self.contexts, sizes, offsets, strict=True)
            ]
            group = siblings >> np.uint64(shift + 1)
            new = np.append(True, group[1:] != group[:-1])
            at, of = np.flatnonzero(new), np.empty(len(order), dtype=np.int64)
            of[order] = np.cumsum(new) - 1
            ones = np.add.reduceat(weights * bit[order], at)
            zeros = np.add.reduceat(weights, at) - ones
            yield bit, slots, zeros[of].astype(np.float32), ones[of].astype(np.float32)
            node = node << np.uint64(1) | bit


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Spelling]]:
    """Sorted words in chunks that never part words with the same ``start``."""
    rest: list[pa.Table] = []
    for batch in itertools.chain(batches, [None]):
        rest += [] if batch is None else [pa.Table.from_batches([batch])]
        if not sum(map(len, rest)):
            continue
        table = pa.concat_tables(rest).combine_chunks()
        words = table.column("word").combine_chunks()
        ends = np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64) + 1)
        edges = np.flatnonzero(np.diff(table.column("start").to_numpy())) + 1
        edges = np.append(edges, len(table)) if batch is None else edges
        lo = 0
        while lo < len(table) and (batch is None or ends[-1] - (ends[lo - 1] if lo else 0) >= CHUNK):
            later = edges[edges > lo]
            if not len(later):
                break
            enough = np.searchsorted(ends[later - 1], (ends[lo - 1] if lo else 0) + CHUNK)
            hi = int(later[min(enough, len(later) - 1)])
            part = table[lo:hi]
            yield part, Spelling(words[lo:hi], part.column("trained").to_numpy(), part.column("depth").to_numpy())
            lo = hi
        rest = [table[lo:]]


class Mixer:
    """Gated weights and the final correction, over given context counts."""

    def __init__(self, counts: np.ndarray, sizes: list[int]):
        self.counts, self.sizes = counts, sizes
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS, dtype=np.float32)
        self.speed = np.ones(GATES, dtype=np.float64)
        self.hits = np.zeros((GATES, STEPS, 2), dtype=np.float64)

    @classmethod
    def trained(cls, counts: np.ndarray, sizes: list[int], weights: np.ndarray, hits: np.ndarray) -> Mixer:
        mixer = cls(counts, sizes)
        mixer.weights, mixer.hits = weights, hits
        return mixer

    def _mixed(
        self, slots: list[np.ndarray], whole: np.ndarray, exact: tuple[np.ndarray, np.ndarray], bit: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        votes = np.empty((CONTEXTS, len(slots[0])), dtype=np.float32)
        for i, at in enumerate(slots):
            seen = self.counts.take(at)
            zeros, ones = _COUNT_OF.take(seen & 0xFFFF), _COUNT_OF.take(seen >> 16)
            if i == CONTEXTS - 1:
                zeros, ones = np.where(whole, exact[0], zeros), np.where(whole, exact[1], ones)
            if bit is not None:
                zeros, ones = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
            votes[i] = _stretch(ones, zeros)
            if i == 2:
                near = zeros + ones
        start = np.minimum(np.log2(zeros + ones + 1), 11).astype(np.int64)
        gate = start * 4 + np.minimum(np.log2(near + 1) / 4, 3).astype(np.int64)
        mixed = np.einsum("in,ni->n", votes, self.weights[gate])
        step = np.clip(np.rint(mixed * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
        return votes, gate, mixed, step

    def learn(self, batches: Iterator[pa.RecordBatch]) -> None:
        for _, spelling in _chunks(batches):
            weight = spelling.weights
            for bit, slots, *exact in spelling.bits(self.sizes):
                votes, gate, mixed, step = self._mixed(slots, spelling.whole, exact, bit)
                self.hits += np.bincount((gate * STEPS + step) * 2 + bit, weights=weight, minlength=self.hits.size).reshape(self.hits.shape)
                p = _squash(mixed)
                error = weight * (bit - p)
                self.speed += np.bincount(gate, weights=weight * p * (1 - p) * np.square(votes).sum(axis=0), minlength=GATES)
                for i in range(CONTEXTS):
                    self.weights[:, i] += np.bincount(gate, weights=error * votes[i], minlength=GATES) / self.speed

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """The words in chunks, with the log10 probability of each."""
        states = np.arange(STEPS) - STEPS // 2
        prior = _squash(states / 2)
        ones = (self.hits[..., 1] + 8 * prior) / (self.hits.sum(axis=-1) + 8)
        fixed = np.log(ones / (1 - ones)).astype(np.float32)
        for part, spelling in _chunks(batches):
            total = np.zeros(len(spelling.data), dtype=np.float64)
            for bit, slots, *exact in spelling.bits(self.sizes):
                _, gate, mixed, step = self._mixed(slots, spelling.whole, exact, None)
                final = np.clip((mixed + fixed[gate, step]) / 2, -16, 16)
                total -= np.logaddexp(0, np.where(bit == 1, -final, final))
            yield part, np.add.reduceat(total[spelling.inside], spelling.starts) / np.log(10)


POSTINGS = "block long, word string, " + ", ".join(f"c{k} long" for k in range(CLASSES)) + ", docs binary, keys array<long>"

#: An entry of ``docs`` is a document's number in the block, then a count in the low byte; higher counts take several entries.
MOST = 255


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with the numbers of their documents in the block and their counts.

    The end mark is an empty word; its row also has the keys of the block's documents. Blocks are
    numbered within their partition, so the numbers stay small and compress well.
    """
    numbers = itertools.count(TaskContext.get().partitionId() << 20)
    for batch in batches:
        keys, classes = batch.column("key").to_numpy(), batch.column("class").to_numpy()
        for block in text_blocks(batch.column("text"), lower=True, limit=8 << 20):
            words, own = block.words(), keys[block.first : block.first + len(block)]
            prints, docs = words.fingerprints(), words.documents()
            order = np.argsort(prints, kind="stable")
            prints, docs = prints[order], docs[order]
            new = np.append(True, (prints[1:] != prints[:-1]) | (docs[1:] != docs[:-1]))[: len(prints)]
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(prints)))
            word = np.append(True, prints[at][1:] != prints[at][:-1])[: len(at)]
            first = order[at[word]]
            sizes = words.ends[first] - words.starts[first]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            letters = block.data[np.repeat(words.starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            bounds = np.append(bounds, bounds[-1]).astype(np.int32)
            owners = np.concatenate([docs[at], np.arange(len(block))]).astype(np.int32)
            counts = np.concatenate([counts, np.ones(len(block), dtype=np.int64)])
            lists = np.concatenate([np.flatnonzero(word), [len(at), len(owners)]])
            of, n = classes[block.first + owners], len(lists) - 1
            lasts = np.cumsum(-(-counts // MOST))
            entries = np.repeat(owners.astype(np.uint32) << 8, np.diff(lasts, prepend=0)) | np.uint32(MOST)
            entries[lasts - 1] -= (-counts % MOST).astype(np.uint32)
            places = (np.append(0, lasts)[lists] * 4).astype(np.int32)
            number = next(numbers)
            strings = lambda kind, bounds, data: kind.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, number)), strings(pa.StringArray, bounds, letters),
                    *(pa.array(np.add.reduceat(np.where(of == k, counts, 0), lists[:-1]).astype(np.int64)) for k in range(CLASSES)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(places), pa.py_buffer(entries)]),
                    pa.array([None] * (n - 1) + [own.tolist()], pa.list_(pa.int64())),
                ],
                names=[f.split()[0] for f in POSTINGS.split(", ")],
            )


SUMS = {"tokens": "long", "known": "long", "base": "double", "model": "double"} | {f"language_{k}": "float" for k in range(1, CLASSES)}
SUMS_SCHEMA = "block long, doc int, " + ", ".join(f"{c} {kind}" for c, kind in SUMS.items())


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the words of a partition for each document, by block and number in the block."""
    for batch in batches:
        entries = np.frombuffer(b"".join(batch.column("docs").to_pylist()), dtype=np.uint32)
        docs, counts = (entries >> 8).astype(np.int32), (entries & MOST).astype(np.int64)
        each = np.asarray(pc.binary_length(batch.column("docs"))) // 4
        block = np.repeat(batch.column("block").to_numpy(), each)
        order = np.lexsort((docs, block))
        docs, block = docs[order], block[order]
        at = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (block[1:] != block[:-1]))[: len(docs)])
        counts = counts[order]
        sums = [np.add.reduceat(np.repeat(batch.column(c).to_numpy(), each)[order] * counts, at) for c in SUMS]
        kinds = {"long": np.int64, "float": np.float32, "double": np.float64}
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[at]), pa.array(docs[at]), *(pa.array(x.astype(kinds[k])) for x, k in zip(sums, SUMS.values(), strict=True))],
            names=["block", "doc", *SUMS],
        )


def dealt_by_start(words: DataFrame) -> DataFrame:
    """Distinct ``word`` in a stored table where those with the same ``start`` stand together, sorted.

    ``start`` is a hash of a word's first ``depth`` characters. That depth is ``START``, and doubles
    for words whose start fills more than a chunk, until none does or the words are alone.
    """
    crowds, words = [], words.withColumn("depth", F.lit(START))
    while True:
        words = words.withColumn("start", F.xxhash64(F.substring("word", F.lit(1), F.col("depth"))))
        size = F.sum(F.octet_length("word") + F.lit(1).cast("long"))
        crowded = words.groupBy("start").agg(size.alias("size"), F.count("*").alias("n"))
        crowds.append(stored(crowded.where((F.col("size") > CHUNK) & (F.col("n") > 1)).select("start", F.lit(2).alias("times")), "crowded-starts"))
        if crowds[-1].isEmpty():
            break
        words = words.join(crowds[-1], "start", "left").withColumn("depth", F.col("depth") * F.coalesce("times", F.lit(1))).drop("times")
    table = stored(words.repartition("start").sortWithinPartitions("word"), "words")
    discard(*crowds)
    return table


def table_sizes(words: DataFrame) -> list[int]:
    """The size of each context's table as a power of two, from the distinct contexts in ``words``.

    A byte after a context has up to eight slots, most of them shared with other bytes.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.uint64)] * CONTEXTS
        for _, spelling in _chunks(batches):
            found = [np.union1d(a, b) for a, b in zip(found, spelling.distinct(), strict=True)]
        for i, pairs in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), i)), pa.array(pairs.view(np.int64))], names=["context", "pair"])

    pairs = dict(words.mapInArrow(sample, "context long, pair long").distinct().groupBy("context").count().collect())
    return [max(LEAST_BITS, (pairs.get(i, 0) << SAMPLED_BITS + 3).bit_length()) for i in range(CONTEXTS)]


def train(words: DataFrame) -> tuple[Broadcast, list[int], np.ndarray, np.ndarray]:
    """A model of ``words``, distinct ``word`` with their ``trained`` counts over 0.

    They come from ``dealt_by_start``. Returns the context counts, as sent to the executors,
    the tables' sizes, the mixing weights and the final correction.
    """
    words = words.select("word", "trained", "depth", "start").coalesce(MODEL_PARTS)
    sizes = table_sizes(words)
    size = sum(2 << b for b in sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros(size, dtype=np.float64)
        for _, spelling in _chunks(batches):
            shared_starts = np.where(spelling.whole, 0, spelling.weights)
            for bit, slots, *_ in spelling.bits(sizes):
                for at in slots[:-1]:
                    np.add.at(tables, at * 2 + bit, spelling.weights)
                np.add.at(tables, slots[-1] * 2 + bit, shared_starts)
        for number, part in enumerate(tables.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part.astype(np.float32).tobytes()])], names=["slice", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), dtype=np.float32).astype(np.float64) for p in parts.column("counts"))
        return pa.table({"slice": parts.column("slice")[:1], "counts": [_packed(total).tobytes()]})

    counts = np.zeros((size // SLICE, SLICE // 2), dtype=np.uint32)
    sums = words.mapInArrow(count, "slice long, counts binary").groupBy("slice").applyInArrow(add, "slice long, counts binary")
    for number, part in sums.collect():
        counts[number] = np.frombuffer(part, dtype=np.uint32)
    shared = words.sparkSession.sparkContext.broadcast(counts.ravel())
    del counts

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(shared.value, sizes)
        mixer.learn(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a.astype(np.float64).tobytes()]) for a in (mixer.weights, mixer.speed, mixer.hits)], names=["weights", "speed", "hits"]
        )

    weights, speed, hits = np.zeros((GATES, CONTEXTS)), np.zeros((GATES, 1)), np.zeros((GATES, STEPS, 2))
    for row in words.mapInArrow(learn, "weights binary, speed binary, hits binary").collect():
        own = np.frombuffer(row.speed).reshape(-1, 1)
        weights, speed = weights + own * np.frombuffer(row.weights).reshape(weights.shape), speed + own
        hits += np.frombuffer(row.hits).reshape(hits.shape)
    return shared, sizes, (weights / np.maximum(speed, 1e-9)).astype(np.float32), hits


def score_documents(docs: DataFrame) -> DataFrame:
    """Token counts and log10 probabilities of each document, by ``key``.

    ``docs`` has ``key`` (see ``row_key``), ``text``, ``lang`` and ``held_out``; the model learns from
    rows where that is false. Other columns are ignored. ``base_score`` is the sum over tokens of
    log10((c + 1) / (N + V + 1)), with a token's count c, all N and the V distinct training tokens.
    """
    language = F.coalesce(F.array_position(F.array(*map(F.lit, LANGUAGES)), F.coalesce("lang", F.lit(""))), F.lit(0))
    postings = stored(
        docs.select("key", "text", F.when(F.col("held_out"), -1).otherwise(language).cast("int").alias("class"))
        .mapInArrow(_postings, POSTINGS),
        "postings",
    )
    by_class = [f"c{k}" for k in range(CLASSES)]
    counted = stored(
        postings.groupBy("word").agg(*[F.sum(c).alias(c) for c in by_class]).withColumn("trained", sum(F.col(c) for c in by_class)),
        "counted-words",
    )
    words = dealt_by_start(counted)
    discard(counted)
    known = words.where("trained > 0")
    total, distinct, *shares = known.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in by_class]
    ).first()
    shares = [(n + 0.1) / (total + 0.1 * CLASSES) for n in shares]
    counts, sizes, weights, hits = train(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in Mixer.trained(counts.value, sizes, weights, hits).score(batches):
            yield from part.append_column("model", pa.array(scores)).combine_chunks().to_batches()

    scored = words.mapInArrow(score, with_columns(words.schema, "model double"))
    share = [(F.col(c) + F.lit(p)) / (F.col("trained") + 1) for c, p in zip(by_class, shares, strict=True)]
    scored = stored(
        scored.select(
            "word", "model", F.log10(F.col("trained") + 1).alias("base"), (F.col("trained") > 0).cast("int").alias("known"),
            *[F.log10(x / F.lit(p)).cast("float").alias(f"language_{k}") for k, (x, p) in enumerate(zip(share, shares, strict=True))],
        ), "scored-words",
    )
    counts.destroy()
    discard(words)
    # A language's share of a word is set against its share of all words the model expects, so that
    # the mixture stays a probability.
    expected = scored.agg(*[
        F.coalesce(F.sum(F.pow(F.lit(10.0), "model") * (F.pow(F.lit(10.0), f"language_{k}") - 1)), F.lit(0.0)) for k in range(CLASSES)
    ]).first()
    # The first language counts with the model and the others against it, which saves a sum.
    against_first = {f"language_{k}": F.col(f"language_{k}") - F.col("language_0") for k in range(1, CLASSES)}
    sums = (
        postings.select("block", "word", "docs").join(scored, "word")
        .withColumns({"tokens": F.lit(1), "model": F.col("model") + F.col("language_0"), **against_first})
        .select("block", "docs", *SUMS)
        .mapInArrow(_document_sums, SUMS_SCHEMA)
        .groupBy("block", "doc").agg(*[F.sum(c).alias(c) for c in SUMS])
    )
    keys = postings.where("word = ''").select("block", F.posexplode("keys").alias("doc", "key"))
    languages = F.array(*[
        (F.col(f"language_{k}") if k else F.lit(0.0)) - F.col("tokens") * F.log10(F.lit(1 + e)) + F.log10(F.lit(p)) for k, (p, e) in enumerate(zip(shares, expected, strict=True))
    ])
    most = F.array_max("languages")
    mixture = most + F.log10(F.aggregate("languages", F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - most)))
    return keys.join(sums, ["block", "doc"]).dropDuplicates(["key"]).withColumn("languages", languages).select(
        "key", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.log10(F.lit(total + distinct + 1.0))).alias("base_score"), (F.col("model") + mixture).alias("score"),
    )


def run_score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's score under a model learned from six sevenths of the documents."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = documents(spark, tables).select(
        "doc_id", "text", "lang", row_key("doc_id", "text").alias("key"), (F.crc32(name.cast("binary")) % 7 == 2).alias("held_out")
    )
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return docs.select("doc_id", "key", "held_out", size.alias("size")).join(score_documents(docs), "key").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("size")).alias("bits_per_byte"),
    )
