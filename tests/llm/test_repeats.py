"""Repeated passages and byte strings against a plain count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm import phrases, suffixes


def made_up_texts():
    """Texts made up for the test: copies, edited copies, shared passages, periodic and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    source, passage = prose(200), prose(40)
    texts = [None, "", " \n\t", "one", source, source, "x" * 900, "ab " * 300, prose(34), prose(35)]
    for _ in range(25):
        words = source.split(" ")
        words[rng.randrange(200)] = "changed"
        del words[: rng.randrange(60)]
        texts.append("\n".join(words))
    for _ in range(20):
        texts.append(f"{prose(rng.randint(0, 50))} {passage[rng.randrange(30):]}  {prose(rng.randint(0, 50))}")
    return texts + [prose(rng.randint(1, 300)) for _ in range(30)]


def cover(sequences, length):
    """Positions that a repeated window of each sequence covers, counting every window."""
    seen = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        mask = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i : i + length])] > 1:
                mask[i : i + length] = [True] * length
        out.append(mask)
    return out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(None, "a null id"), (7, "ab " * 300)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clashing name")).repartition(3).write.parquet(
        f"{path}/documents.parquet"
    )
    return path, rows


@pytest.mark.parametrize("shard_bytes", [4 << 20, 3_000])
def test_passages(spark, folder, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    path, rows = folder
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t in rows]
    want = Counter()
    for (doc_id, _), w, mask in zip(rows, words, cover(words, 35), strict=True):
        kept = b" ".join(x for x, gone in zip(w, mask, strict=True) if not gone)
        want[doc_id, len(w), sum(mask), hashlib.sha256(kept).hexdigest()] += 1
    got = Counter(tuple(r) for r in phrases.run_remove_repeated_passages(spark, path).collect())
    assert got == want
    assert any(0 < removed < n for _, n, removed, _ in want)


def test_automata_find_the_copies_that_were_not_given(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"start{i} {passage} end{i}") for i in range(20)], "key long, text string")
    _, passages = phrases.confirmed_passages(docs, 35, 17)
    assert passages.count() == passages.select("print").distinct().count()
    assert [r.n_removed for r in phrases.remove_repeated_passages(docs).collect()] == [60] * 20


def test_byte_strings(spark, folder):
    path, rows = folder
    texts = [(t or "").encode() for _, t in rows]
    want = Counter()
    for (doc_id, _), t, mask in zip(rows, texts, cover(texts, 400), strict=True):
        runs = sum(gone and not before for gone, before in zip(mask, [False, *mask], strict=False))
        kept = bytes(x for x, gone in zip(t, mask, strict=True) if not gone)
        want[doc_id, len(t), sum(mask), runs, hashlib.sha256(kept).hexdigest()] += 1
    got = Counter(tuple(r) for r in suffixes.run_remove_repeated_bytes(spark, path).collect())
    assert got == want
    assert any(0 < removed < n for _, n, removed, _, _ in want)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert phrases.run_remove_repeated_passages(spark, str(tmp_path)).count() == 0
    assert suffixes.run_remove_repeated_bytes(spark, str(tmp_path)).count() == 0
