"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import near_duplicates
from tarmac.llm.components import connected_components
from tarmac.llm.text import mix


def made_up_texts():
    """Texts made up for the test: chains of ever more edited copies, exact copies and odd ones."""
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", "  \n", "one", "ONE ", "two words", "a b c d e", "a b c d e"]
    for _ in range(6):
        words = prose(rng.randint(80, 300))
        for _ in range(12):
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = "Edited"
            texts.append(" ".join(words))
    texts += [" ".join(prose(rng.randint(1, 200))) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def expected(texts, percent):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return {(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_groups(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("clash")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = {tuple(r) for r in near_duplicates.run_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == expected(texts, 85)
    assert len({g for _, _, g, _ in got}) < len(texts) - 30


def test_links_far_from_the_centre(spark, tmp_path):
    """Many copies of one made-up text, some too far from it but linked with one another."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    edited = lambda words, n: [rng.choice(["", "x", "y z"]) + f"e{rng.randrange(10**6)}" if i in places else w
                               for places in [set(rng.sample(range(len(words)), n))] for i, w in enumerate(words)]
    texts = [" ".join(edited(base, rng.randrange(8))) for _ in range(60)]
    for _ in range(25):
        far = edited(base, rng.randint(3, 14))
        far = far[: len(far) - rng.randrange(25)]
        texts += [" ".join(edited(far, rng.randrange(4))) for _ in range(4)]
    rng.shuffle(texts)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in near_duplicates.run_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == expected(texts, 85)
    assert 10 < len({g for _, _, g, _ in got}) < len(texts) - 40


def test_linked_sets_share_a_leading_edit():
    rng = np.random.default_rng(5)
    linked = lambda x, y: 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))
    met = 0
    for _ in range(6000):
        universe = np.unique(rng.integers(0, 2**63, 60, dtype=np.uint64))
        a, b = (universe[rng.random(60) < share] for share in rng.uniform(0.7, 1, 2))
        centre = universe[rng.random(60) < rng.uniform(0.5, 1)]
        if not linked(a, b) or linked(a, centre):
            continue
        crowded = np.sort(mix(rng.choice([universe, ~universe], 1)[0][::3]).view(np.int64))
        edits, excess, reach = near_duplicates.leading_edits(a, centre, True, 80, crowded)
        for far in {True, not linked(b, centre)}:
            others, its_excess, back = near_duplicates.leading_edits(b, centre, far, 80, crowded)
            _, i, j = np.intersect1d(edits, others, return_indices=True)
            assert np.any((reach[i] >= its_excess) & (back[j] >= excess))
            met += 1
    assert met > 200


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f", 5), (1, "a b c d e f", 5), (None, "a b c d e f", 6), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long")
    got = near_duplicates.near_duplicates(docs)
    assert sorted(map(str, got.select("component_id", "first_key").collect())) == sorted(
        ["Row(component_id=1, first_key=5)"] * 3 + ["Row(component_id=None, first_key=7)"]
    )
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)]
    label = {n: n for e in edges for n in e}
    for _ in range(60):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: c for n, c in label.items() if n in got}
    assert set(label) - set(got) <= {a for a, b in edges if a == b}
