"""Common lines, collocations and spelling variants against plain versions, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm.collocations import collocations, run_collocations
from tarmac.llm.lines import drop_common_lines, run_drop_common_lines
from tarmac.llm.spelling import group_variants, lower_ascii, spelling_variants


def write(spark, path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clash = {c: F.lit("clashing name") for c in ("n", "key", "word", "line", "dropped", "bucket")}
    docs.withColumns(clash).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


# ---------------------------------------------------------------- lines


def made_up_lines():
    rng = random.Random(3)
    shared = ["All rights reserved.", "  Menu | Home | Shop\t", "ÉCOLE normale", "école normale", "too short", "ten chars!", "\x0bAnother notice here\r"]
    own = lambda: "".join(rng.choice("abc é") for _ in range(rng.randint(0, 30)))
    rows = [(None, None), (1, ""), (2, "\n\n"), (3, shared[0]), (4, shared[0].upper()), (None, "All rights reserved.\nno id"), (3, shared[0])]
    rows += [(9, "\n".join([shared[0]] * 2000 + ["unlike any other"] * 2000))]
    for i in range(60):
        lines = [rng.choice(shared) if rng.random() < 0.5 else own() for _ in range(rng.randint(1, 12))]
        rows.append((10 + i, "\n".join(lines)))
    return rows + rows[-3:] + [(8, "x" * 300_000 + "\n" + shared[0])]


def without_common_lines(rows):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders, smallest = Counter(), {}
    late = lambda i: (i is None, i or 0)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k] += 1
            smallest[k] = min(smallest.get(k, doc_id), doc_id, key=late)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)] < 2 or smallest[key(x)] == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_common_lines(spark, tmp_path):
    rows = made_up_lines()
    path = write(spark, tmp_path, [(i, t, "en") for i, t in rows])
    want = Counter((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in without_common_lines(rows))
    assert Counter(tuple(r) for r in run_drop_common_lines(spark, path).collect()) == want
    assert sum(gone for _, _, gone, _ in want) > 2000
    none = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    assert drop_common_lines(none).count() == 0


# ---------------------------------------------------------------- collocations


def made_up_prose():
    rng = random.Random(4)
    common, names = "the of and to in".split(), ["new york city", "Éva Ház", "prime  minister", "bits\tand bytes"]
    rare = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3))) for _ in range(80)]
    rows = [(None, None, None), (1, "", "en"), (2, " .. \n", "en"), (3, "Alone", "fr"), (4, "a a a a a a a a a a a a a a", "xx")]
    for i in range(300):
        words = [rng.choice(names) if rng.random() < 0.1 else rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randint(1, 80))]
        text = "".join(w + rng.choice([" "] * 9 + [". ", ",", "\n"]) for w in words)
        rows.append((5 + i, text, rng.choice(["en", "fr", None])))
    return rows + rows[-5:]


def plain_collocations(rows, top):
    counts, total = {}, Counter()
    for _, text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            of.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, of in counts.items():
        found = []
        frequent = {p: a for p, a in of.items() if a >= 10 and len(p) > 1}
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 2 * b >= a and inside(q) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations(spark, tmp_path, top, monkeypatch):
    monkeypatch.setattr("tarmac.llm.collocations.BUCKET_WORDS", 1500)
    rows = made_up_prose()
    path = write(spark, tmp_path, rows)
    want = set(plain_collocations(rows, top))
    got = collocations(spark.read.parquet(f"{path}/documents.parquet"), top=top).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.phrase == "new york city" for r in got) and any(r.phrase == "Éva ház" or r.phrase == "prime minister" for r in got)


def test_collocations_of_nothing(spark, tmp_path):
    assert run_collocations(spark, write(spark, tmp_path, [(1, None, None)])).count() == 0
    assert collocations(spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    from tarmac.llm.collocations import _scores

    big = 123_456_789_012
    rows = [("en", "a", 1, 3 * big), ("en", "b", 1, 2 * big + 1), ("en", "a b", 2, big)]
    (got,) = _scores(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert got.score == 1_000_000 * big * big // (3 * big * (2 * big + 1))


# ---------------------------------------------------------------- spelling


def plain_variants(counts, factor=5):
    def near(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]

    form, rows = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if near(w, v)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= factor * n else None
        rows[w] = (n, len(close))
    for w, (n, n_near) in rows.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, n_near, counts[form[w]] if form[w] else None


def test_variants_of_counted_words(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("aaabé") for _ in range(rng.randint(1, 6))): int(5 ** (rng.random() * 8)) for _ in range(700)}
    counts |= {"aabbcc" + "d" * i: 5 ** (i + 1) for i in range(9)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in group_variants(words).collect()}
    assert got == set(plain_variants(counts))
    assert len({r[2] for r in got if r[0].startswith("aabbcc")}) == 1
    assert group_variants(words.limit(0)).count() == 0


def test_variants_in_texts(spark, tmp_path):
    text = "Receive receive, RECEIVE×receive 3receive_ École école " * 10
    rows = [(1, text, "en"), (2, "recieve receve " * 5 + "receeive", None), (3, None, None), (4, "", None), (2, "receve", "x"), (5, "y" * 300_000, "en")]
    path = write(spark, tmp_path, rows)
    counts = Counter(w for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower_ascii(t or "")) if len(w) >= 6)
    want = set(plain_variants({w: n for w, n in counts.items() if n >= 5}))
    got = {tuple(r) for r in spelling_variants(spark.read.parquet(f"{path}/documents.parquet")).collect()}
    assert got == want and ("receve", "receive", "receive", 6, 2, 30) in got
