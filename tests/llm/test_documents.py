"""Operators on single documents and on whole tables, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import contained, divergence, mixing, packing, preferences, pseudonyms, sharding

LANGUAGE = {"en": "the of and to in is that", "fr": "de la le et les des en"}


def made_up_documents():
    """Prose made up from common and invented words, with junk, copies, leaks and odd texts."""
    rng = random.Random(11)

    def prose(lang, n):
        common = LANGUAGE[lang].split()
        word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("aeilnorst") for _ in range(rng.randint(3, 9)))
        return " ".join(word().capitalize() + "." if i % 9 == 8 else word() for i in range(n))

    items = [(i, prose("en", rng.randint(12, 40))) for i in range(6)] + [(6, None), (7, ""), (8, "tiny one"), (9, prose("en", 700))]
    rows = [(i, prose(lang, rng.randint(60, 900)), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    rows += [(100 + i, f"{prose('en', 300 * i)} {items[i][1].capitalize()}\n{prose('en', 40)}", "en") for i in range(6)]
    rows += [(110, "tiny  ONE", "en"), (111, items[9][1] + " more", "en")]
    rows += [(200, " ".join(f"{w}***" for w in prose("en", 200).split()), "en"), (201, "same again and more here " * 40, "fr")]
    rows += [(300, None, None), (301, "", "xx"), (302, " \n\n", "en"), (None, "no id here", "en"), (1, rows[1][1], "fr"), (400, "x" * 300_000, "en")]
    rows += [(500, rows[2][1] + " end", "en")]
    return rows, items


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    rows, items = made_up_documents()
    path = str(tmp_path_factory.mktemp("made-up"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({
        "source": F.lit("made up"), "n_chars": F.length("text").cast("long"), "length": F.lit("clashing name"),
    })
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, items


@pytest.fixture(scope="module")
def nothing(spark, made_up, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{made_up[0]}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(text, n=5):
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def test_contained_items(spark, made_up, nothing):
    path, rows, items = made_up
    want = Counter()
    for doc_id, text, _ in rows:
        for item_id, item in items:
            if runs(item) and len(runs(item) & runs(text)) >= 0.8 * len(runs(item)):
                want[doc_id, item_id] += 1
    got = contained.run_find_contained(spark, path)
    assert Counter((r.doc_id, r.item_id) for r in got.collect()) == want
    assert len(want) >= 8
    assert contained.run_find_contained(spark, nothing).count() == 0


def test_short_items_inside_documents(spark):
    docs = [(1, "well a tiny  ONE stands here in the middle"), (2, "tiny one"), (3, "one tiny thing"), (4, "here"), (5, None), (6, "so tiny one, or a tiny one two three four")]
    items = [(1, "Tiny one"), (2, "here"), (3, "one two three four"), (4, "one two three four five"), (5, " ")]
    got = contained.find_contained(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (4, 2, 1.0), (6, 1, 1.0), (6, 3, 1.0)]


def test_quality_counts_and_verdicts(spark, made_up, nothing):
    path, rows, _ = made_up
    got = {(r.doc_id, r.n_words): r for r in divergence.run_judge_quality(spark, path).collect()}
    for doc_id, text, _ in rows:
        w, text = words(text), text or ""
        r = got[doc_id, len(w)]
        lines = [x for x in text.split("\n") if words(x)]
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeats = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert (r.word_chars, r.n_symbols) == (sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeats))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeats) > 20 * len(w))
        assert r.kept == (not r.base_failed and doc_id != 200)
    assert divergence.run_judge_quality(spark, nothing).count() == 0


def test_distance_is_a_metric_between_0_and_1():
    assert divergence.distance(np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([0.0, 1.0])) == pytest.approx([1, 0.5579], abs=1e-4)


def test_pseudonyms_keep_format_and_links():
    replace = lambda t: pseudonyms.replace_private(t, b"made-up key")
    assert sorted(pseudonyms.permute(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))
    # All values below are made up.
    text = "Card 4539 1488 0343 6467, mail ann.b7@mail.example.com, +1 (217) 555-0142, 10.20.30.40, 29.02.2024, GB82 WEST 1234 5698 7654 32."
    new, count = replace(text)
    assert count == 6 and len(new.split()) == len(text.split())
    assert not {v for v in re.findall(r"\S*\d\S*", text) if len(v) > 3} & set(new.split())
    digits = re.sub(r"\D", "", re.search(r"Card ([\d ]+)", new)[1])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] != ""
    assert replace("4539148803436467")[0] == digits
    assert replace("born 2024-02-29")[0].split()[1].split("-")[::-1] == re.search(r"\d\d\.\d\d\.\d{4}", new)[0].split(".")
    assert replace('token = "0123456789abcdef0123"\nok')[1] == 1
    for other in ("4539148803436468", "version 3.1", "300.1.1.1", "31.02.2024", "", "plain words"):
        assert replace(other) == (other, 0)


def test_accounts_end_before_the_next_word():
    # Account numbers and the card number are made up or stand in public examples of the format.
    accounts = ["NO9386011117947", "BE68539007547034", "AT611904300234573201", "DE89370400440532013000", "ES9121000418450200051332", "PL61109010140000071219812874"]
    accounts += [f"{c}{98 - pseudonyms._iban_rest(f'{c}00{body}'):02d}{body}" for c, body in (("SE", "5" * 20), ("FR", "20041010050500013M02606"))]
    for account in accounts:
        grouped = " ".join(account[i : i + 4] for i in range(0, len(account), 4))
        alone, count = pseudonyms.replace_private(account, b"k")
        assert count == 1 and alone != account and pseudonyms._iban_rest(alone) == 1
        for shape in (account, grouped):
            for after in (" de", " a", " from here on", " 12", " 4539 1488 0343 6467"):
                new, count = pseudonyms.replace_private(f"to {shape}{after}", b"k")
                card = pseudonyms.replace_private(after, b"k")
                assert new.replace(" ", "") == f"to{alone}{card[0]}".replace(" ", "") and count == 1 + card[1]
    assert pseudonyms.replace_private("be12 4539 1488 0343 6467", b"k")[1] == 1


def test_secrets_under_labels():
    # All secrets are made up.
    replace = lambda t: pseudonyms.replace_private(t, b"k")
    value, word = "Zx81kLmNopQr77sTuVwX", "abcdefGHIJKLmnopqrst"
    new = replace(f'token = "{value}"')[0][9:-1]
    assert new != value and len(new) == len(value)
    for shape in ('token="{}"', "api_key: '{}'", 'access_token = "{}"', '{{"apiKey": "{}"}}', "CLIENT_SECRET={}", "token: {} and more", "password:'{}'", "?password={}&user=ann"):
        assert replace(shape.format(value)) == (shape.format(new), 1)
    assert replace(f"secret='{word}'")[1] == 1
    for other in ("The secret: internationalization matters", "password: please ask", "token = next_token_from(stream)", "tokens: 12"):
        assert replace(other) == (other, 0)


def test_pseudonymize_keeps_rows(spark, made_up, nothing):
    path, rows, _ = made_up
    got = pseudonyms.run_pseudonymize(spark, path).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    assert pseudonyms.run_pseudonymize(spark, nothing).count() == 0


def test_packing(spark, made_up, nothing):
    path, rows, _ = made_up
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, total = Counter(), 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at, end, piece, total = 0, (len(ids) - 1) % 2048 + 1, 0, total + len(ids)
        while at < len(ids):
            want[doc_id, piece, at, end - at, zlib.crc32(ids[at:end].tobytes())] += 1
            at, end, piece = end, end + 2048, piece + 1
    got = packing.run_pack_documents(spark, path).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert len(sequences) == sum(r.length == 2048 for r in got) + packing.lower_bound(
        np.array([r.length for r in got if r.length < 2048]), 2048
    )
    assert packing.run_pack_documents(spark, nothing).count() == 0


def test_best_fit_against_bounds():
    rng = np.random.default_rng(2)
    for high in (2048, 900, 30):
        lengths = rng.integers(1, high, 3000)
        bins, offsets = packing.best_fit(lengths, 2048)
        bound = packing.lower_bound(lengths, 2048)
        assert lengths.sum() / 2048 <= bound <= bins.max() + 1 <= bound * 1.02 + 1
        assert (offsets + lengths).max() <= 2048
    assert packing.lower_bound(np.full(7, 1025), 2048) == 7


def test_pack_exchanges_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 200)
    lengths = [int(n) for n in np.random.default_rng(4).integers(200, 2049, 800)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    got = packing.pack(pieces).collect()
    assert sorted((r.doc_id, r.length) for r in got) == list(enumerate(lengths))
    fill = Counter()
    for r in got:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048
    assert len(fill) <= packing.best_fit(np.array(lengths), 2048)[0].max() * 1.03 + 1


def test_shards(spark, made_up, nothing, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 50_000)
    path, rows, _ = made_up
    got = sharding.run_shuffle_into_shards(spark, path).collect()
    digest = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, *digest(t)) for i, t, _ in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.run_shuffle_into_shards(spark, nothing).count() == 0


def test_equal_rows_and_nulls_spread_over_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 6_400)
    for text in (None, "the same"):
        docs = spark.range(2_000).select(F.lit(1).alias("doc_id"), F.lit(text).cast("string").alias("text"))
        buckets = [n for _, n in sharding.scatter(docs, 0).groupBy(sharding.BUCKET).count().collect()]
        assert len(buckets) > 15 and max(buckets) < 200
        got = sharding.shuffle_into_shards(docs, f"{tmp_path}/{text}")
        assert got.distinct().count() == 2_000 and got.groupBy("shard").count().where("count = 250").count() == 8


def test_preferences(spark):
    turn = lambda role, text: {"turn": 5, "role": role, "text": text}
    talk = [turn("system", "Be kind."), turn("user", "Hi"), turn("assistant", "Hello!")]
    rows = [(1, talk, [*talk[:2], turn("assistant", "No."), turn("user", None)]), (2, talk, talk), (3, None, talk), (4, [], None)]
    schema = "pair_id long, chosen array<struct<turn:int,role:string,text:string>>, rejected array<struct<turn:int,role:string,text:string>>"
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    trained = lambda text, spans: [text[s.start : s.end] for s in spans]
    assert trained(got[1].chosen, got[1].chosen_trained) == ["Hello!<|im_end|>\n"]
    assert trained(got[1].rejected, got[1].rejected_trained) == ["No.<|im_end|>\n"]
    assert got[1].rejected.endswith("<|im_start|>user\n<|im_end|>\n")
    assert (got[2].n_prompt_turns, got[2].chosen, got[2].rejected_trained) == (3, "", [])
    assert (got[3].prompt, got[3].chosen, got[4].rejected) == ("", "", "")


def test_scores(spark, made_up, nothing):
    path, rows, _ = made_up
    tokens = lambda t: [*words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    counts = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    want = {}
    for i, t, _ in rows:
        w = tokens(t)
        want[i] = (held(i), len(w), sum(x in counts for x in w), n, sum(np.log10((counts[x] + 1) / (n + v + 1)) for x in w))
    got = mixing.run_score_documents(spark, path).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] == want[r.doc_id][:4] and r.base_score == pytest.approx(want[r.doc_id][4])
        assert r.score < 0
    out = [r for r in got if r.held_out and r.doc_id in range(60)]
    assert out and all(r.bits_per_byte < np.log2(16) for r in out)
    assert mixing.run_score_documents(spark, nothing).count() == 0


def test_counts_grow_with_the_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 50_000)
    rng = random.Random(5)
    made_up_words = lambda n: sorted({"".join(rng.choice("aeilnorstüß") for _ in range(rng.randint(1, 9))) for _ in range(n)})
    start = lambda word: zlib.crc32(word[: mixing.START].encode())
    frame = lambda w: spark.createDataFrame(
        [(x, 1, mixing.START, start(x)) for x in w], "word string, trained long, depth int, start long"
    ).coalesce(1).sortWithinPartitions("word")
    few, many = made_up_words(300), made_up_words(30_000)
    sizes = mixing.table_sizes(frame(few)), mixing.table_sizes(frame(many))
    assert sizes[0][3] < sizes[1][3] and sizes[0][4] < sizes[1][4]
    # Counts after a word's start are those of all words with that start, in whatever batches they come.
    counts = [1 + i % 5 for i in range(len(many))]
    batches = pa.table({
        "word": many, "trained": counts, "depth": [mixing.START] * len(many), "start": list(map(start, many)),
    }).to_batches(max_chunksize=700)
    parts = list(mixing._chunks(iter(batches)))
    assert [w for part, _ in parts for w in part.column("word").to_pylist()] == many and len(parts) > 1
    want = Counter()
    for word, n in zip(many, counts, strict=True):
        spelled = f"{word} ".encode()
        for i, byte in enumerate(spelled):
            want[spelled[:i], byte >> 7] += n
    checked = 0
    for part, spelling in parts:
        bit, _, zeros, ones = next(spelling.bits([14] * mixing.CONTEXTS))
        at = 0
        for word in part.column("word").to_pylist():
            spelled = f"{word} ".encode()
            for i in range(len(spelled)):
                k = spelling.inside[at + i]
                assert spelling.whole[k] == (len(spelled[: i + 1].decode(errors="replace")) > mixing.START)
                if spelling.whole[k]:
                    assert (zeros[k], ones[k]) == (want[spelled[:i], 0], want[spelled[:i], 1])
                    checked += 1
            at += len(spelled)
    assert checked > 1000


def test_many_words_with_one_start_are_parted(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 20_000)
    pages = [f"https://www.example.com/{i % 7}/{i * 7919 % 5000:04}" for i in range(5000)]
    others = ["", "a", "http", "https://www", "x" * 50_000, "x" * 50_001, "über", "übermorgen"]
    table = mixing.dealt_by_start(spark.createDataFrame([(w, 1) for w in pages + others], "word string, trained long"))
    rows = table.collect()
    assert sorted(r.word for r in rows) == sorted(pages + others)
    sizes, of = Counter(), {}
    for r in rows:
        sizes[r.start] += len(r.word.encode()) + 1
        assert of.setdefault(r.word[: r.depth], r.start) == r.start
    assert len(of) == len(set(of.values()))
    assert all(size <= 20_000 for start, size in sizes.items() if start not in {of.get(w) for w in others[4:6]})
    # Words with a start of their full depth in common are never in different groups.
    assert {r.depth for r in rows if r.word in ("a", "über")} == {mixing.START}
    chunks = list(mixing._chunks(iter(table.coalesce(1).toArrow().to_batches(max_chunksize=300))))
    assert len(chunks) > 5 and max(len(part) for part, _ in chunks) < 3000


def test_frequent_words_in_one_text(spark):
    docs = [(1, "so " * 255), (2, "so " * 256), (3, "so " * 1000 + "it is"), (4, "so"), (5, None)]
    docs = [(key, text, "en", key == 4) for key, text in docs]
    got = {r.key: r for r in mixing.score_documents(spark.createDataFrame(docs, "key long, text string, lang string, held_out boolean")).collect()}
    assert {k: (r.n_tokens, r.n_known) for k, r in got.items()} == {1: (256, 256), 2: (257, 257), 3: (1003, 1003), 4: (2, 2), 5: (1, 1)}
    assert got[1].train_tokens == 256 + 257 + 1003 + 1


def test_pipeline(spark, made_up, nothing):
    path, rows, _ = made_up
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "length"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert not kept[0] & {200, 201, 300, 301, 302, None, 400} and set(range(60)) <= kept[0]
    assert 2 in kept[1] and 500 not in kept[1] and docs.where("doc_id = 1").count() == 1
    assert not kept[2] & {100, 101, 102, 103, 104, 105, 111}
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == kept[3]
    assert corpus_pipeline.run(spark, nothing).count() == 0


def test_languages_are_judged_by_their_own_texts(spark, made_up):
    rows = [(i, text, lang) for i, text, lang in made_up[1] if lang in LANGUAGE]
    kept = lambda names: {
        (r.key, r.doc_id) for r in divergence.judge_quality(
            spark.createDataFrame([(i, t, names.get(lang, lang), n) for n, (i, t, lang) in enumerate(rows)], "doc_id long, text string, lang string, key long")
        ).where("kept").collect()
    }
    assert kept({"fr": "a language of its own"}) == kept({}) and len(kept({})) > 50
    short = [(n, " ".join(words(t)[:60]), "short texts only" if n % 2 else "en") for n, (_, t, _) in enumerate(rows[:40])]
    docs = spark.createDataFrame(short, "doc_id long, text string, lang string").withColumn("key", F.struct("doc_id", "lang"))
    judged = [r for r in divergence.judge_quality(docs).collect() if r.n_words >= 50]
    assert judged and all(r.kept and r.word_distance is None for r in judged if not r.base_failed)


def test_no_two_dates_get_one_pseudonym():
    days = np.arange(np.datetime64("1950-01-01"), np.datetime64("2000-01-01"), 3).tolist()
    for shapes in (["%Y-%m-%d"], ["%d/%m/%Y", "%m/%d/%Y"], ["%d.%m.%Y", "%m.%d.%Y"]):
        dates = {day.strftime(shape) for day in days for shape in shapes}
        assert len({pseudonyms.replace_private(date, b"made-up key")[0] for date in dates}) == len(dates)


def test_keys_are_made_up_unless_given(monkeypatch):
    monkeypatch.delenv("CORPUS_KEY", raising=False)
    assert pseudonyms.corpus_key() != pseudonyms.corpus_key()
    monkeypatch.setenv("CORPUS_KEY", "made up for the test")
    assert pseudonyms.corpus_key() == "made up for the test"


def test_end_marks_in_texts_have_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    fast, whole = packing.ByteTokenizer(path), Tokenizer.from_file(path)
    marks = [t.content for t in whole.get_added_tokens_decoder().values()]
    for mark in marks:
        for text in (f"a {mark} b", f"{mark}{mark}", f"x{mark}\n", mark[:-1]):
            assert fast(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert marks


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.range(300).select((F.col("id") * 7 % 2048 + 1).alias("length"), F.lit("x").alias("part"), F.lit("y").alias("settled"), F.lit("z").alias("key"))
    got = packing.pack(pieces)
    assert got.columns == ["length", "part", "settled", "key", "sequence_id", "offset"] and got.count() == 300


def test_short_benchmark_items_remove_nothing(spark, made_up, tmp_path):
    spark.createDataFrame([(1, "the"), (2, "of and to in"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{made_up[0]}/documents.parquet").withColumn("key", F.lit("clashing name"))
    left = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.count() == docs.count() and left.columns == docs.columns
    assert left.select("key").distinct().collect() == [("clashing name",)]
