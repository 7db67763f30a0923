"""Each operator against a plain restatement, a round trip or held-out accuracy, on small rows with odd cases.

All texts, URLs and credentials here are made up for the tests.
"""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from devpulse.llm import (
    decontaminate,
    embeddings,
    jaccard,
    language_model,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
    url_rules,
)
from devpulse.llm.tokens import Encoder, tokenizer_path

DOCS = "doc_id long, text string, score double"  # a column whose name clashes with results
RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdeéor") for _ in range(RNG.randint(2, 7))) for _ in range(300)]


def prose(n: int, rng: random.Random = RNG) -> str:
    return " ".join(WORDS[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))


ODD = [None, "", " ", "one", "two words", "A  b\n c\t\td ", "x <|endoftext|> y", "Über  Ñandú ok\r\n", "word " * 5000, "tie of rows", "tie of rows"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0.0) for i, t in enumerate(ODD + [prose(n) for n in (30, 300, 4000)])]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def encoded(docs, name):
    tok = Tokenizer.from_file(tokenizer_path(name))
    return {r.doc_id: tok.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_packing_keeps_every_id_in_one_piece_without_padding(docs, nothing):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack(docs, path, end_id=1, longest=512).orderBy("doc_id", "start").collect()
    whole = {}
    for r in rows:
        assert r.length in {1 << k for k in range(10)} and r.offset == 0 and r.start == len(whole.get(r.doc_id, []))
        whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert whole == {i: x + [1] for i, x in encoded(docs, "byte_bpe_50k.json").items()}
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert [r.length for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(r.length for r in rows)
    assert packing.pack(nothing, path, end_id=1).count() == 0


def test_prefix_counts_equal_the_tokenizer(docs, nothing):
    path = tokenizer_path("word_bpe_49k.json")
    table = F.col("prefix_tokens")
    rows = token_counts.prefix_counts(docs, path).select(
        "*", token_counts.total_tokens(table).alias("n"), token_counts.characters_within(table, 100).alias("fit")
    ).collect()
    expected, texts = encoded(docs, "word_bpe_49k.json"), {r.doc_id: r.text or "" for r in docs.collect()}
    tok = Tokenizer.from_file(path)
    for r in rows:
        assert r.n == len(expected[r.doc_id]) and r.n_bytes == len(texts[r.doc_id].encode())
        if len(texts[r.doc_id]) > 500:
            start = texts[r.doc_id][: r.fit]
            assert len(tok.encode(start, add_special_tokens=False).ids) == r.prefix_tokens[r.fit] <= 100
    assert token_counts.prefix_counts(nothing, path).count() == 0


def test_every_prefix_has_its_count():
    """Also inside words, in texts without spaces, and before a special string or an ending is complete."""
    path = tokenizer_path("word_bpe_49k.json")
    tok, rng = Tokenizer.from_file(path), random.Random(6)
    parts = ["the", "ing", "B", "é", " ", "\n", "\xa0", "'s", "'re", "'ll", "'", "12", "!", "...", "ß", "中文", "\x1c", "İ", "<|endoftext|>", "ation"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)), "".join(WORDS)]
    for text, counts in zip(texts, token_counts.PrefixCounter(path).tables(pa.array(texts)).to_pylist(), strict=True):
        starts = [(text or "")[:n] for n in range(len(text or "") + 1)]
        assert counts == [len(x.ids) for x in tok.encode_batch_fast(starts, add_special_tokens=False)]
    (counts,) = token_counts.PrefixCounter(path).tables(pa.array(["e\u0301te\u0301"])).to_pylist()  # accents apart from their letters
    assert len(counts) == 6 and counts[1] == 0 and counts[2:] == [len(tok.encode(x).ids) for x in ("é", "ét", "ét", "été")]


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs.repartition(3), str(tmp_path / "a"), path, end_id=2)
    at = 0
    expected = encoded(docs, "byte_bpe_50k.json")
    for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == expected[r.doc_id] + [2] and (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    token_files.write_token_files(nothing, str(tmp_path / "b"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_texts_are_encoded_without_the_slow_way_for_known_alphabets(monkeypatch):
    """Whole texts go to the tokenizer only for letters beyond Latin and for special strings."""
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(5)
    parts = ["a", "Be", "é", " ", "  ", "\n", "\t", "'s", "'re", "'", "12", "!", ",", "_", "×", "\x1c", "\xa0", "²"]
    plain = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    odd = ["".join(rng.choices([*parts, "Ω", "中", "e\u0301", "<|endoftext|>"], k=20)) for _ in range(2000)]
    assert encoder.encode(pa.array([None, *odd, *plain])) == encoder.whole(["", *odd, *plain])
    encoder, seen = Encoder(tokenizer_path("byte_bpe_50k.json")), []
    monkeypatch.setattr(encoder, "whole", lambda texts: seen.extend(texts) or [b""] * len(texts))
    encoder.encode(pa.array(["indented:\n    code, and\n\n  more", "Größe, it's 12."]))
    assert not seen


def test_ranks_of_every_byte_length():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_benchmark_hits_equal_a_plain_search(spark, nothing, monkeypatch):
    items = [(1, prose(25)), (2, prose(4)), (3, None), (4, "!?"), (5, "one"), (None, prose(12)), (10, prose(25))]
    texts = ODD + [f"{prose(20)} {items[0][1][5:90].upper()}, {prose(9)}", f"{items[1][1]}. {items[6][1]}", prose(50)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")

    def split(t):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for item, text in items:
            x = split(text)
            for k in range(max(1, len(x) - 9)) if x and item is not None else ():
                for p in range(len(w) - len(x[k : k + 10]) + 1):
                    if w[p : p + len(x[k : k + 10])] == x[k : k + 10]:
                        hit.update(range(p, p + len(x[k : k + 10])))
                        found.add(item)
        expected[i] = (len(w), len(hit), found)
    for windows in (decontaminate.BLOCK_WINDOWS, 20):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", windows)
        rows = decontaminate.benchmark_hits(docs, bench).select("*", decontaminate.hit_words(F.col("runs")).alias("n")).collect()
        assert {r.doc_id: (r.n_words, r.n, set(r["items"])) for r in rows} == expected
    assert decontaminate.benchmark_hits(nothing, bench).count() == 0
    assert decontaminate.benchmark_hits(docs, bench.filter("false")).filter("size(items) > 0").count() == 0


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, jaccard.BLOCK_SHINGLES), (5, 80, 300)])  # groups in one block and in many
def test_similar_groups_equal_all_pairs(spark, nothing, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rng = random.Random(width)
    texts = list(ODD)
    shared = prose(60, rng)
    for n in (12, 40, 150, 400):
        base = prose(n, rng).split()
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
        texts.append(f"{shared} {prose(n, rng)}")
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    rows = jaccard.similar_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert jaccard.similar_groups(nothing, width, percent).count() == 0


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "STORED", 10)
    rng = np.random.default_rng(2)
    rows = []
    for c in rng.normal(size=(12, 16)):
        rows += [(len(rows) + k, (c + rng.normal(size=16) * s).tolist(), int(c[0] > 0)) for k, s in enumerate((0, 0, 0.1, 0.2, 0.3, 0.4))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + k, v, 1) for k, v in enumerate(odd)] + [(900, rows[0][1], None)]
    found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    good = [(i, np.array(v), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, label = Counter(), {i: i for i, _, _ in rows}
    for n, (i, v, k) in enumerate(good):
        for j, w, m in good[:n]:
            if k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.update((i, j))
                x, y = sorted((label[i], label[j]))
                label = {a: x if b == y else b for a, b in label.items()}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], label[i]) for i in label}


def test_model_probabilities_add_up_and_beat_word_counts(spark):
    rng = random.Random(8)
    low, high = WORDS[:100], WORDS[100:200]  # a text keeps to one half of the words
    texts = [" ".join(rng.choices(low if i % 2 else high, k=80)) for i in range(2000)] + ODD
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)] + [(None, "lost", 0.0)], DOCS).coalesce(1)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    c = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    n, v = sum(c.values()), len(c)
    for i, t in enumerate(tokens):
        base = sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(c[w] > 0 for w in t), n)
        assert rows[i].base_score == pytest.approx(base)
    held_out = [rows[i] for i in range(1, 2000, 5)]
    gain = sum(r.score - r.base_score for r in held_out)
    assert gain > len(held_out)
    split = language_model.score_texts(docs.repartition(16), F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1 and doc_id < 2000")
    assert split.agg(F.sum(F.col("score") - F.col("base_score"))).first()[0] == pytest.approx(gain, rel=0.1)
    model = language_model.LogBilinear.start(np.full(language_model.UNITS, 1 / language_model.UNITS))
    z = model.normalisers()
    total = sum(np.exp(model.log_probabilities(np.array([5, 9, u]), z)[-1]) for u in range(language_model.UNITS))
    assert total == pytest.approx(1, abs=1e-4)


def test_quality_classifier_on_held_out_texts(spark, docs):
    rng = random.Random(3)
    texts = [prose(60, rng) if i % 4 else " | ".join(rng.choices(WORDS, k=60)) for i in range(800)]
    made = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    model = quality.fit_quality(made.filter("doc_id < 400"), labels)
    rows = made.filter("doc_id >= 400").select("doc_id", quality.quality_score(model, F.col("text")).alias("q")).collect()
    assert np.mean([(r.q >= quality.GOOD) == (r.doc_id % 4 > 0) for r in rows]) > 0.95
    assert all(0 <= r.q <= 1 for r in docs.select(quality.quality_score(model, F.col("text")).alias("q")).collect())
    unlearnt = quality.fit_quality(made, labels.filter("false"))
    assert {r.q for r in docs.select(quality.quality_score(unlearnt, F.col("text")).alias("q")).collect()} == {0.5}


def test_secrets_are_found_and_masked_and_numbers_stay(spark, docs, nothing):
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f'{prose(9, rng)} token = "{k}" {prose(9, rng)}' for k in keys]
    clean = [f"{prose(9, rng)} {rng.randrange(10**15, 10**16)} {prose(9, rng)}" for _ in range(60)]
    made = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts + clean)], DOCS)
    found = secrets.find_secrets(made)
    assert {(r.doc_id, r.value) for r in found.collect()} == set(enumerate(keys))
    masked = {r.doc_id: r.text for r in secrets.redact(made, found).collect()}
    assert masked == {i: t.replace(keys[i], "[secret]") if i < 60 else t for i, t in enumerate(texts + clean)}
    assert secrets.redact(docs, secrets.find_secrets(docs)).count() == docs.count()
    assert secrets.find_secrets(nothing).count() == 0


def test_many_equal_findings_leave_room_for_both_labels(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SAMPLE_ROWS", 40)
    texts = [f"see {'7' * n} there" for n in range(16, 26) for _ in range(60)] + ['token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"'] * 30
    made = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in secrets.find_secrets(made).collect()} == set(range(600, 630))


def test_assigned_values_of_any_form_are_found_and_masked_in_place(spark):
    forms = {
        "password = hunter2, he said": "hunter2", 'password: "correct horse" or a correct horse': "correct horse", "DB_PASSWORD=a!b$c@d&e;f": "a!b$c@d&e;f",
        "app1_long_prefix_password=swordfish": "swordfish", "secret_key = 'z#9(x\\'q'": "z#9(x\\'q", '{\\"pwd\\": \\"no-digit\\"}': "no-digit",
        "http://x.org/?token=ab1&page=2": "ab1", '{"api_key":"k","user":"k"}': "k", "auth => Pa55\u0001w (set)": "Pa55\u0001w", "Server=a;Pwd=b%c;Database=d": "b%c",
    }
    stand_ins = ["password = null", "token: ${TOKEN}", 'secret = os.environ["SECRET"]', 'password = ""', "auth::login 1234567890123456", "the token was lost"]
    texts = [*forms, *stand_ins * 5]
    made = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    masked = {r.doc_id: r.text for r in secrets.redact(made, secrets.find_secrets(made)).collect()}
    once = []
    for t, v in forms.items():
        at = t.index(v, re.search("[=:]", t).start())
        once.append(f"{t[:at]}[secret]{t[at + len(v):]}")
    assert [masked[i] for i in range(len(texts))] == once + texts[len(forms) :]


def test_urls_are_judged_by_listed_then_mined_rules(spark):
    rules = [url_rules.HostRule("good.com", "/", "allow"), url_rules.HostRule("good.com", "/bets/", "block"), url_rules.HostRule("bad.net", "/", "block")]
    urls = [f"http://a{i % 7}.good.com/{x}/{i}" for i in range(100) for x in ("news", "bets")] + [f"https://bad.net/casino/{i}" for i in range(50)]
    asked = {
        "HTTP://WWW.Good.com/bets/1?x=1": ("www.good.com", "/bets/1", "good.com/bets/", "block"),
        "http://notgood.com#/": ("notgood.com", "", None, "allow"),
        "http://other.org/casino/5": ("other.org", "/casino/5", None, "block"),
        "http://other.org/news/5": ("other.org", "/news/5", None, "allow"),
        "mailto:x": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    rows = url_rules.judge_urls(pages, rules).filter(F.col("page_id") >= len(urls)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(asked.values())
    assert url_rules.judge_urls(pages.filter("false"), rules).count() == 0


def test_words_of_the_list_and_of_most_urls_make_no_rules(spark):
    rules = [url_rules.HostRule("com", "/", "allow"), url_rules.HostRule("net", "/es/", "block")]
    urls = [f"http://a.shop.com/en/{i}{'.html' * (i < 15)}" for i in range(60)] + [f"http://a.shop.net/es/{i}{'.html' * (i < 45)}" for i in range(100)]
    asked = ["http://b.other.net/en/x", "http://b.other.org/es/x", "http://b.other.org/de/x.html"]
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    assert {r.verdict for r in url_rules.judge_urls(pages, rules).filter("rule is null").collect()} == {"allow"}
    blocked = url_rules.judge_urls(pages, rules[1:]).filter("rule is null and verdict = 'block'")
    assert blocked.count() == 0  # one verdict alone tells nothing apart


def test_repeated_rows_stay_once_and_rows_without_id_stay_and_are_masked(spark):
    a, b = prose(40), prose(40)
    rows = [(1, a, 0.0), (1, a, 0.0), (2, a, 0.0), (3, b, 0.0), (3, b, 0.0), (None, a, 0.0), (None, 'password = "hunter2"', 0.0)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[5], rows[6]])
    masked = secrets.redact(kept, secrets.find_secrets(kept))
    assert {r.text for r in masked.filter("doc_id is null").collect()} == {a, 'password = "[secret]"'}


def test_benchmark_leaks_without_id_are_dropped_alone(spark, tmp_path):
    leak = prose(20)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so {leak}", 0.0), (None, prose(30), 0.0), (None, None, 0.0), (4, leak, 0.0), (5, prose(30), 0.0)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[2], rows[4]])


def test_an_id_on_two_texts_keeps_the_links_of_both(spark):
    rng = random.Random(12)
    a, b = prose(100, rng), prose(100, rng)
    near_a, near_b = f"{a} more", f"{b} more"
    for rows in ([(1, a), (1, b), (2, near_b), (3, near_a)], [(1, b), (1, a), (2, near_b), (3, near_a)]):
        docs = spark.createDataFrame([*rows, (None, near_a), (None, prose(50, rng))], "doc_id long, text string").coalesce(1)
        found = Counter((r.doc_id, r.component_id) for r in jaccard.similar_groups(docs).collect())
        assert found == Counter({(1, 1): 2, (2, 1): 1, (3, 1): 1, (None, 1): 1, (None, None): 1})


def test_a_megabyte_of_dots_takes_no_time(spark):
    texts = ["password=a" + "." * 1_000_000 + "x", "password=a" + "." * 1_000_000, "password=" + "a." * 500_000 + "b"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: len(r.value) for r in secrets.candidates(docs).collect()} == {0: 1_000_002, 1: 1, 2: 1_000_001}
    assert time.monotonic() - start < 20


def test_one_id_on_many_rows_is_one_example(spark):
    rng = random.Random(2)
    rows = [(7, prose(20, rng))] * 5000 + [(i, prose(20, rng)) for i in range(100, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i != 100)) for i, _ in rows], "doc_id long, quality int")
    start = time.monotonic()
    quality.fit_quality(docs, labels)
    assert time.monotonic() - start < 30


def test_many_words_that_stand_together_are_mined_at_once(spark):
    rules = [url_rules.HostRule("good.com", "/", "allow"), url_rules.HostRule("bad.net", "/", "block")]
    together = "-".join(f"w{i}" for i in range(25))
    urls = [f"http://good.com/{i}" for i in range(95)] + [f"http://bad.net/{together}/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate([*urls, f"http://other.org/{together}", "http://other.org/w1-w2"])), "page_id long, url string")
    start = time.monotonic()
    found = url_rules.judge_urls(pages, rules).filter("rule is null").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow"] and time.monotonic() - start < 30
