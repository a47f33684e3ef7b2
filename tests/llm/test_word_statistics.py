"""Operators on word and n-gram counts against brute force, on small texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from access_ledger.llm import quality, resampling, spelling

DOCS = "doc_id long, text string, score double, rank string, word string, kept string"
EXTRA = (0.5, "r", "w", "k")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    known = ["".join(rng.choices("abÉé", k=rng.randint(3, 9))) for _ in range(40)]

    def word():
        w = rng.choice(known)
        at = rng.randrange(len(w))
        return rng.choice([w, w, w, w.upper(), w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "é" + w[at + 1 :]])

    out = ["".join(word() + rng.choice([" ", " ", "-", ", ", "\n", "9"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    return [*out, None, "", " \n\t", "x" * 300_000, "***", "a\x7fb 中文 Ä", "same line\nsame line\n\n\nSame line", "a b c a b c a b", out[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, *EXTRA) for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, texts[5], *EXTRA)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def small(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one into the other."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def test_variants_equal_brute_force(docs, empty):
    every = [r.text for r in docs.collect()]
    counts = Counter(w for x in every for w in re.findall("[A-Za-zÀ-ÿ]+", small(x)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    form, n_near = {}, {}
    for w in counts:
        close = sorted((-counts[v], v) for v in counts if near(v, w))
        n_near[w] = len(close)
        form[w] = close[0][1] if close and -close[0][0] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = sorted(map(tuple, spelling.variants_of(docs).collect()))
    assert got == sorted((w, form[w], root(w), n, n_near[w], counts.get(form[w])) for w, n in counts.items())
    assert any(form[form[w]] for w in form if form[w]) and spelling.variants_of(empty).count() == 0


def test_roots_of_long_chains(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)], "word string, form string")
    assert {tuple(r) for r in spelling.roots(chain).collect()} == {(f"w{i}", "w37") for i in range(37)}


def test_only_near_words_leave_the_join(spark):
    # A third of all words share their first half, yet only pairs that are near come out.
    rows = [(f"prefix{i:06d}", 5) for i in range(0, 3_000, 100)] + [(f"{i:012d}", 5) for i in range(0, 60_000, 1_000)]
    words = spark.createDataFrame(rows, "word string, n long")
    want = {(a, b) for a, _ in rows for b, _ in rows if near(a, b)}
    assert {(r.word, r.near) for r in spelling.near_words(words).collect()} == want


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, docs, empty, texts, longest):
    target = spark.createDataFrame([(x,) for x in [texts[0], texts[7], None]], "text string")
    features = lambda w: [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(x))
    bucket = lambda f: crc32(f.encode()) % 500
    s = Counter(bucket(f) for r in docs.collect() for f in features(split(r.text)))
    t = Counter(bucket(f) for r in target.collect() for f in features(split(r.text)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want, ranks = [], []
    for r in docs.collect():
        found = features(split(r.text))
        h = int(hashlib.sha256(f"2024:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((r.doc_id, len(found), weight, score))
        if len(split(r.text)) >= 20:
            ranks.append((-score, -1 if r.doc_id is None else r.doc_id))
    got = resampling.resample(docs, target, longest, 500, 20, 30).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    drawn = sorted((r.rank, -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r.rank)
    assert drawn == [(i + 1, *r) for i, r in enumerate(sorted(ranks)[: len(ranks) * 30 // 100])]
    assert resampling.resample(empty, target, longest, 500, 20, 30).count() == 0
    assert {r.weight for r in resampling.resample(docs, empty, 1, 500, 20, 30).filter("n_features = 0").collect()} == {0}


@pytest.mark.parametrize("segments", [1, 7, 300])
def test_ranks_are_exact_over_many_segments(spark, segments):
    # A third of the rows are one repeated row, and many scores are alike.
    rows = spark.range(0, 3_000, 1, 6).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id") % 9).alias("score"),
    )
    got = sorted(resampling.ranked(rows, segments).collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, 3_001))
    assert [(-r.score, r.doc_id) for r in got] == sorted((-r.score, r.doc_id) for r in rows.collect())


def test_plain_counts_equal_brute_force(texts):
    counted = quality.measures(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for at in range(len(words) - 2):
            windows[tuple(words[at : at + 3])].append(at)
        again = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(again))
        assert tuple(int(counted[name][i]) for name in quality.MEASURES) == want


def test_junk_goes_and_unseen_prose_stays(spark, empty):
    rng = random.Random(2)
    syllables = ["ri", "ver", "sto", "ne", "gre", "en", "wal", "k", "un", "der", "mor", "ning"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda: " ".join(word() for _ in range(120))
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(120))
    rows = [(i, junk() if i % 4 == 0 else prose()) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "river stone green " * 60), (403, "too short"), (None, prose())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("k")).withColumn("n_words", F.lit(1))
    labels = spark.createDataFrame([*((i, int(i % 4 > 0)) for i in range(200)), (1, 0), (None, 1), (3, None)], "doc_id long, quality int")
    trusted = quality.trusted_texts(docs, labels)
    assert trusted.count() == 149  # an id with both labels is not trusted
    got = {r.doc_id: r for r in quality.judge(docs, trusted).collect()}
    assert len(got) == len(rows) and {i for i, r in got.items() if r.kept} == {i for i in range(400) if i % 4} | {None}
    assert [got[i].base_failed for i in (400, 401, 402, 403, 0, 1)] == [True] * 4 + [False] * 2
    assert all(r.kept != r.base_failed for r in quality.judge(docs, empty).collect())
    assert quality.judge(empty, trusted).count() == 0


def test_scores_do_not_depend_on_neighbours(texts):
    ratios = np.random.default_rng(0).integers(-3000, 1000, quality.BUCKETS)
    together = quality.mean_scores(pa.array(texts), ratios)
    alone = [quality.mean_scores(pa.array([x], pa.string()), ratios)[0] for x in texts]
    assert (together == alone).all() and together[texts.index("")] == 0
