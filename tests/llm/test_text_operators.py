"""Corpus operators against brute force, round trips and held-out rows, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from base64 import b32encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from access_ledger.llm import fingerprints, language_model, mixing, packing, pseudonyms, repeated_passages, similarity_join, toxicity, vector_search, warc
from access_ledger.llm.shared_files import new_folder
from access_ledger.llm.words import BATCH_BYTES, mix, shingle_sets, slices, split_words, unmix

DOCS = "doc_id long, text string, source string, score double, row string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, exact copies, a shared passage, an endless word, and empty and null ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(45))
    out = [" ".join(word() for _ in range(rng.randint(1, 160))) for _ in range(60)]
    for i in range(0, 40, 4):
        near = out[i].split(" ")
        near[rng.randrange(len(near))] = "changed"
        out += [" ".join(near), out[i + 1], f"{out[i + 2]} {passage}\t{out[i + 3]}"]
    return [*out, None, "", " \n ", "x" * 300_000, "one", "one", "ha " * 90, "A b C d", "a B c D"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, [None, "a", "b", "b", "b"][i % 5], 0.5, "r") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_words_are_those_of_bytes_split(texts):
    words = split_words(pa.array(texts), lower=True)
    known = {}
    for i, text in enumerate(texts):
        want = (text or "").encode().lower().split()
        got = words.hashes[words.first[i] : words.first[i + 1]]
        assert len(got) == len(want)
        for h, w in zip(got.tolist(), want, strict=True):
            assert known.setdefault(w, h) == h
    assert len(set(known.values())) == len(known)
    x = np.arange(99, dtype=np.uint64) * np.uint64(2**57 + 3)
    assert (unmix(mix(x)) == x).all()
    assert np.diff(shingle_sets(words, 3)[1])[-5:].tolist() == [1, 1, 1, 2, 2]


def test_components_equal_brute_force(docs, empty, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):  # lowest labels spread along links until none changes
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    want = {(i, len(sets[i]), root[i]) for i in range(len(texts))}
    got = similarity_join.similar_documents(docs, 4, 85).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts) + 1
    kept = similarity_join.one_of_each(docs, 4, 85)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({*root})
    assert similarity_join.similar_documents(empty, 4, 85).count() == 0


def test_a_large_group_in_one_task_is_counted_and_compared_in_parts(spark, monkeypatch):
    rows = spark.range(0, 70_000, 1, 1).select(F.when(F.col("id") < 69_000, 7).otherwise(F.col("id")).alias("hash"))
    counts = similarity_join.count_sketch(rows.union(rows), lambda b: b.column("hash").to_numpy().astype(np.uint64))
    assert counts[7] == 138_000 and counts[69_500] == 2 and counts.sum() == 140_000
    sets = [np.array([*range(20), 100 + i], np.uint64).tobytes() for i in range(1500)]
    same = {"home": [1] * 1500, "part": [0] * 1500, "guest": [False] * 1500, "within": [True] * 1500}
    group = pa.RecordBatch.from_pydict(same | {"set_id": range(1500), "shingles": sets})
    sizes, compare = [], similarity_join.links_between
    monkeypatch.setattr(similarity_join, "links_between", lambda a, b, percent: sizes.append(len(a) * len(b)) or compare(a, b, percent))
    links = sum(b.num_rows for b in similarity_join._compare(80)([group]))
    assert links == 1499 and sum(sizes) == 1500**2 and max(sizes) <= 1 << 20


def test_thousands_of_near_copies_visit_few_groups(spark, monkeypatch):
    """Copies with a changed word or two, in many groups, among texts that have only half of their words."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(3000):
        words = list(base)
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        if i % 100 == 0:
            words[60:] = [f"y{i}.{k}" for k in range(60)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    visits, visit = [], similarity_join._visit
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 1 << 13)
    monkeypatch.setattr(similarity_join, "VISITORS", 16)
    monkeypatch.setattr(similarity_join, "_visit", lambda o, v, p, within: visits.append(v.count()) or visit(o, v, p, within))
    got = {r.doc_id: r.component_id for r in similarity_join.similar_documents(docs, 4, 85).collect()}
    sets = [{tuple(w[k : k + 4]) for k in range(117)} for w in map(str.split, texts)]
    column = {shingle: i for i, shingle in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(column)), np.float32)
    for i, shingles in enumerate(sets):
        has[i, [column[x] for x in shingles]] = 1
    common, sizes = has @ has.T, has.sum(1)
    linked = 100 * common >= 85 * (sizes[:, None] + sizes - common)
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():  # lowest labels spread along links until none changes
        before, root = root, np.where(linked, root, len(sets)).min(1)
    assert got == dict(enumerate(root.tolist())) and 1 < len({*got.values()}) < 100
    assert visits[1] < 3000


def test_near_copies_go_by_row(spark):
    """An id with two texts keeps the one that has no copy, and rows without an id are copies like others."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, f"{text} more"), (2, "quite another text that stands alone"), (None, text), (None, "no id here at all"),
            (None, "no id here at all"), (None, None), (None, None), (3, ""), (3, "")]
    kept = similarity_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    want = [(1, text), (2, "quite another text that stands alone"), (None, "no id here at all"), (None, None), (None, None), (3, "")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_only_texts_that_may_be_copies_are_sent_around(spark, monkeypatch):
    texts = [" ".join(f"w{i}.{k}" for k in range(40)) for i in range(200)]
    rows = [*enumerate([*texts, f"{texts[3]} more"]), (5, texts[5])]
    sent, flagged = [], similarity_join._flagged

    def counted(rows, column, flags, wanted=True):
        found = flagged(rows, column, flags, wanted)
        if "text" in rows.columns and wanted:
            sent.extend(r.doc_id for r in found.collect())
        return found

    monkeypatch.setattr(similarity_join, "_flagged", counted)
    kept = similarity_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert sorted(map(tuple, kept.collect())) == sorted(enumerate(texts))
    assert {5, 200} <= {*sent} and sent.count(5) == 2 and len(sent) < 10


def test_repeats_equal_brute_force(docs, empty, texts):
    every = [*texts, texts[3]]
    words = [(x or "").encode().split() for x in every]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for i, w in enumerate(words):
        gone = {k for at in range(len(w) - 34) if seen[tuple(w[at : at + 35])] > 1 for k in range(at, at + 35)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((i if i < len(texts) else 3, len(w), len(gone), hashlib.sha256(left).hexdigest()))
    got = repeated_passages.without_repeats(docs, 35)
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)
    assert repeated_passages.without_repeats(empty, 35).count() == 0


def test_language_model_counts_and_chances(spark, docs, empty, texts):
    small = spark.createDataFrame([("a b a",), ("b a c",), ("a a b c d",), (None,)], "text string")
    model = language_model.train(small)
    # The chances of everything that can follow "a", an unseen word included, add up to one.
    following = ["a", "a a", "a b", "a c", "a d", "a zz"]
    start = lambda t: model.score(pa.array([t], pa.string()))["score"][0]
    ends = {w: start(f"a {w}") for w in "abcd"}
    assert all(np.isfinite([*ends.values(), *map(start, following), start(""), start(None)]))
    tokens, before = language_model.tokens(split_words(pa.array(["a b c d zz"])))
    lower = model._lower(model.look_up("after", np.sort(tokens >> np.uint64(32)))[0])
    assert lower.sum() == pytest.approx(1)
    trained = language_model.train(docs)
    counts = Counter(w for x in [*texts, texts[3]] for w in [*(x or "").encode().lower().split(), None])
    rows = language_model.score_texts(docs, trained).collect()
    total = sum(counts.values())
    assert trained.n_tokens == total and trained.n_words == len(counts)
    for r in rows:
        mine = [*(r.text or "").encode().lower().split(), None]
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in mine)
        assert (r.n_tokens, r.n_known) == (len(mine), len(mine)) and r.base_score == pytest.approx(want)
    assert sum(r.score - r.base_score for r in rows if r.doc_id != 3) > 0
    trained.delete()
    assert language_model.score_texts(docs, language_model.train(empty)).filter("score <= 0").count() == docs.count()


def test_language_model_scores_megabytes_of_text_at_once(spark, monkeypatch):
    table = spark.createDataFrame([(i, f"a b {i} " * 40_000) for i in range(6)], "doc_id long, text string").coalesce(1)
    sizes, over = [], language_model.over_texts
    monkeypatch.setattr(language_model, "over_texts", lambda each, **options: sizes.append(options.get("size", 0)) or over(each, **options))
    model = language_model.train(table)
    got = {r.doc_id: r.score for r in language_model.score_texts(table, model).collect()}
    alone = [model.score(pa.array([r.text]))["score"][0] for r in table.sort("doc_id").collect()]
    assert [got[i] for i in range(6)] == pytest.approx(alone) and sizes[0] >= 4 * BATCH_BYTES
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 100] * 10})
    assert [x.num_rows for x in slices([batch], "text", 400)] == [4, 4, 2]
    model.delete()


def test_language_model_uses_more_than_one_word_before(spark):
    small = spark.createDataFrame([("a b c",), ("x b d",), ("a b c a b",), ("x b d d",)], "text string")
    for order in (2, 3, 4):
        model = language_model.train(small, order)
        # After each context, the chances of all words, the end and one unseen word add up to one.
        every = language_model.histories(split_words(pa.array(["a b c d x zz"])), 1)[0]
        for text in ("a b", "x b d", "b", "zz a", "d zz"):
            before = [h[-1:] for h in language_model.histories(split_words(pa.array([text])), order)][:-1]
            assert model.chances([*(np.repeat(w, len(every)) for w in before), every]).sum() == pytest.approx(1)
        model.delete()
    model = language_model.train(small)
    chances = model.chances(language_model.histories(split_words(pa.array(["a b c", "x b c"])), 3))
    assert chances[2] > chances[6]  # c, which follows "a b" but not "x b"
    model.delete()


def test_language_model_is_small_and_deals_out_large_texts(spark, monkeypatch):
    rng = random.Random(11)
    made = [" ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(400)) for _ in range(50)]
    table = spark.createDataFrame([(x,) for x in made], "text string").coalesce(1)
    model = language_model.train(table)
    stored = sum(os.path.getsize(path.removeprefix("file:")) for shards in model.files.values() for path, *_ in shards.values())
    assert stored < 30 * model.n_tokens
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 500)
    dealt = language_model.train(table)
    assert dealt.shards > model.shards  # by the size of the texts, not by how many files they are in
    assert dealt.score(pa.array(made))["score"] == pytest.approx(model.score(pa.array(made))["score"])
    grams = Counter(g for x in made for w in [["", "", *x.split(), "."]] for g in zip(w, w[1:], w[2:]))
    begun = Counter()
    for g, n in grams.items():
        begun[g[:2]] += n
    words = made[0].split()
    count, total, *kinds = model.follow(language_model.histories(split_words(pa.array(made[:1])), 3))
    for i in range(2, len(words)):
        alike = [n for g, n in grams.items() if g[:2] == (words[i - 2], words[i - 1])] if i < 40 else None
        assert (count[i], total[i]) == (grams[tuple(words[i - 2 : i + 1])], begun[words[i - 2], words[i - 1]])
        assert alike is None or [k[i] for k in kinds] == [alike.count(1), alike.count(2), sum(n > 2 for n in alike)]
    model.delete()
    dealt.delete()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 100, (300, 6))).astype(int)
    vectors[100:200] = vectors[100]  # one very common vector, so ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (None, [1] * 6), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    want = []
    for q in range(0, 300, 7):
        scores = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, vector_search.nearest(table, F.col("id") % 7 == 0, 5).collect())) == sorted(want)
    assert vector_search.nearest(table.filter("id < 0"), F.col("id") % 7 == 0, 5).count() == 0
    few = vector_search.nearest(table.filter("id < 3"), F.col("id") == 0, 5).collect()
    assert len(few) == 2


def test_odd_vectors_take_no_part(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(vector_search.whole_numbers("v", 256)).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None]


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "same"), (2, "http://b\r\nc", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 70_000), (None, "u", "same")]
    folder = new_folder(spark, "test-archives")
    records = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).checkpoint()
    again = warc.repeated_payloads(records, 1).collect()
    assert [r.refers_to for r in again] == [1, 1]
    revisits = {}
    for r in again:
        revisits.setdefault(r.archive, []).append((r.position, r.refers_to))
    archives = [(a, revisits.get(a)) for a in {r.archive for r in records.collect()}]
    table = spark.createDataFrame(archives, "archive string, revisits array<struct<position:long,refers_to:long>>")
    got = warc.read_archives(warc.normalise(table, folder)).collect()
    digest = lambda x: b32encode(hashlib.sha1((x or "").encode()).digest()).decode()
    want = {(i, len((x or "").encode()), digest(x), "revisit" if i in (2, None) else "response", 1 if i in (2, None) else None) for i, _, x in pages}
    assert {tuple(r) for r in got} == want and len(got) == len(pages)


def test_pseudonyms_keep_format_and_links(docs, empty):
    key = b"test key"
    text = "Ann.7@mail.example.org, 4111 1111 1111 1111, +1 (212) 555-0100, 10.0.0.1, 1980-02-29 and 29/02/1980"  # made up
    new, count = pseudonyms.pseudonymise(text, key)
    assert count == 6 and [c for c in new if not c.isalnum()][:4] == [c for c in text if not c.isalnum()][:4]
    card = "".join(c for c in new.split(", ")[1] if c.isdigit())
    assert pseudonyms._check_digit(card[:-1]) == card[-1] and card != "4111" * 4
    iso, _, slashed = new.rpartition(", ")[2].split(" ")
    assert iso.split("-") == slashed.split("/")[::-1]
    for clean in ("4111 1111 1111 1112", "300.1.1.1", "1981-02-29", "version 1.2.3", "12345", ""):
        assert pseudonyms.pseudonymise(clean, key) == (clean, 0)
    assert sorted(pseudonyms.permute(i, 777, key, "x") for i in range(777)) == list(range(777))
    replaced = pseudonyms.pseudonymise_texts(docs, "k")
    assert replaced.columns == [*docs.columns, "n_replaced"] and replaced.filter("text IS NULL").count() == 1
    assert pseudonyms.pseudonymise_texts(empty, "k").count() == 0


def test_no_format_is_passed_over(spark, monkeypatch):
    # All made up for the test, or the examples that the formats' standards print.
    values = [
        "GB82 WEST 1234 5698 7654 32", "NL91 ABNA 0417 1643 00", "IE29 AIBK 9311 5212 3456 78", "GB82WEST12345698765432", "BE68 5390 0754 7034",
        "a.b@example.org", "10.0.0.1", "1980-02-29", "29/02/1980", "(212) 555-0100", "+49 30 123456", "078-05-1120", "4111 1111 1111 1111",
    ]
    texts = [f"{before}{x}{after}" for x in values for before in ("", "see ID12 ", "(") for after in ("", " IS OURS", ", then 7", ") and so on")]
    secrets = ("abcdefghijklmnopQRST", "abcdefgh12345678", "abcd-efgh_ijkl-mnop")
    texts += [f'my {name}{sign}"{x}" here' for name in ("token", "API_KEY") for sign in (" = ", "=", '": ') for x in secrets]
    texts += ["password: abcdefgh-12345678", "secret=abcdefgh_12345678.", "张伟@example.com", "İpek.Çelik@example.com", "иван@example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymise_texts(rows, "k").collect()}
    monkeypatch.setattr(pseudonyms, "_PLACES", re.compile("(?s).+"))  # the whole text
    key = hashlib.blake2b(b"k").digest()
    for i, text in enumerate(texts):
        assert got[i] == pseudonyms.pseudonymise(text, key) and got[i][1] == 1 and got[i][0] != text, text
    both = "BE68 5390 0754 7034 4111 1111 1111 1111"
    assert pseudonyms.pseudonymise(both, key)[1] == 2


def test_names_in_any_script_are_replaced_one_to_one():
    names = [a + b for a in "张伟李王" for b in "芳娜敏静"]  # made up
    new = [pseudonyms.pseudonymise(f"{name}@example.com", b"k")[0].partition("@")[0] for name in names]
    assert len({*new}) == len(names) and not {*new} & {*names} and all(len(x) == 2 and x.isalpha() for x in new)
    word = "password: internationalisation"
    assert pseudonyms.pseudonymise(word, b"k") == (word, 0)


def test_repeated_rows_share_the_cut(spark):
    rows = [(1, "one two three four five six seven eight", "a", "t")] * 100 + [(2, "x y", "b", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _take string")
    taken = mixing.taken_words(docs, (3, 1), 0.75, 2.0).filter("source_size = 800").collect()
    target, words = taken[0].target, sum(r.taken for r in taken)
    assert target - 100 < words <= target and len({r.taken for r in taken}) == 1
    mixed = mixing.mix_documents(docs, (3, 1), 0.75, 2.0)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.filter("source = 'a'").collect()) == words


def test_sketches_estimate_likeness():
    words = [str(i) for i in range(3000)]
    a, b, whole, none = fingerprints.sketches(pa.array([" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words), None]))
    assert fingerprints.resemblance(a, b) == pytest.approx(1 / 3, abs=0.15)
    assert fingerprints.containment(a, whole) == pytest.approx(1, abs=0.25)
    assert fingerprints.distinct_shingles(whole) == pytest.approx(2996, rel=0.3)
    assert (fingerprints.merge(a, b) == whole).all()
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
    assert fingerprints.resemblance(none, none) == 1 and fingerprints.resemblance(none, a) == 0


def test_classifier_finds_held_out_and_misspelled_insults():
    rng = random.Random(1)
    plain = lambda n: [rng.choice(["river", "stone", "green", "walks", "under", "morning", "seven"]) for _ in range(n)]
    rows = []
    for i in range(400):
        text, toxic = plain(rng.randint(3, 120)), i % 4 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["blockhead", "numbskull"]))
        rows.append((" ".join(text), float(toxic)))
    texts, labels = zip(*rows, strict=True)
    model = toxicity.train(pa.array(texts[:300]), np.array(labels[:300]))
    assert (((model.score(pa.array(texts[300:])) >= 0.7) == np.array(labels[300:])).mean()) > 0.97
    odd = model.score(pa.array(["walks under a blokhead stone", "", None, "river morning"]))
    assert odd[0] > 0.7 and (odd[1:] < 0.5).all()
    assert toxicity.train(pa.array([], pa.string()), np.zeros(0)).score(pa.array(["x"]))[0] == pytest.approx(0.5)


def test_training_holds_little_more_than_a_number_per_word(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 1)
    texts, toxic = pa.array(["river stone green walks " * 5_000] * 100), np.arange(100) % 2.0
    tracemalloc.start()
    toxicity.train(texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90e6  # for 2 million words; the embeddings alone take 34 MB


def test_a_score_can_stand_beside_a_column_of_that_name(docs):
    scored = toxicity.score_texts(docs, toxicity.train(pa.array([], pa.string()), np.zeros(0)), "toxic_score")
    assert scored.columns == [*docs.columns, "toxic_score"] and {r.score for r in scored.collect()} == {0.5}


def test_classifier_learns_from_eight_thousand_labels(spark):
    rows = spark.range(9_000).select(F.col("id").alias("doc_id"), F.lit("river").alias("text"), F.lit(0).alias("toxic"))
    model = toxicity.train_on_labels(rows.drop("toxic"), rows.drop("text"))
    assert model.bias == pytest.approx(np.log(0.5 / 8_000.5))  # labels of one class leave only their number


def test_mix_meets_each_budget(docs, empty):
    rows = mixing.taken_words(docs, (3, 1, 2), 1.5, 2.0).collect()
    by_id = {r.doc_id: r.source for r in docs.collect()}
    taken, targets, sizes = Counter(), {}, {}
    for r in rows:
        taken[by_id[r.doc_id]] += r.taken
        targets[by_id[r.doc_id]], sizes[by_id[r.doc_id]] = r.target, r.source_size
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - t) <= 0.5 and t <= 2 * sizes[s] for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mixing.mix_documents(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.taken_words(empty, (3, 1, 2), 1.5, 2.0).count() == mixing.mix_documents(empty, (3,), 1.5, 2.0).count() == 0


def test_buckets_have_the_least_padding(docs, empty):
    lengths, counts = np.array([1, 2, 3, 7, 8, 20.0]), np.array([5, 1, 4, 2, 9, 1.0])
    assert packing.best_buckets(lengths, counts, 3) == [3, 8, 20]
    assert packing.best_buckets(lengths, counts, 9) == [1, 2, 3, 7, 8, 20]
    rows = packing.pack(docs, mixing.word_count("text"), 4, 200).collect()
    assert len(rows) == docs.count()
    batches = {}
    for r in rows:
        assert r.pack.length <= r.pack.padded_length
        batches.setdefault((r.pack.bucket, r.pack.batch), []).append(r.pack.padded_length)
    assert all(sum(x) <= 200 or len(x) == 1 for x in batches.values())
    assert packing.pack(empty, mixing.word_count("text"), 4, 200).count() == 0


def test_without_a_set_key_every_run_has_its_own(spark):
    setting, one = pseudonyms.KEY_CONF, pseudonyms.pseudonym_key(spark)
    assert len(one) == 64 and one != pseudonyms.pseudonym_key(spark)
    spark.conf.set(setting, "made up for this test")
    try:
        assert pseudonyms.pseudonym_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(setting)
