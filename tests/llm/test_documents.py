"""Fingerprints, near duplicates, URL rules, languages and quality on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import known_language, run
from tidemark.llm import ragged
from tidemark.llm.components import components
from tidemark.llm.fingerprints import fingerprint_column, fingerprints, likeness, likeness_column, syncmers
from tidemark.llm.languages import document_languages, fit_languages, language_column
from tidemark.llm.quality import best_boundary, keep_good, kth_largest, select_documents
from tidemark.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups, simhash, spanning_links
from tidemark.llm.url_rules import judge_urls


def words(rng, count, letters="etaoinshrdlu"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count))


def prints(*texts):
    return fingerprints(*ragged.text_bytes(pa.array(texts, pa.string())))


def test_syncmer_likeness_follows_shared_text():
    rng = random.Random(1)
    a, b = words(rng, 800), words(rng, 800)
    half = len(a) // 2
    same, moved, edited, other, empty, null, short = prints(a, "some words in front " + a, a[:half] + b[half:], b, "", None, "ab")
    assert likeness(same, same) == 1.0 and empty == null == "" and likeness(empty, null) == 1.0
    assert likeness(same, moved) > 0.8 > 0.5 > likeness(same, edited) > 0.15 > likeness(same, other)
    assert likeness(short, empty) == 0.0 and len(short) == 16
    # Anchors in another order count less than in the same one.
    assert likeness(same, prints(a[half:] + a[:half])[0]) < 0.8


@pytest.mark.parametrize("length, inner", [(16, 4), (4, 2), (1, 1), (5, 1)])
def test_anchors_are_stretches_with_their_least_part_at_an_edge(length, inner):
    rng = np.random.default_rng(length)
    for size in (0, length - 1, length, 300):
        raw = rng.integers(97, 101, size, dtype=np.uint8)
        at, hashes = syncmers(raw, length, inner)
        assert at.tolist() == [i for i in range(size - length + 1) if edge_is_least(raw[i: i + length], inner)]
        stretches = [raw[i: i + length].tobytes() for i in at.tolist()]
        assert len({*zip(stretches, hashes.tolist())}) == len({*stretches}) == len({*hashes.tolist()})


def edge_is_least(stretch, inner):
    def mixed(part):
        n = int.from_bytes(part.tobytes(), "little")
        n = (n ^ n >> 15) * 0x85EBCA6B % 2**32
        return (n ^ n >> 13) * 0xC2B2AE35 % 2**32

    parts = [mixed(stretch[i: i + inner]) for i in range(len(stretch) - inner + 1)]
    return min(parts) in (parts[0], parts[-1])


def test_a_short_passage_shared_by_long_texts_is_found():
    rng = random.Random(8)
    for _ in range(5):
        passage = words(rng, 50)
        one, other, apart = (words(rng, 18_000) for _ in range(3))
        a, b, c = prints(one + " " + passage + " " + one[:500], other[:40_000] + passage + other[40_000:], apart)
        assert 0 == likeness(a, c) < likeness(a, b) < 0.05


def test_half_edited_texts_of_any_size_stay_alike():
    rng = random.Random(9)
    for size in [*range(2, 40), 100, 127, 128, 129, 255, 256, 257, 400, 3000]:
        text, other = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size)) for _ in range(2))
        whole, edited = prints(text, text[: size - size // 2] + other[: size // 2])
        assert 0 < likeness(whole, edited) <= 1, size


def test_fingerprint_does_not_depend_on_the_batch(spark):
    rng = random.Random(2)
    texts = [words(rng, n) for n in (1, 3, 50, 400)] + ["", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: (r["p"], r["l"]) for r in df.withColumn("p", fingerprint_column("text")).withColumn("l", likeness_column("p", "p")).collect()}
    assert got == {t: (prints(t)[0], 1.0) for t in texts}


def slow_simhash(text):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(tokens[i: i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_simhash_equals_a_bit_by_bit_count():
    rng = random.Random(3)
    for text in ["", " \t", "One", "Ä B c", words(rng, 5), "A  b\nC\x0bd e", words(rng, 900), "same " * 700]:
        assert simhash(text.encode()) == slow_simhash(text)


def brute_groups(values, bits):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("bits", [0, 4])
def test_groups_equal_brute_force(spark, bits):
    rng = random.Random(4)
    values = []
    for _ in range(25):  # chains of values a few bits apart, and one crowded group
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 60])):
            values.append(value)
            for _ in range(rng.randint(0, 5)):
                value ^= 1 << rng.randrange(64)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v, "x") for v in [*signed, signed[0]]] + [(None, "x")], "fingerprint long, group string")
    found = near_duplicate_groups(df, bits).collect()
    want = brute_groups(sorted(set(values)), bits)
    by_group: dict = {}
    for r in found:
        if r["fingerprint"] is not None:
            by_group.setdefault(r["group"], set()).add(want[r["fingerprint"] % (1 << 64)])
    assert len(found) == len(values) + 2
    assert all(len(g) == 1 for g in by_group.values()) and len(by_group) == len(set(want.values()))


def test_crowded_sets_are_spanned_by_fewer_links_than_members():
    rng = np.random.default_rng(5)
    centre = np.uint64(0x0123456789ABCDEF)
    group = np.unique(centre ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)))
    a, b = spanning_links(group, 4)
    assert len(a) == len(group) - 1 and (np.bitwise_count(group[a] ^ group[b]) <= 4).all()


def test_components_of_chains_and_empty_graphs(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert fingerprint_links(spark.createDataFrame([], "fingerprint long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(6)
    text, other = words(rng, 400), words(rng, 400)
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (None, text), (9, other), (11, None), (10, "")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in kept) == [3, 9, 10] and len(kept) == 3


def test_longest_rule_wins_on_hosts_and_subdomains(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("a.com", "/x/", "allow"),
                                   ("a.com", "/x/y/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {
        "http://a.com/x/1": ("a.com/x/", "block"), "http://c.A.com/x/1?q=/": ("a.com/x/", "block"), "https://b.a.com/x/": ("b.a.com/x/", "allow"),
        "http://b.a.com/x/y/z": ("b.a.com/x/", "allow"), "http://xa.com/x/1": ("com/", "allow"), "http://a.com": (None, "keep"),
        "http://a.org/x/": (None, "keep"), "a.com/x/": (None, "keep"), "": (None, "keep"), None: (None, "keep"),
        "http://a.com/x/y/": ("a.com/x/y/", "block"), "http://com/": ("com/", "allow"), "x://acom/": (None, "keep"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 3, "url string, verdict string")
    found = judge_urls(pages, rules, default="keep").collect()
    assert len(found) == 3 * len(urls)
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == urls
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def corpus(rng, count):
    """Made-up documents: two languages told apart by their letters; some are junk full of symbols."""
    rows = []
    for i in range(count):
        lang, letters = rng.choice([("aa", "etaoinshr"), ("bb", "zkwyjqvxu")])
        text = words(rng, rng.randint(20, 80), letters)
        junk = rng.random() < 0.2
        rows.append((i, text.replace(" ", "### ") if junk else text, lang, int(not junk)))
    return rows


def test_languages_of_held_out_documents(spark):
    rng = random.Random(7)
    rows = corpus(rng, 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    model = fit_languages(docs.where("doc_id < 200"))
    odd = [(900, None), (901, ""), (902, "123 !?"), (903, "e" * 50_000)]
    unseen = docs.where("doc_id >= 200").select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    found = {r["doc_id"]: r["l"] for r in unseen.withColumn("l", language_column("text", model)).collect()}
    right = sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows if i >= 200)
    assert right >= 98 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (900, 901, 902))


def test_nothing_to_learn_languages_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None, "web", 9), (2, None, None, "web", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for unlabelled in (docs, docs.limit(0)):
        found = docs.select(language_column("text", fit_languages(unlabelled)).alias("l")).collect()
        assert [tuple(r["l"]) for r in found] == [("und", 0.0, True)] * 2
        assert known_language(spark, unlabelled, "").count() == unlabelled.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_languages(spark, str(tmp_path)).count() == 0
    assert run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("count", [5, 10])
def test_every_language_is_learned(spark, count):
    # Made-up languages, each with letters of its own and equally many documents.
    rng = random.Random(11)
    letters = ["".join(chr(0x4E00 + 8 * i + j) for j in range(8)) for i in range(count)]
    rows = [(i, words(rng, 20, letters[i % count]), f"l{i % count}") for i in range(30 * count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.where(f"doc_id >= {25 * count}").select("lang", language_column("text", fit_languages(docs.where(f"doc_id < {25 * count}"))).alias("l"))
    assert all(r["l"]["lang_pred"] == r["lang"] and not r["l"]["rejected"] for r in found.collect())


def test_every_labelled_document_is_learned_from(spark):
    # Made-up languages with the same common letters; in each, one document of 1,500 has rare letters of its own.
    rng = random.Random(13)
    rare = {f"l{i}": "".join(chr(start + j) for j in range(8)) for i, start in enumerate([0x0531, 0x0905, 0x0E01, 0x10D0])}
    rows = [(i, words(rng, 8, "etaoinshrl"), f"l{i % 4}") for i in range(6000)]
    rows += [(7000 + i, words(rng, 8, letters), lang) for i, (lang, letters) in enumerate(rare.items())]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(lang, words(rng, 30, letters)) for lang, letters in rare.items() for _ in range(5)], "lang string, text string")
    assert all(r["lang"] == r["l"]["lang_pred"] for r in new.select("lang", language_column("text", model).alias("l")).collect())


def test_text_in_an_unlearned_language_is_rejected(spark):
    # Made-up languages told apart by their letters; five labelled documents are made-up junk.
    rng = random.Random(12)
    letters = {"aa": "etaoinshrl", "bb": "etkwyjqvxu"}
    rows = [(i, words(rng, 15, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 6000)]
    rows += [(-i, words(rng, 15, "bcdfgmpz"), "aa") for i in range(1, 6)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=100)
    new = [(lang, words(rng, 15, some)) for lang, some in {**letters, "cc": "etbcdfgmpz"}.items() for _ in range(200)]
    found = spark.createDataFrame(new, "lang string, text string").select("lang", language_column("text", model)["rejected"].alias("gone")).collect()
    assert sum(r["gone"] for r in found if r["lang"] == "cc") >= 195
    assert sum(r["gone"] for r in found if r["lang"] != "cc") <= 4


def test_known_texts_stay_whatever_their_ids(spark):
    # Made-up languages; the texts without a language hold more and more words in letters that neither has.
    rng = random.Random(14)
    texts = [(words(rng, 12, letters), lang) for _ in range(1500) for lang, letters in (("aa", "etaoinshrl"), ("bb", "etkwyjqvxu"))]
    texts += [(words(rng, 200 - i, "etaoinshrl") + " " + words(rng, i, "bcdfgmpz"), None) for i in range(200)]
    kept = []
    for first in (0, 100_000):
        docs = spark.createDataFrame([(first + i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
        kept.append({r["text"] for r in known_language(spark, docs, "").collect()})
    assert kept[0] == kept[1] and 3000 <= len(kept[0]) < len(texts) - 20


def test_good_documents_stay_and_junk_goes(spark):
    rows = corpus(random.Random(8), 600)
    docs = spark.createDataFrame([*(r[:3] for r in rows), (None, None, None), (1000, "", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q, None) for i, _, _, q in rows if i % 2] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in keep_good(docs, labels).collect()}
    unseen = [(i in kept, q) for i, _, _, q in rows if i % 2 == 0]
    assert sum(stays for stays, good in unseen if good) >= 0.98 * sum(good for _, good in unseen)
    assert sum(stays for stays, good in unseen if not good) <= 2
    assert keep_good(docs.limit(0), labels).count() == 0
    assert select_documents(docs, labels.limit(0))[2].count() == len(rows) + 2
    for none_good in (labels.limit(0), labels.withColumn("doc_id", F.col("doc_id") + 5000), labels.where("quality = 0")):
        assert keep_good(docs, none_good).count() == len(rows) + 2


def test_every_labelled_document_counts_for_quality(spark):
    # Made-up documents: 24,000 labelled ones share their words, and 40 more have words of their own.
    rng = random.Random(15)
    common = spark.range(24_000).selectExpr("id doc_id", "'the same few words' text", "int(id % 2) quality")
    rare = spark.createDataFrame([(30_000 + i, words(rng, 20), i % 2) for i in range(40)], "doc_id long, text string, quality int")
    docs = common.unionByName(rare)
    found = {r["doc_id"]: r["weight"] for r in select_documents(docs, docs)[2].where("doc_id >= 30000").collect()}
    assert min(found[i] for i in found if i % 2) > max(found[i] for i in found if not i % 2)


def test_boundary_has_the_fewest_errors(spark):
    rng = random.Random(16)
    rows = [(rng.randint(-40, 20 + 20 * good) / 8, good) for good in rng.choices([True, False], k=300)]

    def errors(boundary):
        return sum(10 * (w < boundary) if good else w >= boundary for w, good in rows)

    weighed = spark.createDataFrame([*rows, (9.0, None)], "unseen double, good boolean")
    assert errors(best_boundary(weighed)) == min(errors(w) for w, _ in rows)
    assert best_boundary(weighed.where("good")) == min(w for w, good in rows if good)
    assert best_boundary(weighed.where("not good")) == best_boundary(weighed.limit(0)) == 0.0


def test_kth_largest(spark):
    values = [random.Random(9).choice([1.0, 2.0, 5.5, 7.25]) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 50, 200):
        assert kth_largest(df, k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(df, 0) is None and kth_largest(df, 201) is None
