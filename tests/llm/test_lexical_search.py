"""Ranked search against plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import BestDocuments, benchmark_matches, best_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(documents, items, k):
    bags = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    count = sum(bool(bag) for _, bag in bags)
    length = sum(bag.total() for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            damped = 50 + 50 * bag.total() * count // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * damped)) for t in set(plain_terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def made_up_texts(seed, count):
    """Texts of a few themes, so that there are similar documents, exact copies and very common words."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(pick.choices(words[theme * 20: theme * 20 + 40] + ["The"] * 20, k=pick.randint(1, 60)))
             for theme in pick.choices(range(5), k=count)]
    return texts + texts[: count // 10]


@pytest.mark.parametrize("text", [None, "", "--", "Don't STOP_now 1st", "ÀÉ Éa\x7fb\x00c", "{x}~[y]^`z"])
def test_terms_are_runs_of_letters_digits_and_other_scripts(text):
    assert [t.decode() for t in terms_of(text and text.encode())] == plain_terms(text)


@pytest.mark.parametrize("cells, block", [(1 << 24, 32), (4000, 2), (100, 1)])
def test_ranking_equals_plain_scoring(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    texts = [*made_up_texts(3, 300), None, "", "...", "w1 " * 5000]
    documents = [(i, t) for i, t in enumerate(texts)] + [(2, texts[2])] * 3
    items = [(i, t) for i, t in enumerate([*made_up_texts(4, 15), None, "", "unknown words only", "the the THE"])]
    rows = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in [*items, items[0]]], "item_id long, text string, rank int")
    found = best_documents(rows, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items, 10)


def test_blocks_are_skipped_and_the_best_stay():
    """Five groups of documents with a vocabulary each: an item of one group need not score the others' common terms."""
    draw = np.random.default_rng(5)
    weights = np.arange(100, 0, -1).astype(float)
    doc, term, value = [], [], []
    for d in range(2000):
        own = np.unique(np.append(draw.choice(np.arange(d % 5, 95, 5), 8), 99))
        doc += [d] * len(own)
        term += own.tolist()
        value += draw.integers(1, 1000, len(own)).tolist()
    items = [[*range(i, 95, 5), 99] for i in range(5)]
    best = BestDocuments(items, weights, 10)
    best.add(np.arange(2000), *map(np.array, (doc, term, value)))
    full = np.zeros((2000, 100))
    full[doc, term] = value
    for i, item in enumerate(items):
        scores = full[:, item] @ weights[item]
        order = np.lexsort((np.arange(2000), -scores))[:10]
        assert best.found[i][0].tolist() == order.tolist() and best.found[i][1].tolist() == scores[order].tolist()
    assert best.skipped > best.scored


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert best_documents(documents, items, 3).count() == 2
    for a, b in [(documents.limit(0), items), (documents, items.limit(0)), (documents.limit(0), items.limit(0))]:
        assert best_documents(a, b, 3).collect() == []


def test_benchmark_table(spark, small_dir):
    documents, items = (spark.read.parquet(f"{small_dir}/{t}.parquet").select(i, "text").collect()
                        for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, small_dir).collect())) == plain_ranking(documents, items, 50)
