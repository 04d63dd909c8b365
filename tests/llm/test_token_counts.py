"""Token counts against the tokenizers library and a plain merge loop."""

from __future__ import annotations

import functools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.token_counts import PartCounts, document_token_counts, merge_count, token_count
from tidemark.llm.vocabularies import tokenizer_text

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts: odd white space, added tokens in them, letters with marks, unassigned and new characters.
TEXTS = [
    None, "", " ", "\n \t", "  a  b   c ", "a\n\n\nb \n c\t\td", "don't DON'T !!'s it's!'s", "aaaaaaaaaaaa aaa", "x1y22z 3,4.5",
    "Grüße » 's", "ΑΣ Σ ΟΔΟΣ", "日本語のテキスト。" * 40, "🙂🙂 🙂", "x<|endoftext|>y <|endoftext|><|ENDOFTEXT|>", "<|endof text|>",
    "a  b　 ć ́d", "x" * 5000 + " " * 300 + "y", "\x00\x1c a\x1cb\x7f\x85c \x0b\x0cd", "՘ՠ ᲀ \U0001e030",
    "é É İİ", "ab" * 3000,
]


@functools.cache
def both(name):
    text = tokenizer_text(name)
    return Tokenizer.from_str(text), PartCounts(text)


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(name):
    library, parts = both(name)
    for text in TEXTS:
        assert parts.of_text(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:60]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(list("ab's!., 19\n\té» <|>endoftx́Σ中\r")), st.characters(codec="utf-8")), max_size=40))
def test_counts_equal_the_library_on_any_text(text):
    for name in FILES:
        library, parts = both(name)
        assert parts.of_text(text) == len(library.encode(text, add_special_tokens=False).ids)


def plain_merges(symbols, ranks):
    made = 0
    while pairs := [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]:
        i = min(pairs)[1]
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        made += 1
    return made


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=25),
       st.lists(st.tuples(*[st.text("abc", min_size=1, max_size=3)] * 2), max_size=20, unique=True))
def test_heap_makes_the_merges_of_a_plain_loop(symbols, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert merge_count(symbols, ranks) == plain_merges(symbols, ranks)


def test_memory_is_bounded(monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_counts.REMEMBERED", 5)
    library, _ = both(FILES[0])
    parts = PartCounts(tokenizer_text(FILES[0]))
    text = " ".join(f"word{i} repeated" for i in range(40)) + " " + "long" * 50
    assert parts.of_text(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert len(parts) <= 5 and max(map(len, parts)) <= 100


def test_column_keeps_other_columns_and_empty_tables(spark):
    library, _ = both(FILES[0])
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] * 2, "doc_id int, text string, counts string")
    counted = rows.withColumn("n", token_count("text", tokenizer_text(FILES[0]))).where("n >= 0")
    expected = sorted((i, "kept", len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)) * 2
    assert sorted((r["doc_id"], r["counts"], r["n"]) for r in counted.collect()) == sorted(expected)
    assert rows.limit(0).select(token_count("text", tokenizer_text(FILES[0]))).count() == 0


def test_documents_are_measured_whole(spark, tmp_path):
    library, _ = both(FILES[0])
    texts = [None, "", "Grüße", "word " * 2048, "word " * 2049]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in document_token_counts(spark, str(tmp_path)).collect()}
    assert found == {0: (0, 0, False), 1: (0, 0, False), 2: (7, len(library.encode("Grüße", add_special_tokens=False).ids), False),
                     3: (10240, 2048, False), 4: (10245, 2049, True)}
