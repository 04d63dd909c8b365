"""Encoding, decoding and packing against the tokenizers library and the packing rules."""

from __future__ import annotations

import functools
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import ragged
from tidemark.llm.bpe import BytePairEncoder, decode_ids, encode_text
from tidemark.llm.packing import cut_tokens, pack, pack_documents, packed_sequences, plan_sequences
from tidemark.llm.vocabularies import tokenizer_text

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [
    "", None, " ", "  a  b   c ", "a\n\n\nb \n c\t\td", "don't DON'T !!'s it's!'s we'll", "aaaaaaaaaaaa aaa", "x1y22z 3,4.5",
    "Grüße, café » 's", "ΑΣ Σ ΟΔΟΣ", "日本語のテキスト。" * 30, "🙂🙂 🙂", "x<|endoftext|>y <|endoftext|>", "a\u00a0\u00a0b\u3000 c\u0301 d",
    "$$$### %%% &&&", "x" * 3000 + " " * 200 + "y", "\x00\x1c a\x1cb\x7f",
]


@functools.cache
def both(name):
    text = tokenizer_text(name)
    return Tokenizer.from_str(text), BytePairEncoder(text)


@pytest.fixture(params=FILES)
def pair(request):
    return both(request.param)


def encoded(encoder, texts):
    ids, at = encoder.encode(*ragged.text_bytes(pa.array(texts, pa.string())))
    return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]


def test_ids_equal_the_library(pair):
    library, encoder = pair
    assert encoded(encoder, TEXTS) == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_every_character_is_split_as_the_library_does(pair):
    library, encoder = pair
    letters = [chr(c) for c in range(128, 0x1FC00) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b1{c} " for c in letters[i: i + 500]) for i in range(0, len(letters), 500)]
    assert encoded(encoder, texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_ids_do_not_depend_on_the_text_behind(pair):
    library, encoder = pair
    texts = ["a <|endof", "text|>b", "<|endoftext|", "><|endoftext|>", "<|endof", "", "text|>", "<", "<|endoftext|>"]
    assert encoded(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab's!.,19 \n\té»ß\u00a0<|>ÅΣ中")), max_size=30), max_size=4))
def test_ids_equal_the_library_on_any_text(texts):
    for name in FILES:
        library, encoder = both(name)
        assert encoded(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_columns_round_trip_and_replace_a_clashing_column(spark):
    tokenizer = tokenizer_text(FILES[0])
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    back = rows.withColumn("ids", encode_text("text", tokenizer)).withColumn("back", decode_ids("ids", tokenizer))
    assert {r["doc_id"]: r["back"] for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert rows.limit(0).select(encode_text("text", tokenizer)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=25))
def test_plan_uses_every_piece_once_within_capacity(counts):
    used: dict[int, int] = {}
    plan = plan_sequences(counts, 40)
    for lengths, times in plan:
        assert 0 < sum(lengths) <= 40 and times > 0
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts
    # First fit is within 1.7 times the optimum; best fit with exact matches must not be worse than twice the bound.
    assert sum(times for _, times in plan) <= 2 * -(-sum(n * c for n, c in counts.items()) // 40)


def test_exact_fills_of_one_two_and_three_pieces_are_found():
    assert sum(n for _, n in plan_sequences({30: 2, 10: 1, 4: 1, 6: 1}, 40)) == 2
    assert sum(n for _, n in plan_sequences({31: 1, 4: 1, 3: 1, 2: 1, 33: 1, 7: 1}, 40)) == 2


def test_documents_fill_sequences_without_gaps(spark):
    library = Tokenizer.from_str(tokenizer_text(FILES[1]))
    texts = ["a b c", None, "", "word " * 100, "word " * 100, "x y", "one two three four five"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int")
    rows = pack_documents(docs, tokenizer_text(FILES[1]), capacity=32).collect()
    places: dict[int, list] = {}
    for r in rows:
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        part = ids[r["start"]: r["start"] + r["length"]]
        assert r["start"] == 32 * r["piece"] and len(part) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 32
    assert pack_documents(docs.limit(0), tokenizer_text(FILES[1])).count() == 0


def test_sequences_hold_the_ids_of_their_pieces(spark):
    ids = struct.pack("<5I", *range(5))
    docs = spark.createDataFrame([(1, ids), (1, ids), (2, b""), (3, None)], "doc_id int, ids binary")
    pieces = pack(cut_tokens(docs, "ids", 3), [F.col("doc_id"), F.col("piece")], 3)
    whole = packed_sequences(pieces, "ids").collect()
    found = sorted(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"]) for r in whole)
    assert found == [(0, 1, 2), (0, 1, 2), (3, 4), (3, 4)]
