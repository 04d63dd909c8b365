"""Byte-pair encoding and decoding of whole text columns.

A byte pair that occurs inside no vocabulary token can never end up inside
one, so every such pair marks a certain cut.  Of these, the cuts used are the
ones where the tokenizer's own pre-splitting also breaks whatever stands
around: between letters, digits and punctuation, and before white space.  The
fragments between them are encoded independently and concatenated.  Fragments
repeat a lot, so each distinct one is encoded once.

``encode_text`` and ``decode_ids`` build column functions; token ids travel as
little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import ragged
from tidemark.llm.vocabularies import tokenizer_text
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

# Pre-split pattern of byte-level vocabularies that leave it to the library.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 1 << 20
# Distinct fragments remembered per task; the memory is emptied when full.
REMEMBERED = 1_500_000
NO_RANK = np.int32(2**31 - 1)
SLOTS = 1 << 18


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


def token_bytes(spec: dict) -> Iterator[tuple[bytes, bool, int]]:
    """Bytes of each vocabulary token, whether it ends a word, and its id."""
    suffix = spec["model"].get("end_of_word_suffix") or ""
    value = {c: b for b, c in enumerate(byte_letters())}
    for token, i in spec["model"]["vocab"].items():
        ended = bool(suffix) and token.endswith(suffix)
        yield bytes(value[c] for c in (token.removesuffix(suffix) if ended else token)), ended, i


class BytePairDecoder:
    """Decoder for one tokenizer file (the text of its JSON)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        spelled = {i: bare + b" " * ended for bare, ended, i in token_bytes(spec)}
        spelled |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        every = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._lengths = np.array([len(t) for t in every], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._spelled = np.frombuffer(b"".join(every), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes the tokens spell, added tokens included."""
        return ragged.take(self._spelled, self._starts[ids], self._lengths[ids]).tobytes()


class BytePairEncoder:
    """Encoder for one tokenizer file (the text of its JSON)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab: dict[str, int] = spec["model"]["vocab"]
        letters = byte_letters()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(c.isspace() for t in self.special for c in t):
            raise ValueError("added tokens with white space in them are not supported")
        self._added = re.compile("|".join(map(re.escape, self.special)).encode()) if self.special else None
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [spec["pre_tokenizer"]]
        given = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self._split = regex.compile(given[0] if given else BYTE_LEVEL_PATTERN).findall
        normal = spec.get("normalizer") or {}
        self._lower = any(n["type"] == "Lowercase" for n in normal.get("normalizers", [normal]) if n)
        self._drops_space = not self._split(" ")
        # The library's own steps before merging, without its vocabulary.
        steps_only = {**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        library = Tokenizer.from_str(json.dumps(steps_only))
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer

        self._first = np.array([vocab[c] for c in letters], np.int64)
        self._last = np.array([vocab[c + suffix] for c in letters], np.int64)
        self._size = max([*vocab.values(), *self.special.values()]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._pairs, self._made = keys, made  # in the order of their ranks
        self._slots = hash_slots(keys)

        inside = np.zeros((256, 256), bool)
        for bare, _, _ in token_bytes(spec):
            inside[list(bare[:-1]), list(bare[1:])] = True
        self._cuts = ~inside & certain_boundaries()
        self._forget()

    def _forget(self) -> None:
        added = list(self.special)
        self._known = {t.encode(): i for i, t in enumerate(added)}  # fragment -> its place in the lists below
        self._ids = np.array([*map(self.special.get, added), 0], np.uint32)
        self._ends = np.arange(len(added) + 1)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text's ids."""
        ids, counts = [], []
        for a, b in ragged.blocks(offsets, BLOCK_BYTES):
            got, n = self._encode_block(raw[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
            ids.append(got)
            counts.append(n)
        at = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), at.astype(np.int64)

    def _encode_block(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = len(offsets) - 1
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = self._cuts[raw[:-1], raw[1:]]
        text = raw.tobytes()
        for start, end in self._added_tokens(text, offsets):
            cut[start: end + 1] = False
            cut[[start, end]] = True
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(raw)))
        distinct, which = same_fragments(raw, starts, lengths)
        begin = starts[distinct]
        place = self._look_up([text[a:b] for a, b in zip(begin.tolist(), (begin + lengths[distinct]).tolist())])[which]
        counts = self._ends[place + 1] - self._ends[place]
        ids = ragged.take(self._ids, self._ends[place], counts)
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return ids, np.diff(upto)

    def _added_tokens(self, block: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where added tokens are spelled out within one of the texts that a block joins."""
        found = self._added and self._added.search(block)
        while found:
            text_end = int(offsets[np.searchsorted(offsets, found.start(), "right")])
            if found.end() <= text_end:
                yield found.span()
            # A match that runs into the next text is none; the next text starts where this one ends.
            found = self._added.search(block, min(found.end(), text_end))

    def _look_up(self, fragments: list[bytes]) -> np.ndarray:
        """Places of distinct fragments among the known ones, after encoding those that are new."""
        if len(self._known) > REMEMBERED:
            self._forget()
        known = self._known
        place = np.fromiter((known.get(f, -1) for f in fragments), np.int64, len(fragments))
        new = np.flatnonzero(place < 0)
        if len(new):
            fresh = [fragments[i] for i in new.tolist()]
            ids, ends = self._encode_fragments(fresh)
            before, used = len(known), self._ends[len(known)]
            known.update(zip(fresh, range(before, before + len(fresh))))
            self._ids = extended(self._ids, used, ids)
            self._ends = extended(self._ends, before + 1, ends + used)
            place[new] = np.arange(before, before + len(fresh))
        return place

    def _encode_fragments(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the fragments in a row, and where each fragment's ids end."""
        pieces: list[bytes] = []
        upto = []
        for fragment in fragments:
            word = fragment[1:] if fragment[:1] == b" " else fragment
            if word.isalpha():  # one word of plain letters: nothing to split
                pieces.append(word.lower() if self._lower else word if self._drops_space else fragment)
            elif fragment.isascii():
                pieces += map(str.encode, self._split((fragment.lower() if self._lower else fragment).decode()))
            else:
                pieces += self._library_pieces(fragment.decode())
            upto.append(len(pieces))
        ids, ends = self._merge(pieces)
        return ids, ends[upto]

    def _library_pieces(self, text: str) -> Iterator[bytes]:
        """Pieces as the library splits them, which alone knows what it counts as letters outside ASCII."""
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return (text[a:b].encode() for _, (a, b) in self._splitter.pre_tokenize_str(text))

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words at once, each step applying every word's best-ranked pair."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        symbol = self._first[raw]
        symbol[ends - 1] = self._last[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbol):
            rank = np.full(len(symbol), NO_RANK)
            rank[:-1] = self._ranks(symbol[:-1] * self._size + symbol[1:])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            rank[first[1:] - 1] = NO_RANK  # a pair never reaches into the next word
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == NO_RANK
            if over.any():
                done_symbols.append(symbol[over])
                done_words.append(word[over])
            hit = (rank == best) & ~over
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # Of overlapping pairs (three equal letters) the left one merges first.
            run = np.diff(at, prepend=-2) != 1
            nth = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[nth % 2 == 0]
            symbol[at] = self._made[rank[at]]
            keep = ~over
            keep[at + 1] = False
            symbol, word = symbol[keep], word[keep]
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_symbols)[order].astype(np.uint32) if done_symbols else np.zeros(0, np.uint32)
        return ids, np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NO_RANK`` where there is no such merge."""
        slot = slot_of(pairs)
        rank = self._slots[slot]
        other = np.flatnonzero((rank != NO_RANK) & (self._pairs[np.minimum(rank, len(self._pairs) - 1)] != pairs))
        while len(other):
            slot[other] = (slot[other] + 1) % SLOTS
            rank[other] = self._slots[slot[other]]
            got = rank[other]
            other = other[(got != NO_RANK) & (self._pairs[np.minimum(got, len(self._pairs) - 1)] != pairs[other])]
        return rank


def certain_boundaries() -> np.ndarray:
    """Byte pairs between which every pre-split pattern breaks, whatever stands around them.

    White space stays with what follows it, runs of punctuation stay whole,
    an apostrophe stays with the letters after it, and bytes of letters
    outside ASCII are only parted from white space.
    """
    kind = np.full(256, 4)  # 0 letter, 1 digit, 2 punctuation, 3 white space, 4 outside ASCII
    kind[:128] = [0 if chr(b).isalpha() else 1 if chr(b).isdigit() else 3 if chr(b) in " \t\n\r\v\f" else 2 for b in range(128)]
    before, after = kind[:, None], kind[None, :]
    cut = (before <= 2) & (after <= 2) & (before != after) | (before != 3) & (after == 3)
    cut[ord("'")] &= kind == 3
    return cut


def slot_of(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)


def hash_slots(pairs: np.ndarray) -> np.ndarray:
    """Open-addressing table from a pair's slot to its rank."""
    slots = [int(NO_RANK)] * SLOTS
    for rank, slot in enumerate(slot_of(pairs).tolist()):
        while slots[slot] != NO_RANK:
            slot = (slot + 1) % SLOTS
        slots[slot] = rank
    return np.array(slots, np.int32)


def extended(store: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``store`` with ``more`` written behind its used part, grown by doubling."""
    if used + len(more) > len(store):
        store = np.concatenate([store[:used], np.zeros(max(len(store), len(more)), store.dtype)])
    store[used: used + len(more)] = more
    return store


def same_fragments(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One example of each distinct fragment, and which of them every fragment equals.

    Fragments are grouped by a 64-bit polynomial hash; one that differs from
    its group's example is kept apart, so equal places always mean equal bytes.
    """
    within = np.arange(len(raw)) - np.repeat(starts, lengths)
    mixed = np.add.reduceat((raw + np.uint64(1)) * powers(int(lengths.max()))[within], starts)
    _, example, which = np.unique(mixed, return_index=True, return_inverse=True)
    like = example[which]
    length = lengths[like]
    alike = length == lengths
    twin = raw[np.minimum(np.repeat(starts[like], lengths) + within, len(raw) - 1)]
    alike &= np.logical_and.reduceat(twin == raw, starts)
    if not alike.all():
        odd = np.flatnonzero(~alike)
        which[odd] = len(example) + np.arange(len(odd))
        example = np.append(example, odd)
    return example, which


def powers(count: int) -> np.ndarray:
    """The first powers of the hash base, modulo 2 to the 64th."""
    base = np.full(count, 0x9E3779B97F4A7C15, np.uint64)
    base[0] = 1
    return np.cumprod(base)


def encode_text(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids of a text column as 32-bit integers in a binary column.

    ``tokenizer_json`` is the content of a byte-pair tokenizer file (byte
    level, or with word ends).  The ids equal what the tokenizers library
    gives without special tokens added; an added token spelled out in a text
    becomes its id.  Null and empty texts give an empty value.
    """
    ship_by_value()

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(tokenizer_json)
        for texts in batches:
            raw, offsets = ragged.text_bytes(texts)
            for a, b in ragged.blocks(offsets, BLOCK_BYTES):  # a whole batch of ids at once would fill much memory
                yield ragged.binary_rows(*encoder.encode(raw, offsets[a: b + 1]))

    # Keeps filters on the ids from being copied below, where they would encode every text again.
    return ids.asNondeterministic()(text)


def decode_ids(ids: Column | str, tokenizer_json: str) -> Column:
    """Text spelled by a binary column of token ids, added tokens included.

    Bytes that are not UTF-8 (a cut inside a letter) become replacement
    characters.  A null value gives an empty text.
    """
    ship_by_value()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = BytePairDecoder(tokenizer_json)
        for values in batches:
            for a in range(0, len(values), 256):
                yield pa.array([decoder.decode(np.frombuffer(v.as_py() or b"", np.uint32)).decode("utf-8", "replace")
                                for v in values[a: a + 256]], pa.string())

    return text(ids)


def token_count(ids: Column | str) -> Column:
    """Number of ids in a binary column of token ids."""
    return (F.octet_length(ids) / 4).cast("long")


def round_trip(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of its ids and of the decoded text."""
    tokenizer_json = tokenizer_text("byte_bpe_50k.json", tokenizer_path)
    ids = read_table(spark, data_dir, "documents").select("doc_id", encode_text("text", tokenizer_json).alias("ids"))
    return ids.select("doc_id", token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode_ids("ids", tokenizer_json), 256).alias("decoded_sha256"))
