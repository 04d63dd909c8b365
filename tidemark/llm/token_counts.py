"""Token counts of whole texts, without making the tokens.

A byte-pair tokenizer starts with one symbol per byte and joins the adjacent
pair of the lowest rank until none is left, so a piece's count is its symbols
less the merges made.  The pairs of a piece wait in a heap and its symbols
form a linked list, so even a piece of a million letters takes n log n steps.
Texts are taken apart where no token can span, such as before white space; the
parts repeat a lot, and each is counted once and remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.vocabularies import tokenizer_text
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

LIMIT = 2048
# Parts remembered per task; the memory is emptied when full, and longer parts are counted anew each time.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 100

# A part is white space with the text behind it; a plain word also ends before a punctuation mark.
PARTS = re.compile(r"[ \t\n\r]*+(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \t\n\r.,;:!?]|\Z)|[^ \t\n\r]+|\Z)")


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Merges that byte-pair encoding makes in a row of symbols; of equal ranks the leftmost comes first."""
    end = len(symbols)
    symbols = [*symbols, ""]  # the empty symbol behind the last has no pair
    before, after = list(range(-1, end)), list(range(1, end + 2))
    waiting = [*map(ranks.get, zip(symbols, symbols[1:])), None]  # rank of the pair that starts at each place
    heap = [rank * end + i for i, rank in enumerate(waiting) if rank is not None]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), end)
        if waiting[i] != rank:
            continue  # one of the two has been merged since
        j = after[i]
        symbols[i] += symbols[j]
        waiting[j] = None
        after[i] = k = after[j]
        before[k] = i
        merges += 1
        waiting[i] = rank = ranks.get((symbols[i], symbols[k]))
        if rank is not None:
            heappush(heap, rank * end + i)
        if i:
            k = before[i]
            waiting[k] = rank = ranks.get((symbols[k], symbols[i]))
            if rank is not None:
                heappush(heap, rank * end + k)
    return merges


class PartCounts(dict):
    """Token count of each part of a text, worked out when it is first asked for.

    The tokenizers library normalises and pre-splits parts; the merging is
    done here.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        merges = json.loads(tokenizer_json)["model"]["merges"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)}
        self._suffix = tokenizer.model.end_of_word_suffix or ""
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._pieces: dict[str, int] = {}
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.lstrip or t.rstrip or t.single_word or any(map(str.isspace, t.content)) for t in added):
            raise ValueError("only added tokens that match plainly and hold no white space are supported")
        self._added = re.compile("|".join(re.escape(t.content) for t in added)) if added else None

    def __missing__(self, part: str) -> int:
        normal = self._normalizer.normalize_str(part) if self._normalizer else part
        count = 0
        for piece, _ in self._splitter.pre_tokenize_str(normal):
            if (n := self._pieces.get(piece)) is None:
                symbols = [*piece[:-1], piece[-1] + self._suffix]
                n = len(symbols) - merge_count(symbols, self._ranks)
                remember(self._pieces, piece, n)
            count += n
        remember(self, part, count)
        return count

    def of_text(self, text: str | None) -> int:
        between = self._added.split(text or "") if self._added else [text or ""]
        # An added token spelled out in a text is one token.
        return len(between) - 1 + sum(sum(map(self.__getitem__, PARTS.findall(part))) for part in between)


def remember(counts: dict[str, int], text: str, count: int) -> None:
    if len(text) <= LONGEST_REMEMBERED:
        if len(counts) >= REMEMBERED:
            counts.clear()
        counts[text] = count


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Number of tokens of a text column as a long; a null or empty text has none.

    ``tokenizer_json`` is the content of a byte-pair tokenizer file.  Counts
    equal those of the tokenizers library without special tokens added,
    truncation or padding; an added token spelled out in a text counts as one.
    """
    ship_by_value()

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = PartCounts(tokenizer_json)
        for texts in batches:
            yield pa.array([parts.of_text(t.as_py()) for t in texts], pa.int64())

    # Keeps filters on the count from being copied below, where they would count every text again.
    return counts.asNondeterministic()(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          limit: int = LIMIT) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it has more tokens than ``limit``."""
    documents = read_table(spark, data_dir, "documents")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_count("text", tokenizer_text("word_bpe_49k.json", tokenizer_path)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
