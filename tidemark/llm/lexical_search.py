"""Ranked lexical search with per-term blocks of similar documents.

Texts are ranked by weighted term matches, each weight damped by how long the
text is.  Every task indexes the documents it reads, a few thousand at a time:
each term has the list of documents that hold it, cut into blocks of similar
documents, and each block keeps the largest value of every term as its
summary.  The value of an item against a summary bounds its score for all
documents of the block, so a block is skipped exactly when that bound is below
the scores already found.

Terms are read from the rarest to the most frequent.  A document is scored at
the first of an item's terms that it holds, so later summaries and scores only
need the terms that follow.  Items are taken in blocks of a fixed size; only
their vocabulary, its counts and the best documents of each task are gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

# An item block ends at so many items or different terms, whichever comes first.
ITEMS, TERMS = 256, 8192
# Documents times terms of one index, its groups of similar documents, and the documents of one block.
CELLS, GROUPS, BLOCK = 1 << 24, 64, 32

# Letters and digits stay, A to Z in lower case, as do all bytes outside ASCII; anything else parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


class BestDocuments:
    """The ``k`` best documents of each item, kept while documents come in.

    ``items`` lists the terms of each item as numbers, which follow the falling
    ``weights`` of the terms.
    """

    def __init__(self, items: Sequence[Sequence[int]], weights: np.ndarray, k: int):
        self.k = k
        self.weights = np.zeros((len(weights), len(items)))
        for i, terms in enumerate(items):
            self.weights[terms, i] = weights[terms]
        self.asking = [np.flatnonzero(row) for row in self.weights]
        self.least = np.ones(len(items))  # what a score must reach to count
        self.found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in items]
        self.scored = self.skipped = 0  # pairs of document and item

    def add(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Index documents, given as one entry for each document and term in it, and keep the best."""
        vectors = np.zeros((len(ids), len(self.weights)), np.float32)
        vectors[doc, term] = value
        group = similar_groups(vectors, self.weights.max(axis=1, initial=0))
        order = np.argsort(group, kind="stable")
        ids, group, vectors = ids[order], group[order], vectors[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_term = np.lexsort((place[doc], term))
        holders = place[doc][by_term]
        ends = np.searchsorted(term[by_term], np.arange(len(self.weights) + 1))
        seen = np.zeros((len(ids), len(self.found)), bool)
        for t in np.flatnonzero(np.diff(ends)).tolist():
            self._read_list(t, holders[ends[t]: ends[t + 1]], ids, group, vectors, seen)

    def _read_list(self, t: int, held: np.ndarray, ids: np.ndarray, group: np.ndarray, vectors: np.ndarray,
                   seen: np.ndarray) -> None:
        asking = self.asking[t]
        weights = self.weights[t:, asking]
        values = vectors[held, t:]
        starts = block_starts(group[held])
        sizes = np.diff(starts, append=len(held))
        bounds = np.maximum.reduceat(values, starts).astype(np.float64) @ weights
        open_blocks = bounds >= self.least[asking]
        new = ~seen[held[:, None], asking]
        seen[held[:, None], asking] = True
        wanted = np.repeat(open_blocks, sizes, axis=0) & new
        self.scored += (scored := int(wanted.sum()))
        self.skipped += int(new.sum()) - scored
        rows = np.flatnonzero(wanted.any(axis=1))
        scores = values[rows].astype(np.float64) @ weights
        row, item = np.nonzero(wanted[rows] & (scores >= self.least[asking]))
        for i in np.unique(item):
            mine = row[item == i]
            self._keep(asking[i], ids[held[rows[mine]]], scores[mine, i])

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(x) for x in zip(self.found[item], (ids, scores)))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[item] = scores[best[-1]]


def similar_groups(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of the evenly picked document that each document is most like."""
    picked = vectors[:: -(-len(vectors) // GROUPS)] * (weights ** 2).astype(np.float32)
    length = np.sqrt((picked ** 2).sum(axis=1, keepdims=True))
    return (vectors @ (picked / np.maximum(length, 1)).T).argmax(axis=1)


def block_starts(group: np.ndarray) -> np.ndarray:
    """Where the blocks of a list begin: at each new group, and again after ``BLOCK`` documents of one."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    within = np.arange(len(group)) - np.repeat(first, np.diff(first, append=len(group)))
    return np.flatnonzero(within % BLOCK == 0)


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Ids and terms of the items, in blocks that hold a bounded number of items and terms."""
    ids, texts, vocabulary = [], [], set()
    for row in items.select("item_id", F.encode("text", "UTF-8")).distinct().toLocalIterator():
        terms = set(terms_of(row[1]))
        if ids and (len(ids) == ITEMS or len(vocabulary | terms) > TERMS):
            yield ids, texts
            ids, texts, vocabulary = [], [], set()
        ids.append(row[0])
        texts.append(terms)
        vocabulary |= terms
    if ids:
        yield ids, texts


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """Id and terms of each document."""
    for batch in batches:
        yield from zip(batch["doc_id"].to_pylist(), (terms_of(t.as_py()) for t in batch["text"].cast(pa.large_binary())))


def corpus_counts(documents: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary, 2)}
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for _, terms in text_batches(batches):
            totals[:2] += bool(terms), len(terms)
            totals[[i for i in map(number.get, set(terms)) if i]] += 1
        yield pa.record_batch([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "total"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in documents.mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]
    return int(totals[0]), int(totals[1]), totals[2:]


def best_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    ``documents`` has a whole-number ``doc_id`` and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored.  Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go to the smaller
    id.  Texts that are null or without terms neither match nor count.  Items
    repeated in full are one item; repeated documents are ranked one by one.
    """
    ship_by_value()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    ranked = documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for ids, texts in item_blocks(items):
        ranked = ranked.unionAll(_best_for_block(documents, ids, texts, k, id_type))
    return ranked


def _best_for_block(documents: DataFrame, ids: list, texts: list[set[bytes]], k: int, id_type: str) -> DataFrame:
    vocabulary = sorted(set().union(*texts))
    count, length, holders = corpus_counts(documents, vocabulary)
    weight = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()]
    by_weight = sorted((-w, term) for w, term in zip(weight, vocabulary) if w)
    number = {term: i for i, (_, term) in enumerate(by_weight)}
    weights = np.array([-w for w, _ in by_weight], np.float64)
    asked = [sorted(number[t] for t in terms if t in number) for terms in texts]
    size = max(1, min(CELLS // max(1, len(weights)), 1 << 14))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(asked, weights, k)
        held: list[tuple[int, np.ndarray, np.ndarray, int]] = []

        def index() -> None:
            if held:
                doc = np.repeat(np.arange(len(held)), [len(h[1]) for h in held])
                term, times = (np.concatenate([h[i] for h in held]) for i in (1, 2))
                damped = 50 + 50 * np.array([h[3] for h in held]) * count // length
                value = 1_000_000_000 * times // (1000 * times + 20 * damped[doc])
                best.add(np.array([h[0] for h in held]), doc, term, value)
                held.clear()

        for doc_id, terms in text_batches(batches):
            known = np.fromiter(map(number.get, terms, repeat(-1)), np.int64, len(terms))
            known, times = np.unique(known[known >= 0], return_counts=True)
            if len(known):
                held.append((doc_id, known, times, len(terms)))
                if len(held) == size:
                    index()
        index()
        item = np.repeat(np.arange(len(ids)), [len(f[0]) for f in best.found])
        found, scores = (np.concatenate([f[i] for f in best.found]) for i in (0, 1))
        yield pa.record_batch([pa.array(item), pa.array(found), pa.array(scores.astype(np.int64))], ["item", "doc_id", "score"])

    found = documents.mapInArrow(search, "item long, doc_id long, score long")
    # Each task gives up to k documents an item: they are ranked in shares first, so that no task gets them all.
    found = found.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in (["item", "share"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id")))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    item_id = F.get(F.array(*[F.lit(i).cast(id_type) for i in ids]), F.col("item").cast("int"))
    return found.select(item_id.alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The documents most like each benchmark item by the terms they share."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k)
