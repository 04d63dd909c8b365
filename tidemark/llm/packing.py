"""Best-fit packing of token sequences by exact-complement hashing.

How pieces fit together depends on their lengths alone, and there are no more
different lengths than the capacity.  So the plan is made on counts by length:
for the longest piece left, the gap behind it is looked up among the lengths
still available, then among sums of two and of three of them, and a match is
used as often as its counts allow.  Only gaps without an exact match take the
largest piece that fits.  Executors then number the pieces of each length and
read their place off the plan, whatever the number of pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_text, token_count
from tidemark.llm.vocabularies import tokenizer_text
from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

CAPACITY = 2048
# While they are numbered, the pieces of one length are dealt into parts of about this share of all pieces, and never more rows.
PART_SHARE, PART_ROWS = 1 / 256, 1 << 20


def cut_tokens(docs: DataFrame, ids: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each row's token ids (a binary column of 32-bit integers).

    Rows of at most ``capacity`` tokens stay whole; longer ones are cut into
    pieces of ``capacity``, the last one shorter.  Column ``ids`` then holds
    the piece's own ids; ``piece`` counts from 0, ``start`` is the number of
    ids before the piece and ``length`` its own.  Rows without ids give none.
    """
    last = ((F.col("_n") - 1) / capacity).cast("int")
    cut = docs.withColumn("_n", token_count(ids)).where("_n > 0").withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    start = F.col("piece").cast("long") * capacity
    return (cut.withColumn("start", start).withColumn("length", F.least(F.lit(capacity), F.col("_n") - start))
            .withColumn(ids, F.substring(F.col(ids), (start * 4 + 1).cast("int"), F.lit(capacity * 4))).drop("_n"))


def ones(value: int) -> Iterator[int]:
    """Places of the set bits, highest first."""
    while value:
        top = value.bit_length() - 1
        yield top
        value ^= 1 << top


class LengthIndex:
    """Lengths still available, as bit sets that answer which sums they can make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = dict(counts), capacity
        self.bits = sum(1 << n for n in counts)
        self.mirror = sum(1 << (capacity - n) for n in counts)

    def use(self, n: int, times: int) -> None:
        self.counts[n] -= times
        if not self.counts[n]:
            self.bits ^= 1 << n
            self.mirror ^= 1 << (self.capacity - n)

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two available lengths with this sum, the longer one as long as possible."""
        shift = self.capacity - total
        for a in ones(self.bits & (self.mirror >> shift)):
            if 2 * a < total:
                return None
            if 2 * a > total or self.counts[a] > 1:
                return a, total - a
        return None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap."""
        if self.bits >> gap & 1:
            return (gap,)
        if found := self.pair(gap):
            return found
        for a in ones(self.bits & ((1 << gap) - 1)):
            if 3 * a < gap:
                break
            found = self.pair(gap - a)
            if found and all(self.counts[n] >= (a, *found).count(n) for n in (a, *found)):
                return a, *found
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences), using up all counts."""
    left = LengthIndex({n: c for n, c in counts.items() if c}, capacity)
    plan = []
    while left.bits:
        filled: list[int] = []
        gap = capacity
        while gap:
            found = left.exact(gap) if filled else None
            fits = left.bits & ((1 << gap + 1) - 1)
            if not found and not fits:
                break
            for n in found or (fits.bit_length() - 1,):
                filled.append(n)
                left.use(n, 1)
                gap -= n
        times = min(left.counts[n] // filled.count(n) for n in set(filled))
        for n in filled if times else ():
            left.use(n, times)
        plan.append((tuple(filled), times + 1))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """The plan read by piece: for runs of equally long pieces, their first sequence and offset."""
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def pack(pieces: DataFrame, order: list[Column], capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (a row with a ``length`` from 1 to ``capacity``) its place in a sequence.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other without gaps from offset 0.  ``order`` tells rows of equal length
    apart, so that a task that runs again numbers them alike; rows equal in
    all of it must be exchangeable.  Other columns are kept; columns named
    like the added ones are replaced.  No pieces give no rows.
    """
    ship_by_value()
    written = stored(pieces, "packing")
    totals = {r["length"]: r["count"] for r in written.groupBy("length").count().collect()}
    part_rows = min(PART_ROWS, sum(totals.values()) * PART_SHARE)
    parts = np.array([math.ceil(totals.get(n, 1) / max(1, part_rows)) for n in range(capacity + 1)])
    # Parts are numbered through, so that a part belongs to one length.
    first_part = np.cumsum(parts) - parts
    of_length = [F.expr(f"array({','.join(map(str, numbers.tolist()))})")[F.col("length")] for numbers in (parts, first_part)]
    dealt = written.withColumn("_part", (F.pmod(F.xxhash64(*order), of_length[0]) + of_length[1]).cast("int"))
    sizes = np.zeros(parts.sum(), np.int64)
    for part, n in dealt.groupBy("_part").count().collect():
        sizes[part] = n
    before = np.cumsum(sizes) - sizes  # pieces in the parts before
    before -= np.repeat(before[first_part], parts)
    table = places(plan_sequences(totals, capacity), capacity)
    key = table["length"] << 44 | table["first"]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, part: pa.Array, number: pa.Array) -> pa.Array:
        n = length.to_numpy(zero_copy_only=False).astype(np.int64)
        rank = number.to_numpy(zero_copy_only=False) - 1 + before[part.to_numpy(zero_copy_only=False)]
        at = np.searchsorted(key, n << 44 | rank, "right") - 1
        sequence = table["sequence"][at] + rank - table["first"][at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(table["offset"][at])], ["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = dealt.withColumn("_number", number)
    placed = numbered.withColumn("_place", place("length", "_part", "_number"))
    return placed.withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")}).drop(
        "_part", "_number", "_place")


def packed_sequences(placed: DataFrame, ids: str) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the ids of its pieces in one binary column."""
    parts = F.sort_array(F.collect_list(F.struct("offset", ids)))
    return placed.groupBy("sequence_id").agg(parts.alias("_p")).select(
        "sequence_id", F.aggregate("_p", F.lit(b"").cast("binary"), lambda whole, p: F.concat(whole, p[ids])).alias(ids))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode documents, end each with ``end_id``, cut the long ones and pack all pieces.

    Takes ``doc_id`` and ``text`` (null: empty, so just the end id) and
    returns one row per piece with a checksum of its ids.
    """
    ended = docs.select("doc_id", F.concat(encode_text("text", tokenizer_json),
                                           F.lit(end_id.to_bytes(4, "little"))).alias("ids"))
    pieces = cut_tokens(ended, "ids", capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    order = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    return pack(pieces, order, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The whole document table packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json", tokenizer_path))
