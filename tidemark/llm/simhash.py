"""SimHash fingerprints and near-duplicate groups by pivot distance tables.

Fingerprints that differ in few bits agree in whole blocks of bits, so those
sharing enough blocks meet as candidates.  For each of them the Hamming
distances to a set of reference fingerprints are tabulated: two fingerprints
cannot be closer than the largest difference between their rows of that
table, which discards most candidates, and the survivors are compared bit by
bit.  Crowded candidate sets are searched outward from one member at a time
and give a link per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks that candidates must share; more give smaller candidate sets but more keys per fingerprint.
SHARED_BLOCKS = 3
REFERENCES = 16
# Candidate sets up to this size are compared pair by pair.
FEW = 32
LOW_BITS = np.uint64(0x0101010101010101)


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(tokens) - words + 1)].tolist()
    ends = ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    return int.from_bytes(np.packbits(2 * bit_counts(hashes) > len(hashes)).tobytes(), "big")


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, highest bit first."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255 * 256):  # eight counters a word, each summing at most 255 bits
        part = hashes[i: i + 255 * 256]
        part = np.append(part, np.zeros(-len(part) % 255, np.uint64)).reshape(-1, 255)
        for bit in range(8):
            lanes = ((part >> np.uint64(bit)) & LOW_BITS).sum(axis=1, dtype=np.uint64)
            counts[7 - bit:: 8] += lanes.astype(">u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts


def simhash_column(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""
    ship_by_value()

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((simhash((t.as_py() or "").encode(), words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return fingerprint(text)


def block_masks(bits: int, shared: int = SHARED_BLOCKS) -> list[int]:
    """Bit masks of every choice of ``shared`` blocks; fingerprints ``bits`` apart agree on one of them."""
    edges = [round(i * 64 / (bits + shared)) for i in range(bits + shared + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, shared)]


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to the reference fingerprints."""
    references = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(REFERENCES)], np.uint64)
    return np.bitwise_count(prints[:, None] ^ references).astype(np.int8)


def near(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs (a, b) lie within ``bits``: table rows first, then the bits themselves."""
    left = np.flatnonzero((np.abs(table[a] - table[b]) <= bits).all(axis=1))
    return left[np.bitwise_count(prints[a[left]] ^ prints[b[left]]) <= bits]


def spanning_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a crowded set that are reachable from each other.

    Every fingerprint is compared with those not reached so far, so a dense
    group costs little more than one pass.
    """
    table = distance_table(prints)
    rest, queue, a, b = np.arange(1, len(prints)), [0], [], []
    while queue or len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        hit = near(prints, table, np.full(len(rest), at), rest, bits)
        a.append(np.full(len(hit), at))
        b.append(rest[hit])
        queue += rest[hit].tolist()
        rest = np.delete(rest, hit)
    return np.concatenate(a), np.concatenate(b)


def links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys; ``keys`` is sorted."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
    sizes = np.diff(np.append(first, len(keys)))
    a, b = [prints[:0]], [prints[:0]]
    few = np.repeat(np.where(sizes <= FEW, sizes, 1), sizes)
    within = np.arange(len(keys)) - np.repeat(first, sizes)
    table = distance_table(prints) if (few > 1).any() else None
    for step in range(1, FEW):
        one = np.flatnonzero(within + step < few)
        if not len(one):
            break
        hit = one[near(prints, table, one, one + step, bits)]
        a.append(prints[hit])
        b.append(prints[hit + step])
    for at, size in zip(first[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        group = np.unique(prints[at: at + size])
        one, other = spanning_links(group, bits)
        a.append(group[one])
        b.append(group[other])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of the one column that differ in at most ``bits`` bits."""
    ship_by_value()
    name = prints.columns[0]
    keys = F.transform(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in block_masks(bits))),
                       lambda mask, i: F.xxhash64(i, mask.bitwiseAND(F.col(name))))
    keyed = prints.where(F.col(name).isNotNull()).select(F.explode(keys).alias("key"), F.col(name).alias("print"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for batch in (*batches, None):
            if batch is not None:
                held.append((batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)))
                if held[0][0].size and held[0][0][0] == held[-1][0][-1]:
                    continue  # one key so far: wait for its end
            key, value = (np.concatenate(x) for x in zip(*held))
            whole = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
            held = [(key[whole:], value[whole:])]
            if whole:
                a, b = links(key[:whole], value[:whole], bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(per_task, "a long, b long")


def near_duplicate_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Add ``group``, equal for rows whose ``fingerprint`` values are linked, directly or through others.

    Rows with equal fingerprints share a group; the group's value is one of
    its fingerprints.  Rows with a null fingerprint get a null group.  An
    existing column ``group`` is replaced.
    """
    roots = components(fingerprint_links(prints.select("fingerprint").distinct(), bits)).select(
        F.col("node").alias("fingerprint"), F.col("root").alias("_root"))
    return prints.join(roots, "fingerprint", "left").withColumn(
        "group", F.coalesce("_root", "fingerprint")).drop("_root")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows are told apart by themselves, not by their id, so of repeated rows
    one stays too.  A null ``doc_id`` comes last.  Columns are those of ``docs``.
    """
    rows = stored(docs.withColumns({"_row": F.monotonically_increasing_id(), "_print": simhash_column("text", words)}), "simhash")
    grouped = near_duplicate_groups(rows.select("_row", "doc_id", F.col("_print").alias("fingerprint")), bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = grouped.groupBy("group").agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most four bits apart.
    """
    docs = read_table(spark, data_dir, "documents")
    prints = stored(docs.select("doc_id", simhash_column("text").alias("fingerprint")), "simhash")
    grouped = near_duplicate_groups(prints)
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
