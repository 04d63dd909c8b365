"""Document fingerprints from closed syncmers.

A stretch of bytes is chosen when its smallest inner substring (by hash) stands
at one of its edges.  That depends on the stretch alone, so an edit only
changes the anchors it touches and the others are found again wherever the
text has moved.  A fingerprint lists every anchor whose hash lies below a fixed
share of all hashes, and at least the 64 smallest, in the order of the text;
two fingerprints are compared by the anchors that they share in the same order.
Short texts have shorter anchors.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm import ragged
from tidemark.workers import ship_by_value

# Length of a stretch and of its inner substrings, and the sizes of the texts that have such anchors, in bytes.
# Neighbouring sizes overlap, so that texts of like size always share a kind.
KINDS = [(1, 1, 1, 32), (4, 2, 16, 256), (16, 4, 128, 1 << 62)]
# Hashes below this are always listed, one in eight; of a text with few of them, the smallest ``FEWEST``.
BELOW, FEWEST = 1 << 29, 64
BLOCK_BYTES = 1 << 21
HEX = 8  # hexadecimal digits of one anchor


def syncmers(raw: np.ndarray, length: int = 16, inner: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers in a stretch of bytes."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    wide = raw.astype(np.uint32)
    part = np.zeros(len(raw) - inner + 1, np.uint32)
    for i in range(inner):
        part |= wide[i: len(part) + i] << np.uint32(8 * i)
    part = (part ^ part >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    part = (part ^ part >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    span = length - inner  # from the first inner substring to the last
    least, width = part, 1
    while width * 2 <= span + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(part) - span], least[span + 1 - width:])
    at = np.flatnonzero((part[: len(least)] == least) | (part[span:] == least))
    mixed = np.zeros(len(at), np.uint64)
    for i in range(0, length, inner):
        mixed = (mixed ^ part[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return at, (mixed >> np.uint64(32)).astype(np.uint32)


def listed(hashes: np.ndarray) -> bytes:
    """The anchors that a fingerprint keeps, each at its first place."""
    distinct, place = np.unique(hashes, return_index=True)
    keep = max(FEWEST, int(np.searchsorted(distinct, BELOW)))
    return distinct[:keep][np.argsort(place[:keep])].astype(">u4").tobytes()


def fingerprints(raw: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Fingerprint of each text; an empty one has no anchors."""
    *short, (length, inner, smallest, _) = KINDS
    out = []
    for first, last in ragged.blocks(offsets, BLOCK_BYTES):
        block = raw[offsets[first]: offsets[last]]
        ends = offsets[first + 1: last + 1] - offsets[first]
        at, hashes = syncmers(block, length, inner)
        inside = at + length <= ends[np.searchsorted(ends, at, "right")]
        at, hashes = at[inside], hashes[inside]
        upto = np.searchsorted(at, ends).tolist()
        begin, start = 0, 0
        for end, stop in zip(upto, ends.tolist()):
            size = stop - start
            kinds = [syncmers(block[start:stop], n, m)[1] for n, m, least, most in short if least <= size < most]
            if size >= smallest:
                kinds.append(hashes[begin:end])
            out.append(b"".join(map(listed, kinds)).hex())
            begin, start = end, stop
    return out


def complete_below(anchors: dict[str, int]) -> str:
    """Hash up to which a fingerprint lists all anchors of its text."""
    return "g" if len(anchors) < FEWEST else max(max(anchors), f"{BELOW:0{HEX}x}")


def likeness(one: str, other: str) -> float:
    """Share of anchors that two fingerprints have in common and in the same order, from 0 to 1."""
    if one == other:
        return 1.0
    a = {one[i: i + HEX]: i for i in range(0, len(one), HEX)}
    b = {other[i: i + HEX]: i for i in range(0, len(other), HEX)}
    if a.keys().isdisjoint(b):
        return 0.0
    # Only up to here are anchors sure to be listed by both texts that have them.
    limit = min(complete_below(a), complete_below(b))
    union = [h for h in a.keys() | b.keys() if h <= limit]
    ends: list[int] = []  # longest common chain: smallest end of a chain of each length
    for place in (b[h] for h in sorted((h for h in union if h in a and h in b), key=a.get)):
        i = bisect_left(ends, place)
        ends[i: i + 1] = [place]
    return len(ends) / len(union)


def fingerprint_column(text: Column | str) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""
    ship_by_value()

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(*ragged.text_bytes(texts)), pa.string())

    return fingerprint(text)


def likeness_column(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprint columns; null where either is null."""
    ship_by_value()

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y)
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return alike(one, other)
