"""Rows of different lengths kept as one flat array plus offsets.

Arrow stores a string column this way, so the operators that read every byte
of a text (encoding, fingerprints, classifiers) work on the column's own
buffer with numpy instead of looping over Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each one; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row is a range of its own."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, last)
        row = end


def take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``flat[s:s + n]`` for every start and length."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def binary_rows(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One Arrow binary value per row from a flat array and item offsets."""
    at = (np.asarray(offsets, np.int64) * flat.itemsize)
    rows = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(flat))])
    return rows.cast(pa.binary())
