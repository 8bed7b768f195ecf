"""Numpy views of Arrow text columns: bytes, word spans and hashes of words and word sequences.

Texts arrive in tasks as Arrow batches. The helpers here look at all texts of a slice of a batch at
once, so the per-word work is a handful of array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes of text looked at together; arrays made from a slice take a few dozen times as much.
SLICE_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text's start, with the end last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices whose texts take about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(lengths)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (with the end last).

    ``separators`` says of every byte whether it lies between words.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    bounds = offsets[offsets < len(data)]
    opens[bounds] = inside[bounds]
    before = offsets[offsets > 0] - 1
    closes[before] = inside[before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, taken eight bytes at a time over all spans together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at, left = starts.copy(), ends - starts
    hashes = mix(left.astype(np.uint64))
    live = slice(None)
    while len(at):
        dropped = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        hashes[live] = mix(hashes[live] ^ (eights[at] << dropped))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words; joins runs of doubling length, so it takes log n steps."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    runs, length, done, result = words, 1, 0, None
    while True:
        if n & length:
            if result is None:
                result = runs[: len(words) - n + 1].copy()
            else:
                result = mix(result * np.uint64(0x9E3779B97F4A7C15) + runs[done : done + len(words) - n + 1])
            done += length
        if done == n:
            return result
        runs = mix(runs[:-length] * np.uint64(0xC2B2AE3D27D4EB4F) + runs[length:] + np.uint64(length))
        length *= 2


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
