"""Vectorized text primitives over the UTF-8 buffers of Arrow string columns.

A batch of texts is one byte array plus offsets, as Arrow stores it. Words
are runs of bytes other than space and the controls 0x09 to 0x0D; those bytes
never occur inside a multi-byte character, so bytes give the same words as
code points. Hashes are 64-bit and a pure function of the hashed bytes, so
every task and every retry gets the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2 << 20
SHORT_SPAN = 64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes; a longer text is a run of its own."""
    _, at = column_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z; other bytes, those of multi-byte characters included, stay."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words lie before each text (one more than texts)."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))[: len(inside)]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False]))[: len(inside)]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span.

    Short spans are read eight bytes at a time, all of them at once; the few
    longer ones are hashed one by one.
    """
    lengths = ends - starts
    out = lengths.astype(np.uint64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    rest = np.flatnonzero(lengths <= SHORT_SPAN)
    at, left = starts[rest], lengths[rest]
    while len(rest):
        block = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        out[rest] = mix(out[rest] * np.uint64(_MULTIPLIER) + block)
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    view = memoryview(padded)
    for i in np.flatnonzero(lengths > SHORT_SPAN).tolist():
        out[i] = xxhash.xxh3_64_intdigest(view[starts[i] : ends[i]])
    return out


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by the position of its first word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[k : k + n]
    return mix(total)


def found_twice(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    return repeated[at] == keys


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words gives its whole word sequence as one shingle, and a
    text without words an empty set.
    """
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, size)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            yield np.unique(windows[first : last - size + 1])
        elif last > first:
            yield window_hashes(words[first:last], last - first) ^ np.uint64(last - first)
        else:
            yield np.empty(0, np.uint64)
