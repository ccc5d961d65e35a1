"""Quality rules: word statistics and compression bands.

Text compresses by an amount that depends on its length and little else, so a
zstandard ratio outside the band of its length marks repetitive text (low) or
text without structure, such as encoded data (high). The whole document is
measured, and so is every fixed-size chunk, which finds long bad stretches
that the rest of a document would hide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.llm import textops

# Shortest length in bytes, lowest and highest ratio of compressed to plain size.
# Below the first length, the frame's own bytes outweigh the text and there is no verdict.
# Made by fit_bands from 1,628 texts in English, German, French and Spanish that were labelled as good. The last band is
# wider, as hardly any of them was that long; such texts are told by their chunks.
BANDS = (
    (128, 0.64, 1.0),
    (256, 0.58, 0.81),
    (512, 0.51, 0.75),
    (1024, 0.48, 0.64),
    (2048, 0.45, 0.58),
    (4096, 0.43, 0.54),
    (8192, 0.41, 0.5),
    (16384, 0.4, 0.48),
    (32768, 0.2, 0.75),
)
CHUNK_BYTES = 4096
# A document goes when more than this share of its bytes lies in chunks outside their band.
BAD_CHUNK_SHARE = 0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(c, T.DoubleType()) for c in ("zstd_ratio", "bad_chunk_share")]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
)


def in_band(n_bytes: int, ratio: float) -> bool:
    """Whether a text of ``n_bytes`` may compress to ``ratio`` of its size."""
    band = next((b for b in reversed(BANDS) if n_bytes >= b[0]), None)
    return band is None or band[1] <= ratio <= band[2]


def fit_bands(texts: Iterable[bytes], last: int = 1 << 14) -> tuple[tuple[int, float, float], ...]:
    """Bands for lengths that double from 128 to ``last`` bytes, from a sample of good texts and their chunks.

    Each leaves out the lowest half percent of the sample, and ends a tenth above its highest ratio.
    The sample is held in memory; a few thousand texts are enough.
    """
    compressor = zstandard.ZstdCompressor(level=3)
    found: dict[int, list[float]] = {}
    for text in texts:
        chunks = range(0, len(text), CHUNK_BYTES) if len(text) > CHUNK_BYTES else ()
        for piece in (text, *(text[at : at + CHUNK_BYTES] for at in chunks)):
            if 128 <= len(piece) < 2 * last:
                found.setdefault(1 << len(piece).bit_length() - 1, []).append(len(compressor.compress(piece)) / len(piece))
    return tuple((n, float(np.percentile(r, 0.5)), 1.1 * max(r)) for n, r in sorted(found.items()))


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[bounds])


def word_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text: words, their characters, symbols, repeated lines and words in repeated windows."""
    starts, ends, bounds = textops.word_spans(data, offsets)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    space = textops._SPACE[data]
    out = {"n_words": n_words, "word_chars": _sums(~space & ((data & 0xC0) != 0x80), offsets)}
    out["n_symbols"] = _sums(_SYMBOL[data], offsets)

    # Lines are cut at \n and at the ends of texts; only those with a word count.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    begin, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == 10) if len(end) else end
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[worded], end[worded]
    text = np.searchsorted(offsets, begin, side="right") - 1
    lines = textops.mix(textops.span_hashes(data, begin, end) ^ textops.mix(text.astype(np.uint64)))
    _, firsts = np.unique(lines, return_index=True)
    out["n_dup_lines"] = np.bincount(text, minlength=len(n_words)) - np.bincount(text[firsts], minlength=len(n_words))

    windows = textops.window_hashes(textops.span_hashes(data, starts, ends), WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
    twice = whole[textops.found_twice(textops.mix(windows[whole] ^ textops.mix(owner[whole])))]
    change = np.zeros(len(starts) + 1, np.int64)
    change[twice] += 1
    change[twice + WINDOW] -= 1
    out["n_repeat_words"] = _sums(np.cumsum(change)[:-1] > 0, bounds)
    return out


def compression(text: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of a whole text, and the share of its bytes in chunks outside their band."""
    if not len(text):
        return 1.0, 0.0
    # The frame is made piece by piece, so a very long text needs no second buffer of its size.
    packer, size = compressor.compressobj(size=len(text)), 0
    for at in range(0, len(text), 1 << 20):
        size += len(packer.compress(text[at : at + (1 << 20)]))
    size += len(packer.flush())
    bad = 0
    if len(text) > CHUNK_BYTES:
        for at in range(0, len(text), CHUNK_BYTES):
            chunk = text[at : at + CHUNK_BYTES]
            if not in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk)):
                bad += len(chunk)
    return size / len(text), bad / len(text)


def _measure(batches: Iterator[pa.RecordBatch], text_col: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for rows in textops.slices(batch, text_col):
            data, offsets = textops.column_bytes(rows.column(text_col))
            found = word_statistics(data, offsets)
            view = memoryview(data)
            ratios = np.array([compression(view[a:b], compressor) for a, b in zip(offsets[:-1], offsets[1:])])
            found["zstd_ratio"], found["bad_chunk_share"] = ratios[:, 0].copy(), ratios[:, 1].copy()
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
            )
            whole = np.array([in_band(n, r) for n, r in zip(np.diff(offsets), ratios[:, 0])], bool)
            found["base_failed"] = failed
            found["kept"] = ~failed & whole & (ratios[:, 1] <= BAD_CHUNK_SHARE)
            measures = pa.StructArray.from_arrays([pa.array(found[f.name]) for f in MEASURES], names=MEASURES.names)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), measures], names=[*names, "_quality"])


def quality_verdicts(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of each row, and a struct ``_quality`` with its measures and verdict.

    ``base_failed`` tells of too few words, or too many of them in windows of
    five words found twice or more; ``kept`` is false for those and for texts
    outside the compression bands. A null text counts as empty and fails for
    lack of words. Repeated rows are each judged. An input column named
    ``_quality`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "_quality"]
    carried = docs.select(*dict.fromkeys([*keep, text_col]))
    schema = T.StructType([*carried.select(*keep).schema.fields, T.StructField("_quality", MEASURES)])
    return carried.mapInArrow(lambda batches: _measure(batches, text_col, keep), schema)


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged."""
    return quality_verdicts(docs, text_col).where("_quality.kept").drop("_quality")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_verdicts(docs, keep=["doc_id"]).select("doc_id", "_quality.*")
