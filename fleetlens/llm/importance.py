"""Importance resampling: draw the documents that look most like a target text collection.

Runs of words fall into hashed buckets. A bucket's gain is the logarithm of how much
more often the target holds it than the documents do, and a document's weight
is the mean gain of its features. Weights with random noise of a fixed seed
added (Gumbel noise, a function of the document's id alone) order the
documents, so that the first ones are a draw without replacement by weight.

The draw's last score is found by halving: counting jobs over the stored
scores tell how many documents lie above a value, and the same is done for the ids
tied at that score. Only the drawn rows are then sorted, by ranges.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import textops
from fleetlens.session import materialize, run_folder

BUCKETS = 10000
MAX_RUN = 1
SEED = 2024
MIN_WORDS = 20
DRAW_PERCENT = 10
# Four halvings need up to 15 counts, which one job takes together.
PARTS = 16

# Digits, lower-case letters and everything beyond ASCII belong to words.
_WORD_BYTE = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _WORD_BYTE[_first:_last] = np.arange(_first, _last)
_WORD_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned crc32 of each byte span, all spans a byte at a time."""
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    # Longest first, so that the spans not yet at their end are always the first ones.
    order = np.argsort(starts - ends, kind="stable")
    at, lengths = starts[order], (ends - starts)[order]
    left = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    for k, n in enumerate(left):
        part = out[:n]
        out[:n] = _CRC[(part ^ data[at[:n] + k]) & 0xFF] ^ (part >> 8)
    result = np.empty_like(out)
    result[order] = ~out
    return result


def text_features(data: np.ndarray, offsets: np.ndarray, max_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature, the text that each belongs to, and the number of words of each text.

    Features are the runs of 1 to ``max_run`` consecutive words, joined by one space.
    """
    plain = _WORD_BYTE[data]
    starts, ends, bounds = textops.word_spans(plain, offsets)
    lengths = ends - starts
    # Words one after the other, each with one space behind it, so that a run of them is one span.
    spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    spaced[np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = textops.gather(plain, starts, lengths)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    found, owners = [], []
    for size in range(1, max_run + 1):
        n = max(0, len(owner) - size + 1)
        whole = np.flatnonzero(owner[:n] == owner[size - 1 :][:n])
        last = whole + size - 1
        found.append(span_checksums(spaced, firsts[whole], firsts[last] + lengths[last]) % np.uint32(buckets))
        owners.append(owner[whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), np.diff(bounds)


def bucket_counts(docs: DataFrame, text_col: str = "text", max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row for each bucket it met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in textops.slices(batch, text_col):
                times += np.bincount(text_features(*textops.column_bytes(rows.column(text_col)), max_run, buckets)[0], minlength=buckets)
        met = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(times[met])], names=["bucket", "times"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(text_col).mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its frequency in the target by that in the source."""
    n_source, n_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * n_source / ((s + 1.0) * n_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(key: object, seed: int = SEED) -> int:
    """A thousand times Gumbel noise that depends on the seed and the document's id only."""
    number = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))


def weigh(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
    max_run: int = MAX_RUN, seed: int = SEED,
) -> DataFrame:
    """Columns ``keep`` (default: all) of each row, and a struct ``_importance`` with n_words, n_features, weight and score."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "_importance"]
    carried = docs.select(*dict.fromkeys([*keep, id_col, text_col]))
    names = ["n_words", "n_features", "weight", "score"]
    struct = T.StructType([T.StructField(c, T.LongType()) for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in textops.slices(batch, text_col):
                found, owner, n_words = text_features(*textops.column_bytes(rows.column(text_col)), max_run, len(gains))
                n_features = np.bincount(owner, minlength=rows.num_rows)
                total = np.zeros(rows.num_rows, np.int64)
                np.add.at(total, owner, gains[found])
                weight = total // np.maximum(n_features, 1)
                score = weight + np.array([noise(k, seed) for k in rows.column(id_col).to_pylist()], np.int64)
                values = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (n_words, n_features, weight, score)], names=names)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), values], names=[*keep, "_importance"])

    return carried.mapInArrow(run, T.StructType([*carried.select(*keep).schema.fields, T.StructField("_importance", struct)]))


def greatest_with(rows: DataFrame, key: Column, wanted: int) -> int | None:
    """The greatest value that ``wanted`` rows or more reach or exceed in ``key``, a whole number; None for fewer rows.

    The interval is halved four times in each job. A job only counts, so it sends one row to the driver.
    """
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if wanted < 1 or n < wanted:
        return None
    while low < high:
        tries = sorted({low + -(-(high - low) * k // PARTS) for k in range(1, PARTS + 1)})
        counts = rows.agg(*(F.count(F.when(key >= F.lit(v), True)) for v in tries)).first()
        reached = sum(n >= wanted for n in counts)
        low, high = [low, *tries][reached], [*tries, high + 1][reached] - 1
    return low


def ranked(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with their place in ``order`` as ``_rank``, counted from 1. Ranges are stored at ``path`` before their sizes are added up."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the range in its upper bits and the place inside the range in the lower 33.
    stored = materialize(ranges.withColumn("_at", F.monotonically_increasing_id()), path)
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    # One row for each range, so a window over all of them is small.
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_before"))
    placed = stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("_rank", F.col("_before") + place + 1).drop("_part", "_before", "_at")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    keep: list[str] | None = None, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS, max_run: int = MAX_RUN,
    buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, by likeness to the texts of ``target``.

    Returns every row with its columns ``keep`` (default: all), the struct ``_importance`` of
    :func:`weigh`, and ``_rank``, its place in the draw, or null when it isn't drawn. Equal scores
    go by the smaller id, which must be a whole number. A null text is empty and weighs 0. Rows without an id are neither drawn
    nor counted. Rows that repeat an id are drawn one by one, in any order among themselves. Input columns with the names
    of the two new ones are replaced.
    """
    folder = run_folder(docs.sparkSession, "importance")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("_importance", "_rank")]
    gains = bucket_gains(bucket_counts(docs, text_col, max_run, buckets), bucket_counts(target, target_col, max_run, buckets))
    named = docs.withColumn("_id", F.col(id_col))
    rows = materialize(weigh(named, gains, "_id", text_col, [*keep, "_id"], max_run, seed), f"{folder}/scored")
    score, key = F.col("_importance.score"), F.col("_id").cast("long")
    usable = F.col("_id").isNotNull() & (F.col("_importance.n_words") >= min_words)
    pool = rows.where(usable)
    wanted = pool.count() * percent // 100
    least = greatest_with(pool, score, wanted)
    if least is None:
        return rows.drop("_id").withColumn("_rank", F.lit(None).cast("long"))
    # Bitwise NOT turns the order of ids around, so that the same search finds the last of the smallest ones.
    tied = pool.where(score == least)
    last = greatest_with(tied, F.bitwise_not(key), wanted - pool.where(score > least).count())
    drawn = usable & ((score > least) | ((score == least) & (F.bitwise_not(key) >= F.lit(last))))
    placed = ranked(rows.where(drawn), [score.desc(), key.asc()], f"{folder}/drawn")
    # More rows than wanted can only be repeats of the last id.
    placed = placed.withColumn("_rank", F.when(F.col("_rank") <= wanted, F.col("_rank")))
    return rows.where(~F.coalesce(drawn, F.lit(False))).withColumn("_rank", F.lit(None).cast("long")).unionByName(placed).drop("_id")


def importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and place in the draw for every document of ``folder``, with the benchmark's texts as the target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    drawn = resample(docs, target, keep=["doc_id"])
    return drawn.select("doc_id", "_importance.n_features", "_importance.weight", "_importance.score", F.col("_rank").alias("rank"))
