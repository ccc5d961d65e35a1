"""Toxicity by compression: a text is toxic when a dictionary of toxic text makes it smaller.

Two zstandard dictionaries are trained on labelled documents. The ordinary one
holds the strings that ordinary text repeats; the toxic one holds the same and,
after them, the word beginnings that toxic text uses far more often. A window
of text is compressed with each, and the bytes that the toxic dictionary saves
tell how much toxic matter it holds. How many windows save more than a few
thresholds, for a text of its length, gives the score; that relation is
calibrated on the labelled documents too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import textops

# The classifier is fitted on at most this many documents of each class, and leaves out longer ones and those beyond the bytes.
SAMPLE_DOCUMENTS = 4000
SAMPLE_TEXT_BYTES = 1 << 16
SAMPLE_BYTES = 12 << 20
DICTIONARY_BYTES = 16000
# Window widths in bytes. A word that one width cuts or crowds is seen whole by the other.
WIDTHS = (48, 80)
SAVED_BYTES = (2, 4, 6)
# A word beginning is typical of toxic text when it occurs once in so many toxic texts or more often, and this many times
# as often as elsewhere.
TEXTS_PER_TIME = 14
MIN_RATIO = 6.0
STEM_BYTES = 4
FOLDS = 5

_WORD = re.compile(rb"[a-z\x80-\xff]+")
SCORE = T.StructType(
    [T.StructField("score", T.DoubleType()), T.StructField("n_windows", T.LongType()), T.StructField("n_toxic_windows", T.LongType())]
)


class ToxicityModel(NamedTuple):
    """Two dictionaries, and the weights of the measures (mean, spread, weight) with the constant last."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def typical_beginnings(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Word beginnings that mark toxic texts, rarest first.

    A word counts once for each text. Of beginnings that stand in nearly the same words, only the longest is kept.
    """
    words = [Counter(), Counter()]
    for texts, count in zip((ordinary, toxic), words):
        for text in texts:
            count.update(set(_WORD.findall(text)))
    n_ordinary, n_toxic = (1 + count.total() for count in words)
    stems = [Counter(), Counter()]
    for word, times in words[1].items():
        for end in range(STEM_BYTES, len(word) + 1):
            stems[1][word[:end]] += times
    common = {s for s, times in stems[1].items() if times >= max(3, len(toxic) / TEXTS_PER_TIME)}
    for word, times in words[0].items():
        for end in range(STEM_BYTES, len(word) + 1):
            if word[:end] not in common:
                break
            stems[0][word[:end]] += times
    typical = {s: stems[1][s] for s in common if stems[1][s] * n_ordinary >= MIN_RATIO * n_toxic * (stems[0][s] + 0.5)}
    longer = Counter()
    for s, times in typical.items():
        longer[s[:-1]] = max(longer[s[:-1]], times)
    return sorted((s for s, times in typical.items() if longer[s] < 0.8 * times), key=lambda s: (typical[s], s))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compressor for short windows: it searches the whole dictionary and writes no header fields."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=15, search_log=4, min_match=4, target_length=8, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    loaded = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    loaded.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=loaded)


def windows(text: bytes, width: int) -> Iterator[bytes]:
    """Cut a text at the first space after each ``width`` bytes, or after twice as many."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + width, at + 2 * width)
        end = min(len(text), at + 2 * width) if end < 0 else end
        yield text[at:end]
        at = end


class Savings:
    """Measures of a text: how many windows the toxic dictionary makes smaller, and by how much."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.pair = compressor(ordinary), compressor(toxic)

    def counts(self, text: bytes) -> np.ndarray:
        """For each width the number of windows, and of those that save each of ``SAVED_BYTES`` or more."""
        ordinary, toxic = self.pair
        rows = []
        for width in WIDTHS:
            saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text, width)], np.int64)
            rows.append([len(saved), *((saved >= least).sum() for least in SAVED_BYTES)])
        return np.array(rows)


def measures(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the shares, the numbers, and the length, from :meth:`Savings.counts` of many texts."""
    total, found = counts[..., :1], counts[..., 1:]
    rows = np.concatenate((np.log((found + 0.5) / (total + 5)), np.log1p(found), np.log1p(total)), axis=-1)
    return rows.reshape(len(counts), -1)


def calibrate(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, found by Newton's method with a slight pull towards zero."""
    mean, spread = rows.mean(0), rows.std(0) + 1e-9
    scaled = np.column_stack(((rows - mean) / spread, np.ones(len(rows))))
    pull = 1e-2 * np.eye(scaled.shape[1])
    weights = np.zeros(scaled.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        curve = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + pull
        weights += np.linalg.solve(curve, scaled.T @ (toxic - chance) - pull @ weights)
    return np.column_stack((np.append(mean, 0), np.append(spread, 1), weights))


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train both dictionaries and the calibration on labelled texts.

    Without any texts of one class, every text scores the share of toxic ones, or 0 without any at all.
    """
    texts = [[textops.lower_ascii(np.frombuffer(t.encode(), np.uint8)).tobytes() for t in group] for group in (toxic, ordinary)]
    if not texts[0] or not texts[1]:
        share = (len(texts[0]) + 1e-9) / (len(texts[0]) + len(texts[1]) + 1e-6)
        flat = np.zeros((len(measures(np.zeros((1, len(WIDTHS), 1 + len(SAVED_BYTES))))[0]) + 1, 3))
        flat[:, 1], flat[-1, 2] = 1, np.log(share / (1 - share + 1e-9))
        return ToxicityModel(b" " * 8, b" " * 8, flat)
    pieces = [t[at : at + 256] for t in texts[1] for at in range(0, len(t), 256)]
    try:
        base = zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from, so all of it is taken
        base = b" ".join(pieces)[-DICTIONARY_BYTES:].rjust(8)
    marks = b"".join(b" " + s for s in typical_beginnings(*texts))
    savings = Savings(base, base + marks)
    counts = np.array([savings.counts(t) for group in texts for t in group])
    classes = np.repeat([1.0, 0.0], [len(texts[0]), len(texts[1])])
    return ToxicityModel(base, base + marks, calibrate(measures(counts), classes))


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> list[list[str]]:
    """Toxic and ordinary texts to fit on, chosen by a hash of their ids from the rows where ``learn`` holds.

    Bounded by ``SAMPLE_DOCUMENTS``, ``SAMPLE_TEXT_BYTES`` and ``SAMPLE_BYTES``, so that it fits on the driver however large
    the tables are.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("_toxic"))
    sizes = docs.where(learn).select(F.col(id_col).alias("_id"), F.octet_length(text_col).alias("_bytes"))
    usable = sizes.where(F.col("_bytes").between(1, SAMPLE_TEXT_BYTES)).join(marks, "_id").dropDuplicates(["_id"])
    chosen = []
    for toxic in (1, 0):
        few = usable.where(F.col("_toxic") == toxic).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_DOCUMENTS).collect()
        inside = np.cumsum([r._bytes for r in few]) <= SAMPLE_BYTES
        chosen += [(r._id, toxic) for r, ok in zip(few, inside) if ok]
    kind = docs.schema[id_col].dataType.simpleString()
    ids = docs.sparkSession.createDataFrame(chosen, f"_id {kind}, _toxic int")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(
        F.octet_length("_text").between(1, SAMPLE_TEXT_BYTES)
    ).join(F.broadcast(ids), "_id").dropDuplicates(["_id"]).collect()
    rows.sort(key=lambda r: r._id)
    return [[r._text for r in rows if r._toxic == toxic] for toxic in (1, 0)]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of each row, and a struct ``_toxicity`` with its score and windows.

    ``score`` lies between 0 and 1; ``n_toxic_windows`` counts the narrow windows that the toxic dictionary makes clearly smaller.
    A null text counts as empty and scores like one. Repeated rows are each scored. An input column
    named ``_toxicity`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "_toxicity"]
    carried = docs.select(*dict.fromkeys([*keep, text_col]))
    schema = T.StructType([*carried.select(*keep).schema.fields, T.StructField("_toxicity", SCORE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model.ordinary, model.toxic)
        mean, spread, weights = model.weights.T
        for batch in batches:
            for rows in textops.slices(batch, text_col):
                data, offsets = textops.column_bytes(rows.column(text_col))
                lower = textops.lower_ascii(data)
                counts = np.array([savings.counts(lower[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])])
                sums = (measures(counts) - mean[:-1]) / spread[:-1] @ weights[:-1] + weights[-1]
                scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
                found = [pa.array(scores), pa.array(counts[:, 0, 0]), pa.array(counts[:, 0, 2])]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), pa.StructArray.from_arrays(found, names=SCORE.names)], names=[*keep, "_toxicity"]
                )

    return carried.mapInArrow(run, schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from the labels of four fifths of them.

    A document is held out when the checksum of its id is divisible by five; one without an id is held out as well.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
    model = fit(*labelled_sample(docs, labels, ~held_out))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "_toxicity.score", (F.col("_toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "_toxicity.n_windows", "_toxicity.n_toxic_windows",
    )
