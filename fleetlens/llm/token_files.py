"""Token ids in files that answer questions without being unpacked.

A file holds the ids of consecutive documents as a wavelet matrix: one plane
of bits for each binary digit of an id, highest first, where every plane is
ordered by the digits above it. Counts of the ones before every 512th bit make
ranks cheap, and with them a reader finds the id at a position, counts an id
in a range, or finds its n-th occurrence by touching a few bytes of each
plane. The files are rows of a Parquet table, which compresses the planes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetlens.llm import bpe
from fleetlens.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARD_DOCUMENTS = 8192
FILE_TOKENS = 1 << 21
BLOCK_BITS = 512
_COUNTS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of numbers below ``2 ** len(planes)`` with access, counting and occurrence lookup."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros = length, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, values: np.ndarray, bits: int = 16) -> WaveletMatrix:
        """From an array of whole numbers that fit into ``bits`` bits."""
        rest = values.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for bit in range(bits - 1, -1, -1):
            one = (rest >> bit & 1).astype(bool)
            plane = np.packbits(one)
            blocks = np.zeros(-(-len(plane) * 8 // BLOCK_BITS) * (BLOCK_BITS // 8), np.uint8)
            blocks[: len(plane)] = _COUNTS[plane]
            ones = blocks.reshape(-1, BLOCK_BITS // 8).sum(1, dtype=np.uint32)
            low = np.compress(~one, rest)
            zeros.append(len(low))
            planes.append(plane.tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(ones))).astype("<u4").tobytes())
            rest = np.concatenate((low, np.compress(one, rest)))
        return cls(len(values), zeros, planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, plane = end // BLOCK_BITS, self.planes[level]
        whole = _COUNTS[plane[block * (BLOCK_BITS // 8) : end // 8]].sum(dtype=np.int64)
        part = int(plane[end // 8]) >> (8 - end % 8) if end % 8 else 0
        return int(self.ranks[level][block]) + int(whole) + part.bit_count()

    def access(self, at: int) -> int:
        """The number at position ``at``."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        # Where the occurrences between start and end lie below the last plane.
        if value < 0 or value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            bit = value >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from ``start`` to before ``end``."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def find(self, value: int, n: int) -> int:
        """Position of the ``n``-th occurrence of ``value``, counted from 0; -1 if there are fewer."""
        first, last = self._range(value, 0, self.length)
        if not 0 <= n < last - first:
            return -1
        at = first + n
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = at >= self.zeros[level]
            wanted = at - self.zeros[level] + 1 if bit else at + 1
            low, high = 0, self.length  # the least end with so many bits of this kind before it
            while low < high:
                mid = (low + high) // 2
                ones = self._ones(level, mid)
                low, high = (mid + 1, high) if (ones if bit else mid - ones) < wanted else (low, mid)
            at = low - 1
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        wide = np.uint16 if len(self.zeros) <= 16 else np.uint32
        rest = np.zeros(self.length, wide)
        for level in range(len(self.zeros) - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(rest)
            above[np.flatnonzero(~one)] = rest[: self.zeros[level]]
            above[np.flatnonzero(one)] = rest[self.zeros[level] :]
            above |= one.astype(wide) << wide(len(self.zeros) - 1 - level)
            rest = above
        return rest


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(1)
def _model(tokenizer: str):
    return Tokenizer.from_str(tokenizer).model


def tokenizer_encoder(tokenizer: str) -> Callable[[], bpe.Encoder]:
    """Encoder of single pre-tokens by the model of a tokenizer file."""

    def make() -> bpe.Encoder:
        model = _model(tokenizer)
        # The vocabulary spells bytes as characters: printable ones as themselves, the rest from 256 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        spelling = {b: b if b in printable else next(others) for b in range(256)}
        return lambda words: [[t.id for t in model.tokenize(w.decode("latin-1").translate(spelling))] for w in words]

    return make


def shard_bounds(docs: DataFrame, key: str, documents: int = SHARD_DOCUMENTS) -> list:
    """Upper bounds of ranges of ``key`` with about ``documents`` rows each; one number for each shard to be written."""
    shards = -(-docs.count() // documents)
    if shards < 2:
        return []
    steps = ", ".join(str(k / shards) for k in range(1, shards))
    return docs.select(F.expr(f"percentile_approx({key}, array({steps}), {20 * shards + 1000})")).first()[0] or []


def _packed(bounds: list, key: str, end_id: int) -> bpe.Finish:
    def finish(rows: pa.Table, ids: np.ndarray, offsets: np.ndarray) -> pa.Table:
        packed = [bpe.pack(np.append(ids[a:b], end_id)) for a, b in zip(offsets[:-1], offsets[1:])]
        keys = rows[key].to_pylist()
        shards = [0 if k is None else int(np.searchsorted(bounds, k)) for k in keys]
        return rows.append_column("shard", pa.array(shards, pa.int32())).append_column("ids", pa.array(packed, pa.binary()))

    return finish


def _build_files(key: str, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, size, shard, part, kind = [], [], 0, None, 0, None

        def file() -> pa.RecordBatch:
            pa.default_memory_pool().release_unused()
            matrix = WaveletMatrix.build(np.concatenate(parts), bits)
            row = {
                "shard": shard, "part": part, "n_tokens": matrix.length, "keys": keys, "lengths": [len(p) for p in parts],
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            kind = batch.schema.field(key).type
            for at, k, ids in zip(batch["shard"].to_pylist(), batch[key].to_pylist(), batch["ids"]):
                if parts and (at != shard or size >= FILE_TOKENS):
                    yield file()
                    part = part + 1 if at == shard else 0
                    keys, parts, size = [], [], 0
                shard = at
                keys.append(k)
                parts.append(bpe.unpack(ids.as_buffer()).astype("<u4"))
                size += len(parts[-1])
        if parts:
            yield file()

    return run


def write_token_files(
    docs: DataFrame, encoder: Callable[[], bpe.Encoder], path: str, key: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, bits: int = 16,
) -> DataFrame:
    """Write the ids of all documents in ascending order of ``key`` and return the table of files.

    Each document ends with ``end_id``; a null text is only that. A null key
    comes first, and rows with equal keys go by their ids. ``bits`` must hold the largest id.
    Shards are ranges of the key; a shard with very many tokens becomes several files. Only
    ``key`` and ids are stored, whatever other columns there are.
    """
    bounds = shard_bounds(docs, key)
    kind = docs.schema[key]
    encoded = bpe.encode(
        docs, encoder, text_col, [key], _packed(bounds, key, end_id), "shard int, ids binary"
    )
    ordered = encoded.repartition("shard").sortWithinPartitions("shard", key, "ids")
    schema = T.StructType(
        [T.StructField("shard", T.IntegerType()), T.StructField("part", T.IntegerType()), T.StructField("n_tokens", T.LongType())]
        + [T.StructField("keys", T.ArrayType(kind.dataType))]
        + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("lengths", "zeros")]
        + [T.StructField(c, T.ArrayType(T.BinaryType())) for c in ("planes", "ranks")]
    )
    files = ordered.mapInArrow(_build_files(key, bits), schema)
    # A file is one row of some megabytes. Small row groups keep a writer from holding many of them, and upper planes compress well.
    files.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return docs.sparkSession.read.parquet(path)


def open_file(row) -> WaveletMatrix:
    """The wavelet matrix of one row of the table of files."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), list(row["planes"]), list(row["ranks"]))


def document_checksums(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read every file back: for each document the tokens before it in the whole table, its length, and a checksum.

    The checksum is the unsigned crc32 of the ids as little-endian 32-bit numbers.
    """
    spark = files.sparkSession
    # One number for each file; the driver has a list of them anyway.
    sizes = sorted(files.select("shard", "part", "n_tokens").collect())
    starts = np.concatenate(([0], np.cumsum([r.n_tokens for r in sizes]))).tolist()
    at = pa.table({"shard": pa.array([r.shard for r in sizes], pa.int32()), "part": pa.array([r.part for r in sizes], pa.int32()), "before": pa.array(starts[:-1], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("n_tokens", "zeros", "planes", "ranks", "before")}
                ids = open_file(row).values().astype("<u4")
                lengths = batch["lengths"][i].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][i].values, pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=[key, "start", "n_tokens", "ids_crc32"],
                )

    schema = T.StructType(
        [T.StructField(key, files.schema["keys"].dataType.elementType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32")]
    )
    return files.join(F.broadcast(spark.createDataFrame(at)), ["shard", "part"]).mapInArrow(run, schema)


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document of ``folder`` to token files, and return what the files give back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoder = tokenizer_encoder(read_tokenizer(tokenizer_dir))
    return document_checksums(write_token_files(docs, encoder, run_folder(spark, "token-files")))
