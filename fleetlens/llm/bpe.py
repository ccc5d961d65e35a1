"""Byte-level BPE encoding and decoding by a global shuffle of distinct words.

Texts are cut into pre-tokens. Within a slice of documents each distinct
pre-token gets a number, so that a slice is a small dictionary and the numbers
of its pre-tokens in order. Only the dictionaries are dealt out by word: every
distinct word of the corpus meets in one place, is encoded once, and its ids
go back to the slices that hold it, where the documents are put together again
by position. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import textops

# The split pattern of the vocabulary; pre_tokens() applies it to whole slices at once.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 4 << 20
# Text whose words are encoded together. Its distinct words fit into a task's memory many times over.
RANGE_BYTES = 8 << 20
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)

Encoder = Callable[[list[bytes]], list[list[int]]]
Finish = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point, as the tokenizer's own regular expressions see it."""
    out = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    for name, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        # Only what the pattern finds is encoded, here as plain bytes.
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        text = bytes(found.encode_ordinary(every)).decode()
        out[np.frombuffer(text.encode("utf-32-le"), np.uint32)] = name
    return out


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character to which each byte belongs."""
    kind = _classes()[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        b = np.concatenate((data, np.zeros(3, np.uint8)))
        first = b[lead].astype(np.uint32)
        one, two, three = ((b[lead + k] & 0x3F).astype(np.uint32) for k in (1, 2, 3))
        code = np.where(first < 0xE0, (first & 0x1F) << 6 | one, (first & 0x0F) << 12 | one << 6 | two)
        code = np.where(first < 0xF0, code, (first & 0x07) << 18 | one << 12 | two << 6 | three)
        of = _classes()[code]
        kind[lead] = kind[lead + 1] = of
        for least, k in ((0xE0, 2), (0xF0, 3)):
            kind[lead[first >= least] + k] = of[first >= least]
    return kind


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every pre-token in a slice of texts, as ``PATTERN`` finds them in each text by itself."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    kind = _byte_classes(data)
    cut = np.zeros(n + 4, bool)
    cut[offsets] = True
    change = cut[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(change)
    ends = np.append(runs[1:], n)
    space = kind[runs] == _SPACE
    starts = np.zeros(n + 4, bool)

    # A run of letters, numbers or others takes one blank before it along.
    solid = runs[~space]
    joined = (data[solid - 1] == 0x20) & ~cut[solid]
    starts[solid - joined] = True
    # White space before such a run leaves its last character out; a blank goes to the run, any other stands alone.
    starts[runs[space]] = True
    end = ends[space]
    last = end[~cut[end] & (data[end - 1] != 0x20)] - 1
    while len(wide := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[wide] -= 1
    starts[last] = True

    # An apostrophe that begins a pre-token ends it after s, t, m, d, re, ve or ll.
    byte = np.concatenate((data, np.zeros(3, np.uint8)))
    mark = solid[~joined & (data[solid] == 0x27)]
    one, two = byte[mark + 1], byte[mark + 2]
    short = np.isin(one, list(b"stmd")) & ~cut[mark + 1]
    pair = ((two == 0x65) & ((one == 0x72) | (one == 0x76))) | ((one == 0x6C) & (two == 0x6C))
    pair &= ~cut[mark + 1] & ~cut[mark + 2]
    starts[mark[short | pair] + 1] = False
    starts[mark[short] + 2] = True
    starts[mark[pair] + 3] = True
    return np.flatnonzero(starts[:n])


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers below 2**32, byte by byte of their places."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def count_ranges(docs: DataFrame, text_col: str, range_bytes: int = RANGE_BYTES) -> int:
    """Into how many ranges the words of all texts are dealt: one for each ``range_bytes``, and one for each shuffle partition at least."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // range_bytes))


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


_SLICES = "kind int, slice long, bucket int, head binary, lengths binary, codes binary, mark long"
_SLICE = pa.schema(
    [("kind", pa.int32()), ("slice", pa.int64()), ("bucket", pa.int32())]
    + [(c, pa.binary()) for c in ("head", "lengths", "codes")]
    + [("mark", pa.int64())]
)
_CODED = "slice long, codes binary, mark long, n_ids binary, ids binary"
_WORDS, _TEXTS = 0, 1


def _slices(docs: DataFrame, text_col: str, keep: list[str], kinds: tuple[int, ...], buckets: int) -> DataFrame:
    """Dictionaries (one row for each slice and bucket of words) and numbered texts (one row for each slice)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId()) << 32
        for batch in batches:
            for rows in textops.slices(batch, text_col, SLICE_BYTES):
                number += 1
                data, offsets = textops.column_bytes(rows.column(text_col))
                starts = pre_tokens(data, offsets)
                ends = np.append(starts[1:], len(data))
                hashes = textops.span_hashes(data, starts, ends)
                words, first, codes, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                # Frequent words get small numbers, which pack well.
                number_of = np.empty(len(words), np.int64)
                number_of[np.argsort(-times, kind="stable")] = np.arange(len(words))
                # Tells whether a slice that is made anew is the same as before.
                mark = int(np.bitwise_xor.reduce(words, initial=np.uint64(len(codes))) >> np.uint64(1))
                out = []
                if _TEXTS in kinds:
                    counts = np.diff(np.searchsorted(starts, offsets))
                    kept = _ipc(pa.Table.from_batches([rows.select(keep)]))
                    out.append((_TEXTS, number, -1, kept, pack(counts), pack(number_of[codes]), mark))
                if _WORDS in kinds:
                    length = (ends - starts)[first]
                    # Hashes are in order, so each bucket is a run of them.
                    edges = np.searchsorted(words, [(k << 64) // buckets for k in range(buckets)])
                    edges = np.append(edges, len(words))
                    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                        if b > a:
                            text = textops.gather(data, starts[first[a:b]], length[a:b]).tobytes()
                            out.append((_WORDS, number, bucket, zstandard.compress(text, 1), pack(length[a:b]), pack(number_of[a:b]), mark))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SLICE)], schema=_SLICE)

    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, _SLICES)


def _encode_words(encoder: Callable[[], Encoder]) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        encode = encoder()
        words = []
        for text, lengths in zip(group["head"].to_pylist(), group["lengths"].to_pylist()):
            length = unpack(lengths)
            ends = pa.array(np.concatenate(([0], np.cumsum(length))).astype(np.int32))
            flat = pa.py_buffer(zstandard.decompress(text))
            words.append(pa.Array.from_buffers(pa.binary(), len(length), [None, ends.buffers()[1], flat]))
        coded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks() if words else None
        ids = encode(coded.dictionary.to_pylist())
        n_ids = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for one in ids for i in one), np.int64, int(n_ids.sum()))
        first = np.cumsum(n_ids) - n_ids
        out, at = [], 0
        index = coded.indices.to_numpy()
        for one in words:
            own = index[at : at + len(one)]
            at += len(one)
            out.append((pack(n_ids[own]), pack(textops.gather(flat, first[own], n_ids[own]))))
        kept = group.select(["slice", "codes", "mark"])
        return kept.append_column("n_ids", [[o[0] for o in out]]).append_column("ids", [[o[1] for o in out]])

    return run


def _reassemble(finish: Finish) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        # Workers live on between groups, and what they once held would stay with them.
        pa.default_memory_pool().release_unused()
        parts = [[unpack(x) for x in words[c].to_pylist()] for c in ("codes", "n_ids", "ids")]
        codes, n_ids, ids = (np.concatenate(p) if p else np.empty(0, np.int64) for p in parts)
        ordered = np.argsort(codes)
        first = (np.cumsum(n_ids) - n_ids)[ordered]
        n_ids = n_ids[ordered]
        out = []
        for row in texts.to_pylist():
            rows = pa.ipc.open_stream(row["head"]).read_all()
            own, counts = unpack(row["codes"]), unpack(row["lengths"])
            if len(own) and {row["mark"]} != set(words["mark"].to_pylist()):
                raise RuntimeError("the documents changed between two reads; store them as a table first")
            ends = np.concatenate(([0], np.cumsum(n_ids[own])))
            offsets = ends[np.concatenate(([0], np.cumsum(counts)))]
            out.append(finish(rows, textops.gather(ids, first[own], n_ids[own]), offsets))
        return pa.concat_tables(out)

    return run


def with_ids(rows: pa.Table, ids: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Add the ids as a list column."""
    return rows.append_column("ids", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))


def encode(
    docs: DataFrame,
    encoder: Callable[[], Encoder],
    text_col: str = "text",
    keep: list[str] | None = None,
    finish: Finish = with_ids,
    added: str = "ids array<int>",
    buckets: int | None = None,
) -> DataFrame:
    """Columns ``keep`` (default: all) of each document and its token ids.

    ``encoder`` makes the function that encodes a list of single pre-tokens.
    ``finish`` may turn a slice's ids into other columns, declared in
    ``added``, before they leave their task. A null text has no ids. Columns of ``docs`` that are
    named as the added ones are replaced. ``docs`` is read twice and has to be the same both times, as a
    stored table is; otherwise an error tells.
    """
    new = T.StructType.fromDDL(added)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    buckets = buckets or count_ranges(docs, text_col)
    words = _slices(docs, text_col, keep, (_WORDS,), buckets)
    ids = words.groupBy("bucket").applyInArrow(_encode_words(encoder), _CODED)
    texts = _slices(docs, text_col, keep, (_TEXTS,), buckets)
    schema = T.StructType([*docs.select(*keep).schema.fields, *new.fields])
    return texts.groupBy("slice").cogroup(ids.groupBy("slice")).applyInArrow(_reassemble(finish), schema)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The ranks file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(1)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks_file), special_tokens={})


def rank_encoder(ranks_file: bytes) -> Callable[[], Encoder]:
    """Encoder of single pre-tokens by merge ranks, without special tokens."""

    def make() -> Encoder:
        encode_one = _encoding(ranks_file).encode_ordinary
        return lambda words: [encode_one(w.decode()) for w in words]

    return make


def token_table(ranks_file: bytes) -> list[bytes]:
    """Bytes of every token, by id."""
    ranks = parse_ranks(ranks_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(encoded: DataFrame, ranks_file: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks_file)
        for batch in batches:
            lists = batch.column(ids_col)
            texts = [None if not x.is_valid else b"".join(map(table.__getitem__, x.values.to_numpy())) for x in lists]
            yield batch.select(keep).append_column(text_col, pa.array(texts, pa.binary()))

    keep = [c for c in encoded.columns if c != text_col]
    return encoded.mapInArrow(run, T.StructType([*(encoded.schema[c] for c in keep), T.StructField(text_col, T.BinaryType())]))


def _digest(ranks_file: bytes) -> Finish:
    def finish(rows: pa.Table, ids: np.ndarray, offsets: np.ndarray) -> pa.Table:
        table = token_table(ranks_file)
        digits = [str(i) for i in range(len(table))]
        ids_sha, text_sha = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = ids[a:b].tolist()
            ids_sha.append(hashlib.sha256(" ".join(map(digits.__getitem__, own)).encode()).hexdigest())
            text_sha.append(hashlib.sha256(b"".join(map(table.__getitem__, own))).hexdigest())
        added = {"n_tokens": np.diff(offsets), "ids_sha256": ids_sha, "decoded_sha256": text_sha}
        for name, column in added.items():
            rows = rows.append_column(name, pa.array(column))
        return rows

    return finish


def bpe_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_digests(docs, read_ranks(tokenizer_dir))


def encode_digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id``, number of tokens, and digests of the decimal ids and of the bytes they decode to."""
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode(docs, rank_encoder(ranks_file), keep=["doc_id"], finish=_digest(ranks_file), added=added)
