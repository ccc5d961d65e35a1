"""Removal of repeated passages with suffix arrays.

A passage that occurs twice has the same bytes around the same anchors: places
where the hash of 32 bytes is the smallest of its surroundings. Anchors deal
the text out to tasks, so that all occurrences of a passage meet, each with
enough text around it to hold every passage of the least length that goes through
its anchor. Occurrences with equal surroundings are alike, and only the first of
them is looked at closer. Over these, a task builds an enhanced suffix array and scans its
common-prefix intervals with a stack. An interval whose suffixes continue
different characters to the left is a maximal repeat, and gives all of its
occurrences at once. All occurrences but the first are removed.

An anchor that stands in very many different surroundings, such as a licence line, would fill a
task. Its surroundings are dealt on as runs of the least length, by their hash, and each run's first occurrence is a minimum that Spark aggregates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import textops
from fleetlens.llm.graph import whole_groups
from fleetlens.session import materialize, run_folder

LEAST_BYTES = 100
GRAM = 32
SLICE_BYTES = 1 << 20
_REACH = LEAST_BYTES - GRAM
# Bytes of surroundings in one suffix array; a single anchor's occurrences always stay together.
ARRAY_BYTES = 1 << 20
# From about so many different surroundings an anchor is dealt on; they are counted in a share of the texts. Up to
# this number they make a suffix array of under 3 MB of text, which costs less than dealing out each of their runs.
CROWD, CROWD_SHARE = 16384, 16
# Masks of the bytes past the first 0 to 8 of a big-endian word.
_LAST_BYTES = np.array([(1 << 8 * (8 - k)) - 1 for k in range(9)], np.uint64)
_BYTE_STEPS = np.array([1 << 8 * k for k in range(1, 8)], np.uint64)
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def window_keys(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the next ``size`` bytes at each position; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(size + 8, np.uint8)))
    key = np.ndarray(len(text) + size, "<u8", padded, strides=(1,)).astype(np.uint64)
    if size < 8:
        return key[: len(text)] & np.uint64((1 << 8 * size) - 1)
    width = 8
    while width < size:
        step = min(width, size - width)
        key = key[:-step] * _FACTORS[0] ^ (key[step:] + _FACTORS[2])
        key = (key ^ (key >> np.uint64(32))) * _FACTORS[1]
        width += step
    return key[: len(text)]


def suffix_array(text: np.ndarray, at: np.ndarray, ends: np.ndarray, least: int, depth: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that start at ``at`` in an order that keeps those with a common prefix together, and those prefixes' lengths.

    Only prefixes of ``least`` bytes or more count, so the first ``least``
    bytes are ordered by their hash, and the rest up to ``depth`` byte by byte.
    The length for a suffix is what it shares with the one before it, or 0.
    """
    padded = np.concatenate((text, np.zeros(depth + 8, np.uint8)))
    words = np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))
    left = ends - at - least
    blocks = [words[at + least + k] & ~_LAST_BYTES[np.clip(left - k, 0, 8)] for k in range(0, max(depth - least, 1), 8)]
    order = np.lexsort((*reversed(blocks), keys))
    same = keys[order[1:]] == keys[order[:-1]]
    length, open_ = np.where(same, least, 0), same
    for block in blocks:
        differ = block[order[1:]] ^ block[order[:-1]]
        equal = np.full(len(differ), 8)
        some = np.flatnonzero(differ)
        # The highest bit that differs tells how many whole bytes are equal.
        equal[some] = 7 - np.searchsorted(_BYTE_STEPS, differ[some], side="right")
        length = length + np.where(open_, equal, 0)
        open_ = open_ & (equal == 8)
    most = np.minimum(left[order[1:]], left[order[:-1]]) + least
    return at[order], np.concatenate(([0], np.minimum(length, most)))


def maximal_repeats(text: np.ndarray, ends: np.ndarray, least: int, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of each repeat of ``least`` bytes or more that can't be extended to either side.

    Texts are pieces of at most ``depth`` bytes; ``ends`` gives each position's end of piece.
    """
    at = np.flatnonzero(ends - np.arange(len(text)) >= least)
    if not len(at):
        return
    keys = window_keys(text, least)[at]
    twice = textops.found_twice(keys)
    at, keys = at[twice], keys[twice]
    # What stands to the left; the start of a piece differs from everything.
    before = np.where((at == 0) | (ends[at - 1] != ends[at]), 256 + at, text[at - 1].astype(np.int64))
    # Where all occurrences continue alike to the left, the repeat starts further left, and so do all longer ones.
    order = np.argsort(keys)
    new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))[: len(order)]
    group = np.cumsum(new) - 1
    diverse = np.zeros(len(at), bool)
    if len(at):
        odd = np.bincount(group, before[order] != before[order[new]][group]) > 0
        diverse[order] = odd[group]
    at, keys, before = at[diverse], keys[diverse], before[diverse]
    if not len(at):
        return
    order, prefix = suffix_array(text, at, ends[at], least, depth, keys)
    left = before[np.searchsorted(at, order)]
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    deep = np.flatnonzero(prefix >= least)
    if not len(deep):
        return
    # Runs of neighbours with long common prefixes; each is the root of a tree of intervals.
    runs = np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1)
    for run in runs:
        first, last = int(run[0]) - 1, int(run[-1])
        if changes[first] == changes[last]:
            continue  # all continue alike to the left, and so does every interval inside
        stack: list[tuple[int, int]] = []
        for at, length in zip(range(first + 1, last + 2), [*prefix[run].tolist(), 0]):
            start = at - 1
            while stack and stack[-1][0] > length:
                size, start = stack.pop()
                if changes[start] != changes[at - 1]:
                    yield size, order[start:at]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, start))


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with room of zeros between them, and where each one starts."""
    lengths = np.diff(offsets)
    starts = LEAST_BYTES + offsets[:-1] + np.arange(len(lengths)) * LEAST_BYTES
    out = np.zeros(int(offsets[-1]) + (len(lengths) + 2) * LEAST_BYTES, np.uint8)
    for at, first, last in zip(starts.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        out[at : at + last - first] = data[first:last]
    return out, starts


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """Best of each run of ``size`` values, by the position of its first one."""
    whole = np.concatenate((values, np.full(-len(values) % size + size, values[-1])))
    blocks = whole.reshape(-1, size)
    onward = best.accumulate(blocks, 1).ravel()
    back = best.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return best(back[: len(values)], onward[size - 1 : size - 1 + len(values)])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, position, hash, and hash of the surroundings of each anchor.

    Every run of ``LEAST_BYTES`` has an anchor in it, which depends on nothing but that run.
    """
    text, starts = _padded(data, offsets)
    ends = starts + np.diff(offsets)
    n = len(text) - GRAM
    gram = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        gram += np.ndarray(n, "<u8", text, 8 * k, (1,)) * factor
    gram = (gram ^ (gram >> np.uint64(32))) * _FACTORS[1]
    gram ^= gram >> np.uint64(29)
    change = np.zeros(n + 1, np.int8)
    long = ends - starts >= LEAST_BYTES
    change[starts[long]] += 1
    change[ends[long] - LEAST_BYTES + 1] -= 1
    least = np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, _slide(gram, _REACH + 1, np.minimum), np.uint64(0))
    # An anchor is the smallest of some run: the greatest of the minima around it is itself.
    around = _slide(np.concatenate((np.zeros(_REACH, np.uint64), least)), _REACH + 1, np.maximum)[:n]
    at = np.flatnonzero((around == gram) & (gram > 0))
    owner = np.searchsorted(starts, at, side="right") - 1
    at, owner = at[(owner >= 0)], owner[owner >= 0]
    inside = at + GRAM <= ends[owner]
    at, owner = at[inside], owner[inside]
    surroundings = (np.minimum(at - starts[owner], _REACH) * 1000 + np.minimum(ends[owner] - at, LEAST_BYTES)).astype(np.uint64)
    for shift in (-68, -36, -4, 28, 60, 68):
        surroundings = textops.mix(surroundings * _FACTORS[0] + gram[np.minimum(at + shift, n - 1)])
    return owner, at - starts[owner], gram[at], surroundings


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each slice with the hashes of their surroundings."""
    for batch in batches:
        for rows in textops.slices(batch, "text", SLICE_BYTES):
            _, _, gram, around = anchors(*textops.column_bytes(rows["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))], names=["gram", "around"])


def crowded_anchors(texts: DataFrame) -> np.ndarray:
    """Hashes of the anchors with very many different surroundings in ``texts`` (id, key, text)."""
    some = texts.where(F.pmod(F.xxhash64("id", "key"), F.lit(CROWD_SHARE)) == 0).select("text")
    kinds = some.mapInArrow(_surroundings, "gram long, around long").distinct().groupBy("gram").count()
    found = kinds.where(F.col("count") >= CROWD // CROWD_SHARE).select("gram").toArrow()
    return np.sort(found["gram"].to_numpy().view(np.uint64))


def _runs(crowded: np.ndarray):
    """Runs of ``LEAST_BYTES`` through crowded anchors: hash and place of each one's first in a slice, and without a hash the spans of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in textops.slices(batch, "text", SLICE_BYTES):
                data, offsets = textops.column_bytes(rows["text"])
                owner, at, gram, _ = anchors(data, offsets)
                here = np.isin(gram, crowded)
                owner, at = owner[here], at[here]
                first = np.maximum(at - _REACH, 0)
                count = np.maximum(np.minimum(at, np.diff(offsets)[owner] - LEAST_BYTES) - first + 1, 0)
                begin = offsets[owner] + first - (np.cumsum(count) - count)
                start = np.unique(np.repeat(begin, count) + np.arange(count.sum()))
                own = np.searchsorted(offsets, start, side="right") - 1
                hashes = window_keys(data, LEAST_BYTES)[start].view(np.int64)
                ids, keys = (rows[c].to_numpy()[own] for c in ("id", "key"))
                place = start - offsets[own]
                order = np.lexsort((place, keys, ids, hashes))
                new = np.concatenate(([True], np.diff(hashes[order]) != 0))[: len(order)]
                head = np.empty(len(order), np.int64)
                head[order] = order[new][np.cumsum(new) - 1]
                # A row that is repeated as a whole is one document.
                later = np.flatnonzero((ids != ids[head]) | (keys != keys[head]) | (place != place[head]))
                apart = (np.diff(own[later]) != 0) | (np.diff(place[later]) > LEAST_BYTES)
                a = later[np.concatenate(([True], apart))[: len(later)]]
                b = later[np.concatenate((apart, [True]))[: len(later)]]
                first = order[new]
                both = np.concatenate((first, a))
                ends = np.concatenate((place[first], place[b])) + LEAST_BYTES
                runs = pa.array(hashes[both], mask=np.arange(len(both)) >= len(first))
                yield pa.RecordBatch.from_arrays([runs, *map(pa.array, (ids[both], keys[both], place[both], ends))], names=["run", "id", "key", "start", "end"])

    return run


def _later_runs(texts: DataFrame, crowded: np.ndarray, path: str) -> DataFrame:
    """Runs through crowded anchors that also stand earlier."""
    runs = materialize(texts.mapInArrow(_runs(crowded), "run long, id long, `key` long, start long, end long"), path)
    place = F.struct("id", "key", "start")
    firsts = runs.where("run IS NOT NULL").groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = runs.join(firsts.select("run", "first"), "run").where(place > F.col("first"))
    columns = ["id", "key", "start", "end"]
    return later.select(*columns).unionByName(runs.where("run IS NULL").select(*columns))


_PLACE = ["id", "key", "at"]
_ANCHOR = "gram long, around long, id long, `key` long, at long, dup boolean, deal long"


def _anchor_rows(crowded: np.ndarray):
    """Anchors of each slice but for crowded ones, with the hash of their surroundings.

    Of equal surroundings in one slice only the first are to be compared with other slices. The others are known to be repeated,
    so they are dealt out by their place, and an anchor with very many occurrences burdens no single task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in textops.slices(batch, "text", SLICE_BYTES):
                owner, at, gram, around = anchors(*textops.column_bytes(rows["text"]))
                some = ~np.isin(gram, crowded)
                owner, at, gram, around = (x[some] for x in (owner, at, gram, around))
                found = np.stack((gram.view(np.int64), around.view(np.int64), rows["id"].to_numpy()[owner], rows["key"].to_numpy()[owner], at))
                found = found[:, np.lexsort(found[::-1])]
                differs = np.column_stack((np.ones((5, 1), bool), found[:, 1:] != found[:, :-1]))[:, : found.shape[1]]
                # A row that is repeated as a whole is one document.
                found, differs = found[:, differs.any(0)], differs[:, differs.any(0)]
                dup = ~differs[:2].any(0)
                deal = np.where(dup, textops.mix(found[2].view(np.uint64) + found[4].view(np.uint64)).view(np.int64), found[0])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*found, dup, deal))], names=["gram", "around", *_PLACE, "dup", "deal"])

    return run


_FOUND = "id long, `key` long, at long, gram long, dup boolean"


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose surroundings stand earlier too, and the first of each kind of surroundings to look at closer.

    Rows come in order, repeated ones last, and pass through; of the anchor at hand only its first place is kept.
    """
    last, kinds, first = None, 0, np.empty((5, 0), np.int64)
    for batch in batches:
        dup = batch["dup"].to_numpy(zero_copy_only=False)
        rows = np.stack([batch[c].to_numpy() for c in ("gram", "around", *_PLACE)])
        known, rows = rows[:, dup], rows[:, ~dup]
        closer = np.empty((5, 0), np.int64)
        if rows.shape[1]:
            differs = rows != np.column_stack((~rows[:, 0] if last is None else last, rows[:, :-1]))
            new = differs[:2].any(0)
            # Anchors by number; 0 is the one that the rows before ended with.
            number = np.cumsum(differs[0])
            count = np.bincount(number, new, number[-1] + 1)
            count[0] += kinds
            closer = rows[:, new & (count[number] > 1)]
            if count[0] > 1:
                closer, first = np.column_stack((first, closer)), first[:, :0]
            known = np.column_stack((rows[:, ~new & differs.any(0)], known))
            if number[-1]:
                at = np.flatnonzero(differs[0])[-1]
                first = rows[:, at : at + 1] if count[-1] == 1 else rows[:, :0]
            last, kinds = rows[:, -1], count[-1]
        both = np.column_stack((closer, known))
        columns = (*both[2:], both[0], np.arange(both.shape[1]) >= closer.shape[1])
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[*_PLACE, "gram", "dup"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the anchors listed with each text."""
    for batch in batches:
        for rows in textops.slices(batch, "text", 1 << 19):
            data, offsets = textops.column_bytes(rows["text"])
            lists = rows["found"]
            owner = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            found = lists.flatten()
            at, gram = found.field("at").to_numpy(), found.field("gram")
            first = np.maximum(at - _REACH, 0)
            last = np.minimum(at + LEAST_BYTES, np.diff(offsets)[owner])
            lengths = last - first
            flat = textops.gather(data, offsets[owner] + first, lengths)
            ends = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)).buffers()[1]
            around = pa.Array.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [gram, rows["id"].take(pa.array(owner)), rows["key"].take(pa.array(owner)), pa.array(first), around],
                names=["gram", "id", "key", "first", "around"],
            )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the surroundings of the same anchors, but for their first occurrences."""
    for table in whole_groups(batches, ["gram"]):
        gram = table["gram"].to_numpy()
        data, offsets = textops.column_bytes(table["around"])
        edges = np.append(np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1]))), len(gram))
        ids, keys, first = (table[c].to_numpy() for c in ("id", "key", "first"))
        at = 0
        while at < len(edges) - 1:
            to = max(at + 1, int(np.searchsorted(offsets[edges], offsets[edges[at]] + ARRAY_BYTES, side="right")) - 1)
            a, b = edges[at], edges[to]
            at = to
            bounds = offsets[a : b + 1] - offsets[a]
            lengths = np.diff(bounds)
            owner = np.repeat(np.arange(a, b), lengths)
            place = first[owner] + np.arange(len(owner)) - np.repeat(bounds[:-1], lengths)
            found = []
            text = data[offsets[a] : offsets[b]]
            for size, where in maximal_repeats(text, np.repeat(bounds[1:], lengths), LEAST_BYTES, _REACH + LEAST_BYTES):
                own, begin = owner[where], place[where]
                one = np.lexsort((begin, keys[own], ids[own]))
                # Surroundings overlap, so the first occurrence may be listed more than once.
                head = (ids[own] == ids[own[one[0]]]) & (keys[own] == keys[own[one[0]]]) & (begin == begin[one[0]])
                found.append(np.stack((ids[own], keys[own], begin, begin + size))[:, ~head])
            if found:
                # Nested repeats often start alike; the longest covers the others.
                spans = np.concatenate(found, 1)
                spans = spans[:, np.lexsort((-spans[3], spans[2], spans[1], spans[0]))]
                new = (spans[:3, 1:] != spans[:3, :-1]).any(0)
                spans = spans[:, np.concatenate(([True], new))[: spans.shape[1]]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names=["id", "key", "start", "end"])


def _keep_rest(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, removed, runs = [], 0, 0, 0
                if spans.is_valid:
                    start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                    end = np.minimum(end, len(data))
                    long = np.flatnonzero(end - start >= LEAST_BYTES)
                    order = long[np.argsort(start[long])]
                    start, end = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1]))[: len(start)])
                    for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist() if len(new) else []):
                        kept.append(data[at:a])
                        at, removed, runs = b, removed + b - a, runs + 1
                kept.append(data[at:])
                texts.append(b"".join(kept))
                counts.append((len(data), removed, runs))
            n = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * 3
            columns = {"n_bytes": n[0], "n_removed": n[1], "n_spans": n[2], "rest": pa.array(texts, pa.binary())}
            if "rest_sha256" in names:
                columns["rest_sha256"] = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"] if c == "row" else columns[c] for c in names], names=names)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Remove every byte that lies in a run of 100 bytes which also starts earlier.

    Earlier is in a row with a smaller id, or before in the same text; matches
    never cross texts, and are judged on the texts as given. Returns the
    other columns of ``docs`` as a struct ``row``, with ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the
    remaining bytes ``rest``, or only their ``rest_sha256`` with ``digest``. A null text is empty. A null id comes first. Rows with equal ids go by
    a hash of their texts, and rows with equal ids and texts are one document, treated alike. A cut may fall inside a
    multi-byte character. ``docs`` is read several times and should be a stored table.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    columns = [id_col] if digest else [c for c in docs.columns if c != text_col]
    # Spark's own hash names a text, so that every step can make it anew.
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"), F.struct(*columns).alias("row"),
    )
    crowded = crowded_anchors(source.select("id", "key", "text"))
    dealt = source.select("id", "key", "text").mapInArrow(_anchor_rows(crowded), _ANCHOR).repartition("deal").drop("deal")
    dealt = dealt.sortWithinPartitions("dup", "gram", "around", *_PLACE)
    found = materialize(dealt.mapInArrow(_classes, _FOUND), f"{folder}/anchors")

    closer = found.where("NOT dup").groupBy("id", "key").agg(F.collect_list(F.struct("at", "gram")).alias("found"))
    # Both joins take the texts with the same columns and in the same partitions, so they are shuffled once.
    texts = source.select("id", "key", "text", "row").repartition("id", "key")
    around = texts.join(closer.hint("shuffle_merge"), ["id", "key"])
    around = around.mapInArrow(_cut_out, "gram long, id long, `key` long, first long, around binary")
    around = around.repartition("gram").sortWithinPartitions("gram")
    spans = around.mapInArrow(_spans, "id long, `key` long, start long, end long")

    # All of the surroundings of an anchor with an earlier like are repeated, where they are long enough.
    alike = found.where("dup").select("id", "key", F.expr(f"greatest(at - {_REACH}, 0)").alias("start"), F.expr(f"at + {LEAST_BYTES}").alias("end"))
    if len(crowded):
        alike = alike.unionByName(_later_runs(source.select("id", "key", "text"), crowded, f"{folder}/runs"))
    spans = spans.unionByName(alike).groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    names = ["row", "n_bytes", "n_removed", "n_spans", "rest_sha256" if digest else "rest"]
    kinds = {"rest_sha256": T.StringType(), "rest": T.BinaryType(), "row": source.schema["row"].dataType}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.LongType())) for c in names])
    return texts.join(spans.hint("shuffle_merge"), ["id", "key"], "left").mapInArrow(_keep_rest(names), schema)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` once repeated passages are removed."""
    rest = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), digest=True)
    return rest.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.col("rest_sha256").alias("kept_sha256"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeated passages cut out, and without those of which nothing is left.

    Bytes of a character that a cut has split are dropped with it. A column
    ``n_chars`` is brought up to date; all others stay as they are.
    """
    rest = remove_repeats(docs, id_col, text_col).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_bytes") == 0, F.lit("")).otherwise(F.expr("try_validate_utf8(CAST(rest AS STRING))"))
    text = F.coalesce(text, F.replace(F.expr("make_valid_utf8(CAST(rest AS STRING))"), F.lit("�"), F.lit("")))
    rest = rest.select("row.*", text.alias(text_col))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.char_length(text_col).cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
