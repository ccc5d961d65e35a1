"""Language-model scoring by logistic context mixing.

The model reads a text as lower-case words, byte by byte and bit by bit. For
each bit several predictors give a probability, each from how often the bit was
0 or 1 after its own context: the last one to four bytes, the word so far, and
the word so far together with the last very common word, which tells the
language. A gated set of weights, learned online,
mixes the predictions, and a last step refines the mix by what really followed such predictions.

How often each byte follows each context is counted in a distributed table, keyed by
a hash of 56 bits of the context and by the byte. It grows with the corpus, and no task holds more than a range of
it: each range of words asks for the counts of its own contexts and gets them back.

As a word's bits depend on the word and that common word alone, each distinct
pair is scored once, however often it occurs, and the result goes back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import textops
from fleetlens.llm.bpe import count_ranges, pack, unpack
from fleetlens.llm.graph import whole_groups
from fleetlens.session import materialize, run_folder

FOLDS, HELD_OUT = 7, 2
COMMON_WORDS = 31
CONTEXTS = 6
STEPS = 33
# Fewest tasks that learn weights, and the compressed text for each on larger input.
LEARNERS, LEARNER_BYTES = 8, 1 << 20
# Bytes whose bits are worked on at once, and after how many of them the weights move.
BYTES_AT_ONCE, BYTES_A_STEP = 1 << 18, 1 << 12
RATE = 0.05
_END = b"\n"
_TERMINATOR = 0x20


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def word_bytes(text: np.ndarray, lengths: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes to predict, the word that each belongs to, and for each context a key: its hash, and the byte in the last 8 bits.

    Every word is followed by a blank; the end of a text is a word of its own without one.
    """
    starts = np.cumsum(lengths) - lengths
    full = lengths + (text[starts] != _END[0])
    owner = np.repeat(np.arange(len(lengths)), full)
    first = np.repeat(np.cumsum(full) - full, full)
    place = np.arange(len(owner)) - first
    data = np.full(len(owner), _TERMINATOR, np.uint8)
    data[place < lengths[owner]] = text
    hashes = np.empty((CONTEXTS, len(owner)), np.uint64)
    near = np.zeros(len(owner), np.uint64)
    for k in range(1, 5):
        before = np.where(place >= k, data[np.maximum(np.arange(len(owner)) - k, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        near = near * np.uint64(257) + before
        hashes[k - 1] = near
    hashes[4] = textops.span_hashes(data, first, first + place)
    hashes[5] = hashes[4] + classes[owner].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes += np.arange(CONTEXTS, dtype=np.uint64)[:, None] * np.uint64(0x165667B19E3779F9)
    return data, owner, textops.mix(hashes) & ~np.uint64(255) | data


def _pieces(words: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of words of bounded size: which ones, their text, lengths and classes."""
    text, offsets = textops.column_bytes(words["word"])
    classes = words["class"].to_numpy()
    at = 0
    while at < words.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets + np.arange(len(offsets)), offsets[at] + at + BYTES_AT_ONCE, side="right")) - 1)
        yield slice(at, to), text[offsets[at] : offsets[to]], np.diff(offsets[at : to + 1]), classes[at:to]
        at = to


def _add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in their order, and the sum of times of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(times[order], first)


def count_bytes(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words' bytes in order, and how often each occurs in training texts."""
    times, found = words["times"].to_numpy(), []
    for rows, text, lengths, classes in _pieces(words):
        _, owner, keys = word_bytes(text, lengths, classes)
        found.append(_add_up(keys.ravel(), np.tile(times[rows][owner], CONTEXTS)))
    return _add_up(*map(np.concatenate, zip(*found))) if len(found) > 1 else found[0]


def count_bits(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each bit of a key's byte, highest first, was the other way round after the same context and bits; last, the key's times.

    ``keys`` are in order and hold all bytes that follow their contexts.
    """
    totals = np.empty((9, len(keys)), np.int64)
    totals[8] = times
    for less in range(1, 9):
        prefix = keys >> np.uint64(less)
        first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
        totals[8 - less] = np.repeat(np.add.reduceat(times, first), np.diff(np.append(first, len(keys))))
    totals[:8] -= totals[1:].copy()
    return totals


class Predictors:
    """What each key's context predicts for the bits of its byte, stretched, and how well it is known.

    With ``leave_out``, this is what the training texts say apart from the byte to be predicted, which they hold too.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, leave_out: bool = False):
        self.keys = keys
        self.inputs = np.empty((8, len(keys)), np.float32)
        self.known = np.empty((8, len(keys)), np.uint8)
        same = counts[8].copy()
        for bit in range(7, -1, -1):
            alike, other = (np.maximum(same - leave_out, 0).astype(np.float32), counts[bit].astype(np.float32))
            self.inputs[bit] = np.log((alike + np.float32(0.2)) / (other + np.float32(0.2)))
            self.known[bit] = np.minimum(np.log2(alike + other + 1), 5)
            same += counts[bit]

    def look_up(self, data: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of the bytes: its value, the input from each context, and the gate, told by how well the two longest contexts are known."""
        at = np.searchsorted(self.keys, keys)
        for bit in range(8):
            value = (data >> (7 - bit)) & 1
            inputs = self.inputs[bit].take(at) * (value * np.float32(2) - np.float32(1))
            yield value, inputs, self.known[bit].take(at[-2]) * np.uint8(6) + self.known[bit].take(at[-1])


class Mixer:
    """Weights by bit, context and gate, and the refinement of their mix."""

    def __init__(self):
        self.weights = np.full((8, CONTEXTS, 36), 0.25, np.float32)
        self.ones = np.tile(_squash(np.linspace(-8, 8, STEPS)), (8, 1)) * 4
        self.seen = np.full((8, STEPS), 4.0)

    def predict(self, bit: int, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one, and the place in the refinement's table."""
        mixed = np.zeros(len(gate), np.float32)
        for weights, x in zip(self.weights[bit], inputs):
            mixed += weights.take(gate) * x
        mixed = np.clip(mixed, np.float32(-7.99), np.float32(7.99))
        return _squash(mixed), ((mixed + np.float32(8)) * np.float32((STEPS - 1) / 16) + np.float32(0.5)).astype(np.uint8)

    def learn(self, words: pa.Table, predictors: Predictors) -> None:
        """One pass over words with the times they occur, adapting after every few bytes."""
        times = words["times"].to_numpy()
        for rows, text, lengths, classes in _pieces(words):
            data, owner, keys = word_bytes(text, lengths, classes)
            weight = times[rows].astype(np.float64)[owner]
            for bit, (value, inputs, gate) in enumerate(predictors.look_up(data, keys)):
                for at in range(0, len(data), BYTES_A_STEP):
                    part = slice(at, at + BYTES_A_STEP)
                    x, g, y, w = inputs[:, part], gate[part], value[part], weight[part]
                    p, step = self.predict(bit, x, g)
                    self.ones[bit] += np.bincount(step, w * y, STEPS)
                    self.seen[bit] += np.bincount(step, w, STEPS)
                    share = np.maximum(np.bincount(g, w, 36), 1)
                    error = w * (y - p)
                    for k in range(CONTEXTS):
                        self.weights[bit, k] += RATE * np.bincount(g, error * x[k], 36) / share

    def score(self, words: pa.Table, predictors: Predictors) -> np.ndarray:
        """Base-10 logarithm of each word's probability."""
        out = np.zeros(words.num_rows)
        refined = (self.ones / self.seen).astype(np.float32)
        for rows, text, lengths, classes in _pieces(words):
            data, owner, keys = word_bytes(text, lengths, classes)
            total = np.zeros(len(data), np.float32)
            for bit, (value, inputs, gate) in enumerate(predictors.look_up(data, keys)):
                p, step = self.predict(bit, inputs, gate)
                p = (p + refined[bit].take(step)) / 2
                total += np.log10(np.abs(p - (1 - value)))
            out[rows] = np.bincount(owner, total, rows.stop - rows.start)
        return out


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of each slice with their counts."""
    for batch in batches:
        for rows in textops.slices(batch, "text"):
            data, offsets = textops.column_bytes(rows["text"])
            data = textops.lower_ascii(data)
            starts, ends, _ = textops.word_spans(data, offsets)
            hashes, first, times = np.unique(textops.span_hashes(data, starts, ends), return_index=True, return_counts=True)
            top = np.argsort(-times, kind="stable")[: 8 * COMMON_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[top].view(np.int64)), pa.array(times[top])], names=["word", "times"])


_DEALT = pa.schema(
    [("slice", pa.int64()), ("part", pa.int32())]
    + [(c, pa.binary()) for c in ("text", "lengths", "classes", "times", "codes", "docs")]
)


def _deal(common: np.ndarray, parts: int):
    """Each slice's distinct pairs of word and class by ranges of the word's hash, and its documents as numbers of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in textops.slices(batch, "text", 2 * textops.SLICE_BYTES):
                number += 1
                data, offsets = textops.column_bytes(rows["text"])
                data = np.append(textops.lower_ascii(data), np.uint8(_END[0]))
                starts, ends, bounds = textops.word_spans(data[:-1], offsets)
                hashes = textops.span_hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                kind = np.where(common[at] == hashes, at + 1, 0) if len(common) else np.zeros(len(hashes), np.int64)
                # Every text ends with a token of its own.
                starts, ends = np.insert(starts, bounds[1:], len(data) - 1), np.insert(ends, bounds[1:], len(data))
                hashes, kind = np.insert(hashes, bounds[1:], np.uint64(0)), np.insert(kind, bounds[1:], 0)
                counts = np.diff(bounds) + 1
                begin = np.repeat(np.cumsum(counts) - counts, counts)
                # A token's class is the last common word before it in its text.
                last = np.maximum.accumulate(np.where(kind > 0, np.arange(len(kind)), -1))
                last = np.concatenate(([-1], last[:-1]))
                classes = np.where(last >= begin, kind[np.maximum(last, 0)], 0)
                keys = textops.mix(hashes) & ~np.uint64(63) | classes.astype(np.uint64)
                keys, first, codes = np.unique(keys, return_index=True, return_inverse=True)
                times = np.bincount(codes, np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), counts), len(keys)).astype(np.int64)
                length = (ends - starts)[first]
                edges = np.append(np.searchsorted(keys, [(k << 64) // parts for k in range(parts)]), len(keys))
                docs = pa.BufferOutputStream()
                with pa.ipc.new_stream(docs, rows.select(["id", "held_out"]).schema) as out:
                    out.write_batch(rows.select(["id", "held_out"]))
                dealt = [(number, -1, None, pack(counts), None, None, pack(codes), docs.getvalue().to_pybytes())]
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        text = textops.gather(data, starts[first[a:b]], length[a:b]).tobytes()
                        dealt.append((number, part, zstandard.compress(text, 1), pack(length[a:b]), pack(classes[first[a:b]]), pack(times[a:b]), pack(np.arange(a, b)), None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*dealt), _DEALT)], schema=_DEALT)

    return run


def _distinct(group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Distinct words and classes of one range with their times in training texts, and where each row's words are among them."""
    words, classes, times = [], [], []
    for row in group.select(["text", "lengths", "classes", "times"]).to_pylist():
        ends = pa.array(np.concatenate(([0], np.cumsum(unpack(row["lengths"])))).astype(np.int32)).buffers()[1]
        times.append(unpack(row["times"]))
        classes.append(unpack(row["classes"]))
        words.append(pa.Array.from_buffers(pa.binary(), len(times[-1]), [None, ends, pa.py_buffer(zstandard.decompress(row["text"]))]))
    coded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
    key = coded.indices.to_numpy().astype(np.int64) * 64 + np.concatenate(classes)
    keys, place = np.unique(key, return_inverse=True)
    total = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64)
    table = pa.table({"word": coded.dictionary.take(pa.array(keys // 64)), "number": keys // 64, "class": keys % 64, "times": total})
    return table, np.split(place, np.cumsum([len(w) for w in words])[:-1])


def _pack_long(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers, byte by byte of their places."""
    return zstandard.compress(np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack_long(packed: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _ask(parts: int):
    """The keys of one range of words with their times, by ranges of the key."""

    def run(group: pa.Table) -> pa.Table:
        keys, times = count_bytes(_distinct(group)[0])
        edges = np.append(np.searchsorted(keys, np.array([(k << 64) // parts & ~255 for k in range(parts)], np.uint64)), len(keys))
        rows = [(k, _pack_long(np.diff(keys[a:b], prepend=np.uint64(0))), _pack_long(times[a:b])) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        ranges, packed, counts = zip(*rows)
        asked = pa.repeat(group["part"][0], len(rows))
        return pa.table([asked, pa.array(ranges, pa.int32()), pa.array(packed, pa.binary()), pa.array(counts, pa.binary())], names=["part", "key_range", "keys", "times"])

    return run


def _answer(group: pa.Table) -> pa.Table:
    """Counts over the whole corpus for each list of keys in one range."""
    asked = [np.cumsum(_unpack_long(x, np.uint64), dtype=np.uint64) for x in group["keys"]]
    keys, times = _add_up(np.concatenate(asked), np.concatenate([_unpack_long(x) for x in group["times"]]))
    counts = count_bits(keys, times)
    answers = [_pack_long(counts[:, np.searchsorted(keys, x)]) for x in asked]
    return group.select(["part", "key_range"]).append_column("counts", pa.array(answers, pa.binary()))


def _predictors(words: pa.Table, answers: pa.Table, leave_out: bool = False) -> Predictors:
    counts = [_unpack_long(x).reshape(9, -1) for x in answers.sort_by("key_range")["counts"]]
    return Predictors(count_bytes(words)[0], np.concatenate(counts, 1), leave_out)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a mixer learns from some ranges of words, one after the other, and how many tokens and distinct words of training texts they have."""
    mixer, size, tokens, distinct = Mixer(), 0, 0, 0
    for table in whole_groups(batches, ["part"]):
        for part in pc.unique(table["part"]):
            rows = table.filter(pc.equal(table["part"], part))
            words = _distinct(rows.filter(pc.is_null(rows["key_range"])))[0]
            predictors = _predictors(words, rows.filter(pc.is_valid(rows["key_range"])), leave_out=True)
            words = words.filter(pc.greater(words["times"], 0))
            mixer.learn(words, predictors)
            size += words["word"].nbytes
            tokens += pc.sum(words["times"]).as_py() or 0
            distinct += len(pc.unique(words["number"]))
    state = [x.astype(np.float64).tobytes() for x in (mixer.weights, mixer.ones, mixer.seen)]
    yield pa.RecordBatch.from_arrays([*(pa.array([n], pa.int64()) for n in (size, tokens, distinct)), *(pa.array([x], pa.binary()) for x in state)], names=_LEARNED)


_LEARNED = ["size", "tokens", "distinct", "weights", "ones", "seen"]


def _score(mixer: Broadcast, tokens: int, distinct: int):
    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        words, places = _distinct(group)
        number, times = words["number"].to_numpy(), words["times"].to_numpy()
        seen = np.bincount(number, times)[number]
        base = np.log10((seen + 1) / (tokens + distinct + 1))
        table = np.stack((mixer.value.score(words, _predictors(words, answers)), base, seen > 0))
        scores = [zstandard.compress(table[:, p].astype(np.float32).tobytes(), 1) for p in places]
        return group.select(["slice", "codes"]).append_column("scores", pa.array(scores, pa.binary()))

    return run


def _reassemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    codes = np.concatenate([unpack(x) for x in words["codes"].to_pylist()] or [np.empty(0, np.int64)])
    tables = [np.frombuffer(zstandard.decompress(x.as_buffer()), np.float32).reshape(3, -1) for x in words["scores"]]
    scores = np.concatenate(tables or [np.empty((3, 0), np.float32)], 1)[:, np.argsort(codes)].astype(np.float64)
    out = []
    for row in texts.select(["docs", "lengths", "codes"]).to_pylist():
        docs, counts = pa.ipc.open_stream(row["docs"]).read_all(), unpack(row["lengths"])
        own, begin = unpack(row["codes"]), np.cumsum(counts) - counts
        score, base, known = (np.add.reduceat(x[own], begin) for x in scores)
        columns = {"n_tokens": counts, "n_known": known.astype(np.int64), "base_score": base, "score": score}
        for name, column in columns.items():
            docs = docs.append_column(name, pa.array(column))
        out.append(docs)
    return pa.concat_tables(out)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out=None) -> DataFrame:
    """Train on the documents that aren't held out, and score all of them.

    A text is its words, A to Z in lower case, and one end. ``score`` is the
    base-10 logarithm of its probability, ``base_score`` that of single-word counts with one added;
    ``n_known`` counts the tokens that occur in training texts, which have ``train_tokens`` tokens in all.
    ``held_out`` is a condition; by default a checksum of the id keeps out a seventh. Each row counts by
    itself, repeated or not. A null text is empty, and a null id is held out by the checksum of an empty text like any other. Other
    columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    if held_out is None:
        held_out = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT
    source = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    frequent = source.where("NOT held_out").select("text").mapInArrow(_frequent, "word long, times long")
    frequent = frequent.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(COMMON_WORDS)
    common = np.sort(frequent.toArrow()["word"].to_numpy().view(np.uint64))

    parts = count_ranges(source, "text")
    kinds = ", ".join(f"{c} binary" for c in _DEALT.names[2:])
    dealt = materialize(source.mapInArrow(_deal(common, parts), f"slice long, part int, {kinds}"), f"{folder}/dealt")
    ranges = dealt.where("part >= 0").drop("docs")
    asked = ranges.groupBy("part").applyInArrow(_ask(parts), "part int, key_range int, keys binary, times binary")
    answers = asked.groupBy("key_range").applyInArrow(_answer, "part int, key_range int, counts binary")
    answers = materialize(answers, f"{folder}/answers")

    kinds = ", ".join(f"{c} {'long' if i < 3 else 'binary'}" for i, c in enumerate(_LEARNED))
    # Weights need many steps to settle, so the number of learners follows the amount of text.
    size = ranges.agg(F.sum(F.length("text"))).first()[0] or 0
    both = ranges.select("part", "text", "lengths", "classes", "times").unionByName(answers, allowMissingColumns=True)
    both = both.repartition(max(LEARNERS, size // LEARNER_BYTES), "part").sortWithinPartitions("part")
    mixers = both.mapInArrow(_learn, kinds).collect()
    tokens, distinct = (sum(r[c] for r in mixers) for c in ("tokens", "distinct"))
    mixer, share = Mixer(), np.array([max(r["size"], 1) for r in mixers], float)
    states = [[np.frombuffer(r[c], np.float64) for r in mixers] for c in ("weights", "ones", "seen")]
    if mixers:
        mixer.weights = np.average(states[0], 0, share).reshape(mixer.weights.shape).astype(np.float32)
        mixer.ones, mixer.seen = (np.sum(s, 0).reshape(mixer.ones.shape) for s in states[1:])

    scored = ranges.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _score(spark.sparkContext.broadcast(mixer), tokens, distinct), "slice long, codes binary, scores binary"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    texts = dealt.where("part < 0").select("slice", "docs", "lengths", "codes")
    result = texts.groupBy("slice").cogroup(scored.groupBy("slice")).applyInArrow(_reassemble, schema)
    return result.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(tokens).cast("long"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
