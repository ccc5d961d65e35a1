"""What each filter of a chain removes, in every order that the filters could have.

Each document fails some of the filters. Counts of documents by the set of
filters they fail are all that an audit needs, so the documents are counted by
that set first. The counts of one part of the corpus then make a decision
diagram: one level for each filter, in the order they are applied, where every node has
a branch for documents that pass and one for those that fail, and knows how
many lie below it. Along the path where all filters pass lie the documents
each step keeps, and beside it those it removes. Swapping two neighbouring levels
changes only the nodes of these two, so one diagram visits all orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import textops
from fleetlens.session import materialize, run_folder

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


class FilterDiagram:
    """A decision diagram over failure sets, with totals of documents in every node.

    ``totals`` has a row for each set of failed filters, the first filter being the highest binary digit of
    its number, and a column for each thing counted.
    """

    def __init__(self, totals: np.ndarray, n_filters: int):
        self.order = list(range(n_filters))
        # For each level the two children of every node, as places in the next level, and the sums below the node.
        self.children: list[np.ndarray] = []
        values, nodes = np.unique(totals, axis=0, return_inverse=True)
        self.totals = [values]
        for _ in self.order:
            pairs, nodes = np.unique(nodes.reshape(-1, 2), axis=0, return_inverse=True)
            self.children.insert(0, pairs)
            self.totals.insert(0, self.totals[0][pairs].sum(1))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one after it; no other level changes."""
        below = self.children[level + 1][self.children[level]]
        pairs, nodes = np.unique(below.transpose(0, 2, 1).reshape(-1, 2), axis=0, return_inverse=True)
        self.children[level], self.children[level + 1] = nodes.reshape(-1, 2), pairs
        self.totals[level + 1] = self.totals[level + 2][pairs].sum(1)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Along the path where every filter passes: the filter, what it keeps and what it removes."""
        node = 0
        for level, which in enumerate(self.order):
            node, failed = self.children[level][node]
            yield which, self.totals[level + 1][node], self.totals[level + 1][failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Swaps of neighbours that lead through all orders of ``n`` things, each order once.

    The last thing travels through all places, and the others make one move whenever it has arrived.
    """
    if n < 2:
        return
    down, moved = True, neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        other = next(moved, None)
        if other is None:
            return
        yield other + down
        down = not down


def document_failures(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Columns ``keep`` (default: all) of each row, and a struct ``_failed`` with a boolean for each of five filters.

    A: under 200 words; B: under half of the words distinct; C: over 3% capitals; D: holds a symbol; E: a smaller id has
    the same text. A null text is empty. Rows without an id count as the last ones, and rows that
    repeat an id aren't copies of each other. The kept columns are stored at ``path``. An input column named ``_failed`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "_failed"]
    named = docs.withColumn("_id", F.col(id_col)).select(*dict.fromkeys([*keep, "_id", text_col]))
    own = T.StructType([T.StructField(c, T.BooleanType()) for c in "ABCD"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in textops.slices(batch, text_col):
                data, offsets = textops.column_bytes(rows.column(text_col))
                starts, ends, bounds = textops.word_spans(data, offsets)
                n_words = np.diff(bounds)
                owner = np.repeat(np.arange(rows.num_rows), n_words)
                words = textops.mix(textops.span_hashes(data, starts, ends) ^ textops.mix(owner.astype(np.uint64)))
                distinct = np.bincount(owner[np.unique(words, return_index=True)[1]], minlength=rows.num_rows)
                sums = [np.concatenate(([0], np.cumsum(m)))[offsets] for m in (_CAPITAL[data], (data & 0xC0) != 0x80, _SYMBOL[data])]
                capitals, characters, symbols = (np.diff(s) for s in sums)
                failed = (
                    n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words,
                    100 * capitals > MAX_CAPITAL_PERCENT * characters, symbols > 0,
                )
                view = memoryview(data)
                digests = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                flags = pa.StructArray.from_arrays([pa.array(f) for f in failed], names=own.names)
                columns = [*(rows.column(c) for c in [*keep, "_id"]), flags, pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "_id", "_own", "_text"])

    fields = [*named.select(*keep, "_id").schema.fields, T.StructField("_own", own), T.StructField("_text", T.BinaryType())]
    rows = materialize(named.mapInArrow(run, T.StructType(fields)), path)
    # Joined by text and id together, so that a text with very many copies is spread over all tasks.
    firsts = rows.groupBy(F.col("_text").alias("_same")).agg(F.min("_id").alias("_first"))
    matched = rows.join(firsts, (F.col("_text") == F.col("_same")) & F.col("_id").eqNullSafe(F.col("_first")), "left")
    failed = F.struct("_own.*", F.col("_same").isNull().alias("E"))
    return matched.select(*keep, failed.alias("_failed"))


def audit_filters(rows: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """What each filter does in each order, for every value of ``part``.

    ``filters`` maps a one-letter name to the condition under which a row fails; ``marks`` names conditions to be
    counted among the removed rows. Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, shapley`` and a
    column for each mark. A null condition counts as false. A part without rows doesn't appear.
    """
    names, lost = list(filters), list(marks)
    mask = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << (len(names) - 1 - k)) for k, c in enumerate(filters.values())), F.lit(0))
    counts = rows.groupBy(part.alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *(F.count(F.when(c, True)).alias(m) for m, c in marks.items())
    )
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros((1 << len(names), 1 + len(lost)), np.int64)
        totals[group["mask"]] = group[["n", *lost]]
        number = np.arange(len(totals))
        fails = [int(totals[number >> (len(names) - 1 - k) & 1 == 1, 0].sum()) for k in range(len(names))]
        alone = [int(totals[1 << (len(names) - 1 - k), 0]) for k in range(len(names))]
        diagram, out, shapley = FilterDiagram(totals, len(names)), [], [0] * len(names)
        for swap in (None, *neighbour_swaps(len(names))):
            if swap is not None:
                diagram.swap(swap)
            order = "".join(names[k] for k in diagram.order)
            for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
                shapley[k] += int(removed[0])
                out.append([group["part"].iloc[0], order, step, kept[0], removed[0], fails[k] - removed[0], alone[k], *removed[1:], k])
        result = pd.DataFrame(out, columns=columns)
        result["shapley"] = [shapley[k] for k in result["shapley"]]
        return result

    kinds = {"part": counts.schema["part"].dataType.simpleString(), "filter_order": "string", "step": "int"}
    # A group has one row for each set of filters that rows of the part fail, however many rows there are.
    return counts.groupBy("part").applyInPandas(audit, ", ".join(f"`{c}` {kinds.get(c, 'long')}" for c in columns))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five filters over the documents of ``folder``, by language, with the good and toxic ones each step loses."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = document_failures(docs, f"{run_folder(spark, 'filter-audit')}/rows", keep=["doc_id", "lang"])
    return audit_filters(
        failures.join(labels, "doc_id", "left"), F.coalesce("lang", F.lit("")), {c: F.col(f"_failed.{c}") for c in "ABCDE"},
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )
