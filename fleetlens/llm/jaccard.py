"""Exact Jaccard join of documents on word n-grams by grouped prefixes.

Two sets with similarity t or more share an element among the first
``n - ceil(t * n) + 1`` of each, whatever the order, if it is the same for
all sets. Rare shingles come first, so a passage that many documents quote hardly ever
lands in a prefix. Documents with identical prefixes and size are one group. What two sets share
lies at or after their first common element, so its places in both prefixes bound the
similarity: groups that share a prefix element at places early enough for their sizes are
candidates, and their members are verified on their whole texts.

A large family of near copies would still give a candidate for every two
members. Therefore a first round links each document to one likely relative,
found by its smallest shingle hashes. The prefix join then only looks for pairs
whose documents aren't connected yet, which leaves components exact and the
work close to linear.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import textops
from fleetlens.llm.bpe import pack, unpack
from fleetlens.llm.graph import components
from fleetlens.session import materialize, run_folder

SHINGLE_WORDS = 5
PERCENT = 75
PIVOT_HASHES = 3
# Shingles kept as common, with their counts. Any number gives the same result; more of them save candidates.
COMMON_SHINGLES = 1 << 18
SLICE_BYTES = 8 << 20


def _sets(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for rows in textops.slices(batch, text_col, SLICE_BYTES):
        sets: list[np.ndarray] = []
        for part in textops.slices(rows, text_col):
            data, offsets = textops.column_bytes(part.column(text_col))
            sets += textops.shingle_sets(textops.lower_ascii(data), offsets, SHINGLE_WORDS)
        yield rows, sets


def _key(shingles: np.ndarray) -> int:
    """Names a set by its content: equal sets have equal keys."""
    with np.errstate(over="ignore"):
        total = textops.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(textops.mix(np.array([total]))[0] >> np.uint64(1))


def _describe(text_col: str, id_col: str):
    """Each document's set size, key and smallest hashes; for each slice the shingles repeated in it and the distinct texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, text_col):
                keys = [_key(s) if len(s) else None for s in sets]
                distinct = {k: s for k, s in zip(keys, sets) if k is not None}
                first = {k: i for i, k in reversed(list(enumerate(keys))) if k is not None}
                # A text stays with its key, but only once in a slice; all other rows are spread by number.
                stays = np.array([first.get(k) == i for i, k in enumerate(keys)], bool)
                home = [k if s else i for i, (k, s) in enumerate(zip(keys, stays.tolist()))]
                texts = rows.column(text_col).take(pa.array(np.arange(len(sets)), mask=~stays))
                every = np.concatenate([*distinct.values(), np.empty(0, np.uint64)])
                shingles, times = np.unique(every, return_counts=True)
                often = times > 1
                common = [np.stack((shingles[often], times[often].astype(np.uint64))).tobytes()] + [None] * (len(sets) - 1)
                smallest = [s[:PIVOT_HASHES].view(np.int64).tolist() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_col), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(smallest, pa.list_(pa.int64())), pa.array(common, pa.binary()), pa.array(home, pa.int64()), texts],
                    names=["id", "size", "key", "smallest", "common", "home", "text"],
                )

    return run


def _unpack_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["common"]:
            shingles, times = np.frombuffer(packed.as_buffer(), np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(times)], names=["shingle", "times"])


def prefix_length(size: int) -> int:
    """How many first elements of a set of ``size`` must be looked at."""
    return size - -(-PERCENT * size // 100) + 1


def _index(often: Broadcast, parts: int):
    """Prefix elements of each document in a slice, packed by ranges of the element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = often.value
        for batch in batches:
            for rows, sets in _sets(batch, "text"):
                prefixes, owners = [], []
                for shingles, key, component in zip(sets, rows["key"].to_pylist(), rows["component"].to_pylist()):
                    order = shingles
                    if len(common):
                        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                        rank = np.where(common[at] == shingles, ranks[at], 0)
                        order = shingles[np.argsort(rank, kind="stable")]
                    prefixes.append(order[: prefix_length(len(shingles))])
                    group = _key(np.append(prefixes[-1], np.uint64(len(shingles))))
                    owners.append((group, key, component, len(shingles)))
                number = np.repeat(np.arange(len(owners)), [len(p) for p in prefixes])
                place = np.concatenate([*(np.arange(len(p)) for p in prefixes), np.empty(0, np.int64)])
                elements = np.concatenate([*prefixes, np.empty(0, np.uint64)])
                by = np.argsort(elements)
                elements, number, place, listed = elements[by], number[by], place[by], np.array(owners, np.int64).reshape(-1, 4)
                edges = np.append(np.searchsorted(elements, [(k << 64) // parts for k in range(parts)]), len(elements))
                packed = []
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        some, own = np.unique(number[a:b], return_inverse=True)
                        packed.append((part, elements[a:b].tobytes(), pack(own), pack(place[a:b]), listed[some].tobytes()))
                if packed:
                    kinds = (pa.int32(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*packed), kinds)], names=["part", "elements", "own", "places", "owners"]
                    )

    return run


_LIVE = "element long, `group` long, key long, component long, size long, place long"


def _shared(table: pa.Table) -> pa.Table:
    """Of one range of elements, those in the prefixes of documents from two or more components, with these documents."""
    elements = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["elements"]])
    owners = np.concatenate([
        np.frombuffer(listed.as_buffer(), np.int64).reshape(-1, 4)[unpack(own.as_buffer())]
        for own, listed in zip(table["own"], table["owners"])
    ])
    owners = np.column_stack((owners, np.concatenate([unpack(x.as_buffer()) for x in table["places"]])))
    several = textops.found_twice(elements.view(np.uint64))
    elements, owners = elements[several], owners[several]
    order = np.argsort(elements)
    elements, owners = elements[order], owners[order]
    new = np.concatenate(([True], elements[1:] != elements[:-1]))[: len(elements)]
    group = np.cumsum(new) - 1
    mixed = np.bincount(group, owners[:, 2] != owners[new][group, 2]) > 0 if len(elements) else np.empty(0, bool)
    keep = mixed[group]
    return pa.table([pa.array(c) for c in (elements[keep], *owners[keep].T)], names=["element", "group", "key", "component", "size", "place"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that reach the similarity. Rows come by the second document, whose set is made once."""
    now, other = None, np.empty(0, np.uint64)
    for batch in batches:
        linked = np.zeros(batch.num_rows, bool)
        data, offsets = textops.column_bytes(batch["text_a"])
        data = textops.lower_ascii(data)
        keys = batch["b"].to_numpy()
        for i in range(batch.num_rows):
            if keys[i] != now:
                text, bounds = textops.column_bytes(batch["text_b"].slice(i, 1))
                now, other = keys[i], next(textops.shingle_sets(textops.lower_ascii(text), bounds, SHINGLE_WORDS))
            own = data[offsets[i] : offsets[i + 1]]
            own = next(textops.shingle_sets(own, np.array([0, len(own)]), SHINGLE_WORDS))
            both = np.concatenate((own, other))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            linked[i] = 100 * common >= PERCENT * (len(both) - common)
        rows = batch.filter(pa.array(linked))
        yield pa.RecordBatch.from_arrays([rows["a"], rows["b"]], names=["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs of keys (a, b) whose documents are similar, checked on whole texts."""
    pairs = materialize(pairs, f"{folder}/pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), f"{folder}/wanted")
    found = materialize(texts.join(wanted, "key").dropDuplicates(["key"]), f"{folder}/texts")
    full = pairs.join(found.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    full = full.join(found.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    checked = full.sortWithinPartitions("b").select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")
    return materialize(checked, f"{folder}/links")


def _in_buckets(described: DataFrame, path: str) -> DataFrame:
    """Store rows in buckets by ``home``, so that every later join on a text's key reads it without a shuffle."""
    spark = described.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"described_{uuid.uuid4().hex}"
    writer = described.repartition(buckets, "home").write.bucketBy(buckets, "home").format("parquet")
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def _fits(one: str, other: str) -> str:
    return f"100 * least({one}, {other}) >= {PERCENT} * greatest({one}, {other})"


def _reaches(common: str, one: str, other: str) -> str:
    """Whether sets of these sizes are similar if they share ``common`` elements."""
    return f"{100 + PERCENT} * ({common}) >= {PERCENT} * ({one} + {other})"


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the size of its shingle set and its component of similar documents.

    Documents are linked when their sets of distinct five-word shingles, A to Z
    in lower case, have a Jaccard similarity of 0.75 or more. A text with fewer
    words is one shingle. A null text, or one without words, has an empty set and links with nothing; so does a
    row with a null id. ``component_id`` is the smallest id reachable over links. Rows with equal ids should
    have equal texts. Other columns are left out. ``docs`` is read once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    described = source.mapInArrow(
        _describe("text", "id"), f"id {kind}, size long, key long, smallest array<long>, common binary, home long, text string"
    )
    described = _in_buckets(described, f"{folder}/documents")
    texts = described.where("text IS NOT NULL").select(F.col("home").alias("key"), "text")

    # First round: the smallest key among those that share one of a document's smallest hashes.
    seeds = described.where("key IS NOT NULL").select("key", "size", F.explode("smallest").alias("hash")).distinct()
    pivots = seeds.groupBy("hash").agg(F.min(F.struct("key", "size")).alias("pivot"))
    pairs = seeds.join(pivots, "hash").where(f"key <> pivot.key AND {_fits('size', 'pivot.size')}")
    pairs = pairs.select(F.col("key").alias("a"), F.col("pivot.key").alias("b")).distinct()
    links = _links(pairs, texts, f"{folder}/first")
    near = materialize(components(links), f"{folder}/near")

    # Second round: prefix elements that join groups which are not connected yet.
    common = described.where("common IS NOT NULL").select("common").mapInArrow(_unpack_common, "shingle long, times long")
    common = common.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES)
    common = common.toArrow()
    shingles, times = common["shingle"].to_numpy().view(np.uint64), common["times"].to_numpy()
    order = np.argsort(shingles)
    ranks = np.log2(np.maximum(times[order], 1)).astype(np.int8) + 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    often = spark.sparkContext.broadcast((shingles[order], ranks))
    known = texts.join(near.withColumnRenamed("node", "key"), "key", "left")
    known = known.select("key", "text", F.coalesce("component", "key").alias("component"))
    index = known.mapInArrow(_index(often, parts), "part int, elements binary, own binary, places binary, owners binary")
    live = materialize(index.groupBy("part").applyInArrow(_shared, _LIVE).distinct(), f"{folder}/live")
    # Documents with identical prefixes and size are one group. The smaller of two groups must hold the element
    # early enough for a partner of its own size. The largest component of an element ("top") is
    # paired with the others, and they with each other, but never with itself.
    met = live.select("element", "group", "component", "size", "place").distinct()
    tops = met.groupBy("element", "component").agg(F.count("*").alias("n")).groupBy("element")
    tops = tops.agg(F.max_by("component", F.struct("n", "component")).alias("top"))
    met = met.join(tops, "element").withColumn("in_top", F.col("component") == F.col("top")).drop("top")
    smaller = met.where(_reaches("size - place", "size", "size"))
    smaller = smaller.withColumn("meets", F.explode(F.expr("if(in_top, array(false), array(false, true))")))
    smaller = smaller.select(*[F.col(c).alias(f"{c}_1") for c in ("element", "meets", "group", "component", "size", "place")])
    pairs = smaller.join(met, (F.col("element_1") == F.col("element")) & (F.col("meets_1") == F.col("in_top")) & F.expr(
        "component_1 <> component AND (size_1 < size OR size_1 = size AND component_1 < component) AND "
        + _reaches("least(size_1 - place_1, size - place)", "size_1", "size")
    ))
    pairs = pairs.select("group_1", "component_1", "group", "component").distinct()
    members = live.select("group", "component", "key").distinct()
    one = members.select(*[F.col(c).alias(f"{c}_1") for c in members.columns])
    pairs = pairs.join(one, ["group_1", "component_1"]).join(members, ["group", "component"])
    pairs = pairs.select(F.least("key_1", "key").alias("a"), F.greatest("key_1", "key").alias("b")).distinct()
    links = links.unionByName(_links(pairs, texts, f"{folder}/second"))

    # Components of keys, named by the smallest document id in them.
    firsts = described.where("key IS NOT NULL AND id IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"))
    ids = firsts.join(components(links).withColumnRenamed("node", "key"), "key", "left")
    ids = ids.withColumn("component", F.coalesce("component", "key"))
    names = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    ids = ids.join(names, "component").select("key", "component_id")
    joined = described.select("id", "size", "key").join(ids, "key", "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, that with the smallest id; columns stay as they are.

    Rows without an id come last. Of rows that repeat an id only one stays when their texts are similar. All rows without words stay.
    """
    columns = docs.columns
    if not docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        # Such rows need names of their own, which are stored as they can't be made twice.
        own = F.struct(F.col(id_col).isNull().alias("none"), F.coalesce(id_col, F.lit(0)).alias("id"), F.monotonically_increasing_id().alias("row"))
        docs = materialize(docs.withColumn("_row", own), f"{run_folder(docs.sparkSession, 'jaccard')}/numbered")
        id_col = "_row"
    near = similar_documents(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(near.distinct(), id_col, "left_anti").select(*columns)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of similar documents over all documents of ``folder``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
