"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns a vector, and the axis that it then lies closest to names its
bucket. Two such axes make a bucket of one table, and there are several tables. A vector
also probes the buckets of its next closest axes. Vectors of a bucket are
compared exactly, so that hashing decides only who meets, never who is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.graph import components, local_roots, whole_groups
from fleetlens.session import materialize, run_folder

TABLES = 6
PROBES = 3
SEED = 11
# A bucket with more vectors is cut into parts, and each pair of parts is compared by itself.
PART_ROWS = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), 2).reshape(-1, n)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """Codes of shape (vectors, tables, probes): a vector's own bucket in each table, then the next likely ones."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size), np.float32)
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(seed)).choice(np.float32([-1, 1]), (tables, 2, 3, size))
    out = np.empty((len(vectors), tables, probes), np.int64)
    for table in range(tables):
        axes, gaps = [], []
        for half in range(2):
            x = padded
            for turn in range(3):
                x = _hadamard(x * signs[table, half, turn]) / np.float32(size**0.5)
            near = np.argsort(-np.abs(x), 1, kind="stable")[:, :2]
            height = np.take_along_axis(x, near, 1)
            axes.append(near * 2 + (height < 0))
            gaps.append(np.abs(height[:, 0]) - np.abs(height[:, 1]))
        own = axes[0] * (2 * size)
        code = [own[:, 0] + axes[1][:, 0], own[:, 1] + axes[1][:, 0], own[:, 0] + axes[1][:, 1], own[:, 1] + axes[1][:, 1]]
        # The axis that won by less is the likelier one to fall the other way.
        swap = gaps[1] < gaps[0]
        code[1], code[2] = np.where(swap, code[2], code[1]), np.where(swap, code[1], code[2])
        out[:, table] = np.stack(code[:probes], 1)
    return out


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = np.diff(batch["vector"].offsets.to_numpy()) if batch.num_rows else np.empty(0)
        for width in np.unique(widths):
            rows = batch.filter(pa.array(widths == width))
            codes = buckets(_vectors(rows["vector"])).reshape(rows.num_rows, -1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes.shape[1]).cast(pa.list_(pa.int64()))
            yield rows.append_column("codes", lists)


def _first_meeting(one: np.ndarray, other: np.ndarray, table: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether this table and bucket are the first in which two vectors with these codes meet."""
    first = np.ones(len(one), bool)
    for t in range(TABLES):
        a, b = (x[:, t * PROBES : (t + 1) * PROBES] for x in (one, other))
        common = np.where((a[:, :, None] == b[:, None, :]).any(2), a, np.iinfo(np.int64).max).min(1)
        first &= np.where(t < table, common == np.iinfo(np.int64).max, (t > table) | (common == code))
    return first


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["group", "left", "right"]
        for table in whole_groups(batches, keys):
            codes = np.stack(table["codes"].to_numpy())
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            at, code, part = (table[c].to_numpy() for c in ("table", "code", "part"))
            order = np.stack([table[k].to_numpy() for k in keys])
            edges = np.flatnonzero(np.concatenate(([True], (order[:, 1:] != order[:, :-1]).any(0), [True])))
            found = []
            widths = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
            for first, last in zip(edges[:-1], edges[1:]):
                for width in np.unique(widths[first:last]) if last - first > 1 else ():
                    rows = first + np.flatnonzero(widths[first:last] == width)
                    vectors = _vectors(table["vector"].take(pa.array(rows)))
                    a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
                    a, b = rows[a], rows[b]
                    # Buckets may share a group by chance; parts that meet twice are compared where both are named.
                    fit = (at[a] == at[b]) & (code[a] == code[b])
                    fit &= (part[a] != part[b]) | (order[1, a] == order[2, a])
                    a, b = a[fit], b[fit]
                    fit = _first_meeting(codes[a], codes[b], at[a], code[a])
                    found.append((a[fit], b[fit]))
            a, b = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
            if len(a):
                n = table.num_rows
                links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                some = np.flatnonzero(links)
                root = local_roots(n, a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(links[some].astype(np.int64))], names=["a", "b", "links"]
                )

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label) its links and component.

    Rows with equal labels are linked when their cosine, in double precision,
    is at least ``threshold``. A null label, or a vector that is null, empty, all zero or holds
    null or non-finite numbers, links with nothing; vectors of different
    length don't link. Equal vectors are compared once and
    counted as often as they occur. Rows that repeat a vec_id count as one vector each but share its component. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id reachable, and
    ``kept`` marks the row that stands for its component. Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.expr(
        "label IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    usable = rows.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    schema = "label long, vector array<double>, id long, copies long, codes array<long>"
    classes = classes.select(F.col("label").cast("long"), "vector", F.col("id").cast("long"), "copies")
    hashed = materialize(classes.mapInArrow(_hash, schema), run_folder(spark, "vector-buckets"))

    places = F.posexplode("codes").alias("place", "code")
    met = hashed.select("label", "id", places).withColumn("table", F.expr(f"place div {PROBES}"))
    met = met.select("id", "table", "code", F.xxhash64("label", "table", "code").alias("group"))
    sizes = met.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    parts = f"CAST(ceil(n / {PART_ROWS}) AS INT)"
    dealt = met.join(sizes, "group").withColumn("part", F.expr(f"pmod(xxhash64(id), {parts})"))
    other = F.explode(F.expr(f"sequence(0, {parts} - 1)"))
    dealt = dealt.withColumn("other", other).select(
        "group", F.expr("least(part, other)").alias("left"), F.expr("greatest(part, other)").alias("right"),
        F.col("part").cast("long"), F.col("table").cast("long"), "code", "id",
    )
    full = dealt.join(hashed.select("id", "vector", "copies", "codes"), "id")
    ordered = full.repartition("group", "left", "right").sortWithinPartitions("group", "left", "right")
    found = materialize(ordered.mapInArrow(_compare(threshold), "a long, b long, links long"), run_folder(spark, "vector-links"))

    near = components(found.select("a", "b")).withColumnRenamed("node", "id")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = hashed.select("label", "vector", "id", "copies").join(near, "id", "left").join(links, "id", "left")
    known = usable.select("vec_id", F.col("label").cast("long"), "vector").join(classes, ["label", "vector"])
    known = known.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
