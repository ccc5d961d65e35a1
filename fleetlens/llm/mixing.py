"""Mixing sources to target weights.

Every source is cut into blocks of documents in a random but repeatable
order. A source's target fixes how many of its blocks the mix takes, whole
passes over the source first and then a prefix of its order. A splitting tree
deals these block quotas out among the output shards: each node halves its
range of shards and draws, from the multivariate hypergeometric distribution,
how many blocks of each source go left. The shards therefore hold the sources
in the proportions of a full shuffle, although no global shuffle order is ever
made; rows are shuffled only inside their shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import materialize, run_folder

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1 << 15
SHARD_BLOCKS = 256
# Blocks per group in the two-level running total that finds where a source's last pass ends.
GROUP_BLOCKS = 1024
MAX_REPEAT = 2.0


@dataclass(frozen=True)
class Source:
    """A source's part of the mix: ``passes`` over all of its blocks, then a prefix of their order."""

    name: str | None
    size: int
    target: float
    blocks: int
    passes: int
    last_block: int = -1
    last_order: int = -1

    def quota(self) -> int:
        """Blocks that the mix takes, a partly taken one included."""
        return self.passes * self.blocks + self.last_block + 1


def share_targets(sizes: list[int], weights: list[float], total: float, limit: float = MAX_REPEAT) -> list[float]:
    """Share ``total`` by weight, none above ``limit`` times its size; what is cut off is shared anew."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, limit * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= limit * sizes[i]]
        for i in full or open_:
            targets[i] = float(limit * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        open_ -= set(full)
        left = max(0.0, left - sum(targets[i] for i in full))
    return targets


def cyclic_weights(names: list[str | None], cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> dict[str | None, float]:
    """Weights dealt out in turn to the sources in code point order, the null source last."""
    ordered = sorted(names, key=lambda n: (n is None, (n or "").encode()))
    return {name: cycle[i % len(cycle)] for i, name in enumerate(ordered)}


def _draw(node: int, quotas: np.ndarray, left: int, seed: int) -> np.ndarray:
    rng = np.random.Generator(np.random.PCG64([seed, node]))
    return rng.multivariate_hypergeometric(quotas, left)


def split_quotas(
    quotas: np.ndarray, first: int, last: int, blocks: int, shards: int, seed: int, within: tuple[int, int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Deal block quotas out to the shards ``within`` a range: (shard, first block of each source, count of each).

    Shard ``k`` of ``shards`` holds the blocks from ``blocks * k // shards`` on.
    A node's draw depends only on the seed and its shard range, so tasks that
    walk to different leaves agree on every node they share.
    """
    stack = [(first, last, quotas, np.zeros_like(quotas))]
    while stack:
        a, b, own, start = stack.pop()
        if b <= within[0] or a >= within[1]:
            continue
        if b - a == 1:
            yield a, start, own
            continue
        mid = (a + b) // 2
        left = _draw(a * 2 * shards + b, own, blocks * mid // shards - blocks * a // shards, seed)
        stack += [(mid, b, own - left, start + left), (a, mid, left, start)]


def shard_blocks(spark: SparkSession, quotas: list[int], shards: int, seed: int) -> DataFrame:
    """One row for each block that the mix takes: source number, position in its passes, shard."""
    total, vector = sum(quotas), np.array(quotas, np.int64)
    tasks = min(shards, 256)

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for task in frame.id:
                within = (shards * task // tasks, shards * (task + 1) // tasks)
                for shard, start, own in split_quotas(vector, 0, shards, total, shards, seed, within):
                    some = np.flatnonzero(own)
                    yield pd.DataFrame({"no": some, "start": start[some], "n": own[some], "shard": shard})

    runs = spark.range(0, tasks, 1, min(tasks, 32)).mapInPandas(leaves, "no int, start long, n long, shard long")
    return runs.select("no", F.explode(F.sequence("start", F.expr("start + n - 1"))).alias("position"), "shard")


@dataclass(frozen=True)
class Mix:
    """A planned mix: its sources, in code point order, its number of shards and its seed."""

    sources: list[Source]
    shards: int
    seed: int
    key: tuple[str, ...]
    source_col: str


def _local(spark: SparkSession, rows: list[dict], schema: pa.Schema) -> DataFrame:
    # A local relation has a known size, so Spark broadcasts it only when it is small.
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _order(mix: Mix) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), *[F.col(c) for c in mix.key]), 1)


def _block(order: str, blocks: str) -> Column:
    # Blocks are equal ranges of the order: its upper 32 bits, scaled to the number of blocks.
    return F.expr(f"shiftright(shiftright({order}, 31) * {blocks}, 32)")


def _find_ends(ordered: DataFrame, sources: list[Source]) -> list[Source]:
    """Where each source's partial pass ends, to the nearest document: group of blocks, block, document."""
    spark = ordered.sparkSession
    rest = [
        {"_no": i, "n_blocks": s.blocks, "rest": s.target - s.passes * s.size}
        for i, s in enumerate(sources)
        if s.target > s.passes * s.size
    ]
    if not rest:
        return sources
    parts = _local(spark, rest, pa.schema([("_no", pa.int32()), ("n_blocks", pa.int64()), ("rest", pa.float64())]))
    docs = ordered.join(parts, "_no").withColumn("block", _block("_order", "n_blocks"))

    def crossing(sums: DataFrame, by: str) -> DataFrame:
        # The unit in which the running total reaches what is left to take, and what is then left for it.
        running = F.expr(f"sum(size) OVER (PARTITION BY _no ORDER BY {by} ROWS UNBOUNDED PRECEDING)")
        found = sums.withColumn("upto", running).where("upto >= rest AND upto - size < rest")
        return found.select("_no", by, F.expr("rest - (upto - size)").alias("rest"))

    blocks = docs.groupBy("_no", "block", "rest").agg(F.sum("size").alias("size"))
    blocks = materialize(blocks, run_folder(spark, "mix-blocks")).withColumn("part", F.expr(f"block div {GROUP_BLOCKS}"))
    group = crossing(blocks.groupBy("_no", "part", "rest").agg(F.sum("size").alias("size")), "part")
    block = crossing(blocks.drop("rest").join(group, ["_no", "part"]), "block")
    inside = docs.drop("rest").join(block, ["_no", "block"])
    # A document counts when at least half of it fits, so the total ends as near to the target as whole documents allow.
    upto = F.expr("sum(size) OVER (PARTITION BY _no ORDER BY _order, size ROWS UNBOUNDED PRECEDING)")
    fits = inside.withColumn("upto", upto).withColumn("fits", F.expr("upto - size / 2 <= rest"))
    ends = fits.groupBy("_no", "block").agg(F.max(F.when(F.col("fits"), F.col("_order"))).alias("last")).collect()
    out = list(sources)
    for r in ends:
        out[r["_no"]] = replace(
            sources[r["_no"]], last_block=r["block"], last_order=-1 if r["last"] is None else r["last"]
        )
    return out


def plan_mix(
    sized: DataFrame,
    weights: Callable[[list], dict] = cyclic_weights,
    total_share: float = 1.5,
    key: tuple[str, ...] = ("doc_id",),
    source_col: str = "source",
    size_col: str = "size",
    seed: int = 7,
    block_size: int = BLOCK_WORDS,
    blocks_per_shard: int = SHARD_BLOCKS,
) -> Mix:
    """Plan a mix of ``total_share`` times all sizes in ``sized``, a table with key, source and size of each row.

    ``weights`` maps the list of source names to their weights. Rows that are
    equal in ``key`` share their place in a source's order. A null source is a
    source of its own and a null size counts as 0. An empty table gives an
    empty mix. ``sized`` is read four times, so it should be a stored table. The list of sources
    belongs to the mixture's settings and is held on the driver; nothing that
    grows with the documents is.
    """
    spark = sized.sparkSession
    work = sized.select(F.col(source_col).alias("_name"), F.coalesce(size_col, F.lit(0)).cast("long").alias("size"), *key)
    totals = work.groupBy("_name").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["_name"] is None, (r["_name"] or "").encode()))
    names, sizes = [r["_name"] for r in totals], [r["size"] for r in totals]
    weight = weights(names)
    targets = share_targets(sizes, [weight[n] for n in names], total_share * sum(sizes))
    sources = [
        Source(name, size, target, max(1, -(-size // block_size)), int(target // size) if size else 0)
        for name, size, target in zip(names, sizes, targets)
    ]
    mix = Mix(sources, 1, seed, tuple(key), source_col)
    numbers = _local(
        spark,
        [{"_no": i, "_source": n} for i, n in enumerate(names)],
        pa.schema([("_no", pa.int32()), ("_source", pa.string())]),
    )
    ordered = work.withColumn("_order", _order(mix)).join(numbers, F.col("_name").eqNullSafe(F.col("_source")))
    sources = _find_ends(ordered.select("_no", "size", "_order"), sources)
    return replace(mix, sources=sources, shards=max(1, -(-sum(s.quota() for s in sources) // blocks_per_shard)))


def place(docs: DataFrame, mix: Mix) -> DataFrame:
    """Each row of ``docs`` with ``source_size``, ``target`` and ``placements``.

    ``placements`` has one (shard, order) for each time that the mix takes the
    row: none, one or two. Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    mixture = _local(
        spark,
        [asdict(s) | {"no": i} for i, s in enumerate(mix.sources)],
        pa.schema(
            [("no", pa.int32()), ("name", pa.string()), ("size", pa.int64()), ("target", pa.float64())]
            + [(c, pa.int64()) for c in ("blocks", "passes", "last_block", "last_order")]
        ),
    )
    keep = [c for c in docs.columns if c not in ("source_size", "target", "placements")]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(mix.source_col).alias("_source"), _order(mix).alias("_order"))
    rows = rows.join(mixture, F.col("_source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("block", _block("_order", "blocks"))
    partly = "block < last_block OR (block = last_block AND _order <= last_order)"
    rows = rows.withColumn("times", F.expr(f"passes + CAST({partly} AS INT)"))
    # The tree gives each block of each pass a shard; a block's rows find them by source and block.
    shards = (
        shard_blocks(spark, [s.quota() for s in mix.sources], mix.shards, mix.seed)
        .join(mixture.select("no", "blocks"), "no")
        .groupBy("no", F.expr("position % blocks").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.expr("position div blocks").alias("turn"), "shard"))).alias("shards"))
    )
    placed = rows.join(shards, ["no", "block"], "left")
    order = f"xxhash64({mix.seed}L, _order, x.turn)"
    placements = F.expr(
        f"CASE WHEN times > 0 THEN transform(slice(shards, 1, CAST(times AS INT)), x -> struct(x.shard, {order} AS order)) "
        "ELSE CAST(array() AS ARRAY<STRUCT<shard: BIGINT, order: BIGINT>>) END"
    )
    return placed.select("row.*", F.col("size").alias("source_size"), "target", placements.alias("placements"))


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mixed rows, repeats included, each shard in one partition and in its shuffled order.

    Adds the columns ``shard`` and ``shard_order``.
    """
    placed = place(docs, mix).drop("source_size", "target").withColumn("_place", F.explode("placements"))
    columns = [c for c in docs.columns if c in placed.columns and c not in ("shard", "shard_order")]
    mixed = placed.select(*columns, F.col("_place.shard").alias("shard"), F.col("_place.order").alias("shard_order"))
    return mixed.repartition("shard").sortWithinPartitions("shard", "shard_order")


def word_sizes(docs: DataFrame, key: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Key, source and number of words of each document, as a stored table."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select(*key, "source", size.alias("size")), run_folder(docs.sparkSession, "mix-sizes"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all documents by source weight takes each of them, and where it puts them."""
    sized = word_sizes(spark.read.parquet(f"{folder}/documents.parquet"))
    placed = place(sized, plan_mix(sized))
    taken = F.col("size") * F.size("placements")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "placements")
