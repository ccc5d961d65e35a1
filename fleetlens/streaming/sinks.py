"""Idempotent micro-batch sinks.

Structured Streaming replays a micro-batch whose commit did not reach the
checkpoint. Every sink here writes a batch to a folder named by its batch id
and overwrites it on replay, so a replay leaves the output unchanged, and
readers take the latest row per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


class UpsertLog:
    """Rows keyed by ``keys``, written per micro-batch; :meth:`read` gives the latest row per key.

    Fits both update mode (only changed keys each batch) and complete mode
    (every key each batch): either way the newest batch that mentioned a key
    holds its current value.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={int(batch_id)}")

    def read(self, columns: list[str] | None = None) -> DataFrame:
        if not _exists(self.spark, self.root):
            raise FileNotFoundError(f"nothing written yet under {self.root}")
        log = self.spark.read.option("basePath", self.root).parquet(self.root)
        values = [c for c in (columns or log.columns) if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id").cast("long")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def writer(self):
        """A ``foreachBatch`` function that writes each batch here."""
        def _write(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, batch_id)
        return _write
