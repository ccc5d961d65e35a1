"""Message topics as tables and streams.

A topic is read either from a broker (Kafka) or from its landed copy, a folder
of Parquet files with ``msg_offset, topic_partition, msg_key, msg_value,
ingest_time``. Both give the same columns, so every job downstream is the
same. The Kafka path needs the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import LANDED_MESSAGE, LOCATION

MESSAGE_COLUMNS = [f.name for f in LANDED_MESSAGE.fields]


SCAN_PARTITIONS = "fleetlens.scanPartitions"


def read_landed(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A landed topic as a batch DataFrame.

    A topic of a few large files that can't be split is read by few tasks.
    For such a topic, ``partitions`` (or the session's setting ``fleetlens.scanPartitions``) deals its
    messages out to that many tasks before they are decoded. By default they stay where they are read.
    """
    df = spark.read.schema(LANDED_MESSAGE).parquet(path)
    partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def stream_landed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder as a stream: each new file is new messages.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch so that state and shuffle sizes stay bounded per batch.
    """
    reader = spark.readStream.schema(LANDED_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("ingest_time"),
    )


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream with the landed-message columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return _from_kafka(reader.load())


def read_kafka(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """A Kafka topic's retained messages as a batch DataFrame."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return _from_kafka(df)


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write keyed messages (``msg_key, msg_value``) to a message folder."""
    messages.select("msg_key", "msg_value").write.mode(mode).parquet(path)


def write_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish keyed messages to a Kafka topic (at least once)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The named places table."""
    return spark.read.schema(LOCATION).parquet(path)
