"""The whole system as long-running streaming queries: enricher, topic publisher and store metrics.

One pairing query appends to the lake; the enriched topic and every store
metric stream from the lake, so all sinks see the same pairs. Each query has
its own checkpoint under ``checkpoint_root``. :func:`start_pipeline` returns
the started queries; :func:`await_any` blocks until one of them stops, so a
failure in any query surfaces instead of hiding behind the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.store import ExternalStore, KeyedStore
from fleetlens.streaming import consumer, enricher


def start_pipeline(
    raw_messages: DataFrame,
    locations: DataFrame,
    lake_path: str,
    topic_path: str,
    store: KeyedStore | ExternalStore,
    checkpoint_root: str,
    processing_time: str | None = None,
    delay_seconds: int = enricher.WATERMARK_DELAY_SECONDS,
    brokers: str | None = None,
    fmt: str = "parquet",
) -> list[StreamingQuery]:
    """Start the enricher, the enriched-topic publisher and the four store metrics.

    ``topic_path`` is a message folder, or the name of a Kafka topic when ``brokers`` is given. ``fmt`` is the lake's format.
    """
    spark = raw_messages.sparkSession
    lake_q = enricher.start_lake_sink(
        enricher.enriched_stream(raw_messages, delay_seconds), lake_path, f"{checkpoint_root}/lake",
        fmt=fmt, processing_time=processing_time,
    )
    topic_q = enricher.start_topic_sink(
        enricher.stream_lake(spark, lake_path, fmt=fmt), f"{checkpoint_root}/topic", topic_path=topic_path,
        brokers=brokers, topic=topic_path, processing_time=processing_time,
    )
    plan = consumer.store_metrics_plan(enricher.stream_lake(spark, lake_path, fmt=fmt), locations, store)
    metric_qs = consumer.start_all(plan, f"{checkpoint_root}/metrics", available_now=False,
                                   processing_time=processing_time)
    return [lake_q, topic_q, *metric_qs]


def await_any(spark: SparkSession, timeout_seconds: float | None = None) -> None:
    """Block until any active streaming query stops or fails (raises its error)."""
    if timeout_seconds is None:
        spark.streams.awaitAnyTermination()
    else:
        spark.streams.awaitAnyTermination(timeout_seconds)
