"""The streaming consumer: enriched pings -> keyed store metrics.

Each metric is its own checkpointed streaming query and the only writer of
its store fields:

* ``total_distance``: namespace 0 ``total_distance_km``, a running sum per vehicle;
* ``avg_speed``: namespace 0 ``speed_5m_average`` (the all-time mean, as the
  store has always held it);
* ``fastest_vehicle``: namespace 1 ``vehicle_id`` and ``max_speed`` per minute;
* ``location_counts``: namespace 2 ``vehicles_count`` per named place.

The first three are streaming aggregations in update mode: partial
aggregation before the shuffle, one state row per key, and only changed keys
are written. The fastest vehicle per minute is a single ``min`` over a
ranking struct, so a late row that beats the leader replaces it. Counting
vehicles near places needs every vehicle's last known position, not just the
ones in the batch, so that query keeps positions as aggregation state in
complete mode and counts them against the (size-checked) places on each
batch. No metric drops a row as late.

Store writes go through :class:`fleetlens.sources.store.KeyedStore`, one
folder per writer and batch, overwritten on replay, so a restarted query
neither loses nor double-counts a batch. :class:`fleetlens.sources.store.ExternalStore`
takes its place when an external key-value store is to be kept up to date: there a replay sets
the same fields to the same values.

The metric queries should read typed enriched pings (the lake, or the
enriched topic landed once as a typed table), so that several queries over
one topic do not each parse its JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.timeutil import bucket_key, time_bucket
from fleetlens.operators import metrics, proximity
from fleetlens.schemas import DB_BUCKETS, DB_LOCATIONS, DB_VEHICLES
from fleetlens.sources.store import ExternalStore, KeyedStore, records
from fleetlens.streaming.state import trailing_avg_speed_stream


def running_totals(enriched: DataFrame) -> DataFrame:
    """Per vehicle running distance sum (streaming aggregation)."""
    return metrics.total_distance(enriched)


def running_avg_speed(enriched: DataFrame) -> DataFrame:
    """Per vehicle running mean speed (streaming aggregation)."""
    return metrics.avg_speed(enriched)


def running_peak_speed(enriched: DataFrame) -> DataFrame:
    """Per vehicle and minute running maximum speed (state grows with minutes)."""
    return metrics.peak_speed(enriched, "minute")


def running_leader(enriched: DataFrame, grain: str = "minute") -> DataFrame:
    """Per bucket running leader struct; see :func:`fleetlens.operators.metrics.leader_key`."""
    return enriched.groupBy(time_bucket("timestamp", grain).alias("bucket")).agg(
        F.min(metrics.leader_key()).alias("lead")
    )


def leader_rows(lead: DataFrame) -> DataFrame:
    """Leader structs to ``bucket, bucket_key, vehicle_id, max_speed``."""
    return lead.select(
        "bucket",
        bucket_key("bucket").alias("bucket_key"),
        F.col("lead.vehicle_id").alias("vehicle_id"),
        (-F.col("lead.neg_speed")).alias("max_speed"),
    )


def running_positions(enriched: DataFrame) -> DataFrame:
    """Per vehicle last known position (streaming aggregation; a late row never wins)."""
    return metrics.latest_position(enriched)


def windowed_peak_speed(enriched: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Peak speed per vehicle and minute with bounded state.

    A watermark ``delay`` behind the newest event time finalizes each minute
    window once, in append mode, and evicts its state; rows behind the
    watermark are dropped, so this trades late rows for bounded memory.
    """
    win = enriched.withWatermark("timestamp", delay).groupBy(
        F.window("timestamp", "1 minute").alias("w"), "vehicle_id"
    ).agg(F.max("speed").alias("max_speed"))
    return win.select("vehicle_id", F.col("w.start").alias("bucket"), "max_speed")


def _start(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool, processing_time: str | None):
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_all(
    plan, checkpoint_root: str, available_now: bool, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Start ``(name, frame, batch_fn, mode)`` queries together; with ``available_now`` wait for all."""
    queries = [
        _start(df, fn, f"{checkpoint_root}/{name}", mode, available_now, processing_time)
        for name, df, fn, mode in plan
    ]
    if available_now:
        await_all(queries)
    return queries


def await_all(queries: list[StreamingQuery], seconds: float = 0.5) -> None:
    """Wait until every query has ended. When one fails, the others are stopped and its error is raised."""
    running = list(queries)
    try:
        while running:
            running = [q for q in running if not q.awaitTermination(seconds)]
    finally:
        for q in running:
            q.stop()


def _field_writer(store: KeyedStore | ExternalStore, writer: str, db: int, key: str, fields: dict, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape else batch
        store.write_batch(records(db, key, fields, rows), writer, batch_id)
    return write


def _counts_writer(store: KeyedStore | ExternalStore, locations: DataFrame):
    index = proximity.CircleIndex(locations, keep=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = proximity.location_counts(batch, locations, index)
        store.write_batch(
            records(DB_LOCATIONS, "location", {"vehicles_count": "vehicles_count"}, counts),
            "location_counts", batch_id,
        )
    return write


def store_metrics_plan(enriched: DataFrame, locations: DataFrame | None, store: KeyedStore | ExternalStore) -> list:
    """The store metrics as ``(name, frame, batch_fn, mode)``; location counts only when places are given."""
    plan = [
        ("total_distance", running_totals(enriched),
         _field_writer(store, "total_distance", DB_VEHICLES, "vehicle_id", {"total_distance_km": "total_distance_km"}),
         "update"),
        ("avg_speed", running_avg_speed(enriched),
         _field_writer(store, "avg_speed", DB_VEHICLES, "vehicle_id", {"speed_5m_average": "avg_speed"}),
         "update"),
        ("fastest_vehicle", running_leader(enriched),
         _field_writer(store, "fastest_vehicle", DB_BUCKETS, "bucket_key",
                       {"vehicle_id": "vehicle_id", "max_speed": "max_speed"}, leader_rows),
         "update"),
    ]
    if locations is not None:
        plan.append(("location_counts", running_positions(enriched), _counts_writer(store, locations), "complete"))
    return plan


def vehicle_summary_plan(enriched: DataFrame, store: KeyedStore | ExternalStore) -> list:
    """Three writers of one vehicle record: distance, all-time mean, trailing mean."""
    return [
        ("total_distance", running_totals(enriched),
         _field_writer(store, "total_distance", DB_VEHICLES, "vehicle_id", {"total_distance_km": "total_distance_km"}),
         "update"),
        ("avg_speed", running_avg_speed(enriched),
         _field_writer(store, "avg_speed", DB_VEHICLES, "vehicle_id", {"avg_speed": "avg_speed"}),
         "update"),
        ("trailing_avg_speed", trailing_avg_speed_stream(enriched),
         _field_writer(store, "trailing_avg_speed", DB_VEHICLES, "vehicle_id",
                       {"speed_5m_average": "speed_5m_average"}),
         "update"),
    ]


def start_store_metrics(
    enriched: DataFrame,
    locations: DataFrame,
    store: KeyedStore | ExternalStore,
    checkpoint_root: str,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the four store metrics on one enriched stream, each with its own checkpoint."""
    return start_all(store_metrics_plan(enriched, locations, store), checkpoint_root, available_now)
