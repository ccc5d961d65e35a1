"""Streaming jobs over landed-topic folders, run until the available input is processed.

Each job reads a topic folder as a stream (one micro-batch per
``files_per_batch`` files, oldest first), keeps its checkpoints and outputs
under ``root``, processes what is available (``availableNow``), and returns
its result read back as a batch DataFrame. Calling a job again with the same
``root`` after more files have landed resumes from the checkpoints: offsets,
aggregation and join state are restored and replayed batches do not write
twice. For a long-running deployment, use the ``start_*`` functions in
:mod:`fleetlens.streaming.enricher` and :mod:`fleetlens.streaming.consumer`
without ``available_now`` and await ``spark.streams.awaitAnyTermination()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.codec import decode_enriched, decode_raw
from fleetlens.functions.timeutil import parse_bucket_key
from fleetlens.operators import metrics, proximity
from fleetlens.operators.enrich import enrich_pings, valid_enriched
from fleetlens.plans.pipelines import enriched_from_topic, pings_from_messages
from fleetlens.schemas import ARRIVAL_ORDER, RAW_FIELDS
from fleetlens.session import materialize, run_folder
from fleetlens.sources.messages import read_landed, read_locations, stream_landed
from fleetlens.sources.store import ExternalStore, KeyedStore
from fleetlens.streaming import consumer, enricher
from fleetlens.streaming.alerts import place_alerts, position_changes
from fleetlens.streaming.own_clock import own_clock_stream
from fleetlens.streaming.sinks import UpsertLog
from fleetlens.streaming.state import trailing_avg_speed_stream


def _enriched(spark: SparkSession, topic: str, files_per_batch: int | None) -> DataFrame:
    return enriched_from_topic(stream_landed(spark, topic, files_per_batch))


def _typed_enriched(spark: SparkSession, topic: str, root: str, files_per_batch: int | None) -> DataFrame:
    """Land the topic's valid enriched pings once as a typed table, and stream that table.

    Jobs that run several queries over the same topic read this instead of
    each decoding the JSON: the landing is a file sink (exactly once) in the
    lake's layout.
    """
    typed = f"{root}/typed"
    landing = enricher.start_lake_sink(
        _enriched(spark, topic, files_per_batch), typed, f"{root}/checkpoints/typed", available_now=True
    )
    landing.awaitTermination()
    return enricher.stream_lake(spark, typed)


def _run_to_log(df: DataFrame, mode: str, root: str, name: str, keys: list[str]) -> UpsertLog:
    log = UpsertLog(df.sparkSession, f"{root}/{name}", keys)
    consumer.start_all([(name, df, log.writer(), mode)], f"{root}/checkpoints", available_now=True)
    return log


# ---- enricher --------------------------------------------------------------------------


def enrich_stream_job(spark: SparkSession, raw_topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Pair the raw topic under a 10 s watermark into the lake and publish it to the enriched topic."""
    raw = stream_landed(spark, raw_topic, files_per_batch)
    enricher.run_enricher(raw, f"{root}/lake", f"{root}/enriched_topic", f"{root}/checkpoints")
    return enricher.read_lake(spark, f"{root}/lake")


def enriched_sinks_job(spark: SparkSession, raw_topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Run the enricher, and return what each of its sinks holds: ``sink`` is "lake" or "topic", then the six fields."""
    lake = enrich_stream_job(spark, raw_topic, root, files_per_batch)
    messages = spark.read.schema("msg_key binary, msg_value binary").parquet(f"{root}/enriched_topic")
    published = decode_enriched(messages, keep=())
    return lake.select(F.lit("lake").alias("sink"), "*").unionByName(published.select(F.lit("topic").alias("sink"), "*"))


def enrich_own_clock_job(spark: SparkSession, raw_topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """The enricher with lateness judged by each vehicle's own clock, into the lake and the enriched topic."""
    enriched = own_clock_stream(stream_landed(spark, raw_topic, files_per_batch))
    enricher.run_sinks(enriched, f"{root}/lake", f"{root}/enriched_topic", f"{root}/checkpoints")
    return enricher.read_lake(spark, f"{root}/lake")


def lake_repair_job(spark: SparkSession, raw_topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Run the enricher, then add the pairs that its lake lacks, found by a batch run over the same messages."""
    enrich_stream_job(spark, raw_topic, root, files_per_batch)
    pings = materialize(pings_from_messages(read_landed(spark, raw_topic)), f"{run_folder(spark, 'lake-repair')}/pings")
    enricher.repair_lake(enrich_pings(pings), f"{root}/lake")
    return enricher.read_lake(spark, f"{root}/lake")


def fleet_live_job(
    spark: SparkSession, raw_topic: str, locations_path: str, root: str, connect, files_per_batch: int = 1
) -> None:
    """The whole system: raw topic to lake and enriched topic, and from that topic all four metrics into an external store.

    ``connect(db)`` opens a client of the store on an executor, see :func:`fleetlens.sources.store.push_to_external`.
    """
    raw = stream_landed(spark, raw_topic, files_per_batch)
    enricher.run_enricher(raw, f"{root}/lake", f"{root}/enriched_topic", f"{root}/checkpoints")
    consumer.start_store_metrics(
        _typed_enriched(spark, f"{root}/enriched_topic", root, None),
        read_locations(spark, locations_path),
        ExternalStore(connect),
        f"{root}/checkpoints/metrics",
        available_now=True,
    )


def stream_decode_raw_job(spark: SparkSession, raw_topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Land the raw topic as a typed ping table, each message exactly once (file sink)."""
    typed = decode_raw(stream_landed(spark, raw_topic, files_per_batch))
    q = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/typed_pings")
        .option("checkpointLocation", f"{root}/checkpoints/typed_pings")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/typed_pings").select("topic_partition", "msg_offset", *RAW_FIELDS)


# ---- consumer ---------------------------------------------------------------------------


def metrics_stream_job(
    spark: SparkSession, enriched_topic: str, locations_path: str, root: str, files_per_batch: int = 1
) -> DataFrame:
    """The four store metrics from the enriched topic, into the keyed store at ``root/store``.

    The topic is decoded once: valid enriched pings land as a typed table
    (the lake's layout, a file sink, so exactly once), and the four metric
    queries stream from that table instead of each parsing the JSON again.
    """
    store = KeyedStore(spark, f"{root}/store")
    consumer.start_store_metrics(
        _typed_enriched(spark, enriched_topic, root, files_per_batch),
        read_locations(spark, locations_path),
        store,
        f"{root}/checkpoints",
        available_now=True,
    )
    return store.read()


def lake_metrics_stream_job(
    spark: SparkSession, raw_topic: str, locations_path: str, root: str, files_per_batch: int = 1
) -> DataFrame:
    """Enricher into the lake, then every store metric streamed from the lake: one pairing feeds all."""
    raw = stream_landed(spark, raw_topic, files_per_batch)
    enricher.run_enricher(raw, f"{root}/lake", f"{root}/enriched_topic", f"{root}/checkpoints")
    store = KeyedStore(spark, f"{root}/store")
    consumer.start_store_metrics(
        enricher.stream_lake(spark, f"{root}/lake"),
        read_locations(spark, locations_path),
        store,
        f"{root}/checkpoints/metrics",
        available_now=True,
    )
    return store.read()


def stream_total_distance_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running total distance per vehicle; every vehicle is emitted each batch (complete mode)."""
    df = consumer.running_totals(_enriched(spark, topic, files_per_batch))
    return _run_to_log(df, "complete", root, "total_distance", ["vehicle_id"]).read()


def stream_avg_speed_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running all-time mean speed per vehicle; only changed vehicles are emitted (update mode)."""
    df = consumer.running_avg_speed(_enriched(spark, topic, files_per_batch))
    return _run_to_log(df, "update", root, "avg_speed", ["vehicle_id"]).read()


def stream_trailing_avg_speed_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Trailing five-minute mean speed per vehicle from per-vehicle stream state."""
    df = trailing_avg_speed_stream(_enriched(spark, topic, files_per_batch))
    return _run_to_log(df, "update", root, "trailing_avg_speed", ["vehicle_id"]).read()


def stream_peak_speed_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running peak speed per vehicle and UTC minute (no row dropped as late)."""
    df = consumer.running_peak_speed(_enriched(spark, topic, files_per_batch))
    out = _run_to_log(df, "update", root, "peak_speed", ["vehicle_id", "bucket"]).read()
    return out.select("vehicle_id", "bucket", "max_speed")


def stream_peak_speed_watermarked_job(
    spark: SparkSession, topic: str, root: str, files_per_batch: int = 1, delay: str = "5 minutes"
) -> DataFrame:
    """Peak speed per vehicle and minute, finalized by a watermark; late rows dropped, state bounded."""
    df = consumer.windowed_peak_speed(_enriched(spark, topic, files_per_batch), delay)
    q = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/peak_speed_final")
        .option("checkpointLocation", f"{root}/checkpoints/peak_speed_final")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/peak_speed_final")


def stream_latest_position_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running last known position per vehicle."""
    df = consumer.running_positions(_enriched(spark, topic, files_per_batch))
    out = _run_to_log(df, "update", root, "latest_position", ["vehicle_id"]).read()
    return out.select("vehicle_id", "timestamp", "latitude", "longitude")


def stream_fastest_vehicle_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running fastest vehicle per UTC minute, written to store namespace 1."""
    store = KeyedStore(spark, f"{root}/store")
    plan = [p for p in consumer.store_metrics_plan(_enriched(spark, topic, files_per_batch), None, store)
            if p[0] == "fastest_vehicle"]
    consumer.start_all(plan, f"{root}/checkpoints", available_now=True)
    rows = store.read().where(F.col("db") == 1)
    wide = rows.groupBy("hash_key").agg(
        F.max(F.when(F.col("field") == "vehicle_id", F.col("value_text"))).alias("vehicle_id"),
        F.max(F.when(F.col("field") == "max_speed", F.col("value_num"))).alias("max_speed"),
    )
    return wide.select(
        parse_bucket_key("hash_key").alias("bucket"), F.col("hash_key").alias("bucket_key"), "vehicle_id", "max_speed"
    )


def stream_location_counts_job(
    spark: SparkSession, topic: str, locations_path: str, root: str, files_per_batch: int = 1
) -> DataFrame:
    """Vehicles near each named place from last known positions across batches, in store namespace 2."""
    store = KeyedStore(spark, f"{root}/store")
    locations = read_locations(spark, locations_path)
    plan = [p for p in consumer.store_metrics_plan(_enriched(spark, topic, files_per_batch), locations, store)
            if p[0] == "location_counts"]
    consumer.start_all(plan, f"{root}/checkpoints", available_now=True)
    rows = store.read().where((F.col("db") == 2) & (F.col("field") == "vehicles_count"))
    return rows.select(F.col("hash_key").alias("location"), F.col("value_num").cast("long").alias("vehicles_count"))


def location_alerts_job(
    spark: SparkSession, topic: str, locations_path: str, root: str, files_per_batch: int = 1
) -> DataFrame:
    """An alert each time a vehicle enters or leaves a named place; a replayed batch writes its alerts over."""
    rows = valid_enriched(decode_enriched(stream_landed(spark, topic, files_per_batch), keep=ARRIVAL_ORDER))
    places = proximity.CircleIndex(read_locations(spark, locations_path), keep=True)
    log = UpsertLog(spark, f"{root}/alerts", ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(place_alerts(batch, places), batch_id)

    consumer.start_all([("alerts", position_changes(rows), write, "append")], f"{root}/checkpoints", available_now=True)
    return spark.read.option("basePath", log.root).parquet(log.root).drop("batch_id")


def stream_vehicle_summary_job(spark: SparkSession, topic: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """One store record per vehicle, three fields from three writers."""
    store = KeyedStore(spark, f"{root}/store")
    plan = consumer.vehicle_summary_plan(_typed_enriched(spark, topic, root, files_per_batch), store)
    consumer.start_all(plan, f"{root}/checkpoints", available_now=True)
    rows = store.read().where(F.col("db") == 0)

    def field(name: str):
        return F.max(F.when(F.col("field") == name, F.col("value_num"))).alias(name)

    return rows.groupBy(F.col("hash_key").alias("vehicle_id")).agg(
        field("total_distance_km"), field("avg_speed"), field("speed_5m_average")
    )


def stream_batch_radius_job(
    spark: SparkSession,
    topic: str,
    root: str,
    files_per_batch: int = 1,
    name: str = "Paris",
    latitude: float = 48.8566,
    longitude: float = 2.3522,
    radius_km: float = 2.0,
) -> DataFrame:
    """Per micro-batch: vehicles whose latest position in that batch is near one point.

    A vehicle silent in a batch is not counted in it. Output per batch:
    ``batch_id, location, vehicles_count``.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return proximity.radius_count(metrics.latest_position(batch), name, latitude, longitude, radius_km)

    log = UpsertLog(spark, f"{root}/batch_radius", ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(count_batch(batch, batch_id), batch_id)

    consumer.start_all([("batch_radius", _enriched(spark, topic, files_per_batch), write, "append")],
                       f"{root}/checkpoints", available_now=True)
    return spark.read.option("basePath", log.root).parquet(log.root).select(
        F.col("batch_id").cast("long").alias("batch_id"), "location", "vehicles_count"
    )
