"""Batch jobs over a folder of landed tables.

Each job takes a session and the folder that holds the tables
(``ping_messages``, ``enriched_messages``, ``locations``,
``store_snapshot``, each ``<name>.parquet``) and returns its result as a
DataFrame. Jobs whose purpose includes writing a table (the lake, the typed
ping table, a dead-letter table, a message folder, the keyed store) write it
under a fresh run folder in the shared root (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.codec import decode_enriched, decode_raw
from fleetlens.functions.timeutil import parse_bucket_key, utc_date
from fleetlens.operators import journeys, metrics, nearest, proximity, quality
from fleetlens.operators.enrich import enrich_pings, pair_with_previous
from fleetlens.plans import daily, pipelines
from fleetlens.schemas import DB_BUCKETS, DB_LOCATIONS, DB_VEHICLES, ENRICHED_FIELDS, RAW_FIELDS
from fleetlens.session import materialize, run_folder
from fleetlens.sources.messages import read_landed, read_locations, write_messages
from fleetlens.sources.store import KeyedStore, audit_store, compact_writes, read_export, records_from_export


def _messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_landed(spark, f"{folder}/{name}.parquet")


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.enriched_from_topic(_messages(spark, folder, "enriched_messages"))


def _enriched_once(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Valid enriched pings decoded once and kept as a table, for jobs that read them twice."""
    return materialize(_enriched(spark, folder), f"{run_folder(spark, job)}/pings")


def _pings(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return pipelines.pings_from_messages(_messages(spark, folder, "ping_messages"), keep=keep)


def _enriched_from_raw(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Enriched pings from the raw topic. Pairing reads its pings twice, so they are decoded once and kept as a table."""
    return enrich_pings(materialize(_pings(spark, folder), f"{run_folder(spark, job)}/pings"))


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_locations(spark, f"{folder}/locations.parquet")


def write_lake(enriched: DataFrame, path: str) -> DataFrame:
    """Append enriched pings to the lake (partitioned by UTC event date) and read them back."""
    enriched.select(*ENRICHED_FIELDS).withColumn("event_date", utc_date("timestamp")).write.mode(
        "append"
    ).partitionBy("event_date").parquet(path)
    return enriched.sparkSession.read.parquet(path).select(*ENRICHED_FIELDS)


# ---- enriched-topic metrics ---------------------------------------------------------


def total_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total distance per vehicle over the enriched history."""
    return metrics.total_distance(_enriched(spark, folder))


def avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time mean speed per vehicle."""
    return metrics.avg_speed(_enriched(spark, folder))


def trailing_avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per vehicle over the five minutes ending at its latest ping."""
    return metrics.trailing_avg_speed(_enriched_once(spark, folder, "trailing-avg-speed"))


def vehicle_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: total distance, all-time and trailing average speed."""
    return metrics.vehicle_summary(_enriched_once(spark, folder, "vehicle-summary"))


def peak_speed_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest speed per vehicle and UTC minute."""
    return metrics.peak_speed(_enriched(spark, folder), "minute").select("vehicle_id", "bucket", "max_speed")


def fastest_vehicle_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest vehicle per UTC minute with the bucket's store key."""
    return metrics.fastest_vehicle(_enriched(spark, folder), "minute")


def fastest_vehicle_per_second_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest vehicle per whole UTC second."""
    return metrics.fastest_vehicle(_enriched(spark, folder), "second")


def time_bucket_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """UTC minute buckets present in the enriched history, with their store keys."""
    return metrics.time_bucket_keys(_enriched(spark, folder), "minute")


def latest_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last known position per vehicle."""
    return metrics.latest_position(_enriched(spark, folder))


def location_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose last known position lies in each named circle, zeros included."""
    positions = metrics.latest_position(_enriched(spark, folder))
    return proximity.location_counts(positions, _locations(spark, folder))


def location_counts_many_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose last known position lies near each delivery place, zeros included."""
    positions = metrics.latest_position(_enriched(spark, folder))
    return proximity.location_counts(positions, read_locations(spark, f"{folder}/places.parquet"))


def vehicle_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of every vehicle: its times, distance and top speed."""
    return journeys.vehicle_trips(_enriched(spark, folder))


def trip_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between each two named locations, with their mean duration and distance."""
    enriched = _enriched_once(spark, folder, "trip-flows")
    return journeys.trip_flows(enriched, journeys.vehicle_trips(enriched), _locations(spark, folder))


def nearest_vehicles_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each delivery place the vehicle whose last known position is nearest."""
    places = read_locations(spark, f"{folder}/places.parquet")
    found = nearest.nearest(metrics.latest_position(_enriched(spark, folder)), places)
    return found.select("location", "vehicle_id", "distance_km")


def location_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of a vehicle to a named location, with arrival and departure."""
    track = materialize(journeys.positions(_enriched(spark, folder)), f"{run_folder(spark, 'location-visits')}/track")
    return journeys.location_visits(track, _locations(spark, folder))


def within_radius_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles inside each named circle, with their distance from its centre."""
    positions = metrics.latest_position(_enriched(spark, folder)).select("vehicle_id", "latitude", "longitude")
    inside = proximity.points_in_circles(positions, _locations(spark, folder))
    return inside.select("location", "vehicle_id", "distance_km_from_centre")


def radius_count_job(spark: SparkSession, folder: str, **point) -> DataFrame:
    """Vehicles within a radius of one point (defaults: Paris, 2 km)."""
    return proximity.radius_count(metrics.latest_position(_enriched(spark, folder)), **point)


def decode_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched message decoded into its six typed fields, nothing dropped."""
    return decode_enriched(_messages(spark, folder, "enriched_messages"))


# ---- raw-topic jobs -------------------------------------------------------------------


def decode_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw topic as a typed ping table (every row, invalid ones included)."""
    typed = decode_raw(_messages(spark, folder, "ping_messages"))
    out = f"{run_folder(spark, 'typed-pings')}/pings"
    typed.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("topic_partition", "msg_offset", *RAW_FIELDS)


def enrich_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch enricher: the whole landed raw topic into the lake."""
    enriched = _enriched_from_raw(spark, folder, "enrich-backfill")
    return write_lake(enriched, f"{run_folder(spark, 'enrich-backfill')}/lake")


def enrich_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly enricher: the raw topic one arrival day after the other into the lake."""
    messages, root = _messages(spark, folder, "ping_messages"), run_folder(spark, "enrich-daily")
    for day in daily.arrival_days(messages):
        daily.enrich_day(messages, day, root)
    return daily.read_daily_lake(spark, root)


def raw_total_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total distance per vehicle straight from the raw topic."""
    enriched = _enriched_from_raw(spark, folder, "raw-total-distance")
    return metrics.total_distance(enriched)


def ping_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ping with each ping of its vehicle exactly one second earlier."""
    return pair_with_previous(materialize(_pings(spark, folder), f"{run_folder(spark, 'ping-pairs')}/pings"))


def unpaired_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: valid pings and those without a predecessor one second earlier."""
    return quality.unpaired_pings(_pings(spark, folder))


def late_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: valid pings more than ten seconds behind the stream's progress.

    The check reads the pings twice (progress per arrival time, then every
    ping against it), so the three columns it needs are decoded once and kept
    as a table rather than parsing the JSON twice.
    """
    pings = pipelines.pings_from_messages(_messages(spark, folder, "ping_messages"), keep=("ingest_time",))
    slim = materialize(
        pings.select("vehicle_id", "timestamp", "ingest_time"), f"{run_folder(spark, 'late-pings')}/pings"
    )
    return quality.late_pings(slim, 10.0)


def quarantine_rejected_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter table of raw messages that fail validation."""
    rejected = quality.rejected_messages(_messages(spark, folder, "ping_messages"))
    out = f"{run_folder(spark, 'dead-letter')}/rejected"
    rejected.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def publish_raw_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed pings as keyed JSON messages in a raw-topic message folder."""
    msgs = pipelines.raw_messages(_pings(spark, folder))
    out = f"{run_folder(spark, 'raw-topic')}/messages"
    write_messages(msgs, out)
    return spark.read.parquet(out)


def publish_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched pings from the raw topic as keyed JSON messages in an enriched-topic folder."""
    enriched = _enriched_from_raw(spark, folder, "publish-enriched")
    msgs = pipelines.enriched_messages(enriched)
    out = f"{run_folder(spark, 'enriched-topic')}/messages"
    write_messages(msgs, out)
    return spark.read.parquet(out)


# ---- keyed store ----------------------------------------------------------------------


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, f"{folder}/store_snapshot.parquet")


def store_read_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exported store as one typed value per (db, hash_key, field)."""
    return records_from_export(_snapshot(spark, folder))


def _namespace(spark: SparkSession, folder: str, db: int) -> DataFrame:
    snap = _snapshot(spark, folder).where(F.col("db") == db)
    return snap.groupBy("hash_key", "field").agg(F.max("value").alias("value"))


def store_vehicle_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Namespace 0 as one typed record per vehicle, unknown fields kept in a map."""
    known = ["total_distance_km", "speed_5m_average"]
    rows = _namespace(spark, folder, 0)

    def number(field: str):
        return F.max(F.when(F.col("field") == field, F.col("value"))).try_cast("double").alias(field)

    # Fields of one key are few; collect_list skips the nulls of known fields.
    other = F.when(~F.col("field").isin(*known), F.struct("field", "value"))
    return rows.groupBy("hash_key").agg(
        number("total_distance_km"),
        number("speed_5m_average"),
        F.map_from_entries(F.collect_list(other)).alias("other_fields"),
    ).withColumnRenamed("hash_key", "vehicle_id")


def store_bucket_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Namespace 1 as one typed row per minute bucket: fastest vehicle and speed."""
    rows = _namespace(spark, folder, 1)
    pivot = rows.groupBy("hash_key").agg(
        F.max(F.when(F.col("field") == "vehicle_id", F.col("value"))).alias("vehicle_id"),
        F.max(F.when(F.col("field") == "max_speed", F.col("value"))).try_cast("double").alias("max_speed"),
    )
    return pivot.select(
        F.col("hash_key").alias("bucket_key"),
        parse_bucket_key("hash_key").alias("bucket"),
        "vehicle_id",
        "max_speed",
    )


def store_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The store's log of writes folded into a new base version, as read from that version."""
    writes = spark.read.parquet(f"{folder}/store_log.parquet")
    base = compact_writes(writes, f"{run_folder(spark, 'store-compaction')}/base")
    return base.select("db", "hash_key", "field", "value")


def store_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics in the compacted store that are missing, wrong or without any history behind them."""
    truth = pipelines.store_records(_enriched_once(spark, folder, "store-audit"), _locations(spark, folder))
    fields = {
        DB_VEHICLES: ["total_distance_km", "speed_5m_average"],
        DB_BUCKETS: ["vehicle_id", "max_speed"],
        DB_LOCATIONS: ["vehicles_count"],
    }
    return audit_store(store_compaction_job(spark, folder), truth, fields)


def store_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge freshly computed metrics into the exported store; every other field and key is kept."""
    root = run_folder(spark, "store-upsert")
    enriched = materialize(_enriched(spark, folder), f"{root}/pings")
    store = KeyedStore(spark, f"{root}/store")
    store.import_export(_snapshot(spark, folder))
    store.write_batch(pipelines.store_records(enriched, _locations(spark, folder)), writer="metrics", batch_id=0)
    return store.read()


def fleet_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole system in batch: raw topic -> lake -> all four store metrics."""
    root = run_folder(spark, "fleet-end-to-end")
    enriched = _enriched_from_raw(spark, folder, "fleet-end-to-end")
    lake = write_lake(enriched, f"{root}/lake")
    store = KeyedStore(spark, f"{root}/store")
    store.write_batch(pipelines.store_records(lake, _locations(spark, folder)), writer="metrics", batch_id=0)
    return store.read()
