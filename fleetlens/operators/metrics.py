"""Fleet metrics over enriched pings.

Every metric here is an aggregation with a map-side partial step, so a
vehicle or a minute that holds a large share of all rows is combined on every
executor before the shuffle and never gathered into one task. Top-1 choices
(fastest vehicle, latest position) are ``min``/``max`` over a struct whose
field order encodes the ranking and its tie-break, which keeps them
aggregations rather than window sorts.

NaN is the greatest double in Spark's ordering and propagates through ``sum``
and ``avg``; the metrics keep that behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import MICROS, bucket_key, time_bucket

TRAILING_MINUTES = 5


def vehicle_totals(enriched: DataFrame) -> DataFrame:
    """Per vehicle: ``total_distance_km`` (sum) and ``avg_speed`` (mean over all rows)."""
    return enriched.groupBy("vehicle_id").agg(
        F.sum("distance_km").alias("total_distance_km"),
        F.avg("speed").alias("avg_speed"),
    )


def total_distance(enriched: DataFrame) -> DataFrame:
    """Per vehicle: sum of ``distance_km``."""
    return enriched.groupBy("vehicle_id").agg(F.sum("distance_km").alias("total_distance_km"))


def avg_speed(enriched: DataFrame) -> DataFrame:
    """Per vehicle: mean ``speed`` over every row, whatever its age."""
    return enriched.groupBy("vehicle_id").agg(F.avg("speed").alias("avg_speed"))


def peak_speed(enriched: DataFrame, grain: str = "minute") -> DataFrame:
    """Per vehicle and UTC bucket: the highest speed."""
    return enriched.groupBy("vehicle_id", time_bucket("timestamp", grain).alias("bucket")).agg(
        F.max("speed").alias("max_speed")
    )


def leader_key(speed: str = "speed", vehicle: str = "vehicle_id") -> Column:
    """Struct whose ascending order puts the fastest row first.

    NaN speeds come first (NaN is the greatest double), then higher speeds,
    then the smaller ``vehicle_id`` by code point. Negation is exact, so the
    speed is recovered bit for bit.
    """
    return F.struct(
        F.when(F.isnan(speed), F.lit(0)).otherwise(F.lit(1)).alias("nan_rank"),
        (-F.col(speed)).alias("neg_speed"),
        F.col(vehicle).alias("vehicle_id"),
    )


def fastest_vehicle(enriched: DataFrame, grain: str = "minute", speed: str = "speed") -> DataFrame:
    """Per UTC bucket: the fastest vehicle and its speed, ties to the smallest id.

    Columns: ``bucket, bucket_key, vehicle_id, max_speed``.
    """
    rows = enriched.select(time_bucket("timestamp", grain).alias("bucket"), "vehicle_id", F.col(speed).alias("speed"))
    if not enriched.isStreaming:
        # Each vehicle's peak first, by hashing: choosing the leader sorts its input, which is then far smaller.
        rows = rows.groupBy("bucket", "vehicle_id").agg(F.max("speed").alias("speed"))
    lead = rows.groupBy("bucket").agg(F.min(leader_key()).alias("lead"))
    return lead.select(
        "bucket",
        bucket_key("bucket").alias("bucket_key"),
        F.col("lead.vehicle_id").alias("vehicle_id"),
        (-F.col("lead.neg_speed")).alias("max_speed"),
    )


def time_bucket_keys(enriched: DataFrame, grain: str = "minute") -> DataFrame:
    """Distinct UTC buckets with the text key the store uses for them."""
    buckets = enriched.select(time_bucket("timestamp", grain).alias("bucket")).distinct()
    return buckets.select("bucket", bucket_key("bucket").alias("bucket_key"))


def latest_position(enriched: DataFrame) -> DataFrame:
    """Per vehicle: the row with the greatest timestamp, ties to greatest latitude, then longitude."""
    last = enriched.groupBy("vehicle_id").agg(
        F.max(F.struct("timestamp", "latitude", "longitude")).alias("last")
    )
    return last.select(
        "vehicle_id",
        F.col("last.timestamp").alias("timestamp"),
        F.col("last.latitude").alias("latitude"),
        F.col("last.longitude").alias("longitude"),
    )


def trailing_avg_speed(enriched: DataFrame, minutes: int = TRAILING_MINUTES) -> DataFrame:
    """Per vehicle: mean speed over rows in ``(t - minutes, t]``, t its latest timestamp.

    Two passes. The first finds each vehicle's latest time. The second keeps
    only rows inside the span with an equi-join on ``(vehicle_id, span
    bucket)``: time is cut into buckets as wide as the span, so the rows that
    can qualify lie in the bucket of ``t`` or the one before. Joining on the
    bucket as well as the vehicle spreads a busy vehicle's rows over many
    shuffle partitions instead of one, and every row outside the two buckets
    is dropped by the join. Callers that decode expensive input should
    materialize ``enriched`` first, since it is read twice.
    """
    width = minutes * MICROS["minute"]
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
    latest = enriched.groupBy("vehicle_id").agg(F.max("timestamp").alias("t_last"))
    last_bucket = F.unix_micros("t_last") - F.pmod(F.unix_micros("t_last"), F.lit(width))
    targets = latest.select(
        F.col("vehicle_id").alias("k_vehicle_id"),
        "t_last",
        F.explode(F.array(last_bucket, last_bucket - F.lit(width))).alias("k_bucket"),
    )
    rows = enriched.select(
        "vehicle_id",
        "timestamp",
        "speed",
        (F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(width))).alias("bucket"),
    )
    joined = rows.join(
        targets,
        (rows["vehicle_id"] == targets["k_vehicle_id"]) & (rows["bucket"] == targets["k_bucket"]),
        "inner",
    )
    in_span = joined.where((F.col("timestamp") > F.col("t_last") - span) & (F.col("timestamp") <= F.col("t_last")))
    return in_span.groupBy("vehicle_id").agg(F.avg("speed").alias("speed_5m_average"))


def vehicle_summary(enriched: DataFrame, minutes: int = TRAILING_MINUTES) -> DataFrame:
    """Per vehicle: ``total_distance_km``, ``avg_speed`` and ``speed_5m_average``."""
    totals = vehicle_totals(enriched)
    trailing = trailing_avg_speed(enriched, minutes)
    return totals.join(trailing, "vehicle_id", "left").select(
        "vehicle_id", "total_distance_km", "avg_speed", "speed_5m_average"
    )


__all__ = [
    "avg_speed",
    "fastest_vehicle",
    "latest_position",
    "leader_key",
    "peak_speed",
    "time_bucket_keys",
    "total_distance",
    "trailing_avg_speed",
    "vehicle_summary",
    "vehicle_totals",
]
