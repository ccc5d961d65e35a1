"""Validation, pairing with the previous second, and enrichment (distance, speed).

The pairing is an inner equi-join on ``(vehicle_id, timestamp)`` against the
same pings shifted by one step. Keying on both columns spreads a vehicle that
sends a large share of all messages across every shuffle partition by time,
so a hot vehicle never lands in one task. Only an exact step pairs: a gap or a
microsecond of clock jitter leaves a ping unpaired, and m pings at ``t`` with
n at ``t - step`` give m x n pairs, as the wire format defines.

Streams pair with :func:`pair_stream`, a stream-stream join under an
event-time watermark whose state is evicted as the watermark passes (see
:mod:`fleetlens.streaming.enricher`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km, speed_kmh
from fleetlens.schemas import ENRICHED_FIELDS, RAW_FIELDS

PREFIX = "p_"


def all_present(df: DataFrame, fields: list[str]):
    """Condition: every named field is non-null (NaN counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields])


def valid_pings(decoded: DataFrame) -> DataFrame:
    """Keep pings whose four fields are all non-null; no range check."""
    return decoded.where(all_present(decoded, RAW_FIELDS))


def valid_enriched(decoded: DataFrame) -> DataFrame:
    """Keep enriched pings whose six fields are all non-null."""
    return decoded.where(all_present(decoded, ENRICHED_FIELDS))


def _step(step_seconds: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))


def _pair(pings: DataFrame, earlier: DataFrame, step_seconds: int, watermark: str | None = None) -> DataFrame:
    # The key is a ping's own time on one side and the time one step later on the other.
    cur = pings.select(*RAW_FIELDS, F.col("timestamp").alias("k"))
    prev = earlier.select(
        *[F.col(c).alias(PREFIX + c) for c in RAW_FIELDS], (F.col("timestamp") + _step(step_seconds)).alias(PREFIX + "k")
    )
    if watermark:
        cur, prev = cur.withWatermark("k", watermark), prev.withWatermark(PREFIX + "k", watermark)
    same = (F.col("vehicle_id") == F.col(PREFIX + "vehicle_id")) & (F.col("k") == F.col(PREFIX + "k"))
    return cur.join(prev, same, "inner").drop("k", PREFIX + "k")


def pair_with_previous(pings: DataFrame, step_seconds: int = 1, earlier: DataFrame | None = None) -> DataFrame:
    """Join each ping with every ping of the same vehicle exactly ``step_seconds`` earlier.

    The partners come from ``earlier``, or from ``pings`` themselves by default.

    Output: the later ping's four fields, then the earlier one's with prefix
    ``p_``. Only pairs ever meet in the join: pings that repeat one timestamp,
    as from a device whose clock is stuck, are not compared with each other.
    The input is read once for each side, so pings that are costly to decode should be stored first.
    """
    return _pair(pings, pings if earlier is None else earlier, step_seconds)


def pair_stream(pings: DataFrame, step_seconds: int = 1, delay_seconds: int = 10) -> DataFrame:
    """Pair a stream of valid pings under an event-time watermark ``delay_seconds`` behind the newest ping.

    The watermark is declared on the join key, so join state is dropped by key
    as the watermark passes it. A ping has one row of state on each side. The newest key of the earlier side is the
    newest ping plus one step, and Spark goes by the side that lags, so the watermark trails the newest ping by
    ``delay_seconds``. ``pings`` must not carry a watermark already.

    Both sides read the pings from one exchange, so each micro-batch is read and decoded once. It deals them out as the
    join wants the later side, which therefore needs no further exchange.
    """
    dealt = pings.repartition("vehicle_id", "timestamp")
    return _pair(dealt, dealt, step_seconds, f"{delay_seconds} seconds")


def enrich_pairs(pairs: DataFrame, step_seconds: int = 1) -> DataFrame:
    """Later ping's position and time plus ``distance_km`` and ``speed`` (km/h)."""
    distance = haversine_km("latitude", "longitude", PREFIX + "latitude", PREFIX + "longitude")
    with_distance = pairs.select(*RAW_FIELDS, distance.alias("distance_km"))
    return with_distance.withColumn("speed", speed_kmh("distance_km", step_seconds))


def enrich_pings(pings: DataFrame, step_seconds: int = 1) -> DataFrame:
    """Valid raw pings to enriched pings: pair, then add distance and speed."""
    return enrich_pairs(pair_with_previous(pings, step_seconds), step_seconds)
