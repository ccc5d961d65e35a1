"""End-to-end compositions of the operators, independent of where data lives.

These are the two halves of the system as DataFrame functions:

* the enricher: raw messages -> valid pings -> pairs -> enriched pings;
* the consumer: enriched pings -> the keyed store's records.

They accept batch or streaming DataFrames where Spark allows the operators
involved; the streaming jobs in :mod:`fleetlens.streaming` reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.functions.codec import decode_enriched, decode_raw, encode_messages
from fleetlens.operators import metrics, proximity
from fleetlens.operators.enrich import enrich_pings, valid_enriched, valid_pings
from fleetlens.schemas import DB_BUCKETS, DB_LOCATIONS, DB_VEHICLES, ENRICHED_FIELDS, RAW_FIELDS
from fleetlens.sources.store import records


def pings_from_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Raw messages to valid typed pings (incomplete pings dropped)."""
    return valid_pings(decode_raw(messages, keep=keep))


def enriched_from_messages(messages: DataFrame, step_seconds: int = 1) -> DataFrame:
    """The enricher in batch: raw messages to enriched pings."""
    return enrich_pings(pings_from_messages(messages), step_seconds)


def enriched_from_topic(messages: DataFrame) -> DataFrame:
    """Enriched-topic messages to valid enriched pings (all six fields present)."""
    return valid_enriched(decode_enriched(messages, keep=()))


def raw_messages(pings: DataFrame) -> DataFrame:
    """Typed raw pings to keyed messages for the raw topic."""
    return encode_messages(pings, RAW_FIELDS)


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Enriched pings to keyed messages for the enriched topic."""
    return encode_messages(enriched, ENRICHED_FIELDS)


def vehicle_records(enriched: DataFrame) -> DataFrame:
    """Namespace 0: ``total_distance_km`` and ``speed_5m_average`` per vehicle.

    The store's ``speed_5m_average`` holds the mean over all of a vehicle's
    rows, which is what the consumer has always written under that name.
    """
    totals = metrics.vehicle_totals(enriched)
    return records(
        DB_VEHICLES,
        "vehicle_id",
        {"total_distance_km": "total_distance_km", "speed_5m_average": "avg_speed"},
        totals,
    )


def bucket_records(enriched: DataFrame, grain: str = "minute") -> DataFrame:
    """Namespace 1: the fastest vehicle and its speed per bucket key."""
    lead = metrics.fastest_vehicle(enriched, grain)
    return records(DB_BUCKETS, "bucket_key", {"vehicle_id": "vehicle_id", "max_speed": "max_speed"}, lead)


def location_records(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    """Namespace 2: ``vehicles_count`` per location, from last known positions."""
    counts = proximity.location_counts(metrics.latest_position(enriched), locations)
    return records(DB_LOCATIONS, "location", {"vehicles_count": "vehicles_count"}, counts)


def store_records(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    """All four metrics as keyed-store records."""
    return (
        vehicle_records(enriched)
        .unionByName(bucket_records(enriched))
        .unionByName(location_records(enriched, locations))
    )
