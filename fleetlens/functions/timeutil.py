"""Time buckets and their text keys, computed in UTC whatever the session zone.

Buckets are floored with integer arithmetic on epoch microseconds, and keys
are rendered from a UTC wall-clock value, so neither depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

# Text form of a bucket in the keyed store: ISO-8601, no fraction, no offset.
BUCKET_KEY_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, grain: str = "minute") -> Column:
    """Epoch microseconds of ``ts`` floored to ``grain`` (UTC)."""
    step = MICROS[grain]
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(step))


def time_bucket(ts: Column | str, grain: str = "minute") -> Column:
    """``ts`` floored to a UTC ``grain`` ("second", "minute", "hour" or "day")."""
    return F.timestamp_micros(floor_micros(ts, grain))


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(MICROS["day"])).cast("int")
    micros_of_day = us - day.cast("long") * F.lit(MICROS["day"])
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros_of_day, midnight)


def bucket_key(ts: Column | str) -> Column:
    """Store key of a bucket: ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return F.date_format(utc_wallclock(ts), BUCKET_KEY_FORMAT)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, used to partition the lake."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS["day"])).cast("int"))


def parse_bucket_key(key: Column | str) -> Column:
    """Inverse of :func:`bucket_key`; null when the text is not such a key."""
    return F.try_to_timestamp(F.concat(_col(key), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
