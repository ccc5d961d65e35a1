"""The enricher as a nightly batch job: one arrival day at a time.

A day's run lands the valid pings that arrived on it, and adds to the lake every pair that they complete, with each
other or with pings of earlier days. So no ping is ever too late, and no pair is found twice.

Both tables are made of additions (see :mod:`fleetlens.sources.additions`), one for each day, so a run that
dies half way leaves nothing behind that counts, and a day that is done isn't done again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.timeutil import MICROS, utc_date
from fleetlens.operators.enrich import enrich_pairs, pair_with_previous
from fleetlens.plans.pipelines import pings_from_messages
from fleetlens.schemas import ENRICHED_PING, RAW_PING
from fleetlens.sources.additions import add_rows, is_done, read_additions

_DAYS = [T.StructField("arrival_day", T.DateType()), T.StructField("event_date", T.DateType())]
PINGS = T.StructType(RAW_PING.fields + _DAYS)
DAILY_LAKE = T.StructType(ENRICHED_PING.fields + _DAYS)


def arrival_days(messages: DataFrame) -> list[date]:
    """The UTC dates on which messages arrived, in order."""
    return [r.day for r in messages.select(utc_date("ingest_time").alias("day")).distinct().orderBy("day").collect()]


def _arrived_on(messages: DataFrame, day: date) -> DataFrame:
    # Bounds on the stored column let the scan skip files and row groups of other days.
    start = (day - date(1970, 1, 1)).days * MICROS["day"]
    low, high = (F.timestamp_micros(F.lit(t)) for t in (start, start + MICROS["day"]))
    return messages.where((F.col("ingest_time") >= low) & (F.col("ingest_time") < high))


def _stamped(rows: DataFrame, day: date) -> DataFrame:
    return rows.withColumns({"arrival_day": F.lit(day), "event_date": utc_date("timestamp")})


def enrich_day(messages: DataFrame, day: date, root: str) -> int:
    """Add the pairs completed by the messages of one arrival day to the lake under ``root``; returns how many.

    Take days in order and one at a time. A day that is done adds nothing. Messages that arrive on a day after its run are left out.
    """
    spark, pings, lake = messages.sparkSession, f"{root}/pings", f"{root}/lake"
    if is_done(spark, lake, str(day)):
        return 0
    if not is_done(spark, pings, str(day)):
        add_rows(_stamped(pings_from_messages(_arrived_on(messages, day)), day), pings, "event_date", str(day))
    landed = read_additions(spark, pings, PINGS)
    new = landed.where(F.col("arrival_day") == F.lit(day))
    # Partners lie one second away, so only the dates around the new pings are read of all earlier ones.
    # The calendar bounds what is broadcast: one row for each date.
    step = F.expr("INTERVAL 1 SECOND")
    dates = new.select(F.explode(F.array(utc_date(F.col("timestamp") - step), utc_date(F.col("timestamp") + step))).alias("event_date"))
    before = landed.where(F.col("arrival_day") < F.lit(day)).join(F.broadcast(dates.distinct()), "event_date", "left_semi")
    pairs = pair_with_previous(new, earlier=new.unionByName(before.select(*new.columns)))
    pairs = pairs.unionByName(pair_with_previous(before, earlier=new))
    return add_rows(_stamped(enrich_pairs(pairs), day), lake, "event_date", str(day))


def read_daily_lake(spark: SparkSession, root: str) -> DataFrame:
    """Enriched pings of all runs so far, with the ``arrival_day`` whose run added them."""
    lake = read_additions(spark, f"{root}/lake", DAILY_LAKE)
    if lake is None:
        lake = spark.createDataFrame([], DAILY_LAKE)
    return lake.select(*ENRICHED_PING.names, "arrival_day")
