"""Trips of vehicles, and their visits to named places, from enriched pings.

Neither gathers a vehicle's rows in one task. Trips first combine all pings of
five minutes, which can't hold a gap of more than five. Visits find each
position's successor within hours, and then look only at moments where a
vehicle crosses the edge of a circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import MICROS, time_bucket
from fleetlens.operators.proximity import points_in_circles

GAP_MINUTES = 5


def vehicle_trips(enriched: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per vehicle and trip: ``started_at, ended_at, pings, distance_km, max_speed``.

    A silence of more than ``gap_minutes`` ends a trip. Repeated rows each count.
    """
    gap = gap_minutes * MICROS["minute"]
    totals = [F.sum("distance_km").alias("distance_km"), F.max("max_speed").alias("max_speed")]
    spans = enriched.withColumnRenamed("speed", "max_speed").groupBy(
        "vehicle_id", F.floor(F.unix_micros("timestamp") / F.lit(gap)).alias("span")
    )
    spans = spans.agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("pings"), *totals
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("span")
    silence = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    spans = spans.withColumn("starts", F.when(silence <= gap, 0).otherwise(1))
    trips = spans.withColumn("trip", F.sum("starts").over(in_order)).groupBy("vehicle_id", "trip")
    return trips.agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("pings").alias("pings"), *totals
    ).drop("trip")


def positions(enriched: DataFrame) -> DataFrame:
    """One position per vehicle and timestamp: the greatest latitude, then longitude."""
    best = enriched.groupBy("vehicle_id", "timestamp").agg(F.max(F.struct("latitude", "longitude")).alias("at"))
    return best.select("vehicle_id", "timestamp", "at.latitude", "at.longitude")


def with_next_time(track: DataFrame) -> DataFrame:
    """Adds ``next``, the time of the vehicle's next position, null for its last one."""
    track = track.withColumn("hour", time_bucket("timestamp", "hour"))
    hours = track.groupBy("vehicle_id", "hour").agg(F.min("timestamp").alias("first"))
    later = F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("hour"))
    hours = hours.select("vehicle_id", "hour", later.alias("later"))
    following = F.lead("timestamp").over(Window.partitionBy("vehicle_id", "hour").orderBy("timestamp"))
    track = track.join(hours, ["vehicle_id", "hour"])
    return track.withColumn("next", F.coalesce(following, "later")).drop("hour", "later")


def location_visits(track: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location, vehicle and visit: ``arrived_at``, and ``departed_at``, null while the vehicle is still there.

    ``track`` comes from :func:`positions` and is read twice. A visit lasts from the first position
    inside the circle to the next one outside, however long the vehicle is silent between them.
    """
    inside = points_in_circles(with_next_time(track), locations)
    # A position inside marks its own moment as "here" and the next one as "from here".
    marks = F.array(
        F.struct(F.col("timestamp").alias("moment"), F.lit(True).alias("here")),
        F.struct(F.col("next").alias("moment"), F.lit(False).alias("here")),
    )
    marks = inside.select("location", "vehicle_id", F.inline(marks)).where("moment IS NOT NULL")
    moments = marks.groupBy("location", "vehicle_id", "moment").agg(
        F.max("here").alias("here"), F.min("here").alias("arrives")
    )
    crossings = moments.where("arrives OR NOT here")
    after = F.lead("moment").over(Window.partitionBy("location", "vehicle_id").orderBy("moment"))
    visits = crossings.withColumn("departed_at", after).where("arrives")
    return visits.select("location", "vehicle_id", F.col("moment").alias("arrived_at"), "departed_at")


def trip_flows(enriched: DataFrame, trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips between each two named locations: their number, ``mean_minutes`` and ``mean_distance_km``.

    ``trips`` are those of :func:`vehicle_trips` over ``enriched``. A trip counts for every pair of a
    location around its first position and one around its last; without either it isn't counted.
    """
    ends = F.array(
        F.struct(F.col("started_at").alias("timestamp"), F.lit(True).alias("starts")),
        F.struct(F.col("ended_at").alias("timestamp"), F.lit(False).alias("starts")),
    )
    ends = trips.select("vehicle_id", "started_at", "ended_at", "distance_km", F.inline(ends))
    # Only the rows at the ends of trips need a position.
    at_ends = enriched.join(ends.select("vehicle_id", "timestamp"), ["vehicle_id", "timestamp"], "left_semi")
    inside = points_in_circles(ends.join(positions(at_ends), ["vehicle_id", "timestamp"]), locations)
    # The lists hold the circles around one position.
    both = inside.groupBy("vehicle_id", "started_at", "ended_at", "distance_km").agg(
        F.collect_list(F.when(F.col("starts"), F.col("location"))).alias("origins"),
        F.collect_list(F.when(~F.col("starts"), F.col("location"))).alias("targets"),
    )
    both = both.withColumn("from_location", F.explode("origins")).withColumn("to_location", F.explode("targets"))
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(MICROS["minute"])
    return both.groupBy("from_location", "to_location").agg(
        F.count("*").alias("trips"), F.avg(minutes).alias("mean_minutes"), F.avg("distance_km").alias("mean_distance_km")
    )
