"""Which vehicles lie inside which circles: a grid equi-join, then the exact test.

A circle (centre, ``radius_km``) is covered by a few cells of a lat/lon grid
at the coarsest level where its bounding box spans at most a couple of cells.
Each point is placed in its one cell at every level. Joining on
``(level, lat_cell, lon_cell)`` yields every point that can be inside each
circle, and the haversine test then keeps exactly those strictly inside.
Nothing compares all points with all circles.

The circle side is small (a few cells per named place). It is broadcast
after its rows and the length of their names are checked; beyond these limits
both sides are shuffled on the cell key and adaptive execution splits a cell
that holds a large share of the points.

Points are normalised before they are placed, so that dirty input still finds
its cell: latitudes past a pole are reflected the way the haversine formula
treats them, and longitudes are wrapped into [-180, 180). Non-finite
coordinates cannot be inside any circle and are not placed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_KM, haversine_km

# Grid levels as cell sizes in degrees; each divides 180 and 360 evenly.
LEVELS = (0.01, 0.1, 1.0, 10.0, 90.0)

# Broadcast the circle cells when there are at most this many, with names of at most so many bytes in all.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_NAME_BYTES = 32 << 20


def finite(c):
    """Condition: neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def _normalised(lat, lon):
    """Latitude reflected past a pole and longitude shifted to match; the same 3-D point."""
    lat_r = F.radians(lat)
    lat_n = F.degrees(F.asin(F.sin(lat_r)))
    lon_n = lon + F.when(F.cos(lat_r) < 0, F.lit(180.0)).otherwise(F.lit(0.0))
    return lat_n, lon_n


def _lon_offset(level):
    # Cells are numbered from -180 degrees; 180 / level is a whole number.
    return F.round(F.lit(180.0) / level).cast("long")


def circle_cells(circles: DataFrame, levels=LEVELS) -> DataFrame:
    """One row per (circle, covering cell): ``location, c_lat, c_lon, radius_km, level, lat_cell, lon_cell``.

    A circle with a null or non-finite centre, or a null, zero or negative
    radius, contains nothing and gets no cell. A NaN radius compares greater
    than every distance, so such a circle covers the whole globe.
    """
    r = F.col("radius_km")
    usable = finite(F.col("c_lat")) & finite(F.col("c_lon")) & r.isNotNull() & (F.isnan(r) | (r > 0))
    lat, lon = _normalised(F.col("c_lat"), F.col("c_lon"))
    ang = r / F.lit(EARTH_RADIUS_KM)  # angular radius, radians
    everywhere = F.isnan(r) | (ang >= F.lit(math.pi))
    dlat = F.when(everywhere, F.lit(180.0)).otherwise(F.degrees(ang))
    # The cap reaches a pole (or everywhere): cover every longitude.
    whole_lon = everywhere | (ang >= F.lit(math.pi / 2) - F.radians(F.abs(lat)))
    dlon = F.when(whole_lon, F.lit(360.0)).otherwise(F.degrees(F.asin(F.sin(ang) / F.cos(F.radians(lat)))))
    extent = F.greatest(dlat, dlon)
    # The finest level whose cells are at least as large as the circle's extent.
    level = F.lit(levels[-1])
    for size in reversed(levels[:-1]):
        level = F.when(extent <= F.lit(size), F.lit(size)).otherwise(level)
    base = (
        circles.where(usable)
        .withColumn("_lat", lat)
        .withColumn("_lon", lon)
        .withColumn("_dlat", dlat)
        .withColumn("_dlon", dlon)
        .withColumn("_whole_lon", whole_lon)
        .withColumn("level", level)
    )
    size = F.col("level")
    n_lon = F.round(F.lit(360.0) / size).cast("long")
    lat_lo = F.floor(F.greatest(F.col("_lat") - F.col("_dlat"), F.lit(-90.0)) / size) - 1
    lat_hi = F.floor(F.least(F.col("_lat") + F.col("_dlat"), F.lit(90.0)) / size) + 1
    lon_lo = F.floor((F.col("_lon") - F.col("_dlon")) / size) - 1
    lon_hi = F.floor((F.col("_lon") + F.col("_dlon")) / size) + 1
    lon_cells = F.when(
        F.col("_whole_lon"),
        F.sequence(F.lit(0).cast("long"), n_lon - 1),
    ).otherwise(
        F.array_distinct(
            F.transform(
                F.sequence(lon_lo.cast("long"), lon_hi.cast("long")),
                lambda c: F.pmod(c + _lon_offset(size), n_lon),
            )
        )
    )
    return (
        base.withColumn("lat_cell", F.explode(F.sequence(lat_lo.cast("long"), lat_hi.cast("long"))))
        .withColumn("lon_cell", F.explode(lon_cells))
        .drop("_lat", "_lon", "_dlat", "_dlon", "_whole_lon")
    )


def point_cells(points: DataFrame, levels=LEVELS) -> DataFrame:
    """Each point with finite coordinates, once per grid level, with its cell."""
    lat_n, lon_n = _normalised(F.col("latitude"), F.col("longitude"))
    placeable = finite(F.col("latitude")) & finite(F.col("longitude"))
    lv = F.explode(F.array(*[F.lit(x) for x in levels])).alias("level")
    placed = points.where(placeable).select("*", lat_n.alias("_lat_n"), lon_n.alias("_lon_n"), lv)
    size = F.col("level")
    n_lon = F.round(F.lit(360.0) / size).cast("long")
    top = F.round(F.lit(90.0) / size).cast("long") - 1
    return placed.select(
        *points.columns,
        "level",
        F.least(F.floor(F.col("_lat_n") / size), top).alias("lat_cell"),
        F.pmod(F.floor(F.col("_lon_n") / size) + _lon_offset(size), n_lon).alias("lon_cell"),
    )


class CircleIndex:
    """Named circles laid out on the grid once, for joining many point sets.

    The cells are counted once, against ``max_broadcast_rows`` and
    :data:`MAX_BROADCAST_NAME_BYTES`, to decide between a broadcast and a shuffled join. With ``keep=True`` they are also
    cached, so a stream that counts positions every micro-batch does not lay
    them out again.
    """

    def __init__(
        self, circles: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, levels=LEVELS, keep: bool = False
    ):
        circ = circles.select(
            "location",
            F.col("latitude").alias("c_lat"),
            F.col("longitude").alias("c_lon"),
            "radius_km",
        )
        self.levels = levels
        self.cells = circle_cells(circ, levels)
        if keep:
            self.cells = self.cells.cache()
        size = self.cells.limit(max_broadcast_rows + 1).agg(F.count("*"), F.sum(F.octet_length("location"))).first()
        self.broadcast = size[0] <= max_broadcast_rows and (size[1] or 0) <= MAX_BROADCAST_NAME_BYTES

    def points_inside(self, points: DataFrame) -> DataFrame:
        """Pairs (circle, point) with the point strictly inside the circle.

        ``points`` needs ``latitude, longitude`` (other columns are carried).
        Output: the point's columns, ``location`` and ``distance_km_from_centre``.
        """
        right = F.broadcast(self.cells) if self.broadcast else self.cells
        pts = point_cells(points, self.levels)
        joined = pts.join(right, ["level", "lat_cell", "lon_cell"], "inner")
        dist = haversine_km("latitude", "longitude", "c_lat", "c_lon")
        return (
            joined.select(*points.columns, "location", "radius_km", dist.alias("distance_km_from_centre"))
            .where(F.col("distance_km_from_centre") < F.col("radius_km"))
            .drop("radius_km")
        )


def points_in_circles(
    points: DataFrame,
    circles: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    levels=LEVELS,
) -> DataFrame:
    """Pairs (circle, point) with the point strictly inside the circle.

    ``circles`` needs ``location, latitude, longitude, radius_km``; see
    :meth:`CircleIndex.points_inside` for the output.
    """
    return CircleIndex(circles, max_broadcast_rows, levels).points_inside(points)


def location_counts(
    positions: DataFrame, locations: DataFrame, index: CircleIndex | None = None, **kw
) -> DataFrame:
    """Per locations row: how many vehicles' positions lie strictly inside; zeros included.

    ``positions`` has one row per vehicle. Names are kept exactly as stored.
    Pass ``index`` to reuse circles already laid out on the grid.
    """
    index = index or CircleIndex(locations, **kw)
    inside = index.points_inside(positions.select("vehicle_id", "latitude", "longitude"))
    # One position per vehicle and one cell per position and level, so each
    # (location, vehicle) pair appears once: a plain count is a distinct count.
    counts = inside.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (
        locations.select("location")
        .join(counts, "location", "left")
        .select("location", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("vehicles_count"))
    )


def radius_count(
    positions: DataFrame,
    name: str = "Paris",
    latitude: float = 48.8566,
    longitude: float = 2.3522,
    radius_km: float = 2.0,
) -> DataFrame:
    """One row: how many positions lie strictly within ``radius_km`` of one point."""
    dist = haversine_km("latitude", "longitude", F.lit(latitude), F.lit(longitude))
    inside = positions.where(dist < F.lit(radius_km))
    return inside.agg(F.count(F.lit(1)).alias("vehicles_count")).select(
        F.lit(name).alias("location"), "vehicles_count"
    )
