"""The nearest point to each centre, however far away it is.

Positions on the globe become points on a unit sphere in space, where neither poles
nor the antimeridian need care, and straight-line distance puts points in
the same order as distance along the ground. Space is cut into cubes at several levels, and each
cube that holds points keeps the smallest box around them.

Every centre starts with the few cubes of the coarsest level. At each level it drops the
cubes whose box is farther away than the far corner of another, and goes on with the smaller cubes
inside the rest. Only the points of the last cubes left are measured. So a centre meets few points both in a
crowded depot and in the middle of an ocean, and nothing compares all centres with all points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.operators.proximity import finite
from fleetlens.session import materialize, run_folder

# Cubes along each axis are 2 to the power of these; the smallest are about 12 m wide.
LEVELS = (2, 5, 8, 11, 14, 17, 20)
AXES = ("x", "y", "z")

# Boxes are dropped only if they are farther away by more than this part of the Earth's radius (6 mm),
# which is far above the rounding of either distance. Ties are settled by the exact distance.
SLACK = 1e-9


def _in_space(rows: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube at ``level`` that holds the point."""
    places = [F.least(F.floor((F.col(a) + 1) * (1 << level) / 2), F.lit((1 << level) - 1)) for a in AXES]
    return reduce(lambda number, place: number * (1 << level) + place, places)


def _boxes(points: DataFrame) -> DataFrame:
    """Each cube that holds points, with the box around them and the cube of the level above."""
    numbers = [_cube(level) for level in LEVELS]
    above = [F.lit(0).cast("long"), *numbers[:-1]]
    cubes = F.array(*[F.struct(F.lit(n).alias("level"), n_above.alias("above"), cube.alias("cube")) for n, n_above, cube in zip(LEVELS, above, numbers)])
    edges = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    return points.select(*AXES, F.inline(cubes)).groupBy("level", "above", "cube").agg(*edges)


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def nearest(points: DataFrame, centres: DataFrame, id_col: str = "vehicle_id") -> DataFrame:
    """Each row of ``centres`` with the ``id_col`` of the nearest of ``points`` and ``distance_km`` to it.

    Both need ``latitude`` and ``longitude``, in degrees and without a check of their range. Ties go to the
    smallest id. Points without finite coordinates are left out; a centre without them, or without any point to
    choose from, gets nulls. Centres may repeat.
    """
    folder = run_folder(centres.sparkSession, "nearest")
    # Of points in one place only the smallest id can be chosen, and centres in one place choose the same.
    where = finite(F.col("latitude")) & finite(F.col("longitude"))
    points = points.where(where).groupBy("latitude", "longitude").agg(F.min(id_col).alias(id_col))
    points = materialize(_in_space(points), f"{folder}/points")
    boxes = materialize(_boxes(points), f"{folder}/boxes")
    places = centres.where(where).select(F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude")).distinct()
    found = _in_space(places.select("*", F.col("c_latitude").alias("latitude"), F.col("c_longitude").alias("longitude")))
    own = ["c_latitude", "c_longitude", *AXES]
    # The coarsest level has at most 64 cubes, all of which every centre starts with.
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((1 << 3 * LEVELS[0]) - 1).cast("long")))
    found = found.select(*own, first.alias("cube"))
    for level in LEVELS:
        inner = boxes.where(F.col("level") == level).drop("level")
        if level == LEVELS[0]:
            found = found.join(inner.drop("above"), "cube")
        else:
            found = found.withColumnRenamed("cube", "above").join(inner, "above")
        gaps = [F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]
        spans = [F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a)) for a in AXES]
        found = found.select(*own, "cube", _length(gaps).alias("from"), _length(spans).alias("to"))
        best = F.min("to").over(Window.partitionBy("c_latitude", "c_longitude"))
        found = found.withColumn("best", best).where(F.col("from") <= F.col("best") + SLACK).select(*own, "cube")
    measured = found.drop(*AXES).join(points.withColumn("cube", _cube(LEVELS[-1])), "cube")
    distance = haversine_km("latitude", "longitude", "c_latitude", "c_longitude")
    chosen = measured.groupBy("c_latitude", "c_longitude").agg(F.min(F.struct(distance.alias("distance_km"), id_col)).alias("chosen"))
    same = (F.col("latitude") == F.col("c_latitude")) & (F.col("longitude") == F.col("c_longitude"))
    return centres.join(chosen, same, "left").select(*[centres[c] for c in centres.columns], f"chosen.{id_col}", "chosen.distance_km")
