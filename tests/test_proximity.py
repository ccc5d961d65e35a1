"""The grid equi-join finds exactly the points a brute-force distance test finds."""

from __future__ import annotations

import math
import random

import pytest

from fleetlens.operators import proximity
from fleetlens.functions.geo import EARTH_RADIUS_KM
from fleetlens.operators.proximity import circle_cells, points_in_circles


def _haversine(lat1, lon1, lat2, lon2):
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    h = min(h, 1.0)
    return EARTH_RADIUS_KM * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _brute(points, circles):
    out = set()
    for name, clat, clon, r in circles:
        if clat is None or clon is None or r is None:
            continue
        for vid, lat, lon in points:
            if any(isinstance(x, float) and (math.isnan(x) or math.isinf(x)) for x in (lat, lon)):
                continue
            d = _haversine(lat, lon, clat, clon)
            if math.isnan(r) or d < r:
                out.add((name, vid))
    return out


def _cases(seed: int):
    rnd = random.Random(seed)
    circles = [
        ("city", 50.84, 4.35, 3.0),
        ("metro", 50.84, 4.35, 40.0),
        ("antimeridian", 0.0, 179.99, 5.0),
        ("pole", 89.95, 10.0, 20.0),
        ("south", -89.99, 0.0, 5.0),
        ("zero", 50.83, 4.37, 0.0),
        ("null centre", None, None, 1.0),
        ("null radius", 50.86, 4.33, None),
        ("huge", 10.0, 10.0, 30000.0),
        ("dateline west", 10.0, -179.995, 2.0),
        ("  spaced", 50.836755, 4.371888, 0.8),
    ]
    for i in range(30):
        circles.append((f"c{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.choice([0.5, 5.0, 80.0, 900.0])))
    points = []
    for i in range(400):
        c = rnd.choice(circles)
        if c[1] is not None and rnd.random() < 0.7:
            lat = c[1] + rnd.uniform(-0.5, 0.5)
            lon = c[2] + rnd.uniform(-0.5, 0.5)
        else:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        points.append((f"v{i}", lat, lon))
    # Dirty coordinates: past a pole, wrapped longitude, NaN, infinite.
    points += [("pastpole", 92.5, 4.35), ("wrap", 50.84, 364.35), ("nan", float("nan"), 4.35), ("inf", 50.0, float("inf"))]
    return points, circles


@pytest.mark.parametrize("seed,max_broadcast", [(1, 200_000), (2, 200_000), (3, 0)])
def test_grid_join_equals_brute_force(spark, seed, max_broadcast):
    points, circles = _cases(seed)
    pts = spark.createDataFrame(points, "vehicle_id string, latitude double, longitude double")
    circ = spark.createDataFrame(circles, "location string, latitude double, longitude double, radius_km double")
    got = points_in_circles(pts, circ, max_broadcast_rows=max_broadcast).collect()
    assert {(r.location, r.vehicle_id) for r in got} == _brute(points, circles)
    assert len(got) == len({(r.location, r.vehicle_id) for r in got})


def test_nan_radius_covers_every_finite_point(spark):
    pts = spark.createDataFrame([("a", 10.0, 10.0), ("b", -60.0, 170.0)], "vehicle_id string, latitude double, longitude double")
    circ = spark.createDataFrame([("x", 0.0, 0.0, float("nan"))], "location string, latitude double, longitude double, radius_km double")
    assert {r.vehicle_id for r in points_in_circles(pts, circ).collect()} == {"a", "b"}


def test_cells_per_circle_stay_few(spark):
    circ = spark.createDataFrame(
        [("city", 50.84, 4.35, 3.0), ("metro", 50.84, 4.35, 40.0), ("pole", 89.95, 10.0, 20.0)],
        "location string, latitude double, longitude double, radius_km double",
    ).selectExpr("location", "latitude AS c_lat", "longitude AS c_lon", "radius_km")
    counts = {r.location: r["count"] for r in circle_cells(circ).groupBy("location").count().collect()}
    assert max(counts.values()) <= 100


def test_circles_with_very_long_names_are_not_broadcast(spark, monkeypatch):
    circles = spark.createDataFrame([("x" * 500, 1.0, 1.0, 2.0)], "location string, latitude double, longitude double, radius_km double")
    points = spark.createDataFrame([("v", 1.0, 1.0)], "vehicle_id string, latitude double, longitude double")
    assert proximity.CircleIndex(circles).broadcast
    monkeypatch.setattr(proximity, "MAX_BROADCAST_NAME_BYTES", 400)
    index = proximity.CircleIndex(circles)
    assert not index.broadcast and index.points_inside(points).count() == 1
