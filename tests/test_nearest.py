"""The nearest point equals a search over all points, also at the poles, the antimeridian and in crowds."""

from __future__ import annotations

import math
import random

from fleetlens.operators.nearest import nearest


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(1 - h, 0)))


POINTS, CENTRES = "vehicle_id string, latitude double, longitude double", "location string, latitude double, longitude double"


def test_equals_a_search_over_all_points(spark):
    draw = random.Random(5)
    crowd = [(48 + draw.random() / 1000, 2 + draw.random() / 1000) for _ in range(300)]
    wide = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    points = [(f"v{i:03}", *p) for i, p in enumerate([*crowd, *wide, (89.9, 10.0), (-17.0, 179.99)])]
    places = [(90.0, 0.0), (89.95, -170.0), (-17.0, -179.99), (-90.0, 5.0), (48.0005, 2.0005), (47.0, 3.0), (0.0, -140.0)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)]
    rows = nearest(spark.createDataFrame(points, POINTS), spark.createDataFrame([(str(i), *p) for i, p in enumerate(places)], CENTRES)).collect()
    assert len(rows) == len(places)
    for row in rows:
        best = min(_km(p[1:], places[int(row.location)]) for p in points)
        chosen = next(p for p in points if p[0] == row.vehicle_id)
        assert math.isclose(row.distance_km, best, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(_km(chosen[1:], places[int(row.location)]), best, rel_tol=1e-9, abs_tol=1e-6)


def test_ties_repeats_and_missing_coordinates(spark):
    nan = float("nan")
    points = [("b", 1.0, 1.0), ("a", 1.0, 1.0), ("0", nan, 1.0), ("1", 1.0, None), ("2", float("inf"), 1.0)]
    centres = [("x", 1.0, 1.0), ("x", 1.0, 1.0), ("y", 1.0, None), ("z", nan, 1.0), (None, -1.0, -179.0)]
    centres, points = spark.createDataFrame(centres, CENTRES), spark.createDataFrame(points, POINTS)
    got = sorted((str(r.location), r.vehicle_id) for r in nearest(points, centres).collect())
    assert got == [("None", "a"), ("x", "a"), ("x", "a"), ("y", None), ("z", None)]
    assert {r.vehicle_id for r in nearest(points.where("false"), centres).collect()} == {None}
    assert nearest(points, centres.where("false")).count() == 0
