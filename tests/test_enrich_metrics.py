"""Pairing, enrichment and metrics on hand-built pings with every edge case."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import metrics, proximity
from fleetlens.operators.enrich import enrich_pings, pair_with_previous, valid_pings

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
LON = 2.3522

# vehicle -> [(seconds after T0, latitude)]; every ping at longitude 2.3522.
PINGS = {
    "VEH0": [(0, 48.8566), (1, 48.8567), (2, 48.8569), (4, 48.8573), (5, 48.8574)],  # a gap
    "VEH1": [(0, 48.8566), (0, 48.8566), (1, 48.8567)],  # a duplicate
    "VEH2": [(0, 48.8566)],  # a single ping
    "VEH3": [(0, 48.8566), (1.000001, 48.8567)],  # a microsecond of jitter
    "VEH4": [(58, 48.8744), (59, 48.8745), (60, 48.8746)],  # crosses a minute, leaves the circle
    "VEH5": [(1, 48.8567), (2, 48.8569)],  # ties with VEH0
    "VEH6": [(0, 48.8566), (1, 48.8567), (300, 48.8567), (301, 48.8567)],  # a row exactly 5 minutes old
}

LOCATIONS = [("Paris", 48.8566, 2.3522, 2.0), ("North", 48.8766, 2.3522, 1.5), ("Null Island", 0.0, 0.0, 2.0)]


@pytest.fixture(scope="module")
def pings(spark):
    rows = [
        (v, lat, LON, T0 + timedelta(microseconds=round(t * 1_000_000)))
        for v, ps in PINGS.items()
        for t, lat in ps
    ]
    # Incomplete pings that validation must drop.
    rows += [(None, 48.0, LON, T0), ("VEH9", None, LON, T0), ("VEH9", 48.0, None, T0), ("VEH9", 48.0, LON, None)]
    return spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, timestamp timestamp")


@pytest.fixture(scope="module")
def enriched(pings):
    return enrich_pings(valid_pings(pings)).cache()


def _by_vehicle(df, col):
    return {r.vehicle_id: r[col] for r in df.collect()}


def test_validation_drops_incomplete(pings):
    assert valid_pings(pings).count() == sum(len(p) for p in PINGS.values())


def test_pairs_only_exactly_one_second_apart(enriched):
    seconds = {}
    for r in enriched.collect():
        seconds.setdefault(r.vehicle_id, []).append(round((r.timestamp.replace(tzinfo=timezone.utc) - T0).total_seconds()))
    assert sorted(seconds["VEH0"]) == [1, 2, 5]
    assert sorted(seconds["VEH1"]) == [1, 1]
    assert "VEH2" not in seconds and "VEH3" not in seconds
    assert sorted(seconds["VEH4"]) == [59, 60]
    assert sorted(seconds["VEH6"]) == [1, 301]


def test_pair_columns(pings):
    pairs = pair_with_previous(valid_pings(pings))
    assert pairs.columns == [
        "vehicle_id", "latitude", "longitude", "timestamp", "p_vehicle_id", "p_latitude", "p_longitude", "p_timestamp",
    ]
    assert pairs.where(F.col("timestamp") != F.col("p_timestamp") + F.expr("INTERVAL 1 SECOND")).count() == 0


def test_total_distance(enriched):
    got = _by_vehicle(metrics.total_distance(enriched), "total_distance_km")
    expect = {"VEH0": 0.044478, "VEH1": 0.022239, "VEH4": 0.022239, "VEH5": 0.022239, "VEH6": 0.011119}
    assert {k: round(v, 6) for k, v in got.items()} == expect


def test_running_and_trailing_average(enriched):
    running = _by_vehicle(metrics.avg_speed(enriched), "avg_speed")
    trailing = _by_vehicle(metrics.trailing_avg_speed(enriched), "speed_5m_average")
    assert {k: round(v, 4) for k, v in running.items()} == {
        "VEH0": 53.3736, "VEH1": 40.0302, "VEH4": 40.0302, "VEH5": 80.0603, "VEH6": 20.0151,
    }
    assert {k: round(v, 4) for k, v in trailing.items()} == {
        "VEH0": 53.3736, "VEH1": 40.0302, "VEH4": 40.0302, "VEH5": 80.0603, "VEH6": 0.0,
    }


def test_fastest_vehicle_per_minute(enriched):
    got = {r.bucket_key: (r.vehicle_id, round(r.max_speed, 4)) for r in metrics.fastest_vehicle(enriched).collect()}
    assert got == {
        "2024-01-01T00:00:00": ("VEH0", 80.0603),
        "2024-01-01T00:01:00": ("VEH4", 40.0302),
        "2024-01-01T00:05:00": ("VEH6", 0.0),
    }


def test_fastest_ties_and_nan(spark):
    rows = [("B", 5.0), ("A", 5.0), ("C", 1.0), ("Z", float("nan")), ("Y", float("nan"))]
    df = spark.createDataFrame([(v, T0, s) for v, s in rows], "vehicle_id string, timestamp timestamp, speed double")
    r = metrics.fastest_vehicle(df).first()
    assert r.vehicle_id == "Y"
    df2 = df.where(~F.isnan("speed"))
    assert metrics.fastest_vehicle(df2).first().vehicle_id == "A"


def test_latest_position_tie_break(spark):
    rows = [("V", T0, 1.0, 5.0), ("V", T0, 2.0, 1.0), ("V", T0, 2.0, 3.0), ("V", T0 - timedelta(seconds=1), 9.0, 9.0)]
    df = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp, latitude double, longitude double")
    r = metrics.latest_position(df).first()
    assert (r.latitude, r.longitude) == (2.0, 3.0)


def test_location_counts(spark, enriched):
    locs = spark.createDataFrame(LOCATIONS, "location string, latitude double, longitude double, radius_km double")
    positions = metrics.latest_position(enriched)
    got = {r.location: r.vehicles_count for r in proximity.location_counts(positions, locs).collect()}
    assert got == {"Paris": 4, "North": 1, "Null Island": 0}
    one = proximity.radius_count(positions).first()
    assert (one.location, one.vehicles_count) == ("Paris", 4)


def test_vehicle_summary_columns(enriched):
    s = metrics.vehicle_summary(enriched)
    assert s.columns == ["vehicle_id", "total_distance_km", "avg_speed", "speed_5m_average"]
    assert s.count() == 5


def test_pairing_under_a_hot_vehicle_and_a_burst_of_copies(spark):
    import random
    from collections import Counter

    rnd = random.Random(11)
    rows = []
    # One vehicle sends about a third of all rows; one of its seconds is a burst of 40 copies.
    for t in range(600):
        rows.append(("HOT", 50.0 + t * 1e-5, 4.0, T0 + timedelta(seconds=t)))
    rows += [("HOT", 50.0, 4.0, T0 + timedelta(seconds=700))] * 40
    rows += [("HOT", 50.0001, 4.0, T0 + timedelta(seconds=701))] * 3
    for v in range(60):
        for t in rnd.sample(range(40), 20):
            rows.append((f"V{v}", 51.0, 5.0 + t * 1e-5, T0 + timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, timestamp timestamp")
    keys = Counter((v, ts) for v, _, _, ts in rows)
    expect = sum(n * keys.get((v, ts - timedelta(seconds=1)), 0) for (v, ts), n in keys.items())
    got = enrich_pings(valid_pings(df))
    assert got.count() == expect
    hot = got.where("vehicle_id = 'HOT'").groupBy("timestamp").count()
    assert hot.where(F.col("timestamp") == F.lit(T0 + timedelta(seconds=701))).first()["count"] == 3 * 40
