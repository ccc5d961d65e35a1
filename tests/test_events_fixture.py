"""End-to-end numbers on pings derived from the shared ``events`` table.

The events table has no coordinates, so each test derives a 500-second track
per vehicle from it (made-up positions and times, built here only as test
input). The expected numbers were computed independently from the same
derivation in two SQL engines.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import metrics, proximity
from fleetlens.operators.enrich import enrich_pings, valid_pings

DERIVE = """
WITH base AS (
  SELECT event_id, user_id, value, event_id div 500 AS v, event_id % 500 AS s,
         CASE WHEN event_type = 'error' AND user_id % 5 = 0 THEN event_id % 4 ELSE -1 END AS hole
  FROM events
)
SELECT event_id,
  CASE WHEN hole <> 0 THEN 'VEH' || CAST(v AS STRING) END AS vehicle_id,
  CASE WHEN hole <> 1 THEN CAST(48856600 + s * ((v * 7) % 11 - 5) * 12
       + (s * s div 25) * (v % 3 - 1) + user_id % 15 AS DOUBLE) / 1e6 END AS latitude,
  CASE WHEN hole <> 2 THEN CAST(2352200 + s * ((v * 5) % 13 - 6) * 12
       + CAST(floor(value) AS BIGINT) % 20 AS DOUBLE) / 1e6 END AS longitude,
  CASE WHEN hole <> 3 THEN timestamp_micros((1704067200 + (v % 7) * 10 + s) * 1000000) END AS timestamp
FROM base
"""

EXPECTED = {
    "sf0.001": dict(raw=1000, complete=957, enriched=913, vehicles=2, fleet_km=6.046281, veh0_km=4.735612,
                    veh0_avg=37.3864, veh0_trailing=40.0675, vehicle_minutes=18, minutes=9, winners=1,
                    seconds=501, near=(1, 1, 0)),
    "sf0.01": dict(raw=10000, complete=9605, enriched=9211, vehicles=20, fleet_km=45.968268, veh0_km=4.788764,
                   veh0_avg=37.4773, veh0_trailing=40.1673, vehicle_minutes=183, minutes=10, winners=2,
                   seconds=559, near=(8, 3, 0)),
}

LOCATIONS = [("Paris", 48.8566, 2.3522, 2.0), ("North", 48.8766, 2.3522, 1.5), ("Null Island", 0.0, 0.0, 2.0)]


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_events_track(spark, data_root, sf):
    e = EXPECTED[sf]
    spark.read.parquet(os.path.join(data_root, sf, "events.parquet")).createOrReplaceTempView("events")
    raw = spark.sql(DERIVE)
    assert raw.count() == e["raw"]
    pings = valid_pings(raw)
    assert pings.count() == e["complete"]
    enriched = enrich_pings(pings).cache()
    assert enriched.count() == e["enriched"]
    assert metrics.latest_position(enriched).count() == e["vehicles"]
    fleet = enriched.agg(F.sum("distance_km")).first()[0]
    assert round(fleet, 6) == pytest.approx(e["fleet_km"], abs=1e-6)
    veh0 = metrics.vehicle_summary(enriched).where("vehicle_id = 'VEH0'").first()
    assert round(veh0.total_distance_km, 6) == pytest.approx(e["veh0_km"], abs=1e-6)
    assert round(veh0.avg_speed, 4) == pytest.approx(e["veh0_avg"], abs=1e-4)
    assert round(veh0.speed_5m_average, 4) == pytest.approx(e["veh0_trailing"], abs=1e-4)
    assert metrics.peak_speed(enriched).count() == e["vehicle_minutes"]
    fastest = metrics.fastest_vehicle(enriched, "minute")
    assert fastest.count() == e["minutes"]
    assert fastest.select("vehicle_id").distinct().count() == e["winners"]
    assert metrics.fastest_vehicle(enriched, "second").count() == e["seconds"]
    locs = spark.createDataFrame(LOCATIONS, "location string, latitude double, longitude double, radius_km double")
    counts = {r.location: r.vehicles_count
              for r in proximity.location_counts(metrics.latest_position(enriched), locs).collect()}
    assert (counts["Paris"], counts["North"], counts["Null Island"]) == e["near"]
