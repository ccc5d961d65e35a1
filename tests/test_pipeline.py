"""The long-running pipeline and the external-store writer."""

from __future__ import annotations

import pytest

import json
import os

from pyspark.sql import functions as F

from fleetlens.sources.messages import read_locations, stream_landed
from fleetlens.sources.store import KeyedStore, push_to_external, records
from fleetlens.streaming.pipeline import start_pipeline

from test_streaming import _land, _raw


@pytest.fixture(scope="module")
def spark(spark):
    """The streams here carry a few rows per micro-batch; two shuffle partitions keep per-batch state commits few."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_pipeline_fans_out_to_lake_topic_and_store(spark, scratch):
    topic = f"{scratch}/raw"
    _land(spark, topic, 0, [_raw("a", 0), _raw("a", 1), _raw("a", 2), _raw("b", 5), _raw("b", 6)], scratch)
    locs_path = f"{scratch}/locations"
    spark.createDataFrame([("Here", 48.85, 2.35, 5.0)], "location string, latitude double, longitude double, radius_km double") \
        .write.parquet(locs_path)
    queries = start_pipeline(
        stream_landed(spark, topic), read_locations(spark, locs_path),
        f"{scratch}/lake", f"{scratch}/topic", KeyedStore(spark, f"{scratch}/store"), f"{scratch}/ckpt", processing_time="1 second",
    )
    try:
        # The lake first; the topic and the metrics read what it committed.
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert spark.read.parquet(f"{scratch}/lake").count() == 3
    assert spark.read.parquet(f"{scratch}/topic").count() == 3
    store = {(r.db, r.hash_key, r.field): (r.value_text, r.value_num)
             for r in KeyedStore(spark, f"{scratch}/store").read().collect()}
    assert store[(2, "Here", "vehicles_count")] == (None, 2.0)
    assert (0, "a", "total_distance_km") in store and (0, "b", "speed_5m_average") in store


def test_push_to_external_groups_fields_per_key(spark, scratch):
    out = os.path.join(scratch, "calls.jsonl")

    class FileClient:
        """A test stand-in for a key-value client: appends each hset call to a file."""

        def __init__(self, path: str, db: int):
            self.path, self.db = path, db

        def hset(self, key, mapping):
            with open(self.path, "a") as fh:
                fh.write(json.dumps({"db": self.db, "key": key, "mapping": mapping}) + "\n")

    df = spark.createDataFrame([("V1", 1.5, 2.5), ("V2", 3.0, 4.0)], "vehicle_id string, d double, s double")
    recs = records(0, "vehicle_id", {"total_distance_km": "d", "speed_5m_average": "s"}, df).unionByName(
        records(1, F.lit("2024-01-01T00:00:00"), {"vehicle_id": "vehicle_id"}, df.limit(1))
    )
    push_to_external(recs, lambda db: FileClient(out, db))
    calls = [json.loads(line) for line in open(out)]
    by_key = {(c["db"], c["key"]): c["mapping"] for c in calls}
    assert by_key[(0, "V1")] == {"total_distance_km": "1.5", "speed_5m_average": "2.5"}
    assert by_key[(0, "V2")] == {"total_distance_km": "3.0", "speed_5m_average": "4.0"}
    assert by_key[(1, "2024-01-01T00:00:00")]["vehicle_id"] in {"V1", "V2"}
