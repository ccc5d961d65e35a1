"""Streaming operators on small test-built topic folders, one file per micro-batch."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens.operators import metrics
from fleetlens.plans.pipelines import enriched_from_topic
from fleetlens.schemas import LANDED_MESSAGE
from fleetlens.streaming import jobs


@pytest.fixture(scope="module")
def spark(spark):
    """The streams here carry a few rows per micro-batch; two shuffle partitions keep per-batch state commits few."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _land(spark, topic: str, index: int, docs: list[dict], scratch: str) -> None:
    """Write one made-up topic file and give it a modification time after the previous one."""
    rows = [(j, 0, d["vehicle_id"].encode(), json.dumps(d).encode(), T0) for j, d in enumerate(docs)]
    staging = f"{scratch}/staging-{index}"
    spark.createDataFrame(rows, LANDED_MESSAGE).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(topic, exist_ok=True)
    target = f"{topic}/msg-{index:05d}.parquet"
    os.replace(f"{staging}/{part}", target)
    os.utime(target, (1_700_000_000 + 10 * index, 1_700_000_000 + 10 * index))


def _raw(v: str, t: int) -> dict:
    ts = (T0 + timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S")
    return {"vehicle_id": v, "latitude": 48.85 + t * 1e-4, "longitude": 2.35, "timestamp": ts}


def _pairs(df):
    return sorted((r.vehicle_id, int((r.timestamp.replace(tzinfo=timezone.utc) - T0).total_seconds())) for r in df.collect())


def test_watermarked_pairing_and_restart(spark, scratch):
    topic, root = f"{scratch}/topic", f"{scratch}/out"
    batches = [[("a", 0), ("a", 1), ("b", 1)], [("a", 2), ("b", 100)], [("b", 101)], [("a", 3), ("b", 102)]]
    for i, b in enumerate(batches):
        _land(spark, topic, i, [_raw(v, t) for v, t in b], scratch)
    lake = jobs.enrich_stream_job(spark, topic, root)
    # a@3 arrives after the watermark moved to 90 s and is dropped; a batch join would keep it.
    assert _pairs(lake) == [("a", 1), ("a", 2), ("b", 101), ("b", 102)]
    _land(spark, topic, 4, [_raw("b", 103)], scratch)
    lake = jobs.enrich_stream_job(spark, topic, root)
    assert _pairs(lake) == [("a", 1), ("a", 2), ("b", 101), ("b", 102), ("b", 103)]
    published = spark.read.parquet(f"{root}/enriched_topic")
    assert published.count() == 5


def _enriched_doc(v: str, t: float, speed: float) -> dict:
    ts = (T0 + timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return {"vehicle_id": v, "latitude": 48.85, "longitude": 2.35, "timestamp": ts, "distance_km": speed / 3600,
            "speed": speed}


@pytest.fixture(scope="module")
def enriched_topic(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("enriched"))
    topic = f"{scratch}/topic"
    files = [
        [_enriched_doc("A", 0, 10.0), _enriched_doc("B", 0, 50.0), _enriched_doc("A", 30, 20.0)],
        [_enriched_doc("A", 400, 30.0), _enriched_doc("B", 59, 70.0)],
        # Late rows: A@250 is inside A's span (100, 400]; A@50 is not; B@10 beats B's minute leader.
        [_enriched_doc("A", 250, 40.0), _enriched_doc("A", 50, 99.0), _enriched_doc("C", 10, 70.0)],
        [_enriched_doc("A", 400, 30.0)],
    ]
    for i, docs in enumerate(files):
        _land(spark, topic, i, docs, scratch)
    return topic


def _batch(spark, topic):
    return enriched_from_topic(spark.read.schema(LANDED_MESSAGE).parquet(topic))


def _as_set(df, cols):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect()}


def test_stream_metrics_equal_batch(spark, enriched_topic, tmp_path):
    batch = _batch(spark, enriched_topic)
    root = str(tmp_path)
    cases = [
        (jobs.stream_total_distance_job, metrics.total_distance(batch), ["vehicle_id", "total_distance_km"]),
        (jobs.stream_avg_speed_job, metrics.avg_speed(batch), ["vehicle_id", "avg_speed"]),
        (jobs.stream_trailing_avg_speed_job, metrics.trailing_avg_speed(batch), ["vehicle_id", "speed_5m_average"]),
        (jobs.stream_peak_speed_job, metrics.peak_speed(batch), ["vehicle_id", "bucket", "max_speed"]),
        (jobs.stream_latest_position_job, metrics.latest_position(batch),
         ["vehicle_id", "timestamp", "latitude", "longitude"]),
        (jobs.stream_fastest_vehicle_job, metrics.fastest_vehicle(batch),
         ["bucket", "bucket_key", "vehicle_id", "max_speed"]),
    ]
    for i, (job, expect, cols) in enumerate(cases):
        got = job(spark, enriched_topic, f"{root}/{i}")
        assert _as_set(got, cols) == _as_set(expect, cols), job.__name__


def test_trailing_state_counts_late_rows_inside_the_span(spark, enriched_topic, tmp_path):
    got = {r.vehicle_id: r.speed_5m_average
           for r in jobs.stream_trailing_avg_speed_job(spark, enriched_topic, str(tmp_path)).collect()}
    assert got["A"] == pytest.approx((30.0 + 40.0 + 30.0) / 3)
    assert got["B"] == pytest.approx(60.0)


def _drop_last_commit(checkpoint: str) -> None:
    # Simulates a crash after the last micro-batch wrote its output but before it committed.
    commits = sorted((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_metrics_restart_replays_without_double_counting(spark, tmp_path):
    scratch = str(tmp_path)
    topic, root = f"{scratch}/topic", f"{scratch}/out"
    locs = f"{scratch}/locations"
    spark.createDataFrame([("P", 48.85, 2.35, 5.0), ("Far", 0.0, 0.0, 1.0)],
                          "location string, latitude double, longitude double, radius_km double").write.parquet(locs)
    docs = [[_enriched_doc("A", t, 10.0 + t) for t in (0, 1)], [_enriched_doc("B", 70, 30.0)],
            [_enriched_doc("A", 130, 5.0), _enriched_doc("B", 71, 31.0)], [_enriched_doc("C", 3, 60.0)]]
    for i, d in enumerate(docs[:2]):
        _land(spark, topic, i, d, scratch)
    jobs.metrics_stream_job(spark, topic, locs, root)
    for name in ("typed", "total_distance", "avg_speed", "fastest_vehicle", "location_counts"):
        _drop_last_commit(f"{root}/checkpoints/{name}")
    for i, d in enumerate(docs[2:], start=2):
        _land(spark, topic, i, d, scratch)
    got = jobs.metrics_stream_job(spark, topic, locs, root)
    from fleetlens.plans.pipelines import store_records
    from fleetlens.sources.messages import read_locations

    expect = store_records(_batch(spark, topic), read_locations(spark, locs))
    cols = ["db", "hash_key", "field", "value_text", "value_num"]
    assert _as_set(got, cols) == _as_set(expect, cols)


def test_results_do_not_depend_on_partitioning(spark, enriched_topic):
    from fleetlens.operators.enrich import enrich_pings
    from fleetlens.plans.pipelines import pings_from_messages

    outs = []
    for n in (1, 3, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(n))
        raw = session.read.schema(LANDED_MESSAGE).parquet(enriched_topic).repartition(n)
        pings = pings_from_messages(raw)
        outs.append(_as_set(metrics.vehicle_summary(enrich_pings(pings)),
                            ["vehicle_id", "total_distance_km", "avg_speed", "speed_5m_average"]))
    assert outs[0] == outs[1] == outs[2]


def test_watermarked_peaks_finalize_minutes_and_drop_late_rows(spark, tmp_path):
    # Spark drops a row as late against the previous micro-batch's watermark, so
    # the late row here arrives two batches after the watermark passed its minute.
    scratch = str(tmp_path)
    topic = f"{scratch}/topic"
    files = [
        [_enriched_doc("A", 10, 20.0), _enriched_doc("A", 50, 35.0)],  # minute 0
        [_enriched_doc("A", 700, 10.0)],  # watermark moves to 400 s (5-minute delay)
        [_enriched_doc("A", 710, 12.0)],  # minute 0 is final and emitted
        [_enriched_doc("A", 30, 99.0), _enriched_doc("A", 715, 11.0)],  # the minute-0 row is late
        [_enriched_doc("A", 1200, 5.0)],  # watermark moves to 900 s
        [_enriched_doc("A", 1210, 6.0)],  # minute 11 is final and emitted; minute 20 is still open
    ]
    for i, docs in enumerate(files):
        _land(spark, topic, i, docs, scratch)
    got = {
        (r.vehicle_id, int((r.bucket.replace(tzinfo=timezone.utc) - T0).total_seconds()) // 60): r.max_speed
        for r in jobs.stream_peak_speed_watermarked_job(spark, topic, f"{scratch}/out").collect()
    }
    assert got == {("A", 0): 35.0, ("A", 11): 12.0}


def test_busy_vehicle_hands_only_its_last_minutes_to_its_state():
    import pandas as pd

    from fleetlens.streaming.state import recent_rows

    second = 1_000_000
    busy = pd.DataFrame({"vehicle_id": "A", "ts_us": [k * second for k in range(10_000)], "speed": 1.0})
    quiet = pd.DataFrame({"vehicle_id": ["B", "B"], "ts_us": [0, 300 * second], "speed": [1.0, float("nan")]})
    (kept,) = recent_rows(300 * second)([pd.concat([busy, quiet])])
    assert kept.groupby("vehicle_id")["ts_us"].agg(["min", "size"]).T.to_dict("list") == {
        "A": [9_700 * second, 300], "B": [300 * second, 1],
    }
