"""Scalar functions: distance, speed, UTC buckets and keys, JSON decode and encode."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.codec import decode_raw, encode_messages
from fleetlens.functions.geo import haversine_km, speed_kmh
from fleetlens.functions.timeutil import bucket_key, parse_bucket_key, time_bucket

# (from, to, km) on a sphere of radius 6371.0 km.
DISTANCES = [
    ((48.8566, 2.3522), (48.8566, 2.3522), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.194927),
    ((0.0, 179.5), (0.0, -179.5), 111.194927),
    ((48.8566, 2.3522), (51.5074, -0.1278), 343.556060),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
    ((48.8745, 2.3522), (48.8566, 2.3522), 1.990389),
    ((48.8746, 2.3522), (48.8566, 2.3522), 2.001509),
]


def test_haversine_vectors(spark):
    rows = [(a[0], a[1], b[0], b[1], km) for a, b, km in DISTANCES]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, km double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("d"), "km").collect()
    for r in got:
        assert round(r.d, 6) == pytest.approx(r.km, abs=1e-6)


def test_haversine_null_and_nan(spark):
    df = spark.createDataFrame([(None, 0.0), (float("nan"), 0.0)], "a double, b double")
    got = [r.d for r in df.select(haversine_km("a", "b", F.lit(0.0), F.lit(0.0)).alias("d")).collect()]
    assert got[0] is None
    assert math.isnan(got[1])


lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=30))
def test_haversine_symmetric_bounded_and_non_negative(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    half_circumference = math.pi * 6371.0
    for row in r:
        assert row.x == row.y
        assert 0.0 <= row.x <= half_circumference + 1e-9


def test_speed_is_distance_per_hour(spark):
    df = spark.createDataFrame([(0.5,)], "d double")
    assert df.select(speed_kmh("d").alias("s")).first().s == 1800.0
    assert df.select(speed_kmh("d", 2).alias("s")).first().s == 900.0


def test_buckets_and_keys_are_utc_whatever_the_session_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    us = int(datetime(2026, 3, 3, 9, 30, 56, 515374, tzinfo=timezone.utc).timestamp() * 1_000_000)
    df = session.createDataFrame([(us,), (-1,)], "us long").select(F.timestamp_micros("us").alias("t"))
    got = df.select(
        F.unix_micros(time_bucket("t", "minute")).alias("m"),
        F.unix_micros(time_bucket("t", "second")).alias("s"),
        bucket_key(time_bucket("t")).alias("k"),
    ).collect()
    assert got[0].m == us - us % 60_000_000
    assert got[0].s == us - us % 1_000_000
    assert got[0].k == "2026-03-03T09:30:00"
    assert got[1].k == "1969-12-31T23:59:00"


def test_parse_bucket_key(spark):
    df = spark.createDataFrame([("2026-03-03T09:30:00",), ("bad",), ("2026-03-03T09:30:00.5",)], "k string")
    got = [r.t for r in df.select(F.unix_micros(parse_bucket_key("k")).alias("t")).collect()]
    assert got[0] == int(datetime(2026, 3, 3, 9, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert got[1] is None and got[2] is None


def _messages(spark, values):
    rows = [(i, 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, topic_partition int, msg_value binary")


def test_decode_malformed_messages(spark):
    # Made-up messages covering each kind of damage seen on the wire.
    values = [
        b'{"vehicle_id": "TRK1", "latitude": 50.1, "longitude": 4.2, "timestamp": "2026-03-02T01:57:07.004321"}',
        b'{"vehicle_id": 14, "latitude": 50.1, "longitude": NaN, "timestamp": "2026-03-02T01:57:07"}',
        b'{"vehicle_id": "TRK1", "latitude": "50.1N", "longitude": 4.2, "timestamp": "2026-03-02T01:57:07Z"}',
        b'{"vehicle_id": "TRK1", "latitude": 50.1, "longitude": 4.2, "timestamp": "not-a-time"}',
        b'{"vehicle_id": "TRK1", "latitude": 50.1, "longitude": 4.2, "timestamp": "2026-03-02T02:57:07+01:00", "fw": "4.1"}',
        b"[1, 2, 3]",
        b"",
        None,
        b"\xd9\n\xd7iY\xb6",
        b'{"vehicle_id": "TRK0',
        b'{"vehicle_id": "TRK2", "latitude": "NaN", "longitude": "Infinity", "timestamp": "2026-03-02T01:57:07"}',
        b'{"vehicle_id": "TRK2", "latitude": NaN, "longitude": -Infinity, "timestamp": "2026-03-02T01:57:07"}',
    ]
    got = decode_raw(_messages(spark, values)).orderBy("msg_offset").select(
        "vehicle_id", "latitude", "longitude", F.unix_micros("timestamp").alias("us")
    ).collect()
    t = int(datetime(2026, 3, 2, 1, 57, 7, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert tuple(got[0]) == ("TRK1", 50.1, 4.2, t + 4321)
    assert got[1].vehicle_id == "14" and math.isnan(got[1].longitude) and got[1].us == t
    assert got[2].latitude is None and got[2].us == t
    assert got[3].us is None and got[3].vehicle_id == "TRK1"
    assert got[4].us == t
    for r in got[5:10]:
        assert tuple(r) == (None, None, None, None)
    # Numbers sent as text are not numbers, even when the text spells NaN.
    assert got[10].latitude is None and got[10].longitude is None
    assert math.isnan(got[11].latitude) and got[11].longitude == float("-inf")


def test_only_full_dates_and_times_are_timestamps(spark):
    times = ['"12:30:00"', "1772409600", '"2026-03-02"', '"2026-13-02T01:57:07"', '"2026-03-02T01:57"', '"2026-03-02 01:57:07.5Z"']
    values = [f'{{"vehicle_id": "A", "timestamp": {t}}}'.encode() for t in times]
    got = decode_raw(_messages(spark, values)).orderBy("msg_offset").select(F.unix_millis("timestamp").alias("t")).collect()
    minute = int(datetime(2026, 3, 2, 1, 57, tzinfo=timezone.utc).timestamp()) * 1000
    assert [r.t for r in got] == [None, None, None, None, minute, minute + 7500]


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
coord = st.one_of(finite, st.just(float("nan")), st.just(float("inf")), st.just(float("-inf")))
micros = st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000)
ident = st.text(min_size=1, max_size=12).filter(lambda s: "\x00" not in s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ident, coord, coord, micros), min_size=1, max_size=20))
def test_encode_then_decode_gives_back_the_pings(spark, rows):
    df = spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, us long").select(
        "vehicle_id", "latitude", "longitude", F.timestamp_micros("us").alias("timestamp")
    )
    msgs = encode_messages(df, ["vehicle_id", "latitude", "longitude", "timestamp"])
    back = decode_raw(msgs.withColumn("msg_offset", F.lit(0)).withColumn("topic_partition", F.lit(0)))
    got = back.select("vehicle_id", "latitude", "longitude", F.unix_micros("timestamp").alias("us")).collect()
    keys = [r.msg_key.decode("utf-8") for r in msgs.collect()]

    def norm(r):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)

    assert sorted(map(norm, got), key=repr) == sorted(map(norm, rows), key=repr)
    assert sorted(keys) == sorted(r[0] for r in rows)


def test_non_finite_numbers_are_bare_tokens(spark):
    df = spark.createDataFrame([("NaN", float("nan"), float("-inf"))], "vehicle_id string, latitude double, longitude double")
    text = encode_messages(df, ["vehicle_id", "latitude", "longitude"]).first().msg_value.decode()
    assert text == '{"vehicle_id":"NaN","latitude":NaN,"longitude":-Infinity}'



def test_kafka_records_map_to_landed_columns(spark):
    from fleetlens.sources.messages import MESSAGE_COLUMNS, _from_kafka

    # A made-up record in the shape a Kafka source produces.
    kafka = spark.createDataFrame(
        [(b"TRK1", b'{"vehicle_id": "TRK1"}', "vehicle_location", 3, 42, datetime(2026, 3, 2, tzinfo=timezone.utc), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = _from_kafka(kafka).first()
    assert list(row.asDict()) == ["msg_offset", "topic_partition", "msg_key", "msg_value", "ingest_time"]
    assert set(MESSAGE_COLUMNS) == set(row.asDict())
    assert (row.msg_offset, row.topic_partition, row.msg_key) == (42, 3, b"TRK1")
