"""Keyed store: typed values, upserts that keep other fields, idempotent replays."""

from __future__ import annotations

from fleetlens.sources.store import KeyedStore, records, records_from_export


def _rows(df):
    return {(r.db, r.hash_key, r.field): (r.value_text, r.value_num) for r in df.collect()}


def test_export_values_are_typed_and_copies_count_once(spark):
    export = spark.createDataFrame(
        [(0, "V1", "total_distance_km", "12.5"), (0, "V1", "total_distance_km", "12.5"),
         (1, "2026-01-01T00:00:00", "vehicle_id", "TRK1"), (1, "2026-01-01T00:00:00", "max_speed", "-3e2"),
         (0, "V1", "depot_note", "NaN"), (2, "Depot", "vehicles_count", "7")],
        "db int, hash_key string, field string, value string",
    )
    got = _rows(records_from_export(export))
    assert len(got) == 5
    assert got[(0, "V1", "total_distance_km")] == (None, 12.5)
    assert got[(1, "2026-01-01T00:00:00", "vehicle_id")] == ("TRK1", None)
    assert got[(1, "2026-01-01T00:00:00", "max_speed")] == (None, -300.0)
    assert got[(0, "V1", "depot_note")] == ("NaN", None)


def test_upsert_replaces_named_fields_and_keeps_the_rest(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.import_export(spark.createDataFrame(
        [(0, "V1", "total_distance_km", "1.0"), (0, "V1", "depot_note", "north"), (0, "Gone", "total_distance_km", "9")],
        "db int, hash_key string, field string, value string",
    ))
    new = spark.createDataFrame([("V1", 5.0), ("V2", 7.0)], "vehicle_id string, d double")
    store.write_batch(records(0, "vehicle_id", {"total_distance_km": "d"}, new), "distance", 0)
    got = _rows(store.read())
    assert got[(0, "V1", "total_distance_km")] == (None, 5.0)
    assert got[(0, "V1", "depot_note")] == ("north", None)
    assert got[(0, "Gone", "total_distance_km")] == (None, 9.0)
    assert got[(0, "V2", "total_distance_km")] == (None, 7.0)
    # Replaying the same batch leaves the store unchanged.
    store.write_batch(records(0, "vehicle_id", {"total_distance_km": "d"}, new), "distance", 0)
    assert _rows(store.read()) == got


def test_two_writers_on_one_key_both_survive_and_later_batches_win(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    a = spark.createDataFrame([("V1", 1.0)], "vehicle_id string, x double")
    b = spark.createDataFrame([("V1", 2.0)], "vehicle_id string, x double")
    store.write_batch(records(0, "vehicle_id", {"total_distance_km": "x"}, a), "distance", 3)
    store.write_batch(records(0, "vehicle_id", {"speed_5m_average": "x"}, b), "speed", 0)
    store.write_batch(records(0, "vehicle_id", {"total_distance_km": "x"}, b), "distance", 4)
    got = _rows(store.read())
    assert got == {(0, "V1", "total_distance_km"): (None, 2.0), (0, "V1", "speed_5m_average"): (None, 2.0)}


def test_text_fields_go_to_value_text(spark):
    df = spark.createDataFrame([("k", "TRK1", 3.5)], "bucket_key string, vehicle_id string, max_speed double")
    got = _rows(records(1, "bucket_key", {"vehicle_id": "vehicle_id", "max_speed": "max_speed"}, df))
    assert got == {(1, "k", "vehicle_id"): ("TRK1", None), (1, "k", "max_speed"): (None, 3.5)}


def test_compaction_keeps_current_values_and_later_writes_still_win(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.import_export(spark.createDataFrame(
        [(0, "V1", "depot_note", "north"), (0, "V9", "total_distance_km", "9")],
        "db int, hash_key string, field string, value string",
    ))

    def batch(writer, batch_id, rows, field="total_distance_km"):
        df = spark.createDataFrame(rows, "vehicle_id string, x double")
        store.write_batch(records(0, "vehicle_id", {field: "x"}, df), writer, batch_id)

    for i in range(4):
        batch("distance", i, [("V1", float(i)), (f"V{i}", 10.0 + i)])
    batch("speed", 0, [("V1", 7.0)], "speed_5m_average")
    before = _rows(store.read())
    v = store.compact()
    assert v == 1 and store.versions() == [0, 1]
    assert _rows(store.read()) == before
    # The newest batch of each writer stays in the log; a replay of it still applies.
    batch("distance", 3, [("V1", 3.0), ("V3", 13.0)])
    batch("distance", 4, [("V1", 4.0)])
    after = _rows(store.read())
    assert after[(0, "V1", "total_distance_km")] == (None, 4.0)
    assert after[(0, "V1", "depot_note")] == ("north", None)
    assert after[(0, "V1", "speed_5m_average")] == (None, 7.0)
    store.compact()
    assert _rows(store.read()) == after


def test_last_write_of_a_shared_field_wins_before_and_after_compaction(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")

    def write(writer, batch_id, value, field="total_distance_km"):
        df = spark.createDataFrame([("V1", value)], "vehicle_id string, x double")
        store.write_batch(records(0, "vehicle_id", {field: "x"}, df), writer, batch_id)

    write("zeta", 0, 1.0)
    write("alpha", 0, 2.0)
    write("alpha", 1, 7.0, "speed_5m_average")
    expected = {(0, "V1", "total_distance_km"): (None, 2.0), (0, "V1", "speed_5m_average"): (None, 7.0)}
    assert _rows(store.read()) == expected
    # Compaction folds alpha's first batch, while the older write of zeta stays in the log.
    store.compact()
    assert _rows(store.read()) == expected
    write("zeta", 1, 3.0)
    assert _rows(store.read())[(0, "V1", "total_distance_km")] == (None, 3.0)


def test_reads_touch_no_folded_batch(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    for i in range(4):
        df = spark.createDataFrame([("V1", float(i))], "vehicle_id string, x double")
        store.write_batch(records(0, "vehicle_id", {"total_distance_km": "x"}, df), "distance", i)
    store.compact()
    read = store._writes(store._batches()).inputFiles()
    assert {f.split("/log/")[1].rsplit("/", 1)[0] for f in read if "/log/" in f} == {"writer=distance/batch_id=3"}
    assert _rows(store.read()) == {(0, "V1", "total_distance_km"): (None, 3.0)}
