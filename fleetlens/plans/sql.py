"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each constant is a complete query over the landed tables registered as views
under their own names (``ping_messages``, ``enriched_messages``,
``locations``, ``store_snapshot``). The tests run them in DuckDB and compare
with the Spark jobs. They restate the definitions directly (window
functions, brute-force joins) rather than the distributed plans, so they are
independent checks. Times are naive UTC ``TIMESTAMP`` values.

The JSON decode states the wire rules: a value that is not a JSON object
decodes to all nulls; a number field given as text (any text) is null while
a bare NaN is a number; a number in a text field is kept as its text; a
timestamp without an offset is UTC.
"""

from __future__ import annotations

import re


def _double(field: str) -> str:
    path = f"'$.{field}'"
    return f"""CASE
      WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        THEN CAST(json_extract(j, {path}) AS DOUBLE)
    END"""


def _text(field: str) -> str:
    path = f"'$.{field}'"
    return f"CASE WHEN json_type(j, {path}) <> 'NULL' THEN json_extract_string(j, {path}) END"


def _timestamp(field: str) -> str:
    s = f"json_extract_string(j, '$.{field}')"
    return f"""CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN
      CASE WHEN regexp_matches({s}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
        THEN timezone('UTC', TRY_CAST({s} AS TIMESTAMPTZ))
        ELSE TRY_CAST({s} AS TIMESTAMP) END
    END"""


def _json_rows(table: str) -> str:
    return f"""SELECT topic_partition, msg_offset, ingest_time, msg_value,
      CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
    FROM (SELECT *, TRY(decode(msg_value)) AS txt FROM {table})"""


RAW_DECODED = f"""raw_json AS ({_json_rows('ping_messages')}),
raw_decoded AS (
  SELECT topic_partition, msg_offset, ingest_time, msg_value,
    {_text('vehicle_id')} AS vehicle_id,
    {_double('latitude')} AS latitude,
    {_double('longitude')} AS longitude,
    {_timestamp('timestamp')} AS "timestamp"
  FROM raw_json
),
valid_pings AS (
  SELECT * FROM raw_decoded
  WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NOT NULL
)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} > 1 AND NOT isnan({h}) THEN 1.0 ELSE {h} END)"
    return f"(6371.0 * (atan2(sqrt({hc}), sqrt(1 - {hc})) * 2))"


BACKFILL = f"""{RAW_DECODED},
pairs AS (
  SELECT c.vehicle_id, c.latitude, c.longitude, c."timestamp",
         p.vehicle_id AS p_vehicle_id, p.latitude AS p_latitude, p.longitude AS p_longitude,
         p."timestamp" AS p_timestamp
  FROM valid_pings c JOIN valid_pings p
    ON c.vehicle_id = p.vehicle_id AND c."timestamp" = p."timestamp" + INTERVAL 1 SECOND
),
backfill AS (
  SELECT vehicle_id, latitude, longitude, "timestamp", distance_km, distance_km * 3600.0 AS speed
  FROM (SELECT *, {_haversine('latitude', 'longitude', 'p_latitude', 'p_longitude')} AS distance_km FROM pairs)
)"""

ENRICHED_DECODED = f"""enr_json AS ({_json_rows('enriched_messages')}),
enr_decoded AS (
  SELECT topic_partition, msg_offset,
    {_text('vehicle_id')} AS vehicle_id,
    {_double('latitude')} AS latitude,
    {_double('longitude')} AS longitude,
    {_timestamp('timestamp')} AS "timestamp",
    {_double('distance_km')} AS distance_km,
    {_double('speed')} AS speed
  FROM enr_json
),
enriched AS (
  SELECT vehicle_id, latitude, longitude, "timestamp", distance_km, speed FROM enr_decoded
  WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND "timestamp" IS NOT NULL AND distance_km IS NOT NULL AND speed IS NOT NULL
)"""


def _latest(src: str) -> str:
    return f"""latest AS (
  SELECT vehicle_id, "timestamp", latitude, longitude FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vehicle_id ORDER BY "timestamp" DESC, latitude DESC, longitude DESC) AS rn
    FROM {src}) WHERE rn = 1
)"""


def _fastest(src: str, grain: str) -> str:
    return f"""fastest AS (
  SELECT bucket, strftime(bucket, '%Y-%m-%dT%H:%M:%S') AS bucket_key, vehicle_id, speed AS max_speed FROM (
    SELECT date_trunc('{grain}', "timestamp") AS bucket, vehicle_id, speed,
      row_number() OVER (PARTITION BY date_trunc('{grain}', "timestamp")
                         ORDER BY speed DESC, vehicle_id ASC) AS rn
    FROM {src}) WHERE rn = 1
)"""


_LOCATION_COUNTS = f"""counts AS (
  SELECT l.location, count(DISTINCT v.vehicle_id) AS n
  FROM locations l JOIN latest v
    ON {_haversine('v.latitude', 'v.longitude', 'l.latitude', 'l.longitude')} < l.radius_km
  GROUP BY l.location
),
location_counts AS (
  SELECT l.location, CAST(coalesce(c.n, 0) AS BIGINT) AS vehicles_count
  FROM locations l LEFT JOIN counts c ON l.location = c.location
)"""


def _store_records(src: str) -> str:
    return f"""{_latest(src)},
{_fastest(src, 'minute')},
{_LOCATION_COUNTS},
totals AS (SELECT vehicle_id, sum(distance_km) AS d, avg(speed) AS s FROM {src} GROUP BY vehicle_id),
new_records AS (
  SELECT 0 AS db, vehicle_id AS hash_key, 'total_distance_km' AS field,
         CAST(NULL AS VARCHAR) AS value_text, d AS value_num FROM totals
  UNION ALL SELECT 0, vehicle_id, 'speed_5m_average', NULL, s FROM totals
  UNION ALL SELECT 1, bucket_key, 'vehicle_id', vehicle_id, NULL FROM fastest
  UNION ALL SELECT 1, bucket_key, 'max_speed', NULL, max_speed FROM fastest
  UNION ALL SELECT 2, location, 'vehicles_count', NULL, CAST(vehicles_count AS DOUBLE) FROM location_counts
)"""


_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_SNAPSHOT_RECORDS = f"""snapshot AS (
  SELECT db, hash_key, field, max(value) AS value FROM store_snapshot GROUP BY db, hash_key, field
),
snapshot_records AS (
  SELECT CAST(db AS INTEGER) AS db, hash_key, field,
    CASE WHEN regexp_matches(value, {_DECIMAL}) THEN NULL ELSE value END AS value_text,
    CASE WHEN regexp_matches(value, {_DECIMAL}) THEN TRY_CAST(value AS DOUBLE) END AS value_num
  FROM snapshot
)"""


TOTAL_DISTANCE_SQL = f"""WITH {ENRICHED_DECODED}
SELECT vehicle_id, sum(distance_km) AS total_distance_km FROM enriched GROUP BY vehicle_id"""

AVG_SPEED_SQL = f"""WITH {ENRICHED_DECODED}
SELECT vehicle_id, avg(speed) AS avg_speed FROM enriched GROUP BY vehicle_id"""

TRAILING_AVG_SPEED_SQL = f"""WITH {ENRICHED_DECODED},
spans AS (SELECT *, max("timestamp") OVER (PARTITION BY vehicle_id) AS t FROM enriched)
SELECT vehicle_id, avg(speed) AS speed_5m_average FROM spans
WHERE "timestamp" > t - INTERVAL 5 MINUTE AND "timestamp" <= t
GROUP BY vehicle_id"""

VEHICLE_SUMMARY_SQL = f"""WITH {ENRICHED_DECODED},
spans AS (SELECT *, max("timestamp") OVER (PARTITION BY vehicle_id) AS t FROM enriched)
SELECT vehicle_id, sum(distance_km) AS total_distance_km, avg(speed) AS avg_speed,
       avg(speed) FILTER (WHERE "timestamp" > t - INTERVAL 5 MINUTE) AS speed_5m_average
FROM spans GROUP BY vehicle_id"""

PEAK_SPEED_PER_MINUTE_SQL = f"""WITH {ENRICHED_DECODED}
SELECT vehicle_id, date_trunc('minute', "timestamp") AS bucket, max(speed) AS max_speed
FROM enriched GROUP BY ALL"""

FASTEST_VEHICLE_PER_MINUTE_SQL = f"""WITH {ENRICHED_DECODED},
{_fastest('enriched', 'minute')}
SELECT bucket, bucket_key, vehicle_id, max_speed FROM fastest"""

FASTEST_VEHICLE_PER_SECOND_SQL = f"""WITH {ENRICHED_DECODED},
{_fastest('enriched', 'second')}
SELECT bucket, bucket_key, vehicle_id, max_speed FROM fastest"""

TIME_BUCKET_KEYS_SQL = f"""WITH {ENRICHED_DECODED}
SELECT DISTINCT date_trunc('minute', "timestamp") AS bucket,
       strftime(date_trunc('minute', "timestamp"), '%Y-%m-%dT%H:%M:%S') AS bucket_key
FROM enriched"""

LATEST_POSITION_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')}
SELECT vehicle_id, "timestamp", latitude, longitude FROM latest"""

LOCATION_COUNTS_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')},
{_LOCATION_COUNTS}
SELECT location, vehicles_count FROM location_counts"""

WITHIN_RADIUS_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')}
SELECT location, vehicle_id, distance_km_from_centre FROM (
  SELECT l.location, v.vehicle_id, l.radius_km,
         {_haversine('v.latitude', 'v.longitude', 'l.latitude', 'l.longitude')} AS distance_km_from_centre
  FROM locations l, latest v
) WHERE distance_km_from_centre < radius_km"""

RADIUS_COUNT_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')}
SELECT 'Paris' AS location, count(*) AS vehicles_count FROM latest
WHERE {_haversine('latitude', 'longitude', '48.8566', '2.3522')} < 2.0"""

LOCATION_COUNTS_MANY_PLACES_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')},
{re.sub(r"\blocations\b", "places", _LOCATION_COUNTS)}
SELECT location, vehicles_count FROM location_counts"""

_TRIPS = """gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY vehicle_id ORDER BY "timestamp") AS gap FROM enriched
),
trips AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (
    PARTITION BY vehicle_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING
  ) AS trip FROM gaps
),
vehicle_trips AS (
  SELECT vehicle_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS pings,
         sum(distance_km) AS distance_km, max(speed) AS max_speed
  FROM trips GROUP BY vehicle_id, trip
)"""

VEHICLE_TRIPS_SQL = f"""WITH {ENRICHED_DECODED},
{_TRIPS}
SELECT vehicle_id, started_at, ended_at, pings, distance_km, max_speed FROM vehicle_trips"""

TRIP_FLOWS_SQL = f"""WITH {ENRICHED_DECODED},
{_TRIPS},
track AS (
  SELECT vehicle_id, "timestamp" AS t, latitude, longitude FROM enriched
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY latitude DESC, longitude DESC) = 1
),
inside AS (
  SELECT l.location, v.vehicle_id, v.t FROM locations l JOIN track v
    ON {_haversine('v.latitude', 'v.longitude', 'l.latitude', 'l.longitude')} < l.radius_km
)
SELECT a.location AS from_location, b.location AS to_location, count(*) AS trips,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS mean_minutes, avg(distance_km) AS mean_distance_km
FROM vehicle_trips v
JOIN inside a ON a.vehicle_id = v.vehicle_id AND a.t = started_at
JOIN inside b ON b.vehicle_id = v.vehicle_id AND b.t = ended_at
GROUP BY a.location, b.location"""

NEAREST_VEHICLES_SQL = f"""WITH {ENRICHED_DECODED},
{_latest('enriched')},
centres AS (SELECT DISTINCT latitude, longitude FROM places WHERE isfinite(latitude) AND isfinite(longitude)),
measured AS (
  SELECT c.latitude, c.longitude, v.vehicle_id,
         {_haversine('v.latitude', 'v.longitude', 'c.latitude', 'c.longitude')} AS distance_km
  FROM centres c, latest v WHERE isfinite(v.latitude) AND isfinite(v.longitude)
),
chosen AS (
  SELECT latitude, longitude, min((distance_km, vehicle_id)) AS best FROM measured GROUP BY latitude, longitude
)
SELECT p.location, best[2] AS vehicle_id, best[1] AS distance_km
FROM places p LEFT JOIN chosen c ON p.latitude = c.latitude AND p.longitude = c.longitude"""

LOCATION_VISITS_SQL = f"""WITH {ENRICHED_DECODED},
track AS (
  SELECT vehicle_id, "timestamp" AS t, latitude, longitude FROM enriched
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY latitude DESC, longitude DESC) = 1
),
steps AS (
  SELECT l.location, v.vehicle_id, v.t,
         coalesce({_haversine('v.latitude', 'v.longitude', 'l.latitude', 'l.longitude')} < l.radius_km, false) AS inside
  FROM locations l, track v
),
runs AS (
  SELECT *, lag(inside, 1, false) OVER (PARTITION BY location, vehicle_id ORDER BY t) AS was_inside,
         min(CASE WHEN NOT inside THEN t END) OVER (
           PARTITION BY location, vehicle_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
         ) AS next_outside
  FROM steps
)
SELECT location, vehicle_id, t AS arrived_at, next_outside AS departed_at FROM runs WHERE inside AND NOT was_inside"""

STORE_COMPACTION_SQL = """SELECT db, hash_key, field, arg_max(value, write_seq) AS value
FROM store_log GROUP BY db, hash_key, field"""

DECODE_ENRICHED_SQL = f"""WITH {ENRICHED_DECODED}
SELECT topic_partition, msg_offset, vehicle_id, latitude, longitude, "timestamp", distance_km, speed
FROM enr_decoded"""

DECODE_RAW_SQL = f"""WITH {RAW_DECODED}
SELECT topic_partition, msg_offset, vehicle_id, latitude, longitude, "timestamp" FROM raw_decoded"""

TOPIC_REPLAY_SQL = f"""WITH {RAW_DECODED},
starts AS (
  SELECT topic_partition, min(msg_offset) AS first FROM ping_messages
  WHERE CAST(ingest_time AS TIMESTAMP) >= TIMESTAMP '2026-03-05 00:00:00' GROUP BY topic_partition
)
SELECT DISTINCT ON (r.topic_partition, msg_offset)
       r.topic_partition, msg_offset, vehicle_id, latitude, longitude, "timestamp"
FROM raw_decoded r JOIN starts s ON r.topic_partition = s.topic_partition AND msg_offset >= first"""

QUARANTINE_REJECTED_SQL = f"""WITH {RAW_DECODED}
SELECT topic_partition, msg_offset, ingest_time, msg_value,
  list_filter([
    CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
    CASE WHEN latitude IS NULL THEN 'latitude' END,
    CASE WHEN longitude IS NULL THEN 'longitude' END,
    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS missing
FROM raw_decoded
WHERE vehicle_id IS NULL OR latitude IS NULL OR longitude IS NULL OR "timestamp" IS NULL"""

PING_PAIRS_SQL = f"""WITH {BACKFILL}
SELECT vehicle_id, latitude, longitude, "timestamp", p_vehicle_id, p_latitude, p_longitude, p_timestamp
FROM pairs"""

ENRICH_BACKFILL_SQL = f"""WITH {BACKFILL}
SELECT vehicle_id, latitude, longitude, "timestamp", distance_km, speed FROM backfill"""

ENRICH_DAILY_SQL = f"""WITH {RAW_DECODED}
SELECT vehicle_id, latitude, longitude, "timestamp", distance_km, distance_km * 3600.0 AS speed, arrival_day
FROM (
  SELECT c.vehicle_id, c.latitude, c.longitude, c."timestamp",
         CAST(greatest(c.ingest_time, p.ingest_time) AS DATE) AS arrival_day,
         {_haversine('c.latitude', 'c.longitude', 'p.latitude', 'p.longitude')} AS distance_km
  FROM valid_pings c JOIN valid_pings p
    ON c.vehicle_id = p.vehicle_id AND c."timestamp" = p."timestamp" + INTERVAL 1 SECOND
)"""

RAW_TOTAL_DISTANCE_SQL = f"""WITH {BACKFILL}
SELECT vehicle_id, sum(distance_km) AS total_distance_km FROM backfill GROUP BY vehicle_id"""

UNPAIRED_PINGS_SQL = f"""WITH {RAW_DECODED},
has_prev AS (SELECT DISTINCT vehicle_id, "timestamp" + INTERVAL 1 SECOND AS t FROM valid_pings)
SELECT v.vehicle_id, count(*) AS valid_pings, count(*) FILTER (WHERE h.t IS NULL) AS unpaired_pings
FROM valid_pings v LEFT JOIN has_prev h ON v.vehicle_id = h.vehicle_id AND v."timestamp" = h.t
GROUP BY v.vehicle_id"""

LATE_PINGS_SQL = f"""WITH {RAW_DECODED},
per_arrival AS (SELECT ingest_time, max("timestamp") AS m FROM valid_pings GROUP BY ingest_time),
progress AS (
  SELECT ingest_time, max(m) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per_arrival
),
lags AS (
  SELECT v.vehicle_id, epoch_us(p.seen) - epoch_us(v."timestamp") AS lag_us
  FROM valid_pings v JOIN progress p ON v.ingest_time = p.ingest_time
)
SELECT vehicle_id, count(*) AS valid_pings,
       count(*) FILTER (WHERE lag_us > 10000000) AS late_pings,
       coalesce(max(lag_us) FILTER (WHERE lag_us > 10000000) / 1e6, 0.0) AS max_lag_seconds
FROM lags GROUP BY vehicle_id"""

STORE_READ_LATEST_SQL = f"""WITH {_SNAPSHOT_RECORDS}
SELECT db, hash_key, field, value_text, value_num FROM snapshot_records"""

STORE_BUCKET_RECORDS_SQL = f"""WITH {_SNAPSHOT_RECORDS}
SELECT hash_key AS bucket_key,
  timezone('UTC', TRY_CAST(
    CASE WHEN regexp_matches(hash_key, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
    THEN hash_key || 'Z' END AS TIMESTAMPTZ)) AS bucket,
  max(value) FILTER (WHERE field = 'vehicle_id') AS vehicle_id,
  TRY_CAST(max(value) FILTER (WHERE field = 'max_speed') AS DOUBLE) AS max_speed
FROM snapshot WHERE db = 1 GROUP BY hash_key"""

STORE_VEHICLE_RECORDS_SQL = f"""WITH {_SNAPSHOT_RECORDS}
SELECT hash_key AS vehicle_id,
  TRY_CAST(max(value) FILTER (WHERE field = 'total_distance_km') AS DOUBLE) AS total_distance_km,
  TRY_CAST(max(value) FILTER (WHERE field = 'speed_5m_average') AS DOUBLE) AS speed_5m_average,
  coalesce(map_from_entries(list(struct_pack(k := field, v := value))
    FILTER (WHERE field NOT IN ('total_distance_km', 'speed_5m_average'))), MAP {{}}) AS other_fields
FROM snapshot WHERE db = 0 GROUP BY hash_key"""

STORE_UPSERT_SQL = f"""WITH {ENRICHED_DECODED},
{_store_records('enriched')},
{_SNAPSHOT_RECORDS}
SELECT db, hash_key, field, value_text, value_num FROM new_records
UNION ALL
SELECT s.db, s.hash_key, s.field, s.value_text, s.value_num FROM snapshot_records s
WHERE NOT EXISTS (SELECT 1 FROM new_records n
                  WHERE n.db = s.db AND n.hash_key = s.hash_key AND n.field = s.field)"""

FLEET_END_TO_END_SQL = f"""WITH {BACKFILL},
{_store_records('backfill')}
SELECT db, hash_key, field, value_text, value_num FROM new_records"""

STORE_METRICS_SQL = f"""WITH {ENRICHED_DECODED},
{_store_records('enriched')}
SELECT db, hash_key, field, value_text, value_num FROM new_records"""

STORE_AUDIT_SQL = f"""WITH {ENRICHED_DECODED},
{_store_records('enriched')},
fields(db, field) AS (
  VALUES (0, 'total_distance_km'), (0, 'speed_5m_average'), (1, 'vehicle_id'), (1, 'max_speed'), (2, 'vehicles_count')
),
stored AS ({STORE_COMPACTION_SQL}),
old AS (
  SELECT s.*, CASE WHEN regexp_matches(trim(value), {_DECIMAL}) THEN TRY_CAST(trim(value) AS DOUBLE) END AS number
  FROM stored s SEMI JOIN fields f ON s.db = f.db AND s.field = f.field
),
compared AS (
  SELECT coalesce(o.db, n.db) AS db, coalesce(o.hash_key, n.hash_key) AS hash_key, coalesce(o.field, n.field) AS field,
         o.value AS stored_value, n.value_text AS true_text, n.value_num AS true_num,
         CASE WHEN o.db IS NULL THEN 'missing' WHEN n.db IS NULL THEN 'surplus'
              WHEN n.value_text IS NOT NULL THEN CASE WHEN value <> n.value_text THEN 'wrong' END
              WHEN isnan(n.value_num) THEN CASE WHEN value <> 'NaN' THEN 'wrong' END
              WHEN number = n.value_num THEN NULL
              WHEN isfinite(n.value_num) AND abs(number - n.value_num) <= abs(n.value_num) / 1e6 THEN NULL
              ELSE 'wrong' END AS finding
  FROM old o FULL JOIN new_records n ON o.db = n.db AND o.hash_key = n.hash_key AND o.field = n.field
)
SELECT db, hash_key, field, finding, stored_value, true_text, true_num FROM compared WHERE finding IS NOT NULL"""

# Query name -> reference SQL. A stream's final state must equal its batch result.
ORACLE_SQL = {
    "total_distance": TOTAL_DISTANCE_SQL,
    "avg_speed": AVG_SPEED_SQL,
    "trailing_avg_speed": TRAILING_AVG_SPEED_SQL,
    "vehicle_summary": VEHICLE_SUMMARY_SQL,
    "peak_speed_per_minute": PEAK_SPEED_PER_MINUTE_SQL,
    "fastest_vehicle_per_minute": FASTEST_VEHICLE_PER_MINUTE_SQL,
    "fastest_vehicle_per_second": FASTEST_VEHICLE_PER_SECOND_SQL,
    "time_bucket_keys": TIME_BUCKET_KEYS_SQL,
    "vehicle_trips": VEHICLE_TRIPS_SQL,
    "location_visits": LOCATION_VISITS_SQL,
    "trip_flows": TRIP_FLOWS_SQL,
    "nearest_vehicles": NEAREST_VEHICLES_SQL,
    "enrich_daily": ENRICH_DAILY_SQL,
    "store_audit": STORE_AUDIT_SQL,
    "location_counts_many_places": LOCATION_COUNTS_MANY_PLACES_SQL,
    "store_compaction": STORE_COMPACTION_SQL,
    "latest_position": LATEST_POSITION_SQL,
    "location_counts": LOCATION_COUNTS_SQL,
    "within_radius": WITHIN_RADIUS_SQL,
    "radius_count": RADIUS_COUNT_SQL,
    "decode_enriched": DECODE_ENRICHED_SQL,
    "decode_raw": DECODE_RAW_SQL,
    "quarantine_rejected": QUARANTINE_REJECTED_SQL,
    "ping_pairs": PING_PAIRS_SQL,
    "enrich_backfill": ENRICH_BACKFILL_SQL,
    "raw_total_distance": RAW_TOTAL_DISTANCE_SQL,
    "unpaired_pings": UNPAIRED_PINGS_SQL,
    "late_pings": LATE_PINGS_SQL,
    "store_read_latest": STORE_READ_LATEST_SQL,
    "store_bucket_records": STORE_BUCKET_RECORDS_SQL,
    "store_vehicle_records": STORE_VEHICLE_RECORDS_SQL,
    "store_upsert": STORE_UPSERT_SQL,
    "fleet_end_to_end": FLEET_END_TO_END_SQL,
    "stream_total_distance": TOTAL_DISTANCE_SQL,
    "stream_avg_speed": AVG_SPEED_SQL,
    "stream_trailing_avg_speed": TRAILING_AVG_SPEED_SQL,
    "stream_peak_speed": PEAK_SPEED_PER_MINUTE_SQL,
    "stream_latest_position": LATEST_POSITION_SQL,
    "stream_fastest_vehicle": FASTEST_VEHICLE_PER_MINUTE_SQL,
    "stream_location_counts": LOCATION_COUNTS_SQL,
    "stream_vehicle_summary": VEHICLE_SUMMARY_SQL,
    "stream_decode_raw": DECODE_RAW_SQL,
    "metrics_stream": STORE_METRICS_SQL,
    "metrics_restart": STORE_METRICS_SQL,
}
