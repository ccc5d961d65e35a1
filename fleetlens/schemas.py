"""Declared schemas of messages, pings and store records.

Schemas are fixed and never inferred: decoding with a declared schema is what
makes unknown JSON fields harmless and malformed fields null.
"""

from pyspark.sql import types as T

# A raw position as the devices send it.
RAW_PING = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A ping paired with the previous second: position plus distance and speed.
ENRICHED_PING = T.StructType(
    RAW_PING.fields
    + [
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
    ]
)

RAW_FIELDS = [f.name for f in RAW_PING.fields]
ENRICHED_FIELDS = [f.name for f in ENRICHED_PING.fields]

# A message as landed from a topic: its position in the topic plus key and value.
LANDED_MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

# Arrival order of landed messages.
ARRIVAL_ORDER = ["ingest_time", "topic_partition", "msg_offset"]

# A named circle for proximity counts.
LOCATION = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
    ]
)

# Export format of the keyed serving store: every value as text.
STORE_EXPORT = T.StructType(
    [
        T.StructField("db", T.IntegerType()),
        T.StructField("hash_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed store record: numbers in value_num, anything else in value_text.
STORE_RECORD = T.StructType(
    [
        T.StructField("db", T.IntegerType()),
        T.StructField("hash_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("value_num", T.DoubleType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_RECORD.fields]

# Store namespaces.
DB_VEHICLES = 0
DB_BUCKETS = 1
DB_LOCATIONS = 2
