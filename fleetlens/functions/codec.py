"""JSON message codec: landed ``msg_value`` bytes to typed pings and back.

Decoding uses ``from_json`` with a declared schema in permissive mode: unknown
fields are ignored, a field of the wrong type becomes null, and a value that
is not a JSON object (binary garbage, an array, empty, null) decodes to all
nulls. Timestamps without an offset are read as UTC; ``Z`` or an offset is
converted to UTC. Everything runs in the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import ENRICHED_PING, RAW_PING

# Parse options: offset-less times are UTC regardless of the session zone.
DECODE_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}

# Encode options: microseconds and an explicit UTC offset, so nothing is lost.
ENCODE_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def decode_json(value: Column | str, schema: T.StructType) -> Column:
    """Struct column decoded from a binary or string JSON value."""
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col.cast("string"), schema, DECODE_OPTIONS)


def _text_is_not_a_number(value: Column, name: str, raw: Column) -> Column:
    # Spark's reader turns the strings "NaN" and "Infinity" into doubles; on
    # the wire a number field given as text is invalid. Only a non-finite
    # result can come from such a string, so the text check runs for those
    # rare values alone.
    non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    quoted = raw.rlike('"' + re.escape(name) + r'"\s*:\s*"')
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(value)


# A full date and time, with or without seconds, fraction and offset.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"


def parse_timestamp(text: Column) -> Column:
    """An ISO-8601 date and time, in UTC unless it has an offset; null for anything else.

    Spark's own reader also takes numbers, and times without a date as times
    of the current day. One such value would move a stream's watermark for good.
    """
    # Nearly every text ends in Z or has no offset. The others fail this cast, and only they are looked at more closely.
    usual = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    has_offset = text.rlike("(Z|[+-]\\d{2}:\\d{2})$")
    in_utc = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    # The cast wants seconds; texts without them are rare, and get theirs only when it fails.
    with_seconds = F.regexp_replace(in_utc, r"([T ]\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    value = F.coalesce(*[t.try_cast("timestamp") for t in (usual, in_utc, with_seconds)])
    return F.when(text.rlike(_DATE_TIME), value)


def decode_messages(
    messages: DataFrame,
    schema: T.StructType = RAW_PING,
    keep: list[str] | tuple[str, ...] = ("topic_partition", "msg_offset"),
    value_col: str = "msg_value",
) -> DataFrame:
    """Flatten decoded ``value_col`` into the schema's columns, after ``keep``.

    The struct is flattened with ``inline(array(...))`` rather than by field
    access. Field access lets the optimizer substitute the parse into every
    predicate pushed down from above (``vehicle_id IS NOT NULL AND latitude
    IS NOT NULL ...``), which parses each message once per predicate. A
    generator's output cannot be substituted, so each message is parsed
    exactly once and filters run on plain columns. The checked columns go
    through a generator for the same reason: a filter on a timestamp would
    otherwise parse its text once more.
    """
    raw = "_raw_value"
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    as_sent = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in schema.fields])
    parsed = F.array(decode_json(value_col, as_sent))
    flat = messages.select(*keep, F.col(value_col).cast("string").alias(raw), F.inline(parsed))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = _text_is_not_a_number(c, f.name, F.col(raw))
        if f.name in times:
            c = parse_timestamp(c)
        cols.append(c.alias(f.name))
    checked = flat.select(*keep, F.explode(F.array(F.struct(*cols))).alias("_checked"))
    return checked.select(*keep, "_checked.*")


def decode_raw(messages: DataFrame, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Raw position messages to ``vehicle_id, latitude, longitude, timestamp``."""
    return decode_messages(messages, RAW_PING, keep)


def decode_enriched(messages: DataFrame, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Enriched messages to their six typed fields."""
    return decode_messages(messages, ENRICHED_PING, keep)


def _bare_non_finite(json_text: Column, numeric_fields: list[str]) -> Column:
    # to_json quotes non-finite doubles ("NaN", "Infinity"); the wire format
    # carries them as bare tokens. Only the named number fields are
    # rewritten, and a quote inside a JSON string is always escaped, so a text
    # value can never match. Rows without such a number aren't searched.
    if not numeric_fields:
        return json_text
    names = "|".join(re.escape(n) for n in numeric_fields)
    non_finite = reduce(or_, [F.isnan(n) | (F.abs(n) == F.lit(float("inf"))) for n in numeric_fields])
    bare = F.regexp_replace(json_text, f'"({names})":"(NaN|-?Infinity)"', '"$1":$2')
    return F.when(non_finite, bare).otherwise(json_text)


def encode_messages(rows: DataFrame, fields: list[str], key_col: str = "vehicle_id") -> DataFrame:
    """Keyed JSON messages: ``msg_key`` = UTF-8 key, ``msg_value`` = UTF-8 JSON of ``fields``.

    Numbers keep every digit (shortest round-trip form) and timestamps carry
    microseconds and a UTC offset, so decoding a message gives back its row.
    Non-finite doubles are written as the bare tokens ``NaN``/``Infinity``,
    which the decoder reads back as doubles.
    """
    types = dict((f.name, f.dataType) for f in rows.schema.fields)
    numeric = [c for c in fields if isinstance(types.get(c), (T.DoubleType, T.FloatType))]
    doc = F.to_json(F.struct(*[F.col(c) for c in fields]), ENCODE_OPTIONS)
    return rows.select(
        F.encode(F.col(key_col), "UTF-8").alias("msg_key"),
        F.encode(_bare_non_finite(doc, numeric), "UTF-8").alias("msg_value"),
    )
