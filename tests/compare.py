"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("ping_messages", "enriched_messages", "locations", "store_snapshot", "places", "store_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, query: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(query)
    names, types = rel.columns, [str(t) for t in rel.types]
    proj = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        proj.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    out = con.sql(f"SELECT {', '.join(proj)} FROM ({query})").fetchall()
    return names, out


def _canon(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 4)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in (_canon(v) for v in row))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(df: DataFrame, con, query: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    names, expected = _duck_rows(con, query)
    if [c.lower() for c in names] != [c.lower() for c in df.columns]:
        return [f"columns differ: spark {df.columns} vs sql {names}"]
    got = _spark_rows(df)
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count: spark {len(got)} vs sql {len(expected)}")
    got_s, exp_s = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for g, e in zip(got_s, exp_s):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark {g} != sql {e}")
            if len(problems) >= max_report:
                break
    return problems
