"""Every batch job equals its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import jobs
from fleetlens.plans.sql import ORACLE_SQL

from compare import diff_rows, duck

BATCH = sorted(n for n in ORACLE_SQL if hasattr(jobs, f"{n}_job"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, f"{name}_job")(spark, folder)
    assert diff_rows(df, con, ORACLE_SQL[name]) == []


def _decoded(spark, messages, schema):
    from fleetlens.functions.codec import decode_messages

    return decode_messages(messages.withColumn("k", messages.msg_key), schema, keep=("k",))


def test_published_enriched_messages_decode_to_the_backfill(spark, folder, con):
    from pyspark.sql import functions as F

    from fleetlens.plans.sql import ENRICH_BACKFILL_SQL
    from fleetlens.schemas import ENRICHED_PING

    msgs = jobs.publish_enriched_job(spark, folder)
    rows = _decoded(spark, msgs, ENRICHED_PING)
    assert rows.where(F.col("k") != F.encode("vehicle_id", "UTF-8")).count() == 0
    assert diff_rows(rows.drop("k"), con, ENRICH_BACKFILL_SQL) == []


def test_published_raw_messages_decode_to_the_valid_pings(spark, folder, con):
    from fleetlens.plans.sql import RAW_DECODED
    from fleetlens.schemas import RAW_PING

    msgs = jobs.publish_raw_pings_job(spark, folder)
    rows = _decoded(spark, msgs, RAW_PING).drop("k")
    sql = f'WITH {RAW_DECODED} SELECT vehicle_id, latitude, longitude, "timestamp" FROM valid_pings'
    assert diff_rows(rows, con, sql) == []
