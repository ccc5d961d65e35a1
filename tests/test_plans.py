"""Physical plans: no Python in row paths, no all-pairs joins, filters and columns pushed to the scan."""

from __future__ import annotations

import os

from fleetlens.operators import metrics, proximity
from fleetlens.plans import jobs, pipelines
from fleetlens.sources.messages import read_landed, read_locations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_is_one_equi_join_without_python(spark, sf001):
    df = pipelines.enriched_from_messages(read_landed(spark, os.path.join(sf001, "ping_messages.parquet")))
    plan = _plan(df)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "HashJoin" in plan


def test_filters_on_decoded_columns_parse_nothing_again(spark, sf001):
    plan = _plan(pipelines.pings_from_messages(read_landed(spark, os.path.join(sf001, "ping_messages.parquet"))))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("try_cast" in line or "RLIKE" in line for line in filters)


def test_scan_reads_only_the_value_column(spark, sf001):
    df = pipelines.enriched_from_messages(read_landed(spark, os.path.join(sf001, "ping_messages.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_proximity_is_a_broadcast_equi_join(spark, sf001):
    positions = metrics.latest_position(jobs._enriched(spark, sf001))
    locs = read_locations(spark, os.path.join(sf001, "locations.parquet"))
    plan = _plan(proximity.location_counts(positions, locs))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_metrics_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(metrics.vehicle_totals(jobs._enriched(spark, sf001)))
    assert "partial_sum" in plan and "partial_avg" in plan
    assert "Window" not in plan


def test_trailing_average_joins_on_vehicle_and_time_bucket(spark, sf001):
    plan = _plan(metrics.trailing_avg_speed(jobs._enriched(spark, sf001)))
    assert "Window" not in plan
    assert "k_bucket" in plan


def test_repeated_timestamps_meet_only_their_predecessors(spark):
    from pyspark.sql import functions as F

    from fleetlens.operators.enrich import pair_with_previous

    # Made up: one device whose clock is stuck for 200,000 pings, then 3 pings a second later.
    stuck = spark.range(200_000).select(F.lit("A").alias("vehicle_id"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"), F.timestamp_seconds(F.lit(100)).alias("timestamp"))
    assert pair_with_previous(stuck).count() == 0
    later = stuck.limit(3).withColumn("timestamp", F.timestamp_seconds(F.lit(101)))
    assert pair_with_previous(stuck.limit(1000).unionByName(later)).count() == 3000
