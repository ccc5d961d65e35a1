"""Alerts when vehicles enter or leave named places, from a stream of enriched pings.

Each vehicle keeps its known position: the row with the greatest time so far,
ties to the greatest latitude, then longitude. Only a row beyond it is a move, so late
and repeated messages raise no alert, and a batch costs work for the
vehicles that moved, not for the whole fleet. Moves are then held against the
places: those around the new position but not the old are entered, and the
other way round they are left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.operators.proximity import CircleIndex
from fleetlens.schemas import ARRIVAL_ORDER

_POSITION = ["ts_us", "latitude", "longitude"]
_MOVES = "vehicle_id string, move long, ts_us long, latitude double, longitude double, old_latitude double, old_longitude double"
_STATE = "ts_us long, latitude double, longitude double"


def records_so_far(rows: pd.DataFrame) -> np.ndarray:
    """Marks the rows that are greater than every row before them, by their columns in turn; NaN is greatest."""
    values = np.array([pd.factorize(rows[c], sort=True, use_na_sentinel=True)[0] for c in rows.columns])
    values[values < 0] = len(rows)
    order = np.lexsort(values[::-1])
    new = (values[:, order[1:]] != values[:, order[:-1]]).any(0)
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.concatenate(([0], np.cumsum(new)))[: len(rows)]
    best = np.maximum.accumulate(rank)
    return np.concatenate(([True], rank[1:] > best[:-1]))[: len(rows)]


def _moves(key, batches, state):
    new = pd.concat(list(batches)).sort_values(["arrival_us", *ARRIVAL_ORDER[1:]], kind="stable")[_POSITION]
    known = pd.DataFrame([state.get] if state.exists else [], columns=_POSITION)
    rows = pd.concat([known, new]) if len(known) else new
    rows = rows[records_so_far(rows)]
    state.update((int(rows["ts_us"].iloc[-1]), float(rows["latitude"].iloc[-1]), float(rows["longitude"].iloc[-1])))
    old = rows[["latitude", "longitude"]].shift(1).add_prefix("old_")
    moves = pd.concat([rows, old], axis=1).iloc[len(known) :]
    if len(moves):
        yield moves.assign(vehicle_id=key[0], move=np.arange(len(moves)))[["vehicle_id", "move", *_POSITION, "old_latitude", "old_longitude"]]


def position_changes(enriched: DataFrame) -> DataFrame:
    """A stream of every change of a vehicle's known position, numbered within its micro-batch, with the position before it.

    ``enriched`` carries the place of each message in its topic besides the six fields. The first position of a vehicle
    has NaN, which lies in no place, as the one before.
    """
    rows = enriched.select(
        "vehicle_id", F.unix_micros("timestamp").alias("ts_us"), "latitude", "longitude",
        F.unix_micros("ingest_time").alias("arrival_us"), *ARRIVAL_ORDER[1:],
    )
    return rows.groupBy("vehicle_id").applyInPandasWithState(_moves, _MOVES, _STATE, "append", GroupStateTimeout.NoTimeout)


def place_alerts(moves: DataFrame, places: CircleIndex) -> DataFrame:
    """One row for each place that a move entered or left: ``location, vehicle_id, change, timestamp``."""
    ends = F.array(
        F.struct(F.lit(1).alias("now"), "latitude", "longitude"),
        F.struct(F.lit(-1).alias("now"), F.col("old_latitude").alias("latitude"), F.col("old_longitude").alias("longitude")),
    )
    inside = places.points_inside(moves.select("vehicle_id", "move", "ts_us", F.inline(ends)))
    changes = inside.groupBy("location", "vehicle_id", "move", "ts_us").agg(F.sum("now").alias("change")).where("change <> 0")
    change = F.when(F.col("change") > 0, "entered").otherwise("left")
    return changes.select("location", "vehicle_id", change.alias("change"), F.timestamp_micros("ts_us").alias("timestamp"))
