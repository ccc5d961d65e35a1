"""Pairing that judges lateness by each vehicle's own clock.

A watermark is one time for all vehicles, so a single device with a fast clock
makes everyone else's pings late, and so does a vehicle that sends its backlog after hours of
silence. Here each vehicle keeps its own greatest time. A ping is late when it
lies more than the delay behind the greatest time of the same vehicle's pings that arrived
before it. The pings that a later one could still pair with are kept as state, which
spans the delay and one step, however long the stream runs.

The pings must come in order of arrival; where micro-batches are cut makes no
difference. One vehicle's pings of a micro-batch are worked on together, so
bound micro-batches by files or offsets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.operators.enrich import PREFIX, enrich_pairs
from fleetlens.plans.pipelines import pings_from_messages
from fleetlens.schemas import RAW_FIELDS

_POINT = ["ts_us", "latitude", "longitude"]
_PAIRS = "vehicle_id string, ts_us long, latitude double, longitude double, p_ts_us long, p_latitude double, p_longitude double"
# Greatest time before the last arrival, the last arrival, and greatest time up to it; then the pings kept.
_STATE = "before_us long, arrival_us long, newest_us long, ts_us array<bigint>, latitude array<double>, longitude array<double>"
_NEVER = -(1 << 62)


def progress_before(arrival: np.ndarray, ts: np.ndarray, before: int, last_arrival: int, newest: int) -> np.ndarray:
    """For each ping, in order of arrival, the greatest time among those that arrived strictly earlier."""
    seen = np.maximum.accumulate(np.concatenate(([newest], ts)))
    first = np.searchsorted(arrival, arrival, side="left")
    return np.where(arrival <= last_arrival, before, seen[first])


def _pair_up(step_us: int, delay_us: int):
    def update(key, batches, state):
        before, last_arrival, newest, *held = state.get if state.exists else (_NEVER, _NEVER, _NEVER, [], [], [])
        held = pd.DataFrame(dict(zip(_POINT, held))).astype({"ts_us": "int64", "latitude": "float64", "longitude": "float64"})
        new = pd.concat(list(batches)).sort_values("arrival_us", kind="stable")
        ts, arrival = new["ts_us"].to_numpy(), new["arrival_us"].to_numpy()
        progress = progress_before(arrival, ts, before, last_arrival, newest)
        on_time = new.loc[ts >= progress - delay_us, _POINT]
        both = pd.concat([held.assign(new=False), on_time.assign(new=True)])
        pairs = both.assign(p_ts_us=both["ts_us"] - step_us).merge(both.add_prefix(PREFIX), on=f"{PREFIX}ts_us")
        pairs = pairs[pairs["new"] | pairs[f"{PREFIX}new"]]
        if arrival[-1] > last_arrival:
            before, last_arrival = int(progress[-1]), int(arrival[-1])
        newest = int(max(newest, ts.max()))
        kept = both[both["ts_us"] >= before - delay_us - step_us]
        state.update((before, last_arrival, newest, *(kept[c].tolist() for c in _POINT)))
        if len(pairs):
            yield pairs.assign(vehicle_id=key[0])[["vehicle_id", *_POINT, *(PREFIX + c for c in _POINT)]]

    return update


def own_clock_stream(raw_messages: DataFrame, delay_seconds: int = 10, step_seconds: int = 1) -> DataFrame:
    """Raw message stream to enriched pings, but for pairs with a ping that is late by its own vehicle's clock."""
    pings = pings_from_messages(raw_messages, keep=("ingest_time",)).select(
        "vehicle_id", F.unix_micros("timestamp").alias("ts_us"), "latitude", "longitude", F.unix_micros("ingest_time").alias("arrival_us")
    )
    pairs = pings.groupBy("vehicle_id").applyInPandasWithState(
        _pair_up(step_seconds * 1_000_000, delay_seconds * 1_000_000), _PAIRS, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    # On its way out of pandas a NaN turns into null, which no valid ping has.
    places = {c: F.coalesce(c, F.lit(float("nan"))) for c in ("latitude", "longitude", f"{PREFIX}latitude", f"{PREFIX}longitude")}
    pairs = pairs.withColumns({**places, "timestamp": F.timestamp_micros("ts_us")})
    return enrich_pairs(pairs.select(*RAW_FIELDS, f"{PREFIX}latitude", f"{PREFIX}longitude"), step_seconds)
