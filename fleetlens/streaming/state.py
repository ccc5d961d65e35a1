"""Per-vehicle stream state for the trailing average speed.

Spark's ``window()`` gives fixed boundaries, but the trailing average spans
the five minutes ending at each vehicle's own latest ping. Each vehicle keeps
its recent pings (collapsed to one entry per distinct timestamp: speed sum
and row count) in ``applyInPandasWithState``. A batch merges its rows,
advances the vehicle's latest time, drops entries at or before ``latest -
span`` and emits the new mean. State per vehicle is bounded by the distinct
timestamps in one span; a row that arrives late but inside the span still
counts, and one older than the span can never count again, since a vehicle's
latest time only grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT_SCHEMA = "vehicle_id string, speed_5m_average double"
STATE_SCHEMA = "ts_us array<bigint>, speed_sum array<double>, rows array<bigint>"


def recent_rows(span_us: int):
    """Drops rows that a newer one of the same vehicle in the same batch puts out of the span.

    Runs before rows are grouped, so that a vehicle that sends most of a micro-batch
    hands only its last minutes to the task that holds its state.
    """

    def run(batches):
        for pdf in batches:
            newest = pdf.groupby("vehicle_id", dropna=False)["ts_us"].transform("max")
            yield pdf[pdf["ts_us"] > newest - span_us]

    return run


def _merge(span_us: int, *parts):
    """One entry per distinct timestamp in the span that ends at the latest; parts are (times, speed sums, row counts)."""
    ts, sums, rows = (np.concatenate(column) for column in zip(*parts))
    # Plain numpy sums keep NaN.
    uniq, inverse = np.unique(ts, return_inverse=True)
    sum_by_ts = np.zeros(uniq.size, dtype="float64")
    np.add.at(sum_by_ts, inverse, sums)
    rows_by_ts = np.bincount(inverse, weights=rows, minlength=uniq.size).astype("int64")
    keep = uniq > uniq[-1:] - span_us
    return uniq[keep], sum_by_ts[keep], rows_by_ts[keep]


def _trailing_update(span_us: int):
    def update(key, batches, state):
        held = state.get if state.exists else ([], [], [])
        held = tuple(np.asarray(column, dtype=t) for column, t in zip(held, ("int64", "float64", "int64")))
        for pdf in batches:
            if len(pdf):
                new = (pdf["ts_us"].to_numpy("int64"), pdf["speed"].to_numpy("float64"), np.ones(len(pdf), "int64"))
                held = _merge(span_us, held, new)
        ts, sums, rows = held
        if not ts.size:
            return
        state.update((ts.tolist(), sums.tolist(), rows.tolist()))
        yield pd.DataFrame({"vehicle_id": [key[0]], "speed_5m_average": [float(np.sum(sums) / np.sum(rows))]})

    return update


def trailing_avg_speed_stream(enriched: DataFrame, minutes: int = 5) -> DataFrame:
    """Streaming trailing mean speed per vehicle; emits the vehicles a batch changed (update mode)."""
    rows = enriched.select("vehicle_id", F.unix_micros("timestamp").alias("ts_us"), "speed")
    span_us = minutes * 60 * 1_000_000
    rows = rows.mapInPandas(recent_rows(span_us), rows.schema)
    return rows.groupBy("vehicle_id").applyInPandasWithState(
        _trailing_update(span_us),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
