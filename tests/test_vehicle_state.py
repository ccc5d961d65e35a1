"""State kept for each vehicle on streams, against plain scans of all pings, wherever micro-batches are cut."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fleetlens.streaming import alerts, own_clock

SECOND = 1_000_000


class State:
    """Holds one vehicle's state between calls, as a stream does."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _run(update, pings: pd.DataFrame, cuts: list[int]) -> list[tuple]:
    state, out = State(), []
    for a, b in zip([0, *cuts], [*cuts, len(pings)]):
        if a < b:
            part = pings.iloc[a:b]
            out += [tuple(r) for rows in update(("v",), iter([part[::2], part[1::2]] if b - a > 1 else [part]), state) for r in rows.to_numpy().tolist()]
    return out


@pytest.mark.parametrize("seed", range(4))
def test_pairs_are_late_by_their_own_clock_only(seed):
    rng = random.Random(seed)
    rows = [(t // 3, (t + rng.choice((0, 0, 1, -2, -9, -10, -11, -12, 15))) * SECOND, float(rng.randrange(3)), 0.0) for t in range(200)]
    pings = pd.DataFrame(rows, columns=["arrival_us", "ts_us", "latitude", "longitude"])
    on_time = []
    for arrival, ts, lat, lon in rows:
        seen = [u for a, u, _, _ in rows if a < arrival]
        if not seen or ts >= max(seen) - 10 * SECOND:
            on_time.append((ts, lat, lon))
    expected = Counter((*a, *b) for a in on_time for b in on_time if a[0] == b[0] + SECOND)
    for cuts in ([], [1, 2, 50, 51, 120], list(range(1, 200))):
        got = Counter(tuple(r[1:]) for r in _run(own_clock._pair_up(SECOND, 10 * SECOND), pings, cuts))
        assert got == expected and sum(got.values()) > 50


def test_only_rows_beyond_the_known_position_are_moves():
    rng, nan = random.Random(9), float("nan")
    rows = [(k, 0, k, rng.randrange(12), rng.choice((1.0, 2.0, nan)), rng.choice((5.0, -5.0, nan))) for k in range(60)]
    pings = pd.DataFrame(rows, columns=["arrival_us", "topic_partition", "msg_offset", "ts_us", "latitude", "longitude"])

    def rank(row):
        return tuple((np.isnan(x), 0 if np.isnan(x) else x) for x in row[3:])

    best, expected = None, []
    for row in rows:
        if best is None or rank(row) > rank(best):
            expected.append((*row[3:], *(best[4:] if best else (nan, nan))))
            best = row
    for cuts in ([], [1, 7, 30], list(range(1, 60))):
        got = [r[2:] for r in _run(alerts._moves, pings, cuts)]
        assert str(got) == str(expected)
