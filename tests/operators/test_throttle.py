"""Tests that the parallel throttle emits the same records as a sequential scan of the log."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from emberlog.operators.throttle import throttle
from emberlog.plans.skew import SLICE_ROWS_SETTING
from tests.support.tables import timestamp_at, collect_tuples

WAIT = timedelta(seconds=10)
# Possible time deltas, in seconds, between consecutive records for each key.
ARRIVAL_PATTERNS = {
    "dense": [0.1, 0.37, 0.5],
    "crowded cells": [0.001, 0.002, 0.01] * 30 + [1.7, 4],
    "regular": [1],
    "exactly the wait": [10],
    "just short": [9.999999],
    "bursts": [0, 0, 1, 3, 45, 700],
    "disordered": [-30, -1, 0, 8, 29],
}


@pytest.mark.parametrize(("seed", "longest_array"), [(1, 2), (2, 900)])
def test_throttle_matches_sequential_reference(splitting, seed, longest_array):
    splitting.conf.set(SLICE_ROWS_SETTING, longest_array)
    rng, rows = random.Random(seed), []
    for key, deltas in ARRIVAL_PATTERNS.items():
        seconds = -rng.randrange(2_000_000_000)
        for offset in range(4000 if key in ("dense", "crowded cells") else 1000):
            seconds += rng.choice(deltas)
            rows.append((key, offset, timestamp_at(seconds)))

    expected = []
    last_emitted_at = {}
    record_counts = Counter()
    for key, offset, time in rows:
        if key not in last_emitted_at or time >= last_emitted_at[key] + WAIT:
            last_emitted_at[key] = time
            expected.append((key, offset, time, record_counts[key]))
        record_counts[key] += 1

    df = splitting.createDataFrame(
        rows, "key string, log_offset bigint, record_time timestamp"
    )
    assert collect_tuples(throttle(df, ["key"], WAIT)) == sorted(expected)
