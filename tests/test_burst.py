"""The burst rule against a direct sequential implementation."""

import datetime
import random

import pytest

from pdulens.operators.alerts import burst_fires


def brute_force(times_s):
    """Sequential rule: fire at i (0-based) if i>=4, t[i]-t[i-4] < 60 and no fire in i-4..i-1."""
    order = sorted(range(len(times_s)), key=lambda i: (times_s[i], i))
    fired, last = [], -10
    for pos, i in enumerate(order):
        if pos >= 4 and times_s[i] - times_s[order[pos - 4]] < 60 and pos - last >= 5:
            fired.append(i)
            last = pos
    return sorted(fired)


def _frame(spark, times_s, keys=None):
    base = datetime.datetime(2026, 1, 1)
    rows = [(i, base + datetime.timedelta(seconds=t), (keys[i] if keys else None)) for i, t in enumerate(times_s)]
    return spark.createDataFrame(rows, "rid long, t timestamp, k string")


@pytest.mark.parametrize("times,want", [
    ([0, 10, 20, 30, 40], [40]),
    ([0, 10, 20, 30], []),
    ([0, 15, 30, 45, 60], []),
    ([0, 15, 30, 45, 60, 61], [61]),
    (list(range(10)), [4, 9]),
    ([58, 59, 60, 61, 62], [62]),
])
def test_fixture_cases(spark, times, want):
    fired = burst_fires(_frame(spark, times), "t", ["rid"]).collect()
    got = sorted(int((r.t - datetime.datetime(2026, 1, 1)).total_seconds()) for r in fired)
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_streams_match_sequential_rule(spark, seed):
    rnd = random.Random(seed)
    times, t = [], 0.0
    for _ in range(600):
        t += rnd.choice([0.0, 0.5, 3, 9, 14, 20, 61, 400, 3700])
        times.append(round(t, 3))
    want = brute_force(times)
    # Small chunks force many chunk boundaries, including bursts that cross them.
    fired = burst_fires(_frame(spark, times), "t", ["rid"], chunk_us=90_000_000).select("rid").collect()
    assert sorted(r.rid for r in fired) == want


def test_per_key_rule(spark):
    times = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    keys = ["a", "b"] * 5
    fired = burst_fires(_frame(spark, times, keys), "t", ["rid"], keys=["k"]).collect()
    assert sorted((r.k, r.rid) for r in fired) == [("a", 8), ("b", 9)]
    nulls = burst_fires(_frame(spark, times, [None] * 10), "t", ["rid"], keys=["k"]).count()
    assert nulls == 2
