"""Bucketed sessions equal a brute-force sessionization, whatever the bucket width."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tripcraft.operators.sessions import sessions


def brute_force(events, gap):
    out = []
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > gap:
                out.append((start, last + dt.timedelta(seconds=gap), key, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((start, last + dt.timedelta(seconds=gap), key, n))
    return sorted(out, key=lambda r: (r[2] is None, r[2] or 0, r[0]))


def test_gap_edges(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    events = [(1, base), (1, base + dt.timedelta(minutes=5)), (1, base + dt.timedelta(minutes=10, seconds=1))]
    df = spark.createDataFrame(events, "k int, t timestamp")
    rows = sorted(tuple(r) for r in sessions(df, ["k"], "t", 300).collect())
    assert rows == [(base, base + dt.timedelta(minutes=10), 1, 2),
                    (base + dt.timedelta(minutes=10, seconds=1), base + dt.timedelta(minutes=15, seconds=1), 1, 1)]


@pytest.mark.parametrize("bucket", [1, 60, 3600])
def test_matches_brute_force(spark, bucket):
    rng = random.Random(bucket)
    base = dt.datetime(2024, 1, 1)
    events = [(rng.choice([1, 2, 3, None]), base + dt.timedelta(seconds=rng.randint(0, 20000))) for _ in range(400)]
    events += [events[0], events[1]]
    df = spark.createDataFrame(events, "k int, t timestamp")
    got = sorted((tuple(r) for r in sessions(df, ["k"], "t", 300, bucket_seconds=bucket).collect()),
                 key=lambda r: (r[2] is None, r[2] or 0, r[0]))
    want = [(s, e, k, n) for s, e, k, n in brute_force(events, 300)]
    assert got == want
