"""Late events per window against a running maximum over made-up events."""

from __future__ import annotations

import datetime as dt
import random

from tripcraft.streaming.lateness import late_events_by_window

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 10, 6)


def _expected(times: list[dt.datetime]) -> dict:
    newest, found = None, {}
    for t in times:
        window = START + (t - START) // HOUR * HOUR
        late = newest is not None and newest >= window + HOUR + dt.timedelta(seconds=5)
        events, lates = found.get(window, (0, 0))
        found[window] = events + 1, lates + late
        newest = t if newest is None else max(newest, t)
    return {w: n for w, n in found.items() if n[1]}


def test_late_events_equal_a_running_maximum(spark):
    chance = random.Random(5)
    times = [START + dt.timedelta(minutes=i * 3, seconds=chance.randrange(-9000, 900)) + HOUR * 3 for i in range(300)]
    # On the edges: exactly the end of a window plus the bound closes it, a second less does not.
    times = [START + dt.timedelta(hours=1, seconds=4), START, START + dt.timedelta(hours=1, seconds=5), START, *times]
    events = spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(len(times), None)], "n long, event_time timestamp")
    sink = spark.createDataFrame([(START, 2)], "window_start timestamp, num_trips long")
    rows = late_events_by_window(events, sink, ["n"]).collect()
    assert {r.window_start: (r.events, r.late_events) for r in rows} == _expected(times)
    assert {r.window_start: r.dropped_events for r in rows}[START] == _expected(times)[START][0] - 2


def test_no_events_no_rows(spark):
    events = spark.createDataFrame([], "n long, event_time timestamp")
    sink = spark.createDataFrame([], "window_start timestamp, num_trips long")
    assert late_events_by_window(events, sink, ["n"]).count() == 0
