"""The paged-feed cut equals a plain Python walk of the pages on random landed fetches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripcraft.sources import rest

# One landed fetch: (feed, page, status, seconds after a base time, empty body or not).
fetch = st.tuples(st.sampled_from(["f", "g"]), st.integers(1, 6), st.sampled_from([200, 200, 200, 503]),
                  st.integers(0, 50), st.booleans())


def walk(fetches):
    """Per feed, newest 200 fetch per page (then largest id); keep pages before the first missing or empty one."""
    newest = {}
    for rid, (feed, page, status, sec, empty) in enumerate(fetches):
        if status != 200:
            continue
        key = (feed, page)
        if key not in newest or (sec, rid) > newest[key][:2]:
            newest[key] = (sec, rid, empty)
    kept = set()
    for feed in {f for f, _ in newest}:
        page = 1
        while (feed, page) in newest and not newest[(feed, page)][2]:
            kept.add((feed, page))
            page += 1
    return kept


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fetches=st.lists(fetch, min_size=1, max_size=20))
def test_cut_matches_a_walk(spark, fetches):
    base = dt.datetime(2020, 1, 1)
    rows = [(rid, feed, page, status, base + dt.timedelta(seconds=sec), "[]" if empty else '[{"vendor_name": "x"}]')
            for rid, (feed, page, status, sec, empty) in enumerate(fetches)]
    landed = spark.createDataFrame(rows, "request_id long, feed string, page int, status int, fetched_at timestamp, body string")
    got = {(r.feed, r.page) for r in rest.feed_pages(landed).collect()}
    assert got == walk(fetches)
