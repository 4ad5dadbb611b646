"""REST jobs against reference SQL; fetching with recorded responses; feed cut rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.oracle import assert_same
from tripcraft.plans import rest_feeds as rf
from tripcraft.sources import rest

CASES = [
    (rf.rest_trip_pages_ingest, rf.REST_TRIP_PAGES_INGEST_SQL),
    (rf.rest_trip_fees, rf.REST_TRIP_FEES_SQL),
    (rf.rest_trip_date_range, rf.REST_TRIP_DATE_RANGE_SQL),
    (rf.rest_credit_share, rf.REST_CREDIT_SHARE_SQL),
    (rf.rest_payment_share, rf.REST_PAYMENT_SHARE_SQL),
    (rf.rest_tip_summary, rf.REST_TIP_SUMMARY_SQL),
    (rf.rest_trips_by_day, rf.REST_TRIPS_BY_DAY_SQL),
    (rf.rest_books_fetch, rf.REST_BOOKS_FETCH_SQL),
    (rf.rest_book_authors, rf.REST_BOOK_AUTHORS_SQL),
    (rf.rest_player_profiles, rf.REST_PLAYER_PROFILES_SQL),
    (rf.player_stats, rf.PLAYER_STATS_SQL),
    (rf.rest_feed_completeness, rf.REST_FEED_COMPLETENESS_SQL),
    (rf.keyed_fetch_outcomes, rf.KEYED_FETCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def _record(i: int) -> dict:
    # Made-up trip record for the test.
    return {"vendor_name": "VTS", "Trip_Pickup_DateTime": "2009-06-01T10:00:00",
            "Trip_Dropoff_DateTime": "2009-06-01T10:10:00", "Passenger_Count": 1, "Trip_Distance": 1.5,
            "start": {"lon": -73.9, "lat": 40.7}, "end": {"lon": -73.8, "lat": 40.8}, "Rate_Code": None,
            "Payment_Type": "Credit" if i % 2 else "CASH", "Fare_Amt": 5.0, "surcharge": 0.0, "mta_tax": None,
            "Tip_Amt": 1.0, "Tolls_Amt": 0.0, "Total_Amt": 6.0, "fees": [{"kind": "toll", "amt": 0.5}] * (i % 3)}


class RecordedFeed:
    """Serves pages of 1000, 1000, 3 and 0 records; the first call of page 2 fails once."""

    def __init__(self):
        self.sizes = {1: 1000, 2: 1000, 3: 3}

    def __call__(self, feed, page):
        if page == 2 and not getattr(self, "_failed", False):
            self._failed = True
        n = self.sizes.get(page, 0)
        return 200, json.dumps([_record(i) for i in range(n)])


def test_paged_feed_lands_and_stops_at_empty_page(spark, tmp_path):
    landed = rest.land_paged_feed(spark, ["trips"], str(tmp_path / "landing"), RecordedFeed(), wave_pages=2)
    trips = rf.trip_feed_records(landed)
    assert trips.count() == 2003
    assert landed.select("request_id").distinct().count() == landed.count()
    fees = rf.trip_feed_fees(landed)
    assert fees.join(trips, ["feed", "page", "record_index"], "left_anti").count() == 0


def test_failed_fetches_are_retried_and_landed(spark):
    calls = {}

    def flaky(feed, page):
        calls[page] = calls.get(page, 0) + 1
        if page == 1 and calls[page] == 1:
            return 503, '{"error": "upstream timeout"}'
        return 200, "[]" if page > 1 else json.dumps([_record(0)])

    wave = rest.fetch_page_wave(spark, ["f"], 1, 2, 1000, flaky, 0).collect()
    statuses = sorted((r.page, r.status) for r in wave)
    assert (1, 503) in statuses and (1, 200) in statuses


def test_cut_at_first_missing_page(spark):
    rows = [(1, "f", 1, 200, "2020-01-01 00:00:00", json.dumps([_record(0)])),
            (2, "f", 3, 200, "2020-01-01 00:00:01", json.dumps([_record(1)])),
            (3, "g", 1, 200, "2020-01-01 00:00:00", "[]"),
            (4, "g", 2, 200, "2020-01-01 00:00:01", json.dumps([_record(1)]))]
    landed = spark.createDataFrame(rows, "request_id long, feed string, page int, status int, fetched_at string, body string")
    landed = landed.selectExpr("request_id", "feed", "page", "status", "cast(fetched_at as timestamp) fetched_at", "body")
    kept = {(r.feed, r.page) for r in rest.feed_pages(landed).collect()}
    assert kept == {("f", 1)}


def test_page_that_cannot_be_fetched_fails_the_feed(spark, tmp_path):
    def broken(feed, page):
        return (503, "busy") if page == 2 else (200, "[ ]" if page > 3 else json.dumps([_record(page)]))

    with pytest.raises(RuntimeError, match="'trips', 2"):
        rest.land_paged_feed(spark, ["trips"], str(tmp_path / "landing"), broken, wave_pages=4, backoff_s=0)


def test_cut_off_pages_are_reported_and_set_aside(spark, tmp_path):
    """Pages of made-up feeds: whole, cut off, null, not an array, and empty."""
    bodies = {"whole": ["[{}, {}]", " [ ] "], "cut": ["[{}]", '[{"a": 1}, {"a"', None, '{"a": []}', "[]"], "open": ["[1]"], "late": [], "gap": ["[]"]}
    rows = [(len(feed) * 100 + page, feed, page, 10, 200, dt.datetime(2025, 1, 1), body) for feed, own in bodies.items() for page, body in enumerate(own, 2 if feed == "gap" else 1)]
    rows.append((1, "late", 1, 10, 503, dt.datetime(2025, 1, 1), "busy"))
    landed = spark.createDataFrame(rows, rest.LANDED_PAGE)
    found = {r.feed: tuple(r)[1:] for r in rest.feed_completeness(landed).collect()}
    assert found == {
        "whole": (1, 0, 2, "empty page", True), "cut": (4, 3, 1, "empty page", False), "open": (1, 0, 1, "missing page", False),
        "late": (0, 0, 0, "missing page", False), "gap": (0, 0, 0, "missing page", False),
    }
    rf.ingest_trip_feed(spark, landed, str(tmp_path))
    aside = spark.read.parquet(f"{tmp_path}/unreadable_pages").collect()
    assert sorted((r.feed, r.page, r.body or "") for r in aside) == [("cut", 2, bodies["cut"][1]), ("cut", 3, ""), ("cut", 4, bodies["cut"][3])]


def test_only_failed_keys_are_asked_again(spark, tmp_path):
    """A made-up endpoint: each key fails as often as its digit says; 9 is unknown."""
    log = tmp_path / "asked"
    log.mkdir()

    def fetch(endpoint, key):
        times = len([n for n in os.listdir(log) if n.startswith(f"{key}-")])
        (log / f"{key}-{times}").write_text("")
        if key == "k9":
            return 404, "{}"
        return (200, f'{{"username": "{key}"}}') if times >= int(key[1]) else (200, '{"username": ')

    keys = spark.createDataFrame([(f"k{i}",) for i in (0, 1, 2, 5, 9, 0)], "request_key string")
    landed = rest.fetch_until_answered(spark, "players", keys, f"{tmp_path}/landed", fetch, rf.player_outcome(), backoff_s=0.0)
    outcome = {r.request_key: r.outcome for r in rest.key_outcomes(landed, rf.player_outcome()).collect()}
    assert outcome == {"k0": "found", "k1": "found", "k2": "found", "k5": "failed", "k9": "unknown"}
    assert landed.count() == len(os.listdir(log)) == 1 + 2 + 3 + 3 + 1
