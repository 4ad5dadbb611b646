"""Event questions and ride decoding against reference SQL; publishing as a round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripcraft.plans import event_questions as eq
from tripcraft.session import read_table

CASES = [
    (eq.busiest_five_minute_zone_window, eq.BUSIEST_FIVE_MINUTE_ZONE_WINDOW_SQL),
    (eq.peak_tip_hour, eq.PEAK_TIP_HOUR_SQL),
    (eq.longest_zone_session, eq.LONGEST_ZONE_SESSION_SQL),
    (eq.decode_ride_messages, eq.DECODE_RIDE_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_quarantine_reasons(spark):
    # Made-up messages for the test: valid, truncated, empty, missing key, wrong type, extra key.
    rows = [
        (1, '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9, "tpep_pickup_datetime": 1000}'),
        (2, '{"PULocationID": 1, "DOLoc'),
        (3, ""),
        (4, '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "tpep_pickup_datetime": 1000}'),
        (5, '{"PULocationID": 1.5, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9, "tpep_pickup_datetime": 1000}'),
        (6, '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9, "tpep_pickup_datetime": 1000, "x": 1}'),
        (7, '{"pulocationid": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9, "tpep_pickup_datetime": 1000}'),
    ]
    msgs = spark.createDataFrame(rows, "msg_offset long, payload string")
    good, bad = eq.decode_rides(msgs)
    assert sorted(r.msg_offset for r in good.collect()) == [1, 6]
    reasons = {r.msg_offset: r.reason for r in bad.collect()}
    assert set(reasons) == {2, 3, 4, 5, 7}
    assert "total_amount" in reasons[4] and "PULocationID" in reasons[7]
    assert good.where("msg_offset = 1").first().pickup_time == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_published_messages_round_trip(spark, sf001):
    published = eq.publish_green_trip_events(spark, sf001)
    trips = read_table(spark, sf001, "green_trips").where(
        (F.col("source_file") == "green_tripdata_2025-10.parquet")
        & F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull()
    ).collect()
    messages = [json.loads(r.value) for r in published.collect()]
    assert len(messages) == len(trips) > 0
    keys = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "string_lpep_pickup_datetime",
            "string_lpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
            "tip_amount", "total_amount"}
    assert all(set(m) == keys for m in messages)

    def expected(t):
        ms = lambda x: int(x.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (ms(t.lpep_pickup_datetime), ms(t.lpep_dropoff_datetime), t.lpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S"),
                t.lpep_dropoff_datetime.strftime("%Y-%m-%d %H:%M:%S"), t.PULocationID, t.DOLocationID,
                t.passenger_count if t.passenger_count is not None else 0, t.trip_distance, t.tip_amount, t.total_amount)

    got = sorted(tuple(m[k] for k in ["lpep_pickup_datetime", "lpep_dropoff_datetime", "string_lpep_pickup_datetime",
                                      "string_lpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
                                      "trip_distance", "tip_amount", "total_amount"]) for m in messages)
    want = sorted(expected(t) for t in trips)
    assert [tuple(map(str, g)) for g in got] == [tuple(map(str, w)) for w in want]
