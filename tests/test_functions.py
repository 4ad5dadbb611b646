"""Column helpers: safe and strict casts, code maps, defaults, epoch conversions, snake case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripcraft.functions.columns import epoch_millis, fill_default, map_codes, parse_wall_clock, snake_case, wall_clock_text
from tripcraft.plans.trip_questions import parse_passenger_text

# Vendor codes and names of the vendor lookup, as used by the vendor dimension.
VENDORS = {1: "Cobalt Meter Systems", 2: "Meridian Fleet Tech", 4: "Lantern Dispatch Co"}


def test_safe_cast_gives_null_and_strict_fails(spark):
    texts = spark.createDataFrame([("1",), ("n/a",), ("12",)], "passenger_text string")
    assert [r.passenger_count for r in parse_passenger_text(texts).collect()] == [1, None, 12]
    with pytest.raises(Exception):
        parse_passenger_text(texts, strict=True).collect()


def test_map_codes_without_default(spark):
    df = spark.createDataFrame([(1,), (6,), (None,), (4,)], "v int")
    assert [r.n for r in df.select(map_codes("v", VENDORS).alias("n")).collect()] == [
        "Cobalt Meter Systems", None, None, "Lantern Dispatch Co"]


def test_fill_default_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (2.0,)], "v double")
    assert [r.v for r in df.select(fill_default("v", 0.0, floating=True).alias("v")).collect()] == [0.0, 0.0, 2.0]


def test_epoch_and_wall_clock_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 6, 0, 0, 39),)], "t timestamp_ntz")
    row = df.select(epoch_millis("t").alias("ms"), wall_clock_text("t").alias("s")).first()
    assert row.ms == 1759708839000 and row.s == "2025-10-06 00:00:39"
    back = spark.createDataFrame([(row.s,)], "s string").select(F.unix_seconds(parse_wall_clock("s")).alias("u")).first()
    assert back.u == 1759708839


def test_snake_case_of_feed_keys():
    assert [snake_case(k) for k in ["Trip_Pickup_DateTime", "Fare_Amt", "vendor_name", "Passenger_Count"]] == [
        "trip_pickup_date_time", "fare_amt", "vendor_name", "passenger_count"]


def test_time_literals_do_not_depend_on_the_process_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from tripcraft.operators.filters import between, calendar, in_window

    rows = spark.sql("select timestamp_ntz'2025-11-15 00:30:00' as t union all select timestamp_ntz'2025-11-15 23:30:00'")
    day = dt.datetime(2025, 11, 15)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for kept in (calendar("t", 2025, 11, 15), in_window("t", day, day + dt.timedelta(days=1)), between("t", day, day.replace(hour=23, minute=30))):
            assert rows.where(kept).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_decoding_rejects_text_after_the_object_and_text_for_numbers(spark):
    """The broken payloads are made up for the test."""
    from pyspark.sql import types as T

    from tripcraft.functions.codecs import decode

    schema = T.StructType([T.StructField("trip_distance", T.DoubleType())])
    payloads = ['{"trip_distance": 1.5}', '{"trip_distance": 1.5} more', '{"trip_distance": "NaN"}', '{"trip_distance": 1.5},{"a": 1}', "[]", "", None]
    good, bad = decode(spark.createDataFrame([(p,) for p in payloads], "payload string"), schema, strict=True)
    assert [r.trip_distance for r in good.collect()] == [1.5] and bad.count() == 6
