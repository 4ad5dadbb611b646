"""Trip questions against their reference SQL; the HyperLogLog estimate against exact counts."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripcraft.plans import trip_questions as q

CASES = [
    (q.short_trips_in_month, q.SHORT_TRIPS_IN_MONTH_SQL),
    (q.longest_trip_day, q.LONGEST_TRIP_DAY_SQL),
    (q.top_revenue_pickup_zone_on_day, q.TOP_REVENUE_PICKUP_ZONE_ON_DAY_SQL),
    (q.largest_tip_dropoff_zone, q.LARGEST_TIP_DROPOFF_ZONE_SQL),
    (q.trips_on_day, q.TRIPS_ON_DAY_SQL),
    (q.longest_trip_hours_by_day, q.LONGEST_TRIP_HOURS_BY_DAY_SQL),
    (q.least_frequent_pickup_zone, q.LEAST_FREQUENT_PICKUP_ZONE_SQL),
    (q.zone_trip_counts, q.ZONE_TRIP_COUNTS_SQL),
    (q.zero_fare_count, q.ZERO_FARE_COUNT_SQL),
    (q.vendor_distinct_count, q.VENDOR_DISTINCT_COUNT_SQL),
    (q.trips_per_day_and_zone, q.TRIPS_PER_DAY_AND_ZONE_SQL),
    (q.fhv_staged_rows_year, q.FHV_STAGED_ROWS_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_first_rows_are_input_rows(spark, sf001):
    from tripcraft.session import read_table

    rows = q.first_n_rows(spark, sf001).collect()
    assert len(rows) == 20
    sample = spark.createDataFrame(rows, read_table(spark, sf001, "yellow_trips").schema)
    assert sample.exceptAll(read_table(spark, sf001, "yellow_trips")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_key_estimate_within_five_percent(spark, data_root, folder):
    from tripcraft.functions.columns import month_start
    from tripcraft.session import read_table

    d = f"{data_root}/{folder}"
    yellow = read_table(spark, d, "yellow_trips")
    exact = (
        yellow.select(month_start("tpep_pickup_datetime").alias("m"), "VendorID", "tpep_pickup_datetime", "PULocationID")
        .distinct()
        .groupBy("m")
        .count()
    )
    est = q.approx_distinct_trip_keys_by_month(spark, d)
    joined = est.join(exact, est.pickup_month.eqNullSafe(exact.m), "full").collect()
    assert joined
    for r in joined:
        assert r["count"] is not None and r.distinct_keys_estimate is not None
        assert abs(r.distinct_keys_estimate - r["count"]) <= 0.05 * r["count"]
