"""Star-schema models against their reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripcraft.plans import star_schema as ss

CASES = [
    (ss.staged_yellow, ss.STG_YELLOW_TRIPS_SQL),
    (ss.staged_green, ss.STG_GREEN_TRIPS_SQL),
    (ss.staged_fhv, ss.STG_FHV_TRIPS_SQL),
    (ss.unioned_trips, ss.TRIPS_UNIONED_SQL),
    (ss.enriched_trips, ss.TRIPS_ENRICHED_DEDUP_SQL),
    (ss.fact_trips, ss.FCT_TRIPS_SQL),
    (ss.monthly_revenue, ss.MONTHLY_ZONE_REVENUE_SQL),
    (ss.duplicate_trip_keys, ss.DUPLICATE_TRIP_KEYS_SQL),
    (ss.orphan_zone_ids, ss.ORPHAN_ZONE_IDS_SQL),
    (ss.best_zone_by_revenue_year, ss.BEST_ZONE_BY_REVENUE_YEAR_SQL),
    (ss.green_month_trip_total, ss.GREEN_MONTH_TRIP_TOTAL_SQL),
    (ss.zones_dimension, ss.DIM_ZONES_SQL),
    (ss.vendors_dimension, ss.DIM_VENDORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_fact_schema_meets_contract(spark, tiny):
    assert ss.contract_violations(ss.fact_trips(spark, tiny)) == []


def test_minutes_cut_to_the_minute(spark):
    from tripcraft.functions.columns import hours_between, minutes_between

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1)),
         (dt.datetime(2024, 1, 1, 10, 5, 0), dt.datetime(2024, 1, 1, 10, 0, 0)),
         (dt.datetime(2024, 1, 1, 10, 0, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(minutes_between("a", "b").alias("m"), hours_between("a", "b").alias("h")).collect()
    assert [r.m for r in rows] == [1, -5, None]
    assert rows[0].h == pytest.approx(2 / 3600)


def test_surrogate_key_separates_null_positions(spark):
    from tripcraft.functions.columns import surrogate_key

    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    ids = [r.k for r in df.select(surrogate_key(["x", "y"]).alias("k")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert all(len(i) == 32 and i == i.lower() for i in ids)


def test_dedup_keeps_earliest_dropoff_nulls_last(spark):
    from tripcraft.operators.dedup import keep_earliest

    t = dt.datetime(2024, 1, 1, 10, 0)
    df = spark.createDataFrame(
        [(1, None), (1, t.replace(minute=9)), (1, t.replace(minute=5)), (2, None)], "k int, d timestamp_ntz"
    )
    rows = sorted(keep_earliest(df, ["k"], "d").collect())
    assert rows == [(1, t.replace(minute=5)), (2, None)]


def test_payment_label_defaults(spark, tiny):
    clean = ss.enriched_trips(spark, tiny)
    labels = {(r.payment_type, r.payment_type_description) for r in clean.select("payment_type", "payment_type_description").distinct().collect()}
    assert (7, "Unknown") in labels or all(p != 7 for p, _ in labels)
    assert all(p is not None for p, _ in labels)
    assert clean.where(F.col("payment_type").isNull()).count() == 0


def test_question_about_one_month_filters_the_scan(spark, tiny, capsys):
    ss.green_month_trip_total(spark, tiny).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters") and "lpep_pickup_datetime" in line]
    assert scans and all("2024-10-01T00:00" in line and "2024-11-01T00:00" in line for line in scans)
