"""Small operators: filters, top-k, tagged unions, custom checks, quality checks, writers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import normalized
from tripcraft.operators import filters, quality
from tripcraft.operators.aggregates import bottom_k, conditional_share, rows_at_max, top_k
from tripcraft.operators.joins import sized_broadcast
from tripcraft.operators.materialize import replace_window
from tripcraft.session import workspace


def _times(spark):
    rows = [(dt.datetime(2025, 11, 30, 23, 59, 59),), (dt.datetime(2025, 12, 1),), (dt.datetime(2025, 11, 1),), (None,)]
    return spark.createDataFrame(rows, "t timestamp_ntz")


def test_calendar_is_half_open(spark):
    df = _times(spark)
    assert df.where(filters.calendar("t", 2025, 11)).count() == 2
    assert df.where(filters.calendar("t", 2025, 12, 1)).count() == 1
    assert df.where(filters.calendar("t", 2025)).count() == 3


def test_between_date_bound_is_midnight(spark):
    df = _times(spark)
    assert df.where(filters.between("t", "2025-11-01", "2025-11-30")).count() == 1


def test_filters_reach_the_scan(spark, sf001):
    from tripcraft.session import read_table

    df = read_table(spark, sf001, "green_trips").where(filters.calendar("lpep_pickup_datetime", 2025, 11)).select("trip_distance")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_top_and_bottom_k_and_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id int, v int")
    assert [r.id for r in top_k(df, [F.col("v").desc(), F.col("id")], 2).collect()] == [2, 3]
    assert [r.id for r in bottom_k(df, "v", 1).collect()] == [4]
    assert sorted(r.id for r in rows_at_max(df, "v").collect()) == [2, 3]


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("credit",)] * 1 + [("cash",)] * 7, "p string")
    row = conditional_share(df, F.col("p") == "credit", ["n", "k", "pct"]).first()
    assert (row.n, row.k, row.pct) == (8, 1, 12.5)
    third = spark.createDataFrame([("a",), ("b",), ("b",)], "p string")
    assert conditional_share(third, F.col("p") == "a", ["n", "k", "pct"]).first().pct == 33.33
    empty = spark.createDataFrame([], "p string")
    assert conditional_share(empty, F.col("p") == "a", ["n", "k", "pct"]).first().pct is None


def test_quality_checks_count_failures(spark):
    # Made-up rows with seeded violations: a NULL, a repeat, a negative, an orphan and an odd value.
    df = spark.createDataFrame([(1, "Green", 5.0), (1, "Blue", -1.0), (None, "Yellow", 0.0)], "id int, s string, v double")
    parent = spark.createDataFrame([(1,)], "id int")
    rep = quality.report([
        quality.row_checks(df, {"id.not_null": quality.not_null("id"), "v.non_negative": quality.non_negative("v"),
                                "v.positive": quality.positive("v")}),
        quality.unique(df, "id.unique", "id"),
        quality.accepted_values(df, "s.accepted", "s", ["Green", "Yellow"]),
        quality.relationships(df.union(spark.createDataFrame([(2, "Green", 1.0)], df.schema)), "id.rel", "id", parent, "id"),
        quality.row_count_positive(df.limit(0), "rows"),
        quality.custom(spark, "custom", "SELECT count(*) > 0 FROM VALUES (1) AS t(x) WHERE x >= :lo", True, {"lo": 1}),
    ])
    got = {r.check_name: (r.failures, r.passed) for r in rep.collect()}
    assert got == {"id.not_null": (1, False), "v.non_negative": (1, False), "v.positive": (2, False),
                   "id.unique": (1, False), "s.accepted": (1, False), "id.rel": (1, False), "rows": (1, False),
                   "custom": (0, True)}


def test_small_lookups_are_broadcast(spark, sf001):
    from tripcraft.session import read_table

    zones = read_table(spark, sf001, "taxi_zones")
    joined = spark.range(10).join(sized_broadcast(zones), F.col("id") == F.col("LocationID"))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_window_runs_equal_one_full_load(spark, tiny):
    from tripcraft.session import read_table

    trips = read_table(spark, tiny, "yellow_trips").select("VendorID", "tpep_pickup_datetime", "total_amount")
    months = [dt.datetime(2024, m, 1) for m in range(1, 13)] + [dt.datetime(2025, 1, 1)]
    stepwise, whole = workspace(spark, "steps"), workspace(spark, "whole")
    for start, end in zip(months, months[1:]):
        replace_window(spark, stepwise, trips, "tpep_pickup_datetime", start, end, "pickup_date")
    replace_window(spark, stepwise, trips, "tpep_pickup_datetime", months[3], months[4], "pickup_date")
    replace_window(spark, whole, trips, "tpep_pickup_datetime", months[0], months[-1], "pickup_date")
    a = spark.read.parquet(stepwise).drop("pickup_date").collect()
    b = spark.read.parquet(whole).drop("pickup_date").collect()
    assert normalized(a) == normalized(b) and len(a) > 0
