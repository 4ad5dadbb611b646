"""The windowed pipeline against reference SQL, and its incremental properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, normalized
from tripcraft.plans import windowed_run as wp
from tripcraft.session import workspace

CASES = [
    (wp.ingest_trips_month_range, wp.INGEST_TRIPS_MONTH_RANGE_SQL),
    (wp.payment_lookup_seed, wp.PAYMENT_LOOKUP_SEED_SQL),
    (wp.staged_trips_window, wp.STAGED_TRIPS_WINDOW_SQL),
    (wp.daily_trip_report, wp.DAILY_TRIP_REPORT_SQL),
    (wp.windowed_run_checks, wp.WINDOWED_RUN_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_months_include_both_ends():
    assert wp.months_between(dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)) == ["2022-01", "2022-02"]
    assert wp.months_between(dt.datetime(2024, 11, 15), dt.datetime(2025, 2, 1)) == ["2024-11", "2024-12", "2025-01", "2025-02"]


def test_missing_month_fails(spark, tiny):
    from tripcraft.session import read_table

    raw = {"yellow": read_table(spark, tiny, "yellow_trips")}
    with pytest.raises(wp.MissingMonthlyFile):
        wp.ingest(raw, dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 2), dt.datetime(2025, 1, 1))


def test_canonicalize_each_service_keeps_times(spark, tiny):
    from tripcraft.session import read_table

    raw = {s: read_table(spark, tiny, f"{s}_trips") for s in ("yellow", "green")}
    rows = wp.ingest(raw, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2025, 1, 1))
    by_service = {r.service_type: r.n for r in rows.groupBy("service_type").agg(F.count("pickup_datetime").alias("n")).collect()}
    assert by_service["yellow"] > 0 and by_service["green"] > 0


def test_rerun_changes_nothing_and_empty_window_clears(spark, tiny):
    root = workspace(spark, "rerun")
    tables = wp.run_window(spark, tiny, root=root)
    first = normalized(wp.read_staged(spark, tables).collect())
    wp.run_window(spark, tiny, root=root)
    assert normalized(wp.read_staged(spark, tables).collect()) == first
    before_outside = wp.read_staged(spark, tables).where(F.col("pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")).count()
    empty = wp.read_staged(spark, tables).limit(0)
    from tripcraft.operators.materialize import replace_window

    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    replace_window(spark, tables.staged, empty.withColumn("pickup_date", F.to_date("pickup_datetime")),
                   "pickup_datetime", start, end, "pickup_date")
    after = wp.read_staged(spark, tables)
    assert after.where(F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz")).count() == 0
    assert after.count() == before_outside


def test_canonicalize_knows_other_spellings_and_keeps_unlisted_columns(spark):
    raw = spark.createDataFrame([(1, None, 3, 2.5, 0.75)], "VendorID long, PULocationID long, pu_location_id long, total_amounts double, cbd_congestion_fee double")
    row = wp.canonicalize(raw).first()
    assert (row.vendor_id, row.pickup_location_id, row.total_amount, row.cbd_congestion_fee) == (1, 3, 2.5, 0.75)
    assert row.passenger_count is None and len(row) == len(wp.CANONICAL_COLUMNS) + 1
