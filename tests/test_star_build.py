"""The written star schema: contract gate, data tests, incremental merge properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripcraft.plans import star_build as sb
from tripcraft.plans import star_schema as ss
from tripcraft.session import read_table, workspace


def test_fact_build_matches_sql(spark, sf001):
    assert_same(sb.fct_trips_build(spark, sf001), sf001, sb.FCT_TRIPS_BUILD_SQL)


def test_data_tests_match_sql(spark, sf001):
    assert_same(sb.star_schema_data_tests(spark, sf001), sf001, sb.STAR_SCHEMA_DATA_TESTS_SQL)


def test_contract_check_is_empty_and_catches_drift(spark, tiny):
    assert sb.fct_contract_check(spark, tiny).count() == 0
    broken = ss.fact_trips(spark, tiny).withColumn("trip_distance", F.col("trip_distance").cast("double")).drop("trip_id")
    rows = {tuple(r) for r in sb.contract_report(spark, broken).collect()}
    assert ("trip_distance", "float", "double") in rows
    assert ("trip_id", "string", None) in rows
    with pytest.raises(ss.ContractViolation):
        sb.write_fact(broken, workspace(spark, "broken"))


def _fact(spark, d, yellow_filter=None):
    yellow = read_table(spark, d, "yellow_trips")
    green = read_table(spark, d, "green_trips")
    if yellow_filter is not None:
        yellow, green = yellow.where(yellow_filter("tpep")), green.where(yellow_filter("lpep"))
    return ss.fact_from_raw(yellow, green, read_table(spark, d, "payment_codes"), read_table(spark, d, "taxi_zones"))


def test_incremental_merge_properties(spark, tiny):
    target = workspace(spark, "merge") + "/fct"
    def early(p):
        return F.col(f"{p}_pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")

    sb.incremental_fact_load(spark, _fact(spark, tiny, early), target)
    first = sb.read_fact(spark, target)
    assert first.count() == _fact(spark, tiny, early).count()
    mark = first.agg(F.max("pickup_datetime")).first()[0]
    full = _fact(spark, tiny)
    sb.incremental_fact_load(spark, full, target)
    after = sb.read_fact(spark, target)
    expected = first.join(full.where(F.col("pickup_datetime") > mark).select("trip_id"), "trip_id", "left_anti").unionByName(
        full.where(F.col("pickup_datetime") > mark)
    )
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0
    sb.incremental_fact_load(spark, full, target)
    again = sb.read_fact(spark, target)
    assert again.exceptAll(after).count() == 0 and after.exceptAll(again).count() == 0


def test_merge_adds_new_columns(spark, tiny):
    target = workspace(spark, "evolve") + "/fct"
    fact = _fact(spark, tiny)
    sb.incremental_fact_load(spark, fact.where(F.col("pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")), target)
    with_extra = fact.withColumn("note", F.lit("x"))
    from tripcraft.operators.materialize import replace_keys
    from tripcraft.functions.columns import month_start

    replace_keys(spark, target, with_extra.where(F.col("pickup_datetime") >= F.lit("2025-01-01").cast("timestamp_ntz"))
                 .withColumn(sb.FACT_PARTITION, month_start("pickup_datetime")), ["trip_id"], [sb.FACT_PARTITION])
    back = sb.read_fact(spark, target)
    assert "note" in back.columns
    assert back.where(F.col("note").isNull()).count() == fact.where(F.col("pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")).count()


def test_raw_high_water_load_equals_filtering_the_full_fact(spark, tiny):
    def early(p):
        return F.col(f"{p}_pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")

    via_fact, via_raw = workspace(spark, "via_fact") + "/f", workspace(spark, "via_raw") + "/f"
    payments, zones = read_table(spark, tiny, "payment_codes"), read_table(spark, tiny, "taxi_zones")
    yellow, green = read_table(spark, tiny, "yellow_trips"), read_table(spark, tiny, "green_trips")
    for target in (via_fact, via_raw):
        sb.incremental_fact_load(spark, _fact(spark, tiny, early), target)
    sb.incremental_fact_load(spark, _fact(spark, tiny), via_fact)
    sb.incremental_fact_from_raw(spark, yellow, green, payments, zones, via_raw)
    a, b = sb.read_fact(spark, via_fact), sb.read_fact(spark, via_raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
