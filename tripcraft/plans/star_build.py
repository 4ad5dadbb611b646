"""Materialized star schema: written dimensions, contract-checked fact, mart and data tests.

``build_star_schema`` writes each model as a Parquet table under one root and
reads the written fact back for the mart, which cuts the lineage at the
fact.  The fact is stored partitioned by pickup month so that incremental
merges rewrite only the months they touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.columns import month_start, time_literal
from tripcraft.operators import quality as q
from tripcraft.operators.materialize import high_water_filter, list_names, replace_keys, write_parquet
from tripcraft.plans import star_schema as ss
from tripcraft.schemas import FCT_TRIPS_CONTRACT
from tripcraft.session import configure, read_table, workspace

FACT_PARTITION = "pickup_month"


@dataclass(frozen=True)
class StarSchemaTables:
    """Paths of one written star schema."""

    root: str

    @property
    def dim_zones(self) -> str:
        return f"{self.root}/dim_zones"

    @property
    def dim_vendors(self) -> str:
        return f"{self.root}/dim_vendors"

    @property
    def fct_trips(self) -> str:
        return f"{self.root}/fct_trips"

    @property
    def monthly_zone_revenue(self) -> str:
        return f"{self.root}/monthly_zone_revenue"

    @property
    def stg_fhv(self) -> str:
        return f"{self.root}/stg_fhv_trips"

    @property
    def fact_tests(self) -> str:
        return f"{self.root}/fct_trips_tests"


def contract_report(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Columns of ``fact`` whose presence or type differs from the declared contract."""
    rows = ss.contract_violations(fact, FCT_TRIPS_CONTRACT)
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")


def require_contract(fact: DataFrame) -> DataFrame:
    """Raise before writing when the fact's schema breaks its contract."""
    violations = ss.contract_violations(fact, FCT_TRIPS_CONTRACT)
    if violations:
        raise ss.ContractViolation(f"fact schema differs from its contract: {violations}")
    return fact


def write_fact(fact: DataFrame, path: str) -> str:
    """Write the fact keyed by ``trip_id``, partitioned by pickup month.

    Rows are rebalanced on the month before writing: adaptive execution sizes
    the write tasks and splits a month that holds many rows, so each month gets
    a few large files instead of one small file per upstream task.
    """
    require_contract(fact)
    monthly = fact.withColumn(FACT_PARTITION, month_start("pickup_datetime")).hint("rebalance", FACT_PARTITION)
    return write_parquet(monthly, path, partition_by=[FACT_PARTITION])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact back in contract column order (plus columns added later)."""
    df = spark.read.option("mergeSchema", "true").parquet(path).drop(FACT_PARTITION)
    declared = [f.name for f in FCT_TRIPS_CONTRACT.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(*declared, *extra)


def fact_tests(fact: DataFrame, zones: DataFrame) -> list[DataFrame]:
    """The fact's declared data tests."""
    return [
        q.unique(fact, "fct_trips.trip_id.unique", "trip_id"),
        q.row_checks(fact, {
            "fct_trips.trip_id.not_null": q.not_null("trip_id"),
            "fct_trips.vendor_id.not_null": q.not_null("vendor_id"),
            "fct_trips.service_type.not_null": q.not_null("service_type"),
            "fct_trips.pickup_datetime.not_null": q.not_null("pickup_datetime"),
            "fct_trips.total_amount.not_null": q.not_null("total_amount"),
        }),
        q.accepted_values(fact, "fct_trips.service_type.accepted_values", "service_type", ss.SERVICE_TYPES),
        q.relationships(fact, "fct_trips.pickup_location_id.relationships", "pickup_location_id", zones, "location_id"),
        q.relationships(fact, "fct_trips.dropoff_location_id.relationships", "dropoff_location_id", zones, "location_id"),
    ]


def dimension_tests(zones: DataFrame, vendors: DataFrame) -> list[DataFrame]:
    """The dimensions' declared data tests."""
    return [
        q.unique(zones, "dim_zones.location_id.unique", "location_id"),
        q.row_checks(zones, {"dim_zones.location_id.not_null": q.not_null("location_id")}),
        q.unique(vendors, "dim_vendors.vendor_id.unique", "vendor_id"),
        q.row_checks(vendors, {"dim_vendors.vendor_id.not_null": q.not_null("vendor_id")}),
    ]


def mart_tests(mart: DataFrame) -> list[DataFrame]:
    """The revenue mart's declared data tests."""
    return [
        q.unique_combination(mart, "monthly_zone_revenue.key.unique_combination",
                             ["pickup_zone", "revenue_month", "service_type"]),
        q.row_checks(mart, {
            f"monthly_zone_revenue.{c}.not_null": q.not_null(c)
            for c in ["pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                      "total_monthly_trips"]
        }),
        q.accepted_values(mart, "monthly_zone_revenue.service_type.accepted_values", "service_type", ss.SERVICE_TYPES),
    ]


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> StarSchemaTables:
    """Stage, union and deduplicate trips; write dimensions, fact (contract-checked) and mart.

    The fact's data tests are written beside it as a report.
    """
    configure(spark)
    tables = StarSchemaTables(root or workspace(spark, "star_schema"))
    yellow = read_table(spark, data_dir, "yellow_trips")
    green = read_table(spark, data_dir, "green_trips")
    stg_yellow = ss.materialize_staged(ss.stage_yellow(yellow), "stg_yellow_trips")
    stg_green = ss.materialize_staged(ss.stage_green(green), "stg_green_trips")
    write_parquet(ss.stage_fhv(read_table(spark, data_dir, "fhv_trips")), tables.stg_fhv)
    unioned = ss.union_trips(stg_green, stg_yellow)
    write_parquet(ss.dim_zones(read_table(spark, data_dir, "taxi_zones")), tables.dim_zones)
    write_parquet(ss.dim_vendors(unioned, read_table(spark, data_dir, "vendor_codes")), tables.dim_vendors)
    clean = ss.enrich_and_dedup(unioned, read_table(spark, data_dir, "payment_codes"))
    write_fact(ss.build_fact(clean, read_table(spark, data_dir, "taxi_zones")), tables.fct_trips)
    fact = read_fact(spark, tables.fct_trips)
    write_parquet(ss.monthly_zone_revenue(fact), tables.monthly_zone_revenue)
    zones = spark.read.parquet(tables.dim_zones)
    write_parquet(q.report(fact_tests(fact, zones), "test_name"), tables.fact_tests)
    return tables


def star_schema_tests(spark: SparkSession, tables: StarSchemaTables) -> DataFrame:
    """All 22 declared tests of the written star schema: (test_name, failures, passed).

    The fact's results are those stored when it was built.
    """
    zones = spark.read.parquet(tables.dim_zones)
    vendors = spark.read.parquet(tables.dim_vendors)
    mart = spark.read.parquet(tables.monthly_zone_revenue)
    fhv = spark.read.parquet(tables.stg_fhv)
    checks = [*dimension_tests(zones, vendors), *mart_tests(mart), ss.fhv_tests(fhv)]
    return q.report(checks, "test_name").unionByName(spark.read.parquet(tables.fact_tests))


def newest_trips(spark: SparkSession, target: str) -> DataFrame | None:
    """Pickup times of the newest month of a written fact that has any; None without trips."""
    months = sorted((n for n in list_names(spark, target) if n.startswith(f"{FACT_PARTITION}=")), reverse=True)
    for month in months:
        times = spark.read.schema("pickup_datetime timestamp_ntz").parquet(f"{target}/{month}").where("pickup_datetime is not null")
        if not times.isEmpty():
            return times
    return None


def incremental_fact_load(spark: SparkSession, fact: DataFrame, target: str) -> str:
    """Merge a freshly built fact into ``target`` on ``trip_id``.

    Only trips picked up strictly after the target's latest pickup are taken
    (late rows at or before that mark are not loaded); an absent or empty
    target gets a full load.  Matches are replaced, the rest inserted, new
    columns are added to the target, and only the touched months are rewritten.
    """
    return _merge_trips(spark, high_water_filter(fact, newest_trips(spark, target), "pickup_datetime"), target)


def _merge_trips(spark: SparkSession, changes: DataFrame, target: str) -> str:
    require_contract(changes)
    batch = changes.withColumn(FACT_PARTITION, month_start("pickup_datetime"))
    return replace_keys(spark, target, batch, ["trip_id"], [FACT_PARTITION], partition_follows_key=True)


def incremental_fact_from_raw(spark: SparkSession, yellow: DataFrame, green: DataFrame, payments: DataFrame,
                              zones: DataFrame, target: str) -> str:
    """Incremental fact load that reads only raw trips picked up after the target's latest pickup.

    The deduplication key contains the pickup time, so every row of a kept key
    passes the same high-water predicate: filtering raw rows first gives the
    same new fact rows as building the whole fact and filtering it, while the
    predicate reaches the Parquet scans and only new data is staged,
    deduplicated and joined.  The mark is one scalar read from the target's newest month.
    """
    newest = newest_trips(spark, target)
    if newest is not None:
        later = time_literal(newest.agg(F.max("pickup_datetime")).first()[0])
        yellow = yellow.where(F.col("tpep_pickup_datetime") > later)
        green = green.where(F.col("lpep_pickup_datetime") > later)
    return _merge_trips(spark, ss.fact_from_raw(yellow, green, payments, zones), target)


def late_rows_skipped(full_fact: DataFrame, target: DataFrame) -> DataFrame:
    """Trips of a full rebuild that a strict high-water load never adds.

    Rows picked up at or before the target's latest pickup whose ``trip_id``
    the target lacks: late or corrected arrivals.  Counting them per pickup
    date sizes a look-back window.  The mark is a scalar subquery; the
    comparison is an anti-join on ``trip_id``.
    """
    mark = target.select(F.max("pickup_datetime")).scalar()
    older = full_fact.where(F.col("pickup_datetime") <= mark)
    return older.join(target.select("trip_id"), "trip_id", "left_anti").groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"), "service_type"
    ).agg(F.count(F.lit(1)).alias("skipped_trips"))


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the landed tables.


def fct_trips_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the star schema; returns the written trip fact."""
    tables = build_star_schema(spark, data_dir)
    return read_fact(spark, tables.fct_trips)


def star_schema_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and report its 22 data tests with failure counts."""
    return star_schema_tests(spark, build_star_schema(spark, data_dir))


def _write_with_tests(spark: SparkSession, df: DataFrame, path: str, tests) -> DataFrame:
    write_parquet(df, path)
    written = spark.read.parquet(path)
    write_parquet(q.report(tests(written), "test_name"), f"{path}_tests")
    return written


def dim_zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension with its tests (location_id unique and not NULL)."""
    configure(spark)
    return _write_with_tests(
        spark, ss.dim_zones(read_table(spark, data_dir, "taxi_zones")), workspace(spark, "dim_zones"),
        lambda d: [q.unique(d, "dim_zones.location_id.unique", "location_id"),
                   q.row_checks(d, {"dim_zones.location_id.not_null": q.not_null("location_id")})],
    )


def dim_vendors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension with its tests (vendor_id unique and not NULL)."""
    return _write_with_tests(
        spark, ss.vendors_dimension(spark, data_dir), workspace(spark, "dim_vendors"),
        lambda d: [q.unique(d, "dim_vendors.vendor_id.unique", "vendor_id"),
                   q.row_checks(d, {"dim_vendors.vendor_id.not_null": q.not_null("vendor_id")})],
    )


def monthly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue mart with its tests (key unique, key and totals not NULL, services)."""
    return _write_with_tests(spark, ss.monthly_revenue(spark, data_dir), workspace(spark, "monthly_zone_revenue"),
                             mart_tests)


def fct_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the built fact that break its declared contract (none when correct)."""
    return contract_report(spark, ss.fact_trips(spark, data_dir))


# Reference SQL (DuckDB dialect) over the landed tables.

FCT_TRIPS_BUILD_SQL = ss.FCT_TRIPS_SQL

FCT_CONTRACT_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type
WHERE false
"""


def _dup(table: str, cols: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {cols} FROM {table} GROUP BY ALL HAVING count(*) > 1))"


def _nulls(table: str, col: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"


def _outside(table: str, col: str) -> str:
    return f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ('Green', 'Yellow'))"


def _orphans(col: str) -> str:
    return f"(SELECT count(*) FROM fct WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT location_id FROM dim_z))"


_TESTS = [
    ("dim_zones.location_id.unique", "(SELECT count(*) FROM (SELECT location_id FROM dim_z WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"),
    ("dim_zones.location_id.not_null", _nulls("dim_z", "location_id")),
    ("dim_vendors.vendor_id.unique", "(SELECT count(*) FROM (SELECT vendor_id FROM dim_v WHERE vendor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"),
    ("dim_vendors.vendor_id.not_null", _nulls("dim_v", "vendor_id")),
    ("fct_trips.trip_id.unique", "(SELECT count(*) FROM (SELECT trip_id FROM fct WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"),
    ("fct_trips.trip_id.not_null", _nulls("fct", "trip_id")),
    ("fct_trips.vendor_id.not_null", _nulls("fct", "vendor_id")),
    ("fct_trips.service_type.not_null", _nulls("fct", "service_type")),
    ("fct_trips.pickup_datetime.not_null", _nulls("fct", "pickup_datetime")),
    ("fct_trips.total_amount.not_null", _nulls("fct", "total_amount")),
    ("fct_trips.service_type.accepted_values", _outside("fct", "service_type")),
    ("fct_trips.pickup_location_id.relationships", _orphans("pickup_location_id")),
    ("fct_trips.dropoff_location_id.relationships", _orphans("dropoff_location_id")),
    ("monthly_zone_revenue.key.unique_combination", _dup("mart", "pickup_zone, revenue_month, service_type")),
    *[(f"monthly_zone_revenue.{c}.not_null", _nulls("mart", c))
      for c in ["pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"]],
    ("monthly_zone_revenue.service_type.accepted_values", _outside("mart", "service_type")),
    ("stg_fhv.dispatching_base_number.not_null", _nulls("fhv", "dispatching_base_number")),
    ("stg_fhv.pickup_datetime.not_null", _nulls("fhv", "pickup_datetime")),
]

STAR_SCHEMA_DATA_TESTS_SQL = f"""
WITH {ss._STAR_CTES},
dim_z AS ({ss.DIM_ZONES_SQL}),
dim_v AS (SELECT u.vendor_id, v.vendor_name FROM (SELECT DISTINCT vendor_id FROM unioned) u
          LEFT JOIN vendor_codes v ON u.vendor_id = v.vendor_id),
fhv AS ({ss.STG_FHV_TRIPS_SQL}),
t AS ({" UNION ALL ".join(f"SELECT '{name}' AS test_name, {expr} AS failures" for name, expr in _TESTS)})
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""
