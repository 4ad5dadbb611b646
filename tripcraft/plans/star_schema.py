"""Star schema of street-hail trips: staging, union, deduplication, dimensions, fact, mart.

Flow: raw yellow and green trips are staged (renamed, cast, required fields
kept), unioned with a service tag, given a surrogate trip id and a payment
label and deduplicated, then joined to the zone dimension twice to form the
27-column trip fact, which feeds the monthly revenue mart.  Lookups are
broadcast after a size check; the plan shuffles once for deduplication and
once for the mart's aggregate (partial aggregation first).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.columns import NULL_KEY_SENTINEL, minutes_between, month_start, surrogate_key
from tripcraft.operators import quality as q
from tripcraft.operators.dedup import keep_earliest
from tripcraft.operators.filters import calendar
from tripcraft.operators.joins import join_roles, lookup_join
from tripcraft.operators.materialize import write_parquet
from tripcraft.schemas import FCT_TRIPS_CONTRACT, MONEY, MONEY_COLUMNS, STAGED_TRIP, type_name
from tripcraft.session import configure, read_table, workspace

# Deduplication key of a trip, also the input of its surrogate id.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Service tags of the star schema.
SERVICE_TYPES = ["Green", "Yellow"]

UNKNOWN_PAYMENT = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"


def _int(column: str):
    """Integer cast; fractional input is rounded half to even first."""
    return F.rint(F.col(column)).cast("int")


def _stage(raw: DataFrame, pickup: str, dropoff: str, trip_type, ehail_fee) -> DataFrame:
    kept = raw.where(F.col("VendorID").isNotNull() & F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())
    money = {c: F.col(c).cast(MONEY) for c in MONEY_COLUMNS if c != "ehail_fee"}
    money["ehail_fee"] = ehail_fee.cast(MONEY)
    out = kept.select(
        _int("VendorID").alias("vendor_id"),
        _int("RatecodeID").alias("rate_code_id"),
        _int("PULocationID").alias("pickup_location_id"),
        _int("DOLocationID").alias("dropoff_location_id"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        _int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("float").alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        *[money[c].alias(c) for c in MONEY_COLUMNS],
        _int("payment_type").alias("payment_type"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
    )
    return out.select(*[f.name for f in STAGED_TRIP.fields])


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: canonical names and types; vendor and both times required."""
    return _stage(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", F.lit(1), F.lit(0))


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips: canonical names and types; vendor and both times required."""
    return _stage(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", F.rint("trip_type"), F.col("ehail_fee"))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: seven renamed columns, rows without a dispatching base dropped."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").alias("dispatching_base_number"),
        _int("PUlocationID").alias("pickup_location_id"),
        _int("DOlocationID").alias("dropoff_location_id"),
        F.col("pickup_datetime").alias("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


UNIONED_COLUMNS = [
    "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
    "trip_type", *MONEY_COLUMNS, "payment_type",
]


def union_tagged(frames: dict[str, DataFrame], tag: str, defaults: dict | None = None) -> DataFrame:
    """``UNION ALL`` by name with a tag column per input; absent columns get ``defaults`` or NULL."""
    out = None
    for value, df in frames.items():
        tagged = df.withColumn(tag, F.lit(value))
        for name, default in (defaults or {}).items():
            if name not in tagged.columns:
                tagged = tagged.withColumn(name, F.lit(default))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips with a service tag; congestion surcharge dropped."""
    return union_tagged({"Green": green, "Yellow": yellow}, "service_type").select(*UNIONED_COLUMNS)


ENRICHED_COLUMNS = ["trip_id", *UNIONED_COLUMNS, "payment_type_description"]


def enrich_and_dedup(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """One trip per key (earliest drop-off, NULLs last) with ``trip_id`` and payment label.

    A NULL payment type becomes 0 before the lookup; codes without a label
    are ``Unknown``.
    """
    trips = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    deduped = keep_earliest(trips, TRIP_KEY, "dropoff_datetime")
    labels = payments.select(
        F.col("payment_type_id").cast("int").alias("__payment_id"),
        F.col("payment_type_name").alias("payment_type_description"),
    )
    labeled = lookup_join(deduped, labels, deduped["payment_type"] == labels["__payment_id"], "left")
    return labeled.select(
        surrogate_key(TRIP_KEY).alias("trip_id"),
        *UNIONED_COLUMNS,
        F.coalesce(F.col("payment_type_description"), F.lit(UNKNOWN_PAYMENT)).alias("payment_type_description"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: one row per zone lookup row, text unchanged."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_vendors(unioned: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor dimension: every vendor id seen in the trips, with its name (NULL if unknown)."""
    seen = unioned.select("vendor_id").distinct()
    names = vendors.select(F.col("vendor_id").cast("int").alias("__vid"), F.col("vendor_name"))
    return lookup_join(seen, names, seen["vendor_id"] == names["__vid"], "left").select("vendor_id", "vendor_name")


def build_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The 27-column trip fact: zones joined for pickup and drop-off, duration in minutes."""
    joined = join_roles(
        clean,
        zones,
        "LocationID",
        {
            "pickup": ("pickup_location_id", {"Borough": "pickup_borough", "Zone": "pickup_zone"}),
            "dropoff": ("dropoff_location_id", {"Borough": "dropoff_borough", "Zone": "dropoff_zone"}),
        },
    )
    return joined.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    ).select(*[f.name for f in FCT_TRIPS_CONTRACT.fields])


REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name, month and service.

    Zones sharing a name merge; a NULL zone is ``Unknown Zone``.  Money is
    summed exactly as decimals (38,3); means skip NULLs.
    """
    return fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).cast("decimal(38,3)").alias(name) for name, src in REVENUE_SUMS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def contract_violations(df: DataFrame, contract=FCT_TRIPS_CONTRACT) -> list[tuple[str, str | None, str | None]]:
    """Columns whose presence or type differs from the contract (names case-insensitive)."""
    actual = {f.name.lower(): (f.name, type_name(f.dataType)) for f in df.schema.fields}
    declared = {f.name.lower(): (f.name, type_name(f.dataType)) for f in contract.fields}
    out = []
    for key, (name, expected) in declared.items():
        got = actual.get(key)
        if got is None or got[1] != expected:
            out.append((name, expected, got[1] if got else None))
    for key, (name, got) in actual.items():
        if key not in declared:
            out.append((name, None, got))
    return out


class ContractViolation(Exception):
    """The fact's schema differs from its declared contract."""


def materialize_staged(df: DataFrame, name: str) -> DataFrame:
    """Publish staged rows as a named view, as later models read them."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the landed tables.


def _raw(spark: SparkSession, data_dir: str):
    configure(spark)
    return (
        read_table(spark, data_dir, "yellow_trips"),
        read_table(spark, data_dir, "green_trips"),
    )


def staged_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_trips``."""
    configure(spark)
    df = stage_yellow(read_table(spark, data_dir, "yellow_trips"))
    df.createOrReplaceTempView("stg_yellow_trips")
    return df


def staged_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_trips``."""
    configure(spark)
    df = stage_green(read_table(spark, data_dir, "green_trips"))
    df.createOrReplaceTempView("stg_green_trips")
    return df


def staged_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips, published as the view ``stg_fhv_trips``.

    The results of their data tests are stored and published as ``stg_fhv_trips_tests``.
    """
    configure(spark)
    df = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    df.createOrReplaceTempView("stg_fhv_trips")
    tests = write_parquet(q.report([fhv_tests(df)], "test_name"), workspace(spark, "stg_fhv_trips_tests"))
    spark.read.parquet(tests).createOrReplaceTempView("stg_fhv_trips_tests")
    return df


def fhv_tests(staged: DataFrame) -> DataFrame:
    """The declared data tests of staged for-hire trips."""
    return q.row_checks(staged, {
        "stg_fhv.dispatching_base_number.not_null": q.not_null("dispatching_base_number"),
        "stg_fhv.pickup_datetime.not_null": q.not_null("pickup_datetime"),
    })


def unioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of staged green and yellow trips."""
    yellow, green = _raw(spark, data_dir)
    return union_trips(stage_green(green), stage_yellow(yellow))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trips with ids and payment labels."""
    return enrich_and_dedup(unioned_trips(spark, data_dir), read_table(spark, data_dir, "payment_codes"))


def fact_from_raw(yellow: DataFrame, green: DataFrame, payments: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip fact as a plan, from raw yellow and green trips and the two lookups."""
    clean = enrich_and_dedup(union_trips(stage_green(green), stage_yellow(yellow)), payments)
    return build_fact(clean, zones)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact as a plan (not written)."""
    return build_fact(enriched_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def monthly_revenue(spark: SparkSession, data_dir: str, picked_up: Column | None = None) -> DataFrame:
    """The monthly revenue mart as a plan (not written).

    ``picked_up`` limits it to whole months by a condition on ``pickup_datetime``.  The pickup time is
    part of the trip key, so the condition holds before deduplication and reaches the scans.
    """
    trips = unioned_trips(spark, data_dir)
    if picked_up is not None:
        trips = trips.where(picked_up)
    clean = enrich_and_dedup(trips, read_table(spark, data_dir, "payment_codes"))
    return monthly_zone_revenue(build_fact(clean, read_table(spark, data_dir, "taxi_zones")))


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys shared by more than one unioned row, before deduplication."""
    return (
        unioned_trips(spark, data_dir)
        .groupBy(*TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact zone ids (per role) with no zone dimension row, with their trip counts."""
    fact = fact_trips(spark, data_dir)
    zones = read_table(spark, data_dir, "taxi_zones").select(F.col("LocationID").cast("int").alias("location_id"))
    roles = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id").where(F.col("location_id").isNotNull())
    counted = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("rows"))
    return lookup_join(counted, zones, "location_id", "left_anti").select("role", "location_id", "rows")


def best_zone_by_revenue_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Green pickup zone(s) with the highest revenue over ``year`` in the mart, ties kept."""
    from tripcraft.operators.aggregates import rows_at_max

    mart = monthly_revenue(spark, data_dir, calendar("pickup_datetime", year)).where(F.col("service_type") == "Green")
    yearly = mart.groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
    return rows_at_max(yearly, "revenue")


def green_month_trip_total(spark: SparkSession, data_dir: str, month: str = "2024-10-01") -> DataFrame:
    """Green trips in one month according to the mart (0 when none)."""
    first = dt.date.fromisoformat(month)
    mart = monthly_revenue(spark, data_dir, calendar("pickup_datetime", first.year, first.month))
    green = mart.where(F.col("service_type") == "Green")
    return green.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips"))


def vendors_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension over the unioned trips."""
    return dim_vendors(unioned_trips(spark, data_dir), read_table(spark, data_dir, "vendor_codes"))


def zones_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension from the zone lookup."""
    configure(spark)
    return dim_zones(read_table(spark, data_dir, "taxi_zones"))


# Reference SQL (DuckDB dialect) over the landed tables.  The staged,
# unioned and deduplicated steps are shared as common table expressions.

_STAGE_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance,
       CAST({trip_type} AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST({ehail} AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
       congestion_surcharge
FROM {table}
WHERE VendorID IS NOT NULL AND {pickup} IS NOT NULL AND {dropoff} IS NOT NULL
"""

STG_YELLOW_TRIPS_SQL = _STAGE_SQL.format(
    table="yellow_trips", pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime", trip_type="1", ehail="0"
)

STG_GREEN_TRIPS_SQL = _STAGE_SQL.format(
    table="green_trips", pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime", trip_type="trip_type",
    ehail="ehail_fee",
)

STG_FHV_TRIPS_SQL = """
SELECT dispatching_base_num AS dispatching_base_number, CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNIONED_LIST = ", ".join(UNIONED_COLUMNS)
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST" for c in UNIONED_COLUMNS if c not in TRIP_KEY and c != "dropoff_datetime"
)

_STAR_CTES = f"""
stg_green AS ({STG_GREEN_TRIPS_SQL}),
stg_yellow AS ({STG_YELLOW_TRIPS_SQL}),
unioned AS (
  SELECT {_UNIONED_LIST} FROM (SELECT *, 'Green' AS service_type FROM stg_green)
  UNION ALL
  SELECT {_UNIONED_LIST} FROM (SELECT *, 'Yellow' AS service_type FROM stg_yellow)),
trips AS (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM unioned),
deduped AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, {_TIE_BREAK}) = 1),
enriched AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(d.vendor_id AS VARCHAR), '{NULL_KEY_SENTINEL}'),
           coalesce(CAST(d.pickup_datetime AS VARCHAR), '{NULL_KEY_SENTINEL}'),
           coalesce(CAST(d.pickup_location_id AS VARCHAR), '{NULL_KEY_SENTINEL}'),
           coalesce(CAST(d.service_type AS VARCHAR), '{NULL_KEY_SENTINEL}'))) AS trip_id,
         d.*, coalesce(p.payment_type_name, 'Unknown') AS payment_type_description
  FROM deduped d LEFT JOIN payment_codes p ON d.payment_type = p.payment_type_id),
fct AS (
  SELECT e.trip_id, e.vendor_id, e.service_type, e.rate_code_id, e.pickup_location_id,
         pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, e.dropoff_location_id,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, e.pickup_datetime, e.dropoff_datetime,
         e.store_and_fwd_flag, e.passenger_count, e.trip_distance, e.trip_type,
         CAST(floor(epoch_us(e.dropoff_datetime) / 60000000) - floor(epoch_us(e.pickup_datetime) / 60000000) AS BIGINT)
           AS trip_duration_minutes,
         e.fare_amount, e.extra, e.mta_tax, e.tip_amount, e.tolls_amount, e.ehail_fee, e.improvement_surcharge,
         e.total_amount, e.payment_type, e.payment_type_description
  FROM enriched e
  LEFT JOIN taxi_zones pz ON e.pickup_location_id = pz.LocationID
  LEFT JOIN taxi_zones dz ON e.dropoff_location_id = dz.LocationID),
mart AS (
  SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
         {", ".join(f"CAST(sum({src}) AS DECIMAL(38,3)) AS {name}" for name, src in REVENUE_SUMS.items())},
         count(*) AS total_monthly_trips,
         avg(CAST(passenger_count AS DOUBLE)) AS avg_monthly_passenger_count,
         avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
  FROM fct GROUP BY 1, 2, 3)
"""

TRIPS_UNIONED_SQL = f"WITH {_STAR_CTES} SELECT * FROM unioned"
TRIPS_ENRICHED_DEDUP_SQL = f"WITH {_STAR_CTES} SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"
FCT_TRIPS_SQL = f"WITH {_STAR_CTES} SELECT * FROM fct"
MONTHLY_ZONE_REVENUE_SQL = f"WITH {_STAR_CTES} SELECT * FROM mart"

DUPLICATE_TRIP_KEYS_SQL = f"""
WITH {_STAR_CTES}
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) AS rows
FROM unioned GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_ZONE_IDS_SQL = f"""
WITH {_STAR_CTES},
roles AS (
  SELECT 'pickup' AS role, pickup_location_id AS location_id FROM fct
  UNION ALL SELECT 'dropoff', dropoff_location_id FROM fct)
SELECT role, location_id, count(*) AS rows FROM roles
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY role, location_id
"""

BEST_ZONE_BY_REVENUE_YEAR_SQL = f"""
WITH {_STAR_CTES},
yearly AS (
  SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue FROM mart
  WHERE service_type = 'Green' AND revenue_month >= DATE '2025-01-01' AND revenue_month < DATE '2026-01-01'
  GROUP BY pickup_zone)
SELECT * FROM yearly WHERE revenue = (SELECT max(revenue) FROM yearly)
"""

GREEN_MONTH_TRIP_TOTAL_SQL = f"""
WITH {_STAR_CTES}
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS trips FROM mart
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
WITH {_STAR_CTES}
SELECT u.vendor_id, v.vendor_name FROM (SELECT DISTINCT vendor_id FROM unioned) u
LEFT JOIN vendor_codes v ON u.vendor_id = v.vendor_id
"""
