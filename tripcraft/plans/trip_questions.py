"""Analytic questions asked of the raw trip tables.

Each function takes a Spark session and the folder of landed tables.  Date
conditions are written as half-open ranges on the raw timestamp so that they
reach the Parquet scan as pushed filters; top answers keep ties through a
scalar-subquery maximum instead of a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.columns import hours_between, month_start
from tripcraft.operators.aggregates import count_by, rows_at_max, rows_at_min
from tripcraft.operators.filters import calendar, in_window
from tripcraft.operators.joins import lookup_join
from tripcraft.plans.star_schema import stage_fhv
from tripcraft.session import configure, read_table


def _between(column: str, start: str, end: str):
    """Half-open range ``[start, end)`` on a zoneless timestamp column."""
    return in_window(column, start, end)


def _day(column: str, day: str):
    d = dt.date.fromisoformat(day)
    return calendar(column, d.year, d.month, d.day)


def _zone_names(spark: SparkSession, data_dir: str, key: str, name: str = "zone") -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones").select(F.col("LocationID").alias(key), F.col("Zone").alias(name))


def _name_zones(df: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    return lookup_join(df, zones, df[key] == zones[key], "left").drop(zones[key])


def short_trips_in_month(spark: SparkSession, data_dir: str, month_start_: str = "2025-11-01",
                         next_month: str = "2025-12-01", max_miles: float = 1.0) -> DataFrame:
    """Green trips picked up in a month with a distance of at most ``max_miles``."""
    configure(spark)
    green = read_table(spark, data_dir, "green_trips")
    return green.where(_between("lpep_pickup_datetime", month_start_, next_month) & (F.col("trip_distance") <= max_miles)).agg(
        F.count(F.lit(1)).alias("trips")
    )


def longest_trip_day(spark: SparkSession, data_dir: str, below_miles: float = 100.0) -> DataFrame:
    """Green trip(s) with the longest distance below ``below_miles``, with their pickup day."""
    configure(spark)
    green = read_table(spark, data_dir, "green_trips").where(F.col("trip_distance") < below_miles)
    return rows_at_max(green, "trip_distance").select(
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.to_date("lpep_pickup_datetime").alias("pickup_date"),
        "trip_distance",
    )


def top_revenue_pickup_zone_on_day(spark: SparkSession, data_dir: str, day: str = "2025-11-18") -> DataFrame:
    """Pickup zone(s) with the largest summed total amount among green trips of one day."""
    configure(spark)
    green = read_table(spark, data_dir, "green_trips").where(_day("lpep_pickup_datetime", day))
    sums = green.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.sum(F.col("total_amount").cast("decimal(18,4)")).cast("double").alias("total_amount")  # exact in any order
    )
    best = rows_at_max(sums, "total_amount")
    named = _name_zones(best, _zone_names(spark, data_dir, "pickup_location_id"), "pickup_location_id")
    return named.select("pickup_location_id", "zone", "total_amount")


def largest_tip_dropoff_zone(spark: SparkSession, data_dir: str, pickup_zone: int = 74,
                             start: str = "2025-11-01", end: str = "2025-12-01") -> DataFrame:
    """Drop-off zone(s) of the largest tip among green trips from one zone in a month.

    The zone and month filter applies both to the maximum and to the rows returned.
    """
    configure(spark)
    green = read_table(spark, data_dir, "green_trips").where(
        (F.col("PULocationID") == pickup_zone) & _between("lpep_pickup_datetime", start, end)
    )
    top = rows_at_max(green, "tip_amount").select(F.col("DOLocationID").alias("dropoff_location_id"), "tip_amount")
    named = _name_zones(top, _zone_names(spark, data_dir, "dropoff_location_id", "dropoff_zone"), "dropoff_location_id")
    return named.select("dropoff_location_id", "dropoff_zone", "tip_amount")


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2025-11-15") -> DataFrame:
    """Yellow trips picked up on one calendar date, whatever their source file."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    return yellow.where(_day("tpep_pickup_datetime", day)).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest yellow trip duration in hours per pickup date (negative when drop-off is earlier)."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips").where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    )
    return yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.max(hours_between("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("max_duration_hours")
    )


def least_frequent_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone(s) with the fewest yellow trips, named after counting."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    counts = count_by(yellow, [F.col("PULocationID").alias("pickup_location_id")])
    fewest = rows_at_min(counts, "trips")
    named = _name_zones(fewest, _zone_names(spark, data_dir, "pickup_location_id"), "pickup_location_id")
    return named.select("pickup_location_id", "zone", "trips")


def zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup zone with a zone row (inner join); counted before joining."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    counts = count_by(yellow.where(F.col("PULocationID").isNotNull()), [F.col("PULocationID").alias("__id")])
    zones = read_table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone")
    )
    joined = lookup_join(counts, zones, counts["__id"] == zones["location_id"], "inner")
    return joined.select("location_id", "zone", "trips")


def _yellow_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "yellow_trips").where(F.col("source_file").startswith("yellow_tripdata_2024-"))


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips of the 2024 files with a fare of exactly zero (negative zero included)."""
    return _yellow_2024(spark, data_dir).where(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("trips"))


def vendor_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL and distinct vendor counts over the 2024 yellow files."""
    return _yellow_2024(spark, data_dir).agg(
        F.count("VendorID").alias("non_null_vendor_rows"),
        F.count_distinct("VendorID").alias("distinct_vendors"),
    )


def trips_per_day_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup date and pickup zone (NULLs form groups)."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    return count_by(
        yellow, [F.to_date("tpep_pickup_datetime").alias("pickup_date"), F.col("PULocationID").alias("pickup_location_id")]
    )


def fhv_staged_rows_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Staged for-hire trips picked up in ``year``."""
    configure(spark)
    staged = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    return staged.where(_between("pickup_datetime", f"{year}-01-01", f"{year + 1}-01-01")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A quick look: ``n`` raw yellow rows in no defined order."""
    configure(spark)
    return read_table(spark, data_dir, "yellow_trips").limit(n)


def approx_distinct_trip_keys_by_month(spark: SparkSession, data_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (vendor, pickup time, pickup zone) keys per pickup month.

    Sizing deduplication cheaply: one pass with mergeable sketches, no shuffle of
    keys.  NULL parts count as values; NULL pickups form one month group.
    """
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    key = F.struct("VendorID", "tpep_pickup_datetime", "PULocationID")
    return yellow.groupBy(month_start("tpep_pickup_datetime").alias("pickup_month")).agg(
        F.approx_count_distinct(key, relative_sd).alias("distinct_keys_estimate")
    )


# Reference SQL (DuckDB dialect) over the landed tables, one per question above.

SHORT_TRIPS_IN_MONTH_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips
WHERE trip_distance < 100 AND trip_distance = (SELECT max(trip_distance) FROM green_trips WHERE trip_distance < 100)
"""

TOP_REVENUE_PICKUP_ZONE_ON_DAY_SQL = """
WITH sums AS (
  SELECT PULocationID AS pickup_location_id, sum(total_amount) AS total_amount FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-18' AND lpep_pickup_datetime < TIMESTAMP '2025-11-19'
  GROUP BY PULocationID)
SELECT s.pickup_location_id, z.Zone AS zone, s.total_amount
FROM sums s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.LocationID
WHERE s.total_amount = (SELECT max(total_amount) FROM sums)
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = """
WITH g AS (
  SELECT * FROM green_trips WHERE PULocationID = 74
    AND lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01')
SELECT g.DOLocationID AS dropoff_location_id, z.Zone AS dropoff_zone, g.tip_amount
FROM g LEFT JOIN taxi_zones z ON g.DOLocationID = z.LocationID
WHERE g.tip_amount = (SELECT max(tip_amount) FROM g)
"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2025-11-15'
"""

LONGEST_TRIP_HOURS_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0) AS max_duration_hours
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
GROUP BY 1
"""

LEAST_FREQUENT_PICKUP_ZONE_SQL = """
WITH c AS (SELECT PULocationID AS pickup_location_id, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT c.pickup_location_id, z.Zone AS zone, c.trips
FROM c LEFT JOIN taxi_zones z ON c.pickup_location_id = z.LocationID
WHERE c.trips = (SELECT min(trips) FROM c)
"""

ZONE_TRIP_COUNTS_SQL = """
SELECT z.LocationID AS location_id, z.Zone AS zone, count(*) AS trips
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY z.LocationID, z.Zone
"""

ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE source_file LIKE 'yellow_tripdata_2024-%' AND fare_amount = 0
"""

VENDOR_DISTINCT_COUNT_SQL = """
SELECT count(VendorID) AS non_null_vendor_rows, count(DISTINCT VendorID) AS distinct_vendors
FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2024-%'
"""

TRIPS_PER_DAY_AND_ZONE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS pickup_location_id, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2
"""

FHV_STAGED_ROWS_YEAR_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
"""


def parse_passenger_text(texts: DataFrame, strict: bool = False) -> DataFrame:
    """Passenger counts held as text to integers: NULL where the text is not an integer numeral.

    In strict mode a text that does not convert fails the job instead.
    """
    from tripcraft.functions.columns import safe_cast

    return texts.select("passenger_text", safe_cast("passenger_text", "int", strict=strict).alias("passenger_count"))
