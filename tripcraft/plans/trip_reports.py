"""Operational reports built on the staged tables and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.functions.columns import month_start
from tripcraft.operators.aggregates import percentage
from tripcraft.operators.profile import profile_columns
from tripcraft.plans.star_schema import UNIONED_COLUMNS, UNKNOWN_ZONE, fact_trips, stage_fhv, unioned_trips
from tripcraft.session import configure, read_table


def base_monthly_share(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, with the base's share of the month.

    Base licences are compared trimmed and upper-cased (``b02074 `` is
    ``B02074``).  Counting is a partial aggregation, so the base holding a
    large part of all dispatches is combined map-side; the share's window runs
    over the small per-(month, base) result only.
    """
    counted = staged_fhv.groupBy(
        month_start("pickup_datetime").alias("pickup_month"),
        F.upper(F.trim("dispatching_base_number")).alias("dispatching_base"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counted.withColumn("share_pct", percentage(F.col("trips"), month_total))


def fhv_base_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each dispatching base among staged for-hire trips."""
    configure(spark)
    return base_monthly_share(stage_fhv(read_table(spark, data_dir, "fhv_trips")))


def zone_pair_daily(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, pickup zone name and drop-off zone name."""
    return fact.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        F.coalesce("dropoff_zone", F.lit(UNKNOWN_ZONE)).alias("dropoff_zone"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
    )


def zone_pair_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination flows per day from the trip fact."""
    return zone_pair_daily(fact_trips(spark, data_dir))


def trips_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and negative values of every trip column per service, before deduplication."""
    return profile_columns(unioned_trips(spark, data_dir), "service_type")


# Reference SQL (DuckDB dialect) over the landed tables.

FHV_BASE_MONTHLY_SHARE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         upper(trim(dispatching_base_num)) AS dispatching_base, count(*) AS trips
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2)
SELECT *, round(100.0 * trips / sum(trips) OVER (PARTITION BY pickup_month), 2)::DOUBLE AS share_pct FROM c
"""


def _zone_pair_sql() -> str:
    from tripcraft.plans.star_schema import _STAR_CTES

    return f"""
WITH {_STAR_CTES}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM fct GROUP BY 1, 2, 3
"""


ZONE_PAIR_DAILY_TRIPS_SQL = _zone_pair_sql()


def _profile_sql() -> str:
    from tripcraft.plans.star_schema import _STAR_CTES

    def column(name: str) -> str:
        counts_negatives = name not in ("pickup_datetime", "dropoff_datetime", "store_and_fwd_flag")
        negative = f"count(*) FILTER (WHERE {name} < 0)" if counts_negatives else "CAST(NULL AS BIGINT)"
        return f"""SELECT service_type, '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS null_rows,
  count(DISTINCT {name}) AS distinct_values, {negative} AS negative_rows FROM unioned GROUP BY service_type"""

    return f"WITH {_STAR_CTES}\n" + "\nUNION ALL\n".join(column(c) for c in UNIONED_COLUMNS if c != "service_type")


TRIPS_QUALITY_PROFILE_SQL = _profile_sql()
