"""The whole trip warehouse in one run: seeds from their files, every model, every declared test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import quality as q
from tripcraft.operators.materialize import write_parquet
from tripcraft.plans import star_build as build
from tripcraft.plans import star_schema as ss
from tripcraft.session import configure
from tripcraft.sources.files import load_seed

PAYMENT_SEED = "payment_type_id int, payment_type_name string"
ZONE_SEED = "LocationID int, Borough string, Zone string, service_zone string"


def build_warehouse(spark: SparkSession, yellow: DataFrame, green: DataFrame, fhv: DataFrame, vendors: DataFrame,
                    payment_file: str, zone_file: str, root: str) -> DataFrame:
    """Build every node under ``root`` and return ``(node, rows, tests, failed_tests)``.

    Nodes are built in the order of their dependencies.  Staging models are published
    as views, seeds and other models written as tables, and each later node reads
    what was written before it.  A broken fact contract stops the run; a failed test
    does not: the result of each is kept in the table ``tests``.
    """
    configure(spark)

    def table(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, f"{root}/{name}"))

    nodes = {"payment_type_lookup": table("payment_type_lookup", load_seed(spark, payment_file, PAYMENT_SEED))}
    nodes["taxi_zone_lookup"] = table("taxi_zone_lookup", load_seed(spark, zone_file, ZONE_SEED))
    for name, staged in (("stg_green_trips", ss.stage_green(green)), ("stg_yellow_trips", ss.stage_yellow(yellow)), ("stg_fhv_trips", ss.stage_fhv(fhv))):
        nodes[name] = ss.materialize_staged(staged, name)
    nodes["trips_unioned"] = table("trips_unioned", ss.union_trips(nodes["stg_green_trips"], nodes["stg_yellow_trips"]))
    nodes["trips_enriched_dedup"] = table("trips_enriched_dedup", ss.enrich_and_dedup(nodes["trips_unioned"], nodes["payment_type_lookup"]))
    nodes["dim_zones"] = table("dim_zones", ss.dim_zones(nodes["taxi_zone_lookup"]))
    nodes["dim_vendors"] = table("dim_vendors", ss.dim_vendors(nodes["trips_unioned"], vendors))
    build.write_fact(ss.build_fact(nodes["trips_enriched_dedup"], nodes["taxi_zone_lookup"]), f"{root}/fct_trips")
    nodes["fct_trips"] = build.read_fact(spark, f"{root}/fct_trips")
    nodes["monthly_zone_revenue"] = table("monthly_zone_revenue", ss.monthly_zone_revenue(nodes["fct_trips"]))

    checks = [
        *build.dimension_tests(nodes["dim_zones"], nodes["dim_vendors"]), *build.fact_tests(nodes["fct_trips"], nodes["dim_zones"]),
        *build.mart_tests(nodes["monthly_zone_revenue"]), ss.fhv_tests(nodes["stg_fhv_trips"]),
    ]
    results = table("tests", q.report(checks, "test_name"))
    model = F.substring_index("test_name", ".", 1)
    by_node = results.groupBy(F.when(model == "stg_fhv", "stg_fhv_trips").otherwise(model).alias("node")).agg(
        F.count("*").alias("tests"), F.count_if(~F.col("passed")).alias("failed_tests"))
    counts = [rows.agg(F.count("*").alias("rows")).select(F.lit(name).alias("node"), "rows") for name, rows in nodes.items()]
    sizes = counts[0]
    for more in counts[1:]:
        sizes = sizes.union(more)
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return sizes.join(by_node, "node", "left").select("node", "rows", none("tests"), none("failed_tests"))
