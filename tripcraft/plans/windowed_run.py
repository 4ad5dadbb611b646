"""Windowed ingest-stage-report pipeline, run for one ``[start, end)`` window.

1. Ingest: read every monthly file of each service from the start's month to
   the end's month (both included), canonicalize each service's columns
   separately, tag provenance, append to the ingestion table.
2. Stage: keep the window's rows with a non-negative total, cast money to
   double, label payments, keep the newest copy of each trip, and replace the
   window's rows in the staged table.
3. Report: per pickup date and service, counts and means, replacing the
   window's days in the report table.

Checks run after each asset is written; a failing check of an upstream asset
stops the assets below it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions.columns import time_literal
from tripcraft.operators import quality as q
from tripcraft.operators.dedup import keep_latest
from tripcraft.operators.filters import add_provenance
from tripcraft.operators.joins import lookup_join
from tripcraft.operators.materialize import append, materialize_table, replace_window
from tripcraft.session import configure, read_table, workspace
from tripcraft.sources.files import read_union_by_name

# Canonical trip columns with their types and other names they have had, compared
# without case and underscores; where a row has several, the first with a value wins.
CANONICAL_COLUMNS: list[tuple[str, T.DataType, list[str]]] = [
    ("vendor_id", T.LongType(), ["vendor_id"]),
    ("pickup_datetime", T.TimestampNTZType(), ["tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime"]),
    ("dropoff_datetime", T.TimestampNTZType(), ["tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime"]),
    ("store_and_fwd_flag", T.StringType(), ["store_and_fwd_flag", "store_and_fwd"]),
    ("rate_code_id", T.LongType(), ["rate_code_id"]),
    ("pickup_location_id", T.LongType(), ["pu_location_id", "pickup_location_id"]),
    ("dropoff_location_id", T.LongType(), ["do_location_id", "dropoff_location_id"]),
    ("passenger_count", T.LongType(), ["passenger_count"]),
    ("trip_distance", T.DoubleType(), ["trip_distance"]),
    ("fare_amount", T.DoubleType(), ["fare_amount"]),
    ("extra", T.DoubleType(), ["extra"]),
    ("mta_tax", T.DoubleType(), ["mta_tax"]),
    ("tip_amount", T.DoubleType(), ["tip_amount"]),
    ("tolls_amount", T.DoubleType(), ["tolls_amount"]),
    ("ehail_fee", T.DoubleType(), ["ehail_fee"]),
    ("improvement_surcharge", T.DoubleType(), ["improvement_surcharge"]),
    ("total_amount", T.DoubleType(), ["total_amount", "total_amounts"]),
    ("payment_type", T.LongType(), ["payment_type", "payment_type_id"]),
    ("trip_type", T.LongType(), ["trip_type"]),
    ("congestion_surcharge", T.DoubleType(), ["congestion_surcharge"]),
]

STAGED_KEY = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "total_amount"]


class MissingMonthlyFile(Exception):
    """A month of the run's range has no file for a service."""


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """``YYYY-MM`` of every month from ``start``'s month to ``end``'s month, both included."""
    year, month = start.year, start.month
    out = []
    while (year, month) <= (end.year, end.month):
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def monthly_file_name(service: str, month: str) -> str:
    """Name of a service's monthly file."""
    return f"{service}_tripdata_{month}.parquet"


def canonicalize(raw: DataFrame) -> DataFrame:
    """Canonical columns, whatever their spelling (typed NULLs when absent), then all others unchanged."""
    plain = lambda name: name.lower().replace("_", "")
    spellings: dict[str, list[str]] = {}
    for c in raw.columns:
        spellings.setdefault(plain(c), []).append(c)
    cols = []
    for name, dtype, candidates in CANONICAL_COLUMNS:
        sources = [c for candidate in candidates for c in spellings.pop(plain(candidate), [])]
        cols.append(F.coalesce(*[F.col(f"`{c}`").cast(dtype) for c in sources], F.lit(None).cast(dtype)).alias(name))
    others = {c for names in spellings.values() for c in names}
    return raw.select(*cols, *[F.col(f"`{c}`") for c in raw.columns if c in others])


def canonical_files(spark: SparkSession, paths_by_service: dict[str, Sequence[str]]) -> DataFrame:
    """Rows of trip files whose column names change over the years, tagged with their service.

    Columns that only some files have pass through too, NULL for the others.
    """
    parts = [canonicalize(read_union_by_name(spark, paths)).withColumn("service_type", F.lit(service))
             for service, paths in paths_by_service.items()]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def select_monthly_files(raw: DataFrame, service: str, months: Sequence[str]) -> DataFrame:
    """Rows of the service's monthly files for ``months``; fails when a month has no file.

    Files are identified by the ``source_file`` each row carries; the file
    check is one small distinct aggregate over a pushed-down ``IN`` filter.
    """
    wanted = [monthly_file_name(service, m) for m in months]
    rows = raw.where(F.col("source_file").isin(wanted))
    found = {r[0] for r in rows.select("source_file").distinct().collect()}
    missing = [w for w in wanted if w not in found]
    if missing:
        raise MissingMonthlyFile(f"no file for {service}: {', '.join(missing)}")
    return rows


def ingest(raw_by_service: dict[str, DataFrame], start: dt.datetime, end: dt.datetime,
           extracted_at: dt.datetime) -> DataFrame:
    """Canonical rows of every service's monthly files in range, tagged with provenance."""
    months = months_between(start, end)
    parts = []
    for service, raw in raw_by_service.items():
        rows = canonicalize(select_monthly_files(raw, service, months))
        parts.append(add_provenance(rows, service, extracted_at))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


STAGED_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code_id",
    "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type_name", "trip_type", "congestion_surcharge", "extracted_at", "service_type",
]

_DOUBLES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "congestion_surcharge"]


def stage(ingested: DataFrame, payments: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The window's trips with a total of 0 or more, typed, labeled, newest copy per trip."""
    lo, hi = time_literal(start), time_literal(end)
    rows = ingested.where(
        (F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)
        & F.col("total_amount").isNotNull() & (F.col("total_amount") >= 0)
    )
    typed = rows.withColumns({c: F.col(c).cast("double") for c in _DOUBLES}).withColumns({
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_type": F.col("trip_type").cast("int"),
    })
    typed = typed.drop(*[c for c in typed.columns if c not in (*STAGED_COLUMNS, "payment_type")])
    newest = keep_latest(typed, STAGED_KEY, "extracted_at")
    labels = payments.select(F.col("payment_type_id").cast("long").alias("__pid"), "payment_type_name")
    labeled = lookup_join(newest, labels, newest["payment_type"] == labels["__pid"], "left")
    return labeled.select(*STAGED_COLUMNS)


def daily_report(staged: DataFrame) -> DataFrame:
    """Per pickup date and service: trips, revenue, and mean distance, total, tip and passengers."""
    return staged.groupBy(F.to_date("pickup_datetime").alias("report_date"), "service_type").agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_passenger_count"),
    )


@dataclass(frozen=True)
class RunTables:
    """Paths of one windowed pipeline's tables."""

    root: str

    @property
    def payment_lookup(self) -> str:
        return f"{self.root}/payment_lookup"

    @property
    def ingestion(self) -> str:
        return f"{self.root}/ingestion_trips"

    @property
    def staged(self) -> str:
        return f"{self.root}/staging_trips"

    @property
    def report(self) -> str:
        return f"{self.root}/reports_trips"

    @property
    def checks(self) -> str:
        return f"{self.root}/checks"


@dataclass(frozen=True)
class RunWindow:
    """Parameters of one run."""

    services: tuple[str, ...] = ("yellow", "green")
    start: dt.datetime = dt.datetime(2024, 11, 15)
    end: dt.datetime = dt.datetime(2025, 2, 1)
    stage_start: dt.datetime = dt.datetime(2024, 12, 1)
    stage_end: dt.datetime = dt.datetime(2025, 2, 1)
    extracted_at: dt.datetime = dt.datetime(2025, 3, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def load_payment_seed(spark: SparkSession, seed: DataFrame, tables: RunTables, table: str | None = None) -> DataFrame:
    """Write the payment lookup (replacing it) and return its checks."""
    typed = seed.select(F.col("payment_type_id").cast("int"), F.col("payment_type_name").cast("string"))
    if table:
        materialize_table(spark, typed, table, tables.payment_lookup)
    else:
        typed.write.mode("overwrite").parquet(tables.payment_lookup)
    written = spark.read.parquet(tables.payment_lookup)
    return q.report([
        q.row_checks(written, {"payment_lookup.payment_type_id.not_null": q.not_null("payment_type_id")}),
        q.unique(written, "payment_lookup.payment_type_id.unique", "payment_type_id"),
        q.row_checks(written, {"payment_lookup.payment_type_name.not_null": q.not_null("payment_type_name")}),
    ])


def staging_checks(staged: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Checks of the staged table, scoped to the run window for the row count."""
    in_window = staged.where(
        (F.col("pickup_datetime") >= time_literal(start))
        & (F.col("pickup_datetime") < time_literal(end))
    )
    return q.report([
        q.row_checks(staged, {
            "staging.pickup_datetime.not_null": q.not_null("pickup_datetime"),
            "staging.passenger_count.non_negative": q.non_negative("passenger_count"),
            "staging.trip_distance.non_negative": q.non_negative("trip_distance"),
            "staging.total_amount.non_negative": q.non_negative("total_amount"),
        }),
        q.row_count_positive(in_window, "staging.row_count_positive"),
    ])


def report_checks(report: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The report must have at least one row in the window."""
    in_window = report.where((F.col("report_date") >= F.lit(start)) & (F.col("report_date") < F.lit(end)))
    return q.report([q.row_count_positive(in_window, "report.row_count_positive")])


def _gate(spark: SparkSession, results: DataFrame, path: str) -> DataFrame:
    """Append the results of this run's checks to their table, and judge them alone: earlier runs do not block it."""
    results = spark.createDataFrame(results.collect(), results.schema)
    results.write.mode("append").parquet(path)
    return q.require(results)


def run_window(spark: SparkSession, data_dir: str, window: RunWindow = RunWindow(),
                 root: str | None = None) -> RunTables:
    """Seed, ingest, stage and report one window; checks gate each downstream asset."""
    configure(spark)
    tables = RunTables(root or workspace(spark, "windowed_run"))
    _gate(spark, load_payment_seed(spark, read_table(spark, data_dir, "payment_codes"), tables), tables.checks)
    raw = {s: read_table(spark, data_dir, f"{s}_trips") for s in window.services}
    append(ingest(raw, window.start, window.end, window.extracted_at), tables.ingestion)
    ingested = spark.read.parquet(tables.ingestion)
    payments = spark.read.parquet(tables.payment_lookup)
    staged_rows = stage(ingested, payments, window.stage_start, window.stage_end)
    replace_window(spark, tables.staged, staged_rows, "pickup_datetime", window.stage_start, window.stage_end,
                   "pickup_date")
    staged = read_staged(spark, tables)
    _gate(spark, staging_checks(staged, window.stage_start, window.stage_end), tables.checks)
    first_day = window.stage_start.date()
    last_day = (window.stage_end - dt.timedelta(microseconds=1)).date() + dt.timedelta(days=1)
    in_days = staged.where(
        (F.col("pickup_datetime") >= time_literal(first_day))
        & (F.col("pickup_datetime") < time_literal(last_day))
    )
    replace_window(spark, tables.report, daily_report(in_days), "report_date", first_day, last_day, "report_date")
    _gate(spark, report_checks(read_report(spark, tables), first_day, last_day), tables.checks)
    return tables


def read_staged(spark: SparkSession, tables: RunTables) -> DataFrame:
    return spark.read.parquet(tables.staged).select(*STAGED_COLUMNS)


REPORT_COLUMNS = ["report_date", "service_type", "trips_count", "avg_trip_distance", "avg_total_amount",
                  "avg_tip_amount", "total_revenue", "avg_passenger_count"]


def read_report(spark: SparkSession, tables: RunTables) -> DataFrame:
    return spark.read.parquet(tables.report).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the landed tables.


def ingest_trips_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ingestion run appended to an empty ingestion table; returns the table."""
    configure(spark)
    window = RunWindow()
    tables = RunTables(workspace(spark, "ingestion"))
    raw = {s: read_table(spark, data_dir, f"{s}_trips") for s in window.services}
    append(ingest(raw, window.start, window.end, window.extracted_at), tables.ingestion)
    return spark.read.parquet(tables.ingestion)


def payment_lookup_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment lookup seed as a catalog table (replaced each run) and gate on its checks."""
    configure(spark)
    tables = RunTables(workspace(spark, "payment_seed"))
    checks = load_payment_seed(spark, read_table(spark, data_dir, "payment_codes"), tables,
                               table="tripcraft_ingestion.payment_lookup")
    q.require(checks)
    return spark.read.parquet(tables.payment_lookup)


def staged_trips_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table after one pipeline run on empty tables."""
    return read_staged(spark, run_window(spark, data_dir))


def daily_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table after one pipeline run on empty tables."""
    return read_report(spark, run_window(spark, data_dir))


def windowed_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of one pipeline run with pass or fail and failure counts."""
    tables = RunTables(workspace(spark, "windowed_run"))
    try:
        run_window(spark, data_dir, root=tables.root)
    except q.CheckFailed:
        pass
    return spark.read.parquet(tables.checks)


# Reference SQL (DuckDB dialect) for the default run window.

def _ingest_select(service: str, table: str, prefix: str, months: Sequence[str]) -> str:
    files = ", ".join(f"'{monthly_file_name(service, m)}'" for m in months)
    null = {"ehail_fee": "DOUBLE", "trip_type": "BIGINT", "Airport_fee": "DOUBLE"}
    source = {
        "vendor_id": "VendorID", "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime", "rate_code_id": "RatecodeID",
        "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID",
    }
    have = {"yellow": {"Airport_fee"}, "green": {"ehail_fee", "trip_type"}}[service]
    cols = []
    for name, dtype, _ in CANONICAL_COLUMNS:
        sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}[dtype.simpleString()]
        if name in null and name not in have:
            cols.append(f"CAST(NULL AS {null[name]}) AS {name}")
        else:
            cols.append(f"CAST({source.get(name, name)} AS {sql_type}) AS {name}")
    cols.append("Airport_fee" if "Airport_fee" in have else "CAST(NULL AS DOUBLE) AS Airport_fee")
    cols.append("source_file")
    cols.append(f"'{service}' AS service_type")
    cols.append("TIMESTAMPTZ '2025-03-01 06:00:00+00' AS extracted_at")
    return f"SELECT {', '.join(cols)} FROM {table} WHERE source_file IN ({files})"


_MONTHS = months_between(RunWindow().start, RunWindow().end)

INGEST_TRIPS_MONTH_RANGE_SQL = (
    _ingest_select("yellow", "yellow_trips", "tpep", _MONTHS)
    + "\nUNION ALL\n"
    + _ingest_select("green", "green_trips", "lpep", _MONTHS)
)

PAYMENT_LOOKUP_SEED_SQL = """
SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_codes
"""

_STAGE_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ["store_and_fwd_flag", "rate_code_id", "passenger_count", "trip_distance", "fare_amount", "extra",
              "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "payment_type",
              "trip_type", "congestion_surcharge", "service_type"]
)

STAGED_TRIPS_WINDOW_SQL = f"""
WITH ingested AS ({INGEST_TRIPS_MONTH_RANGE_SQL}),
typed AS (
  SELECT * EXCLUDE (Airport_fee, source_file)
         REPLACE (CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_type AS INTEGER) AS trip_type)
  FROM ingested
  WHERE pickup_datetime >= TIMESTAMP '2024-12-01' AND pickup_datetime < TIMESTAMP '2025-02-01'
    AND total_amount IS NOT NULL AND total_amount >= 0),
newest AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount
    ORDER BY extracted_at DESC NULLS LAST, {_STAGE_TIE_BREAK}) = 1)
SELECT n.vendor_id, n.pickup_datetime, n.dropoff_datetime, n.store_and_fwd_flag, n.rate_code_id,
       n.pickup_location_id, n.dropoff_location_id, n.passenger_count, n.trip_distance, n.fare_amount, n.extra,
       n.mta_tax, n.tip_amount, n.tolls_amount, n.ehail_fee, n.improvement_surcharge, n.total_amount,
       p.payment_type_name, n.trip_type, n.congestion_surcharge, n.extracted_at, n.service_type
FROM newest n LEFT JOIN payment_codes p ON n.payment_type = p.payment_type_id
"""

DAILY_TRIP_REPORT_SQL = f"""
WITH staged AS ({STAGED_TRIPS_WINDOW_SQL})
SELECT CAST(pickup_datetime AS DATE) AS report_date, service_type, count(*) AS trips_count,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount, sum(total_amount) AS total_revenue,
       avg(CAST(passenger_count AS DOUBLE)) AS avg_passenger_count
FROM staged GROUP BY 1, 2
"""

WINDOWED_RUN_CHECKS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_WINDOW_SQL}),
report AS (SELECT CAST(pickup_datetime AS DATE) AS report_date FROM staged),
t AS (
  SELECT 'payment_lookup.payment_type_id.not_null' AS check_name,
         (SELECT count(*) FROM payment_codes WHERE payment_type_id IS NULL) AS failures
  UNION ALL SELECT 'payment_lookup.payment_type_id.unique',
         (SELECT count(*) FROM (SELECT payment_type_id FROM payment_codes WHERE payment_type_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'payment_lookup.payment_type_name.not_null',
         (SELECT count(*) FROM payment_codes WHERE payment_type_name IS NULL)
  UNION ALL SELECT 'staging.pickup_datetime.not_null', (SELECT count(*) FROM staged WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'staging.passenger_count.non_negative', (SELECT count(*) FROM staged WHERE passenger_count < 0)
  UNION ALL SELECT 'staging.trip_distance.non_negative', (SELECT count(*) FROM staged WHERE trip_distance < 0)
  UNION ALL SELECT 'staging.total_amount.non_negative', (SELECT count(*) FROM staged WHERE total_amount < 0)
  UNION ALL SELECT 'staging.row_count_positive', (SELECT CASE WHEN count(*) > 0 THEN 0 ELSE 1 END FROM staged)
  UNION ALL SELECT 'report.row_count_positive', (SELECT CASE WHEN count(*) > 0 THEN 0 ELSE 1 END FROM report))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""
