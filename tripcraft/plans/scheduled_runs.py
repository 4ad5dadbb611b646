"""Monthly runs of the windowed trip pipeline that need no dates: each does the month before it.

Finished runs are noted in a ledger, so a late start catches up on every month that
is due and a repeated start does nothing.  Every table is stored by month, so a run
replaces its own months and costs the same however long the history is: ingested rows
by the month of their file and of their pickup, staged trips and reports by window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.columns import month_start
from tripcraft.operators import quality as q
from tripcraft.operators.materialize import has_data, list_names, write_parquet
from tripcraft.plans.windowed_run import MissingMonthlyFile, RunTables, daily_report, ingest, load_payment_seed, stage
from tripcraft.session import configure, read_table, workspace

SERVICES = ("yellow", "green")
LEDGER = ("window_start date, ingested_rows long, staged_rows long, report_days long, total_revenue double, "
          "staging_ok boolean, report_ok boolean")

# Each check is a query over the run's tables and the value it must give.
STAGING_CHECK = "SELECT count(*) > 0 FROM run_staged_trips WHERE pickup_datetime >= :start AND pickup_datetime < :end"
REPORT_CHECK = "SELECT count(*) > 0 FROM run_trip_report WHERE report_date >= :start AND report_date < :end"


@dataclass(frozen=True)
class ScheduledTables(RunTables):
    """Paths of the pipeline's tables and of the ledger of its finished runs."""

    @property
    def finished(self) -> str:
        return f"{self.root}/finished_runs"


def previous_month(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the calendar month before ``run_date``'s, and of ``run_date``'s."""
    end = run_date.replace(day=1)
    return (end - dt.timedelta(days=1)).replace(day=1), end


def months_present(spark: SparkSession, ingestion: str, month: dt.date) -> bool:
    """Whether any ingested file has trips picked up in ``month``."""
    return any(f"pickup_month={month}" in list_names(spark, f"{ingestion}/{name}") for name in list_names(spark, ingestion))


def run_month(spark: SparkSession, raw: dict[str, DataFrame], tables: ScheduledTables, run_date: dt.date) -> None:
    """Ingest, stage, report and check the month before ``run_date``, then note the run in the ledger.

    The run is judged by its own checks only, whose results are kept in its ledger row.
    """
    start, end = previous_month(run_date)
    midnight = dt.time()
    first, after = dt.datetime.combine(start, midnight), dt.datetime.combine(end, midnight)
    extracted = dt.datetime.combine(run_date, dt.time(6), dt.timezone.utc)
    rows = ingest(raw, first, after - dt.timedelta(days=1), extracted).withColumn("pickup_month", month_start("pickup_datetime"))
    own = f"{tables.ingestion}/file_month={start}"
    write_parquet(rows, own, partition_by=["pickup_month"])
    plain = rows.drop("pickup_month")
    ingested = spark.read.schema(plain.schema).parquet(own).count()

    def replaced(table: str, part: DataFrame) -> DataFrame:
        return spark.read.schema(part.schema).parquet(write_parquet(part, f"{table}/window_start={start}"))

    months = f"{tables.ingestion}/*/pickup_month={start}"  # from every file ingested so far
    known = spark.read.schema(plain.schema).parquet(months) if months_present(spark, tables.ingestion, start) else plain.limit(0)
    staged = replaced(tables.staged, stage(known, spark.read.parquet(tables.payment_lookup), first, after))
    report = replaced(tables.report, daily_report(staged))

    staged.createOrReplaceTempView("run_staged_trips")
    report.createOrReplaceTempView("run_trip_report")
    window = {"start": start, "end": end}
    checks = q.report([q.custom(spark, "staging.rows_in_window", STAGING_CHECK, True, window), q.custom(spark, "report.rows_in_window", REPORT_CHECK, True, window)])
    passed = dict(checks.select("check_name", "passed").collect())
    totals = report.agg(F.coalesce(F.sum("trips_count"), F.lit(0)), F.countDistinct("report_date"), F.sum("total_revenue")).first()
    entry = (start, ingested, *totals, passed["staging.rows_in_window"], passed["report.rows_in_window"])
    spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(tables.finished)


def catch_up(spark: SparkSession, raw: dict[str, DataFrame], payments: DataFrame, root: str, first_run: dt.date, today: dt.date) -> DataFrame:
    """Do every run due on the 1st of a month from ``first_run`` to ``today`` that the ledger lacks; returns the ledger.

    A run whose monthly file is missing fails and is not noted, so the next call
    tries it again; later runs go on.
    """
    tables = ScheduledTables(root)
    done = {r[0] for r in spark.read.schema(LEDGER).parquet(tables.finished).select("window_start").collect()} if has_data(spark, tables.finished) else set()
    q.require(load_payment_seed(spark, payments, tables))
    due = first_run.replace(day=1)
    while due <= today:
        if previous_month(due)[0] not in done:
            try:
                run_month(spark, raw, tables, due)
            except MissingMonthlyFile as missing:
                print(f"run of {due} failed: {missing}")
        due = (due + dt.timedelta(days=31)).replace(day=1)
    return spark.read.schema(LEDGER).parquet(tables.finished) if has_data(spark, tables.finished) else spark.createDataFrame([], LEDGER)


def scheduled_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two years of monthly runs from empty tables, one row per finished run."""
    configure(spark)
    raw = {s: read_table(spark, data_dir, f"{s}_trips") for s in SERVICES}
    return catch_up(spark, raw, read_table(spark, data_dir, "payment_codes"), workspace(spark, "scheduled_runs"), dt.date(2024, 2, 1), dt.date(2026, 1, 1))


# Reference SQL (DuckDB dialect) over the landed tables.

SCHEDULED_MONTHLY_RUNS_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, source_file, VendorID AS v, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         PULocationID AS pu, DOLocationID AS "do", total_amount AS t FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, total_amount FROM green_trips),
filed AS (SELECT *, CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS month FROM trips),
runs AS (
  SELECT month, count(*) AS ingested_rows FROM filed WHERE month BETWEEN DATE '2024-01-01' AND DATE '2025-12-01'
  GROUP BY month HAVING count(DISTINCT service) = 2),
staged AS (
  SELECT DISTINCT r.month, v, p, d, pu, "do", t FROM runs r JOIN filed f ON date_trunc('month', f.p) = r.month AND f.month <= r.month
  WHERE t >= 0 AND f.month IN (SELECT month FROM runs)),
totals AS (SELECT month, count(*) AS n, count(DISTINCT CAST(p AS DATE)) AS days, sum(t) AS revenue FROM staged GROUP BY month)
SELECT month AS window_start, ingested_rows, coalesce(n, 0) AS staged_rows, coalesce(days, 0) AS report_days,
       revenue AS total_revenue, n IS NOT NULL AS staging_ok, n IS NOT NULL AS report_ok
FROM runs LEFT JOIN totals USING (month)
"""
