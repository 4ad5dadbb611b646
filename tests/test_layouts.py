"""Layouts and loads: round trips against SQL, even files, pruned partitions, database load."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from tripcraft.session import read_table, workspace


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_four_even_files(spark, sf001):
    from tripcraft.operators.materialize import write_repartitioned

    path = workspace(spark, "even")
    month = read_table(spark, sf001, "yellow_trips").where("source_file = 'yellow_tripdata_2025-11.parquet'")
    write_repartitioned(month, path, 4)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(_local(path), "part-*.parquet"))]
    assert len(counts) == 4 and min(counts) > 0
    assert max(counts) - min(counts) <= 0.01 * sum(counts) + 1


def test_busy_vendor_of_one_day_is_spread_over_files(spark):
    from pyspark.sql import functions as F

    from tripcraft.operators.materialize import write_partitioned_clustered

    path = workspace(spark, "busy")
    trips = spark.range(20_000).select(F.lit(2).alias("vendor"), F.expr("timestamp_ntz '2025-03-01' + make_dt_interval(0, 0, 0, id)").alias("at"))
    write_partitioned_clustered(trips, path, "day", "at", ["vendor"], tasks=4)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(_local(path), "day=*", "*.parquet"))]
    assert len(counts) == 4 and max(counts) < 10_000 and sum(counts) == 20_000
