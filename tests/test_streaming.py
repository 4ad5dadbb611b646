"""Streaming jobs on small made-up message files: lateness, open sessions, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tripcraft.schemas import MESSAGE
from tripcraft.session import workspace
from tripcraft.streaming import jobs
from tripcraft.streaming.database import DatabaseTable, read_queries
from tripcraft.streaming.sources import Topic

UTC = dt.timezone.utc


def _ride(offset: int, zone: int, at: dt.datetime) -> tuple:
    # Made-up ride message for the test.
    body = {"PULocationID": zone, "DOLocationID": 1, "trip_distance": 1.0, "total_amount": 10.0,
            "tpep_pickup_datetime": int(at.replace(tzinfo=UTC).timestamp() * 1000)}
    return offset, 0, json.dumps(body), at.replace(tzinfo=UTC)


def _green(offset: int, zone: int, at: dt.datetime) -> tuple:
    # Made-up green-trip message for the test.
    text = at.strftime("%Y-%m-%d %H:%M:%S")
    ms = int(at.replace(tzinfo=UTC).timestamp() * 1000)
    body = {"lpep_pickup_datetime": ms, "lpep_dropoff_datetime": ms + 60_000, "string_lpep_pickup_datetime": text,
            "string_lpep_dropoff_datetime": text, "PULocationID": zone, "DOLocationID": 2, "passenger_count": 1,
            "trip_distance": 1.0, "tip_amount": 1.0, "total_amount": 5.0}
    return offset, 0, json.dumps(body), at.replace(tzinfo=UTC)


def _land(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> Topic:
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        time.sleep(0.05)
    return Topic("t", folder=folder, files_per_batch=1)


def _run(spark, name: str) -> tuple[str, jobs.StreamRun]:
    root = workspace(spark, name)
    return root, jobs.StreamRun(sink=f"{root}/sink", checkpoint=f"{root}/ckpt", state_partitions=2)


def test_late_event_after_watermark_passed_is_dropped(spark):
    root, run = _run(spark, "late")
    t = dt.datetime(2025, 10, 6, 10, 0)
    topic = _land(spark, f"{root}/topic", [
        [_ride(0, 1, t.replace(minute=10)), _ride(1, 1, t.replace(minute=20))],
        [_ride(2, 2, dt.datetime(2025, 10, 6, 11, 0, 10))],
        [_ride(3, 3, t.replace(minute=30))],
        [_ride(4, 4, t.replace(minute=40)), _ride(5, 2, dt.datetime(2025, 10, 6, 11, 30))],
    ])
    jobs.run_to_end(jobs.start_hourly_zone_revenue(spark, topic, run))
    rows = {(r.window_start.hour, r.PULocationID): r.num_trips
            for r in jobs.read_sink(spark, run.sink, ["window_start", "PULocationID", "num_trips"]).collect()}
    assert rows[(10, 1)] == 2 and rows[(11, 2)] == 2
    assert (10, 4) not in rows


def _sqlite(path):
    """A made-up database in one file, which any process of this machine can open."""

    def connect():
        import sqlite3

        sqlite3.register_adapter(dt.datetime, lambda v: v.isoformat(" "))
        return sqlite3.connect(path, timeout=60)

    return connect


def _rows(path: str, query: str) -> list[tuple]:
    connection = _sqlite(path)()
    try:
        return connection.execute(query).fetchall()
    finally:
        connection.close()


def test_database_upserts_replace_windows_of_a_zone_that_is_null(spark, tmp_path):
    root, run = _run(spark, "database")
    t = dt.datetime(2025, 10, 6, 10, 0)
    topic = _land(spark, f"{root}/topic", [[_ride(0, 1, t), _ride(1, None, t), _ride(2, 7, t)], [_ride(3, None, t), _ride(4, 1, t)]])
    path = str(tmp_path / "trips.db")
    jobs.run_to_end(jobs.start_hourly_zone_revenue(spark, topic, run, DatabaseTable(_sqlite(path), "hourly", mark="?", batch_rows=1)))
    found = _rows(path, 'SELECT "window_start", "PULocationID", "num_trips", "total_revenue" FROM hourly')
    assert set(found) == {("2025-10-06 10:00:00", z, n, 10.0 * n) for z, n in ((1, 2), (None, 2), (7, 1))} and len(found) == 3


def test_upserts_do_not_compare_every_row_with_every_other(spark, tmp_path):
    """A statement that takes more than a million steps of the database is stopped; comparing all pairs takes 30 times that."""

    def connect():
        connection = _sqlite(str(tmp_path / "large.db"))()
        connection.set_progress_handler(lambda: 1, 1_000_000)
        return connection

    table = DatabaseTable(connect, "t", mark="?", connections=2)
    rows = spark.range(3000).selectExpr("id AS at", "IF(id % 3 = 0, NULL, id % 7) AS zone", "0 AS n")
    table.upsert(rows, ["at", "zone"], "s", 0, nullable=["zone"])
    table.upsert(rows.where("at >= 1500").withColumn("n", F.lit(1)), ["at", "zone"], "s", 1, nullable=["zone"])
    assert _rows(str(tmp_path / "large.db"), "SELECT COUNT(*), SUM(n), SUM(at >= 1500 AND n = 1) FROM t") == [(3000, 1500, 1500)]


def test_repeated_batch_and_failed_task_change_nothing(spark, tmp_path):
    path = str(tmp_path / "t.db")
    table = DatabaseTable(_sqlite(path), "t", mark="?", connections=2)
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    for stream, batch, times in (("s", 0, 2), ("s", 1, 1), ("other", 0, 1)):
        for _ in range(times):
            table.append(rows, stream, batch)
    assert _rows(path, "SELECT COUNT(*) FROM t") == [(9,)]
    connection = _sqlite(path)()
    connection.execute("INSERT INTO t_staged (staged_by, k, v) VALUES ('a task that failed', 5, 'x')")
    connection.commit()
    connection.close()
    table.upsert(rows.withColumn("v", F.lit("new")), ["k"], "s", 2, nullable=["k"])
    assert sorted(_rows(path, "SELECT k, v FROM t"), key=str) == [(1, "new"), (3, "new"), (None, "new")]
    table.replace(rows.limit(1))
    assert read_queries(spark, _sqlite(path), ["SELECT k FROM t", "SELECT 7 AS k"], "k long").count() == 2

    def broken():
        raise OSError("no database")

    with pytest.raises(Exception, match="no database"):
        DatabaseTable(broken, "t").append(rows, "s", 3)


def test_sessions_open_at_the_end_are_flushed(spark):
    root, run = _run(spark, "sessions")
    t = dt.datetime(2025, 10, 6, 10, 0, 0)
    topic = _land(spark, f"{root}/topic", [[
        _green(0, 1, t), _green(1, 1, t + dt.timedelta(minutes=5)), _green(2, 1, t + dt.timedelta(minutes=10, seconds=1)),
    ]])
    jobs.run_to_end(jobs.start_zone_sessions(spark, topic, run))
    jobs.flush_open_sessions(spark, run)
    got = sorted((r.window_start, r.window_end, r.PULocationID, r.num_trips) for r in jobs.read_sessions(spark, run).collect())
    def as_utc(x):
        return x.replace(tzinfo=None)

    assert [(as_utc(a), as_utc(b), z, n) for a, b, z, n in got] == [
        (t, t + dt.timedelta(minutes=10), 1, 2),
        (t + dt.timedelta(minutes=10, seconds=1), t + dt.timedelta(minutes=15, seconds=1), 1, 1),
    ]


def test_restart_adds_no_duplicates(spark):
    root, run = _run(spark, "restart")
    t = dt.datetime(2025, 10, 6, 10, 0)
    folder = f"{root}/topic"
    topic = _land(spark, folder, [[_ride(0, 1, t), _ride(1, 1, t)], [_ride(2, 2, t)]])
    jobs.run_to_end(jobs.start_pass_through_rides(spark, topic, run, quarantine=f"{root}/bad"))
    _land(spark, folder, [[_ride(3, 3, t), (4, 0, "{truncated", t.replace(tzinfo=UTC))]], first=2)
    jobs.run_to_end(jobs.start_pass_through_rides(spark, topic, run, quarantine=f"{root}/bad"))
    zones = sorted(r.PULocationID for r in jobs.read_sink(spark, run.sink, jobs.RIDE_COLUMNS).collect())
    assert zones == [1, 1, 2, 3]
    assert spark.read.parquet(f"{root}/bad").count() == 1


def test_compacted_sink_holds_the_same_rows(spark):
    root, run = _run(spark, "compact")
    t = dt.datetime(2025, 10, 6, 10, 0)
    topic = _land(spark, f"{root}/topic", [[_ride(i, i % 3, t)] for i in range(4)])
    jobs.run_to_end(jobs.start_pass_through_rides(spark, topic, run))
    jobs.compact_sink(spark, run.sink, f"{root}/compacted")
    before = sorted(tuple(r) for r in jobs.read_sink(spark, run.sink, jobs.RIDE_COLUMNS).collect())
    after = sorted(tuple(r) for r in spark.read.parquet(f"{root}/compacted").select(*jobs.RIDE_COLUMNS).collect())
    assert before == after and len(after) == 4
