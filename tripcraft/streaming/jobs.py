"""Streaming jobs over ride and green-trip topics.

Stateless jobs decode messages and append rows; each micro-batch is written
to its own ``batch_id=N`` folder with overwrite, so a replayed batch replaces
itself and a restart adds no duplicates.  Payloads that do not parse are set
aside in a quarantine table the same way.

Windowed jobs derive event time, bound lateness with a 5-second watermark
and aggregate tumbling windows in update mode; each micro-batch upserts the
changed windows into the sink by window key, so replays and late updates
replace rows.  Session windows are only available in append mode, which
emits a session once the watermark passes its end; sessions still open when
a bounded run ends are read from the checkpoint's state store and written to
a separate ``open`` table, replaced at each run, so the sink (final + open)
always holds every session exactly once.

State, offsets and the shuffle partition count live in the checkpoint, so a
restarted query resumes where it stopped.  Errors are raised, never swallowed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcraft.functions.codecs import decode
from tripcraft.functions.columns import parse_wall_clock
from tripcraft.operators.materialize import has_data, replace_keys
from tripcraft.schemas import GREEN_EVENT, RIDE_EVENT
from tripcraft.streaming.database import DatabaseTable
from tripcraft.streaming.sources import Topic, read_messages

WATERMARK = "5 seconds"
CHECKPOINT_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its sink and checkpoint, and how it is triggered.

    ``bounded=True`` processes what is available and stops (``availableNow``);
    otherwise a micro-batch runs every ``interval``.  ``state_partitions`` sets
    the shuffle partitions of a new query's state; the checkpoint keeps that
    number for every restart.
    """

    sink: str
    checkpoint: str
    bounded: bool = True
    interval: str = CHECKPOINT_INTERVAL
    name: str | None = None
    state_partitions: int | None = None
    options: dict = field(default_factory=dict)


# Sessions of one task's rows are merged before the shuffle, so a busy zone sends few rows to the task that keeps its state.
SESSION_SETTINGS = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def _start(stream: DataFrame, run: StreamRun, mode: str, handler: Callable[[DataFrame, int], None],
           settings: Mapping[str, str] | None = None) -> StreamingQuery:
    """Start the query; it keeps the session settings of this moment, with ``settings`` in their place."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", run.checkpoint)
    if run.name:
        writer = writer.queryName(run.name)
    writer = writer.trigger(availableNow=True) if run.bounded else writer.trigger(processingTime=run.interval)
    spark = stream.sparkSession
    settings = dict(settings or {})
    if run.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish; a failed query raises here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# ---------------------------------------------------------------------------
# Event shapes.


def ride_rows(decoded: DataFrame) -> DataFrame:
    """Five ride columns; the pickup instant comes from epoch milliseconds."""
    return decoded.select(
        "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        F.timestamp_millis("tpep_pickup_datetime").alias("pickup_datetime"),
    )


def green_rows(decoded: DataFrame) -> DataFrame:
    """Ten green-trip columns: both times as instants and as their original text."""
    return decoded.select(
        F.timestamp_millis("lpep_pickup_datetime").alias("pickup_datetime"),
        F.timestamp_millis("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("string_lpep_pickup_datetime").alias("pickup_date"),
        F.col("string_lpep_dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount",
    )


def ride_events(messages: DataFrame) -> DataFrame:
    """Decodable ride messages with ``event_time`` from the pickup epoch milliseconds."""
    decoded, _ = decode(messages, RIDE_EVENT)
    return decoded.withColumn("event_time", F.timestamp_millis("tpep_pickup_datetime"))


def green_events(messages: DataFrame) -> DataFrame:
    """Decodable green-trip messages with ``event_time`` from the pickup text."""
    decoded, _ = decode(messages, GREEN_EVENT)
    return decoded.withColumn("event_time", parse_wall_clock("string_lpep_pickup_datetime"))


# ---------------------------------------------------------------------------
# Window aggregates, shared by batch and streaming input.


def hourly_zone_revenue(events: DataFrame) -> DataFrame:
    """Per hour and pickup zone: trips and summed total amount."""
    return _windowed(events, "1 hour", ["PULocationID"],
                     [F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue")])


def five_minute_zone_counts(events: DataFrame) -> DataFrame:
    """Per five minutes and pickup zone: trips."""
    return _windowed(events, "5 minutes", ["PULocationID"], [F.count(F.lit(1)).alias("num_trips")])


def hourly_tips(events: DataFrame) -> DataFrame:
    """Per hour: summed tips."""
    return _windowed(events, "1 hour", [], [F.sum("tip_amount").alias("sum_tips")])


def _windowed(events: DataFrame, width: str, keys: list[str], measures: list[Column]) -> DataFrame:
    """Aggregate per tumbling window of ``width`` (aligned to the epoch) and keys."""
    grouped = events.where(F.col("event_time").isNotNull()).groupBy(F.window("event_time", width).alias("w"), *keys)
    out = grouped.agg(*measures)
    names = [c for c in out.columns if c not in ("w", *keys)]
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *names)


def session_counts(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Streaming sessions per pickup zone: a gap of more than ``gap`` closes a session."""
    grouped = events.where(F.col("event_time").isNotNull()).groupBy(
        "PULocationID", F.session_window("event_time", gap).alias("w")
    )
    return grouped.agg(F.count(F.lit(1)).alias("num_trips")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "num_trips"
    )


# ---------------------------------------------------------------------------
# Sinks.


def _append_batches(run: StreamRun, quarantine: str | None, shape, schema, table: DatabaseTable | None) -> Callable:
    """Decoded rows go to the database table if there is one, else to the files of the sink."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            decoded, bad = decode(batch, schema)
            if table is None:
                shape(decoded).write.mode("overwrite").parquet(f"{run.sink}/batch_id={batch_id}")
            else:
                table.append(shape(decoded), run.checkpoint, batch_id)
            if quarantine:
                bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return handle


def _upsert_batches(spark: SparkSession, sink: str, keys: list[str]) -> Callable:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_date", F.to_date("window_start")).persist()
        try:
            replace_keys(spark, sink, rows, keys, ["window_date"], partition_follows_key=True, evolve_schema=False)
        finally:
            rows.unpersist()

    return handle


def _upserts(spark: SparkSession, run: StreamRun, keys: list[str], table: DatabaseTable | None, sink: str | None = None) -> Callable:
    """Changed windows go to the database table if there is one, else to the files of the sink."""
    if table is None:
        return _upsert_batches(spark, sink or run.sink, keys)
    return lambda batch, batch_id: table.upsert(batch, keys, run.checkpoint, batch_id, nullable=["PULocationID"])


def compact_sink(spark: SparkSession, sink: str, target: str, up_to_batch: int | None = None) -> str:
    """Rewrite an append sink's per-batch folders into a compacted table at ``target``.

    A running stream adds one small ``batch_id=N`` folder per micro-batch;
    readers of a long-lived sink are better served by a snapshot with few,
    sized files.  ``rebalance`` lets adaptive execution choose the file sizes.
    ``up_to_batch`` limits the snapshot to finished batches; the stream keeps
    writing to ``sink`` meanwhile.
    """
    rows = spark.read.parquet(sink)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch_id") <= up_to_batch)
    rows.drop("batch_id").hint("rebalance").write.mode("overwrite").parquet(target)
    return target


def read_sink(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """Rows of an append or upsert sink, in ``columns`` order."""
    return spark.read.option("mergeSchema", "true").parquet(sink).select(*columns)


# ---------------------------------------------------------------------------
# Jobs.

RIDE_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]
GREEN_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_date", "dropoff_date", "PULocationID",
                 "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def start_pass_through_rides(spark: SparkSession, topic: Topic, run: StreamRun, quarantine: str | None = None,
                             table: DatabaseTable | None = None) -> StreamingQuery:
    """Decode ride messages and append five columns; unparseable payloads go to quarantine."""
    return _start(read_messages(spark, topic), run, "append",
                  _append_batches(run, quarantine, ride_rows, RIDE_EVENT, table))


def start_green_rows(spark: SparkSession, topic: Topic, run: StreamRun, quarantine: str | None = None,
                     table: DatabaseTable | None = None) -> StreamingQuery:
    """Green-trip messages to ten sink columns."""
    return _start(read_messages(spark, topic), run, "append",
                  _append_batches(run, quarantine, green_rows, GREEN_EVENT, table))


def _watermarked(events: DataFrame) -> DataFrame:
    return events.withWatermark("event_time", WATERMARK)


def start_hourly_zone_revenue(spark: SparkSession, topic: Topic, run: StreamRun,
                              table: DatabaseTable | None = None) -> StreamingQuery:
    """Hourly windows per pickup zone on ride events: trips and revenue, upserted."""
    agg = hourly_zone_revenue(_watermarked(ride_events(read_messages(spark, topic))))
    return _start(agg, run, "update", _upserts(spark, run, ["window_start", "PULocationID"], table))


def start_five_minute_zone_counts(spark: SparkSession, topic: Topic, run: StreamRun,
                                  table: DatabaseTable | None = None) -> StreamingQuery:
    """Five-minute windows per pickup zone on green-trip events, upserted."""
    agg = five_minute_zone_counts(_watermarked(green_events(read_messages(spark, topic))))
    return _start(agg, run, "update", _upserts(spark, run, ["window_start", "PULocationID"], table))


def start_hourly_tips(spark: SparkSession, topic: Topic, run: StreamRun,
                      table: DatabaseTable | None = None) -> StreamingQuery:
    """Hourly windows over all green-trip events: total tips, upserted."""
    agg = hourly_tips(_watermarked(green_events(read_messages(spark, topic))))
    return _start(agg, run, "update", _upserts(spark, run, ["window_start"], table))


SESSION_KEYS = ["window_start", "window_end", "PULocationID"]


def start_zone_sessions(spark: SparkSession, topic: Topic, run: StreamRun,
                        table: DatabaseTable | None = None) -> StreamingQuery:
    """Session windows per pickup zone (5-minute gap); closed sessions go to ``sink/final`` or the table."""
    agg = session_counts(_watermarked(green_events(read_messages(spark, topic))))
    return _start(agg, run, "append", _upserts(spark, run, SESSION_KEYS, table, f"{run.sink}/final"), SESSION_SETTINGS)


def flush_open_sessions(spark: SparkSession, run: StreamRun, table: DatabaseTable | None = None) -> None:
    """After a bounded run, put the sessions still open in state in the place of the last ones.

    They go to ``sink/open`` or to ``table``, which must not be that of the closed
    sessions: the next run may still extend them.
    """
    state = spark.read.format("statestore").load(run.checkpoint)
    open_sessions = state.select(
        F.col("value.session_window.start").alias("window_start"),
        F.col("value.session_window.end").alias("window_end"),
        F.col("value.PULocationID").alias("PULocationID"),
        F.col("value.count").alias("num_trips"),
    )
    if table is None:
        open_sessions.write.mode("overwrite").parquet(f"{run.sink}/open")
    else:
        table.replace(open_sessions)


def feed_green_database(spark: SparkSession, topic: Topic, root: str, table: Callable[[str], DatabaseTable],
                        state_partitions: int | None = None) -> None:
    """Bring four tables of a database up to date with the green-trip topic.

    ``trips`` gets a row per message; ``zone_counts``, ``hourly_tips`` and
    ``zone_sessions`` (with ``zone_sessions_open``) are upserted by window.  ``table``
    gives the table of a name.  Progress is kept under ``root``, so a later call goes
    on where the last one ended, also one that failed halfway.  ``state_partitions``
    are those of each stream's ``StreamRun``.
    """
    runs = {name: StreamRun(f"{root}/{name}", f"{root}/checkpoints/{name}", state_partitions=state_partitions) for name in ("trips", "zone_counts", "hourly_tips", "zone_sessions")}
    start = {"trips": start_green_rows, "zone_counts": start_five_minute_zone_counts, "hourly_tips": start_hourly_tips, "zone_sessions": start_zone_sessions}
    queries = [start[name](spark, topic, run, table=table(name)) for name, run in runs.items()]
    for query in queries:
        run_to_end(query)
    flush_open_sessions(spark, runs["zone_sessions"], table("zone_sessions_open"))


def read_sessions(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every session: the closed ones and those still open at the end of the last run."""
    columns = [*SESSION_KEYS, "num_trips"]
    parts = [spark.read.parquet(f"{run.sink}/{p}").select(*columns)
             for p in ("final", "open") if has_data(spark, f"{run.sink}/{p}")]
    if not parts:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, PULocationID int, num_trips bigint")
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------------------
# Lateness monitoring.

PROGRESS_SCHEMA = "batch_id long, input_rows long, watermark timestamp, rows_dropped_by_watermark long"


def lateness_report(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Per micro-batch: input rows, the event-time watermark and the rows it dropped as late.

    Read from the query's recent progress (bounded metadata kept by Spark,
    ``spark.sql.streaming.numRecentProgressUpdates`` entries), so sizing the
    lateness bound needs no second pass over the events.
    """
    import datetime as dt
    import json

    kept = int(spark.conf.get("spark.sql.streaming.numRecentProgressUpdates"))
    if len(query.recentProgress) >= kept:
        raise ValueError(f"only the last {kept} batches are known: raise spark.sql.streaming.numRecentProgressUpdates before the query starts")
    rows = []
    for progress in query.recentProgress:
        info = json.loads(progress.json)
        mark = (info.get("eventTime") or {}).get("watermark")
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in info.get("stateOperators") or [])
        when = dt.datetime.fromisoformat(mark.replace("Z", "+00:00")) if mark else None
        rows.append((int(info["batchId"]), int(info.get("numInputRows", 0) or 0), when, dropped))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
