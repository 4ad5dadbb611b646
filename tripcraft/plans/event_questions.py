"""Batch jobs over landed topic messages: decoding with quarantine, publishing, busiest windows.

The window and session questions count every decodable message (re-sent
copies count again) with no lateness rule, so they run as batch jobs over the
landed messages, reusing the streaming jobs' event and window definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.codecs import decode, encode
from tripcraft.functions.columns import epoch_millis, wall_clock_text
from tripcraft.operators.aggregates import rows_at_max
from tripcraft.operators.materialize import write_parquet
from tripcraft.operators.sessions import sessions
from tripcraft.schemas import RIDE_EVENT
from tripcraft.session import configure, read_table, workspace
from tripcraft.streaming import jobs
from tripcraft.streaming.sources import Topic, publish


def _green(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return jobs.green_events(read_table(spark, data_dir, "green_msgs"))


def busiest_five_minute_zone_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute window and pickup zone pair(s) with the most green-trip events, ties kept."""
    counts = jobs.five_minute_zone_counts(_green(spark, data_dir))
    return rows_at_max(counts, "num_trips").select("window_start", "PULocationID", "num_trips")


def longest_zone_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup-zone session(s) with the most green-trip events (gaps over five minutes split)."""
    per_zone = sessions(_green(spark, data_dir), ["PULocationID"], "event_time", gap_seconds=300)
    return rows_at_max(per_zone, "num_trips")


def peak_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour(s) with the largest total tips among green-trip events, ties kept."""
    # Rounded, so that adding in another order makes no difference.
    tips = jobs.hourly_tips(_green(spark, data_dir)).withColumn("sum_tips", F.round("sum_tips", 4))
    return rows_at_max(tips, "sum_tips").select("window_start", "sum_tips")


DECODED_RIDE_COLUMNS = ["msg_offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_time"]


def decode_rides(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly decoded ride messages and the quarantined rest (offset, payload, reason)."""
    decoded, bad = decode(messages, RIDE_EVENT, strict=True)
    rows = decoded.withColumn("pickup_time", F.timestamp_millis("tpep_pickup_datetime")).select(*DECODED_RIDE_COLUMNS)
    return rows, bad.select("msg_offset", "payload", "reason")


def decode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride messages decoded; invalid ones written to a quarantine table."""
    configure(spark)
    rows, bad = decode_rides(read_table(spark, data_dir, "ride_msgs"))
    write_parquet(bad, workspace(spark, "ride_quarantine"))
    return rows


def green_trip_messages(trips: DataFrame) -> DataFrame:
    """Green trips as JSON messages with both time encodings; NULL passenger counts become 0."""
    kept = trips.where(F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull())
    return encode(kept, {
        "lpep_pickup_datetime": epoch_millis("lpep_pickup_datetime"),
        "lpep_dropoff_datetime": epoch_millis("lpep_dropoff_datetime"),
        "string_lpep_pickup_datetime": wall_clock_text("lpep_pickup_datetime"),
        "string_lpep_dropoff_datetime": wall_clock_text("lpep_dropoff_datetime"),
        "PULocationID": F.col("PULocationID"),
        "DOLocationID": F.col("DOLocationID"),
        "passenger_count": F.coalesce(F.col("passenger_count"), F.lit(0)),
        "trip_distance": F.col("trip_distance"),
        "tip_amount": F.col("tip_amount"),
        "total_amount": F.col("total_amount"),
    })


def publish_green_trip_events(spark: SparkSession, data_dir: str,
                              source_file: str = "green_tripdata_2025-10.parquet") -> DataFrame:
    """Publish one monthly file of green trips to the green-trips topic; returns what was published."""
    configure(spark)
    trips = read_table(spark, data_dir, "green_trips").where(F.col("source_file") == source_file)
    topic = Topic("green-trips", folder=workspace(spark, "green_trips_topic"))
    publish(green_trip_messages(trips), topic)
    return spark.read.text(topic.folder)


# Reference SQL (DuckDB dialect) over the landed tables.

_GREEN_EVENTS_SQL = """
WITH ok AS (
  SELECT payload FROM green_msgs WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
ev AS (
  SELECT CAST(payload->>'PULocationID' AS INTEGER) AS PULocationID,
         CAST(payload->>'tip_amount' AS DOUBLE) AS tip_amount,
         CAST(strptime(payload->>'string_lpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t
  FROM ok)
"""

BUSIEST_FIVE_MINUTE_ZONE_WINDOW_SQL = _GREEN_EVENTS_SQL + """,
c AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, t) AS window_start, PULocationID, count(*) AS num_trips
  FROM ev WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, PULocationID, num_trips
FROM c WHERE num_trips = (SELECT max(num_trips) FROM c)
"""

PEAK_TIP_HOUR_SQL = _GREEN_EVENTS_SQL + """,
c AS (SELECT time_bucket(INTERVAL 1 HOUR, t) AS window_start, sum(tip_amount) AS sum_tips
      FROM ev WHERE t IS NOT NULL GROUP BY 1)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, sum_tips FROM c WHERE sum_tips = (SELECT max(sum_tips) FROM c)
"""

LONGEST_ZONE_SESSION_SQL = _GREEN_EVENTS_SQL + """,
marked AS (
  SELECT PULocationID, t,
         CASE WHEN lag(t) OVER (PARTITION BY PULocationID ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t) > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS s
  FROM ev WHERE t IS NOT NULL),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY PULocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM marked),
sess AS (
  SELECT min(t) AS window_start, max(t) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
  FROM numbered GROUP BY PULocationID, sid)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       PULocationID, num_trips
FROM sess WHERE num_trips = (SELECT max(num_trips) FROM sess)
"""

DECODE_RIDE_MESSAGES_SQL = """
WITH ok AS (
  SELECT msg_offset, payload FROM ride_msgs WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
typed AS (
  SELECT msg_offset, payload,
         json_type(payload, '$.PULocationID') AS t1, json_type(payload, '$.DOLocationID') AS t2,
         json_type(payload, '$.trip_distance') AS t3, json_type(payload, '$.total_amount') AS t4,
         json_type(payload, '$.tpep_pickup_datetime') AS t5
  FROM ok)
SELECT msg_offset, CAST(payload->>'PULocationID' AS INTEGER) AS PULocationID,
       CAST(payload->>'DOLocationID' AS INTEGER) AS DOLocationID,
       CAST(payload->>'trip_distance' AS DOUBLE) AS trip_distance,
       CAST(payload->>'total_amount' AS DOUBLE) AS total_amount,
       make_timestamp(CAST(payload->>'tpep_pickup_datetime' AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS pickup_time
FROM typed
WHERE t1 IN ('UBIGINT', 'BIGINT') AND t2 IN ('UBIGINT', 'BIGINT')
  AND t3 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t4 IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND t5 IN ('UBIGINT', 'BIGINT')
"""
