"""Jobs over landed REST responses: the paged trip feed, books and player profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tripcraft.operators import quality as q
from tripcraft.operators.aggregates import conditional_share, share_by_category, summary_stats
from tripcraft.operators.materialize import write_parquet
from tripcraft.schemas import BOOK_RECORD, PLAYER_PROFILE, REST_TRIP_RECORD
from tripcraft.sources import rest
from tripcraft.session import configure, read_table, workspace

TRIP_TIMES = ["trip_pickup_date_time", "trip_dropoff_date_time"]
FEE_ELEMENT = REST_TRIP_RECORD["fees"].dataType.elementType
AUTHOR_ELEMENT = BOOK_RECORD["authors"].dataType.elementType


def trip_feed_rows(landed_pages: DataFrame) -> DataFrame:
    """Kept pages exploded into (feed, page, record_index, __record)."""
    return _feed_rows(rest.feed_pages(landed_pages))


def _feed_rows(kept: DataFrame) -> DataFrame:
    return rest.records(kept, REST_TRIP_RECORD, ["feed", "page"])


def _flat(rows: DataFrame) -> DataFrame:
    return rest.normalize(rows, REST_TRIP_RECORD, ["feed", "page", "record_index"], TRIP_TIMES)


def _fees(rows: DataFrame) -> DataFrame:
    return rest.child_table(rows, "fees", ["feed", "page", "record_index"], FEE_ELEMENT)


def trip_feed_records(landed_pages: DataFrame) -> DataFrame:
    """One typed, flattened row per trip record of the kept pages."""
    return _flat(trip_feed_rows(landed_pages))


def trip_feed_fees(landed_pages: DataFrame) -> DataFrame:
    """Child table: one row per fee of a record, linked by (feed, page, record_index, position)."""
    return _fees(trip_feed_rows(landed_pages))


def ingest_trip_feed(spark: SparkSession, landed_pages: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the parent and child tables (replacing earlier loads) and read them back.

    Pages are chosen once; those that cannot be read are set aside in
    ``unreadable_pages`` with their raw body.
    """
    write_parquet(rest.feed_pages(landed_pages), f"{root}/pages")
    kept = spark.read.parquet(f"{root}/pages")
    write_parquet(_flat(_feed_rows(kept)), f"{root}/trips")
    write_parquet(_fees(_feed_rows(kept)), f"{root}/trip_fees")
    write_parquet(rest.unreadable_pages(kept), f"{root}/unreadable_pages")
    return spark.read.parquet(f"{root}/trips"), spark.read.parquet(f"{root}/trip_fees")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "trip_pages")


def rest_trip_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the landed trip feed into typed rows; written with its fee child table."""
    trips, _ = ingest_trip_feed(spark, _pages(spark, data_dir), workspace(spark, "rest_trips"))
    return trips


def rest_trip_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee child table of the trip feed."""
    _, fees = ingest_trip_feed(spark, _pages(spark, data_dir), workspace(spark, "rest_trips"))
    return fees


def rest_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each feed was read to its real end; unreadable pages are set aside with their raw body."""
    pages = _pages(spark, data_dir)
    write_parquet(rest.unreadable_pages(rest.feed_pages(pages)), f"{workspace(spark, 'rest_trips')}/unreadable_pages")
    return rest.feed_completeness(pages)


def rest_trip_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last pickup time over all feed records."""
    trips = trip_feed_records(_pages(spark, data_dir))
    return trips.agg(F.min("trip_pickup_date_time").alias("first_pickup"), F.max("trip_pickup_date_time").alias("last_pickup"))


def _payment(col: str = "payment_type"):
    return F.lower(F.trim(F.col(col)))


def rest_credit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, records paid by credit (case ignored) and their percentage."""
    trips = trip_feed_records(_pages(spark, data_dir))
    return conditional_share(trips, F.coalesce(_payment() == "credit", F.lit(False)),
                             ["total_trips", "credit_trips", "credit_percentage"])


def rest_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and percentage per payment type, spellings differing in case merged."""
    trips = trip_feed_records(_pages(spark, data_dir))
    return share_by_category(trips, _payment(), "payment_type", "trips", "percentage")


def rest_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, minimum and maximum tip over the feed records."""
    trips = trip_feed_records(_pages(spark, data_dir))
    return summary_stats(trips, "tip_amt", ["total_tips", "avg_tip", "min_tip", "max_tip"])


def rest_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records per pickup date (NULL a group)."""
    trips = trip_feed_records(_pages(spark, data_dir))
    return trips.groupBy(F.to_date("trip_pickup_date_time").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------------------
# Keyed endpoints.


def book_rows(landed: DataFrame) -> DataFrame:
    return rest.keyed_records(landed, "books", BOOK_RECORD, keyed_by_id=True)


def books(landed: DataFrame) -> DataFrame:
    """One row per known book: key, title, page count, publish date."""
    rows = book_rows(landed)
    return rows.select(
        F.col("request_key").alias("book_key"),
        F.col("__record.title").alias("title"),
        F.col("__record.number_of_pages").alias("number_of_pages"),
        F.col("__record.publish_date").alias("publish_date"),
    )


def book_authors(landed: DataFrame) -> DataFrame:
    """Child table: one row per author of a book, by 0-based position."""
    rows = book_rows(landed).withColumnRenamed("request_key", "book_key")
    return rest.child_table(rows, "authors", ["book_key"], AUTHOR_ELEMENT)


def player_profiles(landed: DataFrame) -> DataFrame:
    """One row per player answered successfully: name, title, followers, join time."""
    rows = rest.keyed_records(landed, "players", PLAYER_PROFILE, keyed_by_id=False)
    return rows.select(
        F.col("request_key").alias("username"),
        F.col("__record.name").alias("name"),
        F.col("__record.title").alias("title"),
        F.col("__record.followers").alias("followers"),
        F.timestamp_seconds(F.col("__record.joined")).alias("joined"),
    )


def player_stats_table(profiles: DataFrame) -> DataFrame:
    """Profiles per display name (NULL one group)."""
    return profiles.groupBy("name").agg(F.count(F.lit(1)).alias("player_count"))


def player_stats_checks(stats: DataFrame) -> DataFrame:
    """The stats table's checks."""
    return q.report([
        q.row_checks(stats, {
            "player_stats.name.not_null": q.not_null("name"),
            "player_stats.player_count.not_null": q.not_null("player_count"),
            "player_stats.player_count.positive": q.positive("player_count"),
        }),
        q.unique(stats, "player_stats.name.unique", "name"),
        q.row_count_positive(stats, "player_stats.row_count_positive"),
    ])


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "keyed_responses")


def rest_books_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books from the landed responses; books and authors tables are written."""
    root = workspace(spark, "rest_books")
    landed = _responses(spark, data_dir)
    write_parquet(books(landed), f"{root}/books")
    write_parquet(book_authors(landed), f"{root}/book_authors")
    return spark.read.parquet(f"{root}/books")


def rest_book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The authors child table of the fetched books."""
    return book_authors(_responses(spark, data_dir))


def rest_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player profiles landed as a table, replacing earlier loads."""
    root = workspace(spark, "rest_players")
    write_parquet(player_profiles(_responses(spark, data_dir)), f"{root}/players")
    return spark.read.parquet(f"{root}/players")


def book_outcome() -> Column:
    """A book answer holds an object under the requested id; an empty object means an unknown id."""
    books_by_id = F.from_json("body", MapType(StringType(), BOOK_RECORD))
    return rest.outcome_of(F.try_element_at(books_by_id, F.col("request_key")), empty_is_unknown=True)


def player_outcome() -> Column:
    """A player answer holds a user name."""
    return rest.outcome_of(F.get_json_object("body", "$.username"))


def keyed_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every book id and user name asked for, by its latest answer."""
    return rest.key_outcomes(_responses(spark, data_dir), F.when(F.col("endpoint") == "books", book_outcome()).otherwise(player_outcome()))


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per display name, written with its checks report beside it."""
    root = workspace(spark, "player_stats")
    write_parquet(player_stats_table(player_profiles(_responses(spark, data_dir))), f"{root}/player_stats")
    stats = spark.read.parquet(f"{root}/player_stats")
    write_parquet(player_stats_checks(stats), f"{root}/player_stats_checks")
    return stats


# Reference SQL (DuckDB dialect) over the landed tables.

_FEED_RECORDS_SQL = """
WITH ok AS (
  SELECT * FROM trip_pages WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, page ORDER BY fetched_at DESC, request_id DESC) = 1),
flagged AS (
  SELECT *, trim(body) = '[]' AS empty,
         row_number() OVER (PARTITION BY feed ORDER BY page) AS rn FROM ok),
cut AS (
  SELECT feed, min(CASE WHEN page <> rn THEN rn WHEN empty THEN page END) AS first_bad, max(rn) + 1 AS after_last
  FROM flagged GROUP BY feed),
kept AS (
  SELECT f.* FROM flagged f JOIN cut c USING (feed) WHERE f.page < coalesce(c.first_bad, c.after_last)),
recs AS (
  SELECT feed, page, CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS record_index, body FROM kept),
parsed AS (
  SELECT feed, page, record_index, json_extract(body, '$[' || record_index || ']') AS r FROM recs)
"""

REST_TRIP_PAGES_INGEST_SQL = _FEED_RECORDS_SQL + """
SELECT feed, page, record_index,
  r->>'vendor_name' AS vendor_name,
  CAST(r->>'Trip_Pickup_DateTime' AS TIMESTAMP) AS trip_pickup_date_time,
  CAST(r->>'Trip_Dropoff_DateTime' AS TIMESTAMP) AS trip_dropoff_date_time,
  CAST(r->>'Passenger_Count' AS BIGINT) AS passenger_count,
  CAST(r->>'Trip_Distance' AS DOUBLE) AS trip_distance,
  CAST(r->'start'->>'lon' AS DOUBLE) AS start__lon, CAST(r->'start'->>'lat' AS DOUBLE) AS start__lat,
  CAST(r->'end'->>'lon' AS DOUBLE) AS end__lon, CAST(r->'end'->>'lat' AS DOUBLE) AS end__lat,
  r->>'Rate_Code' AS rate_code, r->>'Payment_Type' AS payment_type,
  CAST(r->>'Fare_Amt' AS DOUBLE) AS fare_amt, CAST(r->>'surcharge' AS DOUBLE) AS surcharge,
  CAST(r->>'mta_tax' AS DOUBLE) AS mta_tax, CAST(r->>'Tip_Amt' AS DOUBLE) AS tip_amt,
  CAST(r->>'Tolls_Amt' AS DOUBLE) AS tolls_amt, CAST(r->>'Total_Amt' AS DOUBLE) AS total_amt
FROM parsed
"""

REST_TRIP_FEES_SQL = _FEED_RECORDS_SQL + """,
fees AS (
  SELECT feed, page, record_index, r->'fees' AS fees FROM parsed),
el AS (
  SELECT feed, page, record_index, CAST(unnest(range(CAST(coalesce(json_array_length(fees), 0) AS BIGINT))) AS INTEGER) AS position, fees FROM fees)
SELECT feed, page, record_index, position,
       json_extract(fees, '$[' || position || ']')->>'kind' AS kind,
       CAST(json_extract(fees, '$[' || position || ']')->>'amt' AS DOUBLE) AS amt
FROM el
"""

_TRIPS = f"trips AS ({REST_TRIP_PAGES_INGEST_SQL.replace(_FEED_RECORDS_SQL, '')})"
_WITH_TRIPS = _FEED_RECORDS_SQL + ", " + _TRIPS

REST_FEED_COMPLETENESS_SQL = """
WITH ok AS (
  SELECT *, coalesce(regexp_replace(body, '\\s', '', 'g') = '[]', false) AS empty FROM trip_pages WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, page ORDER BY fetched_at DESC, request_id DESC) = 1),
walk AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY page) AS place,
         count(*) FILTER (WHERE empty) OVER (PARTITION BY feed ORDER BY page) AS ends FROM ok WHERE page >= 1),
kept AS (
  SELECT feed, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END AS n
  FROM walk WHERE place = page AND ends = 0),
ended AS (SELECT DISTINCT feed FROM walk WHERE place = page AND empty AND ends = 1)
SELECT feed, count(k.feed) AS pages, count(k.feed) - count(n) AS unreadable_pages, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
       CASE WHEN any_value(e.feed) IS NULL THEN 'missing page' ELSE 'empty page' END AS ended_by,
       any_value(e.feed) IS NOT NULL AND count(k.feed) = count(n) AS complete
FROM (SELECT DISTINCT feed FROM trip_pages) f LEFT JOIN kept k USING (feed) LEFT JOIN ended e USING (feed) GROUP BY feed
"""

KEYED_FETCH_OUTCOMES_SQL = """
WITH latest AS (
  SELECT *, json_valid(body) IS TRUE AS valid FROM keyed_responses
  QUALIFY row_number() OVER (PARTITION BY endpoint, request_key ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT endpoint, request_key,
       CASE WHEN status = 404 THEN 'unknown' WHEN status <> 200 OR NOT valid THEN 'failed'
            WHEN json_type(body) <> 'OBJECT' THEN 'failed'
            WHEN endpoint = 'books' AND len(json_keys(body)) = 0 THEN 'unknown'
            WHEN endpoint = 'books' AND json_type(json_extract(body, '$."' || request_key || '"')) = 'OBJECT' THEN 'found'
            WHEN endpoint <> 'books' AND body->>'username' IS NOT NULL THEN 'found' ELSE 'failed' END AS outcome
FROM latest
"""

REST_TRIP_DATE_RANGE_SQL = _WITH_TRIPS + """
SELECT min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup FROM trips
"""

REST_CREDIT_SHARE_SQL = _WITH_TRIPS + """
SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE lower(trim(payment_type)) = 'credit') AS credit_trips,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE lower(trim(payment_type)) = 'credit')
                                          / count(*), 2) END::DOUBLE AS credit_percentage
FROM trips
"""

REST_PAYMENT_SHARE_SQL = _WITH_TRIPS + """
SELECT lower(trim(payment_type)) AS payment_type, count(*) AS trips,
       round(100.0 * count(*) / (SELECT count(*) FROM trips), 2)::DOUBLE AS percentage
FROM trips GROUP BY 1
"""

REST_TIP_SUMMARY_SQL = _WITH_TRIPS + """
SELECT sum(tip_amt) AS total_tips, avg(tip_amt) AS avg_tip, min(tip_amt) AS min_tip, max(tip_amt) AS max_tip FROM trips
"""

REST_TRIPS_BY_DAY_SQL = _WITH_TRIPS + """
SELECT CAST(trip_pickup_date_time AS DATE) AS trip_date, count(*) AS trips FROM trips GROUP BY 1
"""

_NEWEST_KEYED = """
newest AS (
  SELECT * FROM keyed_responses WHERE endpoint = '{endpoint}' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, request_id DESC) = 1)
"""

_BOOKS = "WITH " + _NEWEST_KEYED.format(endpoint="books") + """,
b AS (SELECT request_key AS book_key, json_extract(body, '$."' || request_key || '"') AS r FROM newest)
"""

REST_BOOKS_FETCH_SQL = _BOOKS + """
SELECT book_key, r->>'title' AS title, CAST(r->>'number_of_pages' AS BIGINT) AS number_of_pages,
       r->>'publish_date' AS publish_date
FROM b WHERE r IS NOT NULL
"""

REST_BOOK_AUTHORS_SQL = _BOOKS + """,
a AS (SELECT book_key, r->'authors' AS authors FROM b WHERE r IS NOT NULL),
el AS (SELECT book_key, CAST(unnest(range(CAST(coalesce(json_array_length(authors), 0) AS BIGINT))) AS INTEGER) AS position, authors FROM a)
SELECT book_key, position, json_extract(authors, '$[' || position || ']')->>'name' AS name FROM el
"""

REST_PLAYER_PROFILES_SQL = "WITH " + _NEWEST_KEYED.format(endpoint="players") + """
SELECT request_key AS username, body->>'name' AS name, body->>'title' AS title,
       CAST(body->>'followers' AS BIGINT) AS followers, to_timestamp(CAST(body->>'joined' AS BIGINT)) AS joined
FROM newest
"""

PLAYER_STATS_SQL = f"""
WITH profiles AS ({REST_PLAYER_PROFILES_SQL})
SELECT name, count(*) AS player_count FROM profiles GROUP BY name
"""
