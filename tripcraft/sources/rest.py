"""REST feeds: fetching in parallel, landing raw responses, and normalizing JSON.

Fetching runs on executors.  A paged feed has no known page count, so pages
are requested in waves (a block of page numbers per feed, spread over
tasks), and a feed stops once a wave returns an empty page.  Keyed endpoints
are fetched in batches of keys.  Every response is landed as a row
(request_id, feed or endpoint, page or key, status, fetched_at, body) before
any parsing, so later steps never refetch.  The transport is an argument: a
picklable ``fetch`` callable, so the same code runs with an HTTP client on a
cluster or with recorded responses in tests.

Parsing works on landed rows only: it picks the newest successful fetch per
page or key, cuts each feed at its first missing or empty page, parses the
JSON with a declared schema and flattens nested objects into ``parent__child``
columns with snake_case names; arrays become child tables linked by position.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions.columns import snake_case
from tripcraft.operators.dedup import keep_first

LANDED_PAGE = "request_id long, feed string, page int, page_size int, status int, fetched_at timestamp, body string"
LANDED_KEYED = "request_id long, endpoint string, request_key string, status int, fetched_at timestamp, body string"

# fetch(feed_or_endpoint, page_or_key) -> (HTTP status, body text)
Fetch = Callable[[str, object], tuple[int, str]]


def _with_retries(fetch: Fetch, target: str, item, attempts: int, backoff_s: float) -> Iterator[tuple[int, str]]:
    """Yield every response until one is final (neither 5xx nor 429) or attempts run out."""
    for attempt in range(attempts):
        if attempt:
            time.sleep(backoff_s * (2 ** (attempt - 1)))
        status, body = fetch(target, item)
        yield status, body
        if status < 500 and status != 429:
            return


def _is_empty(body: Column | str) -> Column:
    """Whether a page body is an empty JSON array, however it is spaced."""
    return F.regexp_replace(body, r"\s", "") == "[]"


def fetch_page_wave(
    spark: SparkSession,
    feeds: Sequence[str],
    first_page: int,
    pages: int,
    page_size: int,
    fetch: Fetch,
    run_no: int,
    attempts: int = 3,
    backoff_s: float = 0.0,
) -> DataFrame:
    """Fetch pages ``first_page .. first_page + pages - 1`` of each feed, in parallel.

    Failed fetches (5xx) are retried and every attempt is landed, so the
    newest successful one can be chosen later.  ``run_no`` keeps request ids
    of different waves apart.
    """
    grid = spark.createDataFrame([(f, first_page + i) for f in feeds for i in range(pages)], "feed string, page int")
    grid = grid.repartition(max(1, min(len(feeds) * pages, spark.sparkContext.defaultParallelism)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for feed, page in zip(batch["feed"], batch["page"]):
                for status, body in _with_retries(fetch, feed, int(page), attempts, backoff_s):
                    out.append((feed, int(page), page_size, int(status), pd.Timestamp.now(tz="UTC"), body))
            yield pd.DataFrame(out, columns=["feed", "page", "page_size", "status", "fetched_at", "body"])

    landed = grid.mapInPandas(run, "feed string, page int, page_size int, status int, fetched_at timestamp, body string")
    return landed.withColumn("request_id", _request_id(run_no)).select(*[c.split()[0] for c in LANDED_PAGE.split(", ")])


def _request_id(run_no: int) -> Column:
    """Unique id of a response: (run << 40) | (task partition << 24) | row within the task."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 24) - 1))
    task = F.shiftleft(F.spark_partition_id().cast("long"), 24)
    return F.lit(run_no << 40) + task + row


def land_paged_feed(
    spark: SparkSession,
    feeds: Sequence[str],
    landing: str,
    fetch: Fetch,
    page_size: int = 1000,
    wave_pages: int = 16,
    backoff_s: float = 0.5,
) -> DataFrame:
    """Fetch every feed wave by wave until each has returned an empty page; land all responses.

    Each wave is landed in its own folder (``wave=N``) before it is inspected,
    so pages are fetched once and only the new wave is read to find the feeds
    that ended.  Only feeds still open are requested in the next wave.  A page
    that no attempt could fetch raises, as all that follows it would be lost.
    Returns the landed table.
    """
    open_feeds = list(feeds)
    first = 1
    wave_no = 0
    while open_feeds:
        folder = f"{landing}/wave={wave_no}"
        fetch_page_wave(spark, open_feeds, first, wave_pages, page_size, fetch, wave_no, backoff_s=backoff_s).write.mode(
            "overwrite"
        ).parquet(folder)
        got = F.col("status") == 200
        pages = spark.read.parquet(folder).groupBy("feed", "page").agg(F.max(got).alias("got"), F.max(got & _is_empty("body")).alias("empty"))
        ends = pages.groupBy("feed").agg(F.min(F.when(F.col("empty"), F.col("page"))).alias("end"), F.min(F.when(~F.col("got"), F.col("page"))).alias("failed")).collect()
        lost = [(r.feed, r.failed) for r in ends if r.failed is not None and (r.end is None or r.failed < r.end)]
        if lost:
            raise RuntimeError(f"pages that could not be fetched: {sorted(lost)}")
        ended = {r.feed for r in ends if r.end is not None}
        open_feeds = [f for f in open_feeds if f not in ended]
        first += wave_pages
        wave_no += 1
    return spark.read.parquet(landing).drop("wave")


def fetch_keyed(spark: SparkSession, endpoint: str, keys: DataFrame, fetch: Fetch, batch_keys: int = 100,
                attempts: int = 3, backoff_s: float = 0.0) -> DataFrame:
    """Fetch one record per key of ``keys`` (column ``request_key``) in parallel batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["request_key"]:
                for status, body in _with_retries(fetch, endpoint, key, attempts, backoff_s):
                    out.append((endpoint, key, int(status), pd.Timestamp.now(tz="UTC"), body))
            yield pd.DataFrame(out, columns=["endpoint", "request_key", "status", "fetched_at", "body"])

    spread = keys.select("request_key").distinct()
    n = max(1, spread.count() // batch_keys + 1)
    landed = spread.repartition(n).mapInPandas(
        run, "endpoint string, request_key string, status int, fetched_at timestamp, body string"
    )
    return landed.withColumn("request_id", _request_id(0)).select(*[c.split()[0] for c in LANDED_KEYED.split(", ")])


def fetch_until_answered(spark: SparkSession, endpoint: str, keys: DataFrame, landing: str, fetch: Fetch,
                         outcome: Column, rounds: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Fetch every key, then ask again only for those whose ``outcome`` is ``failed``, ``rounds`` times at most.

    Each round's raw answers are landed under ``landing`` before they are read.
    Returns all landed answers; ``key_outcomes`` tells what became of each key.
    """
    for number in range(rounds):
        answers = fetch_keyed(spark, endpoint, keys, fetch, attempts=1).withColumn("request_id", F.col("request_id") + (number << 40))
        answers.write.mode("overwrite").parquet(f"{landing}/round={number}")
        keys = key_outcomes(spark.read.parquet(f"{landing}/round={number}"), outcome).where("outcome = 'failed'").select("request_key")
        if keys.isEmpty():
            break
        if number < rounds - 1:
            time.sleep(backoff_s * 2**number)
    return spark.read.parquet(landing).drop("round")


# ---------------------------------------------------------------------------
# Parsing landed responses.


def outcome_of(record: Column, empty_is_unknown: bool = False) -> Column:
    """``found``, ``unknown`` or ``failed`` for a landed answer, where ``record`` is NULL if its body holds none.

    An answer is unknown with status 404, or as an empty object where the endpoint
    says it so; anything else without a whole record has failed.
    """
    members = F.json_object_keys("body")
    whole = (F.col("status") == 200) & members.isNotNull() & F.regexp_like("body", F.lit(r"\}\s*$"))
    unknown = (F.col("status") == 404) | (whole & (F.size(members) == 0) & F.lit(empty_is_unknown))
    return F.when(unknown, "unknown").when(whole & record.isNotNull(), "found").otherwise("failed")


def key_outcomes(landed: DataFrame, outcome: Column) -> DataFrame:
    """``(endpoint, request_key, outcome)`` by the latest answer to each key, successful or not."""
    latest = keep_first(landed, ["endpoint", "request_key"], [F.col("fetched_at").desc_nulls_last(), F.col("request_id").desc()],
                        ["fetched_at", "request_id"], break_ties=False)
    return latest.select("endpoint", "request_key", outcome.alias("outcome"))


def newest_success(landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the status-200 response with the latest ``fetched_at``, then the largest ``request_id``."""
    ok = landed.where(F.col("status") == 200)
    return keep_first(
        ok, list(keys), [F.col("fetched_at").desc_nulls_last(), F.col("request_id").desc()],
        ["fetched_at", "request_id"], break_ties=False,
    )


def _cuts(pages: DataFrame) -> DataFrame:
    """``(feed, cut, at_empty)``: the first missing or empty page of each feed, and whether it is an empty one.

    The cut is found without sorting a feed's pages in one task: the first
    missing page is the smallest page number p (p = 1 or p = q + 1 for a
    present q) that is not present, found with an anti-join and a grouped
    minimum; the first empty page is a grouped minimum too.
    """
    present = pages.select("feed", "page", _is_empty("body").alias("empty"))
    candidates = present.select("feed", (F.col("page") + 1).alias("page")).unionByName(
        present.select("feed", F.lit(1).alias("page"))
    ).distinct()
    missing = candidates.join(present.select("feed", "page"), ["feed", "page"], "left_anti").groupBy("feed").agg(
        F.min("page").alias("first_missing")
    )
    empty = present.where("empty").groupBy("feed").agg(F.min("page").alias("first_empty"))
    return missing.join(empty, "feed", "left").select(
        "feed", F.least("first_missing", "first_empty").alias("cut"),
        F.coalesce(F.col("first_empty") < F.col("first_missing"), F.lit(False)).alias("at_empty"),
    )


def feed_pages(landed: DataFrame) -> DataFrame:
    """Pages of each feed before its first missing or empty page."""
    pages = newest_success(landed, ["feed", "page"])
    return pages.join(_cuts(pages), "feed").where(F.col("page") < F.col("cut")).drop("cut", "at_empty")


def n_records(body: str = "body") -> Column:
    """Elements of a JSON array; NULL for anything else, cut-off text and NULL included."""
    return F.when(F.regexp_like(body, F.lit(r"\]\s*$")), F.json_array_length(body))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a whole JSON array, with that body, to be looked at or fetched again."""
    return pages.where(n_records().isNull())


def feed_completeness(landed: DataFrame) -> DataFrame:
    """Per feed: kept pages, the unreadable ones among them, records in the others, and where reading ended.

    A feed is complete when it was read to an empty page and every page could be read.
    """
    pages = newest_success(landed, ["feed", "page"])
    cuts = _cuts(pages)
    kept = pages.join(cuts, "feed").where(F.col("page") < F.col("cut")).select("feed", n_records().cast("long").alias("n"))
    counts = kept.groupBy("feed").agg(F.count("*").alias("pages"), F.count_if(F.col("n").isNull()).alias("unreadable_pages"), F.sum("n").alias("records"))
    rows = landed.select("feed").distinct().join(cuts, "feed", "left").join(counts, "feed", "left")
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    at_empty = F.coalesce("at_empty", F.lit(False))
    return rows.select(
        "feed", none("pages"), none("unreadable_pages"), none("records"),
        F.when(at_empty, "empty page").otherwise("missing page").alias("ended_by"),
        (at_empty & (F.coalesce("unreadable_pages", F.lit(0)) == 0)).alias("complete"),
    )


def flatten(record: Column, schema: T.StructType, prefix: str = "", sep: str = "__") -> list[Column]:
    """Columns for every non-array leaf of a struct, named snake_case ``parent__child``."""
    out = []
    for field in schema.fields:
        name = snake_case(field.name)
        full = f"{prefix}{sep}{name}" if prefix else name
        child = record.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            out.extend(flatten(child, field.dataType, full, sep))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType)):
            continue
        else:
            out.append(child.alias(full))
    return out


def records(pages: DataFrame, record_schema: T.StructType, parent: Sequence[str]) -> DataFrame:
    """Explode each page's JSON array into one row per record with its 0-based ``record_index``."""
    parsed = pages.select(*parent, F.from_json("body", T.ArrayType(record_schema)).alias("__records"))
    # The outer form keeps Catalyst from adding a size(from_json(body)) > 0 filter,
    # which would parse every body twice; empty pages give one NULL row, dropped here.
    exploded = parsed.select(*parent, F.posexplode_outer("__records").alias("record_index", "__record"))
    return exploded.where(F.col("record_index").isNotNull())


def normalize(rows: DataFrame, record_schema: T.StructType, keys: Sequence[str],
              timestamps: Sequence[str] = ()) -> DataFrame:
    """Flatten exploded records; ``timestamps`` (flattened names) are parsed as zoneless times."""
    flat = rows.select(*keys, *flatten(F.col("__record"), record_schema))
    return flat.withColumns({c: F.col(c).cast("timestamp_ntz") for c in timestamps})


def child_table(rows: DataFrame, array_field: str, keys: Sequence[str], element: T.StructType) -> DataFrame:
    """One row per element of a record's array, linked by the parent keys and ``position``."""
    exploded = rows.select(*keys, F.posexplode(F.col("__record").getField(array_field)).alias("position", "__el"))
    return exploded.select(*keys, F.col("position").cast("int").alias("position"),
                           *flatten(F.col("__el"), element))


def keyed_records(landed: DataFrame, endpoint: str, record_schema: T.StructType, keyed_by_id: bool) -> DataFrame:
    """Newest successful response per key of one endpoint, parsed into ``__record``.

    When ``keyed_by_id``, the body is an object mapping the requested id to the
    record, and an unknown id (an empty object) gives no row.  Otherwise every
    successful key gives a row, with NULL fields when its body is empty.
    """
    newest = newest_success(landed.where(F.col("endpoint") == endpoint), ["request_key"])
    if keyed_by_id:
        parsed = F.from_json("body", T.MapType(T.StringType(), record_schema))
        record = F.try_element_at(parsed, F.col("request_key"))
        return newest.select("request_key", record.alias("__record")).where(F.col("__record").isNotNull())
    return newest.select("request_key", F.from_json("body", record_schema).alias("__record"))
