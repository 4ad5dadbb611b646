"""Gap-based sessions over event time, split so that a hot key is not one task.

Events of a key that are at most ``gap`` apart share a session.  A plain
``lag`` over a window partitioned by the key would sort all events of a hot
key in one task, so the events are also split by fixed time buckets:

1. Inside each (key, bucket), ``lag`` marks events that start a new session,
   and the events are folded into local sessions (first, last, count).  Both
   steps reuse the (key, bucket) partitioning, so events shuffle only once.
2. A per-(key, bucket) summary (first and last time, local session count) is
   scanned in bucket order to link each bucket to the previous non-empty one
   and to count the sessions started before it.  It is small: one row per
   key and bucket.
3. Joined back to the local sessions, every local session gets a global
   session number; local sessions of one session are combined with a partial
   (map-side) aggregation.

The key is carried as one struct column, whose equality treats NULL parts as
equal, so NULL keys form their own sessions and joins stay plain equi-joins.
The result is exact for any bucket width; the width only bounds task size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    count_name: str = "num_trips",
) -> DataFrame:
    """Sessions per key: ``window_start``, ``window_end`` (last event + gap) and a count.

    ``event_time`` must be a ``timestamp`` column; NULL times are skipped.
    """
    gap = gap_seconds * 1_000_000
    bucket = bucket_seconds * 1_000_000
    keys = list(keys)
    events = df.where(F.col(event_time).isNotNull()).select(
        F.struct(*keys).alias("__key"), F.unix_micros(F.col(event_time)).alias("__t")
    ).withColumn("__b", F.floor(F.col("__t") / F.lit(bucket)))

    in_bucket = Window.partitionBy("__key", "__b").orderBy("__t")
    prev = F.lag("__t").over(in_bucket)
    marked = events.withColumn(
        "__start", F.when(prev.isNotNull() & (F.col("__t") - prev > F.lit(gap)), 1).otherwise(0)
    ).withColumn("__local", F.sum("__start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = marked.groupBy("__key", "__b", "__local").agg(
        F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.count(F.lit(1)).alias("__n")
    )

    summary = local.groupBy("__key", "__b").agg(
        F.min("__first").alias("__bfirst"), F.max("__last").alias("__blast"),
        (F.count(F.lit(1)) - 1).alias("__inner"),
    )
    by_bucket = Window.partitionBy("__key").orderBy("__b")
    prev_last = F.lag("__blast").over(by_bucket)
    linked = summary.withColumn(
        "__first_start",
        F.when(prev_last.isNull() | (F.col("__bfirst") - prev_last > F.lit(gap)), 1).otherwise(0),
    ).withColumn(
        "__offset",
        F.coalesce(F.sum(F.col("__first_start") + F.col("__inner")).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("__key", "__b", "__first_start", "__offset")

    numbered = local.join(linked, ["__key", "__b"]).select(
        "__key", (F.col("__offset") + F.col("__first_start") + F.col("__local")).alias("__session"),
        "__first", "__last", "__n",
    )
    combined = numbered.groupBy("__key", "__session").agg(
        F.min("__first").alias("__first"), F.max("__last").alias("__last"), F.sum("__n").alias("__n")
    )
    return combined.select(
        F.timestamp_micros("__first").alias("window_start"),
        F.timestamp_micros(F.col("__last") + F.lit(gap)).alias("window_end"),
        *[F.col(f"__key.{k}").alias(k) for k in keys],
        F.col("__n").alias(count_name),
    )
