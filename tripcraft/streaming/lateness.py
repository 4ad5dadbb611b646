"""How late events are, by window: what a lateness bound costs before and after it is set.

An event is late when an event read before it lies at or after the end of its
window plus the bound; a stream with that watermark may drop it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.operators.joins import sized_broadcast
from tripcraft.streaming.jobs import WATERMARK


def closing_arrivals(events: DataFrame, arrival: Column, width: str, bound: str) -> DataFrame:
    """``(window_end, closed_at)``: the first arrival whose event time closes each window, NULL if none does.

    No running maximum over all events is needed.  Events are first reduced to one
    row per window with the earliest arrival that closes all windows up to it; only
    those rows, one per window of the covered time, are put in order.
    """
    ends = events.select(F.window("event_time", width).end.alias("window_end"), F.lit(None).alias("at"), F.lit(True).alias("used"))
    closed = F.window(F.col("event_time") - F.expr(f"INTERVAL {bound}"), width)
    closes = events.select("event_time", arrival.alias("at")).select(closed.start.alias("window_end"), "at", F.lit(False).alias("used"))
    by_window = closes.unionByName(ends).groupBy("window_end").agg(F.min("at").alias("at"), F.max("used").alias("used"))
    later = Window.orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_window.withColumn("closed_at", F.min("at").over(later)).where("used").select("window_end", "closed_at")


def late_events_by_window(events: DataFrame, sink: DataFrame, arrival: list[str], width: str = "1 hour", bound: str = WATERMARK) -> DataFrame:
    """Windows with late events: all their events, the late ones, and those missing from the stream's sink.

    ``events`` has ``event_time`` and the ``arrival`` columns that order messages as
    they were read; events without a time are left out.  ``sink`` holds the windows
    that a stream over the same events wrote, with ``num_trips`` events in each row.
    """
    timed = events.where(F.col("event_time").isNotNull())
    order = F.struct(*arrival)
    window = F.window("event_time", width)
    placed = timed.select(window.alias("w"), order.alias("at")).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "at")
    late = F.col("at") > F.col("closed_at")
    counts = (
        placed.join(sized_broadcast(closing_arrivals(timed, order, width, bound)), "window_end")
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"))
        .where("late_events > 0")
    )
    written = sink.groupBy("window_start").agg(F.sum("num_trips").alias("written"))
    dropped = F.col("events") - F.coalesce("written", F.lit(0))
    return counts.join(written, "window_start", "left").select("window_start", "window_end", "events", "late_events", dropped.alias("dropped_events"))
