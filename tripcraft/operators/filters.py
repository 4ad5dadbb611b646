"""Row filters written so that they reach the Parquet scan as pushed predicates.

Calendar conditions (a year, a month, a day) are turned into half-open ranges
on the raw timestamp: ``month(ts) = 11`` cannot be pushed to the scan, the
equivalent range can.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.columns import time_literal


def _ts(value: dt.datetime | dt.date | str, zoneless: bool = True) -> Column:
    return time_literal(value, "timestamp_ntz" if zoneless else "timestamp")


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any required field."""
    return df.dropna(subset=list(columns))


def in_window(column: str, start, end, zoneless: bool = True) -> Column:
    """Half-open ``[start, end)`` on a timestamp column."""
    return (F.col(column) >= _ts(start, zoneless)) & (F.col(column) < _ts(end, zoneless))


def between(column: str, low, high, zoneless: bool = True) -> Column:
    """Closed ``[low, high]``; a date bound means midnight, as in SQL ``BETWEEN``."""
    return F.col(column).between(_ts(low, zoneless), _ts(high, zoneless))


def calendar(column: str, year: int, month: int | None = None, day: int | None = None,
             zoneless: bool = True) -> Column:
    """A whole year, month or day, as a half-open range on the timestamp."""
    if day is not None:
        start = dt.date(year, month, day)
        end = start + dt.timedelta(days=1)
    elif month is not None:
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
    else:
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return in_window(column, start, end, zoneless)


def add_provenance(df: DataFrame, service: str, extracted_at: dt.datetime) -> DataFrame:
    """Tag rows with their service (lower case) and one extraction instant per run."""
    return df.withColumns({
        "service_type": F.lit(service.lower()),
        "extracted_at": F.lit(extracted_at).cast("timestamp"),
    })
