"""Scalar column functions used by the trip models.

All of them compose built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL key part before hashing, so that (a, NULL) and
# (NULL, a) hash differently and NULL differs from every real value.
NULL_KEY_SENTINEL = "_tripcraft_null_key_"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def time_literal(value, kind: str = "timestamp_ntz") -> Column:
    """A datetime, date or ISO text as a literal that means the same wall-clock time in any process.

    A naive datetime given to ``lit`` would be read in the time zone of the Python process.
    """
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast(kind)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(columns: Sequence[str | Column]) -> Column:
    """Deterministic 32-hex-digit id of a composite key (md5 of its parts).

    Each part is cast to text and NULL becomes a sentinel before joining with
    ``-``, because ``concat_ws`` would silently skip NULL parts.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, without any zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` after cutting both to the minute.

    10:00:59 to 10:01:01 is 1 minute; negative when ``end`` is earlier; NULL when
    either side is NULL.  Result type is bigint.
    """
    minute = F.lit(60_000_000)
    return (
        F.floor(epoch_micros(end) / minute) - F.floor(epoch_micros(start) / minute)
    ).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (seconds / 3600), signed."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def map_codes(code: str | Column, mapping: Mapping[object, str]) -> Column:
    """Map codes to labels with a CASE chain; codes outside the mapping give NULL."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(_col(code) == F.lit(key), F.lit(label)) if expr is None
                else expr.when(_col(code) == F.lit(key), F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def fill_default(c: str | Column, value, floating: bool = False) -> Column:
    """Replace NULL (and NaN too when ``floating``) with ``value``."""
    col = _col(c)
    if floating:
        col = F.nanvl(col, F.lit(None).cast("double"))
    return F.coalesce(col, F.lit(value))


def safe_cast(c: str | Column, data_type: str | T.DataType, strict: bool = False) -> Column:
    """Cast that gives NULL where the value does not convert, or fails in strict mode."""
    col = _col(c)
    return col.cast(data_type) if strict else col.try_cast(data_type)


def from_epoch_millis(ms: str | Column) -> Column:
    """Instant (``timestamp``) of epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def from_epoch_seconds(s: str | Column) -> Column:
    """Instant (``timestamp``) of epoch seconds."""
    return F.timestamp_seconds(_col(s))


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp; zoneless times are read as UTC."""
    return F.floor(epoch_micros(_col(ts).cast("timestamp_ntz")) / F.lit(1000)).cast("bigint")


def wall_clock_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, whole seconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def parse_wall_clock(text: str | Column) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss`` text read as UTC, whatever the session time zone."""
    return F.to_timestamp(F.concat(_col(text), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX")


_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Snake-case a JSON key: ``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    return _CAMEL_BOUNDARY.sub("_", name).replace("__", "_").lower()
