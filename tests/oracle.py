"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.001"))) if value.as_tuple().exponent >= -3 else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _exact(value):
    """Like _norm, but floats keep full precision (compared with a tolerance later)."""
    return value if isinstance(value, float) and not math.isnan(value) else _norm(value)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, data_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows; floats equal within a relative 1e-9.

    Float sums depend on summation order, which differs between engines and
    partitionings, so floats are matched with a tolerance instead of rounding
    (rounding flips at a boundary).
    """
    names, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = sorted((tuple(_exact(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_exact(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        missing = normalized(expected) - normalized(df.collect())
        extra = normalized(df.collect()) - normalized(expected)
        assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
