"""Lookup joins of large trip tables with small dimensions.

A dimension is broadcast only after its row count is checked against a bound;
beyond it the join falls back to a shuffle join, which Spark's adaptive
execution may still turn into a broadcast at run time when statistics allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000

def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` (a shuffle join).

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the dimension turns out to be large; past the bound, Spark plans a shuffle
    join (or its own broadcast, when adaptive execution sees a small side).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``df`` with a lookup, broadcasting the lookup when it is provably small."""
    return df.join(sized_broadcast(dim, max_rows), on=on, how=how)


def join_roles(
    df: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, tuple[str, dict[str, str]]],
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join one dimension once per role (e.g. pickup and drop-off zone).

    ``roles`` maps a role name to ``(fact key column, {dim column: output name})``.
    Unmatched keys keep NULL labels; no fact row is lost.
    """
    small = sized_broadcast(dim, max_rows)
    out = df
    for role, (fact_key, columns) in roles.items():
        alias = f"__{role}"
        picked = small.select(
            F.col(dim_key).alias(f"{alias}_key"),
            *[F.col(src).alias(dst) for src, dst in columns.items()],
        )
        out = out.join(picked, out[fact_key] == picked[f"{alias}_key"], "left").drop(f"{alias}_key")
    return out
