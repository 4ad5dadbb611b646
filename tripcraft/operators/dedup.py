"""Keep one row per key.

``row_number() = 1`` over a key window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one row per
input partition before it moves.  The remaining columns are added as final
tie-breakers, which makes the survivor deterministic and a recomputed
partition (after a lost executor) identical to the first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_breakers(df: DataFrame, used: set[str]) -> list[Column]:
    sortable = []
    for field in df.schema.fields:
        if field.name in used:
            continue
        if field.dataType.typeName() in ("map", "variant"):
            continue
        sortable.append(F.col(field.name).asc_nulls_last())
    return sortable


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str] = (),
    break_ties: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first by ``order``, ties broken by the other columns.

    NULL keys group together (window partitions treat NULL as a value).  Pass
    ``break_ties=False`` when ``order`` is already a total order within a key.
    """
    used = set(keys) | set(order_names)
    ties = _tie_breakers(df, used) if break_ties else []
    window = Window.partitionBy(*keys).orderBy(*order, *ties)
    return df.withColumn("__rn", F.row_number().over(window)).where(F.col("__rn") == 1).drop("__rn")


def keep_earliest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per key with the smallest ``by`` (NULLs last)."""
    return keep_first(df, keys, [F.col(by).asc_nulls_last()], [by])


def keep_latest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per key with the largest ``by`` (NULLs last)."""
    return keep_first(df, keys, [F.col(by).desc_nulls_last()], [by])
