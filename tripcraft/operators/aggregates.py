"""Aggregates and rankings used by the trip questions and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, value: str | Column) -> DataFrame:
    """All rows whose ``value`` equals its maximum, ties kept.

    The maximum is an uncorrelated scalar subquery, planned by Spark as a
    separate one-row job; no pairs of rows are formed.
    """
    col = F.col(value) if isinstance(value, str) else value
    return df.where(col == df.select(F.max(col)).scalar())


def rows_at_min(df: DataFrame, value: str | Column) -> DataFrame:
    """All rows whose ``value`` equals its minimum, ties kept."""
    col = F.col(value) if isinstance(value, str) else value
    return df.where(col == df.select(F.min(col)).scalar())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``value``; groups without rows never appear."""
    return df.orderBy(F.col(value).asc_nulls_last()).limit(k)


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "trips") -> DataFrame:
    """Rows per group (NULL keys form their own group); partial aggregation map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summary_stats(df: DataFrame, value: str, names: Sequence[str] = ("total", "mean", "min", "max")) -> DataFrame:
    """Sum, mean, minimum and maximum of non-NULL values, in one pass."""
    col = F.col(value)
    total, mean, low, high = names
    return df.agg(
        F.sum(col).alias(total), F.avg(col).alias(mean), F.min(col).alias(low), F.max(col).alias(high)
    )


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 places, halves away from zero; NULL if whole is 0.

    Computed exactly in integers: hundredths = (20000 * part + whole) div (2 * whole),
    valid for non-negative counts, so no floating-point or double rounding occurs.
    """
    numerator = part.cast("long") * 20000 + whole.cast("long")
    denominator = whole.cast("long") * 2
    # (n - n % d) / d is an exact quotient: it is at most 10000, well inside a double.
    hundredths = (numerator - numerator % denominator) / denominator
    return F.when(whole > 0, hundredths / F.lit(100.0)).cast("double")


def conditional_share(df: DataFrame, predicate: Column, names: Sequence[str]) -> DataFrame:
    """Total rows, rows matching ``predicate`` and their percentage (2 places)."""
    total, matching, pct = names
    agg = df.agg(F.count(F.lit(1)).alias(total), F.count_if(predicate).alias(matching))
    return agg.withColumn(pct, percentage(F.col(matching), F.col(total)))


def share_by_category(df: DataFrame, category: Column, name: str, count_name: str, pct_name: str) -> DataFrame:
    """Rows and percentage of all rows per category; the total is a scalar subquery."""
    counted = df.groupBy(category.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    total = df.select(F.count(F.lit(1))).scalar()
    return counted.withColumn(pct_name, percentage(F.col(count_name), total))
