"""Data-quality checks that return failure counts as DataFrames.

Row-level checks on one table (not NULL, non-negative, positive) are folded
into a single aggregate pass; key checks (unique, unique combination,
relationships, accepted values) are one aggregation each.  A report is the
union of all checks with ``passed = failures = 0``, so it stays distributed
and every check is reported even when others fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CheckFailed(Exception):
    """Raised when a gating check fails, to stop downstream steps."""

    name: str
    failures: int

    def __str__(self) -> str:
        return f"check {self.name} failed with {self.failures} failures"


def _one(name: str, failures: Column, df: DataFrame) -> DataFrame:
    return df.agg(failures.cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )


def row_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Evaluate several row predicates in one pass.

    ``checks`` maps a check name to a Column that is true on a failing row.
    Returns (check_name, failures), one row per check.
    """
    if not checks:
        raise ValueError("no checks given")
    names = list(checks)
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(checks.values())])
    stacked = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {stacked}) as (check_name, failures)").select(
        "check_name", F.col("failures").cast("bigint").alias("failures")
    )


def not_null(column: str) -> Column:
    """Failing-row predicate: the column is NULL."""
    return F.col(column).isNull()


def non_negative(column: str) -> Column:
    """Failing-row predicate: below zero (NULL passes)."""
    return F.coalesce(F.col(column) < 0, F.lit(False))


def positive(column: str) -> Column:
    """Failing-row predicate: zero or below (NULL passes)."""
    return F.coalesce(F.col(column) <= 0, F.lit(False))


def unique(df: DataFrame, name: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return _one(name, F.count(F.lit(1)), dup)


def unique_combination(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once."""
    dup = df.groupBy(*columns).count().where("count > 1")
    return _one(name, F.count(F.lit(1)), dup)


def accepted_values(df: DataFrame, name: str, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).select(column).distinct()
    return _one(name, F.count(F.lit(1)), bad)


def relationships(df: DataFrame, name: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no ``parent.field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    orphans = df.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )
    return _one(name, F.count(F.lit(1)), orphans)


def row_count_positive(df: DataFrame, name: str) -> DataFrame:
    """0 failures when ``df`` has at least one row, else 1."""
    return _one(name, F.when(F.count(F.lit(1)) > 0, 0).otherwise(1), df.limit(1))


def custom(spark, name: str, sql: str, expected, args: dict | None = None) -> DataFrame:
    """A scalar SQL query compared with an expected value (booleans compare as 0/1).

    ``args`` are bound as named parameters (``:start``), so run windows are not
    pasted into the text.  One failure when the value differs.
    """
    value = spark.sql(f"SELECT ({sql}) AS v", args=args or {})
    if isinstance(expected, bool):
        expected = int(expected)
    return value.select(
        F.lit(name).alias("check_name"),
        F.when(F.col("v").cast("double") == F.lit(expected).cast("double"), 0).otherwise(1).cast("bigint").alias("failures"),
    )


def report(checks: Sequence[DataFrame], name_column: str = "check_name") -> DataFrame:
    """Union check results into (name, failures, passed)."""
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("check_name").alias(name_column),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def require(results: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` for the first failing check of a small result set."""
    for row in results.where(~F.col("passed")).limit(1).collect():
        raise CheckFailed(row[0], int(row["failures"]))
    return results
