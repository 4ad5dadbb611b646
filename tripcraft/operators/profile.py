"""Column profiles: missing, distinct and negative values of every column in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATS = (T.FloatType, T.DoubleType)


def _text(field: T.StructField) -> Column:
    """The value as text: different texts for different values, and 0 for -0."""
    value = F.col(field.name)
    return (value + F.lit(0).cast(field.dataType) if isinstance(field.dataType, FLOATS) else value).cast("string")


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """``(by, column_name, rows, null_rows, distinct_values, negative_rows)`` per group and column of atomic type.

    Counts are exact.  Rows become (column, value) pairs, which are counted before
    they are shuffled, so a value that fills a column moves once per task; the
    distinct pairs are then counted by column, again partly before the shuffle.
    ``negative_rows`` is NULL for columns that hold no numbers.  A column without any
    value keeps its row; an empty table gives no rows.
    """
    fields = [f for f in df.schema.fields if f.name != by]
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.NumericType)).alias("numeric"), _text(f).alias("value"))
        for f in fields
    ])
    values = df.select(by, F.inline(pairs)).groupBy(by, "column_name", "numeric", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    return values.groupBy(by, "column_name", "numeric").agg(
        F.sum("n").alias("rows"),
        counted(F.col("value").isNull()).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        counted(F.col("value").startswith("-")).alias("negatives"),
    ).select(by, "column_name", "rows", "null_rows", "distinct_values", F.when(F.col("numeric"), F.col("negatives")).alias("negative_rows"))
