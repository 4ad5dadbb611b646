"""Intermediate tables in the session's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripcraft.session import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
