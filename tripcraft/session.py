"""Session settings and shared working folders.

Jobs compute with zoneless trip times and UTC event instants, so the session
time zone is pinned to UTC.  Jobs that persist intermediate tables write them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``); a
private folder is created only when the session names none, as in local runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC time zone, adaptive execution).

    Writers that need dynamic partition overwrite ask for it per write, so the
    session's own overwrite behaviour is left alone.
    """
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job tables: the session's checkpoint directory.

    When the session names none (a local run), a fresh private folder is made
    and registered as the checkpoint directory, so ``checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripcraft-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{shared_root(spark)}/tripcraft/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a landed Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one landed Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))
