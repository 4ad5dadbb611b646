"""Writers and incremental loads on plain Parquet folders and catalog tables.

Incremental loads rewrite only the partitions they touch: kept and new rows
are staged in a fresh folder, then swapped in with a dynamic partition
overwrite, and partitions whose rows all went away are overwritten with an
empty file.  The swap assumes a single writer per table; it is not atomic
across partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.columns import time_literal
from tripcraft.session import shared_root, workspace

# Characters Spark escapes in partition folder names (``col=value``).
_PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, or [] when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def escape_partition_value(value) -> str:
    """Folder text Spark uses for a partition value."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    text = value.isoformat() if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else str(value)
    return "".join(f"%{ord(c):02X}" if c in _PATH_ESCAPED or ord(c) < 0x20 else c for c in text)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds table data (data files or partition folders, not just markers)."""
    return any(not n.startswith((".", "_")) for n in list_names(spark, path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet, optionally partitioned; returns ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Add rows; duplicates are left to later stages."""
    return write_parquet(df, path, "append", partition_by)


def write_repartitioned(df: DataFrame, path: str, files: int) -> str:
    """Overwrite ``path`` with exactly ``files`` even data files (round-robin)."""
    return write_parquet(df.repartition(files), path)


def write_partitioned_clustered(
    df: DataFrame, path: str, date_column: str, timestamp: str, cluster_by: Sequence[str], tasks: int | None = None
) -> str:
    """Partition by the date of ``timestamp`` and sort each file by ``cluster_by``.

    Range partitioning on (date, cluster keys, time) splits a hot date, and a hot
    cluster key within it, across several tasks by sampling, and keeps
    the number of files per date small.  Min/max statistics of the sorted files
    let readers skip row groups on the cluster keys.
    """
    spark = df.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = df.withColumn(date_column, F.to_date(F.col(timestamp)))
    laid = dated.repartitionByRange(n, date_column, *cluster_by, timestamp).sortWithinPartitions(date_column, *cluster_by)
    return write_parquet(laid, path, partition_by=[date_column])


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if absent, by default in the shared folder (not the working directory)."""
    where = location or f"{shared_root(spark)}/tripcraft/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def materialize_table(spark: SparkSession, df: DataFrame, table: str, path: str) -> str:
    """Create or fully replace a catalog table stored at ``path`` (and its namespace)."""
    if "." in table:
        create_namespace(spark, table.split(".", 1)[0])
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    return table


def register_external_table(spark: SparkSession, table: str, location: str, pattern: str | None = None) -> str:
    """Register files as a catalog table without copying them.

    ``pattern`` restricts the table to matching file names (a glob).
    """
    if "." in table:
        create_namespace(spark, table.split(".", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    options = f" OPTIONS (pathGlobFilter '{pattern}')" if pattern else ""
    spark.sql(f"CREATE TABLE {table} USING parquet{options} LOCATION '{location}'")
    return table


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def high_water_filter(df: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Rows strictly later than the target's latest ``column``; all rows when the target is empty."""
    if target is None:
        return df
    mark = target.select(F.max(column)).scalar()
    # An empty target has no maximum: everything is new (a first load).
    return df.where(mark.isNull() | (F.col(column) > mark))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def _discard(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder that this run made."""
    p, fs = _hadoop_path(spark, staging)
    fs.delete(p, True)


def _swap_in(spark: SparkSession, target: str, merged: DataFrame, partition_by: Sequence[str], touched: list[tuple],
             check_emptied: bool = True) -> None:
    """Stage ``merged``, overwrite the partitions it holds, and empty touched partitions it lacks.

    The staged copy goes once the swap is done; a failed swap leaves it, since it
    may then hold the only whole copy.
    """
    staging = workspace(spark, "staging")
    write_parquet(merged.hint("rebalance", *partition_by), staging, partition_by=partition_by)
    _overwrite_partitions(spark, target, staging, merged, partition_by, touched, check_emptied)
    _discard(spark, staging)


def _overwrite_partitions(spark: SparkSession, target: str, staging: str, merged: DataFrame, partition_by: Sequence[str],
                          touched: list[tuple], check_emptied: bool) -> None:
    staged = spark.read.schema(merged.schema).parquet(staging) if has_data(spark, staging) else None
    if staged is not None:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(target)
        )
    if not check_emptied:
        return
    present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()} if staged is not None else set()
    empty = spark.createDataFrame([], merged.schema).drop(*partition_by)
    for values in touched:
        if tuple(values) in present:
            continue
        sub = "/".join(f"{c}={escape_partition_value(v)}" for c, v in zip(partition_by, values))
        if path_exists(spark, f"{target}/{sub}"):
            empty.write.mode("overwrite").parquet(f"{target}/{sub}")


def _in_partitions(partition_by: Sequence[str], values: list[tuple]) -> Column:
    """Predicate selecting the listed partitions (an IN list for one partition column)."""
    if len(partition_by) == 1:
        col = F.col(partition_by[0])
        present = [v for (v,) in values if v is not None]
        cond = col.isin(present) if present else F.lit(False)
        return cond | col.isNull() if any(v is None for (v,) in values) else cond
    out = F.lit(False)
    for row in values:
        cond = F.lit(True)
        for c, v in zip(partition_by, row):
            cond = cond & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        out = out | cond
    return out


def replace_keys(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    partition_follows_key: bool = False,
    evolve_schema: bool = True,
) -> str:
    """Delete every target row whose key occurs in ``batch``, then insert ``batch``.

    Keys compare NULL-safely, so a NULL key part matches a NULL key part.

    Serves both a merge on a unique key (matches replaced, the rest inserted)
    and a delete-insert on a non-unique key.  Only partitions holding a batch
    row or an old row of a batch key are rewritten; new batch columns are added
    to the table (old rows read NULL).  An absent or empty target is a first load.

    With ``partition_follows_key`` (the partition values are a function of the
    key, e.g. a window date of a window key), the touched partitions are those
    of the batch alone: the old table is not scanned to find them, and no
    partition can be left empty.  Either way the old table is read through a
    literal partition filter, so untouched partitions are never scanned.  Without ``evolve_schema`` the target is read
    with the batch's schema instead of merging every file footer.

    The batch is computed once: it is staged, and read back for its keys, its
    partitions and its rows.
    """
    if not has_data(spark, target):
        write_parquet(batch.hint("rebalance", *partition_by), target, "overwrite", partition_by)
        return target
    staging = write_parquet(batch, workspace(spark, "batch"))
    staged = spark.read.schema(batch.schema).parquet(staging)
    _replace_keys(spark, target, staged, keys, partition_by, partition_follows_key, evolve_schema)
    _discard(spark, staging)
    return target


def _replace_keys(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str], partition_by: Sequence[str],
                  partition_follows_key: bool, evolve_schema: bool) -> None:
    old = _read(spark, target) if evolve_schema else spark.read.schema(batch.schema).parquet(target)
    batch_keys = batch.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).distinct()
    same_key = None
    for i, k in enumerate(keys):
        cond = old[k].eqNullSafe(batch_keys[f"__key_{i}"])
        same_key = cond if same_key is None else same_key & cond
    if partition_follows_key:
        # The batch's own partitions are the touched ones: their values (at most
        # one row per touched partition) become a literal partition filter, so
        # the scan of the old table reads only those partitions.
        touched = [tuple(r) for r in batch.select(*partition_by).distinct().collect()]
        if not touched:
            return
        kept = old.where(_in_partitions(partition_by, touched)).join(batch_keys, same_key, "left_anti")
        _swap_in(spark, target, kept.unionByName(batch, allowMissingColumns=True), partition_by, touched,
                 check_emptied=False)
        return
    touched_parts = batch.select(*partition_by).unionByName(
        old.join(batch_keys, same_key, "left_semi").select(*partition_by)
    )
    touched_rows = touched_parts.distinct().collect()
    touched = [tuple(r) for r in touched_rows]
    if not touched:
        return
    kept = old.where(_in_partitions(partition_by, touched)).join(batch_keys, same_key, "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True)
    _swap_in(spark, target, merged, partition_by, touched)


def replace_window(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    time_column: str,
    start: dt.datetime,
    end: dt.datetime,
    partition_column: str,
) -> str:
    """Replace the rows of ``[start, end)`` on ``time_column`` with ``batch``.

    The target is partitioned by ``partition_column`` = date of ``time_column``
    (or ``time_column`` itself when it is a date).  Rows outside the window
    stay; a rerun gives the same table; a window without new rows is emptied.
    """
    new = batch.where((F.col(time_column) >= time_literal(start)) & (F.col(time_column) < time_literal(end)))
    if partition_column not in new.columns:
        new = new.withColumn(partition_column, F.to_date(F.col(time_column)))
    first = start.date() if isinstance(start, dt.datetime) else start
    last = (end - dt.timedelta(microseconds=1)).date() if isinstance(end, dt.datetime) else end - dt.timedelta(days=1)
    days = [(first + dt.timedelta(days=i),) for i in range((last - first).days + 1)]
    if not has_data(spark, target):
        write_parquet(new, target, "overwrite", [partition_column])
        return target
    old = _read(spark, target)
    day_values = [d for (d,) in days]
    kept = old.where(F.col(partition_column).isin(day_values)).where(
        ~((F.col(time_column) >= time_literal(start)) & (F.col(time_column) < time_literal(end)))
    )
    merged = kept.unionByName(new, allowMissingColumns=True)
    _swap_in(spark, target, merged, [partition_column], days)
    return target


def truncate_insert(spark: SparkSession, table: str, df: DataFrame) -> str:
    """Replace all rows of a catalog table, keeping its definition.

    Columns are matched by name and cast to the table's types, then written in
    the table's order (``insertInto`` binds by position).
    """
    schema = spark.table(table).schema
    lower = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(lower[f.name.lower()]) if f.name.lower() in lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    aligned.write.insertInto(table, overwrite=True)
    return table


def evolve_append(spark: SparkSession, table: str, df: DataFrame) -> str:
    """Append ``df``; columns the table lacks are added to it first (old rows read NULL).

    Existing columns are never dropped; table columns missing from ``df`` are NULL.
    """
    existing = {f.name.lower() for f in spark.table(table).schema.fields}
    added = [f for f in df.schema.fields if f.name.lower() not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    schema = spark.table(table).schema
    lower = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(lower[f.name.lower()]) if f.name.lower() in lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    aligned.write.insertInto(table)
    return table
