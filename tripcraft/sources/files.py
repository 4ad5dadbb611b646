"""Trip file readers: Parquet, typed and text CSV, glob sets, drifting schemas, month ranges.

Types are bound to CSV columns by name (a CSV ``.schema()`` binds by position,
which breaks when files order their columns differently), one scan per
distinct header.  Files whose schemas drift between months are read one schema group at a time and aligned
with ``unionByName``, which matches names case-insensitively, widens numeric
types and fills absent columns with NULL.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.operators.materialize import has_data, list_names, path_exists

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
SCHEMA_READERS = 16  # files whose header or footer is read at the same time
MONTHS_AT_ONCE = 16


class NoMatchingFiles(Exception):
    """No glob pattern matched any file."""


class UnknownFileFormat(Exception):
    """A matched file has an extension with no known reader."""


class HalfWrittenMonth(Exception):
    """A conversion stopped while it published a month: its folder holds some of the rows."""


def read_parquet(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet files; only ``columns`` are read when given (column pruning)."""
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    return df.select(*columns) if columns else df


def _grouped(paths: Sequence[str], key: Callable[[str], object]) -> list[list[str]]:
    """Paths with equal keys together, in order of first appearance; keys are read side by side."""
    groups: dict[object, list[str]] = {}
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        for path, k in zip(paths, pool.map(key, paths), strict=True):
            groups.setdefault(k, []).append(path)
    return list(groups.values())


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def cast_by_name(df: DataFrame, types: Mapping[str, T.DataType], timestamp_format: str = WALL_CLOCK,
                 order: Sequence[str] | None = None) -> DataFrame:
    """Cast text columns to declared types, matching names case-insensitively.

    Timestamps are parsed with ``timestamp_format``; empty text is NULL.
    Columns are returned in ``order`` (default: the order of ``types``).
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name in order or list(types):
        dtype = types[name]
        source = present.get(name.lower())
        if source is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        col = F.col(source)
        if isinstance(dtype, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(col, F.lit(timestamp_format)).alias(name))
        elif isinstance(dtype, T.TimestampType):
            cols.append(F.to_timestamp(col, timestamp_format).alias(name))
        else:
            cols.append(col.cast(dtype).alias(name))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], types: Mapping[str, T.DataType],
                   timestamp_format: str = WALL_CLOCK, **options) -> DataFrame:
    """CSV files with a header (plain or gzip), typed by column name; empty fields read NULL.

    Files may order their columns differently or lack some.  A folder counts as
    one file: parts with another header than its first make the read fail.
    """
    patterns = [paths] if isinstance(paths, str) else list(paths)
    frames = _csv_by_header(spark, expand_globs(spark, patterns) or patterns, **options)
    return _union([cast_by_name(raw, types, timestamp_format) for raw in frames])


def _csv_by_header(spark: SparkSession, paths: Sequence[str], **options) -> list[DataFrame]:
    """One all-text scan per distinct header; Spark checks the header of every file it reads."""
    reader = lambda: spark.read.options(header=True, inferSchema=False, enforceSchema=False, **options)
    return [reader().csv(group) for group in _grouped(paths, lambda p: tuple(reader().csv(p).columns))]


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], header: bool = False, **options) -> DataFrame:
    """CSV files as all-text columns (``_c0``, ``_c1``, ... without a header), values as written."""
    return spark.read.options(
        header=header, inferSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options
    ).csv([paths] if isinstance(paths, str) else list(paths))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], header: bool = True) -> DataFrame:
    """CSV files with sniffed column types (one extra pass over the data)."""
    return spark.read.options(header=header, inferSchema=True).csv([paths] if isinstance(paths, str) else list(paths))


def file_format(name: str) -> str:
    """Reader for a file name: ``.parquet``/``.parquet.gz`` are Parquet; ``.csv``, ``.csv.gz`` and bare ``.gz`` CSV."""
    lower = name.lower().rstrip("/")
    if lower.endswith(".parquet") or lower.endswith(".parquet.gz"):
        return "parquet"
    if lower.endswith(".csv") or lower.endswith(".gz"):
        return "csv"
    raise UnknownFileFormat(f"no reader for {name}")


def expand_globs(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Every path matched by any pattern (Hadoop glob syntax); a pattern may match nothing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for pattern in patterns:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(conf).globStatus(path)
        for status in statuses or []:
            found.append(status.getPath().toString())
    return sorted(set(found))


def scan_globs(spark: SparkSession, patterns: Sequence[str], csv_types: Mapping[str, T.DataType] | None = None,
               names: Sequence[str] | None = None, timestamp_format: str = WALL_CLOCK) -> DataFrame:
    """Read every file matched by the patterns, choosing the reader by extension, aligned by name.

    Fails when no pattern matches anything or when a match has an unknown
    extension.  CSV columns are typed by name with ``csv_types``.  One read per
    format and schema, then ``unionByName`` (absent columns NULL).
    """
    paths = expand_globs(spark, patterns)
    if not paths:
        raise NoMatchingFiles(f"no file matches {list(patterns)}")
    by_format: dict[str, list[str]] = {}
    for p in paths:
        by_format.setdefault(file_format(p), []).append(p)
    parts = []
    if "parquet" in by_format:
        parts.append(read_union_by_name(spark, by_format["parquet"]))
    for raw in _csv_by_header(spark, by_format.get("csv", [])):
        if csv_types:
            header = {c.lower() for c in raw.columns}
            raw = cast_by_name(raw, csv_types, timestamp_format, order=[c for c in csv_types if c.lower() in header])
        parts.append(raw)
    return _rename(_union(parts), names)


def _rename(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    if not names:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(present[n.lower()]) if n.lower() in present else F.lit(None)).alias(n) for n in names])


def read_union_by_name(spark: SparkSession, paths: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Parquet files whose columns drift in type, case and presence, aligned by name.

    Files are grouped by their schema (read from the footers), each group is
    read in one scan, and the groups are unioned by name: types widen (bigint
    and double give double), name case is ignored, absent columns are NULL.
    ``names`` fixes the output names and order.
    """

    def columns(path: str) -> frozenset:
        return frozenset((f.name.lower(), f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields)

    return _rename(_union([spark.read.parquet(*group) for group in _grouped(paths, columns)]), names)


def month_file_paths(root: str, service: str, months: Sequence[str], extension: str = "parquet") -> list[str]:
    """Paths of a service's monthly files ``<service>_tripdata_<YYYY-MM>.<extension>``."""
    return [f"{root.rstrip('/')}/{service}_tripdata_{m}.{extension}" for m in months]


def scan_month_range(spark: SparkSession, root: str, services: Sequence[str], months: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per service over its monthly files; a missing month is an error."""
    out = {}
    for service in services:
        paths = month_file_paths(root, service, months)
        missing = [p for p in paths if not path_exists(spark, p)]
        if missing:
            raise FileNotFoundError(f"missing monthly files: {missing}")
        out[service] = read_union_by_name(spark, paths)
    return out


def load_seed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A small lookup CSV with a header, read with a declared schema."""
    return spark.read.options(header=True).schema(schema).csv(path)


def _converted(spark: SparkSession, path: str) -> bool:
    """Whether a month's Parquet is whole; what an attempt left before it published any rows is not."""
    names = list_names(spark, path)
    if "_SUCCESS" in names or "_temporary" not in names:
        return has_data(spark, path) or "_SUCCESS" in names
    if has_data(spark, path):
        raise HalfWrittenMonth(f"remove {path} and convert again")
    return False


def convert_monthly_csv(spark: SparkSession, csv_root: str, parquet_root: str, types: Mapping[str, T.DataType],
                        pattern: str = "*.csv.gz", timestamp_format: str = WALL_CLOCK) -> DataFrame:
    """Convert each monthly CSV under ``csv_root`` to its own Parquet, skipping months already converted.

    A month is converted when ``<name>.parquet`` is absent in ``parquet_root`` or
    holds only what a stopped attempt left; whole months are never touched, so a
    rerun writes nothing.  A month that was stopped while its rows were being
    published raises ``HalfWrittenMonth``.  Months are converted side by side, since
    one task reads a gzip file; one that fails leaves the others whole.  Returns
    (file_name, written) per monthly CSV.
    """

    def convert(name: str) -> tuple[str, bool]:
        target = name[: -len(".csv.gz")] + ".parquet" if name.endswith(".csv.gz") else name + ".parquet"
        written = not _converted(spark, f"{parquet_root.rstrip('/')}/{target}")
        if written:
            typed = read_csv_typed(spark, f"{csv_root.rstrip('/')}/{name}", types, timestamp_format)
            typed.write.mode("append").parquet(f"{parquet_root.rstrip('/')}/{target}")
        return target, written

    months = sorted(n for n in list_names(spark, csv_root) if fnmatch.fnmatch(n, pattern))
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        report = list(pool.map(convert, months))
    return spark.createDataFrame(report, "file_name string, written boolean")
