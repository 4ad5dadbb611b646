"""Near-duplicate embeddings by exact cosine search in PCA-ordered tiles.

Unit vectors of one label are rotated onto their principal axes and sorted by the
first.  Two vectors with a cosine of at least ``t`` differ by at most
``sqrt(2 - 2 t)`` there, so only blocks that near meet as a tile.  A tile adds up
leading dimensions first; the rest of a product is at most the product of the
remaining norms, and a tile stops when no pair can reach the threshold any more.
Pairs that stay are decided on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.components import components
from tripcraft.llm.storage import stored
from tripcraft.session import read_table

THRESHOLD = 0.93
BLOCK = 256  # vectors of a block
STEP = 8  # dimensions added at a time
SLACK = 1e-6  # for rounding in the bounds


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest entry first keeps tiny and huge vectors exact."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of greatest spread first, from second moments summed by Spark (their size is the dimension squared)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = unit(_matrix(batch.column("v")))
                total = total + x.T @ x
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["m"])

    sums = vectors.select("v").mapInArrow(moments, "m array<double>").select(F.posexplode("m")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    m = np.array([r.s for r in sums]).reshape(round(len(sums) ** 0.5), -1)
    return np.linalg.eigh(m)[1][:, ::-1]


def similar(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows with a cosine of at least ``threshold``."""
    p, q = a @ axes, b @ axes
    left = [np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], 0)) for x in (p, q)]
    product = np.zeros((len(a), len(b)))
    for start in range(0, p.shape[1], STEP):
        end = start + STEP
        product += p[:, start:end] @ q[:, start:end].T
        rest = left[0][:, end, None] * left[1][:, end] if end < p.shape[1] else 0.0
        possible = product + rest >= threshold - SLACK
        if (n := int(possible.sum())) <= len(a) + len(b):
            break
    i, j = np.nonzero(possible) if n else (np.zeros(0, int), np.zeros(0, int))
    sure = np.concatenate([(a[i[k : k + 65536]] * b[j[k : k + 65536]]).sum(axis=1) for k in range(0, len(i), 65536)] or [np.zeros(0)]) >= threshold
    return i[sure], j[sure]


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Only rows with equal labels are compared.  A null label, and a vector that is
    null, empty, zero or has a null or non-finite entry, links with nothing.  Equal
    vectors are compared once and counted each.  ``kept`` marks the smallest id of a
    component.  Vectors of unlike length never link.
    """
    fine = "embedding is not null and label is not null and vec_id is not null and exists(embedding, e -> e != 0) and forall(embedding, e -> e is not null and not isnan(e) and abs(e) != double('infinity'))"
    named = F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("embedding", lambda e: (e + F.lit(0.0)).cast("string"))), 256)
    rows = stored(vectors.select("vec_id", "label", F.when(F.coalesce(F.expr(fine), F.lit(False)), named).alias("same"), F.when(F.coalesce(F.expr(fine), F.lit(False)), F.col("embedding")).alias("v")), "vectors")
    distinct = stored(rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("v").alias("v")), "distinct-vectors")
    links = None
    for size in sorted(r[0] for r in distinct.select(F.size("v")).distinct().collect()):
        found = _links(distinct.where(F.size("v") == size), threshold)
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    links = stored(links, "vector-links")
    degree = links.groupBy("a").agg(F.sum("n").alias("others"))
    groups = components(links.where("b is not null").select("a", "b"))
    of = distinct.select("same", "id", "n").join(degree, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
    of = of.select("same", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.select("vec_id", "same").join(of, "same", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Rows ``(a, b, n)``: links that join a tile's groups, and (with ``b`` null) how many rows ``a`` links to."""
    axes, reach = principal_axes(distinct), (2 - 2 * threshold) ** 0.5 + SLACK

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = unit(_matrix(batch.column("v"))) @ axes[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first)], names=["label", "id", "n", "v", "first"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, first = batch.column("label").to_numpy(), batch.column("first").to_numpy()
            cuts = np.union1d(np.flatnonzero(np.diff(label)) + 1, np.arange(0, len(label), BLOCK)).astype(int).tolist() + [len(label)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(i, j - i)
                x = _matrix(part.column("v"))
                values = [int(label[i]), float(first[i:j].min()), float(first[i:j].max()), part.column("id").to_numpy().tobytes(), part.column("n").to_numpy().tobytes(), x.tobytes()]
                yield pa.RecordBatch.from_pylist([dict(zip(("label", "low", "high", "ids", "ns", "x"), values, strict=True))], schema=_BLOCK_SCHEMA)

    ordered = distinct.select(F.col("label").cast("long").alias("label"), "id", "n", "v").mapInArrow(projected, "label long, id long, n long, v array<float>, first double").repartitionByRange("label", "first").sortWithinPartitions("label", "first")
    named = ordered.mapInArrow(blocked, "label long, low double, high double, ids binary, ns binary, x binary").withColumn("block", F.monotonically_increasing_id())
    blocks = stored(named, "vector-blocks")
    spans = blocks.select("label", "block", "low", "high")
    others = spans.select(F.col("label").alias("l"), F.col("block").alias("other"), F.col("low").alias("low_"), F.col("high").alias("high_"))
    meet = (F.col("label") == F.col("l")) & (F.col("block") <= F.col("other")) & (F.col("low_") - F.col("high") <= reach) & (F.col("low") - F.col("high_") <= reach)
    pairs = spans.join(others, meet).select("block", "other")
    left = blocks.select("block", "ids", "ns", "x")
    right = blocks.select(F.col("block").alias("other"), F.col("ids").alias("ids_"), F.col("ns").alias("ns_"), F.col("x").alias("x_"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                ids, more = np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["ids_"], np.int64)
                a, b = (unit(np.frombuffer(tile[k]).reshape(len(own), -1)) for k, own in (("x", ids), ("x_", more)))
                i, j = similar(a, b, axes, threshold)
                if tile["block"] == tile["other"]:
                    i, j = i[i != j], j[i != j]
                elif len(i):
                    ids, j = np.concatenate([ids, more]), j + len(ids)
                    i, j = np.concatenate([i, j]), np.concatenate([j, i])
                ns = np.frombuffer(tile["ns"] + (tile["ns_"] if len(ids) > len(a) else b""), np.int64)
                count = np.bincount(i, ns[j], minlength=len(ids)).astype(np.int64)
                root = np.arange(len(ids))
                while len(i):
                    low = root.copy()
                    np.minimum.at(low, i, root[j])
                    if np.array_equal(low, root):
                        break
                    root = low
                own, tied = np.flatnonzero(count), np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[own], ids[tied]])), pa.array([None] * len(own) + ids[root[tied]].tolist(), pa.int64()), pa.array(np.concatenate([count[own], 0 * tied]), pa.int64())], names=["a", "b", "n"]
                )

    tiles = pairs.join(left, "block").join(right, "other").select("block", "other", "ids", "ns", "x", "ids_", "ns_", "x_")
    return tiles.mapInArrow(compared, "a long, b long, n long")


_BLOCK_SCHEMA = pa.schema([("label", pa.int64()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()), ("ns", pa.binary()), ("x", pa.binary())])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates over the whole embeddings table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
