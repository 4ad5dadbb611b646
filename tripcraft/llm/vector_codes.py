"""Product codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's method with resident members.  Every part of a
vector lives in the partition of its (position, entry, salt); the salt spreads an
entry that many parts share.  Entries are updated from the members in place, and
after each assignment only parts that changed their entry are shuffled to the
partition of the new one.  All arithmetic is on whole numbers, so results do not
depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.storage import stored
from tripcraft.session import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024.0
LARGEST = 2.0**27  # scaled components beyond it count as it, so that squared distances fit 64 bits
_EXACT = 2**53


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``x``, the scaled whole components; unusable vectors are dropped.

    A vector is unusable when it is null or has a null or non-finite component.
    Shorter vectors are filled up with zeros to the longest, and all to a multiple of
    ``PARTS``.
    """
    fine = "embedding is not null and forall(embedding, e -> e is not null and not isnan(e) and abs(e) != double('infinity'))"
    usable = vectors.where(fine)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    scaled = F.transform("embedding", lambda e: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), e.cast("double") * SCALE))).cast("int"))
    return usable.withColumn("x", F.concat(scaled, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding"))))


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for each row, the lowest of equals, and the exact squared distance."""
    top = max(int(np.abs(x).max(initial=0)), int(np.abs(book).max(initial=0)))
    entry = np.empty(len(x), dtype=np.int64)
    if 4 * top * top * x.shape[1] < _EXACT:  # every sum below is exact in double precision
        b = book.astype(np.float64)
        for at in range(0, len(x), 4096):
            entry[at : at + 4096] = ((b * b).sum(axis=1) - 2.0 * (x[at : at + 4096].astype(np.float64) @ b.T)).argmin(axis=1)
    else:
        for at in range(0, len(x), 64):
            apart = x[at : at + 64, None, :].astype(np.int64) - book
            entry[at : at + 64] = (apart * apart).sum(axis=2).argmin(axis=1)
    apart = x.astype(np.int64) - book[entry]
    return entry, (apart * apart).sum(axis=1)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def learn_codebooks(whole: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Entries by (position, entry, component), learned from every row of ``whole(vec_id, x)``.

    They start as the parts of the ``ENTRIES`` rows of smallest id (fewer rows give
    fewer entries).  An entry without members stays as it is.
    """
    first = np.array([r.x for r in whole.select("vec_id", "x").orderBy("vec_id", "x").limit(ENTRIES).collect()], dtype=np.int64)
    if not first.size:
        return np.zeros((PARTS, len(first), 0), dtype=np.int64)
    books = first.reshape(len(first), PARTS, -1).transpose(1, 0, 2).copy()
    size = books.shape[2]
    salts = int(whole.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.array(*[F.struct(F.lit(p).alias("position"), F.slice("x", p * size + 1, size).alias("x")) for p in range(PARTS)])
    members = whole.select(F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"), F.inline(cut)).select("position", F.lit(-1).alias("entry"), "salt", "x")
    for _ in range(rounds):
        assigned = stored(_assigned(members, books), "code-members")
        sums = assigned.groupBy("position", "entry").agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).collect()
        for position, entry, n, *total in sums:  # one row per codebook entry at most
            books[position, entry] = [s // n for s in total]
        movers = assigned.where("moved").repartition("position", "entry", "salt")
        members = assigned.where("not moved").union(movers).drop("moved")
    return books


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """``members`` with their nearest entries, and whether each has ``moved``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                position, x = batch.column("position").to_numpy(), _matrix(batch.column("x"))
                entry = np.empty(len(x), dtype=np.int32)
                for p in np.unique(position):
                    entry[position == p] = nearest(x[position == p], books[p])[0]
                moved = entry != batch.column("entry").to_numpy()
                yield pa.RecordBatch.from_arrays([batch.column("position"), pa.array(entry), batch.column("salt"), batch.column("x"), pa.array(moved)], names=["position", "entry", "salt", "x", "moved"])

    return members.mapInArrow(assign, "position int, entry int, salt int, x array<int>, moved boolean")


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits per part, and the squared distance to the decoded vector."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")).reshape(batch.num_rows, PARTS, -1)
                found = [nearest(x[:, p], books[p]) for p in range(PARTS)]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                codes = [row.tobytes().hex() for row in digits]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])

    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "x").mapInArrow(coded, "vec_id long, label string, code string, error long")


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, decoded)``: the vector that each row of ``codes(vec_id, code)`` stands for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8).reshape(-1, PARTS)
                x = np.concatenate([books[p][entries[:, p]] for p in range(PARTS)], axis=1) / SCALE
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(x), pa.list_(pa.float64()))], names=["vec_id", "decoded"])

    return codes.select("vec_id", "code").mapInArrow(decoded, "vec_id long, decoded array<double>")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all usable embeddings, the error of each label, and a digest of the codebooks."""
    whole = stored(whole_vectors(read_table(spark, data_dir, "embeddings")).select("vec_id", "label", "x"), "whole-vectors")
    books = learn_codebooks(whole)
    codes = stored(encode(whole, books), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
