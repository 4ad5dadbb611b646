"""Similarity join of documents on word n-grams, down to groups of linked documents.

Two documents link when they share at least 80% of their distinct five-word
shingles.  The join is a product of the sparse document-by-shingle matrix with
its transpose, computed only where an entry can reach the bound:

1. Every text becomes a set of 64-bit shingle hashes; equal sets collapse into
   one class, so copies cost one row however many there are.
2. A pair that links shares a shingle among the first ``n - ceil(0.8 n) + 1``
   of either set, in any order common to all documents.  The order puts rare
   shingles first, so shared passages and licence lines pair nobody.
3. Classes that meet on such a shingle form candidate groups.  A group is cut
   into blocks; each pair of blocks is one task, which accumulates overlap
   counts over column blocks and drops pairs that can no longer reach the bound.
   In a group of several blocks, each document is first compared with the first
   one it may link to; blocks whose documents are all connected then don't meet.
4. Links become connected components.

To order shingles, their document counts are needed.  Large documents count only
shingles in the low part of the hash range, which holds more than a prefix;
what a prefix lacks, it takes from the rest by hash.  Small documents count all.
Documents between the two sizes take part in both, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.llm import text
from tripcraft.llm.components import components
from tripcraft.llm.storage import stored
from tripcraft.operators.joins import sized_broadcast
from tripcraft.session import read_table

WORDS = 5
SHARE = 80
SMALL, LARGE = 250, 200  # sets up to SMALL count all shingles, those above LARGE the low part; LARGE <= 0.8 * SMALL
COUNTED = 0.28
TOKEN_BITS = 48
BLOCK_DOCS = 64
COLUMNS = 1 << 14

_SETS = "doc_id long, n_shingles long, key string, parts array<struct<small: boolean, size: int, counted: int, tokens: array<long>>>"


def prefix_size(n: np.ndarray) -> np.ndarray:
    """Shingles of a set of ``n`` that any linked set must meet in part."""
    return n - (SHARE * n + 99) // 100 + 1


def _part(h: np.ndarray, small: bool) -> dict:
    n = len(h)
    counted = n if small else int(np.searchsorted(h, np.uint64(int(COUNTED * 2**64))))
    tokens = h[: max(counted, int(prefix_size(np.int64(n))))] >> np.uint64(64 - TOKEN_BITS)
    return {"small": small, "size": n, "counted": counted, "tokens": tokens.astype(np.int64)}


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        bounds, h = text.shingles(text.words(block.column("text")), WORDS)
        sums = [np.concatenate(([np.uint64(0)], np.cumsum(text.mix(h ^ np.uint64(s))))) for s in (1, 2)]
        keys = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
        n = np.diff(bounds)
        parts = [[_part(h[i:j], small) for small in (True, False) if i < j and (j - i <= SMALL if small else j - i > LARGE)] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").cast(pa.int64()),
                pa.array(n, pa.int64()),
                pa.array([f"{a:016x}{b:016x}-{k}" if k else None for (a, b), k in zip(keys.tolist(), n.tolist(), strict=True)], pa.string()),
                pa.array(parts, pa.list_(pa.struct([("small", pa.bool_()), ("size", pa.int32()), ("counted", pa.int32()), ("tokens", pa.list_(pa.int64()))]))),
            ],
            names=["doc_id", "n_shingles", "key", "parts"],
        )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        bounds, h = text.shingles(text.words(block.column("text")), WORDS)
        rows = [pack(h[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        kept = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(block.column, kept), pa.array(rows, pa.binary())], names=[*kept, "shingles"])


def pack(h: np.ndarray) -> bytes:
    """The high 40 bits of each hash: enough to compare the sets of a group, and a third less to move."""
    return (h >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all classes which may be similar; ``classes(doc_id, parts)``.

    A class links to the smallest one that has the shingle in its prefix, which
    makes a bucket of any size one star rather than all its pairs.
    """
    # Small and large documents count apart: the sign of a token says which.
    sign = F.when(F.col("small"), 1).otherwise(-1)
    parts = classes.select("doc_id", F.inline("parts")).select("doc_id", sign.alias("sign"), "size", "counted", "tokens")
    counted = parts.select("doc_id", "sign", F.explode(F.slice("tokens", 1, F.col("counted"))).alias("token")).select("doc_id", (F.col("sign") * (F.col("token") + 1)).alias("token"))
    counts = counted.groupBy("token").agg(F.count("*").cast("int").alias("df")).where("df > 1")
    shared = counted.join(counts, "token").groupBy("doc_id", F.signum("token").cast("int").alias("sign")).agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
    shared = shared.join(parts.select("doc_id", "sign", "size", "counted"), ["doc_id", "sign"])
    prefix = F.col("size") - F.ceil(F.col("size") * SHARE / 100) + 1
    left = prefix - (F.col("counted") - F.size("shared"))
    rare = shared.where(left > 0).select("doc_id", F.explode(F.slice("shared", F.lit(1), left.cast("int")))).select("doc_id", F.col("col.token").alias("token"))
    short = parts.where(F.size("tokens") > F.col("counted")).select("doc_id", "sign", F.explode(F.slice("tokens", F.col("counted") + 1, F.size("tokens") - F.col("counted"))).alias("token"))
    short = short.select("doc_id", (F.col("sign") * (F.col("token") + 1)).alias("token"))
    posts = stored(rare.union(short), "posts")
    first = posts.groupBy("token").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return posts.join(first, "token").select(F.col("doc_id").alias("a"), "b").where("a != b").distinct()


def linked_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which different sets link, as a boolean matrix: overlaps accumulate by column block until every pair left is hopeless."""
    n = np.array([len(s) for s in sets])
    need = -(-SHARE * (n[:, None] + n) // (100 + SHARE))
    alive = np.minimum(n[:, None], n) >= need
    np.fill_diagonal(alive, False)
    tokens, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
    values, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = times > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    overlap, rest = np.zeros(need.shape, np.int64), np.bincount(row, minlength=len(sets))
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        i, j = np.searchsorted(column, (start, start + COLUMNS))
        rows = np.zeros((len(sets), COLUMNS), np.float32)
        rows[row[i:j], column[i:j] - start] = 1
        overlap += (rows @ rows.T).astype(np.int64)
        rest -= np.bincount(row[i:j], minlength=len(sets))
        alive &= overlap + np.minimum(rest[:, None], rest) >= need
        if not alive.any():
            break
    return alive & (100 * overlap >= SHARE * (n[:, None] + n - overlap))


def _links(tile: pa.Table) -> pa.Table:
    ids = tile.column("doc_id").to_numpy()
    linked = linked_pairs([unpack(s) for s in tile.column("shingles").to_pylist()])
    np.fill_diagonal(linked, True)
    root = ids
    while not np.array_equal(root, low := np.where(linked, root, root.max()).min(axis=1)):
        root = low
    return pa.table({"a": pa.array(ids[root != ids], pa.int64()), "b": pa.array(root[root != ids], pa.int64())})


def with_shingles(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Rows of ``placed(doc_id, ...)`` with the packed shingles of their documents."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sized_broadcast(placed), "doc_id")
    return texts.select(*placed.columns, "text").mapInArrow(_shingled, T.StructType([*placed.schema.fields, T.StructField("shingles", T.BinaryType())]))


def links_to_first(docs: DataFrame, candidates: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links ``(a, b)`` found by comparing each document of ``crowded(doc_id)`` with the first one it may link to.

    Near copies of one text mostly link to the first of them, which settles a group of
    any size with one comparison a document.  Documents of one first come in tiles, each with its own copy of it.
    """
    star = crowded.join(candidates.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("first")), "doc_id")
    tiles = star.groupBy("first").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("tiles"))
    own = star.join(tiles, "first").select("doc_id", F.array(F.struct("first", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int").alias("tile"))).alias("places"))
    every = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct("first", t.alias("tile")))
    placed = own.union(tiles.select("first", every)).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))
    rows = with_shingles(docs, stored(placed, "first-comparisons")).select("doc_id", "shingles", F.inline("places"))
    return rows.groupBy("first", "tile").applyInArrow(_links, "a long, b long")


def tiles_to_compare(groups: DataFrame, settled: DataFrame) -> DataFrame:
    """Where each document of ``groups(doc_id, component)`` is compared: its block, and which blocks it meets.

    ``settled(doc_id, part)`` names documents known to be connected.  A large part has
    blocks of its own, numbered ``low`` to ``low + blocks - 1``, which never meet each other.
    """
    large = settled.groupBy("part").count().where(F.col("count") > BLOCK_DOCS).select("part")
    known = groups.join(settled.join(large, "part"), "doc_id", "left")
    sizes = known.groupBy("component", "part").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    group = Window.partitionBy("component")
    until = F.sum("blocks").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = sizes.select("component", "part", "blocks", (until - F.col("blocks")).cast("int").alias("low"), F.sum("blocks").over(group).cast("int").alias("total"))
    sizes = sizes.withColumnsRenamed({"component": "of", "part": "of_part"})
    placed = known.join(sizes, (F.col("component") == F.col("of")) & F.col("part").eqNullSafe(F.col("of_part")))
    # A group that is one large part has nothing left to compare.
    return placed.where("part is null or total > blocks").select("doc_id", "component", F.col("part").isNotNull().alias("settled"), "low", "blocks", "total")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, class_id)`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable by links; ``class_id`` the smallest
    with the same shingles.  Texts that are null, empty or blank have no shingles and
    link with nothing.  Rows that repeat an id count as one document; rows without an
    id are counted but link with nothing (null component).  Other columns are ignored.
    """
    sets = stored(docs.select("doc_id", "text").mapInArrow(_sets, _SETS), "shingle-sets")
    named = sets.where("key is not null and doc_id is not null")
    classes = stored(named.groupBy("key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "shingle-classes")
    copies = named.select("key", "doc_id").join(classes.where("n > 1"), "key").where("doc_id != class_id").select("doc_id")
    single = named.join(sized_broadcast(copies), "doc_id", "left_anti").select("doc_id", "parts")
    candidates = stored(candidate_links(single), "candidate-links")
    groups = stored(components(candidates).withColumnRenamed("node", "doc_id"), "candidates")
    crowds = groups.groupBy("component").count().where(F.col("count") > BLOCK_DOCS).select("component")
    first = stored(links_to_first(docs, candidates, groups.join(crowds, "component").select("doc_id")), "first-links")
    # Stars need no search for components: a document takes its smallest link, the middle of a star itself.
    settled = first.union(first.select("b", "b")).groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("part"))
    shingled = with_shingles(docs, stored(tiles_to_compare(groups, settled), "tiles"))
    block = (F.col("low") + F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).cast("int")
    every = F.sequence(F.lit(0), F.col("total") - 1)
    beyond = F.filter(every, lambda other: (other < F.col("low")) | (other >= F.col("low") + F.col("blocks")))
    others = F.when(F.col("settled"), beyond).when(F.col("total") == 1, every).otherwise(F.array_remove(every, F.col("block")))
    tiles = shingled.withColumn("block", block).withColumn("other", F.explode(others))
    tiles = tiles.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "shingles")
    links = tiles.groupBy("component", "i", "j").applyInArrow(_links, "a long, b long").union(settled.select("doc_id", "part"))
    found = components(links).withColumnRenamed("node", "class_id")
    of_key = classes.join(found, "class_id", "left").select("key", "class_id", F.coalesce("component", "class_id").alias("component_id"))
    rows = sets.select("doc_id", "n_shingles", "key").join(of_key, "key", "left")
    own = lambda c: F.when(F.col("doc_id").isNotNull(), F.coalesce(c, "doc_id")).alias(c)
    return rows.select("doc_id", "n_shingles", own("component_id"), own("class_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Repeated rows of that document count as copies.  Documents without an id or without words stay.
    """
    found = near_duplicates(docs)
    gone = found.where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = sized_broadcast(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
