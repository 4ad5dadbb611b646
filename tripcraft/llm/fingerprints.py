"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint of ``size`` hashes estimates resemblance, containment and the number
of distinct shingles, without the texts.  Fingerprints of the parts of a document
merge into the fingerprint of the whole.  All of it is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 256
WORDS = 5
HASH_BITS = 48


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas in ``use`` refer to it many times."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The ``size`` smallest distinct hashes, ascending, of ``words``-word shingles of a lower-cased text.

    A text with fewer words has one shingle, the whole sequence.  A null, empty or
    blank text has an empty fingerprint.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingled(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[h[i + k] for k in range(words)]))
        return F.when(F.size(h) >= words, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    hashes = _once(F.transform(found, lambda w: F.xxhash64(w)), shingled)
    return F.slice(F.sort_array(F.array_distinct(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS)))), 1, size)


def merged(parts: DataFrame, by: str, column: str, size: int = SIZE) -> DataFrame:
    """One fingerprint ``(by, column)`` from the fingerprints of a document's parts.

    Every task keeps only the smallest hashes it has seen, so a document may have any number of parts.
    """
    hashes = parts.select(by, F.explode_outer(column).alias("h")).groupBy(by, "h").count()
    least = hashes.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(F.col("h").asc_nulls_last()))).where(F.col("place") <= size)
    return least.groupBy(by).agg(F.sort_array(F.collect_list("h")).alias(column))


def _union(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 when neither has any."""
    return _once(_union(a, b, size), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(2.0**HASH_BITS) / F.element_at(a, size))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 when the first has none."""
    share = resemblance(a, b, size) * distinct_shingles(_union(a, b, size), size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def packed(a: Column) -> Column:
    """The fingerprint as short text; equal fingerprints give equal texts."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")))
