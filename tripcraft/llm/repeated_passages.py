"""Removal of long passages that occur more than once, exact to the byte.

Every 400-byte string has an anchor, its 64-byte gram with the smallest hash, so
equal strings meet by anchor and no text is compared with all others.  The
stretches around anchors that occur more than once are indexed a task at a time:
a suffix order gives the Burrows-Wheeler transform, match lengths are computed at
the ends of its runs only, and streaming over the text carries them to every
position.  Copies lengthen runs rather than the work.

An anchor with very many different surroundings is not indexed in one task: slices
around it are counted by hash, which Spark combines before it shuffles.

Shorter passages are not removed, only counted: each text gives samples of its
wording, chosen so that texts with a passage of ``PASSAGE`` words in common have a
sample in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.storage import stored
from tripcraft.session import read_table

LENGTH = 400
GRAM = 64
TASK_STRETCHES = 1_000  # stretches indexed together; anchors with more are counted by hash
PASSAGE = 50  # words in a row that give a shared sample wherever they stand
SAMPLE = 16  # words of a sample
SLICES = (32, 6, 1)  # string starts of a slice, narrower each time


def least(hashes: np.ndarray, full: int) -> np.ndarray:
    """The smallest of every ``full`` hashes in a row."""
    width, n = 1, len(hashes) - full + 1
    while 2 * width <= full:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:n], hashes[full - width : full - width + n])


def anchored(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches ``(row, first, last, anchor, stretch)``: string starts that share an anchor, with hashes."""
    n = len(content) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    spans = text.SpanHash(content)
    at = np.arange(len(content) - GRAM + 1)
    grams = spans(at, at + GRAM)
    mask = np.uint64((1 << len(content).bit_length()) - 1)
    place = (least((grams & ~mask) | at.astype(np.uint64), LENGTH - GRAM + 1) & mask).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    fits = np.arange(n) + LENGTH <= offsets[row + 1]
    new = np.ones(n + 1, dtype=bool)
    new[1:-1] = (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | (fits[1:] != fits[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[fits[first]], last[fits[first]]
    return row[first], first - offsets[row[first]], last - offsets[row[first]], grams[place[first]], spans(first, last + LENGTH)


def repeated_starts(stretches: list[bytes]) -> list[np.ndarray]:
    """For each stretch, the starts of strings of ``LENGTH`` bytes that also start elsewhere in any stretch."""
    sizes = np.array([len(s) + 1 for s in stretches])
    ends = np.cumsum(sizes) - 1
    codes = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8).astype(np.int64)
    codes[ends] = 256 + np.arange(len(ends))  # every stretch ends in a sign of its own, so no match runs over
    n, bits = len(codes), int(256 + len(ends)).bit_length()
    known, rank = 63 // bits, np.zeros(n, np.int64)
    for k in range(known):
        rank = (rank << bits) | np.concatenate((codes[k:], np.zeros(min(k, n), np.int64)))
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        rank_of = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = rank_of
        if rank_of[-1] == n - 1:
            break
        rank = (rank << 32) | np.concatenate((rank[known:] + 1, np.zeros(min(known, n), np.int64)))
        known *= 2
    before = codes[order - 1]  # the Burrows-Wheeler transform
    head = np.flatnonzero(before[1:] != before[:-1]) + 1  # rows where a run begins; the row above ends one
    a, b = order[head - 1], order[head]
    spans, low = text.SpanHash(codes), np.zeros(len(head), np.int64)
    step = 1 << int(sizes.max()).bit_length()
    while step:
        longer = low + step
        fits = np.maximum(a, b) + longer <= n
        same = np.zeros(len(head), dtype=bool)
        same[fits] = spans(a[fits], (a + longer)[fits]) == spans(b[fits], (b + longer)[fits])
        low[same] = longer[same]
        step //= 2
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, np.concatenate((a, b)), np.concatenate((a + low, b + low)))
    long = np.maximum.accumulate(reach) - np.arange(n) >= LENGTH  # a match shortens by one a byte until the next sample
    return [np.flatnonzero(long[e - s + 1 : e]) for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate(([0], cut + 1))[: len(starts)]], starts[np.concatenate((cut, [len(starts) - 1]))[: len(starts)]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        row, first, last, anchor, stretch = anchored(*text.raw(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("of").take(pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["of", "anchor", "stretch", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        rows = []
        for s, wanted in zip(block.column("text").to_pylist(), block.column("wanted").to_pylist(), strict=True):
            content = s.encode()
            rows += [{"anchor": w["anchor"], "stretch": w["stretch"], "many": w["many"], "content": content[w["first"] : w["last"] + LENGTH]} for w in wanted]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("many", pa.bool_()), ("content", pa.binary())]))


def _indexed(group: pa.Table) -> pa.Table:
    out: list[tuple] = []
    anchors, stretches = group.column("anchor").to_pylist(), group.column("stretch").to_pylist()
    for anchor, stretch, starts in zip(anchors, stretches, repeated_starts(group.column("content").to_pylist()), strict=True):
        out += [(anchor, stretch, a, b) for a, b in zip(*(x.tolist() for x in _runs(starts)), strict=True)]
    columns = list(zip(*out, strict=True)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["anchor", "stretch", "from", "to"])


def _slices(width: int):
    """Cut stretches into slices of ``width`` string starts, counted from the anchor, so that equal strings fall in equal slices."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                content, place = r["content"], r["place"]
                spans = text.SpanHash(np.frombuffer(content, np.uint8))
                if place is None:
                    at = np.arange(len(content) - GRAM + 1)
                    place = int(np.argmax(spans(at, at + GRAM).view(np.int64) == r["anchor"]))
                slices = (place - np.arange(len(content) - LENGTH + 1)) // width
                first = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1])))
                last = np.concatenate((first[1:], [len(slices)])) - 1
                latest = place - slices[first] * width  # the last start a slice may have; every string of it holds the core
                core, whole = spans(latest, latest - width + 1 + LENGTH), spans(first, last + LENGTH)
                for i, j, c, w in zip(first.tolist(), last.tolist(), core.view(np.int64).tolist(), whole.view(np.int64).tolist(), strict=True):
                    rows.append({"anchor": r["anchor"], "stretch": r["stretch"], "from": r["from"] + i, "to": r["from"] + j, "place": place - i, "core": c, "whole": w, "content": content[i : j + LENGTH]})
            yield pa.RecordBatch.from_pylist(rows, schema=_SLICE)

    return cut


_SLICE = pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("from", pa.int32()), ("to", pa.int32()), ("place", pa.int32()), ("core", pa.int64()), ("whole", pa.int64()), ("content", pa.binary())])


def crowded(stretches: DataFrame) -> DataFrame:
    """Repeated starts for anchors with many surroundings, by counting ever narrower slices.

    A slice that occurs twice is repeated whole, and one copy of it goes on for the
    slices that share only a part of it.  A core in one text only, or in repeated
    slices only, has nothing more to tell; the others are cut again, in the end into
    single strings.
    """
    left, marks = stretches.select("anchor", "stretch", F.lit(0).alias("from"), F.lit(None).cast("int").alias("place"), "content"), None
    own = F.xxhash64("stretch", "from")
    for width in SLICES:
        slices = stored(left.mapInArrow(_slices(width), "anchor long, stretch long, `from` int, `to` int, place int, core long, whole long, content binary"), "slices")
        twice = slices.groupBy("whole").agg(F.count("*").alias("times"), F.min(own).alias("copy")).where("times > 1").drop("times")
        found = slices.join(twice, "whole", "left_semi").select("anchor", "stretch", "from", "to")
        marks = found if marks is None else marks.union(found)
        different = slices.join(twice, "whole", "left").where(F.col("copy").isNull() | (F.col("copy") == own))
        cores = different.groupBy("core").agg(F.count("*").alias("texts"), F.count_if(F.col("copy").isNull()).alias("open")).where("texts > 1 and open > 0").select("core")
        left = different.join(cores, "core", "left_semi").select("anchor", "stretch", "from", "place", "content")
    return marks


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(of, spans)``: byte ranges of repeated passages for every text of ``texts(of, text)`` that has any; ``of`` names the text."""
    found = stored(texts.mapInArrow(_anchors, "of string, anchor long, stretch long, first int, last int"), "anchors")
    stretches = found.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("of", "first", "last")).alias("one"))
    stretches = stored(stretches, "stretches")
    anchors = stretches.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = stretches.join(anchors, "anchor").select("one.*", "anchor", "stretch", (F.col("kinds") > TASK_STRETCHES).alias("many"))
    wanted = mixed.groupBy("of").agg(F.collect_list(F.struct("anchor", "stretch", "first", "last", "many")).alias("wanted"))
    cut = texts.join(wanted, "of").select("text", "wanted").mapInArrow(_cut, "anchor long, stretch long, many boolean, content binary")
    cut = stored(cut.dropDuplicates(["anchor", "stretch"]), "stretch-texts")
    tasks = max(1, cut.where("not many").count() // TASK_STRETCHES)
    few = cut.where("not many").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks))).groupBy("task").applyInArrow(_indexed, "anchor long, stretch long, `from` int, `to` int")
    many = crowded(cut.where("many"))
    whole = stretches.where("n > 1").select("anchor", "stretch", F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))
    marks = stored(few.union(many).union(whole), "marks")
    spans = found.join(marks, ["anchor", "stretch"]).select("of", (F.col("first") + F.col("from")).alias("start"), (F.coalesce(F.col("first") + F.col("to"), "last") + LENGTH).alias("end")).distinct()
    return spans.groupBy("of").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def sampled(found: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct samples ``(row, hash)``: of every ``PASSAGE`` words in a row, the ``SAMPLE`` words with the smallest hash."""
    if len(found.hashes) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(found.hashes) - SAMPLE + 1)
    samples = least(text.SpanHash(found.hashes)(at, at + SAMPLE), PASSAGE - SAMPLE + 1)
    row = found.row[: len(samples)]
    within = row == found.row[PASSAGE - 1 :]
    row, samples = row[within], samples[within]
    order = np.lexsort((samples, row))
    row, samples = row[order], samples[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (samples[1:] != samples[:-1])
    return row[new], samples[new]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        row, samples = sampled(text.words(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("of").take(pa.array(row)), pa.array(samples.view(np.int64))], names=["of", "sample"])


def shared_samples(texts: DataFrame) -> DataFrame:
    """``(of, n_shared)``: samples that another row of ``texts(of, text)`` has too, for every text with any; ``of`` is its MD5 digest."""
    found = stored(texts.select(F.unhex("of").alias("of"), "text").mapInArrow(_samples, "of binary, sample long"), "samples")
    shared = found.groupBy("sample").agg(F.count("*").alias("times")).where("times > 1")
    met = found.join(shared, "sample", "left_semi")
    return met.groupBy("of").agg(F.count_distinct("sample").alias("n_shared")).withColumn("of", F.lower(F.hex("of")))


def _removed(s: str | None, spans: list[dict] | None) -> dict:
    content, kept, at, gone, runs = (s or "").encode(), [], 0, 0, 0
    end = -1
    for span in sorted(spans or [], key=lambda x: x["start"]):
        if span["start"] > end:
            runs += 1
            kept.append(content[at : span["start"]])
            at = span["start"]
        if span["end"] > at:
            gone += span["end"] - at
            at = span["end"]
        end = max(end, span["end"])
    left = b"".join([*kept, content[at:]])
    return {"n_bytes": len(content), "n_removed": gone, "n_spans": runs, "kept_sha256": hashlib.sha256(left).hexdigest(), "text": left.decode(errors="ignore")}


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, text, n_shared)`` for every row of ``docs(doc_id, text)``.

    Each byte covered by a string of ``LENGTH`` bytes that also starts elsewhere, in
    the same text or another, is removed.  Null reads as empty; shorter texts stay
    whole; texts that repeat, row for row, are removed alike.  ``text`` is what is
    left, without characters that were cut in two; the digest counts their bytes.

    ``n_shared`` tells of shorter passages too, which stay: it is above 0 for every
    text that has ``PASSAGE`` words in a row in common with another row, and 0 for
    those that have no ``SAMPLE`` words in a row in common with any.
    """
    rows = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("of"))
    spans = repeated_spans(rows.where(F.octet_length("text") >= LENGTH).select("of", "text"))

    def removed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())])
        for texts, found in batches:
            yield pa.array([_removed(s, f) for s, f in zip(texts.to_pylist(), found.to_pylist(), strict=True)], kind)

    told = F.arrow_udf(removed, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    joined = rows.join(spans, "of", "left").join(shared_samples(rows), "of", "left")
    return joined.select("doc_id", told("text", "spans").alias("r"), F.coalesce("n_shared", F.lit(0)).alias("n_shared")).select("doc_id", "r.*", "n_shared")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return without_repeats(read_table(spark, data_dir, "documents"))
