"""Personal data in texts: fixed forms, and more found by the company they keep.

Four kinds have a fixed form: e-mail addresses, IP addresses, card numbers and
phone numbers.  These are seeds.  The words before them are patterns; Spark scores
the graph of patterns and values in turns: a pattern is trusted as far as its
values are known, a value as far as its patterns are trusted.  Trusted patterns
then mark identifiers of no fixed form, such as a phone number without prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.storage import stored
from tripcraft.operators.joins import sized_broadcast
from tripcraft.session import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
TRUSTED = 0.8  # share of a pattern's values that are known, two unknown ones added
MIN_DIGITS = 7

_MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|\(?[0-9](?:[ ().\-/]{0,2}[0-9])++")
_BEFORE = re.compile(r"(\S{1,32})?\s*(\S{1,32}?)[\s\"'(:=#]*\Z")
_SPAN = "struct<start: int, kind: int, end: int>"


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def fixed_forms(s: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all values with a fixed form, by start and kind; linear in the text."""
    found, end = [], 0
    if "@" in s:
        for m in _HOST.finditer(s):
            start = m.start()
            while start > end and s[start - 1] in _MAILBOX:
                start -= 1
            if start < m.start():
                found.append((start, 0, end := m.end()))
    for m in _IP.finditer(s):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(s):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in s:
        for m in _PHONE.finditer(s):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _mentions(s: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Values with the words before them; ``kind`` is -1 for what has no fixed form."""
    taken = np.array([(a, b) for a, _, b in base], dtype=np.int64).reshape(-1, 2)
    spans = list(base)
    for m in _OTHER.finditer(s):
        if ("@" in m[0] or sum(map(str.isdigit, m[0])) >= MIN_DIGITS) and not ((taken[:, 0] < m.end()) & (taken[:, 1] > m.start())).any():
            spans.append((m.start(), -1, m.end()))
    out = []
    for start, kind, end in spans:
        before = _BEFORE.search(s[max(0, start - 80) : start])
        words = [w.lower() for w in (before.groups() if before else ()) if w]
        out.append({"start": start, "kind": kind, "end": end, "value": s[start:end].lower()[:256], "patterns": [" ".join(words[-n:]) for n in (1, 2) if len(words) >= n]})
    return out


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("of", pa.string()),
        ("base", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("mentions", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))),
    ]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        rows = []
        for doc_id, s, of in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), block.column("of").to_pylist(), strict=True):
            base = fixed_forms(s or "")
            rows.append({"doc_id": doc_id, "of": of, "base": [{"start": a, "kind": k, "end": b} for a, k, b in base], "mentions": _mentions(s or "", base)})
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def _text_key() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def scan(docs: DataFrame) -> DataFrame:
    """Fixed forms and contexts of every row of ``docs(doc_id, text)``; ``of`` names the text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _text_key().alias("of"))
    return rows.mapInArrow(_scan, f"doc_id long, of string, base array<{_SPAN}>, mentions array<struct<start: int, kind: int, end: int, value: string, patterns: array<string>>>")


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(pattern, kind)`` worth following, from ``mentions(pattern, value, kind)``.

    Each value counts once for a pattern, however many copies of a text hold it.
    """
    graph = stored(mentions.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-graph")
    known = graph.where("kind >= 0").select("pattern", "value", "kind", F.lit(1.0).alias("trust"))
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("n"))
    unknown = graph.where("kind < 0").select("pattern", "value")
    scored = None
    for _ in range(rounds):
        sums = known.groupBy("pattern", "kind").agg(F.sum("trust").alias("trust"))
        scored = stored(sums.join(sizes, "pattern").select("pattern", "kind", (F.col("trust") / (F.col("n") + 2)).alias("score")).where("score >= 0.1"), "patterns")
        values = unknown.join(scored, "pattern").groupBy("value", "kind").agg(F.max("score").alias("trust"))
        known = graph.where("kind >= 0").select("pattern", "value", "kind", F.lit(1.0).alias("trust")).union(unknown.join(values, "value").select("pattern", "value", "kind", "trust"))
    return scored.where(F.col("score") >= TRUSTED).groupBy("pattern").agg(F.max_by("kind", "score").alias("kind"))


def discovered(found: DataFrame) -> DataFrame:
    """``(of, added)``: spans that trusted patterns add to the texts of ``scan``."""
    mentions = found.select("of", F.explode("mentions").alias("m")).select("of", "m.*").select("of", "start", "end", "kind", "value", F.explode("patterns").alias("pattern"))
    trusted = trusted_patterns(mentions.select("pattern", "value", "kind"))
    new = mentions.where("kind < 0").drop("kind").join(trusted, "pattern")
    spans = new.groupBy("of", "start", "end").agg(F.min("kind").alias("kind"))
    return spans.groupBy("of").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans per row of ``docs(doc_id, text)``: counts are of fixed forms, ``spans`` also has what patterns add.

    Offsets are code points, ends exclusive.  Null and empty texts have none.  Repeated rows are reported alike.
    """
    found = stored(scan(docs), "personal-data")
    added = stored(discovered(found), "discovered")
    rows = found.select("doc_id", "of", "base").join(sized_broadcast(added), "of", "left")
    none = F.array().cast(f"array<{_SPAN}>")
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", F.coalesce("added", none))).alias("spans"), F.size(F.coalesce("added", none)).cast("long").alias("n_added"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))


def _masked(s: str, added: list[dict]) -> str:
    spans = sorted({*fixed_forms(s), *((a["start"], a["kind"], a["end"]) for a in added)})
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [s[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, s[at:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``<email>``; ``n_chars``, if there, follows."""
    added = sized_broadcast(stored(discovered(stored(scan(docs), "personal-data")), "discovered"))

    def masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield pa.array([None if s is None else _masked(s, a or []) for s, a in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    rows = docs.withColumn("__of", _text_key()).join(added.withColumnsRenamed({"of": "__of", "added": "__added"}), "__of", "left")
    rows = rows.withColumn("text", F.arrow_udf(masked, "string")("text", "__added"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
