"""Token ids as Parquet lists, laid out for selective reads.

Rows lie in order of document id, so a range of ids touches few row groups and
pages.  Token ids are dictionary-encoded (two bytes each before compression),
the sorted numbers beside them delta-encoded, and every page is indexed.  A
small table beside the rows says how many tokens each written part holds; with it
any reader knows where a document starts in the whole stream of tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.operators.joins import sized_broadcast
from tripcraft.session import read_table, workspace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END = 2
KNOWN_WORDS = 600_000  # encoded words that a worker remembers, about 120 MB
BLOCK_BYTES = 4 << 20  # texts whose words are looked up together
TOGETHER = 100  # new words given to the tokenizer as one text
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # numbers without a dictionary are delta-encoded
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "before", "n_tokens")},
}
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = _SOLID & ~_LETTER
_MARK[48:58] = False
_PLAIN = re.compile(r" ?\S+").fullmatch


class Encoder:
    """Token ids of whole texts; each distinct word is given to the tokenizer once.

    A byte-level tokenizer that splits by its own pattern always starts a token at a
    space beside a visible ASCII character and, outside its added tokens, at a mark
    after an ASCII letter, so texts are cut there without changing any id.  Other
    tokenizers get the texts whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        fixed = all(" " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in added)
        self.by_word = bool(plain and fixed and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding"))
        self.added = [t["content"].encode() for t in added]
        line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_end = line[0] if self.by_word and len(line) == 1 else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bounds by text and the ids of all texts end to end; null reads as empty."""
        content, offsets = text.raw(texts)
        edge = np.zeros(len(content) + 2, dtype=bool)
        edge[offsets] = True
        cut = edge[:-2].copy()
        if self.by_word and len(content):
            solid = _SOLID[content]
            beside = np.append(solid[1:], False) & ~edge[1:-1]
            beside[1:] |= solid[:-1]
            cut |= (content == 0x20) & beside
            whole = content.tobytes()
            if not any(t in whole for t in self.added):
                cut[1:] |= _MARK[content[1:]] & _LETTER[content[:-1]]
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(content)).astype(np.int64)
        spans = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(content))])
        words = spans.dictionary_encode()
        at, word = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), words.indices.to_numpy()
        size = np.fromiter(map(len, at), np.int64, len(at)) // 4
        flat, begin = np.frombuffer(b"".join(at), dtype=np.int32), np.cumsum(size) - size
        ends = np.concatenate(([0], np.cumsum(size[word])))
        ids = flat[np.repeat(begin[word] - ends[:-1], size[word]) + np.arange(ends[-1])]
        return ends[np.searchsorted(starts, offsets)], ids

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit numbers; when too many are remembered, only those of the latest block stay."""
        known = self.known if self.by_word else {}
        new = [w for w in words if w not in known]
        plain = [w for w in new if self.line_end is not None and _PLAIN(w)]
        if plain:  # a line end between two words is a token of its own, and occurs in no other
            texts = ["\n".join([*plain[at : at + TOGETHER], ""]) for at in range(0, len(plain), TOGETHER)]
            ids = np.array(list(chain.from_iterable(e.ids for e in self._encoded(texts))), dtype=np.int32)
            ends, flat = (np.flatnonzero(ids == self.line_end) * 4).tolist(), ids.tobytes()
            known.update((w, flat[a:b]) for w, a, b in zip(plain, [0, *(e + 4 for e in ends[:-1])], ends, strict=True))
        other = [w for w in new if w not in known]
        known.update((w, np.array(e.ids, dtype=np.int32).tobytes()) for w, e in zip(other, self._encoded(other), strict=True))
        found = [known[w] for w in words]
        if len(known) > KNOWN_WORDS:
            self.known = dict(zip(words, found, strict=True))
        return found

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_tokens(docs: DataFrame, definition: str, path: str, end: int = END) -> None:
    """Write the token ids of ``docs(doc_id, text)``, each document closed by ``end``, to the new folder ``path``.

    ``definition`` is the content of a tokenizer file.  Null and empty texts have the
    closing id only.  Repeated rows are written each; documents without an id come
    first, and rows of one id in a fixed order.  Other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(sent.value), TaskContext.get().partitionId(), 0
        for block in text.blocks(batches, "text", BLOCK_BYTES):
            bounds, ids = encoder.encode(block.column("text"))
            rows = len(block)
            closed = bounds + np.arange(rows + 1)
            out = np.full(closed[-1], end, dtype=np.int32)
            inside = np.ones(len(out), dtype=bool)
            inside[closed[1:] - 1] = False
            out[inside] = ids
            columns = [pa.array(np.full(rows, part, np.int32)), block.column("doc_id").cast(pa.int64()), pa.array(before + closed[:-1]), pa.array(np.diff(closed)), pa.ListArray.from_arrays(closed.astype(np.int32), pa.array(out))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "before", "n_tokens", "ids"])
            before += int(closed[-1])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h", "text")
    schema = "part int, doc_id long, before long, n_tokens long, ids array<int>"
    rows.select("doc_id", "text").mapInArrow(encoded, schema).write.options(**LAYOUT).parquet(f"{path}/tokens")
    parts = docs.sparkSession.read.schema(schema).parquet(f"{path}/tokens").groupBy("part").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every written document; ``start`` counts the tokens of all before it.

    Select only what is needed: numbers are read without the ids, and a filter on
    ``doc_id`` skips row groups and pages.
    """
    parts = spark.read.parquet(f"{path}/parts").select("part", F.col("start").alias("part_start"))
    rows = spark.read.parquet(f"{path}/tokens").join(sized_broadcast(parts), "part")
    return rows.select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the checksum covers the ids as little-endian 32-bit numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("ids")
                ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy().tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents and read them back: place, length and checksum of each."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    path = workspace(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), definition, path)
    return with_checksums(read_tokens(spark, path))
