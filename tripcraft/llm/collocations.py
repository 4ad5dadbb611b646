"""Phrases whose words occur together far more often than apart, by counting stripes.

A stripe belongs to a prefix (no word, one word or two) and counts the words that
follow it.  Tasks build stripes for each block of texts; stripes of a prefix meet in one
task and are merged entry by entry.  Those of common prefixes are cut by next word
first, so that no task gets too much.
Longer phrases are counted after shorter ones: a phrase can be frequent only if both
phrases that lack one of its ends are, which a bitmap of fixed size tells.  A crowded
bitmap lets more phrases through to be counted, but never loses one.  The merged
stripes hold all that scoring needs: word counts (the stripe of no word), phrase
counts, and for each phrase its most frequent extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.storage import stored
from tripcraft.session import read_table

MIN_COUNT = 10
TOP = 2000
LONGEST = 3
NO_LANGUAGE = "und"
BITMAP_BITS = 1 << 27  # 16 MB
BLOCK_BYTES = 2 << 20  # texts whose words are counted together
COMMON = 1000  # a phrase is common if it makes up this part of all words; there are no more such phrases
CUTS = 1024  # pieces of a common stripe
_STRIPE = ["lang", "prefix", "piece", "counter"]
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09]] = True


def _hashes(words: pa.Array) -> np.ndarray:
    content, bounds = text.raw(words)
    return text.SpanHash(content)(bounds[:-1], bounds[1:])


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word; a phrase of no word has the hash of its language."""
    return text.mix(phrase * np.uint64(3) + word)


def _joined(lists_at: np.ndarray, values: pa.Array, by: str) -> pa.Array:
    """The texts of each list in one; list ``i`` begins at ``lists_at[i]``."""
    bounds = pa.array(np.append(lists_at, len(values)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(bounds, values.cast(pa.string())), by)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


class _Words:
    """The words of a block of texts, their languages, and whether each is followed by another in its piece."""

    def __init__(self, block: pa.RecordBatch):
        content, offsets = text.raw(block.column("text"))
        content = text.LOWER[content]
        broken = _BREAK[content]
        inside = ~(broken | _BLANK[content])
        edge = np.zeros(len(content) + 1, dtype=bool)
        edge[offsets] = True
        around = np.concatenate(([False], inside, [False]))
        starts = np.flatnonzero(inside & (edge[:-1] | ~around[:-2]))
        ends = np.flatnonzero(inside & (edge[1:] | ~around[2:])) + 1
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(content[inside])]).dictionary_encode()
        langs = block.column("lang").cast(pa.large_string()).fill_null(NO_LANGUAGE).dictionary_encode()
        row = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.append(0, np.cumsum(broken))[starts]
        self.known, self.word, self.hash = words.dictionary, words.indices.to_numpy().astype(np.int64), _hashes(words.dictionary)
        self.langs, self.lang, self.lang_hash = langs.dictionary, langs.indices.to_numpy().astype(np.int64)[row], _hashes(langs.dictionary)
        self.followed = np.zeros(len(starts), dtype=bool)
        self.followed[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])

    def phrase_hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` words from each place on; places past the end count from the beginning."""
        h = self.lang_hash[self.lang[at]]
        for k in range(length):
            h = _longer(h, self.hash[self.word[(at + k) % len(self.word)]])
        return h

    def candidates(self, length: int, frequent: np.ndarray | None) -> np.ndarray:
        """Where phrases of ``length`` words begin, both of whose parts one word shorter are in the bitmap."""
        every = np.arange(len(self.word))
        if length == 1 or not len(every):
            return every
        bit = self.phrase_hashes(every, length - 1) % np.uint64(BITMAP_BITS)
        fine = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        for k in range(length - 2):
            fine &= np.roll(self.followed, -k)
        return np.flatnonzero(fine & self.followed & np.append(fine[1:], False))

    def stripes(self, length: int, frequent: np.ndarray | None, common: np.ndarray) -> pa.RecordBatch:
        """Stripes of prefixes one word shorter than ``length``, those of ``common`` prefixes in pieces.

        The counter is written as ``word:count;word:count``: its marks are no part of any word.
        """
        at = self.candidates(length, frequent)
        key, bound, size = self.lang[at], len(self.langs), max(len(self.known), 1)
        for k in range(length):
            if bound * size >= 1 << 62:
                key = np.unique(key, return_inverse=True)[1]
                bound = len(key)
            key, bound = key * size + self.word[at + k], bound * size
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        at = at[first]
        last = self.word[at + length - 1]
        cut = np.isin(self.phrase_hashes(at, length - 1), common) if length > 1 else np.ones(len(at), bool)
        piece = np.where(cut, self.hash[last] % np.uint64(CUTS), np.uint64(0)).astype(np.int64)
        new = np.zeros(len(at), dtype=np.int64)
        new[_changes(self.lang[at], *[self.word[at + k] for k in range(length - 1)])] = 1
        prefix = np.cumsum(new)
        order = np.argsort(prefix * CUTS + piece, kind="stable")
        entries = pc.binary_join_element_wise(self._spelled(last[order]), pa.array(count[order]).cast(pa.string()), ":")
        stripe = _changes(prefix[order], piece[order])
        of, piece = at[order][stripe], piece[order][stripe].astype(np.int32)
        before = pc.binary_join_element_wise(*[self._spelled(self.word[of + k]) for k in range(length - 1)], " ") if length > 1 else pa.array([""] * len(of), pa.string())
        return pa.RecordBatch.from_arrays([self._languages(self.lang[of]), before, pa.array(piece), _joined(stripe, entries, ";")], names=_STRIPE)

    def totals(self) -> pa.RecordBatch:
        """All words of each language, as the entry of no word in the stripe of no word."""
        lang, count = np.unique(self.lang, return_counts=True)
        counters = pa.array([f":{n}" for n in count.tolist()], pa.string())
        return pa.RecordBatch.from_arrays([self._languages(lang), pa.array([""] * len(lang), pa.string()), pa.array(np.zeros(len(lang), np.int32)), counters], names=_STRIPE)

    def _languages(self, lang: np.ndarray) -> pa.Array:
        return self.langs.take(pa.array(lang)).cast(pa.string())

    def _spelled(self, word: np.ndarray) -> pa.Array:
        return self.known.take(pa.array(word)).cast(pa.string())


def _hashed(phrases: DataFrame) -> DataFrame:
    """Hashes ``(h)`` of ``phrases(lang, prefix, next)``, as tasks compute them from texts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = _hashes(batch.column("words").flatten()).reshape(batch.num_rows, -1)
                h = _hashes(batch.column("lang"))
                for k in range(words.shape[1]):
                    h = _longer(h, words[:, k])
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64))], names=["h"])

    words = F.split(F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")), " ")
    return phrases.select("lang", words.alias("words")).mapInArrow(hashed, "h long")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits set at ``hashes(h)``; the size does not depend on their number."""
    bits = hashes.select((F.col("h").bitwiseAND(BITMAP_BITS - 1) + 1).alias("bit"))
    pages = bits.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for page, own in pages:
        out[(page - 1) * len(own) : page * len(own)] = np.frombuffer(own, np.uint8)
    return out


def count_phrases(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """``(lang, prefix, next, n)``: words and phrases of ``docs(text, lang)`` that occur at least ``least`` times.

    ``prefix`` has the words before the last, empty for a single word; ``next`` is
    empty where ``n`` counts all words of the language.
    """
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    found, sent, common, words = None, None, np.zeros(0, np.uint64), 0
    for length in range(1, LONGEST + 1):

        def counted(batches: Iterator[pa.RecordBatch], length: int = length, sent=sent, common: np.ndarray = common) -> Iterator[pa.RecordBatch]:
            for block in text.blocks(batches, "text", BLOCK_BYTES):
                own = _Words(block)
                yield own.stripes(length, sent and sent.value, common)
                if length == 1:
                    yield own.totals()

        dealt = texts.mapInArrow(counted, "lang string, prefix string, piece int, counter string").repartition("lang", "prefix", "piece")
        entries = dealt.select("lang", "prefix", "piece", F.explode(F.str_to_map("counter", F.lit(";"), F.lit(":"))).alias("next", "n"))
        merged = entries.groupBy("lang", "prefix", "piece", "next").agg(F.sum(F.col("n").cast("long")).alias("n"))
        level = stored(merged.where(F.col("n") >= least).select("lang", "prefix", "next", "n"), "phrase-counts")
        found = level if found is None else found.union(level)
        if length < LONGEST:
            words = words or level.where("next = ''").agg(F.sum("n")).first()[0] or 0
            phrases = level.where("next != ''")
            sent = docs.sparkSession.sparkContext.broadcast(_bitmap(_hashed(phrases)))
            common = np.array([r.h for r in _hashed(phrases.where(F.col("n") * COMMON >= words)).collect()], dtype=np.int64).view(np.uint64)
    return found


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest cut, ``n`` all
    words of the language; ``score`` is ``a * a / (l * r)`` in millionths.  A phrase is
    dropped when a longer one that contains it occurs at least half as often.  Phrases
    do not cross punctuation marks or line ends.  Null texts have no words; a null
    language reads as ``und``; repeated rows count each.  Ties are ordered by text.
    """
    counts = count_phrases(docs, least)
    whole = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    known = counts.where("next != ''").select("lang", whole.alias("phrase"), "prefix", "next", "n")
    second = F.substring_index("prefix", " ", -1)
    cuts = known.where("prefix != ''").select(
        "lang", "phrase", F.col("n").alias("a"), F.inline(F.array(
            F.struct(F.substring_index("phrase", " ", 1).alias("left"), F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("right"), F.lit(1).alias("k")),
            F.struct(F.col("prefix").alias("left"), F.col("next").alias("right"), F.lit(2).alias("k")),
        ))
    ).where("k = 1 or instr(left, ' ') > 0")
    sides = known.select("lang", F.col("phrase").alias("side"), F.col("n"))
    cuts = cuts.join(sides.select("lang", F.col("side").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(sides.select("lang", F.col("side").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = "cast(a as decimal(19, 0)) * a * 1000000 div (cast(l as decimal(19, 0)) * r)"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
    longer = known.where("instr(prefix, ' ') > 0").select("lang", "n", F.explode(F.array("prefix", F.concat_ws(" ", second, "next"))).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    left = scored.join(extended, ["lang", "phrase"], "left").where("most is null or 2 * most < a")
    order = [F.desc("weakest.score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)  # the best of a language are among the best of its parts
    near = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    words = counts.where("next = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
