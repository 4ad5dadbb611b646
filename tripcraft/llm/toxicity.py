"""Toxicity classifier: boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned, not listed: words and word stems that labelled toxic
documents use far more often than others.  Letters written as digits or signs and
marks inside a word are folded first, so disguised spellings count too.  Each text
then has a few features (lexicon densities, nearness to second-person words,
capitals, exclamation marks, disguised words), whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.labels import LEARNED_ROWS, fold, some_labels, training_rows
from tripcraft.llm.storage import stored
from tripcraft.session import read_table

THRESHOLD = 0.5
STEM_BYTES = (5, 6, 7)
MIN_DOCUMENTS = 4  # toxic documents that use a lexicon entry, at least
MIN_RATIO = 8.0  # how much more often toxic documents use it than others
HELD_TERMS = 2_000_000  # a lexicon up to this size is held by every task (16 MB); a larger one is joined
CALIBRATION_FOLD = 4
NEAR = 3

# Second-person words of the languages served.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
# Signs written for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_FOLD = text.LOWER.copy()
for _sign, _letter in DISGUISES.items():
    _FOLD[ord(_sign)] = ord(_letter)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[[ord(c) for c in "*@$#._-013457!"]] = True


class Terms:
    """Words without their outer marks, disguises folded; hashes of the words and of their stems."""

    def __init__(self, texts: pa.Array):
        content, offsets = text.raw(texts)
        found = text.words(texts)
        self.rows = len(offsets) - 1
        plain = np.concatenate(([0], np.cumsum(_LETTER[content]))).astype(np.int64)
        place = np.flatnonzero(_LETTER[content])
        keep = plain[found.ends] > plain[found.starts]
        self.row = found.row[keep]
        if len(place):
            starts, ends = place[plain[found.starts[keep]]], place[plain[found.ends[keep]] - 1] + 1
        else:
            starts = ends = np.zeros(0, np.int64)
        marks = np.concatenate(([0], np.cumsum(_DISGUISE[content]))).astype(np.int64)
        self.disguised = marks[ends] > marks[starts]
        upper = np.concatenate(([0], np.cumsum((content >= 65) & (content <= 90)))).astype(np.int64)
        shout = np.concatenate(([0], np.cumsum(content == ord("!")))).astype(np.int64)
        self.capitals = (upper[offsets[1:]] - upper[offsets[:-1]]) / (plain[offsets[1:]] - plain[offsets[:-1]] + 1)
        self.shouts = (shout[offsets[1:]] - shout[offsets[:-1]]) / (found.counts + 1)
        folded = _FOLD[content]
        joined = _LETTER[folded]  # marks inside a word fall out
        position = np.concatenate(([0], np.cumsum(joined))).astype(np.int64)
        spans = text.SpanHash(folded[joined])
        self.starts, self.ends = position[starts], position[ends]
        whole = spans(self.starts, self.ends)
        self.hashes = [whole, *(np.where(self.ends - self.starts > n, spans(self.starts, np.minimum(self.starts + n, self.ends)) + np.uint64(n), whole) for n in STEM_BYTES)]


_YOU = np.sort(Terms(pa.array(SECOND_PERSON)).hashes[0])


def _among(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(h), dtype=bool)
    return known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text; texts without words have zeros."""
    t = Terms(texts)
    words = np.bincount(t.row, minlength=t.rows)
    hits = [_among(h, lexicon) for h in t.hashes]
    any_hit = np.logical_or.reduce(hits)
    at, you = np.flatnonzero(any_hit), np.flatnonzero(_among(t.hashes[0], _YOU))
    near = np.zeros(len(at), dtype=bool)
    if len(you):
        right = np.searchsorted(you, at)
        for other in (you[np.minimum(right, len(you) - 1)], you[np.maximum(right - 1, 0)]):
            near |= (np.abs(other - at) <= NEAR) & (t.row[other] == t.row[at])
    count = lambda mask: np.bincount(t.row[mask], minlength=t.rows)
    new = np.zeros(len(at), dtype=bool)
    if len(at):
        order = np.lexsort((t.hashes[0][at], t.row[at]))
        r, h = t.row[at][order], t.hashes[0][at][order]
        new[order] = np.concatenate(([True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])))
    return np.stack(
        [
            np.log1p(count(hits[0])),
            np.log1p(np.bincount(t.row[at][new], minlength=t.rows)),
            count(hits[0]) / (words + 1),
            np.log1p(count(any_hit)),
            count(any_hit) / (words + 1),
            np.bincount(t.row[at][near], minlength=t.rows) / (words + 1),
            t.capitals,
            t.shouts,
            count(t.disguised) / (words + 1),
        ],
        axis=1,
    )


def _terms_by_row(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, as (row, hash)."""
    t = Terms(texts)
    row, h = np.tile(t.row, len(t.hashes)), np.concatenate(t.hashes)
    order = np.lexsort((row, h))
    row, h = row[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[new], h[new]


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        row, h = _terms_by_row(block.column("text"))
        toxic = block.column("label").to_numpy()[row]
        terms, at = np.unique(h, return_inverse=True)
        bad = np.bincount(at, toxic, minlength=len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(terms)).astype(np.int64) - bad)], names=["term", "bad", "good"])


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        row, h = _terms_by_row(block.column("text"))
        yield pa.RecordBatch.from_arrays([block.column("of").take(pa.array(row)), pa.array(h.view(np.int64))], names=["of", "term"])


def learn_lexicon(training: DataFrame) -> DataFrame:
    """Hashes ``(term)`` of all terms that mark toxic documents in ``training(text, label)``."""
    totals = training.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    bad, good = (int(x or 0) for x in totals)
    terms = training.select("text", F.col("label").cast("long").alias("label")).mapInArrow(_distinct_terms, "term long, bad long, good long")
    ratio = (F.sum("bad") / (bad + 1)) / ((F.sum("good") + 0.5) / (good + 1))
    counted = terms.groupBy("term").agg(F.sum("bad").alias("bad"), ratio.alias("ratio"))
    return stored(counted.where((F.col("bad") >= MIN_DOCUMENTS) & (F.col("ratio") >= MIN_RATIO)).select("term"), "toxicity-lexicon")


def with_features(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(doc_id, x)`` for every row of ``docs(doc_id, text)``; ``lexicon(term)`` may have any size."""
    rows, held = docs.select("doc_id", "text"), None
    if lexicon.count() <= HELD_TERMS:
        held = np.sort(lexicon.toArrow().column("term").to_numpy().view(np.uint64))
    else:  # every text brings the entries that it uses
        rows = rows.withColumn("of", F.md5(F.coalesce("text", F.lit(""))))
        used = rows.select("of", "text").mapInArrow(_terms_of, "of string, term long").join(lexicon, "term")
        rows = rows.join(used.groupBy("of").agg(F.collect_set("term").alias("used")), "of", "left").select("doc_id", "text", "used")

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.blocks(batches, "text"):
            known = held if held is not None else np.unique(block.column("used").flatten().to_numpy().view(np.uint64))
            x = features(block.column("text"), known)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), lists], names=["doc_id", "x"])

    return rows.mapInArrow(computed, "doc_id long, x array<double>")


def classify(docs: DataFrame, labels: DataFrame, learned_rows: int = LEARNED_ROWS) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``; predicted is 1 from ``THRESHOLD`` on.

    Trees learn on three folds of the labelled documents, the calibration on a fourth;
    the fifth is held out.  At most about ``learned_rows`` labelled documents are
    learned from, so that training does not grow with the table.  Labels, language, source and id are never inputs of a score.
    Null and empty texts are scored as texts without words; repeated rows score alike.
    With labels of one class only, or none in a fold that is needed, all texts score alike.
    """
    known = stored(training_rows(docs.select("doc_id", "text"), some_labels(labels, "toxic", learned_rows), "toxic"), "toxicity-labelled")
    lexicon = learn_lexicon(known.where(F.col("fold") != CALIBRATION_FOLD))
    vector = array_to_vector("x").alias("features")
    training = stored(with_features(known, lexicon).join(known.select("doc_id", "label", "fold"), "doc_id"), "toxicity-training").select(vector, F.col("label").cast("double").alias("label"), "fold")
    usual = dict(training.groupBy(F.col("fold") == CALIBRATION_FOLD).agg(F.collect_set("label")).collect())
    if len(usual.get(False, ())) < 2 or True not in usual:
        seen = {label for labels_of in usual.values() for label in labels_of}
        only = seen.pop() if len(seen) == 1 else 0.0
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(only).alias("score"), F.lit(int(only >= THRESHOLD)).alias("predicted"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7, cacheNodeIds=False)
    model = trees.fit(training.where(F.col("fold") != CALIBRATION_FOLD))
    chance = vector_to_array("probability")[1]
    held = model.transform(training.where(F.col("fold") == CALIBRATION_FOLD)).select("label", chance.alias("chance"))
    steps = IsotonicRegression(featuresCol="chance", predictionCol="calibrated").fit(held)
    scored = steps.transform(model.transform(with_features(docs, lexicon).select("doc_id", vector)).select("doc_id", chance.alias("chance")))
    # The calibrated steps tie many documents; a little of the raw chance keeps their order.
    scored = scored.select("doc_id", (0.9 * F.col("calibrated") + 0.1 * F.col("chance")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted``."""
    scored = classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
