"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text gives a short vector of statistics (length, letter case, symbols,
repetition), transformed towards normal distributions.  Each class is a Gaussian
whose covariance is shrunk towards its diagonal; the score is the difference of
log densities, from Mahalanobis distances through Cholesky factors computed once.
Only class moments reach the driver: their size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.labels import fold, training_rows
from tripcraft.llm.storage import stored
from tripcraft.operators.joins import sized_broadcast
from tripcraft.session import read_table

SHRINKAGE = 0.1
THRESHOLD = 0.3
TEMPERATURE = 4.0

_KIND = np.zeros(256, dtype=np.uint8)  # 1 upper case, 2 lower case, 3 digit, 4 sentence mark, 5 other mark, 6 beyond ASCII
_KIND[33:127] = 5
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 4
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 6


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, finite at 0 and 1."""
    return np.log((part + 0.5) / (whole - part + 0.5))


def _distinct(row: np.ndarray, h: np.ndarray, rows: int) -> np.ndarray:
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[new], minlength=rows)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give the same finite row."""
    content, offsets = text.raw(texts)
    found = text.words(texts)
    rows, words = len(offsets) - 1, found.counts
    kinds = np.zeros((rows, 7))
    sums = np.zeros(len(content) + 1, dtype=np.int64)
    for kind in range(7):
        np.cumsum(_KIND[content] == kind, out=sums[1:])
        kinds[:, kind] = sums[offsets[1:]] - sums[offsets[:-1]]
    letters, visible = kinds[:, 1] + kinds[:, 2], kinds[:, 1:].sum(axis=1)
    same = found.row[1:] == found.row[:-1]
    pair = text.mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])[same]
    pairs = np.bincount(found.row[1:][same], minlength=rows)
    repeats = np.bincount(found.row[1:][same & (found.hashes[1:] == found.hashes[:-1])], minlength=rows)
    last = _KIND[found.content[found.ends - 1]] if len(found.ends) else np.zeros(0, np.uint8)
    marked = np.bincount(found.row[last == 5], minlength=rows)
    return np.stack(
        [
            np.log1p(words),
            np.log((visible + 1) / (words + 1)),
            _share(kinds[:, 1], letters),
            _share(kinds[:, 3], visible),
            _share(kinds[:, 4], visible),
            _share(kinds[:, 5], visible),
            _share(marked, words),
            _share(repeats, pairs),
            _share(words - _distinct(found.row, found.hashes, rows), words),
            _share(pairs - _distinct(found.row[1:][same], pair, rows), pairs),
        ],
        axis=1,
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text.blocks(batches, "text"):
        x = statistics(block.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), lists], names=["doc_id", "x"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, x)`` for every row of ``docs(doc_id, text)``."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log densities at the mean, priors included."""

    means: np.ndarray
    whiten: np.ndarray
    level: np.ndarray

    @staticmethod
    def from_moments(count: np.ndarray, total: np.ndarray, outer: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """Moments by class: rows, sums and sums of outer products; a class without rows takes the other's shape."""
        means, whiten, level = [], [], []
        for k in range(2):
            n, s, o = (count[k], total[k], outer[k]) if count[k] else (count.sum(), total.sum(axis=0), outer.sum(axis=0))
            mean = s / max(n, 1)
            spread = o / max(n, 1) - np.outer(mean, mean)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-2 * np.eye(len(mean))
            factor = np.linalg.cholesky(spread)
            means.append(mean)
            whiten.append(np.linalg.inv(factor))
            level.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(factor)).sum())
        return Discriminant(np.array(means), np.array(whiten), np.array(level))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1, from 0 to 1."""
        distance = [(((x - m) @ w.T) ** 2).sum(axis=1) / 2 for m, w in zip(self.means, self.whiten, strict=True)]
        odds = (self.level[1] - distance[1] - self.level[0] + distance[0]) / TEMPERATURE
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, label = _matrix(batch.column("x")), batch.column("label").to_numpy()
            for k in np.unique(label):
                own = np.column_stack([np.ones((label == k).sum()), x[label == k]])
                flat = (own.T @ own).ravel()
                yield pa.RecordBatch.from_arrays([pa.array([int(k)], pa.int32()), pa.array([flat.tolist()], pa.list_(pa.float64()))], names=["label", "moments"])


def fit(training: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on every row of ``training(x, label)``; without rows, every text scores 0.5."""
    parts = training.select("x", F.col("label").cast("int").alias("label")).mapInArrow(_moments, "label int, moments array<double>")
    sums = parts.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col").alias("s")).collect()
    width = round((max((r.pos for r in sums), default=0) + 1) ** 0.5)
    if width < 2:  # nothing to learn from: no text is told from another
        width = 1 + statistics(pa.array([""])).shape[1]
    m = np.zeros((2, width * width))
    for r in sums:
        m[r.label, r.pos] = r.s
    m = m.reshape(2, width, width)
    return Discriminant.from_moments(m[:, 0, 0], m[:, 0, 1:], m[:, 1:, 1:], shrinkage)


def score(statistics_of: DataFrame, model: Discriminant) -> DataFrame:
    """``(doc_id, score, predicted)``; predicted is 1 from ``THRESHOLD`` on."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = model.score(_matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return statistics_of.select("doc_id", "x").mapInArrow(scored, "doc_id long, score double, predicted int")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labelled documents outside the held-out fold, then score every row of ``docs``.

    Labels, language, source and id are never inputs of a score.  Null and empty
    texts are scored as texts without words; repeated rows score alike.
    """
    found = stored(document_statistics(docs), "quality-statistics")
    return score(found, fit(training_rows(found, labels, "quality")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be of low quality."""
    labelled = docs.select("doc_id", "text").join(sized_broadcast(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    model = fit(training_rows(stored(document_statistics(labelled), "quality-statistics"), labels, "quality"))

    def passed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts], names=["text"])
            yield pa.array(np.concatenate([np.zeros(0, bool), *(model.score(statistics(b.column("text"))) >= THRESHOLD for b in text.blocks(iter([whole]), "text"))]))

    return docs.where(F.arrow_udf(passed, "boolean")("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    scored = classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
