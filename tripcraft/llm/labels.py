"""Labelled rows for training: which documents may be learned from, and their joined labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.operators.joins import sized_broadcast

FOLDS = 5
LEARNED_ROWS = 50_000  # labelled documents that a classifier with costly features learns from


def fold(doc_id: str = "doc_id") -> Column:
    """A stable fold from 0 to 4; rows of fold 0 are held out from all training (a null id too)."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(FOLDS)), F.lit(0)).cast("int")


def training_rows(features: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``features`` of labelled documents outside fold 0, with ``label`` (0 or 1) and ``fold``.

    Labels that are null are ignored; a document labelled twice takes the larger label.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    return features.withColumn("fold", fold()).where("fold > 0").join(sized_broadcast(known), "doc_id")


def some_labels(labels: DataFrame, label: str, rows: int = LEARNED_ROWS) -> DataFrame:
    """``labels`` of about ``rows`` documents outside fold 0, drawn by id; all of them if there are fewer."""
    usable = labels.where(F.col(label).isin(0, 1) & (fold() > 0))
    share = min(1.0, rows / max(usable.count(), 1))
    return usable.where(F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) < int(share * (1 << 30)))
