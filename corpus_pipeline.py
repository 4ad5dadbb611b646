"""Prepare a document corpus for training, one stage after another.

Low-quality documents go, one document of each near-duplicate group stays,
personal data is masked, sources are mixed to their target weights, and the texts
are encoded.  Every stage writes its whole result to the session's shared folder,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.llm import mixing, ngram_join, personal_data, pieces, quality, sentencepiece
from tripcraft.llm.storage import stored
from tripcraft.session import read_table


BATCH_ROWS = 1000  # documents sent to a Python worker at a time, which bounds the memory of every task


def small_batches(spark: SparkSession) -> None:
    """Send documents to Python workers in small batches; for rows as long as texts, Spark's default is too many."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table."""
    small_batches(spark)
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles."""
    small_batches(spark)
    return ngram_join.one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    small_batches(spark)
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source has its target share of words."""
    small_batches(spark)
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    small_batches(spark)
    return sentencepiece.tokenized(docs, pieces.read_pieces(pieces.model_path()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", mask_personal_data),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
