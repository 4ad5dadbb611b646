"""The corpus pipeline from end to end, and its first stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tripcraft.llm import quality


def test_good_documents_are_those_that_score_as_good(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    kept = {r.doc_id for r in quality.good_documents(docs, labels).select("doc_id").collect()}
    scored = {r.doc_id for r in quality.classify(docs, labels).where("predicted = 1").collect()}
    assert kept == scored and 0 < len(kept) < docs.count()


def test_pipeline_encodes_what_the_stages_keep(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    counts = out.agg(F.count("*").alias("rows"), F.countDistinct("doc_id").alias("documents"), F.sum((~F.col("exact")).cast("int")).alias("wrong")).first()
    every = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert 0 < counts.documents <= every.count() and counts.rows >= counts.documents and counts.wrong == 0
    assert out.join(every, "doc_id", "left_anti").count() == 0
