"""Mixing sources to target weights, by capped water-filling.

Every source gets a share of the budget in proportion to its weight, but no more
than a maximum number of passes over its text; what a capped source cannot take is
shared out again by weight until no source is above its cap.  Documents then
repeat whole: each as often as its source's share says, rounded down, and some
once more, so that every source comes out near its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.storage import stored
from tripcraft.session import read_table

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
GROUP_DOCS = 500  # documents whose extra passes are chosen together
SEED = 17


def n_words(column: str) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources(source_size, weight, ...)`` with ``target``.

    A budget beyond what all caps allow leaves every source at its cap.  Sources
    without size or weight get 0.
    """
    cap = max_epochs * F.col("source_size")
    full = F.lit(False)
    at_cap = -1
    while True:
        sums = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        level = (budget - float(sums[0] or 0)) / float(sums[1]) if sums[1] else 0.0
        if sums[2] == at_cap:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * level).cast("double"))
        at_cap = sums[2]
        full = F.col("weight") * F.lit(max(level, 0.0)) >= cap


def _extra(group: pd.DataFrame) -> pd.DataFrame:
    """Choose documents for one more pass, each with a probability near its share.

    Documents come largest first, and what one takes too much or too little is
    made up for by the smaller ones after it, so the sum ends near the share due.
    """
    group = group.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
    due, more = 0.0, []
    for size, part, chance in zip(group["size"].tolist(), group["part"].tolist(), group["chance"].tolist(), strict=True):
        due += size * part
        more.append(due >= size * chance and part > 0)
        due -= size * more[-1]
    return group.assign(passes=group["passes"] + pd.Series(more, index=group.index, dtype="int64"))[["row", "passes"]]


def mix(rows: DataFrame, sources: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``(row, passes)``: how often each row of ``rows(row, size, source)`` is taken.

    ``sources(source, source_size, n_docs, target)``.  Reruns with one seed agree.
    A source of any size is dealt over many groups, so no task holds a whole one.
    """
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_epochs))).otherwise(0.0)
    small = sources.select(F.col("source").alias("of"), share.alias("epochs"), F.ceil(F.col("n_docs") / GROUP_DOCS).alias("groups"))
    draw = F.xxhash64("row", F.lit(seed))
    chance = (F.xxhash64("row", F.lit(seed), F.lit("pass")).bitwiseAND((1 << 30) - 1) + 1) / F.lit(float(1 << 30))
    dealt = rows.join(small, rows["source"].eqNullSafe(small["of"])).select(
        "row", "size", "of", draw.alias("draw"), chance.alias("chance"), F.pmod(draw, "groups").alias("part_of"), F.floor("epochs").alias("passes"), (F.col("epochs") - F.floor("epochs")).alias("part")
    )
    return dealt.repartition("of", "part_of").groupBy("of", "part_of").applyInPandas(_extra, "row string, passes long")


def source_table(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Size and documents of each source, with weights dealt in turn by source name, null last."""
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))).cast("int")
    return sums.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``(doc_id, source, size, source_size, target, passes)`` for every row of ``docs(doc_id, text, source)``.

    The budget is the size of all documents together.  Texts without words have
    size 0 and are never taken.  Rows that repeat an id are sized and taken alike.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    sized = stored(docs.select("doc_id", key.alias("row"), "source", n_words("text").alias("size")), "document-sizes")
    sources = stored(source_table(sized, weights), "sources")
    budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = stored(fill_targets(sources, budget, max_epochs), "source-targets")
    passes = mix(sized.where("size > 0").select("row", "size", "source"), sources, max_epochs, seed).groupBy("row").agg(F.max("passes").alias("passes"))
    of = sources.select(F.col("source").alias("of"), "source_size", "target")
    rows = sized.join(passes, "row", "left").join(of, sized["source"].eqNullSafe(of["of"]))
    taken = F.when(F.col("size") > 0, F.coalesce("passes", F.lit(0))).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("passes"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    mixed = mixture(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture takes it."""
    passes = mixture(docs).groupBy("doc_id").agg(F.max("passes").cast("int").alias("__passes")).withColumnRenamed("doc_id", "__id")
    rows = docs.join(passes, docs["doc_id"].eqNullSafe(passes["__id"]))
    return rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__passes")))).select(docs.columns)
