"""From raw documents to packed training sequences, in four stages.

Toxic documents go first, then documents of low quality, then all but one
document of each group of near-duplicates; what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.llm import packing, quality, simhash, toxicity
from ranklane.session import materialize
from ranklane.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text and id, so that results never clash with its own columns."""
    return docs.select(F.struct("*").alias("document"), F.col("doc_id"), F.col("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones scores below the toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(toxicity.labelled(docs, labels))
    scored = toxicity.score_toxicity(_whole(docs), model, keep=["document"])
    return scored.filter(F.col("score") < toxicity.THRESHOLD).select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base checks and that the quality rules together call good."""
    return quality.judge_quality(_whole(docs), keep=["document"]).filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id. Documents without an id all stay.

    Different texts may share an id, so a document is known by its id and a hash of its text.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")))
    rows = _whole(docs).withColumn("row", row)
    kept = simhash.near_duplicates(rows, doc_id="row").filter(F.col("row") == F.col("component_id")).select("row").distinct()
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*").unionByName(docs.filter("doc_id is null"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_duplicates", drop_near_duplicates), ("packing", pack_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
