"""Prepares the documents of a corpus for training, stage by stage.

Low-quality documents go, then near copies of others, then documents that hold
benchmark items.  Personal data is hidden in what remains, and its sources are
mixed to their target weights.  Each stage starts from the stored result of the
one before, so a lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.llm.decontamination import without_benchmark
from heliotel.llm.mixing import mixed_blocks
from heliotel.llm.near_duplicates import near_duplicates
from heliotel.llm.quality import good_documents
from heliotel.llm.sanitising import sanitised
from heliotel.llm.texts import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts and updates their length."""
    return sanitised(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: blocks of text with their shard, source and documents."""
    return mixed_blocks(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in a folder of tables.

    Null and empty texts go with the first stage.  Rows that repeat a doc_id are one document: they stay or go together.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
