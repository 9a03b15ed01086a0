"""The stages of a corpus pipeline: functions of (spark, docs, sf_dir).

``docs`` has the columns of ``documents``, ``sf_dir`` is the folder of corpus tables. All
but ``encode`` return the columns of ``docs`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import bpe, exact_dedup, mixing, near_dup, quality
from martsmith.llm.jobs import GOOD_FROM, byte_ranks


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is below that of good ones."""
    field = quality.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("doc"))
    scored = quality.score_texts(rows.withColumn("text", F.col("doc.text")), field)
    return scored.where(F.col("score") >= GOOD_FROM).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents whose texts are equal apart from white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by similar word shingles."""
    return near_dup.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    return mixing.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a checksum of the text they decode to."""
    return bpe.encode_texts(docs, byte_ranks(), with_ids=True)
