"""The operators applied to a folder of corpus tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (
    bpe,
    exact_dedup,
    html_text,
    language,
    mixing,
    near_dup,
    neighbours,
    periodic,
    personal_data,
    quality,
    repeats,
    sharding,
    whitening,
)

#: Least score of a good document.
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spreads all documents over 16 shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes the sources of all documents by weight 5, 2, 1 and orders them for training."""
    return mixing.mix(_table(spark, folder, "documents")).drop("file", "row").withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Names, for every document, the row that stays among those with an equal text."""
    return exact_dedup.find_copies(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's byte-level BPE encoding."""
    return bpe.encode_texts(_table(spark, folder, "documents"), byte_ranks())


def byte_ranks() -> str:
    """The ranked vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; scores from 0.3 on count as good."""
    documents = _table(spark, folder, "documents")
    field = quality.fit_on(documents, _table(spark, folder, "labels"))
    scored = quality.score_texts(documents.select("doc_id", "text"), field)
    return scored.select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and web page."""
    return language.identify(_table(spark, folder, "documents"), _table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document: five-word shingles, similarity 0.8."""
    found = near_dup.link_documents(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "links", "kept")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur twice."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 principal components, each of unit variance."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    # A deviation too large for a long is null; the operator itself returns it as a decimal.
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs, the most repetitive one and checksums, for every document."""
    found = periodic.collapse_runs(documents)
    run = found.schema["runs"].dataType.elementType.simpleString()
    # Of equally repetitive runs the first stays; products compare the ratios exactly.
    more = lambda best, own: best.isNull() | (own["length"] * best["period"] > best["length"] * own["period"])
    strongest = F.reduce("runs", F.lit(None).cast(run), lambda best, own: F.when(more(best, own), own).otherwise(best))
    line = lambda own: F.concat(F.concat_ws(",", own["start"], own["length"], own["period"]), F.lit("\n"))
    return found.withColumn("best", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    documents = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_on(documents))
    number = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select(
        "doc_id", *map(number, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
