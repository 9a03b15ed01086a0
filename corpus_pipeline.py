"""From raw documents to token ids: each stage reads what the one before it kept.

A stage is a function of (spark, docs, sf_dir), where ``docs`` has the columns of
``documents`` and ``sf_dir`` is the folder of corpus tables. All stages but the last
return those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.llm import stages
from martsmith.llm.store import stored

STAGES = [
    ("quality", stages.keep_good_documents),
    ("exact copies", stages.drop_exact_copies),
    ("near copies", stages.drop_near_copies),
    ("mix", stages.mix_to_weights),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, storing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
