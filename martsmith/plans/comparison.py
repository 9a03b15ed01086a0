"""Compare two builds table by table, as a check before one replaces the other.

Tables are compared as multisets of whole rows: NULL equals NULL, text is compared exactly,
and each copy of a row pairs with one copy on the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.sinks.tables import write_table
from martsmith.sources.tables import read_model

DIFFERENCES = "build_differences"


def unpaired_rows(left: DataFrame, right: DataFrame, sides: tuple[str, str]) -> DataFrame:
    """Distinct rows with more copies on one side: ``side``, ``copies`` (how many more) and
    the row as JSON. Both frames must have the same columns."""
    columns = left.columns
    signed = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    surplus = signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return surplus.select(
        F.when(F.col("_n") > 0, sides[0]).otherwise(sides[1]).alias("side"),
        F.abs("_n").alias("copies"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def compare_builds(
    spark: SparkSession, development: str, production: str, relations: tuple[str, ...], database: str
) -> DataFrame:
    """One row per relation: pairs of equal rows, and rows found in one build only.

    The rows without a partner are stored as ``build_differences`` in ``database``; both
    builds are only read.
    """
    sides = ("development", "production")
    differences, totals = [], []
    for name in relations:
        left, right = read_model(spark, name, development), read_model(spark, name, production)
        differences.append(unpaired_rows(left, right, sides).select(F.lit(name).alias("relation"), "*"))
        totals.append(left.agg(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("rows")))
    stored = spark.table(write_table(reduce(DataFrame.unionByName, differences), DIFFERENCES, database))
    only = stored.groupBy("relation").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("copies"))).alias(f"only_{side}") for side in sides]
    )
    only_development, only_production = (F.coalesce(f"only_{side}", F.lit(0)).cast("bigint") for side in sides)
    return reduce(DataFrame.unionByName, totals).join(only, "relation", "left").select(
        "relation",
        (F.col("rows") - only_development).alias("equal_rows"),
        only_development.alias("only_development"),
        only_production.alias("only_production"),
    )
