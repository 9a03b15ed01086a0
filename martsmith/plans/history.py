"""The history of every customer: one row per version, with the period it was valid in.

A version is a distinct (customer key, time of change). It is valid from that time until the
customer's next version, and the latest one has no end. The history depends only on the set
of versions taken in, not on how they were spread over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators import staging
from martsmith.sinks.tables import relation_kind, write_table
from martsmith.sources.tables import SOURCE_TABLES

HISTORY = "customer_history"
VERSION_COLUMNS = ("customer_name", "nation_key", "market_segment", "account_balance")


def customer_versions(customers: DataFrame) -> DataFrame:
    """Source customer rows as versions: the staged columns and ``valid_from``."""
    source = SOURCE_TABLES["src_customers"]
    typed = customers.selectExpr(*source.cast_expressions(), source.arrival)
    return typed.selectExpr(*staging.STG_CUSTOMERS.expressions, f"{source.arrival} AS valid_from")


def with_periods(versions: DataFrame) -> DataFrame:
    """The history of the given versions, repeats counted once.

    Should two rows of one key and time differ, the greater one stays, whatever the order.
    """
    one_each = versions.groupBy("customer_key", "valid_from").agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_key").orderBy("valid_from"))
    return one_each.select("customer_key", "version.*", "valid_from", following.alias("valid_to"))


def take_in_customers(spark: SparkSession, customers: DataFrame, database: str) -> DataFrame:
    """Add the versions of ``customers`` to the stored history and adjust the periods.

    Versions already stored stay, also those of customers absent from this run; repeating a
    run changes nothing. Returns the stored history.
    """
    versions = customer_versions(customers)
    if relation_kind(spark, database, HISTORY) is not None:
        stored = spark.table(f"`{database}`.`{HISTORY}`")
        versions = versions.unionByName(stored.drop("valid_to"))
    return spark.table(write_table(with_periods(versions), HISTORY, database))


def sales_by_segment(order_totals: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly sales by the segment that the customer belonged to on the order's date.

    The version that counts is the latest one from on or before that date, or else the
    customer's first. Orders of one customer and date are summed before the join, so a busy
    customer is at most one row per day there.
    """
    days = order_totals.groupBy("customer_key", "order_month", "order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("net_sales_amount").alias("net_sales_amount")
    )
    first = F.min("valid_from").over(Window.partitionBy("customer_key"))
    periods = history.select(
        F.col("customer_key").alias("_customer"),
        "market_segment",
        F.when(F.col("valid_from") > first, F.to_date("valid_from")).alias("_from"),
        F.to_date("valid_to").alias("_to"),
    )
    valid = (
        (F.col("customer_key") == F.col("_customer"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col("order_date")))
        & (F.col("_to").isNull() | (F.col("order_date") < F.col("_to")))
    )
    return (
        days.join(periods, valid, "left")
        .groupBy("market_segment", "order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_key").alias("customer_count"),
            F.sum("net_sales_amount").cast("decimal(38,4)").alias("net_sales_amount"),
        )
    )
