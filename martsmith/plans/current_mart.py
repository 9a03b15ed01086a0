"""Keeping the regional mart current without reading the facts of the months that changed.

A distinct customer count cannot be adjusted by adding up: whether a customer still counts
in a month depends on their other orders in it. So the orders and sums of every region, month and
customer are stored beside the fact, as a log of signed differences: a merge adds what the
changed orders sum to now and takes off what they summed to before. A customer counts in a group
as long as their orders there sum to more than zero.

Every step of a merge can be repeated. The differences are stored under the merge's number before
the fact changes, so a merge that stopped is rerun with the same number and the same rows, and
counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.docs import MODEL_DOCS
from martsmith.functions.scalar import safe_divide
from martsmith.operators.aggregates import REGION_MONTH
from martsmith.plans import incremental, models
from martsmith.sinks.tables import replace_partitions, write_table

MART = "mart_sales_by_region"
CUSTOMER_SALES = "customer_sales"
_ENTRY = (*REGION_MONTH, "customer_key")
#: Sums of an entry; the numbers of known quantities and amounts tell a zero sum from none.
_SUMS = {
    "orders": "bigint",
    "quantities": "bigint",
    "total_quantity": "decimal(32,2)",
    "amounts": "bigint",
    "net_sales_amount": "decimal(38,4)",
}


def _summed() -> list[Column]:
    return [F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()]


def customer_differences(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """What fact rows ``added`` and ``removed`` change per region, month and customer.

    Rows without a customer form an entry of their own in each group. Entries that end
    unchanged are left out.
    """

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        known = lambda column: F.when(F.col(column).isNotNull(), sign).otherwise(0)
        amount = lambda column: F.coalesce(F.col(column) if sign > 0 else -F.col(column), F.lit(0).cast("decimal(1,0)"))
        return rows.select(
            *_ENTRY,
            F.lit(sign).alias("orders"),
            known("total_quantity").alias("quantities"),
            amount("total_quantity").alias("total_quantity"),
            known("net_sales_amount").alias("amounts"),
            amount("net_sales_amount").alias("net_sales_amount"),
        )

    rows = signed(added, 1)
    if removed is not None:
        rows = rows.unionByName(signed(removed, -1))
    changed = " OR ".join(f"{name} != 0" for name in _SUMS)
    return rows.groupBy(*_ENTRY).agg(*_summed()).where(changed)


def sales_from_differences(differences: DataFrame) -> DataFrame:
    """The regional mart of the months whose differences are given in full."""
    entries = differences.groupBy(*_ENTRY).agg(*_summed()).where("orders > 0")
    groups = entries.groupBy(*REGION_MONTH).agg(F.count("customer_key").alias("customer_count"), *_summed())
    return (
        groups.withColumn("total_quantity", F.when(F.col("quantities") > 0, F.col("total_quantity")))
        .withColumn("net_sales_amount", F.when(F.col("amounts") > 0, F.col("net_sales_amount")))
        .withColumnRenamed("orders", "order_count")
        .withColumn("avg_order_value", safe_divide(F.col("net_sales_amount").cast("double"), F.col("order_count")))
        .select(*models.MART_COLUMNS)
    )


def _write_mart(mart: DataFrame, database: str) -> None:
    comment, docs = MODEL_DOCS[MART]
    write_table(mart, MART, database, comment=comment, column_docs=docs)


def _write_differences(differences: DataFrame, database: str) -> None:
    """Stores ``differences`` as the whole log, in month order so that files of other months are skipped."""
    whole = differences.withColumn("merge", F.lit(0).cast("bigint"))
    write_table(whole, CUSTOMER_SALES, database, partition_by=("merge",), cluster_by=("order_month",))


def start(spark: SparkSession, database: str) -> None:
    """Stores the customers' sums and the regional mart of the order fact stored in ``database``."""
    _write_differences(customer_differences(spark.table(f"`{database}`.`fct_orders`")), database)
    _write_mart(sales_from_differences(spark.table(f"`{database}`.`{CUSTOMER_SALES}`")), database)


def merge(
    spark: SparkSession,
    database: str,
    number: int,
    changed_keys: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
) -> list:
    """Merges changed orders into the fact, the customers' sums and the mart.

    ``number`` (from 1) names the merge; the frames are those of
    ``incremental.merge_changed_orders_by_month``. Of the fact, the changed orders' rows
    are looked up and their months rewritten; the mart is brought up to date from the customers' sums
    alone. Returns the months whose sales changed.
    """
    if number < 1:
        raise ValueError("merges are numbered from 1")
    keys = changed_keys.checkpoint()
    recomputed = incremental.recomputed_orders(keys, orders, lines, customers).checkpoint()
    return merge_recomputed(spark, database, number, keys, recomputed)


def merge_recomputed(spark: SparkSession, database: str, number: int, keys: DataFrame, recomputed: DataFrame) -> list:
    """``merge`` of the orders in ``keys`` with their new fact rows. Both frames are read several times."""
    log = f"`{database}`.`{CUSTOMER_SALES}`"
    own = F.col("merge") == number
    if spark.table(log).where(own).isEmpty():
        before = incremental.stored_orders(spark, database, keys)
        differences = customer_differences(recomputed, before).withColumn("merge", F.lit(number).cast("bigint"))
        replace_partitions(differences, CUSTOMER_SALES, database, "merge", [number], cluster_by=("order_month",))
    incremental.replace_orders_by_month(spark, database, keys, recomputed)

    changed = spark.table(log).where(own).select("order_month").distinct().collect()
    months = [row["order_month"] for row in changed]
    if months:
        touched = F.coalesce(incremental.in_months(months), F.lit(False))
        kept = spark.table(f"`{database}`.`{MART}`").where(~touched)
        current = sales_from_differences(spark.table(log).where(incremental.in_months(months)))
        _write_mart(kept.unionByName(current), database)
    return months


def fold(spark: SparkSession, database: str) -> None:
    """Sums the log of finished merges into one entry per region, month and customer.

    Run it now and then, between merges, so that the log stays near the size of its sums.
    """
    log = spark.table(f"`{database}`.`{CUSTOMER_SALES}`")
    _write_differences(log.groupBy(*_ENTRY).agg(*_summed()).where("orders > 0"), database)
