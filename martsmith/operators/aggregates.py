"""Aggregations of the sales mart.

All of them are built-in aggregate functions, so Spark computes partial aggregates on
each partition before the shuffle (map-side combine) and hot keys collapse to one row
per task before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.scalar import safe_divide

# The order grain: one output row per distinct combination, NULLs grouping together.
ORDER_GRAIN = ("order_key", "customer_key", "order_date", "order_month", "order_status")
REGION_MONTH = ("region_name", "order_month")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per non-NULL ``order_key`` of the staged lines: rows, non-NULL line numbers,
    and the sums of quantity and net amount (NULL when every value is NULL).

    Lines with a NULL key are left out; they could never join an order.
    """
    return (
        lines.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.count("line_number").alias("line_item_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("net_amount").alias("net_sales_amount"),
        )
    )


def group_order_grain(joined: DataFrame) -> DataFrame:
    """Group pre-aggregated order/line rows (see ``line_totals``) to the order grain.

    Each order row carries the totals of all its lines, so summing over the order rows
    of a group counts every (order row, line row) pair once: a repeated order row
    doubles its counts and sums, exactly as grouping the pairs would.
    """
    return joined.groupBy(*ORDER_GRAIN).agg(
        F.sum("line_rows").cast("bigint").alias("joined_rows"),
        F.sum("line_item_count").cast("bigint").alias("line_item_count"),
        F.sum("total_quantity").cast("decimal(22,2)").alias("total_quantity"),
        F.sum("net_sales_amount").cast("decimal(36,4)").alias("net_sales_amount"),
    )


def customer_months(order_totals: DataFrame) -> DataFrame:
    """Orders, quantity and net sales per customer and month.

    Summing before the customer's region is looked up leaves one row per month of even the
    busiest customer, and one for all orders without a customer.
    """
    return order_totals.groupBy("customer_key", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_quantity").cast("decimal(32,2)").alias("total_quantity"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    )


def region_month_groups(months: DataFrame) -> DataFrame:
    """Distinct (region, month) pairs; NULL region is a group."""
    return months.select(*REGION_MONTH).distinct()


def _orders() -> Column:
    return F.sum("order_count").alias("order_count")


def _sums() -> list[Column]:
    return [
        F.sum("total_quantity").cast("decimal(32,2)").alias("total_quantity"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    ]


def order_count(months: DataFrame) -> DataFrame:
    """Number of order fact rows per region and month."""
    return months.groupBy(*REGION_MONTH).agg(_orders())


def distinct_customers(months: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL customer keys per region and month."""
    return months.groupBy(*REGION_MONTH).agg(F.count_distinct("customer_key").alias("customer_count"))


def sales_sums(months: DataFrame) -> DataFrame:
    """Exact decimal sums of quantity and net sales per region and month."""
    return months.groupBy(*REGION_MONTH).agg(*_sums())


# Log2 of the keys that a customer sketch holds: it is exact up to 16,384 customers and
# within about 2% (two standard errors) beyond.
SKETCH_SIZE = 14


def sales_by_region(months: DataFrame, approximate_customers: bool = False) -> DataFrame:
    """Monthly sales by customer region.

    ``months`` holds sums per customer, region and month (``customer_months`` with the
    customer's ``region_name``), or single orders with an ``order_count`` of 1.

    ``order_count`` counts every order fact row; ``customer_count`` counts distinct non-NULL
    customers (not additive over months); the sums are exact decimals; and
    ``avg_order_value`` divides the net sales, as a double, by ``order_count`` -- rows
    whose amount is NULL count in the divisor.

    With ``approximate_customers`` every group's customers are counted by a theta sketch,
    which needs one shuffle where the exact count takes two.
    """
    customers = F.count_distinct("customer_key")
    if approximate_customers:
        customers = F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", SKETCH_SIZE))
    sums = months.groupBy(*REGION_MONTH).agg(_orders(), customers.cast("bigint").alias("customer_count"), *_sums())
    return sums.withColumn(
        "avg_order_value", safe_divide(F.col("net_sales_amount").cast("double"), F.col("order_count"))
    )
