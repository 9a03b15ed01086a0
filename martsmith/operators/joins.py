"""Joins of the sales mart.

All are plain equi-joins: Spark broadcasts a side only where its size in bytes allows it,
and adaptive execution splits partitions that one key makes too large. Joins that feed an
aggregation see rows that are already summed per key, so no key stays heavy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_orders_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join of staged orders to staged lines on ``order_key``, one-to-many.

    One row per (order row, line row) pair of equal non-NULL key; orders without lines
    and lines without an order drop out. One standing order may hold a tenth of all
    lines. Nothing downstream depends on this join's partitioning, so adaptive
    execution's skew-join handling (``spark.sql.adaptive.skewJoin.enabled``) splits that
    order's partition at run time, at no upfront cost; the models never need the pairs
    themselves and sum lines per order before joining (``plans.models.order_grain``).
    """
    pairs = lines.select("order_key", "line_number", "quantity", "net_amount").join(
        orders.select("order_key", "customer_key", "order_status"), "order_key", "inner"
    )
    return pairs.select(
        "order_key", "customer_key", "order_status", "line_number", "quantity", "net_amount"
    )


def join_customer_nation(customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Left lookup of each staged customer's nation (a NULL or unknown key gives NULLs)."""
    return customers.join(nations.select("nation_key", "nation_name", "region_key"), "nation_key", "left")


def join_nation_region(customer_nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Left lookup of the region, chained on the nullable ``region_key``."""
    return customer_nations.join(regions.select("region_key", "region_name"), "region_key", "left")


def join_order_customer(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of order totals to the customer dimension on ``customer_key``.

    Orders whose customer is NULL or unknown stay, with NULL customer columns; a
    customer key present twice in the dimension gives two rows. Nothing reuses the
    join's partitioning, so adaptive execution can split the partitions of customers
    with a large share of the orders.
    """
    return order_totals.join(customers, "customer_key", "left")
