"""The star schema: order totals, customer dimension, order fact and regional mart.

Each model is a pure function from DataFrames to a DataFrame; nothing is read or
written here. ``StagedInputs`` gathers the five staging projections of one source set
so that a job can compose the models lazily and let Catalyst plan them as one query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import aggregates, joins, staging
from martsmith.sources.tables import SourceSet, read_source

ORDERS_WITH_ITEMS_COLUMNS = (
    "order_key",
    "customer_key",
    "order_date",
    "order_month",
    "order_status",
    "line_item_count",
    "total_quantity",
    "net_sales_amount",
)

DIM_CUSTOMERS_COLUMNS = (
    "customer_key",
    "customer_name",
    "market_segment",
    "account_balance",
    "nation_name",
    "region_name",
)

FCT_ORDERS_COLUMNS = (
    "order_key",
    "customer_key",
    "customer_name",
    "region_name",
    "nation_name",
    "order_date",
    "order_month",
    "order_status",
    "line_item_count",
    "total_quantity",
    "net_sales_amount",
)

MART_COLUMNS = (
    "region_name",
    "order_month",
    "order_count",
    "customer_count",
    "total_quantity",
    "net_sales_amount",
    "avg_order_value",
)


def order_grain(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders joined to their lines and grouped to the order grain, with the number of
    joined rows. Lines are summed per order before the join, so the shuffle moves at
    most one partial row per order and task, however many lines an order has."""
    totals = aggregates.line_totals(lines)
    joined = orders.select(*aggregates.ORDER_GRAIN).join(totals, "order_key", "inner")
    return aggregates.group_order_grain(joined)


def orders_with_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order totals: line count, total quantity and net sales per order-grain group.

    Orders without lines and lines without an order give nothing. Nothing is
    deduplicated: a repeated order row doubles that order's counts and sums; a re-sent
    order row with another status forms its own row with all the order's lines.
    """
    return order_grain(orders, lines).select(*ORDERS_WITH_ITEMS_COLUMNS)


def geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each nation with its name and its region's name (NULL for a NULL or unknown
    region key): the lookup the customer dimension needs, resolved once."""
    return (
        nations.select("nation_key", "nation_name", "region_key")
        .join(regions.select("region_key", "region_name"), "region_key", "left")
        .select("nation_key", "nation_name", "region_name")
    )


def dim_customers(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each staged customer with its nation and region names (NULL when unknown).

    The two chained left lookups (customer to nation, nation to region) are applied as
    one: nations are joined to regions first. Left joins associate this way, so rows and
    multiplicities are unchanged.
    """
    return customers.join(geography(nations, regions), "nation_key", "left").select(*DIM_CUSTOMERS_COLUMNS)


def fct_orders(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Order totals with the customer's name, nation and region."""
    return joins.join_order_customer(order_totals, customers).select(*FCT_ORDERS_COLUMNS)


def fct_orders_from_buckets(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """The order fact from a dimension stored bucketed by customer key: a merge join moves only
    the order totals, to where the buckets are."""
    return fct_orders(order_totals, customers.hint("merge"))


def regional_months(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Sums per customer and month with the customer's region (NULL when unknown)."""
    months = aggregates.customer_months(order_totals)
    return joins.join_order_customer(months, customers.select("customer_key", "region_name"))


def mart_sales_by_region(fct: DataFrame, approximate_customers: bool = False) -> DataFrame:
    """Monthly sales by customer region from a stored order fact."""
    orders = fct.withColumn("order_count", F.lit(1))
    return aggregates.sales_by_region(orders, approximate_customers).select(*MART_COLUMNS)


@dataclass
class StagedInputs:
    """The five staging projections of one source set, as lazy DataFrames."""

    customers: DataFrame
    orders: DataFrame
    lineitems: DataFrame
    nations: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, sources: SourceSet) -> "StagedInputs":
        return cls(
            customers=staging.stage_customers(read_source(spark, sources, "src_customers")),
            orders=staging.stage_orders(read_source(spark, sources, "src_orders")),
            lineitems=staging.stage_lineitems(read_source(spark, sources, "src_lineitems")),
            nations=staging.stage_nations(read_source(spark, sources, "src_nations")),
            regions=staging.stage_regions(read_source(spark, sources, "src_regions")),
        )

    def orders_with_items(self) -> DataFrame:
        return orders_with_items(self.orders, self.lineitems)

    def dim_customers(self) -> DataFrame:
        return dim_customers(self.customers, self.nations, self.regions)

    def fct_orders(self) -> DataFrame:
        return fct_orders(self.orders_with_items(), self.dim_customers())

    def regional_months(self) -> DataFrame:
        return regional_months(self.orders_with_items(), self.dim_customers())

    def mart_sales_by_region(self, approximate_customers: bool = False) -> DataFrame:
        """The regional mart straight from the sources, without the order fact."""
        mart = aggregates.sales_by_region(self.regional_months(), approximate_customers)
        return mart.select(*MART_COLUMNS)
