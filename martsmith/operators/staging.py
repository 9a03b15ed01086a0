"""Staging projections: rename source columns and derive the order month and the
net amount of each line.

Each projection is kept as a list of SQL expressions over the declared-type source
columns, so that the same text serves ``DataFrame.selectExpr`` and the definition of
a persistent view. Staging keeps every row: nothing is trimmed, deduplicated or
filtered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martsmith.sources.tables import ADDRESS_COLUMNS, SOURCE_TABLES


@dataclass(frozen=True)
class StagingModel:
    """A staging view: its stored name, the source it reads and its projection."""

    name: str
    source: str
    expressions: tuple[str, ...]

    def apply(self, typed_source: DataFrame) -> DataFrame:
        """Project a declared-type source frame (see ``cast_source``)."""
        return typed_source.selectExpr(*self.expressions)

    def view_sql(self, relation: str) -> str:
        """``SELECT`` text of the view over a source relation named in SQL."""
        casts = ", ".join(SOURCE_TABLES[self.source].cast_expressions())
        return f"SELECT {', '.join(self.expressions)} FROM (SELECT {casts} FROM {relation}) AS src"

    @property
    def columns(self) -> list[str]:
        return [e.rsplit(" AS ", 1)[1] for e in self.expressions]


STG_CUSTOMERS = StagingModel(
    "stg_tpch__customers",
    "src_customers",
    (
        "c_custkey AS customer_key",
        "c_name AS customer_name",
        "c_nationkey AS nation_key",
        "c_mktsegment AS market_segment",
        "c_acctbal AS account_balance",
    ),
)

# order_month is the first day of the order date's month (trunc to 'MM' keeps a date).
STG_ORDERS = StagingModel(
    "stg_tpch__orders",
    "src_orders",
    (
        "o_orderkey AS order_key",
        "o_custkey AS customer_key",
        "o_orderstatus AS order_status",
        "o_totalprice AS total_price",
        "o_orderdate AS order_date",
        "trunc(o_orderdate, 'MM') AS order_month",
        "o_orderpriority AS order_priority",
    ),
)

# net_amount is the exact price after discount, decimal(26,4); tax is not applied.
STG_LINEITEMS = StagingModel(
    "stg_tpch__lineitems",
    "src_lineitems",
    (
        "l_orderkey AS order_key",
        "l_linenumber AS line_number",
        "l_quantity AS quantity",
        "l_extendedprice AS extended_price",
        "l_discount AS discount",
        "l_tax AS tax",
        "l_extendedprice * (1 - l_discount) AS net_amount",
        "l_returnflag AS return_flag",
        "l_shipdate AS ship_date",
    ),
)

STG_NATIONS = StagingModel(
    "stg_tpch__nations",
    "src_nations",
    ("n_nationkey AS nation_key", "n_name AS nation_name", "n_regionkey AS region_key"),
)

STG_REGIONS = StagingModel(
    "stg_tpch__regions",
    "src_regions",
    ("r_regionkey AS region_key", "r_name AS region_name"),
)

STAGING_MODELS: dict[str, StagingModel] = {
    m.name: m for m in (STG_CUSTOMERS, STG_ORDERS, STG_LINEITEMS, STG_NATIONS, STG_REGIONS)
}


def stage_customers(customers: DataFrame) -> DataFrame:
    return STG_CUSTOMERS.apply(customers)


def stage_orders(orders: DataFrame) -> DataFrame:
    return STG_ORDERS.apply(orders)


def stage_lineitems(lineitems: DataFrame) -> DataFrame:
    return STG_LINEITEMS.apply(lineitems)


def stage_nations(nations: DataFrame) -> DataFrame:
    return STG_NATIONS.apply(nations)


def stage_regions(regions: DataFrame) -> DataFrame:
    return STG_REGIONS.apply(regions)


def address_table(raw_address: DataFrame) -> DataFrame:
    """The published address model: the seed's eight columns, values unchanged."""
    return raw_address.select(*ADDRESS_COLUMNS)
