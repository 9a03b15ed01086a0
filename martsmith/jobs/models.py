"""Jobs for the staging projections, joins, aggregates and composed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.scalar import safe_divide
from martsmith.operators import aggregates, joins, staging
from martsmith.plans import history, models
from martsmith.plans.models import StagedInputs
from martsmith.sources.tables import SourceSet, read_source


def _staged(spark: SparkSession, source_dir: str) -> StagedInputs:
    return StagedInputs.read(spark, SourceSet(root=source_dir))


# The star schema stated in SQL over the raw source tables, as common table
# expressions; each query below selects from one of them.
STAR_SCHEMA_SQL = """
WITH
stg_customers AS (
  SELECT c_custkey AS customer_key, c_name AS customer_name, c_nationkey AS nation_key,
         c_mktsegment AS market_segment, CAST(c_acctbal AS DECIMAL(12,2)) AS account_balance
  FROM src_customers),
stg_orders AS (
  SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
         CAST(o_totalprice AS DECIMAL(12,2)) AS total_price, CAST(o_orderdate AS DATE) AS order_date,
         CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS order_month,
         o_orderpriority AS order_priority
  FROM src_orders),
stg_lineitems AS (
  SELECT l_orderkey AS order_key, l_linenumber AS line_number,
         CAST(l_quantity AS DECIMAL(12,2)) AS quantity,
         CAST(l_extendedprice AS DECIMAL(12,2)) AS extended_price,
         CAST(l_discount AS DECIMAL(12,2)) AS discount, CAST(l_tax AS DECIMAL(12,2)) AS tax,
         CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(12,2))) AS net_amount,
         l_returnflag AS return_flag, CAST(l_shipdate AS DATE) AS ship_date
  FROM src_lineitems),
stg_nations AS (
  SELECT n_nationkey AS nation_key, n_name AS nation_name, n_regionkey AS region_key FROM src_nations),
stg_regions AS (
  SELECT r_regionkey AS region_key, r_name AS region_name FROM src_regions),
joined_lines AS (
  SELECT o.order_key, o.customer_key, o.order_date, o.order_month, o.order_status,
         l.line_number, l.quantity, l.net_amount
  FROM stg_orders o JOIN stg_lineitems l ON o.order_key = l.order_key),
order_grain AS (
  SELECT order_key, customer_key, order_date, order_month, order_status,
         count(*) AS joined_rows, count(line_number) AS line_item_count,
         sum(quantity) AS total_quantity, sum(net_amount) AS net_sales_amount
  FROM joined_lines
  GROUP BY order_key, customer_key, order_date, order_month, order_status),
int_orders_with_items AS (
  SELECT order_key, customer_key, order_date, order_month, order_status,
         line_item_count, total_quantity, net_sales_amount
  FROM order_grain),
customer_nation AS (
  SELECT c.customer_key, c.nation_key, n.nation_name, n.region_key
  FROM stg_customers c LEFT JOIN stg_nations n ON c.nation_key = n.nation_key),
customer_region AS (
  SELECT cn.customer_key, cn.nation_name, cn.region_key, r.region_name
  FROM customer_nation cn LEFT JOIN stg_regions r ON cn.region_key = r.region_key),
dim_customers AS (
  SELECT c.customer_key, c.customer_name, c.market_segment, c.account_balance,
         n.nation_name, r.region_name
  FROM stg_customers c
  LEFT JOIN stg_nations n ON c.nation_key = n.nation_key
  LEFT JOIN stg_regions r ON n.region_key = r.region_key),
fct_orders AS (
  SELECT i.order_key, i.customer_key, d.customer_name, d.region_name, d.nation_name,
         i.order_date, i.order_month, i.order_status, i.line_item_count,
         i.total_quantity, i.net_sales_amount
  FROM int_orders_with_items i LEFT JOIN dim_customers d ON i.customer_key = d.customer_key),
mart_sales_by_region AS (
  SELECT region_name, order_month, count(*) AS order_count,
         count(DISTINCT customer_key) AS customer_count,
         sum(total_quantity) AS total_quantity, sum(net_sales_amount) AS net_sales_amount,
         CAST(sum(net_sales_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
  FROM fct_orders GROUP BY region_name, order_month)
"""


def _star(select: str) -> str:
    return STAR_SCHEMA_SQL + select


# -- source scan and staging ---------------------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line-item source with its declared types (exact decimals, calendar dates)."""
    return read_source(spark, SourceSet(root=source_dir), "src_lineitems")


SOURCE_SCAN_SQL = """
SELECT l_orderkey, l_linenumber, CAST(l_quantity AS DECIMAL(12,2)) AS l_quantity,
       CAST(l_extendedprice AS DECIMAL(12,2)) AS l_extendedprice,
       CAST(l_discount AS DECIMAL(12,2)) AS l_discount, CAST(l_tax AS DECIMAL(12,2)) AS l_tax,
       l_returnflag, CAST(l_shipdate AS DATE) AS l_shipdate
FROM src_lineitems
"""


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).orders


def stg_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).lineitems


def stg_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).nations


def stg_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).regions


STG_CUSTOMERS_SQL = _star("SELECT * FROM stg_customers")
STG_ORDERS_SQL = _star("SELECT * FROM stg_orders")
STG_LINEITEMS_SQL = _star("SELECT * FROM stg_lineitems")
STG_NATIONS_SQL = _star("SELECT * FROM stg_nations")
STG_REGIONS_SQL = _star("SELECT * FROM stg_regions")


# -- joins ---------------------------------------------------------------------------


def join_orders_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return joins.join_orders_lines(s.orders, s.lineitems)


JOIN_ORDERS_LINES_SQL = _star(
    "SELECT order_key, customer_key, order_status, line_number, quantity, net_amount FROM joined_lines"
)


def join_customer_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return joins.join_customer_nation(s.customers, s.nations).select(
        "customer_key", "nation_key", "nation_name", "region_key"
    )


JOIN_CUSTOMER_NATION_SQL = _star("SELECT * FROM customer_nation")


def join_nation_region(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    with_nation = joins.join_customer_nation(s.customers, s.nations)
    return joins.join_nation_region(with_nation, s.regions).select(
        "customer_key", "nation_name", "region_key", "region_name"
    )


JOIN_NATION_REGION_SQL = _star("SELECT * FROM customer_region")


def join_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    joined = joins.join_order_customer(s.orders_with_items(), s.dim_customers())
    return joined.select(
        "order_key", "order_status", "customer_key", "customer_name", "nation_name", "region_name"
    )


JOIN_ORDER_CUSTOMER_SQL = _star(
    "SELECT order_key, order_status, customer_key, customer_name, nation_name, region_name FROM fct_orders"
)


# -- aggregates ----------------------------------------------------------------------


def agg_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return models.order_grain(s.orders, s.lineitems).select(*aggregates.ORDER_GRAIN, "joined_rows")


AGG_ORDER_GRAIN_SQL = _star(
    "SELECT order_key, customer_key, order_date, order_month, order_status, joined_rows FROM order_grain"
)


def agg_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return models.order_grain(s.orders, s.lineitems).select(
        "order_key", "order_status", F.col("joined_rows").alias("line_rows"), "line_item_count"
    )


AGG_LINE_COUNT_SQL = _star(
    "SELECT order_key, order_status, joined_rows AS line_rows, line_item_count FROM order_grain"
)


def agg_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.region_month_groups(_staged(spark, source_dir).regional_months())


AGG_REGION_MONTH_SQL = _star("SELECT DISTINCT region_name, order_month FROM fct_orders")


def agg_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.order_count(_staged(spark, source_dir).regional_months())


AGG_ORDER_COUNT_SQL = _star("SELECT region_name, order_month, order_count FROM mart_sales_by_region")


def agg_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.distinct_customers(_staged(spark, source_dir).regional_months())


AGG_DISTINCT_CUSTOMERS_SQL = _star(
    "SELECT region_name, order_month, customer_count FROM mart_sales_by_region"
)


def agg_sales_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.sales_sums(_staged(spark, source_dir).regional_months())


AGG_SALES_SUMS_SQL = _star(
    "SELECT region_name, order_month, total_quantity, net_sales_amount FROM mart_sales_by_region"
)


# -- composed models -----------------------------------------------------------------


def int_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).orders_with_items()


INT_ORDERS_WITH_ITEMS_SQL = _star("SELECT * FROM int_orders_with_items")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).dim_customers()


DIM_CUSTOMERS_SQL = _star("SELECT * FROM dim_customers")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).fct_orders()


FCT_ORDERS_SQL = _star("SELECT * FROM fct_orders")


def mart_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales, orders and distinct customers by customer region."""
    return _staged(spark, source_dir).mart_sales_by_region()


MART_SALES_BY_REGION_SQL = _star("SELECT * FROM mart_sales_by_region")


def approx_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional mart with an estimated distinct customer count."""
    return _staged(spark, source_dir).mart_sales_by_region(approximate_customers=True)


# -- scalar functions ----------------------------------------------------------------


def fn_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).orders.select("order_key", "order_date", "order_month")


FN_MONTH_START_SQL = _star("SELECT order_key, order_date, order_month FROM stg_orders")


def fn_net_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).lineitems.select(
        "order_key", "line_number", "extended_price", "discount", "net_amount"
    )


FN_NET_AMOUNT_SQL = _star(
    "SELECT order_key, line_number, extended_price, discount, net_amount FROM stg_lineitems"
)


def fn_safe_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    totals = _staged(spark, source_dir).orders_with_items()
    return totals.select(
        "order_key",
        "order_status",
        "line_item_count",
        "net_sales_amount",
        safe_divide(F.col("net_sales_amount").cast("double"), F.col("line_item_count")).alias(
            "value_per_line"
        ),
    )


FN_SAFE_DIVIDE_SQL = _star(
    "SELECT order_key, order_status, line_item_count, net_sales_amount, "
    "CAST(net_sales_amount AS DOUBLE) / nullif(line_item_count, 0) AS value_per_line "
    "FROM int_orders_with_items"
)


def address_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published address model: the seed passed through unchanged."""
    raw = SourceSet(root=source_dir).raw(spark, "raw_address")
    return staging.address_table(raw)


ADDRESS_TABLE_SQL = (
    "SELECT account_id, country, zip, prefecture, city, address, tel, fax FROM raw_address"
)


def sales_by_segment_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by the market segment each customer belonged to when ordering."""
    customers = SourceSet(root=source_dir).scan(spark, "src_customers")
    versions = history.with_periods(history.customer_versions(customers))
    return history.sales_by_segment(_staged(spark, source_dir).orders_with_items(), versions)


SALES_BY_SEGMENT_AT_ORDER_SQL = _star(""",
versions AS (
  SELECT DISTINCT c_custkey, c_updated_at, c_mktsegment FROM src_customers),
segments AS (
  SELECT i.*, coalesce(
    (SELECT max_by(struct_pack(s := c_mktsegment), c_updated_at) FROM versions
     WHERE c_custkey = customer_key AND CAST(c_updated_at AS date) <= order_date),
    (SELECT min_by(struct_pack(s := c_mktsegment), c_updated_at) FROM versions
     WHERE c_custkey = customer_key)).s AS market_segment
  FROM int_orders_with_items i)
SELECT market_segment, order_month, count(*) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(net_sales_amount) AS net_sales_amount
FROM segments GROUP BY market_segment, order_month
""")
