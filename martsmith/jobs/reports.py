"""Jobs for the reports over the sales mart and its governance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.jobs.masking import MASKED_COPY_SINK_SQL, tagged_address
from martsmith.jobs.models import STAR_SCHEMA_SQL
from martsmith.operators import masking
from martsmith.plans import reports
from martsmith.plans.models import StagedInputs
from martsmith.sources.tables import SourceSet

# What somebody might know about a person of the address table.
KNOWN_COLUMNS = ("country", "zip", "prefecture", "city", "address", "tel", "fax")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting month order again later, and what they spend."""
    return reports.customer_retention(StagedInputs.read(spark, SourceSet(root=source_dir)).orders_with_items())


CUSTOMER_RETENTION_SQL = STAR_SCHEMA_SQL + """,
placed AS (
  SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
  FROM int_orders_with_items WHERE customer_key IS NOT NULL)
SELECT cohort_month, CAST(datediff('month', cohort_month, order_month) AS int) AS months_later,
       count(DISTINCT customer_key) AS customers,
       count(DISTINCT customer_key) / (
         SELECT count(DISTINCT customer_key) FROM placed o WHERE o.cohort_month = p.cohort_month) AS retained_share,
       count(*) AS order_count, sum(net_sales_amount) AS net_sales_amount
FROM placed p GROUP BY cohort_month, order_month
"""


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's sales by region changed as late and re-sent rows arrived."""
    sources = SourceSet(root=source_dir)
    return reports.sales_restatements(
        sources.scan(spark, "src_orders"),
        sources.scan(spark, "src_lineitems"),
        StagedInputs.read(spark, sources).dim_customers(),
    )


# The regional mart from the rows known by the end of each month, compared month by month.
SALES_RESTATEMENTS_SQL = STAR_SCHEMA_SQL + """,
months AS (
  SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS date) AS known_month
  FROM (SELECT o_loaded_at AS loaded_at FROM src_orders UNION ALL SELECT l_loaded_at FROM src_lineitems)),
totals AS (
  SELECT known_month, o_orderkey, o_custkey AS customer_key, CAST(o_orderdate AS date) AS order_date, o_orderstatus,
         sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(12,2)))) AS amount
  FROM months
  JOIN src_orders ON o_loaded_at < known_month + INTERVAL 1 MONTH
  JOIN src_lineitems ON l_orderkey = o_orderkey AND l_loaded_at < known_month + INTERVAL 1 MONTH
  GROUP BY ALL),
figures AS (
  SELECT region_name, CAST(date_trunc('month', order_date) AS date) AS order_month, known_month,
         count(*) AS order_count, count(DISTINCT customer_key) AS customer_count, sum(amount) AS net_sales_amount
  FROM totals LEFT JOIN dim_customers USING (customer_key) GROUP BY ALL),
compared AS (
  SELECT *, lag(order_count) OVER w AS orders, lag(customer_count) OVER w AS customers, lag(net_sales_amount) OVER w AS amount
  FROM figures WINDOW w AS (PARTITION BY region_name, order_month ORDER BY known_month))
SELECT region_name, order_month, known_month, order_count, customer_count, net_sales_amount,
       coalesce(net_sales_amount, 0) - coalesce(amount, 0) AS net_sales_change
FROM compared
WHERE (order_count, customer_count, net_sales_amount) IS DISTINCT FROM (orders, customers, amount)
"""


def reidentification_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people each clearance role could still recognise in the masked address table."""
    grants = SourceSet(root=source_dir).raw(spark, "role_grants")
    held = masking.roles_held_by(grants, masking.CLEARANCE_ROLES)
    address = tagged_address(spark, source_dir)
    masked = {role: masking.apply_masks(address, held[role]) for role in masking.CLEARANCE_ROLES}
    return reports.reidentification_risk(masked, KNOWN_COLUMNS, "account_id")


_KNOWN = ", ".join(KNOWN_COLUMNS)
REIDENTIFICATION_RISK_SQL = f"""
WITH shared AS (
  SELECT reader_role, concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in KNOWN_COLUMNS)})
         AS known_columns, count(DISTINCT account_id) AS people, min(account_id) AS someone
  FROM ({MASKED_COPY_SINK_SQL}) GROUP BY reader_role, CUBE ({_KNOWN}))
SELECT reader_role, known_columns, count(*) AS combinations,
       count(DISTINCT CASE WHEN people = 1 THEN someone END) AS singled_out, min(people) AS smallest_group
FROM shared WHERE known_columns <> '' GROUP BY reader_role, known_columns
"""
