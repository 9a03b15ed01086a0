"""Jobs for the data-quality checks: the declared ones, the suite, and the rules the
model descriptions state but no check declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.jobs.models import STAR_SCHEMA_SQL
from martsmith.operators import checks
from martsmith.plans import models, refresh
from martsmith.plans.models import StagedInputs
from martsmith.sinks.tables import new_namespace
from martsmith.sources.tables import SourceSet, register_sources


def _staged(spark: SparkSession, source_dir: str) -> StagedInputs:
    return StagedInputs.read(spark, SourceSet(root=source_dir))


def suite_models(staged: StagedInputs) -> dict[str, DataFrame]:
    """The nine checked models of one source set.

    The order totals and the order fact feed several models and checks, so each is
    computed once and checkpointed to the session's checkpoint folder; the checks then
    read the stored rows instead of recomputing the joins. Of the fact, only the columns
    that the checks and the regional mart read are kept.
    """
    totals = staged.orders_with_items().checkpoint()
    dim = staged.dim_customers()
    fct = models.fct_orders(totals, dim).select(
        "order_key", "customer_key", "region_name", "order_month", "total_quantity", "net_sales_amount"
    )
    fct = fct.checkpoint()
    return {
        "stg_tpch__customers": staged.customers,
        "stg_tpch__orders": staged.orders,
        "stg_tpch__lineitems": staged.lineitems,
        "stg_tpch__nations": staged.nations,
        "stg_tpch__regions": staged.regions,
        "int_orders_with_items": totals,
        "dim_customers": dim,
        "fct_orders": fct,
        "mart_sales_by_region": models.mart_sales_by_region(fct),
    }


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with no customer key."""
    orders = _staged(spark, source_dir).orders
    return checks.null_rows(orders, "customer_key").select("order_key", "order_status", "order_date")


CHECK_NOT_NULL_SQL = STAR_SCHEMA_SQL + (
    "SELECT order_key, order_status, order_date FROM stg_orders WHERE customer_key IS NULL"
)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys held by more than one staged order row."""
    return checks.duplicate_keys(_staged(spark, source_dir).orders, "order_key")


CHECK_UNIQUE_SQL = STAR_SCHEMA_SQL + (
    "SELECT order_key, count(*) AS occurrences FROM stg_orders WHERE order_key IS NOT NULL "
    "GROUP BY order_key HAVING count(*) > 1"
)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items whose order key matches no staged order."""
    s = _staged(spark, source_dir)
    return checks.orphan_rows(s.lineitems, "order_key", s.orders, "order_key").select(
        "order_key", "line_number", "quantity"
    )


CHECK_RELATIONSHIPS_SQL = STAR_SCHEMA_SQL + (
    "SELECT l.order_key, l.line_number, l.quantity FROM stg_lineitems l "
    "WHERE l.order_key IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_key = l.order_key)"
)


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22 declared checks over the models built from the whole input."""
    return checks.run_checks(suite_models(_staged(spark, source_dir)))


def _suite_sql() -> str:
    parts = []
    tables = {
        "stg_tpch__customers": "stg_customers",
        "stg_tpch__orders": "stg_orders",
        "stg_tpch__lineitems": "stg_lineitems",
        "stg_tpch__nations": "stg_nations",
        "stg_tpch__regions": "stg_regions",
    }
    for c in checks.DECLARED_CHECKS:
        rel = tables.get(c.model, c.model)
        head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.name}' AS check_name, "
        if c.name == checks.NOT_NULL:
            body = f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {rel}"
        elif c.name == checks.UNIQUE:
            body = (
                f"count(*) AS failures FROM (SELECT {c.column} FROM {rel} WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING count(*) > 1)"
            )
        else:
            prel = tables.get(c.parent[0], c.parent[0])
            body = (
                f"count(*) AS failures FROM {rel} ch WHERE ch.{c.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {prel} p WHERE p.{c.parent[1]} = ch.{c.column})"
            )
        parts.append(head + body)
    union = " UNION ALL ".join(f"({p})" for p in parts)
    return STAR_SCHEMA_SQL + (
        f"SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM ({union})"
    )


# The 22 declared checks as one SQL statement: one row per check.
CHECK_SUITE_SQL = _suite_sql()


def check_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22 declared checks run against a stored build: the staging views and mart
    tables are built into a fresh namespace first, and the checks read them back."""
    sources = register_sources(spark, source_dir, new_namespace(spark, "sources"))
    database = new_namespace(spark, "checked")
    refresh.refresh(
        spark,
        refresh.BuildInputs(sources=sources),
        database,
        only=(*refresh.VIEWS, "dim_customers", "fct_orders", "mart_sales_by_region"),
    )
    return checks.run_checks(refresh.stored_models(spark, database))


# -- described but undeclared rules --------------------------------------------------


def check_line_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order_key, line_number) pairs held by more than one line row."""
    return checks.duplicate_keys(_staged(spark, source_dir).lineitems, "order_key", "line_number")


CHECK_LINE_KEY_UNIQUE_SQL = STAR_SCHEMA_SQL + (
    "SELECT order_key, line_number, count(*) AS occurrences FROM stg_lineitems "
    "WHERE order_key IS NOT NULL AND line_number IS NOT NULL "
    "GROUP BY order_key, line_number HAVING count(*) > 1"
)


def check_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line rows whose discount or tax lies outside 0..1 (bounds allowed)."""
    lines = _staged(spark, source_dir).lineitems
    return checks.out_of_range(lines, {"discount": (0, 1), "tax": (0, 1)}).select(
        "order_key", "line_number", "discount", "tax"
    )


CHECK_VALUE_RANGE_SQL = STAR_SCHEMA_SQL + (
    "SELECT order_key, line_number, discount, tax FROM stg_lineitems "
    "WHERE coalesce(discount < 0 OR discount > 1 OR tax < 0 OR tax > 1, false)"
)

# The code lists the model descriptions state for order status and return flag.
ORDER_STATUS_CODES = ("F", "O", "P")
RETURN_FLAG_CODES = ("R", "A", "N")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct codes outside their list, per model and column, with occurrences."""
    s = _staged(spark, source_dir)
    parts = [
        checks.unaccepted_values(df, column, codes).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        for model, df, column, codes in (
            ("stg_tpch__orders", s.orders, "order_status", ORDER_STATUS_CODES),
            ("stg_tpch__lineitems", s.lineitems, "return_flag", RETURN_FLAG_CODES),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_ACCEPTED_VALUES_SQL = STAR_SCHEMA_SQL + (
    "SELECT 'stg_tpch__orders' AS model, 'order_status' AS column_name, order_status AS value, "
    "count(*) AS occurrences FROM stg_orders "
    "WHERE order_status IS NOT NULL AND order_status NOT IN ('F', 'O', 'P') GROUP BY order_status "
    "UNION ALL "
    "SELECT 'stg_tpch__lineitems', 'return_flag', return_flag, count(*) FROM stg_lineitems "
    "WHERE return_flag IS NOT NULL AND return_flag NOT IN ('R', 'A', 'N') GROUP BY return_flag"
)


def check_dimension_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer nation keys without a nation and nation region keys without a region."""
    s = _staged(spark, source_dir)
    parts = [
        checks.orphan_keys(child, column, parent, field).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("missing_key"),
            "failures",
        )
        for model, child, column, parent, field in (
            ("stg_tpch__customers", s.customers, "nation_key", s.nations, "nation_key"),
            ("stg_tpch__nations", s.nations, "region_key", s.regions, "region_key"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_DIMENSION_REFERENCES_SQL = STAR_SCHEMA_SQL + (
    "SELECT 'stg_tpch__customers' AS model, 'nation_key' AS column_name, "
    "CAST(c.nation_key AS BIGINT) AS missing_key, count(*) AS failures FROM stg_customers c "
    "WHERE c.nation_key IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM stg_nations n WHERE n.nation_key = c.nation_key) GROUP BY c.nation_key "
    "UNION ALL "
    "SELECT 'stg_tpch__nations', 'region_key', CAST(n.region_key AS BIGINT), count(*) "
    "FROM stg_nations n WHERE n.region_key IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM stg_regions r WHERE r.region_key = n.region_key) GROUP BY n.region_key"
)


def check_total_price_reconciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order prices that differ from the sum of their lines with discount and tax.

    Lines are summed per order before the join (one partial row per order and task).
    A line with a NULL price, discount or tax adds nothing; an order whose every line
    has one gets a NULL line total, which is a failure.
    """
    s = _staged(spark, source_dir)
    line_totals = (
        s.lineitems.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(
            F.sum(
                F.col("extended_price") * (F.lit(1) - F.col("discount")) * (F.lit(1) + F.col("tax"))
            ).alias("line_total")
        )
    )
    joined = s.orders.select("order_key", "total_price").join(line_totals, "order_key", "inner")
    differs = (
        F.col("total_price").isNull()
        | F.col("line_total").isNull()
        | (F.col("total_price") != F.col("line_total"))
    )
    # Distinct after the join: the join output is already partitioned by order key, so
    # removing repeated (order, price) pairs needs no further shuffle.
    return joined.where(differs).select("order_key", "total_price", "line_total").distinct()


CHECK_TOTAL_PRICE_RECONCILES_SQL = STAR_SCHEMA_SQL + (
    ", line_totals AS (SELECT order_key, sum(extended_price * (1 - discount) * (1 + tax)) AS line_total "
    "FROM stg_lineitems WHERE order_key IS NOT NULL GROUP BY order_key), "
    "prices AS (SELECT DISTINCT order_key, total_price FROM stg_orders) "
    "SELECT p.order_key, p.total_price, t.line_total FROM prices p JOIN line_totals t "
    "ON p.order_key = t.order_key "
    "WHERE p.total_price IS NULL OR t.line_total IS NULL OR p.total_price <> t.line_total"
)
