"""Jobs that write: published tables and views, descriptions, partitioned facts and
the incremental merge. Each creates a fresh namespace, writes there, and returns what
it reads back from storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.docs import MODEL_DOCS
from martsmith.jobs.checks import suite_models
from martsmith.jobs.models import STAR_SCHEMA_SQL
from martsmith.operators import masking, staging
from martsmith.plans import cleansing, current_checks, current_mart, incremental, models, order_months, refresh
from martsmith.plans.models import StagedInputs
from martsmith.sinks.tables import describe_relation, new_namespace, relation_kind, write_table
from martsmith.sources.tables import SOURCE_TABLES, SourceSet, cast_source, read_model, register_sources

# Cut-off of the incremental job: rows loaded after it arrive as late rows.
DEFAULT_CUTOFF = "2023-07-01 00:00:00"


def _write_model(df: DataFrame, name: str, database: str, **kw) -> str:
    comment, docs = MODEL_DOCS.get(name, (None, {}))
    return write_table(df, name, database, comment=comment, column_docs=docs, **kw)


def build_address_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the address seed as table ``address`` with masking tags on six columns
    and the declared descriptions. Returns the stored table as a fully cleared reader sees it."""
    src = SourceSet(root=source_dir)
    database = new_namespace(spark, "address")
    tags = refresh.address_tags(src.raw(spark, "column_tags"))
    address = masking.tag_columns(staging.address_table(src.raw(spark, "raw_address")), tags)
    return spark.table(_write_model(address, refresh.ADDRESS_MODEL, database))


def publish_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five staging views over the registered source tables; one row per
    view with its columns and the rows read through it now."""
    sources = register_sources(spark, source_dir, new_namespace(spark, "sources"))
    database = new_namespace(spark, "staging")
    names = refresh.publish_staging_views(spark, sources, database)
    counts = []
    for name in names:
        view = read_model(spark, name, database)
        counts.append(
            view.agg(
                F.lit(name).alias("view_name"),
                F.lit(",".join(view.columns)).alias("column_names"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def model_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the stored customer dimension back by name in the namespace it was built in."""
    staged = StagedInputs.read(spark, SourceSet(root=source_dir))
    database = new_namespace(spark, "scan")
    _write_model(staged.dim_customers(), "dim_customers", database)
    return read_model(spark, "dim_customers", database)


def ephemeral_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals as an input of the order fact only: after the fact is written no
    relation named ``int_orders_with_items`` exists in the namespace."""
    sources = register_sources(spark, source_dir, new_namespace(spark, "sources"))
    database = new_namespace(spark, "ephemeral")
    refresh.publish_staging_views(spark, sources, database)
    refresh.build_dim_customers(spark, database)
    refresh.build_fct_orders(spark, database)
    if relation_kind(spark, database, "int_orders_with_items") is not None:
        raise RuntimeError("the ephemeral order totals were stored")
    return refresh.staged_from_views(spark, database).orders_with_items()


def documented_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension with its descriptions and read them back from the
    stored table."""
    staged = StagedInputs.read(spark, SourceSet(root=source_dir))
    database = new_namespace(spark, "docs")
    _write_model(staged.dim_customers(), "dim_customers", database)
    return describe_relation(spark, database, "dim_customers")


def fct_orders_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact partitioned by order month and read it back in the fact's
    column order."""
    fct = StagedInputs.read(spark, SourceSet(root=source_dir)).fct_orders()
    database = new_namespace(spark, "partitioned")
    qualified = _write_model(fct, "fct_orders", database, partition_by=("order_month",), cluster_by=("order_key",))
    return spark.table(qualified).select(*models.FCT_ORDERS_COLUMNS)


def incremental_fct_orders(
    spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the order fact (partitioned by order month) from rows loaded by
    ``cutoff``, then merge the rows loaded after it, rewriting only the months of the
    changed orders; the stored table ends equal to a full rebuild."""
    database = new_namespace(spark, "incremental")
    late = _store_early_orders(spark, source_dir, cutoff, database)
    incremental.merge_changed_orders_by_month(spark, database, *late)
    return read_model(spark, "fct_orders", database).select(*models.FCT_ORDERS_COLUMNS)


def _by_arrival(spark: SparkSession, source_dir: str, cutoff: str) -> tuple[tuple[DataFrame, DataFrame], ...]:
    """Staged orders and lines: those loaded by ``cutoff``, then those loaded after it."""
    src = SourceSet(root=source_dir)
    t = F.lit(cutoff).cast("timestamp_ntz")

    def staged(table: str, stage, late: bool) -> DataFrame:
        arrived = F.col(arrival_column(table))
        rows = src.scan(spark, table).where(arrived > t if late else arrived <= t)
        return stage(cast_source(rows, table))

    return tuple(
        (staged("src_orders", staging.stage_orders, late), staged("src_lineitems", staging.stage_lineitems, late))
        for late in (False, True)
    )


def _store_early_orders(spark: SparkSession, source_dir: str, cutoff: str, database: str) -> tuple[DataFrame, ...]:
    """Stores the order fact of the rows loaded by ``cutoff``, partitioned by order month.

    Returns what a merge of the later rows takes: the keys of their orders, all orders, all
    lines and the customer dimension.
    """
    whole = StagedInputs.read(spark, SourceSet(root=source_dir))
    dim = whole.dim_customers()
    early, late = _by_arrival(spark, source_dir, cutoff)
    _write_model(
        models.fct_orders(models.orders_with_items(*early), dim),
        "fct_orders",
        database,
        partition_by=("order_month",),
        cluster_by=("order_key",),
    )
    return incremental.changed_order_keys(*late), whole.orders, whole.lineitems, dim


def merge_touched_partitions(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The months of the order fact that a merge of the rows loaded after ``cutoff`` rewrites.

    Per month: how many of the changed orders the stored fact holds there, and how many it will hold.
    Bitmaps of order keys tell which months to open for this.
    """
    database = new_namespace(spark, "touched")
    keys, *inputs = _store_early_orders(spark, source_dir, cutoff, database)
    order_months.start(spark, database)
    keys = keys.checkpoint()
    before = incremental.stored_orders(spark, database, keys).select("order_month", F.col("order_key").alias("before"))
    after = incremental.recomputed_orders(keys, *inputs).select("order_month", F.col("order_key").alias("after"))
    counts = [F.count_distinct(side).alias(f"orders_{side}") for side in ("before", "after")]
    return before.unionByName(after, allowMissingColumns=True).groupBy("order_month").agg(*counts)


MERGE_TOUCHED_PARTITIONS_SQL = f"""
WITH orders AS (SELECT o_orderkey, CAST(date_trunc('month', o_orderdate) AS date) AS order_month, o_loaded_at FROM src_orders),
sold AS (SELECT l_orderkey, min(l_loaded_at) AS first_line, max(l_loaded_at) AS last_line FROM src_lineitems GROUP BY l_orderkey),
changed AS (
  SELECT o_orderkey FROM orders WHERE o_loaded_at > '{DEFAULT_CUTOFF}'
  UNION SELECT l_orderkey FROM sold WHERE last_line > '{DEFAULT_CUTOFF}')
SELECT order_month,
       count(DISTINCT o_orderkey) FILTER (WHERE greatest(o_loaded_at, first_line) <= '{DEFAULT_CUTOFF}') AS orders_before,
       count(DISTINCT o_orderkey) AS orders_after
FROM orders JOIN sold ON l_orderkey = o_orderkey
WHERE o_orderkey IN (FROM changed)
GROUP BY order_month
"""


def check_suite_after_merge(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The report of the 22 declared checks, run on the rows loaded by ``cutoff`` and brought up to date
    with the later rows by what they change. Equals a full run over all rows."""
    database = new_namespace(spark, "current_checks")
    dim = _store_early_orders(spark, source_dir, cutoff, database)[-1]
    early, late = _by_arrival(spark, source_dir, cutoff)
    whole = StagedInputs.read(spark, SourceSet(root=source_dir))
    first = StagedInputs(whole.customers, *early, whole.nations, whole.regions)
    current_checks.start(spark, database, suite_models(first))
    current_checks.merge(spark, database, 1, early, late, whole.customers, dim)
    return current_checks.report(spark, database)


def merge_late_sales(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly sales by region, built from the rows loaded by ``cutoff`` and brought up to date
    with the later rows by signed differences per customer. Equals a full rebuild."""
    database = new_namespace(spark, "current")
    late = _store_early_orders(spark, source_dir, cutoff, database)
    current_mart.start(spark, database)
    current_mart.merge(spark, database, 1, *late)
    return read_model(spark, current_mart.MART, database).select(*models.MART_COLUMNS)


def quarantined_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer, order and line rows that a cleansed build sets aside, and why."""
    cleansed = cleansing.cleanse_sources(spark, SourceSet(root=source_dir), new_namespace(spark, "cleansed"))
    return cleansing.quarantine_report(read_model(spark, cleansing.QUARANTINE, cleansed.database))


def refresh_cleansed_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts from cleansed sources and read the regional mart back."""
    database = new_namespace(spark, "cleansed")
    cleansing.refresh_cleansed(spark, SourceSet(root=source_dir), database)
    return read_model(spark, "mart_sales_by_region", database)


def dim_customers_bucketed(spark: SparkSession, source_dir: str, buckets: int = 32) -> DataFrame:
    """Store the customer dimension bucketed by customer key and read it back.

    Choose ``buckets`` so that one holds 100 to 200 MB. ``models.fct_orders_from_buckets``
    joins the stored table without moving its rows.
    """
    dim = StagedInputs.read(spark, SourceSet(root=source_dir)).dim_customers()
    database = new_namespace(spark, "bucketed")
    return spark.table(_write_model(dim, "dim_customers", database, bucket_by=(buckets, "customer_key")))


def arrival_column(table: str) -> str:
    arrival = SOURCE_TABLES[table].arrival
    if arrival is None:
        raise ValueError(f"{table} records no arrival time")
    return arrival


def _staging_views_sql() -> str:
    relations = {
        "stg_tpch__customers": "stg_customers",
        "stg_tpch__orders": "stg_orders",
        "stg_tpch__lineitems": "stg_lineitems",
        "stg_tpch__nations": "stg_nations",
        "stg_tpch__regions": "stg_regions",
    }
    parts = [
        f"SELECT '{m.name}' AS view_name, '{','.join(m.columns)}' AS column_names, "
        f"(SELECT count(*) FROM {relations[m.name]}) AS row_count"
        for m in staging.STAGING_MODELS.values()
    ]
    return STAR_SCHEMA_SQL + " UNION ALL ".join(parts)


# One row per staging view: its columns and its row count.
PUBLISH_STAGING_VIEWS_SQL = _staging_views_sql()


# What a cleansed build sets aside, as common table expressions after those of the star schema:
# judged rows carry their number of copies and the reason that holds for one of them.
_JUDGED_SQL = STAR_SCHEMA_SQL + """,
judged_customers AS (
  SELECT c_custkey, r_name AS region, copies, CASE
    WHEN c_updated_at < max(c_updated_at) OVER (PARTITION BY c_custkey) THEN 'superseded'
    WHEN r_name IS NULL THEN 'no_region' END AS reason
  FROM (SELECT *, count(*) AS copies FROM src_customers GROUP BY ALL)
  LEFT JOIN src_nations ON c_nationkey = n_nationkey LEFT JOIN src_regions ON n_regionkey = r_regionkey),
judged_orders AS (
  SELECT *, CASE
    WHEN o_loaded_at < max(o_loaded_at) OVER (PARTITION BY o_orderkey) THEN 'superseded'
    WHEN o_custkey IS NULL OR o_custkey NOT IN (SELECT c_custkey FROM judged_customers WHERE reason IS NULL)
    THEN 'no_customer' END AS reason
  FROM (SELECT *, count(*) AS copies FROM src_orders GROUP BY ALL)),
judged_lines AS (
  SELECT *, CASE
    WHEN l_linenumber IS NOT NULL
     AND l_loaded_at < max(l_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber) THEN 'superseded'
    WHEN l_orderkey NOT IN (SELECT o_orderkey FROM judged_orders WHERE reason IS NULL) THEN 'no_order'
    WHEN l_extendedprice IS NULL OR l_discount IS NULL THEN 'no_amount' END AS reason
  FROM (SELECT *, count(*) AS copies FROM src_lineitems GROUP BY ALL))
"""

QUARANTINED_ROWS_SQL = _JUDGED_SQL + """,
judged AS (
  SELECT 'src_customers' AS source_table, c_custkey AS row_key, NULL::int AS line_number, copies, reason
  FROM judged_customers
  UNION ALL SELECT 'src_orders', o_orderkey, NULL, copies, reason FROM judged_orders
  UNION ALL SELECT 'src_lineitems', l_orderkey, l_linenumber, copies, reason FROM judged_lines),
aside AS (
  SELECT source_table, row_key, line_number, 'repeated' AS reason, copies - 1 AS n FROM judged WHERE copies > 1
  UNION ALL SELECT source_table, row_key, line_number, reason, 1 FROM judged WHERE reason IS NOT NULL)
SELECT source_table, row_key, line_number, reason, CAST(sum(n) AS bigint) AS row_count
FROM aside GROUP BY source_table, row_key, line_number, reason
"""

REFRESH_CLEANSED_MARTS_SQL = _JUDGED_SQL + """,
kept_orders AS (
  SELECT o_orderkey, o_custkey, CAST(date_trunc('month', o_orderdate) AS date) AS order_month, region AS region_name,
         sum(CAST(l_quantity AS decimal(12,2))) AS quantity,
         sum(CAST(l_extendedprice AS decimal(12,2)) * (1 - CAST(l_discount AS decimal(12,2)))) AS amount
  FROM judged_orders o
  JOIN judged_lines l ON l_orderkey = o_orderkey AND l.reason IS NULL
  JOIN judged_customers c ON c_custkey = o_custkey AND c.reason IS NULL
  WHERE o.reason IS NULL
  GROUP BY ALL)
SELECT region_name, order_month, count(*) AS order_count, count(DISTINCT o_custkey) AS customer_count,
       sum(quantity) AS total_quantity, sum(amount) AS net_sales_amount,
       CAST(sum(amount) AS double) / count(*) AS avg_order_value
FROM kept_orders GROUP BY region_name, order_month
"""
