"""A build from cleansed sources: bad and outdated rows are set aside with a reason.

Customers, orders and lines are judged in that order, because an order needs a customer
that is kept and a line an order that is kept. A row is set aside for the first reason that
holds:

* ``repeated``: all but one of exactly equal rows;
* ``superseded``: a later row has the same key (lines: order key and line number);
* ``no_region``: the customer's region is unknown;
* ``no_customer``: the order's customer is NULL or not kept;
* ``no_order``: the line's order is not kept;
* ``no_amount``: the line has no price or no discount.

Judged rows are stored once per source, so each step reads what the one before it wrote.
The build reads the kept rows through views, and the others go to the table ``quarantine``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators import checks, staging
from martsmith.plans import models, refresh
from martsmith.sinks.tables import publish_view, write_table
from martsmith.sources.tables import SOURCE_TABLES, SourceSet, read_source

QUARANTINE = "quarantine"
CHECK_REPORT = "check_report"
MARTS = ("dim_customers", "fct_orders", "mart_sales_by_region")

# So many line numbers of an order are judged in one place.
LINES_TOGETHER = 64

# Judged source -> the columns that identify a row.
ROW_KEYS = {
    "src_customers": ("c_custkey",),
    "src_orders": ("o_orderkey",),
    "src_lineitems": ("l_orderkey", "l_linenumber"),
}


def _versions(source: DataFrame, table: str, together: tuple[str, ...]) -> DataFrame:
    """Each distinct row with its number of ``_copies`` and whether it is ``_superseded``.

    A NULL in the key matches no other row, so such rows are never superseded. Rows of a key have
    equal values in the columns ``together``; whole rows move once, to where these values meet.
    """
    keys, arrival = ROW_KEYS[table], SOURCE_TABLES[table].arrival
    rows = source.repartition(*together).groupBy(*source.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
    newest = F.max(arrival).over(Window.partitionBy(*dict.fromkeys((*together, *keys))))
    return rows.withColumn("_superseded", F.coalesce(keyed & (F.col(arrival) < newest), F.lit(False)))


def _known(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_known``: whether ``column`` is among the single column of ``keys``."""
    found = keys.toDF(column).dropna().distinct().withColumn("_found", F.lit(True))
    return rows.join(found, column, "left").withColumn("_known", F.col("_found").isNotNull()).drop("_found")


def _judged(rows: DataFrame, columns: list[str], *reasons: tuple[Column, str]) -> DataFrame:
    """The source columns, ``_copies`` and the first ``_reason`` that holds (NULL: kept)."""
    holds = F.when(F.col("_superseded"), "superseded")
    for condition, reason in reasons:
        holds = holds.when(condition, reason)
    return rows.select(*columns, "_copies", holds.alias("_reason"))


def judge_customers(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Judge source customers, given the staged nations and regions."""
    placed = models.geography(nations, regions).where(F.col("region_name").isNotNull())
    rows = _known(_versions(customers, "src_customers", ("c_custkey",)), "c_nationkey", placed.select("nation_key"))
    return _judged(rows, customers.columns, (~F.col("_known"), "no_region"))


def judge_orders(orders: DataFrame, judged_customers: DataFrame) -> DataFrame:
    kept = judged_customers.where(F.col("_reason").isNull()).select("c_custkey")
    rows = _known(_versions(orders, "src_orders", ("o_orderkey",)), "o_custkey", kept)
    return _judged(rows, orders.columns, (~F.col("_known"), "no_customer"))


def judge_lines(lines: DataFrame, judged_orders: DataFrame) -> DataFrame:
    kept = judged_orders.where(F.col("_reason").isNull()).select("o_orderkey")
    # An order may hold a large share of all lines, so its lines are dealt out by line number.
    together = ("l_orderkey", "_part")
    parted = lines.withColumn("_part", F.coalesce(F.expr(f"l_linenumber div {LINES_TOGETHER}"), F.lit(-1)))
    found = parted.select(*together).distinct().join(kept.dropna().distinct().toDF("l_orderkey"), "l_orderkey")
    rows = (
        _versions(parted, "src_lineitems", together)
        .join(found.select(*together, F.lit(True).alias("_found")), list(together), "left")
        .withColumn("_known", F.col("_found").isNotNull())
    )
    no_amount = F.col("l_extendedprice").isNull() | F.col("l_discount").isNull()
    return _judged(rows, lines.columns, (~F.col("_known"), "no_order"), (no_amount, "no_amount"))


def _set_aside(judged: DataFrame, table: str) -> DataFrame:
    """One row per distinct source row and reason, with the number of rows it stands for."""
    key, *line = ROW_KEYS[table]
    source_row = F.to_json(F.struct(*[c for c in judged.columns if not c.startswith("_")]))
    reasons = F.array(
        F.struct(F.lit("repeated").alias("reason"), (F.col("_copies") - 1).alias("row_count")),
        F.struct(F.col("_reason").alias("reason"), F.lit(1).cast("bigint").alias("row_count")),
    )
    return (
        judged.where((F.col("_copies") > 1) | F.col("_reason").isNotNull())
        .select(
            F.lit(table).alias("source_table"),
            F.col(key).alias("row_key"),
            (F.col(line[0]) if line else F.lit(None)).cast("int").alias("line_number"),
            source_row.alias("source_row"),
            F.inline(reasons),
        )
        .where(F.col("reason").isNotNull() & (F.col("row_count") > 0))
    )


def cleanse_sources(spark: SparkSession, sources: SourceSet, database: str) -> SourceSet:
    """Judge the sources and store the result in ``database``.

    Returns ``database`` as a source set: its views ``src_...`` show the rows that are kept.
    The rows set aside are in its table ``quarantine``, as JSON with their reason.
    """

    def store(judged: DataFrame, table: str) -> DataFrame:
        stored = write_table(judged, f"judged_{table}", database)
        columns = ", ".join(f"`{c}`" for c in judged.columns if not c.startswith("_"))
        publish_view(spark, table, database, f"SELECT {columns} FROM {stored} WHERE _reason IS NULL")
        return spark.table(stored)

    nations = staging.stage_nations(read_source(spark, sources, "src_nations"))
    regions = staging.stage_regions(read_source(spark, sources, "src_regions"))
    customers = store(judge_customers(sources.raw(spark, "src_customers"), nations, regions), "src_customers")
    orders = store(judge_orders(sources.raw(spark, "src_orders"), customers), "src_orders")
    lines = store(judge_lines(sources.raw(spark, "src_lineitems"), orders), "src_lineitems")
    for table in ("src_nations", "src_regions"):
        publish_view(spark, table, database, f"SELECT * FROM {sources.relation_sql(table)}")
    judged = {"src_customers": customers, "src_orders": orders, "src_lineitems": lines}
    aside = reduce(DataFrame.unionByName, [_set_aside(rows, table) for table, rows in judged.items()])
    write_table(aside, QUARANTINE, database)
    return SourceSet(database=database)


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rows set aside per source row key and reason."""
    return quarantine.groupBy("source_table", "row_key", "line_number", "reason").agg(
        F.sum("row_count").alias("row_count")
    )


def refresh_cleansed(spark: SparkSession, sources: SourceSet, database: str) -> DataFrame:
    """Build the staging views and the three marts in ``database`` from cleansed sources.

    The cleansed sources and the quarantine lie in ``<database>_sources``. The declared checks
    run on the stored build; their report is stored as ``check_report`` and returned.
    """
    cleansed = cleanse_sources(spark, sources, f"{database}_sources")
    refresh.refresh(spark, refresh.BuildInputs(sources=cleansed), database, only=(*refresh.VIEWS, *MARTS))
    report = checks.run_checks(refresh.stored_models(spark, database))
    return spark.table(write_table(report, CHECK_REPORT, database))
