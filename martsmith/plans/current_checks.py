"""Keeping the report of the declared checks current as late rows arrive.

Nearly all checks judge an order by its own rows: whether a column is NULL, whether a key repeats,
whether a line has its order. So a merge can only change the failures among the orders that it
changes. Those are counted before and after the merge, and the differences are stored in a log beside
the failures of the first full run. Of the fact, only months that may hold changed orders are read.

The regional mart has one row per region and month and is small, so its checks run in full on every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.checks import DECLARED_CHECKS, run_checks
from martsmith.plans import current_mart, incremental, models, order_months
from martsmith.sinks.tables import replace_partitions, write_table

FAILURES = "check_failures"
_CHECK = ("model", "column_name", "check_name")
#: Models whose rows belong to one order each, so that a merge changes only those of its orders.
_BY_ORDER = ("stg_tpch__orders", "stg_tpch__lineitems", "int_orders_with_items", "fct_orders")


def start(spark: SparkSession, database: str, checked: dict[str, DataFrame]) -> None:
    """Stores the failures of a full run over the models ``checked``.

    Also starts what merges need: the customers' sums with the regional mart, and the bitmaps of the order
    fact, which is stored in ``database`` and partitioned by ``order_month``.
    """
    lasting = tuple(check for check in DECLARED_CHECKS if check.model != current_mart.MART)
    failures = run_checks(checked, lasting).select(*_CHECK, "failures", F.lit(0).cast("bigint").alias("merge"))
    write_table(failures, FAILURES, database, partition_by=("merge",))
    order_months.start(spark, database)
    current_mart.start(spark, database)


def _of_orders(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows of the orders in ``keys``, and those without an order key, which only late rows can add to."""
    return rows.join(keys, "order_key", "left_semi").unionByName(rows.where("order_key IS NULL"))


def merge(
    spark: SparkSession,
    database: str,
    number: int,
    earlier: tuple[DataFrame, DataFrame],
    late: tuple[DataFrame, DataFrame],
    customers: DataFrame,
    dimension: DataFrame,
) -> list:
    """Merges late rows into the fact and the regional mart, and their checks into the report.

    ``earlier`` and ``late`` are staged orders and lines; ``customers`` are the staged customers, whom
    ``dimension`` describes, both unchanged. ``number`` (from 1) names the merge: one that stopped is run again
    with the same number and rows, and counts nothing twice. Returns the months whose sales changed.
    """
    if number < 1:
        raise ValueError("merges are numbered from 1")
    keys = incremental.changed_order_keys(*late).checkpoint()
    before = [_of_orders(rows, keys) for rows in earlier]
    after = [old.unionByName(new) for old, new in zip(before, late)]
    totals = models.orders_with_items(*after).checkpoint()
    recomputed = models.fct_orders(totals, dimension).checkpoint()

    if spark.table(f"`{database}`.`{FAILURES}`").where(F.col("merge") == number).isEmpty():
        checks = tuple(check for check in DECLARED_CHECKS if check.model in _BY_ORDER)

        def failures(orders: DataFrame, lines: DataFrame, totals: DataFrame, fact: DataFrame, sign: int) -> DataFrame:
            frames = dict(zip(_BY_ORDER, (orders, lines, totals, fact)), stg_tpch__customers=customers)
            return run_checks(frames, checks).select(*_CHECK, (F.col("failures") * sign).alias("failures"))

        stored = incremental.stored_orders(spark, database, keys)
        changed = failures(*after, totals, recomputed, 1).unionByName(
            failures(*before, models.orders_with_items(*before), stored, -1)
        )
        differences = changed.groupBy(*_CHECK).agg(F.sum("failures").alias("failures"))
        numbered = differences.withColumn("merge", F.lit(number).cast("bigint"))
        replace_partitions(numbered, FAILURES, database, "merge", [number])
    return current_mart.merge_recomputed(spark, database, number, keys, recomputed)


def report(spark: SparkSession, database: str) -> DataFrame:
    """The report of all declared checks as a full run would give it now; see ``checks.run_checks``."""
    kept = spark.table(f"`{database}`.`{FAILURES}`").groupBy(*_CHECK).agg(F.sum("failures").alias("failures"))
    small = tuple(check for check in DECLARED_CHECKS if check.model == current_mart.MART)
    mart = run_checks({current_mart.MART: spark.table(f"`{database}`.`{current_mart.MART}`")}, small)
    return kept.withColumn("passed", F.col("failures") == 0).unionByName(mart)
