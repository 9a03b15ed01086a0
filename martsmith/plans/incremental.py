"""Keeping the order fact and the regional mart current as late rows arrive.

Orders and lines arrive late (weeks to more than a year). Rather than rebuilding
everything, only the orders that gained order rows or line rows are recomputed, from
all of their rows, and every other stored fact row is kept; the result equals a full
rebuild.

* ``merge_changed_orders`` returns the whole new fact (for a first build, or for a
  caller that stores it as one new version).
* ``merge_changed_orders_by_month`` works on a fact partitioned by order month and
  rewrites only the months the changed orders were or are in, swapping those
  partitions in place. Of other months only the order keys are read, and with the bitmaps
  of ``order_months`` nothing.
* ``merge_mart_groups`` does the same one level up: it recomputes only the
  (region, month) groups a changed order was or is in, from the facts of their months.
  ``current_mart`` keeps sums per customer instead and reads no facts for this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.aggregates import REGION_MONTH
from martsmith.plans import models, order_months
from martsmith.sinks.tables import replace_partitions


def changed_order_keys(*late: DataFrame) -> DataFrame:
    """Distinct non-NULL ``order_key`` values among frames of late rows."""
    keys = [df.select("order_key") for df in late]
    union = keys[0]
    for k in keys[1:]:
        union = union.unionByName(k)
    return union.where(F.col("order_key").isNotNull()).distinct()


def recomputed_orders(keys: DataFrame, orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows of the orders in ``keys``, from all of their order and line rows."""
    totals = models.orders_with_items(
        orders.join(keys, "order_key", "left_semi"), lines.join(keys, "order_key", "left_semi")
    )
    return models.fct_orders(totals, customers)


def merge_changed_orders(
    stored_fct: DataFrame | None,
    changed_keys: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """The order fact after replacing the rows of every changed order.

    ``orders`` and ``lines`` are all staged rows known now (early and late);
    ``customers`` is the customer dimension. Orders whose lines all arrived late, lines
    that arrived before their order, and re-sent rows all come out as in a rebuild.
    """
    keys = changed_keys
    recomputed = recomputed_orders(keys, orders, lines, customers)
    if stored_fct is None:
        return recomputed
    kept = stored_fct.join(keys, "order_key", "left_anti")
    return kept.select(*models.FCT_ORDERS_COLUMNS).unionByName(recomputed)


def merge_changed_orders_by_month(
    spark: SparkSession,
    database: str,
    changed_keys: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    table: str = "fct_orders",
) -> list:
    """Merge changed orders into a fact table partitioned by ``order_month``.

    Only the months a changed order was or is in are touched. They are found by ``stored_orders``; then their rows are read, the changed orders' rows are replaced by
    their recomputed rows, and the new month partitions are swapped in (see
    ``sinks.replace_partitions``). Returns the touched months.
    """
    keys = changed_keys.checkpoint()
    recomputed = recomputed_orders(keys, orders, lines, customers).checkpoint()
    return replace_orders_by_month(spark, database, keys, recomputed, table)


def stored_orders(spark: SparkSession, database: str, keys: DataFrame, table: str = "fct_orders") -> DataFrame:
    """The stored fact rows of the orders in ``keys``.

    Only months that may hold one of them are opened if the fact has bitmaps (see ``order_months.start``).
    """
    stored = spark.table(f"`{database}`.`{table}`")
    months = order_months.months_to_open(spark, database, keys, table)
    if months is not None:
        stored = stored.where(in_months(months))
    return stored.join(keys, "order_key", "left_semi")


def replace_orders_by_month(
    spark: SparkSession, database: str, keys: DataFrame, recomputed: DataFrame, table: str = "fct_orders"
) -> list:
    """Replace the rows of the orders in ``keys`` by the fact rows ``recomputed``; see
    ``merge_changed_orders_by_month``. Both frames are read several times."""
    stored = spark.table(f"`{database}`.`{table}`")
    months = (
        stored_orders(spark, database, keys, table)
        .select("order_month")
        .unionByName(recomputed.select("order_month"))
        .distinct()
        .collect()
    )
    touched = [r["order_month"] for r in months]
    if not touched:
        return []
    before = stored.where(in_months(touched))
    held = ("order_month", "order_key")
    order_months.cover(spark, database, before.select(*held).unionByName(recomputed.select(*held)), touched, table)
    kept = before.join(keys, "order_key", "left_anti")
    content = kept.select(*models.FCT_ORDERS_COLUMNS).unionByName(recomputed)
    replace_partitions(content, table, database, "order_month", touched, cluster_by=("order_key",))
    return touched


def in_months(months: list) -> Column:
    """Whether a row belongs to one of ``months``, of which one may be NULL; prunes partitions."""
    month = F.col("order_month")
    known = month.isin([m for m in months if m is not None])
    return known | month.isNull() if None in months else known


def _same_group(left: str, right: str) -> Column:
    """Null-safe equality of the (region, month) keys of two aliased frames."""
    return F.col(f"{left}.region_name").eqNullSafe(F.col(f"{right}.region_name")) & F.col(
        f"{left}.order_month"
    ).eqNullSafe(F.col(f"{right}.order_month"))


def groups_of(fct: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """The distinct (region, month) groups holding fact rows of the changed orders."""
    return fct.join(changed_keys, "order_key", "left_semi").select(*REGION_MONTH).distinct()


def merge_mart_groups(
    stored_mart: DataFrame | None,
    groups_before: DataFrame | None,
    new_fct: DataFrame,
    changed_keys: DataFrame,
) -> DataFrame:
    """The regional mart after recomputing the groups touched by changed orders.

    A group is touched when a changed order has a fact row in it before the change
    (``groups_before``, see ``groups_of``, taken before the fact was merged) or after
    it. NULL regions form a group of their own, so groups are matched null-safely.
    """
    if stored_mart is None or groups_before is None:
        return models.mart_sales_by_region(new_fct)
    touched = groups_before.unionByName(groups_of(new_fct, changed_keys)).distinct()
    touched = touched.checkpoint()
    # The months, bounded in number, as a plain filter: other partitions are not read.
    months = [r["order_month"] for r in touched.select("order_month").distinct().collect()]
    t = touched.alias("t")
    fct_in_touched = new_fct.where(in_months(months)).alias("f").join(t, _same_group("f", "t"), "left_semi")
    recomputed = models.mart_sales_by_region(fct_in_touched)
    kept = stored_mart.alias("m").join(t, _same_group("m", "t"), "left_anti")
    return kept.select(*models.MART_COLUMNS).unionByName(recomputed)
