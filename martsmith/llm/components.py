"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """The node that stands for each node's component, as ``node`` and ``root``.

    ``links`` has long columns ``a`` and ``b``; nodes without links are not returned. Every round
    merges each node into the smallest one it can reach by ever smaller neighbours. Links
    within a merged node vanish and at most half of the nodes remain, so the work shrinks fast.
    Each round is stored.
    """
    links = stored(_distinct(links), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        up = _follow(links.groupBy("b").agg(F.min("a").alias("up")).withColumnRenamed("b", "down"))
        roots = stored(_lifted(roots, "root", up), "roots")
        links = stored(_distinct(_lifted(_lifted(links, "a", up), "b", up)), "links")
    return roots


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _lifted(rows: DataFrame, column: str, up: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the node above it, where there is one."""
    above = up.select(F.col("down").alias(column), "up")
    return rows.join(above, column, "left").withColumn(column, F.coalesce("up", column)).drop("up")


def _follow(up: DataFrame) -> DataFrame:
    """Lets every node point to the top of its chain, halving the way each time."""
    while True:
        above = up.select(F.col("down").alias("up"), F.col("up").alias("top"))
        jumped = stored(up.join(above, "up", "left").select("down", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), "chains")
        up = jumped.select("down", "up")
        if jumped.where("moved").isEmpty():
            return up
