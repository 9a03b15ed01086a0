"""Which months of the stored order fact may hold an order, told without reading the fact.

A merge of late rows has to find the months that hold the orders it changes. For that, bitmaps
are stored beside the fact: every order key sets a few bits in the bitmaps of its month. A key
whose bits are not all set is not in that month, so the month is not opened. A set of bits
may also be set by other orders; then the month is opened in vain, which changes no result. With
the defaults this happens for about one in a million pairs of a changed order and a month.

The bitmaps take about 4 bytes per order. A large month has many, and a key belongs to
one of them, so building and reading them spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.sinks.tables import relation_kind, replace_partitions, stored_version, write_table

# Bits of one bitmap, as Spark's bitmap functions make them.
BITMAP_BITS = 32_768
BITS_PER_ORDER = 32
BITS_SET = 12


def _index(table: str) -> str:
    return f"{table}_order_months"


def _positions(key: str) -> Column:
    """The bits that an order key sets in its bitmap."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(at)), F.lit(BITMAP_BITS)) for at in range(BITS_SET)])


def _is_set(bits: Column, position: Column) -> Column:
    octet = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(octet / F.pow(F.lit(2), position % 8)) % 2 == 1


def bitmaps(orders: DataFrame) -> DataFrame:
    """The bitmaps of rows with ``order_key`` and ``order_month``, which may be NULL.

    The number of ``blocks`` (bitmaps) of a month is a power of two that follows from its rows.
    """
    keys = orders.where("order_key IS NOT NULL").select("order_month", "order_key")
    needed = F.greatest(F.lit(1.0), F.count("*") * BITS_PER_ORDER / BITMAP_BITS)
    sizes = keys.groupBy(F.col("order_month").alias("month")).agg(
        F.pow(F.lit(2), F.ceil(F.log2(needed))).cast("long").alias("blocks")
    )
    # One row per calendar month, so it is small however many orders there are.
    sized = keys.join(F.broadcast(sizes), F.col("order_month").eqNullSafe(F.col("month")))
    # Keys move to their bitmap before they become bits: partial bitmaps would be larger than the keys.
    return (
        sized.select("order_month", "order_key", "blocks", F.pmod(F.xxhash64("order_key"), "blocks").alias("block"))
        .repartition("order_month", "block")
        .select("order_month", "blocks", "block", F.explode(_positions("order_key")).alias("position"))
        .groupBy("order_month", "blocks", "block")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
    )


def start(spark: SparkSession, database: str, table: str = "fct_orders") -> None:
    """Stores the bitmaps of an order fact that is partitioned by ``order_month``.

    From then on merges keep them current. If the fact is written anew as a whole, start again; until
    then its bitmaps are ignored.
    """
    stored = bitmaps(spark.table(f"`{database}`.`{table}`"))
    version = F.lit(stored_version(spark, database, table))
    write_table(stored.withColumn("fact", version), _index(table), database, partition_by=("order_month",), cluster_by=("block",))


def _current(spark: SparkSession, database: str, table: str) -> DataFrame | None:
    """The bitmaps of the fact's present version, if it has any."""
    if relation_kind(spark, database, _index(table)) != "table":
        return None
    index = spark.table(f"`{database}`.`{_index(table)}`").where(F.col("fact") == stored_version(spark, database, table))
    return None if index.isEmpty() else index


def months_to_open(spark: SparkSession, database: str, keys: DataFrame, table: str = "fct_orders") -> list | None:
    """The months that may hold one of the orders in ``keys``; None if the fact has no bitmaps."""
    index = _current(spark, database, table)
    if index is None:
        return None
    # Powers of two, so there are at most 63.
    sizes = [row["blocks"] for row in index.select("blocks").distinct().collect()]
    wanted = (
        keys.where("order_key IS NOT NULL")
        .select("order_key", F.explode(F.array(*[F.lit(size).cast("long") for size in sizes])).alias("blocks"))
        .select("blocks", F.pmod(F.xxhash64("order_key"), "blocks").alias("block"), _positions("order_key").alias("positions"))
    )
    i, w = index.alias("i"), wanted.alias("w")
    held = F.forall("w.positions", lambda position: _is_set(F.col("i.bits"), position))
    same = (F.col("i.blocks") == F.col("w.blocks")) & (F.col("i.block") == F.col("w.block"))
    return [row["order_month"] for row in i.join(w, same & held, "left_semi").select("order_month").distinct().collect()]


def cover(spark: SparkSession, database: str, orders: DataFrame, months: list, table: str = "fct_orders") -> None:
    """Replaces the bitmaps of ``months`` by those of ``orders``, if the fact has bitmaps.

    Called before the months themselves change, with their old and new rows, so that the bitmaps miss no
    order wherever a merge stops.
    """
    if _current(spark, database, table) is None:
        return
    rows = bitmaps(orders).withColumn("fact", F.lit(stored_version(spark, database, table)))
    replace_partitions(rows, _index(table), database, "order_month", months, cluster_by=("block",))
