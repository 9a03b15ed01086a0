"""Monthly sales by region, maintained over streams of arriving orders and lines.

No row may be dropped for lateness (an order can arrive more than a year after its
lines), so event-time watermarks, which discard late rows, do not apply. The stream keeps state
per order instead, for good: the sums of its lines and its order rows. So each micro-batch reads
only what arrived since, and yields the full totals of just the orders that changed.

Per micro-batch (``foreachBatch``), the fact rows of those orders are replaced, swapping in new
versions of only the order months they touch (``replace_orders_by_month``); then the
(region, month) groups those orders were or are in are recomputed (``merge_mart_groups``) and
the small mart is stored as a new version.

A batch brings totals, not additions, so replaying it after a failure gives the same tables, and
with the checkpoint a restart resumes where it stopped and counts no row twice. The fact records
which batch it started merging; a replay of that batch rebuilds the mart from the stored fact,
since the groups the changed orders were in before the merge can no longer be read. Lines that
arrive before their order wait in the state and form no fact row until the order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.docs import MODEL_DOCS
from martsmith.operators import aggregates, staging
from martsmith.plans import incremental, models
from martsmith.plans.models import StagedInputs
from martsmith.sinks.tables import relation_kind, relation_properties, write_table
from martsmith.sources.tables import SOURCE_TABLES, SourceSet, cast_source


def _write(df: DataFrame, name: str, database: str, partition_by: tuple[str, ...] = ()) -> None:
    comment, docs = MODEL_DOCS.get(name, (None, {}))
    write_table(
        df,
        name,
        database,
        comment=comment,
        column_docs=docs,
        partition_by=partition_by,
        cluster_by=("order_key",) if partition_by else (),
    )


def _stored(spark: SparkSession, database: str, name: str) -> DataFrame | None:
    if relation_kind(spark, database, name) is None:
        return None
    return spark.table(f"`{database}`.`{name}`")


def _arriving(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_TABLES[table].stored_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return cast_source(reader.parquet(landing), table)


def order_state(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ``order_key``: the sums over its staged lines and the list of its staged order rows.

    On streams, this is the state that is kept. Lines are summed within each task first, so an
    order with very many lines is no burden. NULL keys join nothing and are left out.
    """
    grain = F.struct(*[column for column in aggregates.ORDER_GRAIN if column != "order_key"])
    order_rows = orders.select("order_key", grain.alias("order_row"))
    line_rows = lines.select("order_key", F.lit(1).alias("line"), "line_number", "quantity", "net_amount")
    return (
        order_rows.unionByName(line_rows, allowMissingColumns=True)
        .where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(
            F.count("line").alias("line_rows"),
            F.count("line_number").alias("line_item_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("net_amount").alias("net_sales_amount"),
            F.collect_list("order_row").alias("order_rows"),
        )
    )


def order_totals(state: DataFrame) -> DataFrame:
    """The order totals (``models.orders_with_items``) of the orders in ``order_state``."""
    joined = state.where("line_rows > 0").select("*", F.inline("order_rows")).drop("order_rows")
    return aggregates.group_order_grain(joined).select(*models.ORDERS_WITH_ITEMS_COLUMNS)


# Property of the fact naming the micro-batch whose merge started last.
FACT_BATCH = "martsmith.merging_batch"


def _set_property(spark: SparkSession, database: str, name: str, key: str, value: int) -> None:
    spark.sql(f"ALTER VIEW `{database}`.`{name}` SET TBLPROPERTIES ('{key}' = '{value}')")


class _MartMaintainer:
    """The ``foreachBatch`` function: takes in the state of the orders that changed."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        changed = batch.checkpoint()
        if changed.isEmpty():
            return
        keys = changed.select("order_key")
        customers = spark.table(f"`{self.database}`.`dim_customers`")
        recomputed = models.fct_orders(order_totals(changed), customers).checkpoint()
        old_fct = _stored(spark, self.database, "fct_orders")
        old_mart = _stored(spark, self.database, "mart_sales_by_region")
        merging = {} if old_fct is None else relation_properties(spark, self.database, "fct_orders")
        replay = merging.get(FACT_BATCH) == str(batch_id)
        groups_before = None
        if old_fct is None:
            _write(recomputed, "fct_orders", self.database, partition_by=("order_month",))
        else:
            groups_before = None if replay else incremental.groups_of(old_fct, keys).checkpoint()
            _set_property(spark, self.database, "fct_orders", FACT_BATCH, batch_id)
            incremental.replace_orders_by_month(spark, self.database, keys, recomputed)
        _set_property(spark, self.database, "fct_orders", FACT_BATCH, batch_id)
        stored_fct = spark.table(f"`{self.database}`.`fct_orders`")
        mart = incremental.merge_mart_groups(old_mart, groups_before, stored_fct, keys)
        _write(mart, "mart_sales_by_region", self.database)


def run_sales_stream(
    spark: SparkSession,
    orders_landing: str,
    lines_landing: str,
    dimensions: SourceSet,
    database: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every order and line file that has landed, then return the stored mart.

    ``orders_landing`` and ``lines_landing`` are folders where files of the order and
    line sources appear; ``dimensions`` holds the static customer, nation and region tables;
    ``checkpoint`` is a folder on shared storage for the stream's progress and state (below
    ``spark.checkpoint.dir`` is the usual choice). Calling again with the same ``checkpoint`` and
    ``database`` resumes from there and reads only the files that arrived since.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if relation_kind(spark, database, "dim_customers") is None:
        _write(StagedInputs.read(spark, dimensions).dim_customers(), "dim_customers", database)
    state = order_state(
        staging.stage_orders(_arriving(spark, orders_landing, "src_orders", max_files_per_trigger)),
        staging.stage_lineitems(_arriving(spark, lines_landing, "src_lineitems", max_files_per_trigger)),
    )
    (
        state.writeStream.outputMode("update")
        .foreachBatch(_MartMaintainer(spark, database))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.table(f"`{database}`.`mart_sales_by_region`")
