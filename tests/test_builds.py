"""Sinks, CSV loading, full and partial builds, restarts, namespaces, the incremental
merge and the streaming mart."""

from __future__ import annotations

import datetime
import os
import random
import re
import tempfile
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith.jobs import builds, masking as masking_jobs, models as model_jobs
from martsmith.operators import masking
from martsmith.plans import incremental, models, refresh
from martsmith.plans.refresh import BuildInputs
from martsmith.sinks.tables import (
    describe_relation,
    new_namespace,
    publish_view,
    relation_kind,
    replace_partitions,
    stored_version,
    write_table,
)
from martsmith.sources.tables import SourceSet, point_table_at, register_sources
from martsmith.streaming import run_sales_stream
from tests.compare import assert_same, plan_text


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="martsmith-build-")


def _made_up_csv(chance, ending, rows):
    """Made-up records with quoted line breaks, doubled quotes, empty strings and NULLs."""
    field = lambda: chance.choice(["", '""', "x y", "é", '"a,b"', '"say ""hi"""', f'"one{ending}two"', '"\n"', '"\r\n\n"', '"' + "long " * 40 + '\nend"'])
    lines = [f"{at},{field()},{field()},{chance.choice(['007', '12'])}" for at in range(rows)]
    return ending.join(["id,note,other,code", *lines, ""])


def test_write_table_replaces_and_keeps_docs_and_tags(spark, sf0001):
    database = new_namespace(spark, "sink")
    address = masking_jobs.tagged_address(spark, sf0001)
    write_table(address, "address", database, comment="住所", column_docs={"city": "市区町村"})
    write_table(
        address.where(F.col("fax").isNotNull()), "address", database, comment="住所", column_docs={"city": "市区町村"}
    )
    stored = spark.table(f"{database}.address")
    assert _rows(stored) == _rows(address.where(F.col("fax").isNotNull()))
    assert stored.schema["city"].metadata["comment"] == "市区町村"
    assert masking.tags_of(stored)["city"] == {"masking_policy_secure_level_1": "mask_hash"}
    docs = {r.column_name: r.description for r in describe_relation(spark, database, "address").collect()}
    assert docs[None] == "住所" and docs["city"] == "市区町村" and docs["zip"] is None


def test_failed_write_keeps_previous_version(spark):
    database = new_namespace(spark, "sink")
    write_table(spark.range(5), "t", database)
    failing = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        write_table(failing, "t", database)
    assert spark.table(f"{database}.t").count() == 5
    write_table(spark.range(7), "t", database)
    assert spark.table(f"{database}.t").count() == 7


def test_write_stopped_at_the_swap_keeps_the_old_rows(spark, monkeypatch):
    database = new_namespace(spark, "swap")
    write_table(spark.range(3), "t", database)
    run = type(spark).sql

    def stop(session, text, *args, **kwargs):
        if "CREATE OR REPLACE VIEW" in text:
            raise RuntimeError("stopped")
        return run(session, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            write_table(spark.range(5), "t", database)
    assert spark.table(f"{database}.t").count() == 3
    write_table(spark.range(5), "t", database)
    assert spark.table(f"{database}.t").count() == 5


LAYOUTS = {"plain": {}, "partitioned": {"partition_by": ("m",)}, "bucketed": {"bucket_by": (3, "k")}}


def test_any_layout_replaces_any_other(spark, monkeypatch):
    """After each change the old table was readable until the new one took over, and grouping
    and joining on the key works."""
    database, rows = new_namespace(spark, "layouts"), 0
    run = type(spark).sql

    def watch(session, text, *args, **kwargs):
        if rows and ("VIEW" in text or "TABLE" in text):
            assert session.table(f"{database}.t").count() == rows + text.startswith("DROP")
        return run(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", watch)
    order = ["plain", "bucketed", "plain", "partitioned", "bucketed", "partitioned", "plain"]
    for size, layout in enumerate(order, 10):
        df = spark.range(size).select(F.col("id").alias("k"), (F.col("id") % 2).alias("m"))
        name = write_table(df, "t", database, comment="x", column_docs={"m": "half"}, **LAYOUTS[layout])
        rows = size
        table = spark.table(name)
        assert table.groupBy("k").count().count() == size
        assert table.join(spark.table(name).withColumnRenamed("m", "n"), "k").count() == size
        assert table.schema["m"].metadata["comment"] == "half" and relation_kind(spark, database, "t") == "table"
    assert spark.sql(f"SHOW TABLES IN {database}").count() == 1
    assert spark.sql(f"SHOW TABLES IN {database}_versions").count() == 2


def test_bucketed_tables_join_without_a_shuffle(spark):
    database = new_namespace(spark, "buckets")
    name = write_table(spark.range(100).toDF("k"), "t", database, bucket_by=(4, "k"))
    plan = plan_text(spark.table(name).hint("merge").join(spark.table(name), "k"), "formatted")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_tables_of_other_tools_are_replaced(spark):
    database = new_namespace(spark, "foreign")
    spark.range(2).write.saveAsTable(f"{database}.t")
    assert spark.table(write_table(spark.range(5), "t", database)).count() == 5
    publish_view(spark, "t", database, "SELECT 1 AS x")
    assert relation_kind(spark, database, "t") == "view"


def test_merged_groups_read_only_their_months(spark):
    """Orders without a month form a partition and groups of their own."""
    database = new_namespace(spark, "months")
    schema = "order_key long, customer_key long, region_name string, order_month date, total_quantity decimal(22,2), net_sales_amount decimal(36,4)"
    january, may = datetime.date(2024, 1, 1), datetime.date(2024, 5, 1)
    row = lambda key, month, amount: (key, key, "ASIA", month, Decimal(1), Decimal(amount))
    first = spark.createDataFrame([row(1, january, 10), row(2, may, 20), row(3, None, 30), row(4, None, 40)], schema)
    write_table(first, "fct", database, partition_by=("order_month",))
    fct = spark.table(f"{database}.fct")
    mart, changed = models.mart_sales_by_region(fct).checkpoint(), spark.createDataFrame([(1,), (3,)], "order_key long")
    before = incremental.groups_of(fct, changed).checkpoint()
    # Order 3 changes its amount, order 1 loses its month.
    content = spark.createDataFrame([row(1, None, 10), row(3, None, 31), row(4, None, 40)], schema)
    replace_partitions(content.select(fct.columns), "fct", database, "order_month", [january, None])
    merged = incremental.merge_mart_groups(mart, before, spark.table(f"{database}.fct"), changed)
    filters = re.findall(r"PartitionFilters: (.*)", plan_text(merged, "formatted"))
    assert any("isnull(order_month" in own for own in filters), plan_text(merged, "formatted")[:6000]
    assert {r["order_month"]: (r["order_count"], r["net_sales_amount"]) for r in merged.collect()} == {may: (1, 20), None: (3, 81)}


def test_partitioned_fact_prunes_months(spark, sf0001):
    stored = builds.fct_orders_partitioned(spark, sf0001)
    assert assert_same(stored, model_jobs.FCT_ORDERS_SQL, sf0001) > 0
    month = stored.select(F.min("order_month")).first()[0]
    one = stored.where(F.col("order_month") == F.lit(month))
    plan = plan_text(one, "formatted")
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert one.count() == stored.where(F.col("order_month") == month).count()


def test_view_reads_current_source(spark, sf0001):
    sources = register_sources(spark, sf0001, new_namespace(spark, "src"))
    database = new_namespace(spark, "views")
    refresh.publish_staging_views(spark, sources, database, ("stg_tpch__orders",))
    before = spark.table(f"{database}.stg_tpch__orders").count()
    copy = os.path.join(_scratch(), "orders.parquet")
    SourceSet(root=sf0001).raw(spark, "src_orders").limit(5).write.parquet(copy)
    point_table_at(spark, sources.database, "src_orders", copy)
    assert spark.table(f"{database}.stg_tpch__orders").count() == 5 < before
    publish_view(spark, "stg_tpch__orders", database, "SELECT 1 AS x")
    assert spark.table(f"{database}.stg_tpch__orders").columns == ["x"]


def _manifest(df):
    return {r.relation: (r.kind, r.row_count) for r in df.collect()}


class _Stop(Exception):
    pass


def test_incremental_merge_equals_rebuild(spark, sf0001):
    for cutoff in ("2019-06-01 00:00:00", "2023-07-01 00:00:00", "2030-01-01 00:00:00"):
        merged = builds.incremental_fct_orders(spark, sf0001, cutoff)
        assert assert_same(merged, model_jobs.FCT_ORDERS_SQL, sf0001) > 0


def test_stream_resumes_and_equals_batch_mart(spark, sf0001):
    src = SourceSet(root=sf0001)
    state = _scratch()
    orders_landing, lines_landing = os.path.join(state, "orders"), os.path.join(state, "lines")
    orders = src.raw(spark, "src_orders")
    lines = src.raw(spark, "src_lineitems")
    database = "stream_" + uuid.uuid4().hex[:8]
    split = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    orders.where(F.col("o_loaded_at") >= split).write.parquet(orders_landing)
    lines.where(F.col("l_loaded_at") < split).write.parquet(lines_landing)
    run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    # What was taken in once is never read again: these files are no longer readable.
    for landing in (orders_landing, lines_landing):
        for name in os.listdir(landing):
            if name.endswith(".parquet"):
                with open(os.path.join(landing, name), "wb") as file:
                    file.write(b"made unreadable for the test")
    orders.where(F.col("o_loaded_at") < split).write.mode("append").parquet(orders_landing)
    lines.where(F.col("l_loaded_at") >= split).write.mode("append").parquet(lines_landing)
    mart = run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    assert assert_same(mart, model_jobs.MART_SALES_BY_REGION_SQL, sf0001) > 0
    again = run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    assert _rows(again) == _rows(mart)


def test_writing_jobs_match_sql(spark, sf0001):
    assert assert_same(masking_jobs.masked_copy_sink(spark, sf0001), masking_jobs.MASKED_COPY_SINK_SQL, sf0001)
    assert assert_same(masking_jobs.publish_role_views(spark, sf0001), masking_jobs.PUBLISH_ROLE_VIEWS_SQL, sf0001)
    assert assert_same(builds.build_address_table(spark, sf0001), model_jobs.ADDRESS_TABLE_SQL, sf0001)
    assert assert_same(builds.model_scan(spark, sf0001), model_jobs.DIM_CUSTOMERS_SQL, sf0001)
    assert assert_same(builds.ephemeral_step(spark, sf0001), model_jobs.INT_ORDERS_WITH_ITEMS_SQL, sf0001)
    assert assert_same(builds.publish_staging_views(spark, sf0001), builds.PUBLISH_STAGING_VIEWS_SQL, sf0001)
    from martsmith.docs import MODEL_DOCS

    table_doc, column_docs = MODEL_DOCS["dim_customers"]
    docs = {r.column_name: r.description for r in builds.documented_table(spark, sf0001).collect()}
    assert docs == {None: table_doc, **column_docs}
    assert assert_same(masking_jobs.masked_sql_query(spark, sf0001), masking_jobs.MASKED_SQL_QUERY_SQL, sf0001)


def test_replace_partitions_touches_only_named_months(spark):
    import datetime

    from martsmith.sinks.tables import replace_partitions

    database = new_namespace(spark, "parts")
    jan, feb, mar = (datetime.date(2024, m, 1) for m in (1, 2, 3))
    first = spark.createDataFrame([(1, jan), (2, feb), (3, feb)], "k bigint, m date")
    write_table(first, "t", database, partition_by=("m",))
    replace_partitions(spark.createDataFrame([(4, mar)], "k bigint, m date"), "t", database, "m", [feb, mar])
    got = sorted((r.k, r.m) for r in spark.table(f"{database}.t").collect())
    assert got == [(1, jan), (4, mar)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {stored_version(spark, database, 't')}").collect())
    assert parts == ["m=2024-01-01", "m=2024-03-01"]


def test_checks_on_a_stored_build_equal_checks_on_sources(spark, sf0001):
    from martsmith.jobs import checks as check_jobs

    assert assert_same(check_jobs.check_build(spark, sf0001), check_jobs.CHECK_SUITE_SQL, sf0001) == 22
    with pytest.raises(ValueError):
        refresh.refresh(spark, BuildInputs(sources=SourceSet(root=sf0001)), new_namespace(spark, "x"), only=("address",))


def test_stream_replay_after_stop_between_fact_and_mart(spark, sf0001, monkeypatch):
    from martsmith.streaming import sales_stream

    src = SourceSet(root=sf0001)
    state = _scratch()
    orders_landing, lines_landing = os.path.join(state, "orders"), os.path.join(state, "lines")
    orders = src.raw(spark, "src_orders")
    lines = src.raw(spark, "src_lineitems")
    database = "replay_" + uuid.uuid4().hex[:8]
    split = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    orders.where(F.col("o_loaded_at") < split).write.parquet(orders_landing)
    lines.where(F.col("l_loaded_at") < split).write.parquet(lines_landing)
    run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    orders.where(F.col("o_loaded_at") >= split).write.mode("append").parquet(orders_landing)
    lines.where(F.col("l_loaded_at") >= split).write.mode("append").parquet(lines_landing)

    real_write = sales_stream._write

    def stop_before_mart(df, name, database, partition_by=()):
        if name == "mart_sales_by_region":
            raise RuntimeError("stopped")
        real_write(df, name, database, partition_by)

    monkeypatch.setattr(sales_stream, "_write", stop_before_mart)
    with pytest.raises(Exception):
        run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    monkeypatch.setattr(sales_stream, "_write", real_write)
    mart = run_sales_stream(spark, orders_landing, lines_landing, src, database, os.path.join(state, "s"))
    assert assert_same(mart, model_jobs.MART_SALES_BY_REGION_SQL, sf0001) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["quarantined_rows", "refresh_cleansed_marts"])
def test_cleansed_builds_match_sql(spark, data_root, folder, name):
    source_dir = os.path.join(data_root, folder)
    assert assert_same(getattr(builds, name)(spark, source_dir), getattr(builds, f"{name.upper()}_SQL"), source_dir)
