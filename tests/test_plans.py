"""Physical plan properties that matter at scale: pruned scans, pushed filters,
broadcast lookups, no Python evaluation, and no shuffle the model does not need."""

from __future__ import annotations

import re

from martsmith.jobs import models as jobs
from tests.compare import plan_text


def test_mart_scans_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.mart_sales_by_region(spark, sf001), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    lines = [s for s in schemas if "l_orderkey" in s]
    assert lines and all(
        set(f.split(":")[0] for f in s.split(",")) == {"l_orderkey", "l_quantity", "l_extendedprice", "l_discount"}
        for s in lines
    )
    assert all("comment" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(l_orderkey)]" in plan


def test_no_python_evaluation(spark, sf001):
    for df in (
        jobs.mart_sales_by_region(spark, sf001),
        jobs.fct_orders(spark, sf001),
        jobs.fn_net_amount(spark, sf001),
    ):
        plan = plan_text(df, "formatted")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_geography_lookup_is_broadcast(spark, sf001):
    plan = plan_text(jobs.dim_customers(spark, sf001), "formatted")
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_lines_are_aggregated_before_their_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.int_orders_with_items(spark, sf001), "formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Two exchanges: partial line sums by order key, and the orders by order key. The
    # order-grain grouping reuses the join's partitioning and adds none.
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2 and all(e.startswith("order_key") or e.startswith("o_orderkey") for e in exchanges)
    assert "partial_sum" in plan
