"""The report of the declared checks kept current through merges of late rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.jobs import builds
from martsmith.jobs.checks import CHECK_SUITE_SQL, suite_models
from martsmith.operators.checks import run_checks
from martsmith.plans import current_checks, current_mart, models
from martsmith.plans.models import StagedInputs
from martsmith.sinks.tables import new_namespace, write_table
from martsmith.sources.tables import SourceSet
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_after_a_merge_equals_a_full_run(spark, data_root, folder):
    source_dir = os.path.join(data_root, folder)
    assert assert_same(builds.check_suite_after_merge(spark, source_dir), CHECK_SUITE_SQL, source_dir) == 22


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_touched_partitions_match_sql(spark, data_root, folder):
    source_dir = os.path.join(data_root, folder)
    assert assert_same(builds.merge_touched_partitions(spark, source_dir), builds.MERGE_TOUCHED_PARTITIONS_SQL, source_dir)


def test_late_rows_mend_and_add_failures_once(spark, sf0001, monkeypatch):
    """A merge that stops is run again; late rows bring a missing order, a repeated one and lines without a key."""
    whole = StagedInputs.read(spark, SourceSet(root=sf0001))
    # A few orders are enough, each with its lines.
    some = whole.orders.where("order_key IS NOT NULL").select("order_key").distinct().orderBy("order_key").limit(8).checkpoint()
    keys = [row["order_key"] for row in some.collect()]
    orders = whole.orders.join(some, "order_key", "left_semi").dropDuplicates(["order_key"]).checkpoint()
    lines = whole.lineitems.join(some, "order_key", "left_semi").checkpoint()
    missing = F.col("order_key") == keys[0]
    early = orders.where(~missing), lines
    no_key = lines.limit(1).withColumn("order_key", F.lit(None).cast("long"))
    late = orders.where(missing | (F.col("order_key") == keys[1])), no_key

    database, dim = new_namespace(spark, "failures"), whole.dim_customers()
    fact = models.fct_orders(models.orders_with_items(*early), dim)
    write_table(fact, "fct_orders", database, partition_by=("order_month",))

    def full(orders, lines):
        staged = StagedInputs(whole.customers, orders, lines, whole.nations, whole.regions)
        return {tuple(row) for row in run_checks(suite_models(staged)).collect()}

    def kept():
        return {tuple(row) for row in current_checks.report(spark, database).collect()}

    staged = StagedInputs(whole.customers, *early, whole.nations, whole.regions)
    current_checks.start(spark, database, suite_models(staged))
    first = kept()
    assert first == full(*early)
    merge = lambda: current_checks.merge(spark, database, 1, early, late, whole.customers, dim)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(current_mart, "merge_recomputed", lambda *_: 1 / 0)
        merge()
    expected = full(*[old.unionByName(new) for old, new in zip(early, late)])
    assert expected != first
    for _ in range(2):
        merge()
        assert kept() == expected
