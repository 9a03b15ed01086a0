"""The bitmaps that tell a merge which months of the order fact to open."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from martsmith.plans import incremental, models, order_months
from martsmith.sinks.tables import new_namespace, write_table

MONTHS = [datetime.date(2024, month, 1) for month in range(1, 9)]
SCHEMA = "order_key long, order_month date, net_sales_amount long"


@pytest.fixture
def fact(spark, monkeypatch):
    """Eight months and one without a name, of 500 orders each; one order key is NULL."""
    monkeypatch.setattr(models, "FCT_ORDERS_COLUMNS", ("order_key", "order_month", "net_sales_amount"))
    database = new_namespace(spark, "bitmaps")
    rows = [(at * 7_919, ([*MONTHS, None])[at % 9], at) for at in range(4_500)] + [(None, MONTHS[0], 0)]
    write_table(spark.createDataFrame(rows, SCHEMA), "fct_orders", database, partition_by=("order_month",))
    return database


def _keys(spark, *keys):
    return spark.createDataFrame([(key,) for key in keys], "order_key long")


def _opened(frame):
    """The months whose files a query reads."""
    return {re.search(r"order_month=([^/]+)", path)[1] for path in frame.inputFiles() if "fct_orders.versions" in path}


def test_a_merge_opens_only_months_that_may_hold_its_orders(spark, fact):
    keys = _keys(spark, 0, 9 * 7_919, 3 * 7_919, 5)
    assert len(_opened(incremental.stored_orders(spark, fact, keys))) == 9
    order_months.start(spark, fact)
    found = incremental.stored_orders(spark, fact, keys)
    assert _opened(found) == {"2024-01-01", "2024-04-01"}
    assert sorted(row["order_key"] for row in found.collect()) == [0, 3 * 7_919, 9 * 7_919]
    # Orders without a month have bitmaps of their own; unknown orders open nothing.
    assert order_months.months_to_open(spark, fact, _keys(spark, 8 * 7_919)) == [None]
    assert order_months.months_to_open(spark, fact, _keys(spark, 1, None)) == []
    assert incremental.stored_orders(spark, fact, _keys(spark, 1)).collect() == []


@pytest.mark.parametrize("bits", [order_months.BITS_PER_ORDER, 1_000])
def test_no_order_is_missed_and_few_months_open_in_vain(spark, fact, monkeypatch, bits):
    """With 1,000 bits an order, a month has many bitmaps."""
    monkeypatch.setattr(order_months, "BITS_PER_ORDER", bits)
    order_months.start(spark, fact)
    index = spark.table(f"{fact}.fct_orders_order_months")
    assert (index.groupBy("order_month").count().select(F.max("count")).first()[0] > 1) == (bits == 1_000)
    own = [at * 7_919 for at in range(4_500) if at % 9 == 4]
    assert order_months.months_to_open(spark, fact, _keys(spark, *own)) == [MONTHS[4]]
    assert len(order_months.months_to_open(spark, fact, _keys(spark, *[7_919 * at for at in range(9)]))) == 9


def test_merges_keep_the_bitmaps_current_even_if_stopped(spark, fact, monkeypatch):
    order_months.start(spark, fact)
    moved = spark.createDataFrame([(0, MONTHS[6], -1), (77, datetime.date(2025, 1, 1), -2)], SCHEMA)
    keys = _keys(spark, 0, 77)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(incremental, "replace_partitions", lambda *_, **__: 1 / 0)
        incremental.replace_orders_by_month(spark, fact, keys, moved)
    incremental.replace_orders_by_month(spark, fact, keys, moved)
    rows = spark.table(f"{fact}.fct_orders").where("order_key IN (0, 77)").collect()
    assert {(row["order_key"], row["order_month"], row["net_sales_amount"]) for row in rows} == {tuple(row) for row in moved.collect()}
    assert len(rows) == 2
    assert order_months.months_to_open(spark, fact, _keys(spark, 77)) == [datetime.date(2025, 1, 1)]
    assert MONTHS[6] in order_months.months_to_open(spark, fact, _keys(spark, 0))


def test_a_fact_written_anew_ignores_old_bitmaps(spark, fact):
    order_months.start(spark, fact)
    whole = spark.createDataFrame([(1, MONTHS[2], 1)], SCHEMA)
    write_table(whole, "fct_orders", fact, partition_by=("order_month",))
    assert order_months.months_to_open(spark, fact, _keys(spark, 1)) is None
    assert incremental.stored_orders(spark, fact, _keys(spark, 1)).count() == 1
