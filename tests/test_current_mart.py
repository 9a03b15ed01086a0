"""The regional mart kept current by signed differences per customer."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from martsmith.jobs import builds, models as model_jobs
from martsmith.plans import current_mart, incremental, models
from martsmith.sinks.tables import new_namespace, write_table
from tests.compare import assert_same, normalize

JANUARY, MAY = datetime.datetime(2024, 1, 9), datetime.datetime(2024, 5, 3)
ORDERS = "order_key long, customer_key long, order_date date, order_month date, order_status string"
LINES = "order_key long, line_number int, quantity decimal(12,2), net_amount decimal(26,4)"
CUSTOMERS = "customer_key long, customer_name string, market_segment string, account_balance decimal(12,2), nation_name string, region_name string"


@pytest.fixture
def customers(spark):
    rows = [(1, "a", None, None, "JAPAN", "ASIA"), (2, "b", None, None, "JAPAN", "ASIA"), (3, "c", None, None, None, None)]
    return spark.createDataFrame(rows, CUSTOMERS)


def _orders(spark, *rows):
    return spark.createDataFrame([(key, customer, day, day and day.replace(day=1), "O") for key, customer, day in rows], ORDERS)


def _lines(spark, *rows):
    number = lambda value: None if value is None else Decimal(value)
    return spark.createDataFrame([(key, 1, number(amount), number(amount)) for key, amount in rows], LINES)


@pytest.fixture
def first_build(spark, customers):
    """Customer 1 has two orders in January; order 3 has no customer, order 4 no amount, order 5 no month."""
    database = new_namespace(spark, "current")
    orders = _orders(spark, (1, 1, JANUARY), (2, 1, JANUARY), (3, None, JANUARY), (4, 2, MAY), (5, 3, None))
    lines = _lines(spark, (1, 10), (2, 20), (3, 30), (4, None), (5, 50))
    fct = models.fct_orders(models.orders_with_items(orders, lines), customers)
    write_table(fct, "fct_orders", database, partition_by=("order_month",))
    current_mart.start(spark, database)
    return database


def _assert_current(spark, database):
    rebuilt = models.mart_sales_by_region(spark.table(f"{database}.fct_orders"))
    stored = spark.table(f"{database}.{current_mart.MART}")
    assert stored.dtypes == rebuilt.dtypes
    assert normalize(map(tuple, stored.collect())) == normalize(map(tuple, rebuilt.collect()))


def _counts(spark, database):
    rows = spark.table(f"{database}.{current_mart.MART}").where("region_name = 'ASIA'").collect()
    return {row["order_month"].month: row["customer_count"] for row in rows}


def test_moved_and_resent_orders_change_the_customer_count(spark, customers, first_build):
    _assert_current(spark, first_build)
    keys = lambda *own: spark.createDataFrame([(key,) for key in own], "order_key long")
    # Order 1 moves to May: its customer still counts in January for order 2.
    moved, lines = _orders(spark, (1, 1, MAY)), _lines(spark, (1, 10))
    assert current_mart.merge(spark, first_build, 1, keys(1), moved, lines, customers)
    _assert_current(spark, first_build)
    assert _counts(spark, first_build) == {1: 1, 5: 2}
    # Order 2 moves as well, order 4 is re-sent with an amount and order 5 is gone.
    current_mart.fold(spark, first_build)
    moved, lines = _orders(spark, (2, 1, MAY), (4, 2, MAY)), _lines(spark, (2, 20), (4, 40))
    current_mart.merge(spark, first_build, 2, keys(2, 4, 5), moved, lines, customers)
    _assert_current(spark, first_build)
    assert _counts(spark, first_build) == {5: 2}
    # Nothing changes if no order did.
    assert current_mart.merge(spark, first_build, 3, keys(), moved, lines, customers) == []
    _assert_current(spark, first_build)


@pytest.mark.parametrize("stopped_at", ["replace_orders_by_month", "in_months"])
def test_a_stopped_merge_is_rerun(spark, customers, first_build, monkeypatch, stopped_at):
    late = spark.createDataFrame([(1,), (6,)], "order_key long"), _orders(spark, (1, 1, MAY), (6, 2, JANUARY)), _lines(spark, (1, 11), (6, 60)), customers
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(incremental, stopped_at, lambda *_: 1 / 0)
        current_mart.merge(spark, first_build, 1, *late)
    for _ in range(2):
        current_mart.merge(spark, first_build, 1, *late)
        _assert_current(spark, first_build)


def test_late_rows_give_the_mart_of_a_rebuild(spark, sf0001):
    for cutoff in ("2019-06-01 00:00:00", builds.DEFAULT_CUTOFF):
        assert assert_same(builds.merge_late_sales(spark, sf0001, cutoff), model_jobs.MART_SALES_BY_REGION_SQL, sf0001) > 0
