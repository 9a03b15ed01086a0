"""A hand-sized star schema whose every result is known by inspection: month ends, a
leap day, full discounts, NULL line numbers and amounts, unknown nations, regions and
customers, an order without lines and a line without an order."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from martsmith.operators import checks, staging
from martsmith.plans import models
from martsmith.plans.models import StagedInputs
from martsmith.sources.tables import cast_source

D = datetime.datetime


def _orders(spark, extra=()):
    rows = [
        (100, 1, "F", 1.0, D(2024, 1, 31), "1-URGENT"),
        (101, 1, "O", 1.0, D(2024, 1, 1), "1-URGENT"),
        (102, 1, "O", 1.0, D(2024, 2, 29), "1-URGENT"),
        (103, 2, "O", 1.0, D(2024, 1, 15), "1-URGENT"),
        (104, 7, "O", 1.0, D(2024, 1, 20), "1-URGENT"),
        (105, 1, "O", 1.0, D(2024, 1, 10), "1-URGENT"),
        (106, 1, "O", 1.0, D(2024, 1, 5), "1-URGENT"),
        *extra,
    ]
    schema = (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    )
    return spark.createDataFrame(rows, schema)


def _staged(spark, orders=None) -> StagedInputs:
    lines = spark.createDataFrame(
        [
            (100, 1, 2.0, 100.00, 0.10),
            (100, 2, 1.0, 50.00, 0.0),
            (101, 1, 3.0, 10.01, 0.05),
            (101, None, 1.0, 20.00, 0.0),
            (102, 1, 4.0, 80.00, 1.00),
            (103, 1, 5.0, 200.00, 0.25),
            (104, 1, 1.0, 30.00, 0.0),
            (106, 1, 2.0, 40.00, None),
            (999, 1, 1.0, 5.00, 0.0),
        ],
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double",
    ).selectExpr("*", "0.0D AS l_tax", "'N' AS l_returnflag", "TIMESTAMP_NTZ'2024-03-01 00:00:00' AS l_shipdate")
    customers = spark.createDataFrame(
        [(1, "c1", 10, "BUILDING", 1.0), (2, "c2", 11, "BUILDING", 1.0), (3, "c3", 99, "BUILDING", 1.0)],
        "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string, c_acctbal double",
    )
    nations = spark.createDataFrame([(10, "ALPHA", 1), (11, "BETA", 9)], "n_nationkey int, n_name string, n_regionkey int")
    regions = spark.createDataFrame([(1, "EAST")], "r_regionkey int, r_name string")
    return StagedInputs(
        customers=staging.stage_customers(cast_source(customers, "src_customers")),
        orders=staging.stage_orders(cast_source(orders if orders is not None else _orders(spark), "src_orders")),
        lineitems=staging.stage_lineitems(cast_source(lines, "src_lineitems")),
        nations=staging.stage_nations(cast_source(nations, "src_nations")),
        regions=staging.stage_regions(cast_source(regions, "src_regions")),
    )


def test_order_totals(spark):
    rows = {r.order_key: r for r in _staged(spark).orders_with_items().collect()}
    got = {k: (r.line_item_count, r.total_quantity, r.net_sales_amount) for k, r in rows.items()}
    assert got == {
        100: (2, Decimal("3.00"), Decimal("140.0000")),
        101: (1, Decimal("4.00"), Decimal("29.5095")),
        102: (1, Decimal("4.00"), Decimal("0.0000")),
        103: (1, Decimal("5.00"), Decimal("150.0000")),
        104: (1, Decimal("1.00"), Decimal("30.0000")),
        106: (1, Decimal("2.00"), None),
    }


def test_customer_dimension(spark):
    got = {(r.customer_key, r.nation_name, r.region_name) for r in _staged(spark).dim_customers().collect()}
    assert got == {(1, "ALPHA", "EAST"), (2, "BETA", None), (3, None, None)}


def test_mart(spark):
    got = {
        (r.region_name, r.order_month): (
            r.order_count,
            r.customer_count,
            r.total_quantity,
            r.net_sales_amount,
            r.avg_order_value,
        )
        for r in _staged(spark).mart_sales_by_region().collect()
    }
    assert got == {
        ("EAST", datetime.date(2024, 1, 1)): (3, 1, Decimal("9.00"), Decimal("169.5095"), pytest.approx(56.503166666666665)),
        ("EAST", datetime.date(2024, 2, 1)): (1, 1, Decimal("4.00"), Decimal("0.0000"), 0.0),
        (None, datetime.date(2024, 1, 1)): (2, 2, Decimal("6.00"), Decimal("180.0000"), 90.0),
    }


def test_repeated_order_row_doubles_its_totals(spark):
    orders = _orders(spark, extra=[(100, 1, "F", 1.0, D(2024, 1, 31), "1-URGENT")])
    rows = {r.order_key: r for r in _staged(spark, orders).orders_with_items().collect()}
    r = rows[100]
    assert (r.line_item_count, r.total_quantity, r.net_sales_amount) == (4, Decimal("6.00"), Decimal("280.0000"))
    assert len(rows) == 6


def test_four_checks_fail_once(spark):
    s = _staged(spark)
    totals = s.orders_with_items()
    dim = s.dim_customers()
    fct = models.fct_orders(totals, dim)
    report = checks.run_checks(
        {
            "stg_tpch__customers": s.customers,
            "stg_tpch__orders": s.orders,
            "stg_tpch__lineitems": s.lineitems,
            "stg_tpch__nations": s.nations,
            "stg_tpch__regions": s.regions,
            "int_orders_with_items": totals,
            "dim_customers": dim,
            "fct_orders": fct,
            "mart_sales_by_region": models.mart_sales_by_region(fct),
        }
    ).collect()
    assert len(report) == 22
    failed = {(r.model, r.column_name, r.check_name): r.failures for r in report if not r.passed}
    assert failed == {
        ("stg_tpch__orders", "customer_key", "relationships"): 1,
        ("stg_tpch__lineitems", "order_key", "relationships"): 1,
        ("fct_orders", "net_sales_amount", "not_null"): 1,
        ("mart_sales_by_region", "region_name", "not_null"): 1,
    }
