"""The regional mart on a few orders whose result is stated by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martsmith.operators import aggregates
from martsmith.plans import models

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture
def totals(spark):
    rows = [
        (1, 10, JAN, Decimal("2.00"), Decimal("5.0000")),
        (2, 10, JAN, Decimal("1.00"), None),
        (3, 11, JAN, Decimal("4.00"), Decimal("7.0000")),
        (4, None, JAN, Decimal("1.00"), Decimal("1.0000")),
        (5, None, JAN, Decimal("1.00"), Decimal("2.0000")),
        (6, 99, FEB, None, None),
    ]
    schema = "order_key bigint, customer_key bigint, order_month date, total_quantity decimal(22,2), net_sales_amount decimal(36,4)"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def customers(spark):
    """Customer 10 is in the dimension twice; 99 is not in it."""
    return spark.createDataFrame([(10, "ASIA"), (10, "ASIA"), (11, "ASIA")], "customer_key bigint, region_name string")


@pytest.mark.parametrize("approximate", [False, True])
def test_mart_by_hand(totals, customers, approximate):
    mart = aggregates.sales_by_region(models.regional_months(totals, customers), approximate)
    got = {(r["region_name"], r["order_month"]): r for r in mart.collect()}
    asia, none, unknown = got["ASIA", JAN], got[None, JAN], got[None, FEB]
    assert len(got) == 3
    # Customer 10's two orders count twice, once per row of the dimension.
    assert (asia["order_count"], asia["customer_count"]) == (5, 2)
    assert (asia["total_quantity"], asia["net_sales_amount"]) == (Decimal("10.00"), Decimal("17.0000"))
    assert asia["avg_order_value"] == pytest.approx(17 / 5)
    # A group of NULL customers only.
    assert (none["order_count"], none["customer_count"], none["net_sales_amount"]) == (2, 0, Decimal("3.0000"))
    assert (unknown["order_count"], unknown["customer_count"], unknown["avg_order_value"]) == (1, 1, None)


def test_masking_methods(spark):
    from martsmith.operators import masking

    level = "masking_policy_secure_level_1"
    people = spark.createDataFrame([("Ann", "x", 1234.0, 7)], "name string, note string, balance double, age int")
    tags = {"name": {level: "mask_initial"}, "note": {level: "unheard_of"}, "balance": {level: "mask_rounded"}, "age": {level: "mask_hash"}}
    tagged = masking.tag_columns(people, tags)
    methods = masking.DEFAULT_METHODS | {"mask_initial": "left({column}, 1)", "mask_rounded": "round({column}, -3)"}
    assert tuple(masking.apply_masks(tagged, set(), methods=methods).first()) == ("A", "***", 1000.0, None)
    assert tuple(masking.apply_masks(tagged, {"secure_level_1"}, methods=methods).first()) == ("Ann", "x", 1234.0, 7)
