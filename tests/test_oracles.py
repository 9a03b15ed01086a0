"""Every read-only job equals its plain-SQL statement (DuckDB) on the shared tables
and on the small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from martsmith.jobs import checks, masking, models, reports
from tests.compare import assert_same

MODULES = (models, checks, masking, reports)
# Jobs that write tables are covered in test_builds.py.
WRITERS = {"masked_copy_sink", "publish_role_views"}


def _cases():
    for module in MODULES:
        for const in sorted(dir(module)):
            if not const.endswith("_SQL") or const == "STAR_SCHEMA_SQL":
                continue
            name = const[:-4].lower()
            if hasattr(module, name) and name not in WRITERS:
                yield pytest.param(module, name, const, id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,const", list(_cases()))
def test_job_matches_sql(spark, data_root, folder, module, name, const):
    source_dir = os.path.join(data_root, folder)
    rows = assert_same(getattr(module, name)(spark, source_dir), getattr(module, const), source_dir)
    assert rows >= 0


def test_approximate_mart_is_within_tolerance(spark, sf001):
    exact = {(r[0], r[1]): r for r in models.mart_sales_by_region(spark, sf001).collect()}
    approx = models.approx_sales_by_region(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r[0], r[1])]
        assert (r.order_count, r.total_quantity, r.net_sales_amount) == (
            e.order_count,
            e.total_quantity,
            e.net_sales_amount,
        )
        assert abs(r.customer_count - e.customer_count) <= 0.05 * e.customer_count


def test_expected_types(spark, sf001):
    mart = models.mart_sales_by_region(spark, sf001)
    assert mart.schema.simpleString() == (
        "struct<region_name:string,order_month:date,order_count:bigint,customer_count:bigint,"
        "total_quantity:decimal(32,2),net_sales_amount:decimal(38,4),avg_order_value:double>"
    )
    totals = models.int_orders_with_items(spark, sf001)
    assert totals.schema.simpleString() == (
        "struct<order_key:bigint,customer_key:bigint,order_date:date,order_month:date,"
        "order_status:string,line_item_count:bigint,total_quantity:decimal(22,2),"
        "net_sales_amount:decimal(36,4)>"
    )
    lines = models.stg_lineitems(spark, sf001)
    assert dict(lines.dtypes)["net_amount"] == "decimal(26,4)"
