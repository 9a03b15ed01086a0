"""Jobs on a few source rows whose results are stated by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith.jobs import builds, checks, masking, models
from martsmith.plans import cleansing, comparison, history
from martsmith.plans.models import StagedInputs, fct_orders, fct_orders_from_buckets
from martsmith.sinks.tables import new_namespace, write_table
from martsmith.sources.tables import SourceSet
from tests.compare import plan_text

OLD, NEW = datetime(2024, 1, 5, 9), datetime(2024, 3, 5, 9)
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

# Made-up source rows for the test: column definitions, then the rows.
SOURCES = {
    "src_regions": ("r_regionkey int, r_name string, r_comment string", [(1, "ASIA", "")]),
    "src_nations": (
        "n_nationkey int, n_name string, n_regionkey int, n_comment string",
        [(10, "JAPAN", 1, ""), (11, "NOWHERE", 9, "")],
    ),
    "src_customers": (
        "c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string, c_acctbal double, "
        "c_mktsegment string, c_comment string, c_updated_at timestamp_ntz",
        [
            (1, "Ann", "", 10, "03-1234", 1.5, "TOYS", "", OLD),
            (1, "Ann", "", 10, "03-1234", 2.5, "CARS", "", NEW),
            (1, "Ann", "", 10, "03-1234", 2.5, "CARS", "", NEW),
            (2, None, "", 11, "0312", None, None, "", OLD),
            (3, "", "", 77, None, 0.0, "TOYS", "", OLD),
        ],
    ),
    "src_orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string, o_clerk string, o_shippriority int, o_comment string, o_loaded_at timestamp_ntz",
        [
            (100, 1, "F", 55.0, datetime(2024, 1, 1), "", "", 0, "", OLD),
            (101, 1, "x", 10.0, datetime(2024, 3, 5), "", "", 0, "", OLD),
            (101, 1, "O", 10.0, datetime(2024, 3, 5), "", "", 0, "", NEW),
            (102, None, "P", None, datetime(2024, 2, 1), "", "", 0, "", OLD),
            (103, 2, None, 1.0, datetime(2024, 2, 1), "", "", 0, "", OLD),
        ],
    ),
    "src_lineitems": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz, l_commitdate timestamp_ntz, l_receiptdate timestamp_ntz, l_shipinstruct string, "
        "l_shipmode string, l_comment string, l_loaded_at timestamp_ntz",
        [
            (key, 1, 1, line, 2.0, price, discount, tax, flag, "", OLD, OLD, OLD, "", "", "", loaded)
            for key, line, price, discount, tax, flag, loaded in [
                (100, 1, 100.0, 0.5, 0.1, "R", OLD),
                (100, 2, None, 0.0, 0.0, "r", OLD),
                (101, 1, 10.0, 0.0, 1.25, "N", OLD),
                (101, 1, 10.0, 0.0, 0.0, "N", NEW),
                (101, None, 5.0, 1.0, 0.0, None, OLD),
                (102, 1, 4.0, -0.05, 0.0, "A", OLD),
                (999, 1, 3.0, None, None, "A", OLD),
            ]
        ],
    ),
    "raw_address": (
        "account_id bigint, country string, zip string, prefecture string, city string, address string, "
        "tel string, fax string",
        [
            (1, "Japan", "12-3456", "Tokyo", "Kita", "0042", "", None),
            (1, "Japan", "12-3456", "Tokyo", "Kita", "0042", "", None),
            (2, "Japan", None, "Osaka", "Kita", "0001", "", ""),
            (2, "Japan", None, "Osaka", "Sakai", "0001", "", ""),
            (3, "Japan", None, None, None, "0001", "", ""),
        ],
    ),
    "column_tags": (
        "tag_id bigint, table_name string, column_name string, entry_type string, tag_name string, tag_value string",
        [
            (1, "address", "prefecture", "masking_policy", "masking_policy_secure_level_1", "mask_hash"),
            (2, "address", "city", "masking_policy", "masking_policy_secure_level_1", "mask_hash"),
            (3, "address", "zip", "masking_policy", "masking_policy_secure_level_2", "mask_anonymous"),
        ],
    ),
    "role_grants": ("grantee_role string, granted_role string", [("SECURE_LEVEL_2", "SECURE_LEVEL_1")]),
}

TOKYO = "ec2d191680171ca9603105aa2be38a46228a8e1c75e3ef0383c7ebbd1287110a"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("sources"))
    for name, (schema, rows) in SOURCES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(df, expected) -> None:
    assert _rows(df) == sorted(expected, key=repr)


def test_joins(spark, folder):
    pairs = models.join_orders_lines(spark, folder).where("order_key = 101").select("order_status", "line_number")
    _same(pairs, [("O", 1), ("O", 1), ("O", None), ("x", 1), ("x", 1), ("x", None)])
    places = StagedInputs.read(spark, SourceSet(root=folder)).dim_customers()
    _same(
        places.select("customer_key", "nation_name", "region_name").distinct(),
        [(1, "JAPAN", "ASIA"), (2, "NOWHERE", None), (3, None, None)],
    )
    nations = models.join_customer_nation(spark, folder)
    _same(nations.select("customer_key", "nation_name").distinct(), [(1, "JAPAN"), (2, "NOWHERE"), (3, None)])
    regions = models.join_nation_region(spark, folder)
    _same(regions.select("customer_key", "region_name").distinct(), [(1, "ASIA"), (2, None), (3, None)])


def test_address_keeps_every_value(spark, folder):
    _same(models.address_table(spark, folder), SOURCES["raw_address"][1])


def test_checks(spark, folder):
    assert [r.order_key for r in checks.check_not_null(spark, folder).collect()] == [102]
    _same(checks.check_unique(spark, folder), [(101, 2)])
    assert [r.order_key for r in checks.check_relationships(spark, folder).collect()] == [999]
    _same(checks.check_line_key_unique(spark, folder), [(101, 1, 2)])
    out_of_range = checks.check_value_range(spark, folder).select("order_key", "discount", "tax")
    _same(out_of_range, [(101, Decimal("0.00"), Decimal("1.25")), (102, Decimal("-0.05"), Decimal("0.00"))])
    _same(
        checks.check_accepted_values(spark, folder).select("column_name", "value", "occurrences"),
        [("order_status", "x", 1), ("return_flag", "r", 1)],
    )
    _same(
        checks.check_dimension_references(spark, folder).select("column_name", "missing_key", "failures"),
        [("nation_key", 77, 1), ("region_key", 9, 1)],
    )
    # Order 100 costs 100 * 0.5 * 1.1 = 55; order 101 has lines worth 22.5, 10 and 0.
    prices = checks.check_total_price_reconciles(spark, folder).select("order_key", "total_price", "line_total")
    _same(prices, [(101, Decimal("10.00"), Decimal("32.500000")), (102, None, Decimal("4.200000"))])


def test_quarantine_names_the_first_reason(spark, folder):
    _same(
        builds.quarantined_rows(spark, folder),
        [
            ("src_customers", 1, None, "repeated", 1),
            ("src_customers", 1, None, "superseded", 1),
            ("src_customers", 2, None, "no_region", 1),
            ("src_customers", 3, None, "no_region", 1),
            ("src_orders", 101, None, "superseded", 1),
            ("src_orders", 102, None, "no_customer", 1),
            ("src_orders", 103, None, "no_customer", 1),
            ("src_lineitems", 100, 2, "no_amount", 1),
            ("src_lineitems", 101, 1, "superseded", 1),
            ("src_lineitems", 102, 1, "no_order", 1),
            ("src_lineitems", 999, 1, "no_order", 1),
        ],
    )


def test_cleansed_build_passes_all_checks_and_is_replaced(spark, folder):
    database = new_namespace(spark, "cleansed")
    for _ in range(2):
        report = cleansing.refresh_cleansed(spark, SourceSet(root=folder), database)
        assert [r.passed for r in report.collect()] == [True] * 22
        _same(
            spark.table(f"{database}.mart_sales_by_region"),
            [
                ("ASIA", JAN, 1, 1, Decimal("2.00"), Decimal("50.0000"), 50.0),
                ("ASIA", MAR, 1, 1, Decimal("4.00"), Decimal("10.0000"), 10.0),
            ],
        )
        assert spark.table(f"{database}_sources.quarantine").count() == 11


def test_history_does_not_depend_on_the_runs(spark, folder):
    customers = SourceSet(root=folder).raw(spark, "src_customers")
    database = new_namespace(spark, "history")
    late, early = F.col("c_updated_at") == F.lit(NEW), F.col("c_updated_at") == F.lit(OLD)
    for part in (late, early, late):
        stored = history.take_in_customers(spark, customers.where(part), database)
    _same(stored, _rows(history.with_periods(history.customer_versions(customers))))
    periods = stored.where("customer_key = 1").select("market_segment", "valid_from", "valid_to")
    _same(periods, [("TOYS", OLD, NEW), ("CARS", NEW, None)])


def test_segment_is_that_of_the_order_date(spark, folder):
    """Order 100 predates every version of its customer; 101 falls on the day of a change."""
    _same(
        models.sales_by_segment_at_order(spark, folder),
        [
            ("TOYS", JAN, 1, 1, Decimal("50.0000")),
            ("CARS", MAR, 2, 1, Decimal("40.0000")),
            (None, FEB, 1, 0, Decimal("4.2000")),
        ],
    )


def test_compared_builds_pair_copies_of_rows(spark):
    left, right, out = (new_namespace(spark, "compare") for _ in range(3))
    schema = "a bigint, b string"
    write_table(spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], schema), "t", left)
    write_table(spark.createDataFrame([(1, None), (2, "x "), (3, "y")], schema), "t", right)
    _same(comparison.compare_builds(spark, left, right, ("t",), out), [("t", 2, 2, 1)])
    _same(
        spark.table(f"{out}.{comparison.DIFFERENCES}"),
        [
            ("t", "development", 1, '{"a":1,"b":null}'),
            ("t", "development", 1, '{"a":2,"b":"x"}'),
            ("t", "production", 1, '{"a":2,"b":"x "}'),
        ],
    )
    _same(comparison.compare_builds(spark, right, left, ("t",), out), [("t", 2, 1, 2)])
    _same(comparison.compare_builds(spark, left, left, ("t",), out), [("t", 4, 0, 0)])


@pytest.mark.parametrize("buckets", [3, 16])
def test_fact_does_not_move_the_bucketed_dimension(spark, folder, buckets):
    staged = StagedInputs.read(spark, SourceSet(root=folder))
    stored = builds.dim_customers_bucketed(spark, folder, buckets)
    _same(stored, _rows(staged.dim_customers()))
    fact = fct_orders_from_buckets(staged.orders_with_items(), stored)
    _same(fact, _rows(fct_orders(staged.orders_with_items(), staged.dim_customers())))
    assert not any("Exchange" in operator for operator in _above(plan_text(fact, "simple"), "Bucketed: true"))


def _above(plan: str, marker: str) -> list[str]:
    """The operators between the scan containing ``marker`` and the merge join above it."""
    lines = plan.split("\n")
    at = next(i for i, line in enumerate(lines) if marker in line)
    above, depth = [], len(lines[at]) - len(lines[at].lstrip(" :+-*()0123456789"))
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if indent < depth:
            if "SortMergeJoin" in line:
                return above
            above.append(line)
            depth = indent
    raise AssertionError(f"no merge join above the scan:\n{plan}")


def test_masked_join_counts_shared_cities(spark, folder):
    got = {r.prefecture_masked: tuple(r)[1:] for r in masking.masked_join(spark, folder).collect()}
    assert got[TOKYO] == (2, 1, 1, 1)
    assert got[None] == (1, 1, 0, 0)
    assert sorted(got.values()) == [(1, 1, 0, 0), (2, 1, 1, 1), (2, 1, 2, 1)]


def test_sales_by_masked_prefecture(spark, folder):
    _same(
        masking.sales_by_masked_prefecture(spark, folder),
        [
            (TOKYO, JAN, 1, 1, Decimal("50.0000")),
            (TOKYO, MAR, 2, 1, Decimal("40.0000")),
            (None, FEB, 1, 0, Decimal("4.2000")),
        ],
    )


def test_tags_on_a_view_mask_numbers_and_dates(spark, folder):
    view = masking.masked_customer_view(spark, folder).distinct()
    by_reader = {(r.reader_role, r.customer_key, r.account_balance): tuple(r)[2:] for r in view.collect()}
    assert by_reader["SECURE_LEVEL_2", 1, Decimal("1.50")] == ("Ann", "03-1234", Decimal("1.50"), OLD.date())
    assert by_reader["SECURE_LEVEL_1", 2, None] == (None, "***", None, OLD.date())
    assert by_reader["SECURE_LEVEL_0", 3, None] == ("", "***", None, JAN)
    assert by_reader["SECURE_LEVEL_0", 1, None][1:] == ("***1234", None, JAN)
