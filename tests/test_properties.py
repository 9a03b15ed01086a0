"""Property tests on random small inputs with repeated rows, NULLs and hot keys: the
pre-aggregated order totals equal grouping the raw (order, line) pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martsmith.plans import models

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
AMOUNT = st.one_of(st.none(), st.integers(min_value=0, max_value=500).map(lambda c: Decimal(c) / 100))
ORDERS = st.lists(st.tuples(KEYS, st.sampled_from(["F", "O", "f"])), min_size=0, max_size=8)
LINES = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(1, 3)), AMOUNT, AMOUNT), max_size=14)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, orders, lines):
    o = spark.createDataFrame(
        [(k, 7, s) for k, s in orders],
        "order_key bigint, customer_key bigint, order_status string",
    ).selectExpr("*", "DATE'2024-01-15' AS order_date", "DATE'2024-01-01' AS order_month")
    line_rows = [(k, n, q, p) for k, n, q, p in lines]
    lf = spark.createDataFrame(
        line_rows, "order_key bigint, line_number int, quantity decimal(12,2), price decimal(12,2)"
    ).selectExpr("*", "price * (1 - 0.10BD) AS net_amount")
    return o, lf


def _brute_force(orders, lines) -> Counter:
    """Group every (order row, line row) pair of equal non-NULL key by the order's
    key and status, exactly as the model is defined."""
    groups: dict = defaultdict(lambda: [0, None, None])
    for ok, status in orders:
        for lk, number, qty, price in lines:
            if ok is None or lk != ok:
                continue
            g = groups[(ok, status)]
            g[0] += number is not None
            if qty is not None:
                g[1] = (g[1] or 0) + qty
            if price is not None:
                g[2] = (g[2] or 0) + price * (1 - Decimal("0.10"))
    return Counter((k, s, c, q, n) for (k, s), (c, q, n) in groups.items())


@SETTINGS
@given(orders=ORDERS, lines=LINES)
def test_order_totals_equal_pair_grouping(spark, orders, lines):
    o, lf = _frames(spark, orders, lines)
    got = models.orders_with_items(o, lf).collect()
    assert Counter(
        (r.order_key, r.order_status, r.line_item_count, r.total_quantity, r.net_sales_amount) for r in got
    ) == _brute_force(orders, lines)
