"""Judging source lines: reasons on hand-sized input, and how often whole rows move."""

from __future__ import annotations

from martsmith.plans import cleansing
from tests.compare import plan_text


def test_lines_are_judged_where_they_meet_once(spark):
    line = lambda order, number, price, day: (order, number, price, 0.0, f"note {price}", day)
    rows = [line(1, 1, 1.0, 1), line(1, 1, 1.0, 1), line(1, 1, 2.0, 2), line(1, 70, 3.0, 1), line(1, None, 4.0, 1), line(1, None, 4.0, 2)]
    rows += [line(1, 71, None, 1), line(2, 1, 5.0, 1), line(3, 1, 6.0, 1)]
    schema = "l_orderkey long, l_linenumber int, l_extendedprice double, l_discount double, l_comment string, l_loaded_at int"
    orders = spark.createDataFrame([(1, None), (2, "no_customer"), (None, None)], "o_orderkey long, _reason string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        judged = cleansing.judge_lines(spark.createDataFrame(rows, schema), orders)
        moves = [step for step in plan_text(judged, "formatted").split("\n\n") if ") Exchange" in step and "l_comment" in step]
        got = {tuple(row)[:3] + tuple(row)[5:7]: row["_reason"] for row in judged.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(moves) == 1, moves
    assert got == {
        (1, 1, 1.0, 1, 2): "superseded",
        (1, 1, 2.0, 2, 1): None,
        (1, 70, 3.0, 1, 1): None,
        (1, None, 4.0, 1, 1): None,
        (1, None, 4.0, 2, 1): None,
        (1, 71, None, 1, 1): "no_amount",
        (2, 1, 5.0, 1, 1): "no_order",
        (3, 1, 6.0, 1, 1): "no_order",
    }
