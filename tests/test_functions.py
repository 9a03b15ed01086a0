"""Scalar functions on hand-made values, including the edge cases of each rule."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from martsmith.functions import is_empty, month_start, net_amount, redact, safe_divide, sha256_hex, to_date, to_money


def test_month_start_and_date(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 2, 29, 0, 0),), (datetime.datetime(2024, 1, 31, 23, 59),)],
        "ts timestamp_ntz",
    )
    rows = df.select(to_date("ts").alias("d"), month_start(to_date("ts")).alias("m")).collect()
    assert [(r.d, r.m) for r in rows] == [
        (datetime.date(2024, 2, 29), datetime.date(2024, 2, 1)),
        (datetime.date(2024, 1, 31), datetime.date(2024, 1, 1)),
    ]
    assert dict(df.select(month_start(to_date("ts")).alias("m")).dtypes)["m"] == "date"


def test_net_amount_is_exact(spark):
    df = spark.createDataFrame(
        [(100.0, 0.1), (80.0, 1.0), (10.0, 1.25), (10.0, -0.05), (40.0, None), (None, 0.1)],
        "price double, discount double",
    )
    out = df.select(net_amount(to_money("price"), to_money("discount")).alias("n"))
    assert dict(out.dtypes)["n"] == "decimal(26,4)"
    assert [r.n for r in out.collect()] == [
        Decimal("90.0000"),
        Decimal("0.0000"),
        Decimal("-2.5000"),
        Decimal("10.5000"),
        None,
        None,
    ]


def test_safe_divide_never_raises(spark):
    df = spark.createDataFrame([(10.0, 4), (10.0, 0), (None, 2)], "x double, n bigint")
    assert [r.v for r in df.select(safe_divide("x", "n").alias("v")).collect()] == [2.5, None, None]


def test_hash_empty_and_redact(spark):
    df = spark.createDataFrame([("Tokyo",), ("東京都",), (" ",), ("",), (None,)], "s string")
    rows = df.select(
        sha256_hex("s").alias("h"), is_empty("s").alias("e"), redact("s").alias("r")
    ).collect()
    assert [r.h for r in rows] == [
        "ec2d191680171ca9603105aa2be38a46228a8e1c75e3ef0383c7ebbd1287110a",
        "ce76fe655d41af062f0ef4f53a509f84df667596a54921a88ac27c11a1a02db7",
        "36a9e7f1c95b82ffb99743e0c5c4ce95d83c9a430aac59f84ef3cbfab6145068",
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
        None,
    ]
    assert [r.e for r in rows] == [False, False, False, True, None]
    assert [r.r for r in rows] == ["***", "***", "***", "", "***"]
    assert df.where(F.col("s").isNull()).count() == 1
