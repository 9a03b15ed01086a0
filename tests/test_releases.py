"""Releases: one build at a time, only if it passed, and back again."""

from __future__ import annotations

import pytest

from martsmith.operators.checks import Check
from martsmith.plans import releases
from martsmith.plans.cleansing import MARTS
from martsmith.sinks.tables import new_namespace, publish_view, write_table

KEYS_ARE_THERE = (Check("dim_customers", "customer_key", "not_null"),)


@pytest.fixture
def published(spark, monkeypatch):
    """Builds here hold three small tables and are checked as they are."""
    monkeypatch.setattr(
        releases.refresh, "stored_models", lambda spark, build: {name: spark.table(f"{build}.{name}") for name in MARTS}
    )
    return new_namespace(spark, "published")


def build(spark, published, rows, tables=MARTS):
    name = releases.new_build(spark, published)
    for table in tables:
        write_table(spark.range(rows).withColumnRenamed("id", "customer_key"), table, name)
    return name


def seen(session):
    return [session.table(name).count() for name in MARTS]


def test_readers_see_whole_builds(spark, published):
    with pytest.raises(LookupError):
        releases.open_released(spark, published)
    releases.release(spark, build(spark, published, 2), published, KEYS_ARE_THERE)
    reader = releases.open_released(spark, published)
    build(spark, published, 9, MARTS[:1])  # stopped after its first table
    later = build(spark, published, 5)
    assert seen(reader) == seen(releases.open_released(spark, published)) == [2, 2, 2]
    releases.release(spark, later, published, KEYS_ARE_THERE)
    assert seen(reader) == [2, 2, 2] and seen(releases.open_released(spark, published)) == [5, 5, 5]
    releases.restore(spark, 1, published)
    assert seen(releases.open_released(spark, published)) == [2, 2, 2]
    releases.restore(spark, 2, published)
    assert seen(releases.open_released(spark, published)) == [5, 5, 5]
    with pytest.raises(ValueError):
        releases.restore(spark, 3, published)


def test_a_failing_build_is_not_released(spark, published):
    releases.release(spark, build(spark, published, 2), published, KEYS_ARE_THERE)
    bad = build(spark, published, 3)
    publish_view(spark, "dim_customers", bad, "SELECT CAST(NULL AS bigint) AS customer_key")
    report = releases.release(spark, bad, published, KEYS_ARE_THERE)
    assert [row["failures"] for row in report.collect()] == [1]
    assert seen(releases.open_released(spark, published)) == [2, 2, 2]
    assert len(releases.releases(spark, published)) == 1
