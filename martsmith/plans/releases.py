"""Releases: readers see all tables of one build together, and only of a build that passed.

Every build gets a namespace of its own and is never changed afterwards. The view ``releases``
in the namespace that readers know lists the released builds and the one that counts now.
Releasing a build or restoring an earlier one replaces this single view, so the tables of two
builds never mix, whatever is being built or has stopped part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import checks
from martsmith.plans import refresh
from martsmith.sinks.tables import new_namespace, publish_view, relation_kind
from martsmith.sources.tables import read_model

RELEASES = "releases"


def new_build(spark: SparkSession, published: str) -> str:
    """A fresh namespace for the next build."""
    return new_namespace(spark, f"{published}_build")


def releases(spark: SparkSession, published: str) -> list[tuple[int, str, bool]]:
    """All releases in order: number, build and whether readers see it now."""
    if relation_kind(spark, published, RELEASES) is None:
        return []
    return sorted(tuple(row) for row in read_model(spark, RELEASES, published).collect())


def current_build(spark: SparkSession, published: str) -> str | None:
    """The build that readers see now, or None before the first release."""
    return next((build for _, build, current in releases(spark, published) if current), None)


def _publish(spark: SparkSession, published: str, listed: list[tuple[int, str]], current: int) -> None:
    rows = ", ".join(f"({number}, '{build}', {str(number == current).lower()})" for number, build in listed)
    publish_view(spark, RELEASES, published, f"SELECT * FROM VALUES {rows} AS releases(release, build, is_current)")


def release(spark: SparkSession, build: str, published: str, declared: tuple = checks.DECLARED_CHECKS) -> DataFrame:
    """Let readers see ``build`` if it passes all ``declared`` checks; else they keep what they had.

    Returns the report of the checks.
    """
    report = checks.run_checks(refresh.stored_models(spark, build), declared).checkpoint()
    if report.where(~F.col("passed")).isEmpty():
        listed = [(number, name) for number, name, _ in releases(spark, published)]
        number = len(listed) + 1
        _publish(spark, published, [*listed, (number, build)], number)
    return report


def restore(spark: SparkSession, release_number: int, published: str) -> None:
    """Let readers see an earlier release again. All releases stay restorable."""
    listed = [(number, build) for number, build, _ in releases(spark, published)]
    if release_number not in dict(listed):
        raise ValueError(f"{published} has no release {release_number}")
    _publish(spark, published, listed, release_number)


def open_released(spark: SparkSession, published: str) -> SparkSession:
    """A session whose plain table names mean the build released now.

    It keeps to that build, so all its queries agree; open another one to see a later release.
    """
    build = current_build(spark, published)
    if build is None:
        raise LookupError(f"nothing has been released in {published} yet")
    session = spark.newSession()
    session.catalog.setCurrentDatabase(build)
    return session
