"""Data-quality checks over built models.

Three kinds of check are declared on the models: ``not_null``, ``unique`` and
``relationships``. Each has a row-level form that returns the failing rows (or keys),
and a counting form used by the suite, which pre-aggregates by key before any shuffle
so that a key held by a large share of the rows moves as one partial count per task.

``run_checks`` evaluates any list of checks as one Spark query and reports one row per
check: ``(model, column_name, check_name, failures, passed)``. No check stops the
others; the caller decides whether a failure is an error.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    """One declared check: ``model.column`` must satisfy ``name``.

    For ``relationships``, ``parent`` names the ``(model, column)`` every non-NULL
    value must appear in.
    """

    model: str
    column: str
    name: str
    parent: tuple[str, str] | None = None


def _unique_and_not_null(model: str, column: str) -> tuple[Check, Check]:
    return Check(model, column, UNIQUE), Check(model, column, NOT_NULL)


# The 22 checks declared on the sales mart's models.
DECLARED_CHECKS: tuple[Check, ...] = (
    *_unique_and_not_null("stg_tpch__customers", "customer_key"),
    *_unique_and_not_null("stg_tpch__nations", "nation_key"),
    *_unique_and_not_null("stg_tpch__regions", "region_key"),
    *_unique_and_not_null("stg_tpch__orders", "order_key"),
    Check("stg_tpch__orders", "customer_key", NOT_NULL),
    Check("stg_tpch__orders", "customer_key", RELATIONSHIPS, ("stg_tpch__customers", "customer_key")),
    Check("stg_tpch__lineitems", "order_key", NOT_NULL),
    Check("stg_tpch__lineitems", "order_key", RELATIONSHIPS, ("stg_tpch__orders", "order_key")),
    *_unique_and_not_null("int_orders_with_items", "order_key"),
    *_unique_and_not_null("dim_customers", "customer_key"),
    *_unique_and_not_null("fct_orders", "order_key"),
    Check("fct_orders", "net_sales_amount", NOT_NULL),
    Check("mart_sales_by_region", "region_name", NOT_NULL),
    Check("mart_sales_by_region", "order_month", NOT_NULL),
    Check("mart_sales_by_region", "net_sales_amount", NOT_NULL),
)


# -- row-level forms -----------------------------------------------------------------


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty strings are not NULL)."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Each non-NULL key (all ``columns`` non-NULL) held by more than one row, with
    ``occurrences``, the number of rows holding it."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``; repeats kept.

    A child key may hold a large share of the rows (one order owns a tenth of all
    lines). The anti join's result feeds nothing that depends on its partitioning, so
    adaptive execution splits such a key's partition at run time. Counting forms
    (``orphan_keys``) aggregate per key first instead.
    """
    parent_keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Each distinct non-NULL child key with no parent, with ``failures``, the number of
    child rows holding it. The child is counted per key before it is shuffled."""
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    parent_keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return counts.join(parent_keys, column, "left_anti")


def out_of_range(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows where any bounded column lies outside its closed range; NULL passes."""
    failing = [
        (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)) for c, (lo, hi) in bounds.items()
    ]
    cond = reduce(lambda a, b: a | b, failing)
    return df.where(F.coalesce(cond, F.lit(False)))


def unaccepted_values(df: DataFrame, column: str, accepted: tuple[str, ...]) -> DataFrame:
    """Each distinct non-NULL value outside ``accepted`` (exact comparison), with
    ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# -- the suite -----------------------------------------------------------------------


def _check_row(model: str, column: str, check: str, failures) -> "F.Column":
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    )


def _explode(summary: DataFrame, rows: list) -> DataFrame:
    return summary.select(F.inline(F.array(*rows)))


def _model_counts(model: str, df: DataFrame, model_checks: list[Check]) -> DataFrame | None:
    """The ``not_null`` and ``unique`` failures of one model in a single pass.

    With one unique key, rows are counted per key (partially, before the shuffle) and
    the NULL counts of the other checked columns ride along; the NULL-key group gives
    the key's own NULL count. Otherwise a global aggregation counts the NULLs and each
    unique key gets its own grouping.
    """
    nulls = [c for c in model_checks if c.name == NOT_NULL]
    uniques = [c for c in model_checks if c.name == UNIQUE]
    if not nulls and not uniques:
        return None
    if len(uniques) == 1:
        key = uniques[0].column
        others = [c for c in nulls if c.column != key]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c.column).isNull()).alias(f"_n{i}") for i, c in enumerate(others)],
        )
        summary = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_dup"),
            F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias("_keynull"),
            *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(others))],
        )
        rows = [_check_row(model, key, UNIQUE, F.col("_dup"))]
        rows += [_check_row(model, c.column, NOT_NULL, F.col("_keynull")) for c in nulls if c.column == key]
        rows += [_check_row(model, c.column, NOT_NULL, F.col(f"_n{i}")) for i, c in enumerate(others)]
        return _explode(summary, rows)
    parts = []
    if nulls:
        summary = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_n{i}") for i, c in enumerate(nulls)])
        parts.append(_explode(summary, [_check_row(model, c.column, NOT_NULL, F.col(f"_n{i}")) for i, c in enumerate(nulls)]))
    for c in uniques:
        dup = duplicate_keys(df, c.column).agg(F.count(F.lit(1)).alias("_dup"))
        parts.append(_explode(dup, [_check_row(model, c.column, UNIQUE, F.col("_dup"))]))
    return reduce(DataFrame.unionByName, parts)


def run_checks(models: dict[str, DataFrame], checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate ``checks`` over the named model frames; one row per check.

    Each model is read once for all of its ``not_null`` and ``unique`` checks, and
    each ``relationships`` check counts the child per key before its anti join.
    Failure counts: ``not_null`` rows with NULL; ``unique`` distinct non-NULL values
    held by more than one row; ``relationships`` child rows whose non-NULL key has no
    parent.
    """
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.name not in (NOT_NULL, UNIQUE, RELATIONSHIPS):
            raise ValueError(f"unknown check {c.name!r}")
        by_model.setdefault(c.model, []).append(c)
    parts: list[DataFrame] = []
    for model, model_checks in by_model.items():
        counts = _model_counts(model, models[model], model_checks)
        if counts is not None:
            parts.append(counts)
        for c in model_checks:
            if c.name != RELATIONSHIPS:
                continue
            if c.parent is None:
                raise ValueError(f"relationships check on {model}.{c.column} needs a parent")
            parent_model, field = c.parent
            orphans = orphan_keys(models[model], c.column, models[parent_model], field)
            summary = orphans.agg(F.sum("failures").alias("_orphans"))
            parts.append(_explode(summary, [_check_row(model, c.column, RELATIONSHIPS, F.col("_orphans"))]))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
