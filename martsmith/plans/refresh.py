"""The full build of the sales mart into one target namespace.

``refresh`` loads the address seed from CSV, publishes the five staging views over the
source tables, and writes the customer dimension, the order fact, the monthly regional
mart and the tagged address table -- ten relations in all. The order totals are an
ephemeral step: computed as an input of the order fact and never stored.

Every relation is fully replaced on each run (see ``sinks.write_table``), and each
table is read back from storage by the steps after it, which cuts the lineage between
steps. So a build that stopped anywhere -- also during a write -- is repaired by
running it again, with no clean-up: the rerun ends in the same state as an
uninterrupted build.

With ``only``, just the named relations are rebuilt, from their inputs as stored now;
all other relations keep their rows, tags and descriptions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.docs import MODEL_DOCS
from martsmith.operators import masking, staging
from martsmith.plans import models
from martsmith.sinks.tables import publish_view, relation_kind, write_table
from martsmith.sources.csv import load_csv
from martsmith.sources.tables import ADDRESS_SEED, SourceSet

# The seed's declared types: account ids are 64-bit customer keys and everything else
# is text -- the street number keeps its leading zeros. With every column declared,
# loading needs no inference pass.
SEED_COLUMN_TYPES = {
    "account_id": "bigint",
    "country": "string",
    "zip": "string",
    "prefecture": "string",
    "city": "string",
    "address": "string",
    "tel": "string",
    "fax": "string",
}

VIEWS = tuple(staging.STAGING_MODELS)
TABLES = ("dim_customers", "fct_orders", "mart_sales_by_region", "address")
RELATIONS = (ADDRESS_SEED, *VIEWS, *TABLES)

# The published address model is stored under the name ``address``.
ADDRESS_MODEL = "address"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class BuildInputs:
    """What a build reads: the source tables, the seed CSV and the tag declarations.

    The seed and the tags are needed only when ``raw_address`` or ``address`` is built.
    """

    sources: SourceSet
    seed_csv: str | None = None
    column_tags: DataFrame | None = None


def _docs(name: str) -> tuple[str | None, dict[str, str]]:
    return MODEL_DOCS.get(name, (None, {}))


def _write(df: DataFrame, name: str, database: str, partition_by: tuple[str, ...] = ()) -> None:
    comment, column_docs = _docs(name)
    write_table(df, name, database, comment=comment, column_docs=column_docs, partition_by=partition_by)


def _table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def load_seed(spark: SparkSession, seed_csv: str, database: str, tags: dict | None = None) -> None:
    """Load the address seed CSV (street number kept as text) into ``raw_address``."""
    seed = load_csv(spark, seed_csv, SEED_COLUMN_TYPES)
    if tags:
        seed = masking.tag_columns(seed, tags)
    _write(seed, ADDRESS_SEED, database)


def publish_staging_views(
    spark: SparkSession, sources: SourceSet, database: str, names: Iterable[str] | None = None
) -> list[str]:
    """Create or replace the staging views (all five, or those in ``names``) over the
    current source tables, with their descriptions."""
    wanted = set(staging.STAGING_MODELS) if names is None else set(names)
    published = []
    for model in staging.STAGING_MODELS.values():
        if model.name not in wanted:
            continue
        comment, column_docs = _docs(model.name)
        publish_view(
            spark,
            model.name,
            database,
            model.view_sql(sources.relation_sql(model.source)),
            comment=comment,
            column_docs=column_docs,
            columns=model.columns,
        )
        published.append(model.name)
    return published


def staged_from_views(spark: SparkSession, database: str) -> models.StagedInputs:
    return models.StagedInputs(
        customers=_table(spark, database, "stg_tpch__customers"),
        orders=_table(spark, database, "stg_tpch__orders"),
        lineitems=_table(spark, database, "stg_tpch__lineitems"),
        nations=_table(spark, database, "stg_tpch__nations"),
        regions=_table(spark, database, "stg_tpch__regions"),
    )


def build_dim_customers(spark: SparkSession, database: str) -> None:
    _write(staged_from_views(spark, database).dim_customers(), "dim_customers", database)


def build_fct_orders(spark: SparkSession, database: str, partition_by: tuple[str, ...] = ()) -> None:
    """The order fact from the staging views and the stored customer dimension."""
    s = staged_from_views(spark, database)
    fct = models.fct_orders(
        s.orders_with_items(),
        _table(spark, database, "dim_customers"),
    )
    _write(fct, "fct_orders", database, partition_by)


def build_mart(spark: SparkSession, database: str) -> None:
    """The monthly regional mart from the stored order fact."""
    mart = models.mart_sales_by_region(_table(spark, database, "fct_orders"))
    _write(mart, "mart_sales_by_region", database)


def address_tags(column_tags: DataFrame) -> dict[str, dict[str, str]]:
    return masking.table_tags(masking.resolve_tags(column_tags), ADDRESS_MODEL)


def build_address(spark: SparkSession, database: str, tags: dict[str, dict[str, str]]) -> None:
    """The tagged address table from the stored seed."""
    raw = _table(spark, database, ADDRESS_SEED)
    address = masking.tag_columns(staging.address_table(raw), tags)
    _write(address, ADDRESS_MODEL, database)


def manifest(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """One row per relation: stored name, kind, and the rows read back from it.

    All relations are counted in one Spark job; the result is read once, so later
    changes to the relations do not alter it.
    """
    parts = []
    for name in names:
        kind = relation_kind(spark, database, name)
        if kind is None:
            raise RuntimeError(f"relation {database}.{name} is missing")
        parts.append(
            _table(spark, database, name).agg(
                F.lit(name).alias("relation"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count")
            )
        )
    rows = [tuple(r) for r in reduce(DataFrame.unionByName, parts).collect()]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def refresh(
    spark: SparkSession,
    inputs: BuildInputs,
    database: str,
    only: Iterable[str] | None = None,
    on_progress: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build the ten relations (or only those named in ``only``) into ``database``.

    Returns the manifest of the relations built. ``on_progress`` is called with each
    relation's name once it is in place.
    """
    selected = tuple(RELATIONS) if only is None else tuple(only)
    unknown = set(selected) - set(RELATIONS)
    if unknown:
        raise ValueError(f"unknown relations: {sorted(unknown)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    wanted = set(selected)
    tags: dict[str, dict[str, str]] = {}
    if wanted & {ADDRESS_SEED, ADDRESS_MODEL}:
        if inputs.column_tags is None or (ADDRESS_SEED in wanted and inputs.seed_csv is None):
            raise ValueError("building the address relations needs the seed CSV and the column tags")
        tags = address_tags(inputs.column_tags)

    def done(name: str) -> None:
        if on_progress is not None:
            on_progress(name)

    if ADDRESS_SEED in wanted:
        # The raw seed holds the same personal data, so it carries the address tags too.
        load_seed(spark, inputs.seed_csv, database, tags)
        done(ADDRESS_SEED)
    for name in publish_staging_views(spark, inputs.sources, database, wanted & set(VIEWS)):
        done(name)
    steps: list[tuple[str, Callable[[], None]]] = [
        ("dim_customers", lambda: build_dim_customers(spark, database)),
        ("fct_orders", lambda: build_fct_orders(spark, database)),
        ("mart_sales_by_region", lambda: build_mart(spark, database)),
        (ADDRESS_MODEL, lambda: build_address(spark, database, tags)),
    ]
    for name, step in steps:
        if name in wanted:
            step()
            done(name)
    return manifest(spark, database, [r for r in RELATIONS if r in wanted])


def stored_models(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The nine checked models of a build, read from ``database``: the staging views
    and the stored tables, plus the order totals, recomputed from the views since the
    build never stores them."""
    names = (*VIEWS, "dim_customers", "fct_orders", "mart_sales_by_region")
    frames = {name: _table(spark, database, name) for name in names}
    frames["int_orders_with_items"] = staged_from_views(spark, database).orders_with_items()
    return frames


def relations_in(spark: SparkSession, database: str) -> DataFrame:
    """Every table and view stored in ``database`` (name and kind)."""
    rows = [
        (t.name, relation_kind(spark, database, t.name))
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    schema = T.StructType([T.StructField("relation", T.StringType()), T.StructField("kind", T.StringType())])
    return spark.createDataFrame(rows, schema).orderBy(F.col("relation"))
