"""Source tables with declared types, and reads of built relations.

The five order-to-cash sources arrive with floating-point money and timestamps. The
scan casts them once, at the edge, to the declared types -- exact ``decimal(12,2)``
money and calendar dates -- so every model downstream works on known types. Only the
columns the staging models read are selected, so Parquet column pruning reaches the
files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.functions.scalar import MONEY


# Types the sources store their columns in, where they differ from the declared type.
STORED_TYPES = {MONEY: "double", "date": "timestamp_ntz"}


@dataclass(frozen=True)
class SourceTable:
    """A declared source: its stored name, the columns read with their declared
    types, and the column that records when a row arrived (if any)."""

    name: str
    columns: tuple[tuple[str, str], ...]
    arrival: str | None = None

    def cast_expressions(self) -> list[str]:
        return [f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns]

    def stored_schema(self) -> str:
        """DDL of the columns as stored (the read columns and the arrival column)."""
        cols = [(c, STORED_TYPES.get(t, t)) for c, t in self.columns]
        if self.arrival:
            cols.append((self.arrival, "timestamp_ntz"))
        return ", ".join(f"`{c}` {t}" for c, t in cols)


# The five sources of the sales mart, with the columns the staging models read.
SOURCE_TABLES: dict[str, SourceTable] = {
    t.name: t
    for t in (
        SourceTable("src_regions", (("r_regionkey", "int"), ("r_name", "string"))),
        SourceTable(
            "src_nations",
            (("n_nationkey", "int"), ("n_name", "string"), ("n_regionkey", "int")),
        ),
        SourceTable(
            "src_customers",
            (
                ("c_custkey", "bigint"),
                ("c_name", "string"),
                ("c_nationkey", "int"),
                ("c_mktsegment", "string"),
                ("c_acctbal", MONEY),
            ),
            arrival="c_updated_at",
        ),
        SourceTable(
            "src_orders",
            (
                ("o_orderkey", "bigint"),
                ("o_custkey", "bigint"),
                ("o_orderstatus", "string"),
                ("o_totalprice", MONEY),
                ("o_orderdate", "date"),
                ("o_orderpriority", "string"),
            ),
            arrival="o_loaded_at",
        ),
        SourceTable(
            "src_lineitems",
            (
                ("l_orderkey", "bigint"),
                ("l_linenumber", "int"),
                ("l_quantity", MONEY),
                ("l_extendedprice", MONEY),
                ("l_discount", MONEY),
                ("l_tax", MONEY),
                ("l_returnflag", "string"),
                ("l_shipdate", "date"),
            ),
            arrival="l_loaded_at",
        ),
    )
}

# The address seed: one row per account, all text except the id.
ADDRESS_SEED = "raw_address"
ADDRESS_COLUMNS = ("account_id", "country", "zip", "prefecture", "city", "address", "tel", "fax")


@dataclass(frozen=True)
class SourceSet:
    """Where the source tables live: a folder of ``<name>.parquet`` files, or a
    catalog namespace holding tables of those names."""

    root: str | None = None
    database: str | None = None

    def __post_init__(self) -> None:
        if (self.root is None) == (self.database is None):
            raise ValueError("give exactly one of root or database")

    def raw(self, spark: SparkSession, table: str) -> DataFrame:
        """The table as stored, all columns, no casts."""
        if self.root is not None:
            return spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
        return spark.table(f"`{self.database}`.`{table}`")

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """A declared source's read and arrival columns as stored, no casts.

        From a folder, the files are read with the known stored schema, so planning
        reads no file footers to infer one.
        """
        if self.root is not None:
            path = f"{self.root.rstrip('/')}/{table}.parquet"
            return spark.read.schema(SOURCE_TABLES[table].stored_schema()).parquet(path)
        return self.raw(spark, table)

    def relation_sql(self, table: str) -> str:
        """The table as a relation in SQL text, for view definitions."""
        if self.root is not None:
            path = f"{self.root.rstrip('/')}/{table}.parquet".replace("`", "``")
            return f"parquet.`{path}`"
        return f"`{self.database}`.`{table}`"


def cast_source(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of a source table, cast to their declared types.

    Text is not trimmed or case-folded, NULLs stay NULL and no row is dropped.
    """
    return df.selectExpr(*SOURCE_TABLES[table].cast_expressions())


def read_source(spark: SparkSession, sources: SourceSet, table: str) -> DataFrame:
    """Scan a source table with its declared types (every row, repeats kept)."""
    return cast_source(sources.scan(spark, table), table)


def register_sources(
    spark: SparkSession,
    root: str,
    database: str,
    tables: tuple[str, ...] | None = None,
) -> SourceSet:
    """Declare the Parquet files under ``root`` as external tables of ``database``.

    The files are neither copied nor changed; re-registering a name points it at the
    files again. Returns the namespace as a ``SourceSet``.
    """
    names = tables or tuple(SOURCE_TABLES)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        point_table_at(spark, database, name, f"{root.rstrip('/')}/{name}.parquet")
    return SourceSet(database=database)


def point_table_at(spark: SparkSession, database: str, name: str, path: str) -> None:
    """(Re)declare ``database.name`` as an external Parquet table over ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"`{database}`.`{name}`", path=path, source="parquet")


def read_model(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Read a built table or view by its stored name in ``database``."""
    return spark.table(f"`{database}`.`{name}`")
