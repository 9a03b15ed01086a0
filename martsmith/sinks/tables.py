"""Table and view sinks that keep descriptions and tags.

A stored table is a name that points to a version. ``write_table`` writes the rows to a fresh
version table in the namespace ``<namespace>_versions`` and then points the name at it, by
replacing one view in the catalog. So:

* readers see the old rows or the new ones, never a mixture, a partly written version or a
  missing table, whatever the layouts of the two are: plain, partitioned or bucketed;
* a write that stops part way leaves the old rows in place, and running it again simply
  writes another fresh version -- no clean-up is needed before a rerun;
* pruning, pushdown and bucketed joins work as on the version table itself.

Files of earlier versions stay on disk until an operator removes them; the library deletes no
data. The version before the current one also keeps its catalog entry, for queries that still
read it. Descriptions (table comment, column ``comment`` metadata) and masking tags live in the
version's schema and show through the name, as long as the writer passes them again, which the
build always does.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_docs(df: DataFrame, column_docs: dict[str, str]) -> DataFrame:
    """Store column descriptions as ``comment`` metadata, merged with existing keys
    (so tags are kept). Names not among the columns are ignored."""
    out = df
    for f in df.schema.fields:
        if f.name in column_docs:
            meta = dict(f.metadata)
            meta["comment"] = column_docs[f.name]
            out = out.withMetadata(f.name, meta)
    return out


def new_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a database with a name no other run uses, in the session's warehouse."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {_q(name)}")
    return name


# Properties of a name that points to a version: the version's qualified name, and that of the
# version before.
VERSION, EARLIER_VERSION = "martsmith.version", "martsmith.earlier_version"


def relation_properties(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_q(database)}.{_q(name)}").collect()
    return {row["key"]: row["value"] for row in rows}


def _is_view(spark: SparkSession, database: str, name: str) -> bool | None:
    """Whether the catalog entry is a view; None if there is no entry."""
    qualified = f"{_q(database)}.{_q(name)}"
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(qualified):
        return None
    return spark.catalog.getTable(qualified).tableType == "VIEW"


def stored_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The version table that a stored name points to, or None if it is no such name."""
    if not _is_view(spark, database, name):
        return None
    return relation_properties(spark, database, name).get(VERSION)


def relation_kind(spark: SparkSession, database: str, name: str) -> str | None:
    """``'table'`` (rows are stored), ``'view'`` or ``None`` for a name in ``database``."""
    view = _is_view(spark, database, name)
    if view is None:
        return None
    return "view" if view and VERSION not in relation_properties(spark, database, name) else "table"


def drop_relation(spark: SparkSession, database: str, name: str) -> None:
    """Remove a name from the catalog. The files of stored rows stay."""
    view = _is_view(spark, database, name)
    if view is not None:
        spark.sql(f"DROP {'VIEW' if view else 'TABLE'} IF EXISTS {_q(database)}.{_q(name)}")


def _database_location(spark: SparkSession, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def new_version_location(spark: SparkSession, database: str, name: str) -> str:
    """A folder no earlier write used, under the namespace's location."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_database_location(spark, database)}/{name}.versions/{stamp}-{uuid.uuid4().hex[:8]}"


def _clustered(df: DataFrame, partition_by: tuple[str, ...], cluster_by: tuple[str, ...]) -> DataFrame:
    """Range-partition rows by the partition columns (then ``cluster_by``) before a
    partitioned write, so each task writes one contiguous slice -- about one file per
    task instead of one per task and partition value -- sorted by ``cluster_by``
    within each value, which lets min/max statistics skip files."""
    return df.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(*partition_by, *cluster_by)


def _point_at(spark: SparkSession, database: str, name: str, version: str, comment: str | None) -> str:
    """Let ``database.name`` show the rows of the table ``version``, in one step."""
    properties = {VERSION: version}
    view = _is_view(spark, database, name)
    before = relation_properties(spark, database, name) if view else {}
    if VERSION in before:
        properties[EARLIER_VERSION] = before[VERSION]
    elif view is False:
        # A table that another tool made under this name; a view cannot replace it in one step.
        drop_relation(spark, database, name)
    listed = ", ".join(f"{_sql_text(key)} = {_sql_text(value)}" for key, value in properties.items())
    about = f" COMMENT {_sql_text(comment)}" if comment else ""
    qualified = f"{_q(database)}.{_q(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified}{about} TBLPROPERTIES ({listed}) AS SELECT * FROM {version}")
    if EARLIER_VERSION in before:
        spark.sql(f"DROP TABLE IF EXISTS {before[EARLIER_VERSION]}")
    return qualified


def write_table(
    df: DataFrame,
    name: str,
    database: str,
    *,
    comment: str | None = None,
    column_docs: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
    bucket_by: tuple[int, str] | None = None,
) -> str:
    """Store ``df`` as table ``database.name``, fully replacing any earlier table or
    view of that name. ``name`` is the stored name (an alias of the model's own name).

    Returns the qualified name. The data are written as Parquet with the frame's schema,
    column metadata included. ``partition_by`` writes one folder per value, with rows
    range-clustered by the partition columns and ``cluster_by``. ``bucket_by`` (number, column)
    writes one sorted file per bucket, so that joins and groupings on the column read the
    table without moving its rows.
    """
    spark = df.sparkSession
    if partition_by and bucket_by:
        raise ValueError("a table is either partitioned or bucketed")
    if column_docs:
        df = with_docs(df, column_docs)
    location = new_version_location(spark, database, name)
    versions = f"{database}_versions"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(versions)}")
    version = f"{_q(versions)}.{_q(f'{name}_{uuid.uuid4().hex[:12]}')}"
    if partition_by:
        writer = _clustered(df, partition_by, cluster_by).write.partitionBy(*partition_by)
    elif bucket_by:
        buckets, column = bucket_by
        writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
    else:
        writer = df.write
    writer.format("parquet").option("path", location).saveAsTable(version)
    return _point_at(spark, database, name, version, comment)


# The folder value of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_value(path: str, column: str) -> str | None:
    marker = f"/{column}="
    if marker not in path:
        return None
    return path.split(marker, 1)[1].split("/", 1)[0]


def replace_partitions(
    df: DataFrame, name: str, database: str, column: str, values: list, cluster_by: tuple[str, ...] = ()
) -> None:
    """Replace the partitions ``column = v`` (for each ``v`` in ``values``) of the
    partitioned table ``database.name`` by the rows of ``df``, keeping all others.

    ``df`` must hold rows of those partitions only. They are written to a fresh
    version folder; then each touched partition is pointed at its new folder, added
    if new, or dropped if no row remains. Other partitions are neither read nor
    rewritten, and the name keeps pointing to the same version table. Each partition swap is atomic; rerunning the same replacement after a
    stop gives the same table.
    """
    spark = df.sparkSession
    location = new_version_location(spark, database, name)
    _clustered(df, (column,), cluster_by).write.mode("errorifexists").partitionBy(column).parquet(location)
    stored = spark.read.schema(df.schema).parquet(location).select(column).distinct().collect()
    written = {NULL_PARTITION if r[0] is None else str(r[0]) for r in stored}
    qualified = stored_version(spark, database, name)
    existing = {
        _partition_value("/" + r[0], column) for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()
    }
    def spec(value: str) -> str:
        return f"PARTITION ({_q(column)} = {'NULL' if value == NULL_PARTITION else _sql_text(value)})"

    def path(value: str) -> str:
        return _sql_text(f"{location}/{column}={value}")

    touched = {NULL_PARTITION if v is None else str(v) for v in values} | written
    added = sorted(v for v in touched if v in written and v not in existing)
    moved = sorted(v for v in touched if v in written and v in existing)
    dropped = sorted(v for v in touched if v not in written and v in existing)
    for value in moved:
        spark.sql(f"ALTER TABLE {qualified} {spec(value)} SET LOCATION {path(value)}")
    if added:
        spark.sql(f"ALTER TABLE {qualified} ADD " + " ".join(f"{spec(v)} LOCATION {path(v)}" for v in added))
    if dropped:
        spark.sql(f"ALTER TABLE {qualified} DROP " + ", ".join(spec(v) for v in dropped))
    spark.catalog.refreshTable(qualified)


# The view property that holds masking tags, as JSON.
VIEW_TAGS = "masking_tags"


def publish_view(
    spark: SparkSession,
    name: str,
    database: str,
    select_sql: str,
    *,
    comment: str | None = None,
    column_docs: dict[str, str] | None = None,
    columns: list[str] | None = None,
    tags: dict[str, dict[str, str]] | None = None,
) -> str:
    """Create or replace the persistent view ``database.name`` over ``select_sql``.

    The view stores no rows; every read runs the query against the current inputs.
    With ``columns``, each column gets its description from ``column_docs``. Masking ``tags``
    (column: {tag name: method}) are kept with the view; ``masking.tagged_relation`` reads them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    if _is_view(spark, database, name) is False:
        drop_relation(spark, database, name)
    column_list = ""
    if columns:
        docs = column_docs or {}
        items = [
            _q(c) + (f" COMMENT {_sql_text(docs[c])}" if c in docs else "") for c in columns
        ]
        column_list = f" ({', '.join(items)})"
    comment_sql = f" COMMENT {_sql_text(comment)}" if comment else ""
    tags_sql = f" TBLPROPERTIES ('{VIEW_TAGS}' = {_sql_text(json.dumps(tags))})" if tags else ""
    qualified = f"{_q(database)}.{_q(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified}{column_list}{comment_sql}{tags_sql} AS {select_sql}")
    return qualified


def describe_relation(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Stored descriptions of a relation: one row for the relation itself
    (``column_name`` NULL) and one per column, as read back from the catalog."""
    qualified = f"{_q(database)}.{_q(name)}"
    table = spark.catalog.getTable(qualified)
    rows = [(name, None, table.description)] + [
        (name, c.name, c.description) for c in spark.catalog.listColumns(qualified)
    ]
    schema = T.StructType(
        [
            T.StructField("relation", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
