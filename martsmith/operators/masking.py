"""Tag-driven masking of personal data, and role clearances.

A column carries masking tags in its metadata (key ``masking_tags``: tag name to tag
value). Each tag name has a policy that names the clearance role whose holders see the
plain value; everybody else sees the value masked by the tag's value (the method):

* cleared reader: the value unchanged;
* otherwise the empty string stays empty;
* method ``mask_hash``: other text becomes its lowercase hex SHA-256 and NULL stays
  NULL, so pseudonyms still join and group;
* any other method (``mask_anonymous``, or one that is not known): everything else, NULL
  included, becomes ``'***'``, and in columns that are not text NULL.

Further methods are SQL expressions of the column, passed as ``methods``; they may suit
number and date columns too.

Clearance and method are fixed per column and reader, so they are resolved while the
plan is built and every masked column is one ``CASE`` expression in a single
projection on the executors: no shuffle, no Python. Masking in a library is not a
security boundary -- anyone who can read the stored files sees plain text; for
untrusted readers write a masked copy (``write_masked_copies``).

Roles inherit the roles granted to them, transitively; names are compared without
regard to case. The closure of the grants graph is computed with iterative joins.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.sinks.tables import VIEW_TAGS, publish_view, relation_properties

TAG_METADATA_KEY = "masking_tags"
MASKING_ENTRY_TYPE = "masking_policy"
MASK_HASH = "mask_hash"
MASK_ANONYMOUS = "mask_anonymous"
# Method -> SQL of the masked value, where {column} stands for the column.
DEFAULT_METHODS: dict[str, str] = {MASK_HASH: "sha2({column}, 256)"}

# Masking tag -> the clearance role that sees plain values.
DEFAULT_POLICIES: dict[str, str] = {
    "masking_policy_secure_level_1": "SECURE_LEVEL_1",
    "masking_policy_secure_level_2": "SECURE_LEVEL_2",
}

# The clearance roles, lowest first.
CLEARANCE_ROLES = ("SECURE_LEVEL_0", "SECURE_LEVEL_1", "SECURE_LEVEL_2")

_REDACTED_SQL = "'***'"


# -- tags ----------------------------------------------------------------------------


def resolve_tags(column_tags: DataFrame) -> DataFrame:
    """Effective masking tags from a tag declaration table.

    Only entries of type ``masking_policy`` count. For each (table, column, tag name)
    the declaration with the highest ``tag_id`` wins. Output: ``table_name,
    column_name, tag_name, tag_value``.
    """
    return (
        column_tags.where(F.col("entry_type") == MASKING_ENTRY_TYPE)
        .groupBy("table_name", "column_name", "tag_name")
        .agg(F.max_by("tag_value", "tag_id").alias("tag_value"))
    )


def table_tags(resolved: DataFrame, table: str) -> dict[str, dict[str, str]]:
    """The resolved tags of one table as ``{column: {tag_name: tag_value}}``.

    The result is bounded by the number of columns of the table.
    """
    rows = resolved.where(F.col("table_name") == table).collect()
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["tag_name"]] = r["tag_value"]
    return out


def tag_columns(
    df: DataFrame,
    tags: dict[str, dict[str, str]],
    policies: dict[str, str] = DEFAULT_POLICIES,
) -> DataFrame:
    """Store masking tags in the columns' metadata, merged with what is already there.

    Raises ``ValueError`` for an unknown column or tag name and for a column given two
    masking tags. Any tag value is accepted: one that names no method redacts.
    Columns not named keep their metadata; a tagged column's tags are replaced.
    """
    fields = {f.name: f for f in df.schema.fields}
    for column, column_tags in tags.items():
        if column not in fields:
            raise ValueError(f"tag on unknown column {column!r}")
        for name in column_tags:
            if name not in policies:
                raise ValueError(f"unknown masking tag {name!r} on {column!r}")
        if len(column_tags) > 1:
            raise ValueError(f"column {column!r} has more than one masking tag")
    out = df
    for column, column_tags in tags.items():
        meta = dict(fields[column].metadata)
        meta[TAG_METADATA_KEY] = dict(column_tags)
        out = out.withMetadata(column, meta)
    return out


def tags_of(df: DataFrame) -> dict[str, dict[str, str]]:
    """The masking tags stored in a frame's schema."""
    return {
        f.name: dict(f.metadata[TAG_METADATA_KEY])
        for f in df.schema.fields
        if f.metadata.get(TAG_METADATA_KEY)
    }


# -- policies ------------------------------------------------------------------------


def _quote(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def mask_sql(
    column: str,
    method: str,
    cleared: bool,
    data_type: T.DataType = T.StringType(),
    methods: dict[str, str] = DEFAULT_METHODS,
) -> str:
    """SQL expression of one masking policy applied to ``column``, of the column's type."""
    c = _quote(column)
    if cleared:
        return c
    if not isinstance(data_type, T.StringType):
        known = method in methods and method not in DEFAULT_METHODS
        masked = methods[method].format(column=c) if known else "NULL"
        return f"CAST({masked} AS {data_type.simpleString()})"
    masked = methods[method].format(column=c) if method in methods else _REDACTED_SQL
    return f"CASE WHEN length({c}) = 0 THEN {c} ELSE {masked} END"


def masked_projection(
    schema: T.StructType,
    held_roles: set[str],
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> list[str]:
    """``SELECT`` expressions that mask every tagged column of ``schema`` for a reader
    holding ``held_roles``; untagged columns pass through, order kept."""
    held = {r.upper() for r in held_roles}
    exprs = []
    for f in schema.fields:
        column_tags = f.metadata.get(TAG_METADATA_KEY) or {}
        if not column_tags:
            exprs.append(_quote(f.name))
            continue
        ((tag, method),) = column_tags.items()
        required = policies.get(tag)
        cleared = required is not None and required.upper() in held
        exprs.append(f"{mask_sql(f.name, method, cleared, f.dataType, methods)} AS {_quote(f.name)}")
    return exprs


def apply_masks(
    df: DataFrame,
    held_roles: set[str],
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> DataFrame:
    """Mask every tagged column of ``df`` for a reader holding ``held_roles``.

    Other columns, column order and row count are unchanged. Filters placed on the
    result test the masked values.
    """
    return df.selectExpr(*masked_projection(df.schema, held_roles, policies, methods))


def clearance_flags(held_roles: set[str], policies: dict[str, str] = DEFAULT_POLICIES) -> dict[str, bool]:
    """``{tag name: cleared}`` for a reader holding ``held_roles``."""
    held = {r.upper() for r in held_roles}
    return {tag: role.upper() in held for tag, role in policies.items()}


# -- roles ---------------------------------------------------------------------------


def _edges(grants: DataFrame) -> DataFrame:
    return grants.select(
        F.upper("grantee_role").alias("role_name"), F.upper("granted_role").alias("inherited")
    ).distinct()


def role_closure(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Every (role, inherited role) pair of the given ``roles`` (column ``role_name``, upper
    case), transitively; each role inherits itself.

    Each round follows one more grant from the roles reached last, so only what the asked-for
    roles can reach is visited; rounds stop when nothing new is reached, so cycles end. Every
    round is checkpointed, keeping the plan small.
    """
    edges = _edges(grants)
    reach = roles.distinct().select("role_name", F.col("role_name").alias("inherited")).checkpoint()
    latest = reach
    while not latest.isEmpty():
        onward = latest.alias("a").join(edges.alias("b"), F.col("a.inherited") == F.col("b.role_name"))
        latest = onward.select("a.role_name", "b.inherited").distinct()
        latest = latest.join(reach, ["role_name", "inherited"], "left_anti").checkpoint()
        reach = reach.unionByName(latest).checkpoint()
    return reach


def role_clearances(grants: DataFrame, roles: tuple[str, ...] = ("SECURE_LEVEL_1", "SECURE_LEVEL_2")) -> DataFrame:
    """One row per role named in ``grants``: ``role_name`` and, for each clearance role
    ``SECURE_LEVEL_N``, a boolean ``level_N`` telling whether the role holds it."""
    edges = _edges(grants)
    named = edges.select("role_name").union(edges.select("inherited"))
    closure = role_closure(grants, named)
    flags = [
        F.bool_or(F.col("inherited") == F.lit(r.upper())).alias("level_" + r.rsplit("_", 1)[1])
        for r in roles
    ]
    return closure.groupBy("role_name").agg(*flags)


def roles_held_by(grants: DataFrame, roles: tuple[str, ...]) -> dict[str, set[str]]:
    """For each of ``roles``: itself and every role it inherits (upper case).

    An unknown role holds only itself. The result
    is bounded by the number of roles.
    """
    names = [r.upper() for r in roles]
    asked = grants.sparkSession.createDataFrame([(name,) for name in names], "role_name string")
    rows = role_closure(grants, asked).select("role_name", "inherited").collect()
    held = {n: {n} for n in names}
    for r in rows:
        held[r["role_name"]].add(r["inherited"])
    return held


def roles_held(grants: DataFrame, role: str) -> set[str]:
    """The roles ``role`` holds: itself and everything it inherits (upper case)."""
    return roles_held_by(grants, (role,))[role.upper()]


def read_as(
    df: DataFrame,
    role: str,
    grants: DataFrame,
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> DataFrame:
    """``df`` as ``role`` sees it: each tagged column masked unless the role holds the
    column's clearance, directly or through inherited roles."""
    return apply_masks(df, roles_held(grants, role), policies, methods)


def masked_view_sql(
    relation: str,
    schema: T.StructType,
    held_roles: set[str],
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> str:
    """``SELECT`` text of a view that masks ``relation`` on every read."""
    return f"SELECT {', '.join(masked_projection(schema, held_roles, policies, methods))} FROM {relation}"


def tagged_relation(
    spark: SparkSession, database: str, name: str, policies: dict[str, str] = DEFAULT_POLICIES
) -> DataFrame:
    """A stored table or view with its masking tags: those of its columns, and those declared
    on the view itself, which come first."""
    qualified = f"{_quote(database)}.{_quote(name)}"
    properties = relation_properties(spark, database, name)
    return tag_columns(spark.table(qualified), json.loads(properties.get(VIEW_TAGS, "{}")), policies)


def publish_masked(
    spark: SparkSession,
    database: str,
    published: str,
    held_roles: set[str],
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> None:
    """Publish every relation of ``database`` under its own name in the namespace ``published``,
    as a view that masks it for readers holding ``held_roles`` (see ``roles_held``)."""
    for t in spark.catalog.listTables(database):
        if not t.isTemporary:
            schema = tagged_relation(spark, database, t.name, policies).schema
            relation = f"{_quote(database)}.{_quote(t.name)}"
            publish_view(spark, t.name, published, masked_view_sql(relation, schema, held_roles, policies, methods))


def stack_by_role(frames: dict[str, DataFrame], role_column: str = "reader_role") -> DataFrame:
    """Union frames of equal columns, each prefixed with its role."""
    parts = [df.select(F.lit(role.upper()).alias(role_column), "*") for role, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
