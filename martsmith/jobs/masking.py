"""Jobs for column tags, masking policies, role clearances and masked reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.docs import MODEL_DOCS
from martsmith.functions.scalar import is_empty, redact, sha256_hex
from martsmith.jobs.models import STAR_SCHEMA_SQL
from martsmith.operators import aggregates, masking, readers, staging
from martsmith.plans.models import StagedInputs
from martsmith.plans.refresh import ADDRESS_MODEL, address_tags
from martsmith.sinks.tables import new_namespace, publish_view, write_table
from martsmith.sources.tables import SourceSet

# The role the read_as_role job reads as.
EXAMPLE_READER = "SECURE_LEVEL_1"


def _source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return SourceSet(root=source_dir).raw(spark, table)


def tagged_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """The address model with the declared masking tags stored on its columns."""
    address = staging.address_table(_source(spark, source_dir, "raw_address"))
    return masking.tag_columns(address, address_tags(_source(spark, source_dir, "column_tags")))


def _grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source(spark, source_dir, "role_grants")


def _write_address(spark: SparkSession, source_dir: str, database: str) -> str:
    comment, docs = MODEL_DOCS[ADDRESS_MODEL]
    return write_table(
        tagged_address(spark, source_dir), ADDRESS_MODEL, database, comment=comment, column_docs=docs
    )


# -- scalar building blocks ------------------------------------------------------------


def fn_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _source(spark, source_dir, "raw_address")
    return raw.select("account_id", "city", sha256_hex("city").alias("city_hash"))


FN_HASH_SQL = "SELECT account_id, city, sha256(city) AS city_hash FROM raw_address"


def fn_is_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _source(spark, source_dir, "raw_address")
    return raw.select("account_id", "fax", is_empty("fax").alias("fax_is_empty"))


FN_IS_EMPTY_SQL = "SELECT account_id, fax, length(fax) = 0 AS fax_is_empty FROM raw_address"


def fn_redact(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _source(spark, source_dir, "raw_address")
    return raw.select("account_id", "fax", redact("fax").alias("fax_redacted"))


FN_REDACT_SQL = (
    "SELECT account_id, fax, CASE WHEN length(fax) = 0 THEN fax ELSE '***' END AS fax_redacted "
    "FROM raw_address"
)


# -- tags and policies -----------------------------------------------------------------


def tagged_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective masking tags per (table, column, tag) from the tag declarations."""
    return masking.resolve_tags(_source(spark, source_dir, "column_tags"))


TAGGED_TABLE_SQL = (
    "SELECT table_name, column_name, tag_name, arg_max(tag_value, tag_id) AS tag_value "
    "FROM column_tags WHERE entry_type = 'masking_policy' "
    "GROUP BY table_name, column_name, tag_name"
)


def _policy_sql(column: str, method: str) -> str:
    masked = f"sha256({column})" if method == masking.MASK_HASH else "'***'"
    return f"CASE WHEN length({column}) = 0 THEN {column} ELSE {masked} END"


def mask_level_1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prefecture and city hashed, as a reader without level-1 clearance sees them."""
    raw = _source(spark, source_dir, "raw_address")
    return raw.selectExpr(
        "account_id",
        f"{masking.mask_sql('prefecture', masking.MASK_HASH, False)} AS prefecture_masked",
        f"{masking.mask_sql('city', masking.MASK_HASH, False)} AS city_masked",
    )


MASK_LEVEL_1_SQL = (
    f"SELECT account_id, {_policy_sql('prefecture', 'mask_hash')} AS prefecture_masked, "
    f"{_policy_sql('city', 'mask_hash')} AS city_masked FROM raw_address"
)


def mask_level_2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip, street address, phone and fax redacted, as a reader without level-2
    clearance sees them."""
    raw = _source(spark, source_dir, "raw_address")
    return raw.selectExpr(
        "account_id",
        *[
            f"{masking.mask_sql(c, masking.MASK_ANONYMOUS, False)} AS {c}_masked"
            for c in ("zip", "address", "tel", "fax")
        ],
    )


MASK_LEVEL_2_SQL = (
    "SELECT account_id, "
    + ", ".join(f"{_policy_sql(c, 'mask_anonymous')} AS {c}_masked" for c in ("zip", "address", "tel", "fax"))
    + " FROM raw_address"
)


def masked_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tagged address table masked for a reader cleared for level 1 only."""
    return masking.apply_masks(tagged_address(spark, source_dir), {"SECURE_LEVEL_1"})


_LEVEL_1_PLAIN_SQL = (
    "SELECT account_id, country, "
    + ", ".join(
        f"{_policy_sql(c, 'mask_anonymous')} AS {c}" if c in ("zip", "address", "tel", "fax") else c
        for c in ("zip", "prefecture", "city", "address", "tel", "fax")
    )
    + " FROM raw_address"
)
MASKED_TABLE_SQL = _LEVEL_1_PLAIN_SQL


# -- roles -------------------------------------------------------------------------------


def role_clearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which masking clearances each role holds, through transitive inheritance."""
    return masking.role_clearances(_grants(spark, source_dir))


ROLE_CLEARANCES_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT upper(grantee_role) AS role_name, upper(granted_role) AS inherited FROM role_grants),
roles AS (SELECT role_name FROM edges UNION SELECT inherited FROM edges),
reach(role_name, inherited) AS (
  SELECT role_name, role_name FROM roles
  UNION
  SELECT r.role_name, e.inherited FROM reach r JOIN edges e ON r.inherited = e.role_name)
SELECT role_name, bool_or(inherited = 'SECURE_LEVEL_1') AS level_1,
       bool_or(inherited = 'SECURE_LEVEL_2') AS level_2
FROM reach GROUP BY role_name
"""


def read_as_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """The address table as the example reader role sees it."""
    return masking.read_as(tagged_address(spark, source_dir), EXAMPLE_READER, _grants(spark, source_dir))


READ_AS_ROLE_SQL = _LEVEL_1_PLAIN_SQL


def masked_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group and join on hashed pseudonyms as an uncleared reader.

    Per hashed prefecture: its address rows, accounts and cities, and how many of these cities
    other prefectures have too. Equal text gives equal hashes, so the counts are those of the
    plain values.
    """
    masked = masking.read_as(tagged_address(spark, source_dir), "SECURE_LEVEL_0", _grants(spark, source_dir))
    masked = masked.withColumnRenamed("prefecture", "prefecture_masked")
    groups = masked.groupBy("prefecture_masked").agg(
        F.count(F.lit(1)).alias("address_rows"), F.count_distinct("account_id").alias("accounts")
    )
    pairs = masked.select("prefecture_masked", "city").dropna(subset="city").distinct()
    spread = pairs.groupBy("city").agg(F.count(F.lit(1)).alias("prefectures"))
    cities = (
        pairs.join(spread, "city")
        .groupBy(F.col("prefecture_masked").alias("city_prefecture"))
        .agg(F.count(F.lit(1)).alias("cities"), F.count_if(F.col("prefectures") > 1).alias("shared_cities"))
    )
    joined = groups.join(cities, F.col("prefecture_masked").eqNullSafe(F.col("city_prefecture")), "left")
    return joined.drop("city_prefecture").fillna(0, ["cities", "shared_cities"])


MASKED_JOIN_SQL = f"""
WITH masked AS (
  SELECT account_id, {_policy_sql('prefecture', 'mask_hash')} AS prefecture_masked,
         {_policy_sql('city', 'mask_hash')} AS city
  FROM raw_address)
SELECT prefecture_masked, count(*) AS address_rows, count(DISTINCT account_id) AS accounts,
       count(DISTINCT city) AS cities,
       count(DISTINCT CASE WHEN EXISTS (
         SELECT 1 FROM masked o
         WHERE o.city = m.city AND o.prefecture_masked IS DISTINCT FROM m.prefecture_masked) THEN city END
       ) AS shared_cities
FROM masked m GROUP BY prefecture_masked
"""


def sales_by_masked_prefecture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by customer prefecture for an analyst who may not see place names.

    An order counts once in every distinct prefecture of its customer's addresses, or under
    NULL if there is none. Orders are summed per customer and month before the join.
    """
    masked = masking.read_as(tagged_address(spark, source_dir), "SECURE_LEVEL_0", _grants(spark, source_dir))
    places = masked.selectExpr("account_id AS customer_key", "prefecture AS prefecture_masked").distinct()
    totals = StagedInputs.read(spark, SourceSet(root=source_dir)).orders_with_items()
    return (
        aggregates.customer_months(totals)
        .join(places, "customer_key", "left")
        .groupBy("prefecture_masked", "order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_key").alias("customer_count"),
            F.sum("net_sales_amount").cast("decimal(38,4)").alias("net_sales_amount"),
        )
    )


SALES_BY_MASKED_PREFECTURE_SQL = STAR_SCHEMA_SQL + f""",
places AS (
  SELECT DISTINCT account_id, {_policy_sql('prefecture', 'mask_hash')} AS prefecture_masked FROM raw_address)
SELECT prefecture_masked, order_month, count(*) AS order_count,
       count(DISTINCT customer_key) AS customer_count, sum(net_sales_amount) AS net_sales_amount
FROM int_orders_with_items LEFT JOIN places ON customer_key = account_id
GROUP BY prefecture_masked, order_month
"""


# -- stored masked relations ---------------------------------------------------------------


def masked_copy_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """One masked copy of the address table per clearance role, read back stacked."""
    database = new_namespace(spark, "masked")
    held = masking.roles_held_by(_grants(spark, source_dir), masking.CLEARANCE_ROLES)
    address = tagged_address(spark, source_dir)
    frames = {}
    for role in masking.CLEARANCE_ROLES:
        name = f"address_{role.lower()}"
        write_table(masking.apply_masks(address, held[role]), name, database)
        frames[role] = spark.table(f"`{database}`.`{name}`")
    return masking.stack_by_role(frames)


def _by_role_sql() -> str:
    plain = "account_id, country, zip, prefecture, city, address, tel, fax"
    level_0 = "SELECT 'SECURE_LEVEL_0' AS reader_role, account_id, country, " + ", ".join(
        _policy_sql(c, "mask_hash" if c in ("prefecture", "city") else "mask_anonymous") + f" AS {c}"
        for c in ("zip", "prefecture", "city", "address", "tel", "fax")
    ) + " FROM raw_address"
    level_1 = "SELECT 'SECURE_LEVEL_1' AS reader_role, * FROM (" + _LEVEL_1_PLAIN_SQL + ")"
    level_2 = f"SELECT 'SECURE_LEVEL_2' AS reader_role, {plain} FROM raw_address"
    return " UNION ALL ".join((level_0, level_1, level_2))


MASKED_COPY_SINK_SQL = _by_role_sql()


def publish_role_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """One masking view of the stored address table per clearance role, read stacked."""
    database = new_namespace(spark, "views")
    qualified = _write_address(spark, source_dir, database)
    held = masking.roles_held_by(_grants(spark, source_dir), masking.CLEARANCE_ROLES)
    schema = spark.table(qualified).schema
    frames = {}
    for role in masking.CLEARANCE_ROLES:
        name = f"address_{role.lower()}"
        publish_view(spark, name, database, masking.masked_view_sql(qualified, schema, held[role]))
        frames[role] = spark.table(f"`{database}`.`{name}`")
    return masking.stack_by_role(frames)


PUBLISH_ROLE_VIEWS_SQL = _by_role_sql()


# A query an analyst might run against the address table.
EXAMPLE_READER_SQL = (
    "SELECT prefecture, city, count(*) AS address_rows, count(DISTINCT zip) AS zips "
    "FROM address GROUP BY prefecture, city"
)


# The example query over the address rows each clearance role sees.
MASKED_SQL_QUERY_SQL = (
    "SELECT reader_role, prefecture, city, count(*) AS address_rows, count(DISTINCT zip) AS zips "
    f"FROM ({_by_role_sql()}) GROUP BY reader_role, prefecture, city"
)


def masked_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same SQL run in sessions of each clearance role, on the stored address table."""
    database = new_namespace(spark, "plain")
    _write_address(spark, source_dir, database)
    sessions = readers.open_role_sessions(spark, database, masking.CLEARANCE_ROLES, _grants(spark, source_dir))
    return masking.stack_by_role({role: session.sql(EXAMPLE_READER_SQL) for role, session in sessions.items()})


# Accounts, cities and phone numbers that a session can tell apart, by prefecture.
REACH_REPORT_SQL = (
    "SELECT prefecture, count(DISTINCT account_id) AS accounts, count(DISTINCT city) AS cities, "
    "count(DISTINCT CASE WHEN tel LIKE '%-%' THEN tel END) AS phones FROM address GROUP BY prefecture"
)


def report_by_session_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """One unchanged report in a session of every known role: what each gets to see."""
    database, grants = new_namespace(spark, "plain"), _grants(spark, source_dir)
    _write_address(spark, source_dir, database)
    # Bounded by the number of roles.
    roles = [row["role_name"] for row in masking.role_clearances(grants).select("role_name").collect()]
    sessions = readers.open_role_sessions(spark, database, roles, grants)
    reports = {role: session.sql(REACH_REPORT_SQL) for role, session in sessions.items()}
    return masking.stack_by_role(reports, "session_role")


REPORT_BY_SESSION_ROLE_SQL = f"""
WITH RECURSIVE clearances AS (SELECT * FROM ({ROLE_CLEARANCES_SQL})),
seen AS (
  SELECT role_name AS session_role, account_id,
         CASE WHEN level_1 THEN prefecture ELSE {_policy_sql('prefecture', 'mask_hash')} END AS prefecture,
         CASE WHEN level_1 THEN city ELSE {_policy_sql('city', 'mask_hash')} END AS city,
         CASE WHEN level_2 THEN tel ELSE {_policy_sql('tel', 'mask_anonymous')} END AS tel
  FROM clearances CROSS JOIN raw_address)
{REACH_REPORT_SQL.replace("SELECT", "SELECT session_role,", 1).replace("FROM address GROUP BY", "FROM seen GROUP BY session_role,")}
"""


# -- customer contacts ----------------------------------------------------------------------

CONTACTS_SQL = (
    "SELECT c_custkey AS customer_key, c_name AS customer_name, c_phone AS phone, "
    "CAST(c_acctbal AS decimal(12,2)) AS account_balance, CAST(c_updated_at AS date) AS updated_on FROM "
)
CONTACT_TAGS = {
    "customer_name": {"masking_policy_secure_level_1": masking.MASK_HASH},
    "updated_on": {"masking_policy_secure_level_1": "mask_year"},
    "phone": {"masking_policy_secure_level_2": "mask_last4"},
    "account_balance": {"masking_policy_secure_level_2": masking.MASK_ANONYMOUS},
}
# Dates keep their year, and phone numbers of more than four characters their last four.
CONTACT_METHODS = masking.DEFAULT_METHODS | {
    "mask_year": "trunc({column}, 'YEAR')",
    "mask_last4": "concat('***', CASE WHEN length({column}) > 4 THEN right({column}, 4) ELSE '' END)",
}


def masked_customer_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer contacts as a view with its own masking tags, read by each clearance role."""
    database = new_namespace(spark, "contacts")
    relation = SourceSet(root=source_dir).relation_sql("src_customers")
    publish_view(spark, "customer_contacts", database, CONTACTS_SQL + relation, tags=CONTACT_TAGS)
    contacts = masking.tagged_relation(spark, database, "customer_contacts")
    held = masking.roles_held_by(_grants(spark, source_dir), masking.CLEARANCE_ROLES)
    return masking.stack_by_role(
        {role: masking.apply_masks(contacts, held[role], methods=CONTACT_METHODS) for role in masking.CLEARANCE_ROLES}
    )


MASKED_CUSTOMER_VIEW_SQL = f"""
WITH contacts AS ({CONTACTS_SQL} src_customers),
level_1 AS (
  SELECT customer_key, customer_name,
         CASE WHEN phone = '' THEN '' WHEN length(phone) > 4 THEN '***' || right(phone, 4) ELSE '***' END AS phone,
         CAST(NULL AS decimal(12,2)) AS account_balance, updated_on
  FROM contacts)
SELECT 'SECURE_LEVEL_2' AS reader_role, * FROM contacts
UNION ALL SELECT 'SECURE_LEVEL_1', * FROM level_1
UNION ALL SELECT 'SECURE_LEVEL_0', customer_key, {_policy_sql('customer_name', 'mask_hash')}, phone,
  account_balance, CAST(date_trunc('year', updated_on) AS date) FROM level_1
"""
