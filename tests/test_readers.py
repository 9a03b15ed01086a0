"""Role sessions: masked values under every name, and no way around the role."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from martsmith.operators import masking
from martsmith.operators.readers import open_role_sessions
from martsmith.sinks.tables import new_namespace, stored_version, write_table

LEVELS = {"zip": {"masking_policy_secure_level_2": "mask_anonymous"}, "city": {"masking_policy_secure_level_1": "mask_hash"}}


@pytest.fixture(scope="module")
def opened(spark):
    """A made-up address table and sessions of an uncleared, a partly and a fully cleared role."""
    database = new_namespace(spark, "plain")
    rows = spark.createDataFrame([(1, "11-1111", "Kita"), (2, "22-2222", "Minami")], "account_id long, zip string, city string")
    write_table(masking.tag_columns(rows, LEVELS), "address", database)
    grants = spark.createDataFrame([("chief", "secure_level_2"), ("SECURE_LEVEL_2", "Secure_Level_1")], "grantee_role string, granted_role string")
    return database, open_role_sessions(spark, database, ["clerk", "SECURE_LEVEL_1", "chief"], grants)


def test_the_role_decides(opened):
    database, sessions = opened
    zips = lambda role: [row["zip"] for row in sessions[role].sql("SELECT DISTINCT zip FROM address ORDER BY zip;").collect()]
    assert zips("CLERK") == zips("SECURE_LEVEL_1") == ["***"] and zips("CHIEF") == ["11-1111", "22-2222"]
    assert sessions["SECURE_LEVEL_1"].sql("SELECT city FROM address WHERE city = 'Kita'").count() == 1
    assert sessions["CLERK"].sql("SELECT city FROM address WHERE city = 'Kita'").count() == 0
    own = sessions["CLERK"].namespace
    query = f"""WITH a AS (SELECT * FROM `{own.upper()}`.address), b AS (SELECT explode(sequence(1, 2)) AS account_id)
                SELECT zip, '{database}.address' AS note FROM a JOIN b USING (account_id)
                WHERE account_id IN (SELECT account_id FROM address) -- {database}"""
    assert {tuple(row) for row in sessions["CLERK"].sql(query).collect()} == {("***", f"{database}.address")}


def test_every_other_way_is_refused(spark, opened, tmp_path):
    database, sessions = opened
    files = str(tmp_path / "copy")
    spark.table(f"{database}.address").write.parquet(files)
    spark.table(f"{database}.address").createOrReplaceGlobalTempView("shared_address")
    front, back = database[:4], database[4:]
    forbidden = [
        f"SELECT * FROM {database}.address",
        f"SELECT * FROM `{database.upper()}`.`ADDRESS`",
        f"SELECT * FROM {stored_version(spark, database, 'address')}",
        f"SELECT * FROM {sessions['CHIEF'].namespace}.address",
        f"SELECT * FROM IDENTIFIER('{front}' || '{back}.address')",
        f"SELECT * FROM parquet.`{files}`",
        "SELECT * FROM global_temp.shared_address",
        f"SELECT 1 WHERE EXISTS (SELECT 1 FROM {database}.address WHERE zip = '11-1111')",
        f"SELECT a.city, (SELECT max(zip) FROM {database}.address) FROM address a",
        f"WITH a AS (SELECT * FROM {database}.address) SELECT count(*) FROM a",
        f"SELECT * FROM address) UNION ALL SELECT * FROM (SELECT * FROM {database}.address",
        f"SELECT * FROM address a, LATERAL (SELECT zip FROM {database}.address b WHERE a.account_id = b.account_id)",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
        "SELECT upper(try_reflect('java.lang.System', 'getProperty', 'user.home')) FROM address",
    ]
    for query in forbidden:
        with pytest.raises(PermissionError):
            sessions["CLERK"].sql(query)
    for command in (f"DROP VIEW {sessions['CLERK'].namespace}.address", "SET spark.sql.ansi.enabled=false", f"USE {database}"):
        with pytest.raises(AnalysisException):
            sessions["CLERK"].sql(command)
