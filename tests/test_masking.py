"""Masking policies, tags and role clearances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martsmith.operators import masking

HASH_TOKYO = "ec2d191680171ca9603105aa2be38a46228a8e1c75e3ef0383c7ebbd1287110a"
HASH_BLANK = "36a9e7f1c95b82ffb99743e0c5c4ce95d83c9a430aac59f84ef3cbfab6145068"


def _values(spark):
    return spark.createDataFrame([("Tokyo",), (" ",), ("",), (None,)], "v string")


@pytest.mark.parametrize(
    "method,cleared,expected",
    [
        ("mask_hash", False, [HASH_TOKYO, HASH_BLANK, "", None]),
        ("mask_anonymous", False, ["***", "***", "", "***"]),
        ("mask_hash", True, ["Tokyo", " ", "", None]),
        ("mask_anonymous", True, ["Tokyo", " ", "", None]),
        ("some_future_method", False, ["***", "***", "", "***"]),
    ],
)
def test_policy_truth_table(spark, method, cleared, expected):
    out = _values(spark).selectExpr(f"{masking.mask_sql('v', method, cleared)} AS v")
    assert [r.v for r in out.collect()] == expected


def _address(spark):
    # Made-up address rows for the test.
    df = spark.createDataFrame(
        [(1, "Japan", "12-3456", "Tokyo", "Kita", "0042", "03-0000-0001", "")],
        "account_id bigint, country string, zip string, prefecture string, city string, "
        "address string, tel string, fax string",
    )
    tags = {
        "prefecture": {"masking_policy_secure_level_1": "mask_hash"},
        "city": {"masking_policy_secure_level_1": "mask_hash"},
        "zip": {"masking_policy_secure_level_2": "mask_anonymous"},
        "address": {"masking_policy_secure_level_2": "mask_anonymous"},
        "tel": {"masking_policy_secure_level_2": "mask_anonymous"},
        "fax": {"masking_policy_secure_level_2": "mask_anonymous"},
    }
    return masking.tag_columns(df.withMetadata("city", {"comment": "市区町村"}), tags)


def test_tags_merge_into_metadata(spark):
    df = _address(spark)
    assert masking.tags_of(df)["city"] == {"masking_policy_secure_level_1": "mask_hash"}
    assert df.schema["city"].metadata["comment"] == "市区町村"
    assert "account_id" not in masking.tags_of(df)


@pytest.mark.parametrize(
    "tags",
    [
        {"nope": {"masking_policy_secure_level_1": "mask_hash"}},
        {"city": {"unknown_tag": "mask_hash"}},
        {"city": {"masking_policy_secure_level_1": "mask_hash", "masking_policy_secure_level_2": "mask_hash"}},
    ],
)
def test_bad_tags_raise(spark, tags):
    with pytest.raises(ValueError):
        masking.tag_columns(_address(spark), tags)


def test_unknown_method_redacts(spark):
    """Text becomes '***' and any other type NULL, never the plain value."""
    level = "masking_policy_secure_level_1"
    df = masking.tag_columns(_address(spark), {"city": {level: "mask_sideways"}, "account_id": {level: "mask_hash"}})
    row = masking.apply_masks(df, set()).first()
    assert (row.city, row.account_id) == ("***", None)


def test_apply_masks_by_clearance(spark):
    df = _address(spark)
    none = masking.apply_masks(df, set()).first()
    assert (none.prefecture, none.zip, none.address, none.fax, none.country) == (HASH_TOKYO, "***", "***", "", "Japan")
    one = masking.apply_masks(df, {"SECURE_LEVEL_1"}).first()
    assert (one.prefecture, one.city, one.zip) == ("Tokyo", "Kita", "***")
    both = masking.apply_masks(df, {"secure_level_1", "SECURE_LEVEL_2"}).first()
    assert tuple(both) == tuple(df.first())
    assert masking.apply_masks(df, set()).columns == df.columns


def test_filters_see_masked_values(spark):
    masked = masking.apply_masks(_address(spark), set())
    assert masked.where(F.col("zip") == "12-3456").count() == 0
    assert masked.where(F.col("zip") == "***").count() == 1


def _grants(spark, rows):
    return spark.createDataFrame(rows, "grantee_role string, granted_role string")


def test_role_closure_is_transitive_and_case_insensitive(spark):
    grants = _grants(
        spark,
        [
            ("SYSADMIN", "DEVELOPER"),
            ("Developer", "SECURE_LEVEL_2"),
            ("SECURE_LEVEL_2", "SECURE_LEVEL_1"),
            ("SECURE_LEVEL_1", "SECURE_LEVEL_0"),
            ("ANALYST", "secure_level_1"),
            ("ANALYST", "secure_level_1"),
        ],
    )
    flags = {r.role_name: (r.level_1, r.level_2) for r in masking.role_clearances(grants).collect()}
    assert flags == {
        "SYSADMIN": (True, True),
        "DEVELOPER": (True, True),
        "SECURE_LEVEL_2": (True, True),
        "SECURE_LEVEL_1": (True, False),
        "SECURE_LEVEL_0": (False, False),
        "ANALYST": (True, False),
    }
    assert masking.roles_held(grants, "sysadmin") >= {"SECURE_LEVEL_1", "SECURE_LEVEL_2"}
    assert masking.roles_held(grants, "STRANGER") == {"STRANGER"}


def test_role_cycle_terminates(spark):
    grants = _grants(spark, [("A", "B"), ("B", "C"), ("C", "A"), ("C", "SECURE_LEVEL_2")])
    flags = {r.role_name: r.level_2 for r in masking.role_clearances(grants).collect()}
    assert flags == {"A": True, "B": True, "C": True, "SECURE_LEVEL_2": True}


def test_resolve_tags_last_declaration_wins(spark):
    decl = spark.createDataFrame(
        [
            (1, "address", "city", "masking_policy", "masking_policy_secure_level_1", "mask_anonymous"),
            (2, "address", "city", "masking_policy", "masking_policy_secure_level_1", "mask_hash"),
            (3, "address", "country", "classification", "data_domain", "geography"),
        ],
        "tag_id bigint, table_name string, column_name string, entry_type string, tag_name string, tag_value string",
    )
    assert masking.table_tags(masking.resolve_tags(decl), "address") == {
        "city": {"masking_policy_secure_level_1": "mask_hash"}
    }
