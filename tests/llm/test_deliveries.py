"""Exact copies found across deliveries and sessions by lasting state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martsmith.llm.exact_dedup import drop_copies, find_copies

SCHEMA = "doc_id long, text string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Stores rows as a delivery and returns for each id the id that stays, the copies and whether it is kept."""

    def run(number, rows, session=spark, **options):
        path = str(tmp_path / f"documents-{number}")
        spark.createDataFrame(rows, SCHEMA).write.mode("ignore").parquet(path)
        found = find_copies(session.read.parquet(path), state=str(tmp_path / "state"), delivery=number, **options)
        return {row["id"]: (row["keep_id"], row["copies"], row["kept"]) for row in found.collect()}

    return run


def test_later_deliveries_meet_earlier_ones(spark, deliver):
    assert deliver(1, [(5, "a b"), (6, "ab"), (7, "c"), (8, None)]) == {
        5: (5, 2, True), 6: (5, 2, False), 7: (7, 1, True), 8: (8, 1, True)
    }
    # What was delivered earlier stays, although the new text is longer and its id smaller.
    second = [(1, "a   b"), (2, "d"), (3, " d"), (4, "")]
    expected = {1: (5, 3, False), 2: (3, 2, False), 3: (3, 2, True), 4: (8, 2, False)}
    assert deliver(2, second, session=spark.newSession()) == expected
    # A delivery that is repeated finds the same and counts nothing twice.
    assert deliver(2, second) == expected
    assert deliver(3, []) == {}
    assert deliver(4, [(9, "c"), (10, "new")]) == {9: (7, 2, False), 10: (10, 1, True)}


def test_texts_of_earlier_deliveries_are_compared(deliver):
    """With a digest that is the same for all texts, only the bytes tell them apart."""
    same = {"digest": lambda text: F.lit("x")}
    assert deliver(1, [(1, "a")], **same) == {1: (1, 1, True)}
    assert deliver(2, [(2, "a"), (3, "b"), (4, "b")], **same) == {2: (1, 2, False), 3: (3, 2, True), 4: (3, 2, False)}


def test_state_needs_stored_documents(spark, tmp_path):
    with pytest.raises(ValueError, match="Parquet"):
        drop_copies(spark.range(1).selectExpr("id AS doc_id", "'a' AS text"), state=str(tmp_path)).count()
