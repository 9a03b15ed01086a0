"""Repeated strings where a few grams hold most anchors and where none does."""

from __future__ import annotations

import random

import pytest

from martsmith.llm import repeats


@pytest.mark.parametrize("common", [1, 10, 1_000])
def test_common_and_rare_grams_give_the_same_rest(spark, monkeypatch, common):
    """With 1 no gram is common, with 1,000 every gram of this small table is."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(8))
    passage, rare = (" ".join(word() for _ in range(30)) for _ in range(2))
    # Each text ends in a byte of its own, so that no repeated string reaches into it.
    own = [" ".join(word() for _ in range(20)) + chr(0x4E00 + at) for at in range(40)]
    texts = [f"{text}|{passage if at % 4 else rare if at % 8 else ''}|" for at, text in enumerate(own)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "COMMON_GRAMS", common)
    found = {row["doc_id"]: bytes(row["kept"]).decode() for row in repeats.remove_repeats(rows, with_text=True).collect()}
    # The bars around a passage belong to its repeated string.
    assert found == {at: text if at % 4 or at % 8 else f"{text}||" for at, text in enumerate(own)}
