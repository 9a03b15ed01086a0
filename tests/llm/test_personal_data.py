"""Personal data: the patterns against plain regular expressions, the tagger on held-out texts.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm import personal_data as pii
from martsmith.llm import tagger as chars

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=400, deadline=None)
@given(st.text("ab1.0@-_é 5+", max_size=40))
def test_patterns_equal_plain_matching(text):
    found = pii.pattern_spans(text)
    emails = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    addresses = [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(int(part) <= 255 for part in m.group().split("."))]
    assert [span for span in found if span[1] == 0] == emails
    assert [span for span in found if span[1] == 1] == addresses


def test_card_and_phone_rules():
    spans = lambda text: [(pii.KINDS[kind], text[start:end]) for start, kind, end in pii.pattern_spans(text)]
    assert spans("card 4111 1111-1111 1111.") == [("card", "4111 1111-1111 1111")]
    assert spans("card 4111 1111 1111 1112") == []
    assert spans("call +1 (555) 010-9999)") == [("phone", "+1 (555) 010-9999")]
    assert spans("call +1 555") == [] and spans("1.2.3.256 1.2.3.4.5") == [("ip", "1.2.3.4")]


def made_up(chance):
    number = lambda digits: "".join(chance.choice("0123456789") for _ in range(digits))
    card = next(card for card in iter(lambda: number(16), "") if pii.passes_luhn(card))
    values = [
        f"{chance.choice('abcdef')}{number(2)}@mail{number(1)}.example.com",
        ".".join(str(chance.randrange(1, 255)) for _ in range(4)),
        card,
        f"+1 ({number(3)}) 555-{number(4)}",
    ]
    word = lambda: "".join(chance.choice("etaoinshr") for _ in range(chance.randrange(2, 8)))
    words = [word() for _ in range(30)]
    kind = chance.randrange(6)
    if kind < 5:
        words.insert(chance.randrange(5, 25), values[kind] if kind < 4 else chance.choice(["version 2.0.", "in 1999,", "x" + number(5) + "b"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    chance = random.Random(6)
    texts = [made_up(chance) for _ in range(1200)] + [None, "", "+" * 500, "1" * 200_000, "a" * 200_000 + "@"]
    return spark.createDataFrame([(at, text, "x", 1) for at, text in enumerate(texts)], "doc_id long, text string, spans string, start int")


def test_tagger_finds_other_writings(spark, documents):
    tagger = pii.fit_on(documents)
    chance, hits, wanted, extra = random.Random(99), 0, 0, 0
    for _ in range(400):
        text = made_up(chance)
        spans = pii.pattern_spans(text)
        if spans:
            start, kind, end = spans[0]
            value = pii._respelled(kind, text[start:end], chance)
            text, target = text[:start] + value + text[end:], (start, kind, start + len(value))
        base, every = pii.find_in([text], tagger)[0]
        assert set(base) <= set(every)
        wanted += bool(spans)
        hits += bool(spans) and target in every
        extra += len(every) - (bool(spans) and target in every)
    assert hits > 0.9 * wanted and extra < 0.03 * 400
    rows = pii.find_personal_data(documents.unionByName(documents.where("doc_id = 1")), tagger).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in documents.collect()}
    assert len(rows) == len(texts) + 1
    for row in rows:
        named = [(span["start"], pii.KINDS.index(span["kind"]), span["end"]) for span in row["base"]]
        assert named == pii.pattern_spans(texts[row["doc_id"]])


def test_without_anything_to_learn(spark, documents):
    plain = documents.where("doc_id >= 1200 and doc_id < 1203")
    assert pii.fit_on(plain) is None and pii.fit_on(documents.where("false")) is None
    assert [row["spans"] for row in pii.find_personal_data(plain, None).collect()] == [[], [], []]
    assert pii.find_personal_data(documents.where("false"), None).count() == 0


def test_best_tags_equal_all_paths():
    tagger = chars.Tagger.untrained(1, 4)
    tagger.moves[:] = np.random.default_rng(2).standard_normal((3, 3))
    scores = np.random.default_rng(3).standard_normal((20, 4, 3))
    paths = [p for p in np.ndindex(3, 3, 3, 3) if p[0] != 2 and all(b != 2 or a != 0 for a, b in zip(p, p[1:], strict=False))]
    for own, tags in zip(scores, tagger.best_tags(scores), strict=True):
        total = lambda p: sum(own[at, tag] for at, tag in enumerate(p)) + sum(tagger.moves[a, b] for a, b in zip(p, p[1:], strict=False))
        assert tuple(tags) == max(paths, key=total)


def test_long_texts_are_scored_as_one():
    """A value across the border of two windows is one span."""
    tagger = chars.Tagger.untrained(1, 4)
    for weight in tagger.weights():
        weight[:] = 0
    text = np.full(500, chars.LOWER)
    tagger.inputs[0, chars.DIGIT, 12:] = 9
    tagger.inputs[0, chars.LOWER, 12:] = -9
    tagger.inputs[0, :, 4:8] = -9
    tagger.inputs[0, :, :4] = tagger.inputs[0, :, 8:12] = 9
    tagger.output[:4] = -2, 1, 2
    tagger.moves[1, 2] = tagger.moves[2, 2] = 1
    text[50:110] = chars.DIGIT
    assert chars.find_spans(tagger, [text], [np.arange(50, 110)]) == [[(50, 0, 110)]]
