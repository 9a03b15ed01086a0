"""Periodic runs against a direct search on short texts."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm import periodic


def direct(words):
    """(start, length, period) of all runs, by comparing words one period apart."""
    runs = {}
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            size = at + period - start
            if at > start and size >= max(6, 4 * period):
                runs.setdefault((start, size), period)
            at += 1
    return sorted(((start, size, period) for (start, size), period in runs.items()), key=lambda run: (run[0], run[2]))


def kept(words, runs):
    repeats = {at for start, size, period in runs for at in range(start + period, start + size)}
    return " ".join(word for at, word in enumerate(words) if at not in repeats)


def texts():
    chance, out = random.Random(8), []
    for _ in range(150):
        words = [chance.choice("abc") for _ in range(chance.randrange(1, 40))]
        phrase = words[-chance.randrange(1, 6) :]
        out.append(chance.choice([" ", "\n", " \t "]).join(words + phrase * chance.randrange(5) + ["é"]))
    return out + [None, "", " \n", "a", "a " * 6, "a " * 5, "  " * 8, "x y " * 30_000]


def test_runs_equal_a_direct_search(spark):
    every = texts()
    rows = [(at, text, "x", [1]) for at, text in enumerate(every)]
    documents = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, collapsed string, runs array<int>")
    got = periodic.collapse_runs(documents).collect()
    assert len(got) == len(every) + 1
    for row in got:
        words = [word for word in (every[row["doc_id"]] or "").replace("\n", " ").replace("\t", " ").split(" ") if word]
        runs = [(0, 60_000, 2)] if len(words) > 10_000 else direct(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == kept(words, runs)
    assert periodic.collapse_runs(documents.where("false")).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=80))
def test_extensions_are_exact(symbols):
    sequence = np.array([10, *symbols, 11])
    levels = periodic.build_grammar(sequence)
    pairs = [(a, b) for a in range(len(sequence)) for b in range(len(sequence)) if a != b]
    left, right = np.array(pairs).T
    for (a, b), size in zip(pairs, periodic.common_extension(levels, left, right).tolist(), strict=True):
        assert (sequence[a : a + size] == sequence[b : b + size]).all()
        assert max(a, b) + size == len(sequence) or sequence[a + size] != sequence[b + size]


def test_texts_are_joined_to_grammars_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(periodic, "GRAMMAR_WORDS", 10)
    pieces = [b"a b a b a b a b".split(), b"c c c c c c".split(), []]
    frame = periodic._frame([1, 2, 3], pieces)
    assert frame["collapsed"].tolist() == [b"a b", b"c", b""]
