"""Near copies in groups too large to be compared whole."""

from __future__ import annotations

from collections import defaultdict

from martsmith.llm import near_dup

WORDS = 60


def _window(start: int) -> list[str]:
    return [f"w{start + at}" for at in range(WORDS)]


def _expected(texts):
    """Links and the smallest connected id of each text, comparing all pairs."""
    shingles = {key: {tuple(words[at : at + 5]) for at in range(len(words) - 4)} for key, words in texts.items()}
    linked = defaultdict(set)
    for a, own in shingles.items():
        for b, other in shingles.items():
            if a != b and len(own & other) >= 0.8 * len(own | other):
                linked[a].add(b)
    classes = {}
    for first in sorted(texts):
        open_ids = [first]
        while open_ids:
            key = open_ids.pop()
            if key not in classes:
                classes[key] = first
                open_ids.extend(linked[key])
    return {key: (classes[key], len(linked[key])) for key in texts}


def _found(spark, texts):
    rows = spark.createDataFrame([(key, " ".join(words)) for key, words in texts.items()], "doc_id long, text string")
    return {row["id"]: (row["class_id"], row["links"]) for row in near_dup.link_documents(rows).collect()}


def test_chains_and_crowds_lose_no_link(spark, monkeypatch):
    """A chain whose neighbours overlap, beside a crowd of texts that are all alike."""
    chain = {at: _window(5 * at) for at in range(120)}
    crowd = {1000 + at: _window(10_000)[:-1] + [f"end{at}"] for at in range(25)}
    meetings = []
    real = near_dup._meetings

    def watched(texts, groups):
        meetings.append(real(texts, groups))
        return meetings[-1]

    monkeypatch.setattr(near_dup, "BLOCK", 3)
    monkeypatch.setattr(near_dup, "_meetings", watched)
    texts = chain | crowd
    assert _found(spark, texts) == _expected(texts)
    ways = {(row["root"], row["tree"] >= 0) for row in meetings[0].select("root", "tree").distinct().collect()}
    # The chain is compared where its texts meet, the crowd as a whole.
    assert sorted(by_prefix for _, by_prefix in ways) == [False, True]
