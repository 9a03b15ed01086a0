"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martsmith.llm import (
    bpe,
    exact_dedup,
    html_text,
    language,
    mixing,
    near_dup,
    neighbours,
    quality,
    repeats,
    sharding,
)
from martsmith.llm.components import components
from martsmith.llm.repeats import common_prefix, front_code, merge_runs
from tests.compare import plan_text

#: ``file``, ``row`` and ``bin`` clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, file string, row int, bin int"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, "en", sources[i % len(sources)], "x", 1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, repeated rows, a null id and a very long text."""
    texts = [None, "", " \n\t", "one two", "one  two", "é" * 3, "word " * 20_000] + [f"text number {i}" for i in range(30)]
    rows = documents(spark, texts)
    again = rows.where("doc_id in (3, 8)")
    nameless = spark.createDataFrame([(None, "onetwo", None, None, None, None, None)], SCHEMA)
    return rows.unionByName(again).unionByName(nameless)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert sharding.assign_shards(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert exact_dedup.find_copies(none).count() == 0
    assert near_dup.link_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, vectors["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("shards", [1, 7, 50])
def test_shards_are_even_and_gapless(odd, shards):
    rows = sharding.assign_shards(odd, shards).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    counts = [len(slots[shard]) for shard in range(shards)]
    assert len(rows) == 40 and max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_a_new_shard_moves_few_rows():
    counts = {cell: 10 for cell in range(sharding.CELLS)}

    def place(shards):
        pieces = sharding.bounded_loads(counts, shards)
        return {(cell, rank): shard for cell, lo, hi, shard, _ in pieces for rank in range(lo, hi)}

    before, after = place(16), place(17)
    assert len(before) == len(after) == 10 * sharding.CELLS
    assert sum(before[key] != after[key] for key in before) < 0.4 * len(before)


def test_mix_meets_targets(spark):
    texts = ["w " * (i % 9 + 1) for i in range(300)] + [None, "", "  "]
    rows = mixing.mix(documents(spark, texts, ("a", "b", "c", None))).collect()
    total, taken, targets = 0, Counter(), {}
    for row in rows:
        source = row["id"] % 4
        total += row["size"]
        taken[source] += row["taken"]
        targets[source] = row["target"]
        assert row["taken"] <= 3 * row["size"] and all(0 <= at <= 1 for at in row["positions"])
    assert len(rows) == 303 and sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[source] - targets[source]) <= 1 for source in targets)
    firsts = [row["positions"][0] for row in rows if row["positions"]]
    assert firsts == sorted(firsts)
    ordered = mixing.training_order(documents(spark, texts, ("a", "b", "c", None)))
    assert Counter(row["doc_id"] for row in ordered.collect()) == {row["id"]: len(row["positions"]) for row in rows if row["positions"]}


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, source_size long")
    got = {row["source"]: row["target"] for row in mixing.source_targets(sizes, (5, 2, 1), (-1, 0, 1)).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: text.substr(1, 1)])
def test_exact_copies(odd, digest):
    """Also with a digest under which different texts collide."""
    rows = exact_dedup.find_copies(odd, digest=digest).collect()
    groups = defaultdict(list)
    texts = {row["doc_id"]: "".join((row["text"] or "").split()) for row in odd.collect()}
    for row in rows:
        groups[texts[row["id"]]].append(row)
    assert len(rows) == 40
    for own in groups.values():
        assert sum(row["kept"] for row in own) == 1 and {row["copies"] for row in own} == {len(own)}
        assert len({row["keep_id"] for row in own}) == 1
    assert {row["keep_id"] for row in groups["onetwo"]} == {4}  # the longest original
    assert exact_dedup.drop_copies(odd).count() == len(groups)


def test_near_copies_equal_brute_force(spark, odd):
    chance = random.Random(3)
    base = [[f"w{chance.randrange(500)}" for _ in range(60)] for _ in range(12)]
    texts = []
    for words in base:
        for edits in range(5):
            copy = list(words)
            for _ in range(edits):
                copy[chance.randrange(60)] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", "a b", "a b", "a"]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) and bool(a)
    links = [sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    got = {row["id"]: row for row in near_dup.link_documents(documents(spark, texts)).collect()}
    assert [got[i]["links"] for i in range(len(texts))] == links
    for i, a in enumerate(sets):
        assert all(got[i]["class_id"] == got[j]["class_id"] for j, b in enumerate(sets) if i != j and alike(a, b))
    assert sum(row["kept"] for row in got.values()) == len({row["class_id"] for row in got.values()})
    classes = near_dup.link_documents(odd)
    assert classes.count() == 40
    assert near_dup.drop_near_copies(odd).count() == classes.where("kept").count() < 40


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    roots = {row["node"]: row["root"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_repeats_equal_brute_force(spark):
    chance, length = random.Random(5), 60
    word = lambda n: "".join(chance.choice("ab é") for _ in range(n))
    passage = word(90)
    texts = [word(chance.randrange(150)) + passage[chance.randrange(40) :] + word(50) for _ in range(25)]
    texts += [None, "", "short", "x" * 200, texts[0], passage + passage]
    raw = [(text or "").encode() for text in texts]
    places = defaultdict(list)
    for i, text in enumerate(raw):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((i, at))
    gone = [np.zeros(len(text) + 1, bool) for text in raw]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i][at : at + length] = True
    rows = repeats.remove_repeats(documents(spark, texts), length=length, with_text=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, mask = raw[row["doc_id"]], gone[row["doc_id"]]
        kept = bytes(byte for byte, out in zip(text, mask, strict=False) if not out)
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_removed"] == mask.sum() and row["n_spans"] == (np.diff(mask.astype(int), prepend=0) == 1).sum()


def test_merge_of_front_coded_runs():
    chance = random.Random(1)
    runs = [sorted(bytes(chance.choices(b"ab", k=chance.randrange(12))) for _ in range(chance.randrange(30))) for _ in range(6)]
    merged = list(merge_runs([(front_code(run)[0], run) for run in runs]))
    strings = [runs[run][at] for run, at, _ in merged]
    assert strings == sorted(x for run in runs for x in run)
    assert [shared for _, _, shared in merged][1:] == [common_prefix(a, b, 0) for a, b in zip(strings, strings[1:], strict=False)]


def test_neighbours_recall_and_odd_vectors(spark):
    numbers = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    numbers[500:540] = numbers[0]
    rows = [(i, vector.tolist()) for i, vector in enumerate(numbers)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in neighbours.search(vectors, vectors["vec_id"] % 20 == 0, shard_rows=200).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    assert set(found) == set(range(0, 600, 20))
    hits, exact = 0, numbers.astype(float)
    for query, got in found.items():
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        gaps[query] = np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(600), gaps))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert found[0] == list(range(500, 510))  # equal vectors, smallest ids first


def test_graphs_meet_a_bounded_number_of_queries(spark):
    """Many blocks of queries and many graphs: each graph arrives alone, not in a batch with all others."""
    rows = [(i, [float(i), 1.0]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(vectors, vectors["vec_id"] % 4 == 0, nearest=2, shard_rows=100, block_rows=1)
    assert "MapInPandas" not in plan_text(found, "formatted")
    got = {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in found.collect()}
    assert got == {(i, rank): ((i - 1, i + 1)[rank - 1] if i else rank, float(rank if not i else 1)) for i in range(0, 400, 4) for rank in (1, 2)}


def test_rows_that_repeat_an_id_have_their_own_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 5.0]), *[(i, [1.0, float(i)]) for i in range(1, 9)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in neighbours.search(vectors, vectors["vec_id"] == 0, nearest=3).collect():
        found[row["rank"]].append((row["vec_id"], round(row["score"], 3)))
    assert {rank: sorted(own) for rank, own in found.items()} == {
        1: [(0, 0.0), (0, 0.0), (5, 1.0)],
        2: [(1, 1.0), (1, 1.0), (4, 1.414)],
        3: [(2, 2.0), (2, 2.0), (6, 1.414)],
    }


def test_bpe_round_trip(spark, odd, tmp_path):
    """With all single bytes and three merges as the vocabulary."""
    ranks = [bytes([byte]) for byte in range(256)] + [b"on", b" t", b"one"]
    path = tmp_path / "ranks.tiktoken"
    path.write_text("".join(f"{base64.b64encode(token).decode()} {rank}\n" for rank, token in enumerate(ranks)))
    codec = bpe.Codec(ranks)
    texts = ["one two", "<unk>\x00 ▁", "it's  \n\n ok ", "", "\x1c\x85 🙂"]
    encoded = codec.encode(texts)
    assert encoded[0] == "258 257 119 111" and [codec.decode(ids).decode() for ids in encoded] == texts
    for row in bpe.encode_texts(odd, f"file://{path}").join(odd.where("doc_id is not null").distinct(), "doc_id").collect():
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
    short = odd.where("doc_id < 4")
    rows = bpe.encode_texts(short, f"file://{path}", with_ids=True).collect()
    assert {row["doc_id"]: row["ids"] for row in rows} == {0: [], 1: [], 2: [32, 10, 9], 3: [258, 257, 119, 111]}
    decoded = {0: "", 1: "", 2: " \n\t", 3: "one two"}
    assert {row["doc_id"]: row["decoded_sha256"] for row in rows} == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in decoded.items()}


def test_page_text():
    page = """<html><head><title>T</title></head><nav><a>menu</a></nav><div class="ad">buy</div>
    <article><h1>Head&amp;line</h1><p>a <b>b</b>c<br>d &lt;i&gt;<script>var x="</p>"</script><div id="comments">me too</div>
    <form>mail</form><p>last</article><footer>end</footer>"""
    assert html_text.page_text(page) == "Head&line a bc d <i> last"
    assert html_text.page_text("<body><p>plain</p><aside>x</aside> text") == "plain text"
    assert html_text.page_text("") == "" and html_text.page_text("<!-- open") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="layout has-sidebar"><main>all <p>of it</main><div class="sidebar">x</div></div>', "all of it"),
        ('<div class="sidebar"><nav>x</nav><main>all</main></div>', "all"),
        ('<form id="page"><nav>x</nav><article>all of it<form>y</form></article><aside><article>z</article></aside></form>', "all of it"),
        ('<a>Skip</a><form><div class="menu">a long menu of many words</div><p>no article element</p></form>', "Skip no article element"),
        ('<div class="notice"><article>all of it</article></div>', "all of it"),
        ('<article>a<h2 id="related-work">b</h2><section id="market-share">c</section><h2 id="share">d</h2></article>', "a b c d"),
        ('<article><p class="notice">x<p>a<p>b</article>', "a b"),
        ('<article><div><p class="notice">x</div>a<ul><li class="ad">x<li>b</ul>c</article>', "a b c"),
        ('<article>a<svg class="i"/>b<svg><text>x</text></svg>c<p>d<svg><path>x</p>e</article>', "abc d e"),
        ('<div><article>a</div>b</article>', "a b"),
        ('<p>post</p><div id="comments"><article>a longer comment</article></div>', "post"),
        ('<article>a<div class="share-buttons">x</div><p data-id="menu" title="class=ad">b</p></article>', "a b"),
    ],
)
def test_page_text_is_whole(page, text):
    """Furniture around, inside and after the article, with missing and stray end tags."""
    assert html_text.page_text(page) == text


def test_quality_on_held_out_documents(spark):
    """Invented documents: plain sentences are good, shouting with marks is bad."""
    chance = random.Random(4)
    line = lambda: " ".join("".join(chance.choices("aeinrst", k=chance.randrange(2, 8))) for _ in range(12)) + "."
    texts = ["\n".join(line() if i % 2 else line().upper().replace(" ", "!! ") for _ in range(4)) for i in range(200)]
    docs = documents(spark, texts + [None, "", "\n \n"])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality.score_texts(docs, quality.fit_on(docs, labels)).withColumn("held_out", quality.held_out()).collect()
    tested = [row for row in scored if row["held_out"] and row["doc_id"] < 200]
    assert tested and all((row["score"] >= 0.3) == bool(row["doc_id"] % 2) for row in tested)
    assert len({row["score"] for row in scored[-3:]}) == 1


@pytest.mark.parametrize("label", [0, 1])
def test_empty_texts_score_as_labelled(spark, label):
    """Whatever the other texts are, labels of texts without words decide their score."""
    texts = [None, "", " \n"] * 20 + [f"plain words {i} here." for i in range(40)]
    labels = spark.createDataFrame([(i, label if i < 60 else 1 - label) for i in range(100)], "doc_id long, quality int")
    field = quality.fit_on(documents(spark, texts), labels)
    scores = [row["score"] for row in quality.score_texts(documents(spark, texts[:3]), field).collect()]
    assert len(set(scores)) == 1 and (scores[0] > 0.9 if label else scores[0] < 0.1)


def test_quality_without_labels(spark):
    docs = documents(spark, ["some words", None])
    for field in (quality.fit_on(docs, spark.createDataFrame([], "doc_id long, quality int")), quality.fit([""], [1])):
        assert all(0 < row["score"] < 1 for row in quality.score_texts(docs, field).collect())
    assert quality.score_texts(docs.where("false"), field).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    chance = np.random.default_rng(1)
    table, field = chance.normal(size=(6, 3)), quality.LineField(np.zeros(3), np.ones(3), chance.normal(size=3), 0.7)
    weights, good = 0.0, np.zeros(6)
    for labels in np.ndindex(*[2] * 6):
        labels = np.array(labels)
        weight = np.exp(labels @ (table @ field.unary) + field.stay * (labels[1:] == labels[:-1]).sum())
        weights, good = weights + weight, good + weight * labels
    assert field.marginals(table) == pytest.approx(good / weights)


def test_quality_learns_from_late_lines():
    """Invented documents that differ only after 70 lines."""
    opening = ["a plain line of words."] * 70
    good, bad = "\n".join(opening + ["more plain words here."] * 70), "\n".join(opening + ["BUY!! NOW!! $$$ 100%"] * 70)
    field = quality.fit([good, bad] * 10, [1, 0] * 10)
    assert field.marginals(quality.describe_lines(bad)[0])[-1] < 0.1 < 0.9 < field.score(good)
    assert field.score(bad) < 0.1


def test_language_evidence(spark):
    words = {"en": "the and that with thing", "de": "und der nicht schon auch"}
    rows = [(i, f"{words[lang]} {i}", lang, lang) for i, lang in enumerate(["en", "de"] * 20)] + [(90, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    page = '<html lang="de"><body><p>{}</p></body></html>'
    pages = [(i, f"http://www.seite{i % 3}.de/{i}", page.format("der und auch nicht schon")) for i in range(9)]
    pages += [(20, "http://www.seite1.de/x", page.format("")), (21, None, None), (22, "no address", "")]
    found = language.identify(docs, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 41 + 12
    by_doc = {row["doc_id"]: row["language"] for row in found if row["doc_id"] is not None}
    assert all(by_doc[i] == lang for i, _, lang, _ in rows[:-1])
    # A page without text is placed by its host, address and markup alone.
    assert {row["language"] for row in found if row["page_id"] in (*range(9), 20)} == {"de"}


def test_language_without_labelled_documents(spark):
    pages = spark.createDataFrame([(1, "http://a.de", "<p>text</p>")], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "text", None, "s")], "doc_id long, text string, lang string, source string")
    for some in (docs, docs.where("false")):
        rows = language.identify(some, pages).collect()
        assert len(rows) == some.count() + 1 and {row["language"] for row in rows} == {None}
