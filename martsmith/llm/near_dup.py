"""Near-duplicate join on word shingles with banded MinHash signatures.

Each tree is a band of minimum hashes of its own, and documents that agree on a whole band
meet. Bands are as long as they can be while a pair at the threshold is still found with the
wanted probability. Documents that meet, directly or through others, are compared exactly, and
long chains of them only where they meet; equal word sequences are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.components import components
from martsmith.llm.store import in_files, located, stored

#: Documents compared with each other in one task.
BLOCK = 1000
PLACE = ["file", "row"]
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _UNBASE)}


def _power(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, words being what white space separates."""
    raw = np.frombuffer(text.encode(), np.uint8)
    space = np.concatenate([[True], _IS_SPACE[raw], [True]])
    edges = np.diff(space.astype(np.int8))
    starts, ends = np.nonzero(edges == -1)[0], np.nonzero(edges == 1)[0]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(raw)))])
    return _mixed((sums[ends] - sums[starts]) * _power(_UNBASE, len(raw) + 1)[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        total = _mixed(total * np.uint64(_BASE) + words[at : len(words) - size + 1 + at])
    return total


def prefix_length(threshold: float, trees: int, recall: float, deepest: int = 16) -> int:
    """The longest band by which a pair at ``threshold`` still meets with chance ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def forest_keys(shingles: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each tree, one number for the first ``depth`` minimum hashes."""
    chance = np.random.default_rng(7)
    factors = chance.integers(1 << 31, size=trees * depth, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shifts = chance.integers(1 << 32, size=trees * depth, dtype=np.uint32)[:, None]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(trees * depth, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[None, at : at + 2048] * factors + shifts).min(1), out=least)
    keys = np.zeros(trees, np.uint64)
    for column in least.reshape(trees, depth).T:
        keys = _mixed(keys * np.uint64(_BASE) + column)
    return keys.view(np.int64)


def compare(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have at least the ``threshold`` Jaccard similarity."""
    sizes = np.array([len(x) for x in sets], float)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, column[-1] + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], column[part] - first] = 1
        common += table @ table.T
    alike = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(alike, False)
    return alike & (common > 0)


def _first_connected(alike: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is connected to, itself included."""
    first = np.arange(len(alike))
    while True:
        nearer = np.minimum(first, np.where(alike, first[None, :], len(alike)).min(1))
        if (nearer == first).all():
            return first
        first = nearer


def link_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    trees: int = 24,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups documents that are linked by similar word shingles.

    Returns one row per document: its locator ``file`` and ``row``, ``id``, ``class_id`` (the
    smallest id among all documents connected to it by links), ``links`` (the number of other
    documents at or above the threshold) and ``kept`` (true for one document of each class).
    Documents with equal words are linked; those shorter than a shingle form one shingle, and
    documents without words are linked to nothing. Null ids sort first. Other columns are ignored.
    """
    depth = prefix_length(threshold, trees, recall)
    rows = located(documents).select(*PLACE, F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashed = [word_hashes(text or "") for text in batch.pop("text")]
            batch["digest"] = [hashlib.sha256(own.tobytes()).digest() if len(own) else None for own in hashed]
            batch["keys"] = [forest_keys(shingle_hashes(own, words), trees, depth) if len(own) else [] for own in hashed]
            yield batch

    kind = rows.schema["id"].dataType.simpleString()
    signed = stored(rows.mapInPandas(sign, f"file long, row long, id {kind}, digest binary, keys array<long>"), "signatures")
    texts = stored(
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(F.struct("id", *PLACE)).alias("first"), F.any_value("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-texts",
    )

    # A tree's documents with the same prefix are tied to the smallest among them.
    met = texts.select("node", F.posexplode("keys").alias("tree", "prefix"))
    hubs = met.groupBy("tree", "prefix").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    ties = met.join(hubs, ["tree", "prefix"]).where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    met_groups = components(ties.distinct())

    found = stored(_compare_groups(rows, texts, met_groups, threshold, words), "found-links")
    classes = components(found.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("others"))
    known = (
        texts.join(classes, "node", "left")
        .join(counted, "node", "left")
        .select("digest", "first", F.coalesce("root", "node").alias("class"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    heads = known.groupBy("class").agg(F.min("first").alias("head"))
    return (
        signed.drop("keys")
        .join(known.join(heads, "class").select("digest", "head", "links"), "digest", "left")
        .withColumn("head", F.coalesce("head", F.struct("id", *PLACE)))
        .select(
            *PLACE,
            "id",
            F.col("head.id").alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            ((F.col("head.file") == F.col("file")) & (F.col("head.row") == F.col("row"))).alias("kept"),
        )
    )


def _meetings(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Who is compared with whom: ``node`` takes part in a meeting (``root``, ``tree``, ``prefix``) of ``blocks`` blocks.

    The members of a group meet all together, where ``tree`` is -1, or by the prefixes they share in
    each tree, whichever copies fewer texts. So the work on a long chain of texts grows with its
    length, and that on a crowd of similar texts is not repeated for every tree.
    """
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    sizes = groups.groupBy("root").agg(blocks, F.count("*").alias("size"))
    large = groups.join(sizes.where("blocks > 1").select("root"), "root").join(texts.select("node", "keys"), "node")
    shared = large.select("node", "root", "keys", F.posexplode("keys").alias("tree", "prefix"))
    prefixes = shared.groupBy("root", "tree", "prefix").agg(blocks, F.count("*").alias("size")).where("size > 1")
    costs = prefixes.groupBy("root").agg(F.sum(F.col("size") * F.col("blocks")).alias("cost"))
    apart = stored(sizes.join(costs, "root").where("cost < size * blocks").select("root"), "long-chains")
    whole = groups.join(sizes.drop("size"), "root").join(apart, "root", "left_anti")
    whole = whole.select("node", "root", F.lit(-1).alias("tree"), F.lit(0).cast("long").alias("prefix"), "blocks", F.lit(None).cast("array<long>").alias("keys"))
    if apart.isEmpty():
        return whole
    met = shared.join(apart, "root", "left_semi").join(prefixes.drop("size"), ["root", "tree", "prefix"])
    return whole.unionByName(met.select(whole.columns))


def _compare_groups(rows: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compares the members of each group: ``node``, its number of ``links`` and a linked ``hub``.

    A large meeting is cut into blocks, and every pair of blocks is compared in a task of its own.
    """
    members = (
        _meetings(texts, groups)
        .join(texts.select("node", "copies", "first"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .select("*", "first.file", "first.row")
        .drop("first")
    )
    meeting = ["root", "tree", "prefix"]
    placed = (
        rows.drop("id")
        .join(members, PLACE)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", *meeting, "keys", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text")
    )

    def match(group: pd.DataFrame) -> pd.DataFrame:
        alike = compare([np.unique(shingle_hashes(word_hashes(text), words)) for text in group["text"]], threshold)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            block = group["block"].to_numpy()
            alike &= block[:, None] != block[None, :]
        tree = group["tree"].iloc[0]
        if tree > 0:
            # A pair counts in the first tree in which it meets.
            for earlier in np.stack(group["keys"].to_numpy())[:, :tree].T:
                alike &= earlier[:, None] != earlier[None, :]
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": alike @ group["copies"].to_numpy(), "hub": node[_first_connected(alike)]})

    return placed.groupBy(*meeting, "low", "high").applyInPandas(match, "node long, links long, hub long")


def drop_near_copies(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one document of each class, all columns unchanged."""
    documents = in_files(documents)
    dropped = link_documents(documents, **options).where("not kept").select(*PLACE)
    return located(documents).join(dropped, PLACE, "left_anti").select("doc.*")
