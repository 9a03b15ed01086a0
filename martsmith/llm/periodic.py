"""Finds and collapses periodic runs of words: stretches that repeat a phrase back to back.

The words of many documents form one sequence, which recompression turns into a run-length
grammar: in turns, blocks of one repeated symbol and pairs of different symbols are replaced by
new symbols. Equal stretches are cut alike at every level, so climbing the levels tells in few
steps how far two positions agree. Every run of period ``q`` covers a point of a grid whose step
is a multiple of ``q``; from the points that agree with the word ``q`` further on, the grammar
gives the exact ends of the run in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose grammar is built at once; a longer document has a grammar of its own.
GRAMMAR_WORDS = 250_000
#: A run repeats its phrase so many times at least, and has so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6


@dataclass
class Level:
    """Symbols of one level, where each block of the next level starts (and the end), and the
    block of every symbol. Blocks are either repeats of one symbol or pairs."""

    symbols: np.ndarray
    starts: np.ndarray
    block: np.ndarray
    pairs: bool

    def reversed(self) -> Level:
        last = len(self.starts) - 2
        return Level(self.symbols[::-1], len(self.symbols) - self.starts[::-1], last - self.block[::-1], self.pairs)


def build_grammar(sequence: np.ndarray) -> list[Level]:
    """Levels of the grammar of ``sequence``, whose first and last symbols occur only there."""
    levels, symbols, fresh, pairs, turn = [], sequence.astype(np.int64), int(sequence.max(initial=0)) + 1, False, 0
    while len(symbols) > 1:
        if pairs:
            turn += 1
            mixed = (symbols + turn).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            side = (mixed >> np.uint64(40)) & np.uint64(1) > 0
            joined, other = side[:-1] & ~side[1:], ~side[:-1] & side[1:]
            joined = joined if joined.sum() >= other.sum() else other
        else:
            joined = symbols[1:] == symbols[:-1]
        if joined.any():
            starts = np.append(np.concatenate([[0], np.nonzero(~joined)[0] + 1]), len(symbols))
            sizes = np.diff(starts)
            block = np.repeat(np.arange(len(sizes)), sizes)
            levels.append(Level(symbols, starts, block, pairs))
            merged = np.nonzero(sizes > 1)[0]
            heads = symbols[starts[merged]]
            tails = symbols[starts[merged] + 1] if pairs else sizes[merged]
            _, names = np.unique(heads * (max(fresh, len(symbols)) + 1) + tails, return_inverse=True)
            symbols = symbols[starts[:-1]]
            symbols[merged] = fresh + names
            fresh += int(names.max()) + 1
        pairs = not pairs
    return levels


def common_extension(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols agree from each position of ``left`` and from that of ``right`` on.

    The two positions of a query differ, and the last symbol of the sequence is unique.
    """
    a, b = left.copy(), right.copy()
    top = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    for height, level in enumerate(levels):
        if not len(live):
            break
        x, y = a[live], b[live]
        over, under = level.block[x], level.block[y]
        aligned = (level.starts[over] == x) & (level.starts[under] == y)
        rest, other = level.starts[over + 1] - x, level.starts[under + 1] - y
        same = level.symbols[x] == level.symbols[y]
        climbs = aligned | (same & (rest == other))
        # Symbols that differ, or blocks of one symbol that differ in length, end the climb here.
        ends = ~climbs
        step = np.where(same, np.minimum(rest, other), 0)[ends]
        stopped = live[ends]
        a[stopped], b[stopped], top[stopped] = x[ends] + step, y[ends] + step, height
        live = live[climbs]
        past = ~aligned[climbs]
        a[live], b[live] = over[climbs] + past, under[climbs] + past
    for height in range(int(top.max(initial=0)) - 1, -1, -1):
        level, live = levels[height], np.nonzero(top > height)[0]
        x, y = level.starts[a[live]], level.starts[b[live]]
        same = level.symbols[x] == level.symbols[y]
        step = 1 if level.pairs else np.minimum(level.starts[a[live] + 1] - x, level.starts[b[live] + 1] - y)
        a[live], b[live] = x + same * step, y + same * step
    return a - left


def find_runs(sequence: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``sequence`` holds symbols that occur once at both ends and between documents, none of which
    has more than ``longest`` words.
    """
    hits, periods = [], []
    for period in range(1, max(longest // LEAST_REPEATS, longest >= LEAST_WORDS) + 1):
        step = (LEAST_REPEATS - 1) * period
        at = np.nonzero(sequence[:-period:step] == sequence[period::step][: -(-(len(sequence) - period) // step)])[0] * step
        beside = (sequence[at + 1] == sequence[np.minimum(at + 1 + period, len(sequence) - 1)]) | (
            sequence[at - 1] == sequence[at - 1 + period]
        )
        hits.append(at[beside])
        periods.append(np.full(int(beside.sum()), period))
    at, period = np.concatenate([*hits, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])
    if not len(at):
        return np.zeros((0, 3), np.int64)
    levels = build_grammar(sequence)
    end = at + common_extension(levels, at, at + period) + period
    start = at - common_extension([level.reversed() for level in levels], len(sequence) - at, len(sequence) - at - period)
    size = end - start
    runs = np.column_stack([start, size, period])[size >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
    # The same stretch is also found by multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(documents: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each document and its words without the repeats."""
    ids: dict[bytes, int] = {}
    sequence = np.zeros(sum(map(len, documents)) + len(documents) + 1, np.int64)
    starts = np.cumsum([1, *(len(words) + 1 for words in documents)])
    for at, words in zip(starts.tolist(), documents, strict=False):
        sequence[at : at + len(words)] = [ids.setdefault(word, len(ids)) for word in words]
    sequence[starts - 1] = len(ids) + np.arange(len(starts))
    runs = find_runs(sequence, max(map(len, documents), default=0))
    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    bounds = np.searchsorted(runs[:, 0], starts)
    for at, words, low, high in zip(starts.tolist(), documents, bounds, bounds[1:], strict=False):
        own = [{"start": start - at, "length": size, "period": period} for start, size, period in runs[low:high].tolist()]
        if own:
            words = [word for word, drop in zip(words, repeated[at : at + len(words)].tolist(), strict=True) if not drop]
        yield own, b" ".join(words)


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds every periodic run of words and keeps only its first period.

    Words are what ASCII white space separates. A run is a longest stretch that repeats its
    smallest period at least four times and has six words or more. Returns ``id_col``, ``runs``
    (``start`` word from 0, ``length``, ``period``; by start and period) and ``collapsed``, the
    kept words joined by one space. Null and blank texts have no runs and collapse to an empty
    text; repeated rows each keep their own result; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, waiting, size = [], [], 0
            for key, text in zip(batch["id"], batch["text"], strict=True):
                words = text.split()
                if waiting and size + len(words) > GRAMMAR_WORDS:
                    yield _frame(ids, waiting)
                    ids, waiting, size = [], [], 0
                ids.append(key)
                waiting.append(words)
                size += len(words)
            if waiting:
                yield _frame(ids, waiting)

    kind = rows.schema["id"].dataType.simpleString()
    run = "array<struct<start: long, length: long, period: long>>"
    found = rows.mapInPandas(find, f"id {kind}, runs {run}, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def _frame(ids: list, documents: list[list[bytes]]) -> pd.DataFrame:
    runs, texts = zip(*_collapse(documents), strict=True)
    return pd.DataFrame({"id": pd.Series(ids, dtype=object), "runs": runs, "collapsed": texts})
