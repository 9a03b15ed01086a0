"""Document quality from a linear-chain conditional random field over lines.

Every line is described by its characters and words and by those of its neighbours. The
field labels lines good or bad, and each line inherits its document's label for fitting.
A document's score is the length-weighted mean of its lines' marginals, calibrated to the
share of good documents among the labelled ones.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
MARKS = b"#$%&*+/<=>@[\\]^_`{|}~"
LOUD = b"!?"
STOPS = b".,;:"


def describe_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each non-blank line with those of its neighbours, and the lines' lengths."""
    own, lengths, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        raw = line.encode()
        size = len(raw)
        without = lambda chars: (size - len(raw.translate(None, chars))) / size
        distinct = set(words)
        own.append(
            (
                without(UPPER),
                without(DIGITS),
                without(MARKS),
                without(LOUD),
                without(STOPS),
                min(size / len(words), 40) / 10,
                math.log(size) / 5,
                len(distinct) / len(words),
                1 - len(distinct) / len(words) if len(words) > 30 else 0.0,
                float(line in seen),
                float(len(words) < 4),
            )
        )
        seen.add(line)
        lengths.append(size)
    if not own:
        return np.zeros((0, 3 * 11 + 1)), np.zeros(0)
    table = np.array(own)
    before, after = np.vstack([table[:1], table[:-1]]), np.vstack([table[1:], table[-1:]])
    return np.hstack([table, before, after, np.ones((len(table), 1))]), np.array(lengths, float)


@dataclass
class LineField:
    """Weights of a two-label chain: ``unary`` for good over bad, ``stay`` for equal neighbours."""

    centre: np.ndarray
    scale: np.ndarray
    unary: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0
    blank: float = 0.5

    def marginals(self, table: np.ndarray) -> np.ndarray:
        """Probability that each line is good, by the forward and backward pass in log-odds."""
        odds = (((table - self.centre) / self.scale) @ self.unary).tolist()
        passed, ahead, message = [0.0] * len(odds), [], 0.0
        for value in odds:
            ahead.append(message)
            message = _carry(message + value, self.stay)
        message = 0.0
        for at in range(len(odds) - 1, -1, -1):
            passed[at] = ahead[at] + odds[at] + message
            message = _carry(message + odds[at], self.stay)
        return 1 / (1 + np.exp(-np.clip(passed, -30, 30)))

    def raw_score(self, text: str) -> float:
        table, lengths = describe_lines(text)
        if not len(table):
            return 0.0
        mean = float(self.marginals(table) @ lengths / lengths.sum())
        return math.log((mean + 1e-4) / (1 - mean + 1e-4))

    def score(self, text: str) -> float:
        """Probability that a document is good; all texts without words score ``blank``."""
        if not text or not text.split():
            return self.blank
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.raw_score(text) + self.offset))))


def _carry(odds: float, stay: float) -> float:
    """What a line's log-odds say about the next line."""
    odds = max(-30.0, min(30.0, odds))
    return math.log((math.exp(odds + stay) + 1) / (math.exp(odds) + math.exp(stay)))


def fit(texts: list[str], labels: list[int], rounds: int = 80) -> LineField:
    """Fits the field to all lines of labelled documents.

    Texts without words score the share of good ones among them, leaning on the share among all
    documents, which counts like one more of them.
    """
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    blanks = [label for text, label in zip(texts, labels, strict=True) if not text.split()]
    blank = (sum(blanks) + share) / (len(blanks) + 1)
    worded = [(text, label) for text, label in zip(texts, labels, strict=True) if text.split()]
    if not worded:
        return LineField(np.zeros(34), np.ones(34), np.zeros(34), 0.0, blank=blank)
    described = [describe_lines(text)[0] for text, _ in worded]
    good = np.array([label for _, label in worded], float)
    every = np.vstack(described)
    centre, scale = every.mean(0), every.std(0) + 1e-6
    centre[-1], scale[-1] = 0, 1
    field = _ascend(_batches([(table - centre) / scale for table in described], good), rounds)
    field = LineField(centre, scale, field[:-1], float(field[-1]), blank=blank)
    field.slope, field.offset = _calibrate(np.array([field.raw_score(text) for text, _ in worded]), good)
    return field


def _batches(described: list[np.ndarray], good: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of similar length padded to one table, with the lines that are there and the labels.

    Lengths in a batch differ by less than a factor of two, so padding never outweighs the lines.
    """
    alike: dict[int, list[int]] = {}
    for at, table in enumerate(described):
        alike.setdefault(len(table).bit_length(), []).append(at)
    batches = []
    for own in alike.values():
        steps = max(len(described[at]) for at in own)
        tables, there = np.zeros((len(own), steps, described[own[0]].shape[1])), np.zeros((len(own), steps), bool)
        for row, at in enumerate(own):
            tables[row, : len(described[at])], there[row, : len(described[at])] = described[at], True
        batches.append((tables, there, good[own]))
    return batches


def _ascend(batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int) -> np.ndarray:
    """Gradient ascent (Adam) on the penalised likelihood; the last weight is ``stay``."""
    count, width = sum(len(good) for _, _, good in batches), batches[0][0].shape[2]
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for turn in range(1, rounds + 1):
        slope = sum(_slope(*batch, weights) for batch in batches) / count - 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights


def _slope(tables: np.ndarray, there: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient of a batch's log-likelihood, in which every document weighs the same."""
    count, steps, _ = tables.shape
    each, pairs = 1 / there.sum(1), there[:, 1:]
    odds, stay = np.where(there, tables @ weights[:-1], 0), weights[-1]
    carry = lambda x: np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)
    ahead, back = np.zeros((count, steps)), np.zeros((count, steps))
    for at in range(1, steps):
        ahead[:, at] = carry(ahead[:, at - 1] + odds[:, at - 1])
        back[:, -1 - at] = np.where(there[:, -at], carry(back[:, -at] + odds[:, -at]), 0)
    marginal = 1 / (1 + np.exp(-(ahead + odds + back)))
    left, right = (ahead + odds)[:, :-1], (back + odds)[:, 1:]
    same = np.logaddexp(left + right, 0) + stay
    equal = 1 / (1 + np.exp(np.logaddexp(left, right) - same))
    return np.append(
        np.einsum("cs,csw->w", np.where(there, good[:, None] - marginal, 0) * each[:, None], tables),
        (np.where(pairs, 1 - equal, 0) * each[:, None]).sum(),
    )


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Newton's method)."""
    design, weights = np.column_stack([raw, np.ones(len(raw))]), np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        weights = weights + np.linalg.solve(curve, design.T @ (good - chance) - 1e-2 * weights)
    return float(weights[0]), float(weights[1])


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def fit_on(documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", fit_docs: int = 1500) -> LineField:
    """Fits the field to ``fit_docs`` labelled documents, picked by a hash of their ids."""
    known = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("good"))
    picked = known.orderBy(F.xxhash64(id_col), "good").limit(fit_docs)
    texts = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("words")).join(F.broadcast(picked), id_col)
    sample = texts.select("words", "good").orderBy(F.xxhash64("words")).limit(fit_docs).toPandas()
    return fit(sample["words"].tolist(), sample["good"].astype(int).tolist())


def score_texts(documents: DataFrame, field: LineField, text_col: str = "text", as_col: str = "score") -> DataFrame:
    """Adds the score of every whole text as ``as_col``; nothing but the text decides it.

    Null texts and texts without words score what such texts were labelled (see ``fit``); equal
    texts score alike.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([field.score(text) for text in batch], dtype=float)

    return documents.withColumn(as_col, score(F.col(text_col)))
