"""Whitens embeddings along their principal components.

The covariance matrix is never formed. Chebyshev-filtered subspace iteration multiplies a block
of candidate vectors by it, one pass over the centred data at a time: the polynomial damps
everything below the wanted components, an orthogonal basis is taken, and the projected
problem is solved exactly, until the residuals certify every component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.store import stored

#: Entries are counted in steps of 1 / STEPS, from -OFFSET on.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries would lose whole steps in double precision.
LARGEST = float(1 << 30)
#: Bytes of one stored block of vectors.
BLOCK_BYTES = 4 << 20
#: Sums of large whole numbers travel as two parts, the lower one of so many bits.
LOW_BITS = 20


@dataclass
class Components:
    """What whitening needs: ``vectors`` holds one component a column, by falling ``values``."""

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, steps: np.ndarray) -> np.ndarray:
        centred = steps - np.array([total / self.count for total in self.sums])
        return centred @ self.vectors / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Exact squared distance of each vector from the mean, times the squared count."""
        largest = max(int(np.abs(steps).max(initial=0)) * self.count, *map(abs, self.sums))
        whole = np.int64 if 4 * largest**2 * len(self.sums) < 1 << 63 else object
        apart = steps.astype(whole) * self.count - np.array(self.sums, whole)
        return [int(total) for total in (apart * apart).sum(1)]


def in_steps(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The usable vectors as ``id`` and whole ``steps``.

    Vectors that are null or empty, that hold a null, non-finite or huge entry (2**30 or more) or
    whose length is not the commonest one (the greater of equally common ones) are left out.
    """
    fine = lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", fine)
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("vector") == (length["length"] if length else 0)).select(
        "id", F.transform("vector", lambda entry: F.floor(entry.cast("double") * STEPS) + OFFSET).alias("steps")
    )


def _blocks(steps: DataFrame) -> DataFrame:
    """Each distinct vector once, many to a row."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                table = np.array(batch["steps"].tolist(), np.int64)
                rows = max(1, BLOCK_BYTES // table[0].nbytes)
                parts = [table[at : at + rows] for at in range(0, len(table), rows)]
                yield pd.DataFrame({"width": table.shape[1], "block": [part.tobytes() for part in parts]})

    return stored(steps.select("steps").distinct().mapInPandas(pack, "width int, block binary"), "vectors")


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """Sum of ``part`` over all blocks, an array like ``like``.

    Every task adds up its own blocks, and few tasks add up these sums.
    """
    kind, shape = like.dtype, like.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for width, block in zip(batch["width"], batch["block"], strict=True):
                total += part(np.frombuffer(block, np.int64).reshape(-1, width))
        yield pd.DataFrame({"total": [total.tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for one in batch["total"]:
                total += np.frombuffer(one, kind).reshape(shape)
        yield pd.DataFrame({"total": [total.tobytes()]})

    few = math.isqrt(max(1, len(blocks.inputFiles())))
    sums = blocks.mapInPandas(add, "total binary").repartition(few).mapInPandas(merge, "total binary")
    return sum((np.frombuffer(row["total"], kind).reshape(shape) for row in sums.collect()), np.zeros(shape, kind))


def lowest_value(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 10) -> float:
    """Estimate of the smallest eigenvalue, less its uncertainty, from a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        ahead = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(float(basis[-1] @ ahead))
        for _ in range(2):
            ahead = ahead - np.array(basis).T @ (np.array(basis) @ ahead)
        beside.append(float(np.linalg.norm(ahead)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(ahead / beside[-1])
    inner = beside[: len(diagonal) - 1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, tolerance: float = 2e-14, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and unit eigenvectors of a positive matrix.

    ``multiply`` applies the matrix to a block of columns. Iteration ends when all residuals are
    below ``tolerance`` times the greatest eigenvalue, or when they are near it and rounding
    keeps them from shrinking. After ``rounds`` without either it raises ``ArithmeticError``.
    """
    chance = np.random.default_rng(7)
    basis = np.linalg.qr(chance.standard_normal((width, min(width, 2 * wanted))))[0]
    low, last = None, math.inf
    for _ in range(rounds):
        image = multiply(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if residual <= tolerance or values[0] <= 0 or (residual <= 50 * tolerance and residual > last / 2):
            return values[:wanted], basis[:, :wanted]
        last = residual
        if low is None:
            low = lowest_value(multiply, chance.standard_normal(width))
        basis = np.linalg.qr(_filtered(multiply, basis, image, min(low, 0.99 * values[-1]), values))[0]
    raise ArithmeticError(f"components are certain only to {last:.1e}")


def _filtered(multiply, basis: np.ndarray, image: np.ndarray, low: float, values: np.ndarray) -> np.ndarray:
    """``basis`` under a Chebyshev polynomial that stays within 1 from ``low`` to the least value."""
    half, middle = (values[-1] - low) / 2, (values[-1] + low) / 2
    growth = math.acosh(max(1.0 + 1e-9, (values[0] - middle) / half))
    # Beyond a growth of about 1e11 rounding errors of the first component would drown the others.
    degree = int(min(12, max(2, 25 / growth)))
    before, now = basis, (image - middle * basis) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - middle * now) / half - before
    return now / np.linalg.norm(now, axis=0)


def fit_components(steps: DataFrame, wanted: int = 16) -> Components | None:
    """Principal components of the distinct vectors in ``steps`` (see ``in_steps``).

    Components without spread are left out, so there can be fewer than ``wanted``. Returns
    None if there is no vector.
    """
    blocks = _blocks(steps)
    first = blocks.select("width").first()
    if first is None:
        return None
    width = first["width"]
    low = (1 << LOW_BITS) - 1
    split = lambda table: np.vstack([(table >> LOW_BITS).sum(0), (table & low).sum(0), np.full(width, len(table))])
    high, rest, counts = _total(blocks, split, np.zeros((3, width), np.int64)).tolist()
    count, sums = counts[0], [(a << LOW_BITS) + b for a, b in zip(high, rest, strict=True)]
    mean = np.array([total / count for total in sums])

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(table: np.ndarray) -> np.ndarray:
            centred = table - mean
            return centred.T @ (centred @ columns)

        return _total(blocks, part, np.zeros(columns.shape)) / count

    trace = float(_total(blocks, lambda table: ((table - mean) ** 2).sum(0), np.zeros(width)).sum() / count)
    if trace <= 0:
        return Components(count, sums, np.zeros(0), np.zeros((width, 0)), 0.0)
    values, vectors = leading_eigenvectors(multiply, width, min(wanted, width))
    spread = values > 1e-12 * trace
    values, vectors = values[spread], vectors[:, spread]
    found = Components(count, sums, values, vectors, trace)

    def second_moments(table: np.ndarray) -> np.ndarray:
        white = found.project(table)
        return np.vstack([white.T @ white, white.sum(0)])

    moments = _total(blocks, second_moments, np.zeros((len(values) + 1, len(values))))
    centre = moments[-1] / count
    found.identity_error = float(np.abs(moments[:-1] / count - np.outer(centre, centre) - np.eye(len(values))).max())
    return found


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on up to ``components`` principal components of unit variance.

    Returns one row per vector and component: ``id_col``, ``component`` (from 1), ``n`` distinct
    vectors fitted, ``deviation`` (see ``Components.deviations``), ``whitened``, the share of
    variance ``explained`` by the component, and ``identity_error``, the largest deviation of the
    covariance of the result from the identity. Repeated vectors count once in the fit and are
    all returned; ``in_steps`` tells which vectors take part. Vectors that are all equal have no
    components, so no row comes back; nor does any for an empty table. Other columns are ignored.
    """
    steps = in_steps(vectors, id_col, vector_col)
    found = fit_components(steps, components)
    kind = steps.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and found is not None:
                table = np.array(batch["steps"].tolist(), np.int64)
                deviations = [Decimal(total) for total in found.deviations(table)]
                yield pd.DataFrame({"id": batch["id"], "deviation": deviations, "white": list(found.project(table))})

    shares = [float(value / found.trace) for value in found.values] if found is not None and found.trace else []
    return (
        steps.mapInPandas(project, f"id {kind}, deviation decimal(38,0), white array<double>")
        .select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("at") + 1).alias("component"),
            F.lit(found.count if found else 0).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(shares).cast("array<double>"), "at").alias("explained"),
            F.lit(found.identity_error if found else 0.0).alias("identity_error"),
        )
    )
