"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

Spark sums the vectors and then the products of their distances from the mean; both results are
as large as the vectors are long, however many there are.  The leading eigenvectors of that one
matrix come from its tridiagonal form: the number of sign changes in a Sturm sequence tells how
many eigenvalues lie above a value, which encloses each of them, and inverse iteration finds its
vector.  Every task then projects its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.llm.vectors import matrix, usable_vectors


class Whitening(NamedTuple):
    """Number and sums of the vectors it was fitted on, and their leading components."""

    n: int
    total: np.ndarray
    #: One unit vector a row, with the variance along it, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times each row's distance from the mean: exact for whole numbers."""
        return self.n * rows - self.total

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) / self.n @ self.components.T / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit on all rows of ``vectors(vec_id, embedding)`` that are finite and of the usual length.

    Directions along which the vectors do not vary have no component.
    """
    return _fit(*usable_vectors(vectors), components)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Fit on ``vectors(vec_id, embedding)`` and whiten the same rows; a row for each vector and component.

    Returns ``vec_id, component`` (from 1, by falling variance) ``, n`` (vectors), ``deviation``
    (``n`` squared times the squared distance from the mean; exact for whole numbers, null where
    it does not fit) ``, whitened, explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened rows is from the identity).

    Rows take part as often as they occur.  Those without an id, with a null vector, a null or
    not finite component, or of another length than most, are left out; other columns are
    ignored.  Fewer components than asked for come back where the vectors vary in fewer
    directions, and none for a single vector.
    """
    rows, size = usable_vectors(vectors)
    model = _fit(rows, size, components)
    kind = "bigint" if rows.schema["embedding"].dataType.elementType.typeName() == "long" else "double"
    if not len(model.variances):
        return rows.sparkSession.createDataFrame(
            [], f"vec_id bigint, component int, n bigint, deviation {kind}, whitened double, explained double, "
                "identity_error double")
    products = _products(rows, size, lambda x: np.column_stack([model.project(x), np.ones(len(x))])) / model.n
    mean, products = products[-1, :-1], products[:-1, :-1]
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(len(mean))).max())

    def whiten(batches):
        for batch in batches:
            found = matrix(batch, size)
            away = model.centred(found)
            deviation = (away * away).sum(axis=1)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 if kind == "bigint" else np.isfinite(deviation)
            white = model.project(found)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]),
                                             pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, mask=~fits), lists],
                                             ["vec_id", "deviation", "whitened"])

    found = rows.mapInArrow(whiten, f"vec_id bigint, deviation {kind}, whitened array<double>")
    explained = F.array(*(F.lit(float(x)) for x in model.explained))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _fit(rows: DataFrame, size: int, components: int) -> Whitening:
    sums = rows.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.count("x"), F.sum("x")).orderBy("at").collect()
    n, total = sums[0][1] if sums else 0, np.array([total for _, _, total in sums])
    model = Whitening(n, total, np.empty((0, size)), np.empty(0), np.empty(0))
    if not n:
        return model
    covariance = _products(rows, size, lambda x: model.centred(x) / n) / n
    values, found = leading_eigenvectors(covariance, min(components, size))
    trace = np.trace(covariance)
    # Rounding leaves so much of a direction without variance.
    eps = np.finfo(float).eps
    varies = values > size * max(eps * trace, (eps * np.abs(total / n).max()) ** 2)
    return model._replace(components=found[varies], variances=values[varies], explained=values[varies] / (trace or 1.0))


def _products(rows: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of every two numbers that ``compute`` makes of a row."""

    def add(batches):
        found = 0
        for batch in batches:
            if len(batch):
                own = compute(matrix(batch, size))
                found = found + own.T @ own
        if not np.isscalar(found):
            row, column = np.triu_indices(len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(found[row, column])],
                ["row", "column", "total"])

    cells = rows.select("embedding").mapInArrow(add, "row int, column int, total double").groupBy("row", "column").agg(
        F.sum("total")).collect()
    width = 1 + max(column for _, column, _ in cells)
    found = np.zeros((width, width))
    for row, column, total in cells:
        found[row, column] = found[column, row] = total
    return found


def leading_eigenvectors(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    diagonal, beside, reflections = tridiagonal(symmetric)
    values = largest_eigenvalues(diagonal, beside, count)
    found = _inverse_iteration(diagonal, beside, values)
    for at, direction in reversed(reflections):
        found[:, at:] -= 2 * np.outer(found[:, at:] @ direction, direction)
    return values, found


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Householder's reduction: the diagonal, the numbers beside it, and the reflections that lead there."""
    a, reflections = np.array(symmetric, float), []
    for column in range(len(a) - 2):
        below = a[column + 1:, column].copy()
        length = np.linalg.norm(below)
        if length > 0 and np.any(below[1:]):
            below[0] += np.copysign(length, below[0])
            direction = below / np.linalg.norm(below)
            rest = a[column + 1:, column + 1:]
            moved = rest @ direction
            moved -= (direction @ moved) * direction
            rest -= 2 * (np.outer(direction, moved) + np.outer(moved, direction))
            a[column + 1, column] = -np.copysign(length, a[column + 1, column])
            reflections.append((column + 1, direction))
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """Bisection of all of them at once by how many eigenvalues lie below the middle of each range."""
    around = np.r_[0, np.abs(beside)] + np.r_[np.abs(beside), 0]
    width = np.abs(diagonal).max() + around.max()
    low, high = np.full(count, (diagonal - around).min() - 1e-15 * width), np.full(count, (diagonal + around).max() + 1e-15 * width)
    order = len(diagonal) - 1 - np.arange(count)
    tiny = np.finfo(float).tiny / np.finfo(float).eps + np.finfo(float).eps ** 2 * width
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.finfo(float).eps * width / 4)):
            return middle
        below, term = np.zeros(count, int), np.ones(count)
        for i, value in enumerate(diagonal):
            term = value - middle - (beside[i - 1] ** 2 / term if i else 0)
            term = np.where(np.abs(term) < tiny, -tiny, term)
            below += term < 0
        high, low = np.where(below > order, middle, high), np.where(below > order, low, middle)


def _inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, as rows; those of near eigenvalues are kept at right angles."""
    size = len(diagonal)
    width = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    if not width:
        return np.eye(size)[:len(values)]
    # Equal eigenvalues are drawn apart by what rounding allows, or their vectors would come out alike.
    shifts = values - np.arange(len(values)) * np.finfo(float).eps * width
    found = np.random.default_rng(0).standard_normal((len(values), size))
    for _ in range(5):
        found = _solve(diagonal, beside, shifts, found, np.finfo(float).eps * width)
        found /= np.abs(found).max(axis=1, keepdims=True)
        for i, value in enumerate(values):
            near = found[:i][values[:i] - value < 1e-3 * width]
            for _ in range(2):
                found[i] -= near.T @ (near @ found[i])
            found[i] /= np.linalg.norm(found[i])
    return found


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve the shifted tridiagonal system for each shift by elimination with row exchanges."""
    size, right = len(diagonal), right.T.copy()
    first, second, third = (np.zeros((size, len(shifts))) for _ in range(3))
    own, after = diagonal[0] - shifts, np.full(len(shifts), beside[0] if size > 1 else 0.0)
    for i in range(size - 1):
        next_own, next_after = diagonal[i + 1] - shifts, beside[i + 1] if i + 2 < size else 0.0
        swap = np.abs(beside[i]) > np.abs(own)
        pivot = np.where(swap, beside[i], np.where(np.abs(own) < least, least, own))
        factor = np.where(swap, own, beside[i]) / pivot
        first[i], second[i], third[i] = pivot, np.where(swap, next_own, after), np.where(swap, next_after, 0)
        own = np.where(swap, after, next_own) - factor * second[i]
        after = np.where(swap, 0, next_after) - factor * third[i]
        upper = np.where(swap, right[i + 1], right[i])
        right[i + 1] = np.where(swap, right[i], right[i + 1]) - factor * upper
        right[i] = upper
    first[-1] = np.where(np.abs(own) < least, least, own)
    for i in range(size - 1, -1, -1):
        for ahead, factor in ((1, second), (2, third)):
            if i + ahead < size:
                right[i] -= factor[i] * right[i + ahead]
        right[i] /= first[i]
    return right.T
