"""Whitening of embeddings with eigenvectors found by contour integration.

The covariance is summed on Spark; its size depends on the vectors' length alone.
Its largest eigenvalues are then found interval by interval.  An integral of
(zI - V)^-1 over a circle around an interval projects on the eigenvectors whose
eigenvalues lie in it; it is approximated by a few complex solves.  A Rayleigh-Ritz
step takes the components out of the projected space.  The signs of the pivots of V
minus a shift tell how many eigenvalues lie above the shift, which places the
intervals and proves that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors are taken in whole steps of 1 / STEPS.
STEPS = 64
#: Vectors with larger entries are left out, as sums of their steps may overflow.
LARGEST = 2.0**40
#: Points on the upper half of the circle; the lower half mirrors them.
POINTS = 8
#: Eigenvalues below this share of the largest one count as zero.
RANK = 1e-12


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By the law of inertia, as many as positive pivots in a symmetric elimination.
    Each step takes the largest entry left: one on the diagonal is a pivot, one
    beside it makes a pair of pivots with opposite signs.
    """
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        k = int(np.abs(np.diag(left)).argmax())
        i, j = np.unravel_index(np.abs(left).argmax(), left.shape)
        if abs(left[k, k]) >= 0.6 * abs(left[i, j]):
            if left[k, k] == 0:
                break
            taken, positive = [k], positive + int(left[k, k] > 0)
        else:
            taken, positive = [i, j], positive + 1
        rest = np.setdiff1d(np.arange(len(left)), taken)
        side = left[np.ix_(rest, taken)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(taken, taken)], side.T)
    return positive


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """An orthonormal basis of the ``count`` eigenvectors with eigenvalues in (low, high]."""
    size = len(matrix)
    centre, radius = (high + low) / 2, (high - low) / 2
    width = min(size, count + max(4, count // 2))
    space = rng.standard_normal((size, width))
    turn = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    for _ in range(100):
        solved = [t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, space) for t in turn]
        space = np.linalg.qr(np.real(sum(solved)) * radius / POINTS)[0]
        values, ritz = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ ritz
        inside = (values > low) & (values <= high)
        error = np.linalg.norm(matrix @ space - space * values, axis=0)
        if inside.sum() == count and error[inside].max() <= 1e-13 * size:
            return space[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def gap(matrix: np.ndarray, low: float, high: float) -> float:
    """A value at or a little below ``low`` with no eigenvalue close to it."""
    for share in (1e-2, 1e-3, 1e-4, 1e-5, 1e-6):
        room = share * (high - low)
        for k in range(10):
            if above(matrix, low - (2 * k + 1) * room) == above(matrix, low - (2 * k - 1) * room):
                return low - 2 * k * room
    raise ArithmeticError(f"eigenvalues lie too close together below {low}")


def largest(matrix: np.ndarray, count: int, at_once: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors.

    Leaves out those that are zero, up to rounding, so there may be fewer.
    """
    scale = np.abs(matrix).sum(axis=0).max(initial=0.0)
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled, rng = matrix / scale, np.random.default_rng(7)
    count = min(count, above(scaled, RANK))
    found: list[np.ndarray] = []
    high, done = 1.0 + 1e-9, 0
    while done < count:
        while above(scaled, high / 2) == done:
            high /= 2
        # The next eigenvalues lie below high; raise low until it leaves few of them,
        # or many that are as good as equal.
        low, top = max(high / 8, RANK), high
        while above(scaled, low) - done > at_once and top - low > 1e-7 * top:
            middle = (low + top) / 2
            low, top = (low, middle) if above(scaled, middle) == done else (middle, top)
        low = gap(scaled, low, top)
        n = above(scaled, low) - done
        found.append(in_interval(scaled, low, top, n, rng))
        high, done = low, done + n
    # One more Rayleigh-Ritz step makes eigenvectors of neighbouring intervals orthogonal.
    space = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, ritz = np.linalg.eigh(space.T @ matrix @ space)
    return values[::-1][:count], (space @ ritz)[:, ::-1][:, :count]


@dataclass
class Model:
    """What whitens vectors of one length.

    ``middle`` and ``rest`` add up to the mean: whole steps, and what is left.  The
    columns of ``basis`` are the components, divided by their deviation.
    """

    n: int
    middle: np.ndarray
    rest: np.ndarray
    sums: list[int]
    basis: np.ndarray | None = None
    explained: np.ndarray | None = None
    error: float | None = None


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite and none too large."""
    fine = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & fine)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with vectors of the same length, and these vectors in whole steps."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield rows, np.floor(STEPS * values).astype(np.int64).reshape(-1, size)


def means(vectors: DataFrame, column: str) -> dict[int, Model]:
    """Number, exact sums and mean of the vectors of each length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in by_length(batch.column(0)):
                size = steps.shape[1]
                whole = lambda x: pa.array(np.full(size, x))
                yield pa.RecordBatch.from_arrays([whole(size), pa.array(np.arange(size)), whole(len(rows)), pa.array(steps.sum(axis=0))], ["size", "at", "n", "total"])

    found = vectors.select(column).mapInArrow(work, "size long, at long, n long, total long")
    summed = found.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    models: dict[int, Model] = {}
    for size, group in summed.toPandas().sort_values("at").groupby("size"):
        n, sums = int(group["n"].iloc[0]), [int(x) for x in group["total"]]
        middle = [(2 * s + n) // (2 * n) for s in sums]
        models[int(size)] = Model(n, np.array(middle), np.array([(s - n * m) / n for s, m in zip(sums, middle)]), sums)
    return models


def covariances(vectors: DataFrame, column: str, models: dict[int, Model]) -> dict[int, np.ndarray]:
    """The covariance of the vectors of each length; of the whitened ones, if there is a basis.

    Every task sums the products of all its vectors, centred before.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in by_length(batch.column(0)):
                part = centred(steps, models[steps.shape[1]])
                # The last column sums the vectors themselves.
                part = np.concatenate([part, np.ones((len(part), 1))], axis=1)
                held[steps.shape[1]] = held.get(steps.shape[1], 0) + part.T @ part
        for size, sums in held.items():
            at = np.arange(sums.size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(sums.size, size)), pa.array(at), pa.array(sums.ravel())], ["size", "at", "total"])

    found = vectors.select(column).mapInArrow(work, "size long, at long, total double")
    out = {}
    for size, group in found.groupBy("size", "at").agg(F.sum("total").alias("total")).toPandas().sort_values("at").groupby("size"):
        width = round(len(group) ** 0.5)
        sums = group["total"].to_numpy().reshape(width, width) / models[int(size)].n
        out[int(size)] = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    return out


def centred(steps: np.ndarray, model: Model) -> np.ndarray:
    """Vectors less their mean, on the model's components if it has any."""
    part = (steps - model.middle) - model.rest
    return part if model.basis is None else part @ model.basis


def fit(vectors: DataFrame, column: str, components: int) -> dict[int, Model]:
    """A model for each length of vectors, from all of them."""
    models = means(vectors, column)
    for size, matrix in covariances(vectors, column, models).items():
        values, basis = largest(matrix, components)
        models[size].basis = basis / np.sqrt(values)
        models[size].explained = values / np.trace(matrix) if len(values) else values
    for size, matrix in covariances(vectors, column, models).items():
        models[size].error = float(np.abs(matrix - np.eye(len(matrix))).max(initial=0.0))
    return models


def deviations(steps: np.ndarray, model: Model) -> list[int]:
    """Per vector the exact sum of (n * step - sum)^2 over its entries."""
    n, part = model.n, steps - model.middle
    rest = [s - n * int(m) for s, m in zip(model.sums, model.middle)]
    # Whole numbers of any size where 64 bits might not do.
    if len(rest) * float(np.abs(part).max(initial=0)) * max(float(np.abs(part).max(initial=0)), n) >= 2.0**62:
        part, rest_array = part.astype(object), np.array(rest, object)
    else:
        rest_array = np.array(rest, np.int64)
    squares, products, own = (part * part).sum(axis=1), (part * rest_array).sum(axis=1), sum(r * r for r in rest)
    return [n * n * int(a) - 2 * n * int(b) + own for a, b in zip(squares, products)]


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 32) -> DataFrame:
    """Whiten the vectors in ``column``: uncorrelated components of variance one.

    Vectors are taken in whole steps of 1 / STEPS.  Returns for each vector and each
    of the ``components`` largest principal components: the key, component (from 1),
    n (vectors fitted), deviation (sum over entries of (n * step - sum of steps)^2,
    exact), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened vectors is from the
    identity, at most).

    Vectors that are null or empty, or hold null, non-finite or huge entries, are left
    out.  Those of different lengths are whitened apart.  Components without variance
    can't be whitened and are missing, so equal vectors give no rows.  Repeated rows
    count as often as they occur.
    """
    rows = usable(vectors, column).select(key, column)
    models = fit(rows, column, components)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, steps in by_length(batch.column(1)):
                model = models[steps.shape[1]]
                white = centred(steps, model)
                n, k = white.shape
                at = pa.array(np.repeat(np.arange(n), k))
                exact = pa.array([Decimal(x) for x in deviations(steps, model)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(own)).take(at),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                        pa.array(np.full(n * k, model.n)),
                        exact.take(at),
                        pa.array(white.ravel()),
                        pa.array(np.tile(model.explained, n)),
                        pa.array(np.full(n * k, model.error)),
                    ],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(work, schema)
