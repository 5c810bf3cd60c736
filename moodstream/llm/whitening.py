"""Whitening vectors: uncorrelated components of equal variance, strongest first.

The covariance is split by its spectrum.  The polar factor of the covariance less a shift is +1 on
directions whose variance lies above the shift and -1 on the others, which gives a projector on each
half; both halves are split again until every part is one direction.  The factor comes from the
QR-based dynamically weighted Halley iteration, which takes few steps however close a variance is to
the shift.

Vectors hold whole numbers (quantised embeddings), so sums and covariances are exact: they do not
depend on the order of rows, and a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
_EXACT = 1 << 53  # whole numbers below are exact in double precision


def polar_factor(a: np.ndarray, most_steps: int = 30) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix; its eigenvalues are the signs of those of ``a``."""
    x, least = a / np.linalg.norm(a), _EPS
    identity = np.eye(len(a))
    for _ in range(most_steps):
        square = least**2
        g = np.cbrt(4 * (1 - square) / square**2)
        alpha = np.sqrt(1 + g) + 0.5 * np.sqrt(max(0.0, 8 - 4 * g + 8 * (2 - square) / (square * np.sqrt(1 + g))))
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, identity]))
        new = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        least = min(1.0, least * (alpha + beta * square) / (1 + gamma * square))
        done = np.linalg.norm(new - x) <= 10 * _EPS * len(a) and 1 - least <= 10 * _EPS
        x = new
        if done:
            break
    return x


def _halves(a: np.ndarray, tiny: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, larger eigenvalues first; None if all eigenvalues are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= tiny:
        return None
    start = np.random.Generator(np.random.PCG64(size)).standard_normal((size, size))
    for nudge in (0.0, 0.1, -0.1, 0.03, -0.03, 0.3, -0.3, 0.01, -0.01):  # another shift, should an eigenvalue lie on it
        sign = polar_factor(a - (mean + nudge * spread) * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-12 * size:
            projector = (sign + np.eye(size)) / 2
            basis, _ = np.linalg.qr(projector @ start[:, :above], mode="complete")
            basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
            return basis[:, :above], basis[:, above:]
    return None


def spectral_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    tiny = _EPS * np.linalg.norm(covariance)
    found, waiting = [], [np.eye(len(covariance))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        halves = _halves((part + part.T) / 2, tiny) if len(part) > 1 else None
        if halves is None:
            found.append(basis)
        else:
            waiting += [basis @ half for half in halves]
    vectors = np.hstack([np.zeros((len(covariance), 0)), *found])
    vectors /= np.sqrt((vectors * vectors).sum(axis=0))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """``n`` vectors were fitted; ``centre`` + ``rest`` / n is their mean, ``project`` whitens what remains without it."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    project: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) - self.rest / self.n) @ self.project

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """For each row the exact sum of (n * x - S)**2 over its entries, S being the sum over all rows."""
        away = rows - self.centre
        most = int(np.abs(away).max(initial=0)) * self.n + int(np.abs(self.rest).max(initial=0))
        if most**2 * rows.shape[1] >= 1 << 63:
            away = away.astype(object)
        squares = ((away * self.n - self.rest) ** 2).sum(axis=1)
        return pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in whole numbers, by floating-point products that stay exact where the entries are small."""
    most = int(np.abs(rows).max(initial=0))
    some = (_EXACT - 1) // max(1, most**2)
    if not some:
        return rows.astype(object).T @ rows.astype(object)
    exact = rows.astype(float)
    return sum((exact[i : i + some].T @ exact[i : i + some]).astype(np.int64).astype(object) for i in range(0, len(rows), some))


def _summed(vectors: DataFrame, partial, kind: str) -> list:
    """Adds up one list of numbers per task, entry by entry; ``partial`` maps a matrix of rows to such a list."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = partial(_matrix(batch.column("vector"))).ravel()
                total = values if total is None else total + values
        if total is not None:
            values = total.tolist() if kind == "double" else [Decimal(int(x)) for x in total]
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64() if kind == "double" else pa.decimal128(38, 0)))], ["part"])

    parts = vectors.select("vector").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    return [x["value"] for x in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, vector) that whitening works on: whole vectors without nulls, of the commonest length.

    Of several lengths that are equally common, the longest is taken.
    """
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    sizes = whole.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    size = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return whole.where(F.size("vector") == (size["size"] if size else 0)).select("vec_id", "vector")


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fits to all rows of ``usable_vectors``; None without rows.

    Only sums over the dimensions reach the driver.  Directions in which the vectors do not vary at all
    cannot be scaled to variance 1 and are no components.
    """
    totals = _summed(vectors, lambda rows: np.r_[len(rows), rows.sum(axis=0)], "decimal(38,0)")
    if not totals:
        return None
    n, sums = int(totals[0]), [int(x) for x in totals[1:]]
    centre = np.array([x // n for x in sums], np.int64)
    rest = [x % n for x in sums]
    products = [int(x) for x in _summed(vectors, lambda rows: _exact_products(rows - centre), "decimal(38,0)")]
    size = len(sums)
    covariance = np.array([[(n * products[i * size + j] - rest[i] * rest[j]) / n**2 for j in range(size)] for i in range(size)])
    values, directions = spectral_components(covariance)
    kept = np.flatnonzero(values > 1e-13 * size * max(values[0], 0))[:components]
    return Whitening(n, centre, np.array(rest, np.int64), directions[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance) if len(kept) else values[kept])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured over all rows."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    width = model.project.shape[1]

    def partial(rows: np.ndarray) -> np.ndarray:
        white = shared.value.whiten(rows)
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    if not width:
        return 0.0
    sums = np.array(_summed(vectors, partial, "double")) / model.n
    return float(np.abs(sums[width:].reshape(width, width) - np.outer(sums[:width], sums[:width]) - np.eye(width)).max())


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitens all vectors; one row for each vector and component, the component with the most variance being 1.

    Returns vec_id, component, n (vectors fitted), deviation (a vector's exact squared distance from the
    mean, times n squared), whitened, explained (the component's share of all variance) and identity_error
    (how far the covariance of all whitened vectors is from the identity at most).

    ``vectors`` has vec_id and vector, an array of longs.  Null vectors, empty ones, those with a null entry and those of
    another length than most are left out.  Repeated rows count as often as they occur and a null vec_id
    is kept.  Without usable vectors, or when all are equal, nothing is returned.  Other columns are not read.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = usable_vectors(vectors)
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error, shared = identity_error(vectors, model), spark.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        width = model.project.shape[1]
        for batch in batches:
            rows = _matrix(batch.column("vector")) if batch.num_rows else None
            if rows is None or not width:
                continue
            each = pa.array(np.repeat(np.arange(len(rows)), width))
            columns = {
                "vec_id": batch.column("vec_id").take(each),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(each), model.n, np.int64)),
                "deviation": model.deviations(rows).take(each),
                "whitened": pa.array(model.whiten(rows).ravel()),
                "explained": pa.array(np.tile(model.explained, len(rows))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(whiten, schema)
