"""Embedding whitening: coordinates along the strongest components, each with variance 1.

Copies of a vector count once in the fit. Spark adds up the fit list's sums, then
the products of its centred vectors. That scatter matrix, whose size is the number of
dimensions squared, is all that reaches the machine where the job is planned. There it is
factored by Cholesky's method with pivoting, and the factor's columns are rotated in
pairs until they are orthogonal (one-sided Jacobi): their squared lengths are then the
eigenvalues, and the columns at length 1 the components. The covariance of the vectors is
never formed from uncentred products, and its factor is never squared again.

Rules for unusual input: vectors that are null or hold a null or non-finite component
take no part; shorter vectors end in zeros; each row gets its own result, also when its id
is null or repeated; a component without variance has a null coordinate and explains 0;
``deviation`` is null where it exceeds 64 bits; an empty table gives no rows; other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize
from funnelkit.llm.vectors import as_matrix, whole_numbers

COMPONENTS = 4
# Columns are orthogonal when the cosine of their angle is below this.
ORTHOGONAL = 1e-15
SWEEPS = 60
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``g`` with ``g @ g.T == scatter``: a triangular factor whose rows are back in the matrix's own order.

    Each step takes the largest remaining diagonal entry; it stops where only rounding errors are left.
    """
    rest = scatter.astype(float)
    size = len(rest)
    least = size * np.finfo(float).eps * rest.diagonal().max(initial=0.0)
    columns = []
    for _ in range(size):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.column_stack(columns) if columns else np.zeros((size, 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first.

    A sweep meets every pair of columns once, in rounds of pairs that share no column.
    """
    g = factor.copy()
    n = g.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(SWEEPS):
        widest = 0.0
        for _ in range(max(0, len(seats) - 1)):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            left, right = g[:, a], g[:, b]
            aa, bb, ab = (left**2).sum(axis=0), (right**2).sum(axis=0), (left * right).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            widest = max(widest, cosine.max(initial=0.0))
            turn = cosine > ORTHOGONAL
            slope = (bb - aa) / (2 * np.where(turn, ab, 1.0))
            tangent = np.where(turn, np.copysign(1.0, slope) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            g[:, a], g[:, b] = cos * left - sin * right, sin * left + cos * right
            # All seats but the first move on by one, so that the next round has new pairs.
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if widest <= ORTHOGONAL:
            break
    return g[:, np.argsort(-(g**2).sum(axis=0), kind="stable")]


@dataclass(frozen=True)
class Whitening:
    """Sums over ``n`` distinct vectors, and their strongest components (columns) with eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``; NaN where a component has no variance."""
        scale = np.where(self.eigenvalues > 0, np.sqrt(self.eigenvalues), np.nan)
        return (x - self.sums / self.n) @ self.components / scale

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of ``n * x`` from the sums."""
        size = ((float(self.n) * x - self.sums) ** 2).sum(axis=1)
        exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=size >= 2.0**62)


def _sums(fit: DataFrame, width: int) -> np.ndarray:
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((as_matrix(b.column("x"), width).sum(axis=0) for b in batches), np.zeros(width, dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "total": pa.array(total, pa.int64())})

    rows = fit.mapInArrow(part, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return np.array([r.total for r in sorted(rows)], dtype=np.int64)


def _scatter(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sums of products of the centred dimensions."""
    width = len(mean)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = as_matrix(batch.column("x"), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    parts = fit.mapInArrow(part, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    cells = parts.groupBy("i", "j").agg(F.sum("product").alias("total"))
    rows = cells.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "total"))).alias("row")).select("i", "row.total").collect()
    scatter = np.array([r.total for r in sorted(rows)])
    return (scatter + scatter.T) / 2


def fit_whitening(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of the vectors ``x`` in ``fit``, which must not be empty."""
    n, sums = fit.count(), _sums(fit, width)
    found = orthogonal_columns(pivoted_cholesky(_scatter(fit, sums / n)))
    values = (found**2).sum(axis=0)
    some = min(components, width)
    vectors, kept = np.zeros((width, some)), np.zeros(some)
    use = min(some, found.shape[1])
    vectors[:, :use], kept[:use] = found[:, :use] / np.sqrt(values[:use]), values[:use] / n
    total = values.sum() / n
    return Whitening(n, sums, vectors, kept, kept / total if total > 0 else kept)


def _identity_error(fit: DataFrame, whitening: Whitening) -> float | None:
    """Largest difference between the whitened fit list's covariance and the identity matrix."""
    size, width = int((whitening.eigenvalues > 0).sum()), len(whitening.sums)
    names = [f"w{i}" for i in range(size)]
    if not names:
        return None

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, whitening(as_matrix(batch.column("x"), width))[:, :size].T)), names)

    pairs = [(a, b) for a in range(size) for b in range(a, size)]
    rows = fit.mapInArrow(whiten, ", ".join(f"{n} double" for n in names))
    found = rows.agg(*(F.covar_pop(names[a], names[b]).alias(f"c{a}_{b}") for a, b in pairs)).first()
    return max(abs(found[f"c{a}_{b}"] - (a == b)) for a, b in pairs)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component, strongest first, with the columns of ``RESULT``.

    ``whitened`` is the coordinate, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the whitened fit list is from unit covariance.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_numbers(vectors, id_col, vector_col), "whitening_rows")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    fit = materialize(rows.select(padded.alias("x")).distinct(), "whitening_fit")
    whitening = fit_whitening(fit, width, components)
    error = _identity_error(fit, whitening)
    some = len(whitening.eigenvalues)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), width)
            row = np.repeat(np.arange(len(x)), some)
            values = whitening(x).ravel()
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("id").cast(pa.int64()).take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, some + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(row), whitening.n)),
                    "deviation": whitening.deviation(x).take(pa.array(row)),
                    "whitened": pa.array(values, mask=np.isnan(values)),
                    "explained": pa.array(np.tile(whitening.explained, len(x))),
                    "identity_error": pa.array([error] * len(row), pa.float64()),
                }
            )

    return rows.mapInArrow(coordinates, RESULT)
