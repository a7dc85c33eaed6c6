"""Whiten vectors: project them on the principal components of their covariance
and scale each component to unit variance.

The vectors hold integers, so all sums over the corpus are exact and come out the
same however the rows are dealt.  Spark sums them up; what reaches the driver
grows with the square of the dimension alone.  There a pivoted Cholesky
factorisation takes the covariance V apart into L L^T, and one-sided Jacobi
rotates the columns of L until they are orthogonal.  Their squared lengths are then
the eigenvalues of V and their directions its eigenvectors; forming neither
V nor its inverse again keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
_SWEEPS = 60


class Whitening(NamedTuple):
    """A fitted transformation of vectors of one length."""

    n: int  # vectors that it was fitted to
    sums: np.ndarray  # their sums by dimension
    weights: np.ndarray  # a column per component
    explained: np.ndarray  # share of the variance by component
    identity_error: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L^T = `matrix`, one column per rank.  Taking the largest remaining
    diagonal entry first makes L triangular up to the order of its rows."""
    size = len(matrix)
    factor, left, open_rows = np.zeros((size, size)), matrix.diagonal().copy(), np.ones(size, bool)
    least = size * EPS * left.max(initial=0.0)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, left, -1.0)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_rows, k] = column[open_rows]
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, the longest first.  Every
    round rotates disjoint pairs; a sweep of rounds meets each pair once."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    half, order = columns.shape[1] // 2, np.arange(columns.shape[1])
    for _ in range(_SWEEPS):
        turned = False
        for _ in order[1:]:
            left, right = order[:half], order[half:][::-1]
            x, y = columns[:, left], columns[:, right]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slant = np.abs(xy) > len(columns) * EPS * np.sqrt(xx * yy)
            angle = np.where(slant, np.arctan2(np.where(xx < yy, -2 * xy, 2 * xy), np.abs(xx - yy)) / 2, 0.0)
            columns[:, left], columns[:, right] = np.cos(angle) * x + np.sin(angle) * y, np.cos(angle) * y - np.sin(angle) * x
            turned |= bool(slant.any())
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    lengths = np.linalg.norm(columns, axis=0)
    return columns[:, np.argsort(-lengths, kind="stable")][:, :factor.shape[1]]


def fit(n: int, sums: np.ndarray, covariance: np.ndarray, components: int) -> Whitening:
    """The transformation for vectors with this covariance.  Directions without
    variance give no component."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns ** 2).sum(0)
    kept = values[:components] > 0
    columns, values = columns[:, :components][:, kept], values[:components][kept]
    weights = columns / values
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, weights, values / max(covariance.trace(), EPS), float(error))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length with their vectors as a matrix."""
    for length in pc.unique(batch["length"]).to_pylist():
        rows = batch.filter(pc.equal(batch["length"], length))
        yield rows, rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _products(centres: dict[int, np.ndarray]):
    """Per task, the sums of products of all pairs of dimensions."""
    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, vectors in _matrices(batch):
                length = vectors.shape[1]
                near = vectors - centres[length]
                if float(np.abs(near).max(initial=0)) ** 2 * len(near) < 2**53:  # exact as doubles, which multiply faster
                    near = near.astype(float)
                totals[length] = totals.get(length, 0) + (near.T @ near).astype(np.int64)
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(total.size, length, np.int32),
                                              "cell": np.arange(total.size), "total": total.ravel()})

    return sum_up


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """Fit one transformation per length of `vector`, a column of integers."""
    sums = (vectors.select("length", F.posexplode("vector")).groupBy("length", "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("length", "pos").collect())
    counts = {r["length"]: r["n"] for r in sums}
    totals = {k: np.array([r["total"] for r in sums if r["length"] == k], np.int64) for k in counts}
    centres = {k: np.rint(totals[k] / n).astype(np.int64) for k, n in counts.items()}
    cells = (vectors.mapInArrow(_products(centres), "length int, cell long, total long")
             .groupBy("length", "cell").agg(F.sum("total").alias("total")).orderBy("length", "cell").collect())
    found = {}
    for k, n in counts.items():
        # Whole numbers of any size, so nothing is lost before the one division.
        products = np.array([r["total"] for r in cells if r["length"] == k], object).reshape(k, k)
        rest = totals[k].astype(object) - n * centres[k].astype(object)
        found[k] = fit(n, totals[k], ((n * products - np.outer(rest, rest)) / (n * n)).astype(float), components)
    return found


def _whiten(fitted: dict[int, Whitening]):
    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _matrices(batch):
                model = fitted[vectors.shape[1]]
                apart = model.n * vectors - model.sums
                deviation, size = (apart * apart).sum(1), (apart.astype(float) ** 2).sum(1)
                values = apart / model.n @ model.weights
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "length": rows["length"], "deviation": pa.array(deviation, mask=size >= 2.0**63),
                    "values": pa.ListArray.from_arrays(ends, values.ravel())})

    return whiten


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Whitened components of vectors of integers.

    Returns per row and component `id`, `component` (from 1, by falling variance),
    `n` (vectors fitted), `deviation` (n squared times the squared distance from the
    mean, exact; null where it exceeds 64 bits), `whitened`, `explained` (the
    component's share of the variance) and `identity_error` (how far the
    covariance of the result is from the identity).

    Null and empty vectors take no part.  Vectors are fitted with those of their own
    length.  Rows without an id or with a repeated one count like all others.  If the
    vectors vary in fewer directions than `components`, there are only so many;
    equal vectors give no rows."""
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
              .where(F.size("vector") > 0).withColumn("length", F.size("vector")))
    fitted = fit_whitening(usable, components)
    models = vectors.sparkSession.createDataFrame(
        [(k, m.n, m.explained.tolist(), m.identity_error) for k, m in fitted.items()],
        "length int, n long, shares array<double>, identity_error double")
    found = usable.mapInArrow(_whiten(fitted), "id long, length int, deviation long, values array<double>")
    return found.join(F.broadcast(models), "length").select(
        "*", F.posexplode("values").alias("place", "whitened")).select(
        "id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("shares", F.col("place")).alias("explained"), "identity_error")
