"""Whitening of embeddings: uncorrelated components of unit variance, found by a factorisation of the scatter matrix.

Vectors are read in fixed point, so the sums behind the mean are exact whole
numbers, whichever order tasks finish in. The scatter of the centred vectors is
summed over the partitions and factorised on the driver, where its size
depends on the number of dimensions only: a pivoted Cholesky factor first, then
one-sided Jacobi rotations of its columns until they are orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Keeps stored values positive; it moves the mean and nothing else.
OFFSET = 100_000
# Larger entries could overflow the sums of a batch.
LARGEST = 2.0**46


class Whitening(NamedTuple):
    """What a worker needs to whiten a vector; `directions` has one unit column for each component."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Distance from the mean; the whole part of the mean is taken off exactly."""
        whole = np.array([total // self.count for total in self.sums], dtype=np.int64)
        rest = np.array([total % self.count / self.count for total in self.sums])
        return (points - whole) - rest

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.directions / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Squared distance from the mean times count², as an exact whole number; null where 64 bits can't hold it."""
        size = np.square(self.centred(points) * self.count).sum(axis=1)
        with np.errstate(over="ignore"):
            sums = np.array([total % 2**64 for total in self.sums], dtype=np.uint64).astype(np.int64)
            apart = points * np.int64(self.count) - sums
            exact = np.square(apart).sum(axis=1)
        return pa.array(exact, mask=size >= 2.0**63 * (1 - 1e-9))


def fixed_points(vectors: pa.Array, size: int, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold `size` finite numbers, and these as whole numbers, one line a row."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(flat.reshape(len(rows), size) * scale)
    valid = (np.abs(scaled) < LARGEST).all(axis=1)
    return rows[valid], scaled[valid].astype(np.int64) + offset


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the positive semidefinite matrix, and as many columns as its rank.

    Each step takes the row with the largest remaining diagonal entry, so L is
    triangular once its rows are put in that order.
    """
    size = len(matrix)
    left = np.diag(matrix).astype(float)
    least = left.max(initial=0.0) * size * np.finfo(float).eps
    factor = np.zeros((size, size))
    for rank in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor[:, rank] = column
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the product with the own transpose stays the same.

    A round rotates disjoint pairs at once, and the rounds of a sweep pair each
    column with every other, as in a tournament.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    players = np.arange(columns.shape[1])
    half = len(players) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(len(players) - 1, 0)):
            one, two = players[:half], players[half:][::-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            worst = max(worst, float(turn.any()))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            players = np.concatenate([players[:1], np.roll(players[1:], 1)])
        if not worst:
            break
    return columns[:, : factor.shape[1]]


def principal_directions(scatter: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues of a scatter matrix, largest first, at most as many as its rank."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt(np.square(columns).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:components]
    directions = columns[:, order] / norms[order]
    if directions.size:
        largest = directions[np.abs(directions).argmax(axis=0), np.arange(len(order))]
        directions = directions * np.sign(largest)
    return directions, norms[order] ** 2


def _sums(vectors: DataFrame, scale: int, offset: int) -> tuple[int, list[int]]:
    """Number and sums of the vectors of the most frequent length (the longest of several)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.list_value_length(batch.column(0)).drop_null().unique().to_pylist():
                _rows, points = fixed_points(batch.column(0), size, scale, offset)
                if size and len(points):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "size": pa.array([size] * size, pa.int32()),
                            "place": pa.array(range(size), pa.int32()),
                            "rows": pa.array([len(points)] * size, pa.int64()),
                            "total": pa.array(points.sum(axis=0).tolist(), pa.int64()),
                        }
                    )

    sums = (
        vectors.mapInArrow(add, "size int, place int, rows long, total long")
        .groupBy("size", "place")
        .agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    )
    usual = sums.where("place = 0").orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return 0, []
    found = sums.where(F.col("size") == usual["size"]).orderBy("place").collect()
    return usual["rows"], [int(row["total"]) for row in found]


def _summed_products(vectors: DataFrame, size: int, lines) -> np.ndarray:
    """Sum of line.T @ line over all partitions, where `lines` turns a batch into a matrix of `size` columns."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = lines(batch.column(0))
            total += part.T @ part
        one, two = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"one": one.astype(np.int32), "two": two.astype(np.int32), "product": total[one, two]})

    result = np.zeros((size, size))
    products = vectors.mapInArrow(multiply, "one int, two int, product double")
    for row in products.groupBy("one", "two").agg(F.sum("product").alias("product")).collect():
        result[row["one"], row["two"]] = result[row["two"], row["one"]] = row["product"]
    return result


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = SCALE, offset: int = OFFSET) -> Whitening | None:
    """Fit to a table of one column of vectors; None if no vector is valid."""
    count, sums = _sums(vectors, scale, offset)
    if not count:
        return None
    size = len(sums)
    mean = Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    scatter = _summed_products(vectors, size, lambda column: mean.centred(fixed_points(column, size, scale, offset)[1]))
    directions, values = principal_directions(scatter, components)
    return mean._replace(directions=directions, variances=values / count, total_variance=float(np.trace(scatter)) / count)


def whiten(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8, scale: int = SCALE, offset: int = OFFSET
) -> DataFrame:
    """Each vector on the strongest components of the whole table, scaled to unit variance.

    An entry c counts as floor(scale * c) + offset. Returns, for each row and
    component (numbered from 1 by falling variance): the key, component, n (vectors
    fitted), deviation (squared distance from the mean times n², exact; null
    beyond 64 bits), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of all whitened vectors is from
    the identity at most).

    Left out are null vectors, those with null, infinite, NaN or huge entries, and
    those of another length than most have. Repeated rows count each time, null
    keys are kept. Vectors that vary in fewer directions have fewer components; if
    none varies, or none is left, the result is empty. Other columns are ignored.
    """
    result = table.sparkSession.createDataFrame
    schema = f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = table.select(vector)
    model = fit_whitening(vectors, components, scale, offset)
    if model is None or not len(model.variances):
        return result([], schema)
    size, kept = len(model.sums), len(model.variances)
    spread = _summed_products(vectors, kept, lambda column: model.whitened(fixed_points(column, size, scale, offset)[1]))
    identity_error = float(np.abs(spread / model.count - np.eye(kept)).max())
    explained = model.variances / model.total_variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = fixed_points(batch.column(1), size, scale, offset)
            line = pa.array(np.repeat(np.arange(len(rows)), kept))
            total = len(line)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)).take(line),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(total, model.count, np.int64)),
                    model.deviations(points).take(line),
                    pa.array(model.whitened(points).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(total, identity_error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return table.select(key, vector).mapInArrow(project, schema)
