"""Whitening of embeddings: uncorrelated components of equal spread.

Tasks sum up the vectors, then their products around the mean; the driver sees
one matrix whose size depends on the vectors' length alone. A pivoted Cholesky
decomposition turns it into a triangular factor, and one-sided Jacobi rotations
make that factor's columns orthogonal. Their directions are the components and
their squared lengths the variances, small ones as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries of vectors that are worked on at a time.
BLOCK_ENTRIES = 1 << 20


def complete_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector isn't null and holds finite numbers only."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & finite)


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of a batch's rows, with the entries of their vectors and the vectors' lengths."""
    lengths = batch.column(column).value_lengths().to_numpy()
    step = max(1, BLOCK_ENTRIES // max(1, int(lengths.max(initial=1))))
    for k in range(0, batch.num_rows, step):
        rows = batch.slice(k, step)
        yield rows, rows.column(column).flatten().to_numpy(), lengths[k : k + step]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each length; the number is at place -1."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, entries, lengths in _blocks(batch, "vector"):
            for size in np.unique(lengths):
                own = entries[np.repeat(lengths == size, lengths)].reshape(-1, size) if size else np.zeros((0, 0))
                found = np.concatenate([[(lengths == size).sum()], own.sum(axis=0)])
                sums[size] = sums.get(size, 0) + found
    for size, found in sums.items():
        yield pa.RecordBatch.from_pydict(
            {"size": np.full(size + 1, size, np.int64), "place": np.arange(-1, size, dtype=np.int64), "total": found.astype(np.float64)}
        )


def _multiply(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum of products of each two places of the centred vectors, upper triangle."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for rows, entries, _ in _blocks(batch, "vector"):
                centred = entries.reshape(rows.num_rows, len(mean)) - mean
                total += centred.T @ centred
        for row in range(len(mean)):
            yield pa.RecordBatch.from_pydict(
                {"row": np.full(len(mean) - row, row, np.int64), "place": np.arange(row, len(mean), dtype=np.int64), "total": total[row, row:]}
            )

    return multiply


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the column ``vector``, divided by ``n``; all vectors are as long as ``mean``."""
    sums = vectors.select("vector").mapInArrow(_multiply(mean), "row long, place long, total double")
    found = sums.groupBy("row", "place").agg(F.sum("total").alias("total")).toArrow()
    row, place = found.column("row").to_numpy(), found.column("place").to_numpy()
    out = np.zeros((len(mean), len(mean)))
    out[row, place] = out[place, row] = found.column("total").to_numpy() / max(1, n)
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with ``F @ F.T`` equal to the matrix, triangular once its rows are sorted by pivot.

    It has one column for each direction in which the matrix isn't zero."""
    left, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * np.diag(matrix).max(initial=0)
    open_ = np.ones(len(matrix), bool)
    while open_.any():
        pivot = int(np.argmax(np.where(open_, np.diag(left), -np.inf)))
        if left[pivot, pivot] <= least:
            break
        column = np.where(open_, left[:, pivot], 0) / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        open_[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate the factor's columns against each other, two at a time, until all are orthogonal.

    Pairs are drawn up as in a tournament, so that each turn rotates every column once."""
    out = factor.copy()
    n = out.shape[1]
    ring = np.arange(n + n % 2)
    turned = n > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[::-1][: len(ring) // 2]
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            x, y = out[:, a], out[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            slanted = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            turned |= bool((np.abs(xy) > 1e-14 * np.sqrt(xx * yy)).any())
            half = (yy - xx) / np.where(slanted, 2 * xy, 1)
            tangent = np.where(slanted, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            out[:, a], out[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return out


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors.

    ``sums`` adds the vectors up, exactly if they hold whole numbers and stay
    below 2**53. ``components`` has one unit vector a row, by falling
    ``variances``; ``total_variance`` counts the directions left out, too.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.n)


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Learn the mean and the strongest ``components`` of all complete vectors.

    Vectors that are null or hold a null, NaN or infinity don't count, nor do
    those of another length than most have (the longer one if two are as
    frequent). There are fewer components where the vectors vary in fewer
    directions: none for an empty table or for copies of one vector.
    """
    used = complete_vectors(vectors, column).select(F.col(column).cast("array<double>").alias("vector"))
    totals = used.mapInArrow(_sum_up, "size long, place long, total double").groupBy("size", "place").agg(F.sum("total").alias("total"))
    counts = totals.where("place = -1").orderBy(F.desc("total"), F.desc("size")).head()
    if counts is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, size = int(counts["total"]), counts["size"]
    sums = np.zeros(size)
    for row in totals.where((F.col("size") == size) & (F.col("place") >= 0)).collect():
        sums[row["place"]] = row["total"]
    spread = covariance(used.where(F.size("vector") == size), n, sums / n)
    axes = orthogonal_columns(pivoted_cholesky(spread))
    variances = (axes * axes).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:components]
    units = (axes[:, first] / np.sqrt(variances[first])).T
    top = np.abs(units).argmax(axis=1) if size else np.zeros(0, int)
    units *= np.sign(units[np.arange(len(units)), top])[:, None]
    return Whitening(n, sums, units, variances[first], float(np.trace(spread)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, each vector's place along the model's components in standard deviations.

    A column of that name is replaced. Vectors that :func:`fit_whitening` doesn't count are left out.
    """
    size = len(model.sums)
    used = complete_vectors(vectors.drop("whitened"), column).where(F.size(column) == size)
    entries = f"entries {'x' * max(map(len, used.columns))}"  # longer than any name there is
    turn = (model.components / np.sqrt(model.variances)[:, None]).T if len(model.variances) else np.zeros((size, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values, _ in _blocks(batch, entries):
                out = (values.reshape(rows.num_rows, size) - model.mean) @ turn
                ends = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * turn.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1)))
                kept = [rows.column(k) for k in range(rows.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, lists], [*rows.schema.names[:-1], "whitened"])

    schema = T.StructType([*used.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return used.withColumn(entries, F.col(column).cast("array<double>")).mapInArrow(project, schema)
