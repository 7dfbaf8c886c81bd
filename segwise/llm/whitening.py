"""Whitens embeddings: uncorrelated components of unit variance, largest first.

Entries are rounded down to a grid, so equal vectors, counts and sums are
exact. The model is fitted to each different vector once: tasks reduce their
centred rows to triangular factors by QR, which are stacked and reduced again
until one remains, and its singular vectors give the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.bidiagonal import principal_directions
from segwise.llm.text import bounded
from segwise.session import run_folder, write_table

#: Tasks that stack the triangular factors of all others before the last one does.
STACKS = 8
LOW_BITS = 31


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the data; its size depends on the vectors' length alone."""

    scale: int  # grid steps in 1
    n: int  # different vectors
    sums: tuple[int, ...]  # of their grid entries, per dimension
    directions: np.ndarray  # one column per component, divided by its standard deviation
    explained: tuple[float, ...]  # share of the whole variance, per component
    identity_error: float  # largest difference of the components' covariance from the identity

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid entries less their means, whose whole parts are taken off before rounding."""
        whole = [s // self.n for s in self.sums]
        part = [(s % self.n) / self.n for s in self.sums]
        return (grid - np.array(whole, np.int64)) - np.array(part)

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (n * entry - sum) squared; null where a long can't hold it."""
        about = ((self.n * self.centred(grid)) ** 2).sum(1)
        sums = np.array([s % (1 << 64) for s in self.sums], np.uint64).view(np.int64)
        with np.errstate(over="ignore"):  # what a long can hold is right even if steps before overflow
            exact = ((self.n * grid - sums) ** 2).sum(1)
        return pa.array(exact, mask=about > 0.999 * (1 << 63))


def on_grid(vector: Column, scale: int) -> Column:
    """The vector's entries times ``scale``, rounded down; null when an entry is null or not finite."""
    entries = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(entries, lambda x: F.floor(x * scale)))


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16, scale: int = 64) -> Whitening:
    """Fits to every different vector of the table.

    Vectors that are null or hold a null, infinite or undefined entry are left
    out, and so are those shorter or longer than most. Directions in which the
    vectors don't differ give no component.
    """
    spark = vectors.sparkSession
    fit = vectors.select(on_grid(F.col(vector_col), scale).alias("grid")).where("size(grid) > 0").distinct()
    fit = write_table(fit, run_folder(spark, "embedding_vectors"))
    lengths = fit.groupBy(F.size("grid").alias("dims")).count()
    longest = lengths.agg(F.max_by(F.struct("dims", "count"), F.struct("count", "dims")).alias("x")).first().x
    if longest is None:
        return Whitening(scale, 0, (), np.zeros((0, 0)), (), 0.0)
    dims, n = longest
    fit = fit.where(F.size("grid") == dims)
    model = Whitening(scale, n, _sums(fit, dims), np.zeros((dims, 0)), (), 0.0)

    rows = _triangle(fit, model.centred)
    for tasks in (STACKS, 1):
        rows = _triangle(rows.repartition(tasks), lambda stacked: stacked)
    factor = np.array([r.row for r in rows.collect()])  # as many rows as dimensions, at most
    factor = np.vstack([factor, np.zeros((dims - len(factor), dims))])
    variances, directions = principal_directions(factor / np.sqrt(n), components)
    kept = variances[: directions.shape[1]]
    whole = variances.sum()
    model = Whitening(scale, n, model.sums, directions / np.sqrt(kept), tuple((kept / whole).tolist()) if whole else (), 0.0)
    return Whitening(scale, n, model.sums, model.directions, model.explained, _identity_error(fit, model))


def whiten(vectors: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """(id, deviation, whitened) of every vector that fits the model, repeated ones included.

    ``whitened`` has one number per component; ``deviation`` is the exact
    squared distance from the mean in units of 1 / n grid steps.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            grid = _matrix(batch.column(1))
            values = model.centred(grid) @ model.directions
            starts = pa.array(np.arange(len(grid) + 1, dtype=np.int32) * values.shape[1])
            whitened = pa.ListArray.from_arrays(starts, pa.array(values.ravel()))
            yield pa.record_batch([batch.column(0), model.deviations(grid), whitened], [id_col, "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    grids = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col), model.scale).alias("grid"))
    return grids.where((F.size("grid") == len(model.sums)) & F.lit(model.n > 0)).mapInArrow(
        run, f"`{id_col}` {kind}, deviation long, whitened array<double>"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangle(rows: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Each task's rows as the triangular factor of their QR decomposition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in bounded(batches):
            block = prepare(_matrix(batch.column(0)))
            factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
        if factor is not None:
            yield pa.record_batch([pa.array(list(factor))], ["row"])

    return rows.mapInArrow(run, "row array<double>")


def _sums(fit: DataFrame, dims: int) -> tuple[int, ...]:
    """Exact sum of each dimension, added up in a high and a low part that both fit a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in bounded(batches):
            grid = _matrix(batch.column(0))
            high += (grid >> LOW_BITS).sum(0)
            low += (grid & ((1 << LOW_BITS) - 1)).sum(0)
        yield pa.record_batch([pa.array(np.arange(dims)), pa.array(high), pa.array(low)], ["dim", "high", "low"])

    parts = fit.mapInArrow(run, "dim long, high long, low long").groupBy("dim").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return tuple((r.high << LOW_BITS) + r.low for r in parts.orderBy("dim").collect())  # one row per dimension


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    count = model.directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((count, count))
        for batch in bounded(batches):
            values = model.centred(_matrix(batch.column(0))) @ model.directions
            products += values.T @ values
        cells = np.arange(count * count)
        yield pa.record_batch([pa.array(cells), pa.array(products.ravel())], ["cell", "product"])

    cells = fit.mapInArrow(run, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    unit = (F.col("cell") % (count + 1) == 0).cast("double") if count else F.lit(0.0)
    return cells.agg(F.max(F.abs(F.col("product") / model.n - unit))).first()[0] or 0.0
