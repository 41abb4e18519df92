"""Whiten embeddings: rotate them onto their leading components and scale each to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from .spectrum import leading_eigenpairs
from .texts import written
from .vectors import matrix, whole_numbers

SCALE, SHIFT = 64, 1_000_000
FIELDS = StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])


def _fits(largest: float, terms: int) -> bool:
    """Whether a sum of ``terms`` products of numbers up to ``largest`` stays inside a long."""
    return largest * largest * terms < 2.0 ** 62


def _totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals of the whole numbers that ``measure`` gives for batches of ``x``.

    Each partition sums its own batches; Spark adds up the partitions, cell by cell.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(matrix(batch.column(0))).ravel().astype(object)
        if not isinstance(total, int):
            cells = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), cells], ["cell", "v"])

    cells = rows.select("x").mapInArrow(sums, "cell long, v decimal(38,0)").groupBy("cell").agg(F.sum("v")).collect()
    return [int(v) for _, v in sorted(cells)]


class Whitening(NamedTuple):
    """What whitening needs to know of a set of vectors; its size depends on their dimension only."""

    dims: int
    n: int                   #: distinct vectors
    sums: list[int]          #: of the distinct vectors, per dimension
    eigenvalues: np.ndarray  #: falling
    components: np.ndarray   #: unit eigenvectors as columns
    explained: np.ndarray    #: share of the whole variance
    identity_error: float    #: largest entry of the whitened covariance minus the identity

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``deviation`` and ``whitened`` to the rows whose vector is usable; columns of these names are replaced.

        ``deviation`` is the squared distance of ``n`` times the vector from the sum of all, exact
        (null if it exceeds a long). ``whitened`` has one number per component.
        """
        n, centre = self.n, np.array([round(s / self.n) for s in self.sums] if self.n else [], dtype=np.int64)
        rest = np.array([s - self.n * int(c) for s, c in zip(self.sums, centre)], dtype=np.int64)
        basis = self.components / np.sqrt(self.eigenvalues)

        @F.arrow_udf(FIELDS)
        def project(x: pa.Array) -> pa.Array:
            near = matrix(x) - centre if len(x) else np.zeros((0, len(centre)), dtype=np.int64)
            wide = not _fits(float(np.abs(near).max(initial=0) + 1) * n, max(1, len(centre)))
            away = near.astype(object if wide else np.int64) * n - rest
            squares = [int(s) if s < 1 << 63 else None for s in (away * away).sum(axis=1)]
            out = (away / n).astype(float) @ basis
            return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.array(list(out), pa.list_(pa.float64()))],
                                              ["deviation", "whitened"])

        x = _entries(column)
        placed = vectors.where(x.isNotNull() & (F.size(column) == self.dims)).withColumn("whitened", project(x))
        return placed.withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")})


def _entries(column: str) -> Column:
    """The vector as whole numbers; null if it is not usable."""
    return F.transform(whole_numbers(F.col(column), SCALE), lambda x: x + SHIFT)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening:
    """Learn the leading components of the distinct vectors in ``column``.

    Entries are taken as whole numbers, ``floor(64 * x) + 1000000``, so that sums, means and the
    covariance (divisor ``n``) are exact before they are rounded once. Vectors that are null or
    hold null, non-finite or huge entries are left out. Where lengths differ, the most frequent
    length counts (of equally frequent ones the longest) and vectors of other lengths are left out.
    Repeated vectors count once. Components without variance are not returned; an empty table,
    or one with a single distinct vector, has none.
    """
    x = _entries(column)
    usable = vectors.where(x.isNotNull()).select(x.alias("x"))
    lengths = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    if not dims:
        return Whitening(0, 0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = written(usable.where(F.size("x") == dims).distinct(), "whitening")
    n, *sums = _totals(rows, lambda m: np.concatenate([[len(m)], m.sum(axis=0)]))
    centre = np.array([round(s / n) for s in sums], dtype=np.int64)

    def products(m: np.ndarray) -> np.ndarray:
        near = m - centre
        near = near if _fits(float(np.abs(near).max()), len(near)) else near.astype(object)
        return near.T @ near

    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what centring on whole numbers left over
    squares = _totals(rows, products)
    covariance = np.array([[(n * squares[i * dims + j] - rest[i] * rest[j]) / (n * n) for j in range(dims)]
                           for i in range(dims)])
    values, axes = leading_eigenpairs(covariance, components)
    basis = axes / np.sqrt(values)
    error = np.abs(basis.T @ covariance @ basis - np.eye(len(values))).max(initial=0.0)
    return Whitening(dims, n, sums, values, axes, values / max(np.trace(covariance), 1e-300), float(error))
