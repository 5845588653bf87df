"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

The components are eigenvectors of the covariance matrix, which is never
formed.  One distributed pass over the vectors multiplies it with a narrow
block of directions.  A Chebyshev polynomial of the matrix, one pass a degree,
damps all directions of small variance in the block; QR and a small
eigenproblem (Rayleigh-Ritz) then turn the block into components.  This is
repeated until residuals certify each of them.

The driver holds blocks of one number per dimension and direction, whatever
the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import stored

#: A component is certified when its residual is at most this share of the largest variance.
RESIDUAL = 1e-13
#: Passes of a filter, filters tried before giving up, and vectors multiplied at a time.
DEGREE, MOST_FILTERS, _BLOCK = 10, 200, 8192


def finite(vector: Column) -> Column:
    """False for null vectors and those with a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` of all blocks of vectors; tasks add theirs up before the driver does."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                total += part(_matrix(batch.column(0).slice(at, _BLOCK)))
        group = TaskContext.get().partitionId() % 64
        yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["part", "total"])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": frame["part"][:1], "total": [sum(np.frombuffer(t) for t in frame["total"]).tobytes()]})

    columns = "part int, total binary"
    sums = vectors.select("vector").mapInArrow(add, columns)
    if sums.rdd.getNumPartitions() > 64:
        sums = sums.groupBy("part").applyInPandas(join, columns)
    return sum((np.frombuffer(r["total"]) for r in sorted(sums.collect())), np.zeros(int(np.prod(shape)))).reshape(shape)


@dataclass
class Whitening:
    """What centres and whitens a vector: ``((v - shift) - centre) @ axes / sqrt(variances)``.

    ``shift`` is a first mean and ``centre`` the mean of what it leaves, so that large offsets cost no precision.
    ``total`` is the variance in all directions.
    """

    n: int
    shift: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.shift) - self.centre

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)


def _ritz(basis: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variances (greatest first), directions and residual lengths of the best components within an orthonormal basis."""
    inner = basis.T @ product
    variances, turn = np.linalg.eigh((inner + inner.T) / 2)
    variances, turn = variances[::-1], turn[:, ::-1]
    directions = basis @ turn
    return variances, directions, np.linalg.norm(product @ turn - directions * variances, axis=0)


def _least_variance(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, product: np.ndarray) -> float:
    """A lower bound of the variance in any direction, from the space that the basis and its product span."""
    beyond = product - basis @ (basis.T @ product)
    left, sizes, _ = np.linalg.svd(beyond - basis @ (basis.T @ beyond), full_matrices=False)
    more = left[:, sizes > 1e-10 * max(sizes[0], np.abs(product).max())]
    wide = np.concatenate([basis, more], 1)
    variances, _, residuals = _ritz(wide, np.concatenate([product, times(more)], 1))
    return max(0.0, variances[-1] - residuals[-1])


def strongest_components(times: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and directions of the ``wanted`` strongest components; ``times`` multiplies the covariance matrix.

    The block is half as wide again as is wanted.  Directions without variance are left out.
    """
    width = min(dimensions, wanted + max(8, wanted // 2))
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, width)))[0]
    product = times(basis)
    low = _least_variance(times, basis, product) if width < dimensions else 0.0
    best = np.inf
    for _ in range(MOST_FILTERS):
        variances, directions, residuals = _ritz(basis, product)
        worst = residuals[:wanted].max() / max(variances[0], 1e-300)
        # Below the certified length, go on for as long as it helps; rounding sets the end.
        if variances[0] <= 0 or worst <= RESIDUAL and worst > best / 4 or worst < RESIDUAL / 100:
            real = variances[:wanted] > 1e-12 * max(variances[0], 0.0)
            return variances[:wanted][real], directions[:, :wanted][:, real]
        best = min(best, worst)
        # The polynomial is small from low to the block's least variance and grows steeply above.
        middle, half = (variances[-1] + low) / 2, max((variances[-1] - low) / 2, 1e-12 * variances[0])
        grown = (variances[0] - middle) / half
        scale = 1 / grown
        before, now = directions, (times(directions) - middle * directions) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 * grown - scale)
            before, now = now, (times(now) - middle * now) * (2 * following / half) - scale * following * before
            scale = following
        basis = np.linalg.qr(now)[0]
        product = times(basis)
    raise ArithmeticError(f"components not certified after {MOST_FILTERS} filters: residual {worst:.1e} of the largest variance")


def fit_whitening(vectors: DataFrame, wanted: int = 32) -> Whitening | None:
    """The whitening by the ``wanted`` strongest components of ``vectors``, a column ``vector`` of doubles; None without any.

    All vectors are finite and of one length.  Fewer components are found where fewer directions have variance.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    size = first[0]
    counted = summed(vectors, lambda v: np.append(v.sum(0), len(v)), (size + 1,))
    n, shift = int(counted[-1]), counted[:-1] / counted[-1]
    model = Whitening(n, shift, np.zeros(size), np.zeros((size, 0)), np.zeros(0), 0.0)
    model.centre = summed(vectors, lambda v: model.centred(v).sum(0), (size,)) / n
    model.total = float(summed(vectors, lambda v: (model.centred(v) ** 2).sum(keepdims=True).reshape(1), (1,))[0]) / n
    if model.total > 0 and size:

        def times(block: np.ndarray) -> np.ndarray:
            def part(v: np.ndarray) -> np.ndarray:
                c = model.centred(v)
                return c.T @ (c @ block)

            return summed(vectors, part, block.shape) / n

        model.variances, model.axes = strongest_components(times, size, min(wanted, size))
    return model


def whiten(vectors: DataFrame, wanted: int = 32) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with a column ``whitened``, an array with a value per component, and the :class:`Whitening` behind it.

    ``vectors`` has ``vec_id`` and ``vector``, numbers; other columns are ignored.  Null vectors and those with null or
    non-finite components are left out, as are vectors of another length than most (the greater length on a tie), which
    have no components in common with the rest.  Repeated rows count as often as they occur.  Vectors that are all
    equal have no component, and their ``whitened`` is empty.  An empty table gives an empty result and no whitening.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(finite(F.col("vector")))
    rows = stored(usable, "finite-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        rows = rows.where(F.size("vector") == lengths["length"])
    model = fit_whitening(rows, wanted)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(_matrix(batch.column(1)))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            whitened = pa.ListArray.from_arrays(ends, found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], names=["vec_id", "vector", "whitened"])

    return rows.mapInArrow(turn, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector array<double>, whitened array<double>"), model


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry, in absolute value, of the covariance of ``vector`` minus the identity; 0 without components."""
    if not components:
        return 0.0
    counted = summed(whitened, lambda v: np.append(v.sum(0), len(v)), (components + 1,))
    mean = counted[:-1] / counted[-1]
    covariance = summed(whitened, lambda v: (v - mean).T @ (v - mean), (components, components)) / counted[-1]
    return float(np.abs(covariance - np.eye(components)).max())
