"""Whitened embeddings from a Golub-Kahan-Lanczos bidiagonalisation.

Entries are put on a grid (``floor(steps * c) + shift``), so that equal vectors
meet and column sums are exact in whatever order they are added.  The principal
components come from the distinct vectors, less their mean, as the rows of X:
X v and Xᵀ u are formed in turn over the distributed rows, which gives a
bidiagonal matrix of at most as many rows as a vector has entries.  Its singular
value decomposition is that of X.  The left vectors u are as long as the table
and are never stored: each is X w for a short vector w, so they are kept
orthogonal through w, and a lost executor only costs the rows it held.

Rows with a null or non-finite entry or without a vector are left out, and so are
vectors of another length than most.  Entries beyond 2^31 steps count as 2^31
steps.  Equal vectors count once and each of their rows is returned.  There are
no more components than the distinct vectors span, and none for fewer than two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.sources.tables import read_table

#: Leading directions count as found once they are off by this part of the largest deviation.
TOLERANCE = 1e-13


class Whitening(NamedTuple):
    """What whitens a vector x on the grid: ``(x - sums / n) @ components / sqrt(variances)``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vectors: DataFrame, column: str = "embedding", steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """The usable rows, with their vector as ``x array<long>`` in place of ``column``."""
    bound = float(1 << 31)
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    place = F.transform(
        column,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(bound)), F.lit(-bound))) + shift,
    )
    rows = vectors.where(usable & (F.size(column) > 0)).withColumn(column, place).withColumnRenamed(column, "x")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (common["size"] if common else 0))


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(x)`` over blocks of rows, a vector of bounded length per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = part(_matrix(batch))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["part"])

    parts = rows.select("x").mapInArrow(run, "part array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("part")).alias("total")).first()["total"]
    return None if total is None else total.toArray()


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows and exact sums of their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                count, total = count + batch.num_rows, total + _matrix(batch).sum(0)
        if count:
            values = [count, *total.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["at", "value"])

    found = rows.select("x").mapInArrow(run, "at int, value long").groupBy("at").agg(F.sum("value").alias("value"))
    values = [row["value"] for row in found.orderBy("at").collect()]  # one per entry of a vector
    return (values[0], np.array(values[1:], np.int64)) if values else (0, np.empty(0, np.int64))


class Bidiagonalisation:
    """X = U B Vᵀ, a column at a time, for any X that ``product`` stands for.

    ``product(w)`` returns Xᵀ X w and the squared length of X w.  ``v`` has the
    right vectors as rows, ``w`` those whose images under X are the left
    vectors, and ``z`` the images of the left vectors under Xᵀ.
    """

    def __init__(self, product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, seed: int = 0) -> None:
        self.product, self.size, self.random = product, size, np.random.default_rng(seed)
        self.v, self.w, self.z = np.empty((0, size)), np.empty((0, size)), np.empty((0, size))
        self.diagonal: list[float] = []
        self.above: list[float] = []
        self.largest = 0.0
        self.next = self._fresh()

    def _fresh(self) -> np.ndarray:
        """A random direction at right angles to all so far."""
        return self._unit(self._less(self.random.standard_normal(self.size), self.v))

    @staticmethod
    def _unit(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x)

    @staticmethod
    def _less(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """``x`` without its share in orthonormal ``rows``; twice, for full precision."""
        for _ in range(2):
            x = x - rows.T @ (rows @ x)
        return x

    def step(self) -> None:
        """Add one right and one left vector."""
        v = w = self.next
        for _ in range(2):  # X w at right angles to the left vectors: their product with X w is z w
            w = w - self.w.T @ (self.z @ w)
        image, square = self.product(w)
        alpha = np.sqrt(square)
        self.largest = max(self.largest, alpha)
        if alpha <= 1e-12 * self.largest:  # v adds nothing to the image of the others
            alpha, w, image = 0.0, np.zeros(self.size), np.zeros(self.size)
        else:
            w, image = w / alpha, image / alpha
        self.v, self.w, self.z = np.vstack([self.v, v]), np.vstack([self.w, w]), np.vstack([self.z, image])
        self.diagonal.append(float(alpha))
        rest = self._less(image, self.v)
        beta = np.linalg.norm(rest)
        if len(self.v) == self.size or beta <= 1e-12 * self.largest:
            self.restart()
        else:
            self.above.append(float(beta))
            self.next = rest / beta

    def restart(self) -> None:
        """Go on in a direction of its own, which finds further vectors of equal deviations."""
        self.above = self.above[: len(self.v) - 1] + [0.0]
        if len(self.v) < self.size:
            self.next = self._fresh()

    def singular(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Singular values, right vectors as rows, and how far each pair is off."""
        small = np.diag(self.diagonal) + np.diag(self.above[: len(self.v) - 1], 1)
        left, values, right = np.linalg.svd(small)
        return values, right @ self.v, np.abs(left[-1]) * self.above[len(self.v) - 1]


def leading(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of X and their right vectors as rows.

    Ends early once they are exact and a restart shows that no other is as large.
    """
    work, checked = Bidiagonalisation(product, size), 0
    while len(work.v) < size:
        work.step()
        if len(work.v) < count or len(work.v) == size:
            continue
        values, vectors, off = work.singular()
        if off[:count].max() > TOLERANCE * work.largest:
            continue
        fresh = np.linalg.norm(vectors @ work.v[checked:].T, axis=1) > 0.5  # from the steps since the restart
        newest = int(np.argmax(fresh))
        if checked and newest >= count and off[newest] <= 0.01 * values[newest]:
            break
        if not checked or newest < count:
            checked = len(work.v)
            work.restart()
    values, vectors, _ = work.singular()
    rank = int((values > 1e-10 * max(work.largest, 1e-300)).sum())
    return values[: min(count, rank)], vectors[: min(count, rank)]


def fit_whitening(rows: DataFrame, count: int = 16) -> Whitening:
    """The whitening of the distinct vectors ``x`` of ``rows``."""
    distinct = stored(rows.select("x").distinct(), "distinct-vectors").persist()
    n, sums = _sums(distinct)
    size = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # whole numbers up to the division

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            a = centred(x)
            u = a @ w
            return np.append(u @ a, u @ u)

        total = _summed(distinct, part)
        return total[:-1], float(total[-1])

    variances, components, variance, error = np.empty(0), np.empty((0, size)), 0.0, 0.0
    if n > 1:
        variance = float(_summed(distinct, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    if variance:
        values, components = leading(product, size, count)
        variances = values**2 / n
        scaled = components.T / np.sqrt(variances)

        def outer(x: np.ndarray) -> np.ndarray:
            y = centred(x) @ scaled
            return np.append(y.T @ y, y.sum(0))

        total = _summed(distinct, outer) / n
        k = len(variances)
        covariance = total[: k * k].reshape(k, k) - np.outer(total[k * k :], total[k * k :])
        error = float(np.abs(covariance - np.eye(k)).max())
    distinct.unpersist()
    return Whitening(n, sums, components.T, variances, variance, error)


def whitened(rows: DataFrame, fit: Whitening, key: str = "vec_id") -> DataFrame:
    """``key, deviation, whitened`` of every row: its squared distance from the
    mean times n squared, exact, and one value per component."""
    n, sums, scaled = fit.n, fit.sums, fit.components / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * _matrix(batch) - sums
            if float(np.abs(away).max()) ** 2 * away.shape[1] < 1 << 62:
                deviation = np.square(away).sum(1).tolist()
            else:
                deviation = [sum(a * a for a in row) for row in away.tolist()]
            values = pa.array((away / n @ scaled).tolist(), pa.list_(pa.float64()))
            exact = pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(key), exact, values], [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "x").mapInArrow(run, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, a row per vector and component.

    ``explained`` is the component's share of the variance; ``identity_error`` is
    how far the covariance of the whitened distinct vectors is from the identity.
    ``deviation`` is null where it does not fit a long.
    """
    rows = on_grid(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    fit = fit_whitening(rows)
    shares = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)).cast("array<double>")
    return whitened(rows, fit).select(
        "vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
