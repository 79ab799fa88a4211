"""Whiten embeddings: project them on their principal components at unit variance.

Entries are first put on a grid of ``1 / STEPS``. Sums over whole numbers do not depend
on the order in which tasks deliver them, so a repeated task or another partitioning
gives the same components. The covariance is centred before multiplying. Only sums
leave the tasks: one number for each dimension, then one for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.contour_eigen import leading_eigenpairs

STEPS = 64
SHIFT = 1_000_000
#: Entries beyond this have no place on the grid and count as missing.
LARGEST = 2.0 ** 40
#: Eigenvalues below this share of the greatest one are rounding noise of a dimension without variance.
FLAT = 1e-13


def grid_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a complete vector of ``size`` entries, and these vectors as whole numbers."""
    column = batch["vector"]
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.bincount(np.repeat(np.arange(len(length)), length), ~(np.abs(values) < LARGEST), len(length)) > 0
    good = (length == size) & ~bad
    whole = np.floor(STEPS * values[np.repeat(good, length)]).astype(np.int64) + SHIFT
    return np.flatnonzero(good), whole.reshape(-1, size)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers, by floating point where that is exact."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def summed(vectors: DataFrame, size: int, of_batch, cells: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``of_batch`` makes of a batch of them: ``cells`` numbers."""
    exact = kind != "double"

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, object if exact else np.float64)
        for batch in batches:
            total = total + of_batch(grid_vectors(batch, size)[1])
        values = pa.array(total.tolist(), pa.decimal128(38, 0) if exact else pa.float64())
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(cells)), "value": values})

    rows = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(cells, object if exact else np.float64)
    for row in rows:
        out[row["cell"]] = int(row["value"]) if exact else row["value"]
    return out


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors with the given sums: eigenvalues and components (columns)."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([int(s) // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What ``n`` times the centre leaves of the sums: 0 to n - 1."""
        return np.array([int(s) % self.n for s in self.sums], np.int64)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = (vectors - self.centre) - self.rest / self.n
        return centred @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance of each vector to the mean, both times ``n``, without rounding."""
        apart, rest = vectors - self.centre, self.rest
        most = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if most * most * len(rest) < 1 << 63:
            return pa.array(((apart * self.n - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array(((apart.astype(object) * self.n - rest) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def vectors_of(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, most_components: int) -> Whitening | None:
    """Components of ``vec_id, vector`` rows, or None if they have no variance."""
    lengths = vectors.filter("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    own = vectors.select("vector")
    exact = "decimal(38,0)"
    *sums, n = summed(own, size, lambda x: np.append(x.sum(axis=0), len(x)).astype(object), size + 1, exact).tolist()
    if not n:
        return None
    centre = np.array([s // n for s in sums], np.int64)
    products = summed(own, size, lambda x: exact_product((x - centre).T, x - centre).ravel(), size * size, exact)
    rest = np.array([s % n for s in sums], object)
    covariance = ((products.reshape(size, size) * n - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    values, components = leading_eigenpairs(covariance, min(size, most_components))
    real = values > FLAT * values.max(initial=0)
    if not real.any():
        return None
    return Whitening(n, np.array(sums, object), values[real], components[:, real], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors departs from the identity."""
    size, kept = model.components.shape

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(x), np.ones(len(x))])
        return (white.T @ white).ravel()

    sums = summed(vectors.select("vector"), size, products, (kept + 1) ** 2, "double").reshape(kept + 1, kept + 1) / model.n
    return float(np.abs(sums[:kept, :kept] - np.outer(sums[kept, :kept], sums[kept, :kept]) - np.eye(kept)).max())


def whiten(embeddings: DataFrame, most_components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each vector and component: its whitened coordinate and what the component explains.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``;
    components are numbered from 1 by falling variance. Vectors that are null, hold a null, non-finite or huge
    entry, or are not as long as most vectors are left out. Repeated rows count as often
    as they occur. Components without variance are not returned, so an empty table, a
    single vector or equal vectors give an empty result.
    """
    vectors = vectors_of(embeddings, id_col, vector_col)
    columns = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, most_components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], columns)
    error, size = identity_error(vectors, model), len(model.sums)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = grid_vectors(batch, size)
            white = model.apply(whole)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"].take(pa.array(rows)), "deviation": model.deviations(whole), "all": lists})

    projected = vectors.mapInArrow(project, "vec_id long, deviation decimal(38,0), all array<double>")
    rows = projected.select("vec_id", "deviation", F.posexplode("all").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
