"""Whitening of embeddings by shifted Cholesky QR.

Centred rows A are made orthonormal in a few passes.  Each pass sums a Gram
matrix over the cluster, factors it by Cholesky, and the next one solves the
rows against the triangles found so far.  These multiply up to the R of A = QR,
whose singular vectors are the principal components.  The Gram matrix of A alone
would square its condition and lose half the digits of small components.  The
first pass adds a shift, so that there is a factor for any A.

Vectors are first put on a grid of integers, so that means and deviations are
exact, whatever the order in which rows are added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import new_run_folder, table_path

COMPONENTS = 32
PASSES = 3
GRID, ORIGIN = 64, 1_000_000  # steps in 1, and the integer that 0 becomes
LARGEST = 2.0**55  # entries from here on have no place on the grid
NO_SPREAD = 1e-10  # of the largest singular value; smaller ones are rounding
BLOCK_VALUES = 1 << 18
LONGEST_SUM = 1 << 20  # rows added one after the other, at most; more are sums of sums


@dataclass
class Whitening:
    """What turns the rows of a table into uncorrelated values of variance 1."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # unit vectors, one in each column, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0  # largest entry of the whitened rows' covariance less the identity

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.count, self.sums) @ self.components / np.sqrt(self.variances)


def scaled_deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the rows' deviations from the mean, exact; Python integers where 64 bits may not do."""
    if max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) * count >= 1 << 62:
        rows, sums = rows.astype(object), sums.astype(object)
    return count * rows - sums


def centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    return (scaled_deviations(rows, count, sums) / count).astype(np.float64)


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None beyond 64 bits."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    if largest**2 * rows.shape[1] >= 1 << 63:
        return [s if s < 1 << 63 else None for s in (rows.astype(object) ** 2).sum(1).tolist()]
    return (rows**2).sum(1).tolist()


def solve_triangle(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangle, column by column."""
    out = np.empty_like(rows)
    for j in range(len(triangle)):
        out[:, j] = (rows[:, j] - out[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return out


def vector_blocks(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in bounded pieces, each with the matrix of its vectors ``x``."""
    step = max(1, BLOCK_VALUES // length)
    for batch in batches:
        for first in range(0, len(batch), step):
            piece = batch.slice(first, step)
            yield piece, piece.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def add_up(vectors: DataFrame, length: int, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``matrix(block)`` over all blocks of vectors.

    Each task sends its own sum, row by row; every row is then added up by one
    task, so that no task and not the driver meets more than a row of each.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in vector_blocks(batches, length):
            total = matrix(block) if total is None else total + matrix(block)
        if total is not None:
            numbers = pa.array(range(len(total)), pa.int32())
            kinds = pa.array([total.dtype.str] * len(total))
            yield pa.RecordBatch.from_pydict({"row": numbers, "kind": kinds, "data": [r.tobytes() for r in total]})

    def add(group):
        rows = [np.frombuffer(data, kind) for data, kind in zip(group["data"], group["kind"])]
        return group.head(1).assign(data=[np.sum(rows, 0).tobytes()])

    schema = "row int, kind string, data binary"
    rows = vectors.select("x").mapInArrow(sums, schema).groupBy("row").applyInPandas(add, schema).collect()
    return np.array([np.frombuffer(r.data, r.kind) for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Principal components of all ``x`` of ``vectors``, which are integers, ``length`` in each row.

    Directions in which the vectors don't differ have no component.
    """
    first = add_up(vectors, length, lambda x: np.stack([x.sum(0), np.full(length, len(x))]))
    sums, count = first[0], int(first[1, 0])
    triangles: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = centred(x, count, sums)
        for triangle in triangles:
            rows = solve_triangle(rows, triangle)
        return rows.T @ rows

    r = np.eye(length)
    for _ in range(PASSES):
        products = add_up(vectors, length, gram)
        if not products.any():
            return Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
        rounding = 11 * length * (min(count, LONGEST_SUM) + length + 1) * 2.0**-53 * np.linalg.norm(products, 2)
        triangles.append(_factor(products, rounding, shifted=not triangles))
        r = triangles[-1] @ r
    _, singular, directions = np.linalg.svd(r)
    kept = min(components, int((singular > NO_SPREAD * singular[0]).sum()))
    variances = singular**2 / count
    fit = Whitening(count, sums, directions[:kept].T, variances[:kept], variances[:kept] / variances.sum())

    def products_and_sums(x: np.ndarray) -> np.ndarray:
        rows = fit.whiten(x)
        return np.concatenate([rows.T @ rows, rows.sum(0)[None]])

    found = add_up(vectors, length, products_and_sums) / count
    return replace(fit, identity_error=float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max()))


def _factor(products: np.ndarray, rounding: float, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, with a shift where asked for or needed, as with directions without spread."""
    try:
        return np.linalg.cholesky(products + shifted * rounding * np.eye(len(products))).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(products + 2 * rounding * np.eye(len(products))).T


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): each vector as integers, floor(64 c) + 1000000 for an entry c.

    Vectors that are NULL or empty, or hold entries that are NULL, not finite or
    too large for the grid, are left out.  Repeated rows stay.
    """
    entries = F.col("embedding").cast("array<double>")
    fits = lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)
    rows = vectors.select("vec_id", entries.alias("embedding")).where(F.size("embedding") > 0)
    return rows.where(F.forall("embedding", fits)).select("vec_id", F.transform("embedding", lambda c: F.floor(GRID * c) + ORIGIN).alias("x"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Vectors are taken as ``on_grid`` gives them, and those of another length
    are whitened apart.  ``deviation`` is the squared length of n x - S, S being
    the sum of all n vectors; it is NULL beyond 64 bits.  Where the vectors differ
    in fewer directions than ``components``, there are fewer.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "whitening")
    on_grid(vectors).withColumn("length", F.size("x")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    id_type = stored.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = spark.createDataFrame([], schema)
    for (length,) in sorted(stored.select("length").distinct().collect()):
        same = stored.where(F.col("length") == length).select("vec_id", "x")
        found = found.union(same.mapInArrow(_apply(fit_whitening(same, length, components), length), schema))
    return found


def _apply(fit: Whitening, length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        for piece, x in vector_blocks(batches, length):
            each = pa.array(np.repeat(np.arange(len(x)), k))
            deviation = pa.array(squared_lengths(scaled_deviations(x, fit.count, fit.sums)), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "vec_id": piece.column("vec_id").take(each),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), fit.count)),
                "deviation": deviation.take(each),
                "whitened": pa.array(fit.whiten(x).ravel()),
                "explained": pa.array(np.tile(fit.explained, len(x))),
                "identity_error": pa.array(np.full(len(each), fit.identity_error)),
            })

    return rows


def embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the first 32 principal components, with variance 1."""
    return whiten(spark.read.parquet(table_path(source_dir, "embeddings")))
