"""Embeddings on their leading principal components, scaled to unit variance.

The components are eigenvectors of the covariance of all distinct vectors.  The
covariance is never formed: Jacobi-Davidson (``contrail.llm.eigen``) asks for its
products with a few vectors at a time, and each is one pass over the vectors,
centred first, with sums added up by the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.eigen import leading_pairs
from contrail.llm.tables import saved

COMPONENTS = 4
# Vectors are rounded down to multiples of one over this, so that their sums are exact.
SCALE = 256
# Tasks that add up the sums of all others, before the caller adds up theirs.
ADDERS = 2
# Variance, as a share of the largest component's, that rounding alone can give.
NO_VARIANCE = 1e-12

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps; without vectors that are null or not finite throughout."""
    entries = F.col("embedding").cast("array<double>")
    unusable = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return vectors.where(entries.isNotNull() & ~unusable & (F.size(entries) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * F.lit(float(SCALE)))).alias("x")
    )


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, dims)


def _blocks(dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column("x"), dims).tobytes()], pa.binary())], ["block"])

    return pack


def _total(blocks: DataFrame, dims: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``work`` over all blocks of vectors; each task returns one partial sum."""

    def added(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["part", "kind"])

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part, kind in zip(batch.column("part"), batch.column("kind"), strict=True):
                yield np.frombuffer(part.as_py(), kind.as_py())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (np.frombuffer(block.as_py(), np.int64).reshape(-1, dims) for batch in batches for block in batch.column("block"))
        return added(work(matrix).reshape(-1) for matrix in matrices)

    kept = "part binary, kind string"
    parts = blocks.mapInArrow(each, kept).repartition(ADDERS).mapInArrow(lambda batches: added(arrays(batches)), kept)
    return sum(np.frombuffer(row["part"], row["kind"]) for row in parts.collect())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's value on each leading component; a row for each of both.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are first taken in whole steps of 1/256.  Components are fitted on
    the distinct vectors, so copies have no weight, and numbered from 1 by
    falling variance.  Returns ``n`` (distinct vectors), ``deviation`` (sum of
    the squares of ``n`` times the vector less the sum of all, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity, at its worst entry).

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another length than most (of equally many, the
    longest).  Components without variance are not returned: a table with fewer
    than two distinct vectors gives no rows.  A ``deviation`` too large for a
    long is an error.
    """
    spark = vectors.sparkSession
    usable = scaled_vectors(vectors)
    lengths = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    dims = lengths["dims"]
    usable = usable.where(F.size("x") == dims)
    blocks = saved(usable.select("x").distinct().mapInArrow(_blocks(dims), "block binary"), "vectors")
    sums = _total(blocks, dims, lambda x: np.append(len(x), x.sum(axis=0)))
    n, sums = int(sums[0]), sums[1:]
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _total(blocks, dims, part).reshape(columns.shape) / n

    variance = float(_total(blocks, dims, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    if not variance:
        return spark.createDataFrame([], WHITENED)
    values, axes = leading_pairs(product, dims, components)
    varied = values > NO_VARIANCE * values[0]
    values, axes = values[varied], axes[:, varied] / np.sqrt(values[varied])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return white.T @ white

    error = float(np.abs(_total(blocks, dims, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            away = n * x - sums
            if ((away.astype(float) ** 2).sum(axis=1) >= 2.0**63).any():
                raise OverflowError("a vector's deviation does not fit in 64 bits")
            count, size = len(x), len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), size))),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * size, n)),
                    pa.array(np.repeat((away * away).sum(axis=1), size)),
                    pa.array(((x - mean) @ axes).reshape(-1)),
                    pa.array(np.tile(values / variance, count)),
                    pa.array(np.full(count * size, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, WHITENED)
