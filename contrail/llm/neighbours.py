"""Nearest vectors by cosine, found through counted hash collisions.

Each vector is projected on ``PROJECTIONS`` random directions, and every
projection keeps one sorted array.  A query opens a window around its own
projected value in each array and widens all windows step by step (virtual
rehashing).  Vectors that fall into enough windows are candidates and are
compared exactly.  A query is done when its nearest candidates lie within the
radius that the windows already cover.

Vectors are spread over shards and queries over blocks of bounded size, and
each task searches one block in one shard.  Only the nearest few of each task
are shuffled on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
# Half a window, as a share of the radius it covers.  A vector at exactly that
# radius falls into one window with probability 0.68.
REACH = 1.0
# Standard deviations below the expected count of collisions at which a vector still is a candidate.
SLACK = 2.2
RADII = tuple(0.25 * 1.2**step for step in range(13))  # the last one covers opposite vectors


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(-1, width)


def cosines(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
    """Cosine of each row with the query, summed in the same order for every row."""
    return (vectors * query).sum(axis=1) / (norms * norm)


def search(vectors: np.ndarray, queries: np.ndarray, nearest: int) -> list[np.ndarray]:
    """Rows of ``vectors`` to compare exactly with each query."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
    placed, sought = units @ lines, asked @ lines
    order = np.argsort(placed, axis=0, kind="stable").T.astype(np.int32)
    radii = np.array(RADII)
    edges = np.empty((2, PROJECTIONS, len(asked), len(radii)), np.int64)
    for line in range(PROJECTIONS):
        values = placed[order[line], line]
        for side, sign in ((0, -1), (1, 1)):
            ends = sought[:, line, None] + sign * REACH * radii
            edges[side, line] = np.searchsorted(values, ends, "left" if side == 0 else "right")
    rate = math.erf(REACH / math.sqrt(2))
    enough = math.floor(PROJECTIONS * rate - SLACK * math.sqrt(PROJECTIONS * rate * (1 - rate)))
    found = []
    for query in range(len(asked)):
        count = np.zeros(len(units), np.int64)
        low = high = edges[0, :, query, 0]
        near = np.empty(0, np.int64)
        for step, radius in enumerate(radii):
            new_low, new_high = edges[0, :, query, step], edges[1, :, query, step]
            if step == 0:
                low = high = new_low
            grown = [order[j, a:b] for j, (a, b) in enumerate(zip(new_low, low, strict=True)) if b > a]
            grown += [order[j, a:b] for j, (a, b) in enumerate(zip(high, new_high, strict=True)) if b > a]
            low, high = new_low, new_high
            if grown:
                count += np.bincount(np.concatenate(grown), minlength=len(units))
            near = np.flatnonzero(count >= enough)
            if len(near) >= nearest:
                apart = 2 - 2 * (units[near] @ asked[query])
                if np.partition(apart, nearest - 1)[nearest - 1] <= radius * radius:
                    break
        else:
            near = np.arange(len(units))  # fewer vectors than asked for lie within reach
        found.append(near)
    return found


def _task(nearest: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            width = len(vectors["vector"][0])
            every = _matrix(vectors["vector"], width)
            ids = np.asarray(vectors["vec_id"])
            # Equal vectors are searched as one; only their smallest ids can be among the nearest.
            by_id = np.argsort(ids, kind="stable")
            ids, every = ids[by_id], every[by_id]
            _, first, group = np.unique(every, axis=0, return_index=True, return_inverse=True)
            group = group.reshape(-1)
            members = np.argsort(group, kind="stable")
            begins = np.searchsorted(group[members], np.arange(len(first) + 1))
            distinct = every[first]
            norms = np.sqrt((distinct * distinct).sum(axis=1))
            asked, asked_ids = _matrix(queries["vector"], width), np.asarray(queries["vec_id"])
            asked_norms = np.sqrt((asked * asked).sum(axis=1))
            # One more than asked for, since a query can find itself.
            for row, near in enumerate(search(distinct, asked, min(nearest + 1, len(distinct)))):
                scores = cosines(distinct[near], norms[near], asked[row], asked_norms[row])
                best = np.argsort(-scores, kind="stable")
                if len(best) > nearest + 1:
                    best = np.flatnonzero(scores >= scores[best[nearest]])
                held = [members[begins[g] : begins[g + 1]][: nearest + 1] for g in near[best]]
                score = np.repeat(scores[best], [len(x) for x in held])
                other = ids[np.concatenate(held)]
                score, other = score[other != asked_ids[row]], other[other != asked_ids[row]]
                top = np.lexsort((other, -score))[:nearest]
                columns["query_id"] += [asked_ids[row]] * len(top)
                columns["vec_id"] += other[top].tolist()
                columns["score"] += score[top].tolist()
        return pa.table(columns, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(~bad & F.exists("vector", lambda x: x != 0))
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    nearest: int = 5,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``nearest`` vectors by cosine for each row that ``is_query`` selects.

    ``vectors`` needs ``vec_id`` (a long) and ``embedding`` (an array of one
    length); other columns are ignored.  ``is_query`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision, nearest first and ties to the
    smaller id.  A query is no neighbour of its own.

    Rows without an id, null or zero vectors, and vectors that hold a null or
    non-finite component take no part.  Only vectors of the same length are
    compared.  Repeated rows count once.  No usable vector gives no rows.
    """
    usable = _usable(vectors).withColumn("width", F.size("vector"))
    sizes = usable.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("asked")).first()
    shards = max(1, math.ceil(sizes["all"] / shard_vectors))
    blocks = max(1, math.ceil(sizes["asked"] / block_queries))
    # Every block of queries meets every shard once: each side is copied to its own row or column of the grid.
    stored = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    asked = usable.where(is_query).withColumn(
        "block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    ).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    cell = ["shard", "block", "width"]
    found = (
        stored.groupBy(*cell)
        .cogroup(asked.groupBy(*cell))
        .applyInArrow(_task(nearest), "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score"
    )
