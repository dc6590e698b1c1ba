"""k-means over embeddings in whole numbers, with an equal-average equal-variance search.

Components are scaled and rounded down to integers, so distances, sums and
centroids are exact and every run gives the same clusters, however the rows are
dealt over a cluster.

The nearest centroid is searched outward from the vector's own mean: centroids
are sorted by the mean of their components, and two vectors whose means or
deviations lie far apart cannot be close. With d components,

    distance^2 >= d * (difference of means)^2 + (difference of deviations)^2

where a deviation is the length of a vector after its mean is taken away. A
vector is done as soon as the next mean on either side rules out all that
follow. Only what passes both inequalities is measured, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger scaled components would overflow a long when squared and added up.
LARGEST = 1 << 24
# The inequalities are worked out in floating point; this much is left for its rounding.
SLACK = 1 - 1e-9


def whole_numbers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Rows of floor(scale * x) for a column of lists that all have ``dims`` components."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, dims)


def _deviation(points: np.ndarray) -> np.ndarray:
    """Length of each vector after its mean is taken away."""
    points = points.astype(np.float64)
    return np.linalg.norm(points - points.mean(axis=1, keepdims=True), axis=1)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, and the squared distance. Of equally near ones the smallest number."""
    count, dims = centroids.shape
    by_mean = np.argsort(centroids.sum(axis=1), kind="stable")
    # A sentinel at either end is never chosen, as it is infinitely far.
    means = np.concatenate([[-np.inf], centroids.sum(axis=1)[by_mean] / dims, [np.inf]])
    deviations = _deviation(centroids)
    own_mean, own_deviation = points.sum(axis=1) / dims, _deviation(points)
    above = np.searchsorted(means, own_mean)
    below = above - 1
    least = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), count)
    active = np.arange(len(points))
    while len(active):
        down, up = own_mean[active] - means[below[active]], means[above[active]] - own_mean[active]
        gap = np.minimum(down, up)
        going = dims * gap**2 * SLACK <= least[active]
        going &= np.isfinite(gap)
        active, down, up, gap = active[going], down[going], up[going], gap[going]
        lower = down <= up
        chosen = by_mean[np.where(lower, below[active], above[active]) - 1]
        below[active[lower]] -= 1
        above[active[~lower]] += 1
        bound = dims * gap**2 + (own_deviation[active] - deviations[chosen]) ** 2
        near = bound * SLACK <= least[active]
        who, which = active[near], chosen[near]
        distance = ((points[who] - centroids[which]) ** 2).sum(axis=1)
        better = (distance < least[who]) | ((distance == least[who]) & (which < number[who]))
        least[who[better]], number[who[better]] = distance[better], which[better]
    return number, least


def _usable(vector: Column, dims: int, scale: int) -> Column:
    """Exactly ``dims`` components, none null, NaN or too large to be measured."""
    return (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) * scale < LARGEST))


def _first_centroids(points: DataFrame, count: int, dims: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes, in their order. Vectors without a key are not drawn."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = points.filter("key IS NOT NULL").orderBy(order, "vector").limit(count).select("vector").collect()
    return whole_numbers(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), dims, scale)


def _moved(points: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of the vectors nearest to each; one without vectors stays."""
    count, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dims + 1), np.int64)
        for batch in batches:
            own = whole_numbers(batch.column(0), dims, scale)
            np.add.at(total, nearest_centroid(own, centroids)[0], np.hstack([own, np.ones((len(own), 1), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = points.select("vector").mapInArrow(sums, "cluster int, sums array<bigint>")
    # There is one row for each centroid.
    rows = parts.groupBy("cluster").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dims + 1)]).alias("sums")).collect()
    moved = centroids.copy()
    for row in rows:
        if size := row["sums"][-1]:
            moved[row["cluster"]] = np.array(row["sums"][:-1]) // size
    return moved


def clustered(
    vectors: DataFrame, count: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster of every vector (``key``, ``cluster``, ``distance``), and the final centroids.

    ``distance`` is squared and in scaled units. Only vectors with exactly ``dims``
    components take part, all of them finite and below ``LARGEST`` when scaled; rows
    with others, and null vectors, are left out. Repeated rows count as often as they
    occur. With fewer than ``count`` vectors there are as many clusters as vectors; an
    empty table gives an empty result. Other columns are ignored.
    """
    points = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(_usable(F.col("vector"), dims, scale))
    centroids = _first_centroids(points, count, dims, scale, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(points, centroids, scale)
    else:
        points = points.limit(0)

    @F.arrow_udf("struct<cluster: int, distance: bigint>")
    def nearest(column: pa.Array) -> pa.Array:
        number, distance = nearest_centroid(whole_numbers(column, dims, scale), centroids)
        return pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    found = points.select(F.col("key").alias(key), nearest("vector").alias("found")).select(key, "found.*")
    return found, centroids.tolist()


def with_inertia(found: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``found`` with the distances added up over each cluster and over all, and its centroid as a list."""
    found = found.checkpoint()
    sums = {row["cluster"]: row["sum"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    rows = [(i, sums[i], sum(sums.values()), c) for i, c in enumerate(centroids) if i in sums]
    facts = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row for each cluster.
    return found.join(F.broadcast(facts), "cluster").select(*found.columns, "cluster_inertia", "inertia", "centroid")
