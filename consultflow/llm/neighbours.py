"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample of the vectors is halved again and again into groups of equal
size, whose means are the centres of the posting lists. Every vector goes into
the list of its nearest centre; one near a boundary is copied into up to
``COPIES`` lists, so that a search on either side of it finds it. A search reads
the lists whose centre is at most ``RATIO`` times as far as the nearest one: few
where the vectors form clusters, many where they don't.

Centres are found over a graph that links each to its closest ones. It has a
bounded size and is searched in memory, for a batch of vectors at a time.

Inner products become distances by one more component, which gives every vector
the length of the longest one. Equal vectors are indexed and searched once, with
as many of their keys as a result can hold, so a vector that very many rows share
costs no more than any other. Lists that hold or are asked for more than a task
should take are dealt out in parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultflow.operators.joins import join_dimension

# Vectors that the centres are learned from, and the number of lists: both bounded, whatever the size of the table.
SAMPLE = 1 << 17
MAX_LISTS = 1 << 13
# Vectors of a list, before copies.
PER_LIST = 512
COPIES = 4
RATIO = 1.1
# Neighbours of a centre in the graph, and centres where every search starts.
LINKS = 16
ENTRIES = 32
# Vectors and searches of one list that a task compares at once.
VECTORS_PER_PART = 1 << 15
SEARCHES_PER_PART = 1 << 12
# Numbers of a matrix that is worked on at once; bounds memory.
CELLS = 1 << 21


@dataclass
class Centres:
    """Centres of the lists (with the added component), the graph between them, and the length of the longest vector."""

    points: np.ndarray
    links: np.ndarray
    longest: float


def _halved(sample: np.ndarray, count: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Means of ``count`` groups of equal size."""
    if count <= 1:
        return [sample.mean(axis=0)]
    half = len(sample) * (count // 2) // count
    a, b = sample[rng.choice(len(sample), 2, replace=False)]
    for _ in range(5):
        order = np.argsort(sample @ (b - a), kind="stable")
        first, second = sample[order[:half]], sample[order[half:]]
        a, b = first.mean(axis=0), second.mean(axis=0)
    return _halved(first, count // 2, rng) + _halved(second, count - count // 2, rng)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def fit(sample: np.ndarray, lists: int, longest: float, seed: int = 5) -> Centres:
    """Centres of ``lists`` posting lists, learned from ``sample``, and their graph."""
    points = np.array(_halved(lengthened(sample, longest), max(1, min(lists, len(sample) // 2)), np.random.default_rng(seed)))
    count = len(points)
    near = np.zeros((count, min(LINKS, count)), np.int64)
    step = max(1, CELLS // count)
    for start in range(0, count, step):
        distance = _distances(points[start:start + step], points)
        near[start:start + step] = np.argpartition(distance, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    # Centres come in the order of the halving; links to both neighbours in it connect the whole graph.
    ring = (np.arange(count)[:, None] + [-1, 1]) % count
    return Centres(points, np.hstack([near, ring]), longest)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a component that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


def near_centres(centres: Centres, points: np.ndarray, ratio: float) -> np.ndarray:
    """Distance of each point to the centres within ``ratio`` times its nearest one; infinite for all others.

    From the entries on, the links of every centre within the ratio are followed,
    until they lead to no further one.
    """
    count = len(centres.points)
    found = np.full((len(points), count), np.inf)
    opened = np.zeros(found.shape, bool)
    entries = np.unique(np.linspace(0, count - 1, ENTRIES).astype(np.int64))
    found[:, entries] = _distances(points, centres.points[entries])
    while True:
        within = found <= found.min(axis=1, keepdims=True) * ratio
        row, centre = np.nonzero(within & ~opened)
        if not len(row):
            return np.where(within, found, np.inf)
        opened[row, centre] = True
        reached = np.zeros(found.shape, bool)
        reached[np.repeat(row, centres.links.shape[1]), centres.links[centre].ravel()] = True
        row, centre = np.nonzero(reached & np.isinf(found))
        for start in range(0, len(row), step := max(1, CELLS // points.shape[1])):
            r, c = row[start:start + step], centre[start:start + step]
            found[r, c] = np.linalg.norm(points[r] - centres.points[c], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lists(centres: Centres, copies: int | None, ratio: float):
    """Function of vectors that gives the posting lists of each: the ``copies`` nearest, or all within ``ratio`` to be searched."""

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        vectors, chosen = _matrix(column), []
        for start in range(0, len(vectors), step := max(1, CELLS // len(centres.points))):
            part = vectors[start:start + step]
            if copies is None:
                # The length of a search changes no order; the longest vector's makes distances comparable.
                part = part * (centres.longest / np.linalg.norm(part, axis=1, keepdims=True))
                part = np.hstack([part, np.zeros((len(part), 1))])
            else:
                part = lengthened(part, centres.longest)
            near = near_centres(centres, part, ratio)
            order = np.argsort(near, axis=1, kind="stable")[:, :copies]
            chosen += [lists[np.isfinite(near[i, lists])] for i, lists in enumerate(order)]
        return pa.array(chosen, pa.list_(pa.int32()))

    return lists


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows with rows, added up component by component, so that equal pairs give equal results anywhere."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for i in range(a.shape[-1]):
        total += a[..., i] * b[..., i]
    return total


def _largest(scores: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` largest numbers of every row, largest first, of equal ones the first."""
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    # More than ``keep`` columns reach the least number if some are equal to it.
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    first = np.searchsorted(row, np.arange(len(scores)))
    return column[order[first[:, None] + np.arange(keep)]]


_BEST = "search string, best array<struct<order: double, key: bigint>>"


def _compared(keep: int):
    """The ``keep`` nearest keys in one part of a list for every search of it."""

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return pa.table({"search": pa.array([], pa.string()), "best": pa.array([], pa.list_(_PAIR))})
        vectors, keys = _matrix(held["vector"].combine_chunks()), held["keys"].combine_chunks()
        owner = np.repeat(np.arange(len(vectors)), np.diff(keys.offsets.to_numpy()))
        names = keys.flatten().to_numpy()
        order = np.argsort(names, kind="stable")
        owner, names = owner[order], names[order]
        searches, best = _matrix(asked["vector"].combine_chunks()), []
        for start in range(0, len(searches), step := max(1, CELLS // len(names))):
            part = searches[start:start + step]
            scores = (part @ vectors.T)[:, owner]
            top = _largest(scores, min(keep, len(names)))
            exact = products(part[:, None, :], vectors[owner[top]])
            best += [[{"order": -s, "key": k} for s, k in zip(*row)] for row in zip(exact.tolist(), names[top].tolist())]
        return pa.table({"search": asked["same"], "best": pa.array(best, pa.list_(_PAIR))})

    return compare


_PAIR = pa.struct([("order", pa.float64()), ("key", pa.int64())])


def _in_parts(held: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every list with the ``part`` they belong to; each part of one side meets each of the other."""
    def parts(rows: DataFrame, limit: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / limit).cast("int").alias(name))

    # One row for each list.
    sizes = F.broadcast(parts(held, VECTORS_PER_PART, "_h").join(parts(asked, SEARCHES_PER_PART, "_a"), "list").checkpoint())

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("same"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        part = F.concat_ws("/", *([mine, "_each"] if own == "_h" else ["_each", mine]))
        return rows.join(sizes, "list").withColumn("_each", each).withColumn("part", part).drop("_h", "_a", "_each")

    return dealt(held, "_h", "_a"), dealt(asked, "_a", "_h")


def nearest(vectors: DataFrame, searched: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows found for each row that is ``searched``.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner product in
    double precision; of equally near rows the smaller key comes first. Rows with a null
    key take no part, nor do vectors that are null or zero, hold a null or a non-finite
    component, or have another length than most. Repeated rows are found once. An empty
    table gives an empty result; further columns are ignored.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).alias("vector"), F.coalesce(searched, F.lit(False)).alias("searched"))
    rows = rows.filter(F.col("key").isNotNull()).withColumn("_squares", squares).filter("_squares > 0 AND _squares < double('infinity')")
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max("_squares").alias("longest"))
    most = sizes.orderBy(F.desc("n"), "dims").first()
    if most is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    # 128 bits stand for a vector.
    same = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "vector")))
    rows = rows.filter(F.size("vector") == most["dims"]).withColumn("same", same).select("key", "vector", "searched", "same")
    # One more than asked for, as a row doesn't find itself. Spark applies this limit before it moves rows, too.
    turn = F.row_number().over(Window.partitionBy("same").orderBy("key"))
    first = rows.select("same", "key", "vector").withColumn("_turn", turn).filter(F.col("_turn") <= count + 1)
    held = first.groupBy("same").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("key")).alias("keys")).checkpoint()

    distinct = held.count()
    drawn = held.filter(F.pmod(F.xxhash64("same"), F.lit(1 << 30)) < int(SAMPLE / distinct * (1 << 30))).select("vector").limit(SAMPLE).toArrow()
    centres = fit(_matrix(drawn["vector"].combine_chunks()), min(MAX_LISTS, -(-distinct // PER_LIST)), float(most["longest"]) ** 0.5)

    posted = held.withColumn("list", F.explode(_lists(centres, COPIES, RATIO)("vector")))
    asked = rows.filter("searched").groupBy("same").agg(F.first("vector").alias("vector"))
    asked = asked.withColumn("list", F.explode(_lists(centres, None, RATIO)("vector")))
    left, right = _in_parts(posted, asked)
    best = left.groupBy("list", "part").cogroup(right.groupBy("list", "part")).applyInArrow(_compared(count + 1), _BEST)
    # A key comes from as many lists as hold it, so this many of the nearest hold enough different ones.
    sorted_best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, COPIES * (count + 1))
    merged = best.groupBy("search").agg(F.slice(F.array_distinct(sorted_best), 1, count + 1).alias("best")).checkpoint()

    own = join_dimension(rows.filter("searched").select("key", "same").distinct(), merged, {"same": "search"})
    others = F.slice(F.filter("best", lambda b: b["key"] != F.col("key")), 1, count)
    return own.select(F.col("key").alias("query_id"), F.posexplode(others).alias("_at", "_b")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), F.col("_b.key").alias(key), (-F.col("_b.order")).alias("score")
    )
