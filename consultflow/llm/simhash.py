"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
XXH64 hashes (seed 42) of the text's word shingles. Two fingerprints that
differ in few bits belong to near-identical texts.

The self-join reads the sorted fingerprints as a binary trie and walks pairs of
its nodes together, from the top bit down. A pair of nodes carries the number
of bits in which their prefixes differ and is dropped as soon as that number
exceeds the allowed distance.

To spread the walk over a cluster, the 64 bits are cut into two blocks more than
the allowed distance. Two fingerprints within that distance agree in at least
two whole blocks, so each trie is walked once per pair of blocks, with these on
top and only below nodes that agree in both. For a distance of 4 these are 15
walks over two million nodes each, so that a node of a very large corpus still
holds few fingerprints, and each is copied 15 times at any size. Nodes with very many
fingerprints are dealt out in chunks, and every pair of chunks is a work unit
of its own. A unit keeps its links as stars (each fingerprint to one centre of
its local group), so a group never yields all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.llm.text import raw_texts, word_lists
from consultflow.operators.graph import connected_components, dealt_anew
from consultflow.operators.joins import bounded_broadcast

SEED = 42
BITS = 64
# Fingerprints of one trie node that a work unit takes from each side at most, on average.
CHUNK = 16_384
# Node pairs at most this large are compared leaf by leaf.
LEAF_PAIRS = 64
# Node pairs and leaf pairs handled in one vectorised step; bounds memory.
STEP = 1 << 20


def fingerprint(raw: bytes, width: int) -> int:
    """SimHash of the lower-cased text over shingles of ``width`` words.

    A text of fewer words is one shingle; a text without words gives 0.
    """
    counts = np.zeros(BITS, np.int64)
    total, carry = 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_lists(raw.lower()):
        words = carry + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carry = words[max(0, len(words) - width + 1):]
    if not total:
        return digest(b" ".join(carry), SEED) if carry else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, width: int = 4, name: str = "fingerprint", text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long (its sign bit is the top bit).

    Null and empty texts have the fingerprint 0.
    """

    @F.arrow_udf(T.LongType())
    def simhash(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(raw or b"", width) for raw in raw_texts(column)], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the groups of every a[i] and b[i]; parent keeps the smallest index as root."""
    while True:
        parent = _roots(parent)
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        a, b = low[apart], high[apart]
        parent[b] = a


def _leaf_pairs(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every combination of a left and a right leaf of each node pair, in bounded steps."""
    sizes = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + STEP, "right")))
        part, size = pairs[:, start:stop], sizes[start:stop]
        node = np.repeat(np.arange(stop - start), size)
        rank = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
        right = (part[3] - part[2])[node]
        yield part[0][node] + rank // right, part[2][node] + rank % right
        start = stop


def trie_links(left: np.ndarray, right: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """Groups of fingerprints linked within ``distance``, as one root index per fingerprint.

    ``left`` and ``right`` are sorted; indexes of ``right`` follow those of
    ``left``. Passing the same array twice joins it with itself. Only nodes that
    agree in the top ``depth`` bits are walked.
    """
    same = left is right
    offset = 0 if same else len(left)
    parent = np.arange(offset + len(right))
    shift = np.uint64(BITS - depth)
    tops = np.intersect1d(left >> shift, right >> shift)
    edges = [np.searchsorted(x >> shift, tops, side) for x in (left, right) for side in ("left", "right")]
    # Rows: first and end of the left node, first and end of the right node, differing bits.
    stack = [(depth, np.vstack([*edges, np.zeros(len(tops), np.int64)]))]
    while stack:
        level, pairs = stack.pop()
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
        if level == BITS:
            small[:] = True
        for a, b in _leaf_pairs(pairs[:, small]):
            near = np.bitwise_count(left[a] ^ right[b]) <= distance
            parent = _unite(parent, a[near], b[near] + offset)
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(1 << (BITS - 1 - level))
        below = np.uint64(((1 << (BITS - level)) - 1))
        split = [
            np.clip(np.searchsorted(x, (x[pairs[i]] & ~below) | bit), pairs[i], pairs[i + 1])
            for x, i in ((left, 0), (right, 2))
        ]
        halves = [((pairs[i], split[k]), (split[k], pairs[i + 1])) for k, i in ((0, 0), (1, 2))]
        children = np.hstack([
            np.vstack([*halves[0][x], *halves[1][y], pairs[4] + (x != y)]) for x in (0, 1) for y in (0, 1)
        ])
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        if same:
            keep &= children[0] <= children[2]
        children = children[:, keep]
        stack += [(level + 1, children[:, i:i + STEP]) for i in range(0, children.shape[1], STEP)]
    return _roots(parent)


@dataclass(frozen=True)
class Walk:
    """One order of the bits: blocks (first bit, length) from the top on, of which two must agree."""

    blocks: tuple[tuple[int, int], ...]

    @property
    def depth(self) -> int:
        return self.blocks[0][1] + self.blocks[1][1]

    def arranged(self, values: np.ndarray) -> np.ndarray:
        """``values`` with their bits in this order."""
        result = np.zeros_like(values)
        for first, length in self.blocks:
            result = (result << np.uint64(length)) | ((values << np.uint64(first)) >> np.uint64(BITS - length))
        return result

    def top(self, value: str) -> Column:
        """The bits that must agree, as a number."""
        a, b = (F.shiftrightunsigned(F.shiftleft(value, first), BITS - length) for first, length in self.blocks[:2])
        return F.shiftleft(a, self.blocks[1][1]).bitwiseOR(b)


def walks(distance: int) -> list[Walk]:
    """Every pair of blocks on top of the others."""
    count = distance + 2
    ends = [BITS * b // count for b in range(count + 1)]
    blocks = [(a, b - a) for a, b in pairwise(ends)]
    return [Walk((*pair, *(b for b in blocks if b not in pair))) for pair in combinations(blocks, 2)]


def _walk(distance: int):
    """The links of every work unit that a partition holds."""
    orders = walks(distance)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        number, i, j, own, value = (table.column(c).to_numpy() for c in ("walk", "i", "j", "own", "fingerprint"))
        rows = np.lexsort((j, i, number))
        unit = np.vstack([number, i, j])[:, rows]
        for here in np.split(rows, np.flatnonzero((np.diff(unit) != 0).any(axis=0)) + 1):
            order, x, y = orders[number[here[0]]], i[here[0]], j[here[0]]

            def side(chunk: int) -> tuple[np.ndarray, np.ndarray]:
                values = value[here[own[here] == chunk]].view(np.uint64)
                arranged = order.arranged(values)
                by = np.argsort(arranged)
                return arranged[by], values[by]

            left, every = side(x)
            right = left
            if x != y:
                right, more = side(y)
                every = np.concatenate([every, more])
            root = trie_links(left, right, order.depth, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(every[k].view(np.int64)) for k in (linked, root[linked])], ["src", "dst"])

    return walk


def fingerprint_links(fingerprints: DataFrame, distance: int, chunk: int = CHUNK) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has distinct values in its column ``fingerprint``. Every
    pair within the distance is connected through the links, not always directly.
    """
    tops = F.array(*[F.struct(F.lit(n).alias("walk"), order.top("fingerprint").alias("top")) for n, order in enumerate(walks(distance))])
    keyed = fingerprints.select("fingerprint", F.inline(tops))
    crowded = (
        keyed.groupBy("walk", "top").count().filter(F.col("count") > chunk)
        .select("walk", "top", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")).checkpoint()
    )
    own = F.pmod(F.xxhash64("fingerprint", "walk"), F.col("chunks")).cast("int")
    dealt = (
        keyed.join(bounded_broadcast(crowded), ["walk", "top"], "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("walk", "top", "own", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return dealt.repartition("walk", "top", "i", "j").mapInArrow(_walk(distance), "src long, dst long")


def _components(marked: DataFrame, key: str, distance: int) -> DataFrame:
    """``marked`` (with a ``fingerprint``) and the ``component_id`` of every row."""
    firsts = marked.groupBy("fingerprint").agg(F.min(key).alias("label")).checkpoint()
    links = fingerprint_links(firsts.select("fingerprint"), distance)
    components = connected_components(links, firsts.withColumnRenamed("fingerprint", "node"))
    return marked.join(dealt_anew(components.toDF("fingerprint", "component_id")), "fingerprint")


def near_duplicates(
    docs: DataFrame, width: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Component of every document: ``key``, ``fingerprint`` (long), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and a component follows links over any number of steps. ``component_id`` is
    its smallest key. Null and empty texts share the fingerprint 0 and are linked
    like any other; rows with a null key get the component of their fingerprint.
    An empty table gives an empty result; further columns are ignored.
    """
    marked = with_fingerprint(docs.select(F.col(key), F.col(text).alias("_text")), width, text="_text")
    return _components(marked.drop("_text").checkpoint(), key, distance).select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, width: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: one with the smallest key, null keys last.

    Of different texts under one key, each is judged in its own component. Of
    rows with equal key and text, any one stays.
    """
    texts = docs.select(F.col(key), F.col(text).alias("_text"))
    marked = with_fingerprint(texts, width, text="_text").withColumn("_hash", F.xxhash64("_text")).drop("_text").checkpoint()
    # Components are named by a fingerprint here, which is never null.
    found = _components(marked.withColumn("_node", F.col("fingerprint")), "_node", distance)
    rows = found.groupBy("component_id", F.col(key).alias("_key"), "_hash").agg(F.count("*").alias("_n")).checkpoint()
    first = F.min(F.struct(F.col("_key").isNull().alias("last"), "_key", "_hash", "_n"))
    kept = rows.groupBy("component_id").agg(first.alias("first")).select("first._key", "first._hash", "first._n").checkpoint()
    stays = kept.select(F.col("_key").alias("_k"), F.col("_hash").alias("_h"))
    copies = rows.join(stays, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")), "left_anti").select("_key", "_hash")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    left = docs.join(copies.checkpoint(), same, "left_anti")
    repeated = kept.filter("_n > 1").select("_key", "_hash")
    if repeated.isEmpty():
        return left
    # Only repeated rows are moved to find one of each.
    once = left.join(repeated, same, "left_semi").withColumn("_hash", F.xxhash64(text)).dropDuplicates([key, "_hash"]).drop("_hash")
    return left.join(repeated, same, "left_anti").unionByName(once)
