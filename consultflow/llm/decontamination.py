"""Benchmark decontamination with an FM-index per shard of the corpus.

Every task packs its documents into shards and builds a full-text index of each:
the suffixes of the shard are sorted, the words before them form the
Burrows-Wheeler transform, and a wavelet tree over it counts how often a word
occurs before any position. A benchmark phrase is then found by backward search,
last word first, in as many steps as it has words, however long the shard is.
Positions are located from sampled suffixes, and the words of overlapping
occurrences are merged into spans that can be cut out of the text.

The alphabet of the index is the vocabulary of the benchmark. All other words
share one separator, since no phrase can run across them, and a run of such
words takes a single place. The benchmark phrases are the query set; they are
handled in blocks of bounded size, so a large benchmark never has to fit into a
task at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultflow.llm.text import raw_texts

WINDOW = 10
# Indexed words per shard, and benchmark phrases per block.
SHARD_WORDS = 1 << 19
PHRASES = 50_000
# One suffix position in this many is stored.
SAMPLE = 8

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lowers A-Z and turns every ASCII character that is no letter or digit into a space.
_FOLD = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in (ord(chr(i).lower()) if i < 0x80 else i for i in range(256))
)


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(folded, F.lit(_WORD), F.lit(0))


def phrases(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct runs of ``window`` words of each item (``item``, ``phrase``).

    An item with fewer words is one phrase; an item without words has none.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("w")).filter("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("w", i, window), " "))
    return words.select("item", F.explode(F.array_distinct(runs)).alias("phrase")).distinct()


class WaveletTree:
    """Counts of a symbol before a position, one bit level of the symbols at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits = bits
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            ones = np.zeros(len(bit) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(bit) - int(ones[-1]))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Each separator (0) counts as a symbol of its own, earlier ones smaller, so
    two suffixes always differ at the next separator or before it.
    """
    n = len(symbols)
    gaps = symbols == 0
    first = int(gaps.sum())
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + first)
    order = np.argsort(rank)
    length = 1
    # Places in the order whose suffixes still share their first ``length`` symbols.
    ranked = rank[order]
    new = np.flatnonzero(np.diff(ranked, prepend=-1))
    starts = np.repeat(new, np.diff(new, append=n))
    rank[order] = starts
    open_ = np.flatnonzero(np.repeat(np.diff(new, append=n) > 1, np.diff(new, append=n)))
    while len(open_):
        suffix = order[open_]
        group = rank[suffix]
        ahead = suffix + length
        key = group * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(key)
        suffix, key, group = suffix[by], key[by], group[by]
        order[open_] = suffix
        new = np.flatnonzero(np.diff(key, prepend=-1))
        size = np.diff(new, append=len(key))
        rank[suffix] = open_[np.repeat(new, size)]
        open_ = open_[np.repeat(size > 1, size)]
        length *= 2
    return order


class FMIndex:
    """Full-text index of a sequence of symbols in which 0 separates passages."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        suffixes = suffix_array(symbols)
        before = symbols[suffixes - 1]
        self.tree = WaveletTree(before, max(1, int(alphabet).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.before = before
        # Sampled positions, and those after a separator, where a walk to the left must end.
        self.known = (suffixes % SAMPLE == 0) | (before == 0)
        self.place = np.cumsum(self.known) - 1
        self.positions = suffixes[self.known]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each pattern (rows, padded on the right)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        alive = np.arange(len(patterns))
        for step in range(patterns.shape[1]):
            alive = alive[(lengths[alive] > step) & (low[alive] < high[alive])]
            symbol = patterns[alive, lengths[alive] - 1 - step]
            low[alive] = self.smaller[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.tree.rank(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix, by steps to the left until a stored one."""
        found = np.empty(len(rows), np.int64)
        left = np.arange(len(rows))
        steps = 0
        rows = rows.copy()
        while len(left):
            here = self.known[rows]
            found[left[here]] = self.positions[self.place[rows[here]]] + steps
            left, rows = left[~here], rows[~here]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges, as sorted ranges that do not touch."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


class Matcher:
    """Finds the phrases of one block in the texts of a batch."""

    def __init__(self, block: list[tuple[str, list[str]]]):
        split = [phrase.encode().split(b" ") for phrase, _ in block]
        self.items = [items for _, items in block]
        self.lengths = np.array([len(words) for words in split], np.int64)
        vocabulary = sorted({w for words in split for w in words})
        self.ids = {w: i for i, w in enumerate(vocabulary, 1)}
        self.patterns = np.zeros((len(split), max(self.lengths, default=1)), np.int64)
        for row, words in zip(self.patterns, split):
            row[:len(words)] = [self.ids[w] for w in words]

    def search(self, texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text: number of words, spans of hit words and items found."""
        held, size, counts = [], 0, []
        hits: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for k, raw in enumerate(texts):
            words = (raw or b"").translate(_FOLD).split()
            counts.append(len(words))
            ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
            # A run of unknown words takes one place; ``at`` remembers the word of each place.
            keep = np.ones(len(ids), bool)
            keep[1:] = (ids[1:] > 0) | (ids[:-1] > 0)
            at = np.flatnonzero(keep)
            ids = ids[at]
            overlap = self.patterns.shape[1] - 1
            for start in range(0, max(1, len(ids) - overlap), SHARD_WORDS):
                part = slice(start, start + SHARD_WORDS + overlap)
                if len(ids[part]):
                    held.append((k, at[part], ids[part]))
                    size += len(ids[part])
                if size >= SHARD_WORDS:
                    self._search(held, hits)
                    held, size = [], 0
        if held:
            self._search(held, hits)
        for k, count in enumerate(counts):
            found = hits.get(k)
            if not found:
                yield count, [], []
                continue
            starts, ends, rows = (np.concatenate(x) for x in zip(*found))
            yield count, merged_spans(zip(starts.tolist(), ends.tolist())), sorted({i for r in set(rows.tolist()) for i in self.items[r]})

    def _search(self, held: list, hits: dict) -> None:
        sizes = np.array([len(ids) + 1 for _, _, ids in held])
        begins = np.cumsum(sizes) - sizes
        symbols = np.zeros(int(sizes.sum()) + 1, np.int32)
        words = np.zeros(len(symbols), np.int64)
        for begin, (_, at, ids) in zip(begins + 1, held):
            symbols[begin:begin + len(ids)] = ids
            words[begin:begin + len(ids)] = at
        index = FMIndex(symbols, len(self.ids))
        low, high = index.search(self.patterns, self.lengths)
        found = np.maximum(high - low, 0)
        if not found.any():
            return
        row = np.repeat(np.arange(len(found)), found)
        place = index.locate(np.repeat(low, found) + np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found))
        piece = np.searchsorted(begins, place - 1, "right") - 1
        for p in np.unique(piece):
            here = piece == p
            start = words[place[here]]
            hits.setdefault(held[p][0], []).append((start, start + self.lengths[row[here]], row[here]))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words; what stands between words of a range goes too."""
    words = [word.span() for word in _ANY_CASE.finditer(text)]
    edges = [0, *(x for a, b in spans for x in (words[a][0], words[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string())), ("clean", pa.string())])
_HITS_SQL = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>, clean: string>"


def _finder(block: list[tuple[str, list[str]]], clean: bool):
    """Hits of one block of phrases in each text, added to the hits of earlier blocks.

    ``clean`` asks for the texts without them. The function is declared
    nondeterministic so that a filter on its result does not run it again.
    """

    @F.arrow_udf(_HITS_SQL)
    def find(column: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        found = Matcher(block).search(raw_texts(column))
        for text, old, (count, spans, items) in zip(column, earlier, found):
            old = old.as_py()
            if old and old["spans"]:
                spans = merged_spans([*spans, *((x["first"], x["last"]) for x in old["spans"])])
                items = sorted({*items, *old["items"]})
            rows.append({
                "n_words": count, "spans": [{"first": a, "last": b} for a, b in spans], "items": items,
                "clean": cut_words(text.as_py(), spans) if clean and spans else None,
            })
        return pa.array(rows, _HITS)

    return find.asNondeterministic()


def _blocks(benchmark: DataFrame, window: int, size: int, item: str, text: str) -> Iterator[list[tuple[str, list[str]]]]:
    """The distinct phrases with their items, in blocks of about ``size``; one empty block if there are none."""
    runs = phrases(benchmark, window, item, text).groupBy("phrase").agg(F.collect_set("item").alias("items")).checkpoint()
    count = max(1, -(-runs.count() // size))
    for b in range(count):
        rows = runs.filter(F.pmod(F.xxhash64("phrase"), F.lit(count)) == b).orderBy("phrase").collect()
        yield [(row["phrase"], row["items"]) for row in rows]


def with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = PHRASES, name: str = "hits",
    text: str = "text", item: str = "item_id", item_text: str = "text", clean: bool = False,
) -> DataFrame:
    """``docs`` with a struct ``name`` of the benchmark phrases in each whole text.

    Fields: ``n_words``; ``spans``, the ranges of words inside any phrase (``last``
    is the word after the range); ``items``, the sorted ids of the items found;
    ``clean``, on request, the text without the spans (null if there are none).

    Null and empty texts have no words and no hits. Items without words match
    nothing, items with a null id are left out, and repeated items count once.
    With an empty benchmark every document is clean. A benchmark of more than
    ``block`` phrases is searched block by block. An earlier column ``name`` is replaced.
    """
    found = docs.withColumn(name, F.lit(None).cast(_HITS_SQL))
    for phrases_of_block in _blocks(benchmark.filter(F.col(item).isNotNull()), window, block, item, item_text):
        found = found.withColumn(name, _finder(phrases_of_block, clean)(F.col(text), F.col(name)))
    return found


def n_hit(hits: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"])


def without_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark phrase cut out of ``text``; see ``with_hits`` for ``options``."""
    found = with_hits(docs, benchmark, name="_hits", text=text, clean=True, **options)
    return found.withColumn(text, F.coalesce("_hits.clean", F.col(text))).select(docs.columns)
