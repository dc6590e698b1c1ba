"""Passages that repeat the same words over and over, as stuck generators and broken crawls leave them.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least three periods and 24 words, and that neither neighbour
prolongs. Each of its words therefore occurs at least three times in it.

That splits a text quickly: a word that occurs less than three times in the
stretch it stands in lies in no run of that stretch, and cuts it in two. In the
shorter stretches other words become rare, and so on until nothing changes. Of
ordinary prose nothing is left. What is left is scanned lag by lag: at lag q a
run holds a whole window of a grid as wide as q, so only one window in q words is
compared, by a hash of its words. Windows that agree are followed word by word
in both directions, so hashes decide nothing by themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultflow.llm.text import raw_texts, word_lists

MIN_WORDS = 24
MIN_PERIODS = 3
# Rounds of splitting; few texts need ten. What is left after the last one is scanned as it is, with the same result.
SPLITS = 100
_BASE = np.uint64(0x9E3779B97F4A7C15)


def numbered_words(raw: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers, and the word behind each number."""
    known: dict[bytes, int] = {}
    parts = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) for words in word_lists(raw)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64), list(known)


def stretches(words: np.ndarray) -> list[np.ndarray]:
    """Stretches (as places in ``words``) in which every word is frequent enough to lie in a run."""
    places, ready = np.arange(len(words)), []
    for _ in range(SPLITS):
        if not len(places):
            break
        # Words taken out leave gaps, and gaps separate the stretches.
        piece = np.cumsum(np.diff(places, prepend=places[0] - 1) != 1)
        _, which, count = np.unique(piece * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        keep = (count[which] >= MIN_PERIODS) & (np.bincount(piece)[piece] >= MIN_WORDS)
        stable = (np.bincount(piece, ~keep) == 0)[piece]
        ready.append(places[stable])
        places = places[keep & ~stable]
    found = np.concatenate([*ready, places])
    return [part for part in _pieces(np.sort(found)) if len(part) >= MIN_WORDS]


def _pieces(places: np.ndarray) -> list[np.ndarray]:
    return np.split(places, np.flatnonzero(np.diff(places) != 1) + 1)


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading words that ``a`` and ``b`` have in common."""
    at, step = 0, 64
    while at < len(a):
        apart = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(apart):
            return at + int(apart[0])
        at, step = at + step, 2 * step
    return len(a)


def _new_hits(hits: np.ndarray, lag: int, known: dict[int, list[tuple[int, int]]]) -> np.ndarray:
    """``hits`` that don't lie in a run whose period divides ``lag``; there the lag shows that run again."""
    for period, spans in known.items():
        if len(hits) and lag % period == 0:
            starts, ends = np.array(spans).T
            last = np.searchsorted(starts, hits, "right") - 1
            hits = hits[(last < 0) | (hits + lag >= ends[last])]
    return hits


def scanned(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a stretch."""
    n, runs, known = len(words), [], {}
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE))])
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed * powers[:n])])
    for lag in range(1, n // MIN_PERIODS + 1):
        wide = max(lag, MIN_WORDS // MIN_PERIODS)
        last = n - lag - wide + 1
        here = sums[wide:last + wide:wide] - sums[:last:wide]
        there = sums[lag + wide:n + 1:wide] - sums[lag:lag + last:wide]
        hits = np.flatnonzero(here * powers[lag] == there) * wide
        if not len(hits):
            continue
        done, spans = 0, []
        for hit in _new_hits(hits, lag, known).tolist():
            if hit < done or words[hit] != words[hit + lag]:
                continue
            done = hit + _equal_length(words[hit:n - lag], words[hit + lag:])
            start = hit - _equal_length(words[:hit][::-1], words[lag:hit + lag][::-1])
            if done + lag - start >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((start, done + lag - start, lag))
                spans.append((start, done + lag))
        if spans:
            known[lag] = spans
    return runs


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, by start and period."""
    return sorted((int(part[0]) + start, length, period) for part in stretches(words) for start, length, period in scanned(words[part]))


def _without_repeats(words: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """``words`` without those that any run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return words[np.cumsum(change[:-1]) == 0]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(text: Column) -> Column:
    """Struct of ``n_words``, ``runs`` (``start``, ``length``, ``period``; by start and period) and ``collapsed``.

    Words are numbered from 0 and separated by ASCII white space. ``collapsed`` is the
    text with one period left of each run, its words joined by single spaces. Null and
    empty texts have no words, no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def find(column: pa.Array) -> pa.Array:
        sizes, runs, left = [], [], []
        for raw in raw_texts(column):
            words, names = numbered_words(raw or b"")
            found = word_runs(words)
            sizes.append(len(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            left.append(b" ".join([names[i] for i in _without_repeats(words, found).tolist()]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(left, pa.binary()).cast(pa.string())],
            ["n_words", "runs", "collapsed"],
        )

    return find(text)


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first. Null without runs."""
    def more(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] > b["length"] * a["period"]

    return F.aggregate(F.slice(runs, 2, 1 << 30), F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def with_runs(docs: DataFrame, text: str = "text", name: str = "runs") -> DataFrame:
    """``docs`` with the struct of ``periodic_runs`` in the column ``name``; an earlier column of that name is replaced.

    Every row is judged by itself, so repeated rows get equal results and an empty table stays empty.
    """
    return docs.withColumn(name, periodic_runs(F.col(text)))
