"""Periodic word runs against a search by definition."""

from __future__ import annotations

import random

import numpy as np

from consultflow.llm import periodic_runs


def runs_by_definition(words):
    """Every stretch that keeps a lag until its neighbours break it, without those of a smaller period."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(len(words) - lag + 1):
            if end < len(words) - lag and words[end] == words[end + lag]:
                continue
            run = words[start:end + lag]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, lag))
            if len(run) >= max(24, 3 * lag) and not smaller:
                found.append((start, len(run), lag))
            start = end + 1
    return sorted(found)


def test_runs_equal_those_of_the_definition():
    rng = random.Random(4)
    seen = 0
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            at, lag = rng.randint(0, len(words)), rng.randint(1, 30)
            for i in range(at + lag, min(len(words), at + rng.randint(20, 120))):
                words[i] = words[i - lag]
        expected = runs_by_definition(words)
        seen += len(expected)
        assert periodic_runs.word_runs(np.array(words, np.int64)) == expected
    assert seen > 200


def test_splitting_may_stop_at_any_round(monkeypatch):
    words = np.array([*range(40), *[1, 2, 3] * 12, *range(40), *[7] * 30])
    expected = periodic_runs.word_runs(words)
    monkeypatch.setattr(periodic_runs, "SPLITS", 0)
    assert periodic_runs.word_runs(words) == expected == [(40, 36, 3), (116, 30, 1)]


def test_odd_texts(spark):
    # Invented texts; the long one holds one run of half a million words.
    long = "to be " * 250_000 + "or not"
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "la " * 23, 0), (5, "la la\n" * 24 + "end", 0), (5, "la la\n" * 24 + "end", 0), (6, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, r.runs.n_words, [tuple(x) for x in r.runs.runs], r.runs.collapsed) for r in periodic_runs.with_runs(docs).collect()]
    assert got == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 23, [], " ".join(["la"] * 23)),
        *[(5, 25, [(0, 24, 1)], "la la end")] * 2, (6, 500_002, [(0, 500_000, 2)], "to be or not"),
    ]
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_chosen_exactly(spark):
    runs = [[], [(0, 30, 10), (50, 24, 8), (90, 31, 10)], [(5, 3 * 10**6 + 1, 10**6), (9, 24, 8)]]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "i int, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    best = {r.i: r.best and tuple(r.best) for r in rows.select("i", periodic_runs.strongest(rows.runs).alias("best")).collect()}
    assert best == {0: None, 1: (90, 31, 10), 2: (5, 3 * 10**6 + 1, 10**6)}
