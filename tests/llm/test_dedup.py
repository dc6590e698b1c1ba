"""Near duplicates and repeated lines against brute force over all pairs and runs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from consultflow.llm import line_dedup, simhash

SCHEMA = "doc_id long, text string, component_id string, fingerprint string"


def plain_fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], distance: int) -> dict[int, int]:
    group = {k: {k} for k in values}
    for a, b in itertools.combinations(values, 2):
        if (values[a] ^ values[b]).bit_count() <= distance and group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    return {k: min(g) for k, g in group.items()}


# Made-up texts: edits of one another, repeats, unusual white space, empty and missing ones.
BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [
    BASE, BASE, BASE.upper(), BASE + " end", BASE.replace("word7 ", "WORD7 x "), "one two", "one\ttwo", "Éa Éa", "", None, "   ",
    " ".join(f"other{i}" for i in range(40)), "x " * 30_000,
]


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, t, "c", "f") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    values = {i: plain_fingerprint(t, 4) for i, t in enumerate(TEXTS)}
    assert {k: r.fingerprint % 2**64 for k, r in got.items()} == values
    expected = components(values, 4)
    assert {k: r.component_id for k, r in got.items()} == expected
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_every_component_keeps_a_document_when_keys_repeat(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(3, first), (5, first), (5, second), (7, second), (7, second), (None, "no key")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, "no key"), (3, first), (5, second)]


def test_one_row_stays_of_repeated_rows_and_null_keys(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, first), (1, first), (None, first), (None, second), (None, second), (None, third), (4, third), (4, third), (9, third)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, second), (1, first), (4, third)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one(empty).count() == 0
    assert line_dedup.without_repeats(empty).count() == 0


def test_fingerprint_does_not_depend_on_stretches(monkeypatch):
    text = " ".join(str(i * i) for i in range(500))
    monkeypatch.setattr("consultflow.llm.text.word_lists.__defaults__", (40,))
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("chunk", [simhash.CHUNK, 20])
def test_links_connect_what_all_pairs_connect(spark, chunk):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    near = [centres[0] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(150)]
    edge = [centres[1] ^ 0b1111, centres[2] ^ 0b11111, 0, 2**64 - 1]
    values = sorted({*centres, *near, *edge})
    frame = spark.createDataFrame([(int(v),) for v in np.array(values, np.uint64).view(np.int64)], "fingerprint long")
    group = {v: {v} for v in values}
    for a, b in simhash.fingerprint_links(frame, 4, chunk).collect():
        a, b = a % 2**64, b % 2**64
        if group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    assert {v: min(g) for v, g in group.items()} == components({v: v for v in values}, 4)


def plain_cut(docs: list[tuple[int, str | None]], min_words: int) -> list[tuple[int, str | None]]:
    """Every run of lines with enough words that occurred before, found by comparing all runs."""
    first: dict[tuple, tuple] = {}
    out = []
    for doc, text in sorted(docs, key=lambda d: d[0]):
        if text is None:
            out.append((doc, text))
            continue
        lines = text.split("\n")
        held = [i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        cut = set()
        for a in range(len(held)):
            for b in range(a, len(held)):
                run = tuple(lines[i] for i in held[a:b + 1])
                if sum(len(line.split()) for line in run) < min_words:
                    continue
                if run not in first:
                    first[run] = (doc, a)
                elif first[run][0] != doc or a >= first[run][1] + len(run):
                    cut.update(held[a:b + 1])
        out.append((doc, "\n".join(line for i, line in enumerate(lines) if i not in cut)))
    return out


def test_repeated_runs_match_all_runs(spark):
    rng = random.Random(5)
    lines = ["a b c", "d e", "f", "g h i j k l", "", "  ", "m n", "é ü"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9)))) for i in range(25)]
    docs += [(100, None), (101, ""), (102, docs[0][1]), (103, "f\n" * 12), (104, "q r s\n" * 4)]
    frame = spark.createDataFrame([(i, t, "c", "f") for i, t in docs], SCHEMA)
    got = line_dedup.without_repeats(frame, min_words=6)
    assert got.columns == frame.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == plain_cut(docs, 6)


def test_repeated_rows_are_cut_alike(spark):
    passage = " ".join("abcdefgh")
    rows = [(1, passage), (2, "new\n" + passage), (2, "new\n" + passage), (None, "other")]
    got = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "other"), (1, passage), (2, "new"), (2, "new")]
