"""Similarity, components and learners against brute force and held-out data."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F
from consultflow.operators.graph import connected_components
from consultflow.sources import collections as load


def shingle_set(text):
    words = text.split(" ")
    if len(words) < 3:
        return {text}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 200)] + [(None, 7), (300, 301)]
    labels = [(i, i) for i in [*range(1, 201), 300, 301, 400]]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame(chain, "src long, dst long"), spark.createDataFrame(labels, "node long, label long")
    ).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 300: 300, 301: 300, 400: 400}


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("hub", "x1"), ("hub", "x2"), ("hub", "x3")]
    labels = [(n, n) for n in "abcdef"] + [("hub", None), ("x1", "x1"), ("x2", "x2"), ("x3", "x3"), ("g", "g")]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame(labels, "node string, label string")
    ).collect()}
    parent = {n: n for n, _ in labels}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n, label in labels:
        groups.setdefault(find(n), []).append(label)
    expected = {n: min((x for x in groups[find(n)] if x is not None), default=None) for n, _ in labels}
    assert got == expected


def test_linked_components_are_closed_under_shared_links(spark, medium_dir):
    from consultflow import runs

    result = {r.consultationId: (r.component, r.size) for r in runs.linked_consultation_components(spark, medium_dir).collect()}
    cores = load.cores(spark, medium_dir)
    links = cores.select("name", F.explode("links.parentId").alias("p")).filter("p is not null").collect()
    by_parent = {}
    for r in links:
        by_parent.setdefault(r.p, set()).add(r.name)
    for names in by_parent.values():
        if len(names) > 1:
            assert len({result[n][0] for n in names}) == 1
    for name, (component, size) in result.items():
        assert component <= name and size >= 2


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
