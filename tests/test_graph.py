"""Graph algorithms against brute-force references on small made-up graphs and on the test data."""

from __future__ import annotations

import itertools
import random

import numpy as np
from rainfold.operators import graph


def _random_pairs(n_nodes=40, n_edges=90, seed=3):
    rng = random.Random(seed)
    edges = set()
    while len(edges) < n_edges:
        a, b = rng.sample(range(n_nodes), 2)
        edges.add((f"n{a:02d}", f"n{b:02d}"))
    return sorted(edges)


def test_components_match_union_find(spark):
    directed = _random_pairs(60, 50)
    edges = spark.createDataFrame(directed, "src string, dst string")
    pairs = graph.undirected(edges)
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(70)], "node string")
    got = {r["node"]: r["label"] for r in graph.connected_components(nodes, pairs).collect()}
    parent = {f"n{i:02d}": f"n{i:02d}" for i in range(70)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in directed:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_pagerank_matches_power_iteration(spark):
    directed = _random_pairs(30, 70)
    edges = spark.createDataFrame(directed, "src string, dst string")
    got = {r["node"]: r["rank"] for r in graph.pagerank(edges).collect()}
    nodes = sorted({x for e in directed for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {a: [b for x, b in directed if x == a] for a in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[idx[a]] for a in nodes if not out[a])
        nxt += 0.85 * dangling / n
        for a in nodes:
            for b in out[a]:
                nxt[idx[b]] += 0.85 * r[idx[a]] / len(out[a])
        r = nxt
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-3 * r[idx[node]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_triangles_match_brute_force(spark):
    directed = _random_pairs(25, 80)
    pairs = graph.undirected(spark.createDataFrame(directed, "src string, dst string"))
    got = {r["node"]: r["triangles"] for r in graph.triangle_counts(pairs).collect()}
    und = {tuple(sorted(e)) for e in directed}
    nodes = sorted({x for e in und for x in e})
    expected = {n: 0 for n in nodes}
    for a, b, c in itertools.combinations(nodes, 3):
        if (a, b) in und and (a, c) in und and (b, c) in und:
            for x in (a, b, c):
                expected[x] += 1
    assert got == expected
    assert sum(got.values()) % 3 == 0
