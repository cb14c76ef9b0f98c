"""Communities, core numbers and closeness against direct computation on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bibrank.operators import graph_algos


def random_links(seed: int, n: int, m: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    # Half of the links lie among the first nodes, so that the cores differ; the last nodes have none.
    ends = [(rng.randrange(n // 4 if i % 2 else n - 5), rng.randrange(n // 4 if i % 2 else n - 5)) for i in range(m)]
    return {(max(e), min(e)) for e in ends if e[0] != e[1]}


def neighbours(links) -> dict[int, set[int]]:
    near = defaultdict(set)
    for u, v in links:
        near[u].add(v)
        near[v].add(u)
    return near


def peeled(links, n: int) -> dict[int, int]:
    """Core numbers by taking away the node of fewest neighbours again and again."""
    near, cores, k = neighbours(links), {}, 0
    left = set(range(n))
    while left:
        node = min(left, key=lambda v: len(near[v]))
        k = max(k, len(near[node]))
        cores[node] = k
        left.remove(node)
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def exact_closeness(near, start: int) -> float:
    seen, ring, distance, total = {start}, {start}, 0, 0.0
    while ring:
        distance += 1
        ring = {v for u in ring for v in near[u]} - seen
        seen |= ring
        total += len(ring) / distance
    return total


@pytest.fixture(scope="module")
def graph(spark):
    links = random_links(1, 300, 700)
    return links, spark.range(300).withColumnRenamed("id", "node"), spark.createDataFrame(sorted(links), "u long, v long")


def test_triangles_equal_direct_counting_and_lists_are_compared_once(graph, monkeypatch):
    links, nodes, table = graph
    plans = []
    monkeypatch.setattr(graph_algos, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    near = neighbours(links)
    want = {v: (len(near[v]), sum(b in near[a] for a in near[v] for b in near[v] if a < b)) for v in range(300)}
    assert {r.node: (r.neighbors, r.triangles) for r in graph_algos.triangle_counts(nodes, table).collect()} == want
    assert plans[-1].count("Generate posexplode(ahead") == 1
