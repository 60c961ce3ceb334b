"""Critical ways against taking away each way in turn, on many small made graphs."""

import random

import pytest

from spark_topology.operators.cuts import _incidence, _shortened, critical_ways

LINKS = "way_id long, node_id long, position int"


def groups(ways):
    """Label of each node after joining the nodes of every way."""
    label = {}
    for nodes in ways.values():
        joined = set(nodes) | {n for n in label if label[n] in {label.get(m) for m in nodes if m in label}}
        label.update(dict.fromkeys(joined, min(joined)))
    return label


def plain(ways):
    ways = {w: set(nodes) for w, nodes in ways.items()}
    n_ways = {}
    for nodes in ways.values():
        for n in nodes:
            n_ways[n] = n_ways.get(n, 0) + 1
    before, found = groups(ways), set()
    for w in ways:
        after = groups({v: nodes for v, nodes in ways.items() if v != w})
        shared = [n for n in after if n_ways[n] > 1]
        if any(before[a] == before[b] and after[a] != after[b] for a in shared for b in shared):
            found.add(w)
    return found


def made_graphs():
    rng = random.Random(5)
    yield {w: [w, w + 1] for w in range(40)}  # a chain
    yield {w: [w, (w + 1) % 30] for w in range(30)}  # a ring
    yield {w: [0, w + 1] for w in range(30)} | {30 + w: [w + 1, w + 40] for w in range(10)}  # a busy junction
    for _ in range(400):
        size = rng.randrange(2, 14)
        yield {w: [rng.randrange(size) for _ in range(rng.choice([1, 2, 2, 3, 4]))] for w in range(rng.randrange(1, size + 4))}


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_critical_ways_of_many_graphs(spark, crowded):
    want, rows = set(), []
    # The graphs lie side by side in one table, on ways and nodes of their own.
    for g, ways in enumerate(made_graphs()):
        want |= {1000 * g + w for w in plain(ways)}
        rows += [(1000 * g + w, 1000 * g + n, i) for w, nodes in ways.items() for i, n in enumerate(nodes)]
    got = [r.way_id for r in critical_ways(spark.createDataFrame(rows, LINKS), crowded).collect()]
    assert len(got) == len(set(got)) and len(want) > 100
    assert set(got) == want


def test_no_links(spark):
    assert critical_ways(spark.createDataFrame([], LINKS)).collect() == []


def test_ways_of_two_nodes_are_edges(spark):
    """A ring of five ways, two of them side by side, and a way of three nodes."""
    ways = {0: [0, 1], 1: [1, 2], 2: [2, 3], 3: [3, 0], 4: [3, 0], 5: [0, 1, 2]}
    links = spark.createDataFrame([(w, n, i) for w, nodes in ways.items() for i, n in enumerate(nodes)], LINKS)
    edges = [(r.a.kind, r.b.id, r.way_id) for r in _shortened(_incidence(links, 10_000)).collect()]
    assert sorted(edges, key=str) == sorted([("node", 1, 0), ("node", 2, 1), ("node", 3, 2), ("node", 3, None), *[("way", n, None) for n in range(3)]], key=str)
