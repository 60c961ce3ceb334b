"""Connected components against union-find on many small made graphs."""

import random

from spark_topology.operators import graph
from spark_topology.operators.graph import connected_components


def plain(ways):
    parent = {n: n for _, nodes in ways for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for _, nodes in ways:
        for a, b in zip(nodes, nodes[1:]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {n: top(n) for n in parent}


def test_components_of_paths_and_random_graphs(spark):
    rng = random.Random(1)
    graphs = [[(1, [1, 2]), (2, [2, 3]), (3, [3, 4]), (4, [4, 0])]]
    for _ in range(300):
        size = rng.randrange(2, 12)
        graphs.append([(w, [rng.randrange(size) for _ in range(rng.choice([1, 2, 2, 3]))]) for w in range(rng.randrange(1, size + 2))])
    # The graphs lie side by side in one table, on nodes of their own.
    ways = [(1000 * g + w, [100 * g + n for n in nodes]) for g, made in enumerate(graphs) for w, nodes in made]
    links = spark.createDataFrame([(w, n, i + 1) for w, nodes in ways for i, n in enumerate(nodes)], "way_id long, node_id long, position int")
    rows = connected_components(links).collect()
    assert len(rows) == len({r.node_id for r in rows})
    assert {r.node_id: r.component_id for r in rows} == plain(ways)


def test_ways_stand_for_their_nodes(spark, monkeypatch):
    """Two long ways with one common node: a single edge is followed, not one for each node."""
    followed = []
    search = graph.smallest_reachable
    monkeypatch.setattr(graph, "smallest_reachable", lambda edges: followed.append(edges.count()) or search(edges))
    ways = [(1, list(range(100, 200))), (2, [150, *range(300, 400)])]
    links = spark.createDataFrame([(w, n, i + 1) for w, nodes in ways for i, n in enumerate(nodes)], "way_id long, node_id long, position int")
    assert {r.node_id: r.component_id for r in connected_components(links).collect()} == plain(ways)
    assert followed == [1]


def test_edges_to_crowded_nodes(spark):
    rng = random.Random(2)
    pairs = {(max(a, b), min(a, b)) for a, b in ((rng.randrange(120), rng.randrange(120)) for _ in range(90)) if a != b}
    pairs |= {(n, 7) for n in range(100, 120)}
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    tops = plain(list(enumerate(pairs)))
    found = graph.smallest_reachable(edges, crowded=3).collect()
    assert sorted(map(tuple, found)) == sorted((n, top) for n, top in tops.items() if n != top)
