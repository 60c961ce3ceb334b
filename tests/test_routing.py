"""Routing edges and the healed network compared with plain-Python models."""

import math
import os
from collections import Counter, defaultdict

import pytest

from spark_topology.jobs import graph, network
from spark_topology.operators import routing

from . import model


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _metres(a, b):
    """Great-circle distance through unit vectors, unlike the library's haversine."""
    place = lambda p: (math.cos(math.radians(p[1])) * math.cos(math.radians(p[0])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[0])), math.sin(math.radians(p[1])))
    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(place(a), place(b)) / 2))


def _edges(links):
    stops = defaultdict(list)
    for way_id, _, node_id, lon, lat in sorted(links):
        if not stops[way_id] or stops[way_id][-1][0] != node_id:
            stops[way_id].append((node_id, (lon, lat)))
    used = Counter(n for way in stops.values() for n, _ in way)
    edges = {}
    for way_id, way in stops.items():
        start, length, number = way[0][0], 0.0, 1
        for i in range(1, len(way)):
            length += _metres(way[i - 1][1], way[i][1])
            if used[way[i][0]] > 1 or i == len(way) - 1:
                edges[way_id, number] = (start, way[i][0], length)
                start, length, number = way[i][0], 0.0, number + 1
    return edges


def _same_edges(rows, want):
    got = {(r["way_id"], r["edge_no"]): (r["from_node"], r["to_node"], r["length_m"]) for r in rows}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(v[2] == pytest.approx(want[k][2], abs=1e-5, rel=1e-9) for k, v in got.items())


def test_edges_match_model(spark, folder):
    _same_edges(routing.routing_edges(network.build_way_nodes(spark, folder)).collect(), _edges(model.links(folder)))


def test_edges_of_loops_and_stays(spark):
    # A ring, a way that crosses itself, a way that never leaves its node, and a way that joins the ring.
    paths = {1: [1, 2, 3, 1], 2: [10, 11, 12, 11, 13], 3: [20, 20], 4: [30, 30, 2, 2, 31]}
    links = [(w, p, n, n / 10, n / 20) for w, path in paths.items() for p, n in enumerate(path, 1)]
    rows = routing.routing_edges(spark.createDataFrame(links, "way_id long, position int, node_id long, lon double, lat double")).collect()
    _same_edges(rows, _edges(links))
    assert {(r["way_id"], r["from_node"], r["to_node"]) for r in rows if r["way_id"] in (1, 3)} == {(1, 1, 2), (1, 2, 1)}


def test_edges_cover_both_way_tables(spark, small):
    ids = {r["way_id"] for r in graph.build_routing_edges(spark, small).select("way_id").distinct().collect()}
    assert ids & {r["way_id"] for r in model.read_rows(small, "ways")}
    assert ids & {r["way_id"] for r in model.read_rows(small, "class_ways")}


def test_healing_joins_exactly_the_near_misses(spark, folder):
    parent = {}

    def root(n):
        while parent.get(n, n) != n:
            n = parent[n]
        return n

    pairs = network.near_miss_endpoints(spark, folder).collect()
    for p in pairs:
        a, b = sorted((root(p["node_a"]), root(p["node_b"])))
        parent[b] = a
    want = {(w, p, n, root(n)) for w, p, n, _, _ in model.links(folder)}
    assert {tuple(r) for r in graph.heal_network(spark, folder).collect()} == want


def test_healing_chains_and_one_way_gaps(spark):
    # Ends in a row of cells join through a chain; both ends of one way alone do not.
    ends = [(1, 0, 100), (2, 1, 101), (3, 2, 102), (4, 3, 103), (5, 50, 150), (5, 51, 151)]
    rows = [(w, i, n, "u", 0.0, 0.0, x, 7, 1) for i, (w, x, n) in enumerate(ends, 1)]
    cells = spark.createDataFrame(rows, "way_id long, position int, node_id long, way_uuid string, lon double, lat double, x long, y long, layer int")
    got = {r["old_node_id"]: r["node_id"] for r in routing.healed_links(cells).collect()}
    assert got == {100: 100, 101: 100, 102: 100, 103: 100, 150: 150, 151: 151}
