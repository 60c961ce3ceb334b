"""Network jobs compared with a plain-Python model on small tables, odd rows included."""

from collections import Counter, defaultdict

import pytest

from spark_topology.jobs import graph, network

from . import model


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    import os

    return os.path.join(data_dir, request.param)


def test_links_match_model(spark, folder):
    got = sorted(tuple(r) for r in network.build_way_nodes(spark, folder).select("way_id", "position", "node_id", "lon", "lat").collect())
    assert got == sorted(model.links(folder))


def test_nodes_match_model(spark, folder):
    want = model.nodes(model.links(folder))
    got = {r["node_id"]: (r["lon"], r["lat"], r["n_ways"]) for r in network.build_nodes(spark, folder).collect()}
    assert got == want


def test_junctions_closed_and_repeats(spark, folder):
    links = model.links(folder)
    by_node = defaultdict(list)
    by_way = defaultdict(list)
    for way_id, pos, nid, _, _ in links:
        by_node[nid].append(way_id)
        by_way[way_id].append((pos, nid))
    junctions = {n: (len(set(w)), len(w)) for n, w in by_node.items() if len(set(w)) >= 2}
    got = {r["node_id"]: (r["n_ways"], r["n_links"]) for r in network.junction_nodes(spark, folder).collect()}
    assert got == junctions
    closed = {w: len(v) for w, v in by_way.items() if len(v) >= 2 and min(v)[1] == max(v)[1]}
    assert {r["way_id"]: r["n_links"] for r in network.closed_ways(spark, folder).collect()} == closed
    repeats = set()
    for w, v in by_way.items():
        v.sort()
        repeats |= {(w, b[0], b[1]) for a, b in zip(v, v[1:]) if a[1] == b[1]}
    assert {tuple(r) for r in network.repeated_vertices(spark, folder).collect()} == repeats
    hist = Counter(len(set(w)) for w in by_node.values())
    assert {r["degree"]: r["n_nodes"] for r in network.node_degree_histogram(spark, folder).collect()} == dict(hist)


def _adjacency(links):
    by_way = defaultdict(list)
    for way_id, pos, nid, _, _ in links:
        by_way[way_id].append((pos, nid))
    adj = defaultdict(set)
    for v in by_way.values():
        v.sort()
        for (_, a), (_, b) in zip(v, v[1:]):
            if a != b:
                adj[a].add(b)
                adj[b].add(a)
    return adj, {n for _, _, n, _, _ in links}


def test_components_match_search(spark, folder):
    adj, all_nodes = _adjacency(model.links(folder))
    want, seen = {}, set()
    for start in sorted(all_nodes):
        if start in seen:
            continue
        comp, stack = [], [start]
        seen.add(start)
        while stack:
            n = stack.pop()
            comp.append(n)
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        low = min(comp)
        want.update({n: low for n in comp})
    got = {r["node_id"]: r["component_id"] for r in graph.connected_components(spark, folder).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark, folder):
    adj, all_nodes = _adjacency(model.links(folder))
    source = graph.junction_node_id(spark)
    want = {}
    if source in all_nodes:
        want, frontier = {source: 0}, [source]
        while frontier:
            nxt = []
            for n in frontier:
                for m in adj[n]:
                    if m not in want:
                        want[m] = want[n] + 1
                        nxt.append(m)
            frontier = nxt
    got = {r["node_id"]: r["hops"] for r in graph.hop_distance_from_node(spark, folder).collect()}
    assert got == want


def test_near_miss_endpoints_match_brute_force(spark, folder):
    by_way = defaultdict(list)
    for way_id, pos, nid, lon, lat in model.links(folder):
        by_way[way_id].append((pos, nid, lon, lat))
    ends = set()
    for w, v in by_way.items():
        v.sort()
        for pos, nid, lon, lat in (v[0], v[-1]):
            x, y = model.snap(lon), model.snap(lat)
            layer = nid // (y + model.PRIME * (x + model.PRIME))
            ends.add((w, nid, x, y, layer))
    ends = sorted(ends)
    want = set()
    for i, a in enumerate(ends):
        for b in ends[i + 1 :]:
            if a[0] != b[0] and a[4] == b[4] and a[1] != b[1] and abs(a[2] - b[2]) <= 1 and abs(a[3] - b[3]) <= 1:
                lo, hi = (a, b) if a[1] < b[1] else (b, a)
                want.add((lo[1], lo[0], hi[1], hi[0]))
    got = {tuple(r) for r in network.near_miss_endpoints(spark, folder).collect()}
    assert got == want


def test_dead_ends_and_layers_match_brute_force(spark, folder):
    links = model.links(folder)
    by_way, ways_at = defaultdict(list), defaultdict(set)
    layers = defaultdict(lambda: [set(), 0, set()])
    for way_id, pos, nid, lon, lat in links:
        by_way[way_id].append((pos, nid))
        ways_at[nid].add(way_id)
        x, y = model.snap(lon), model.snap(lat)
        layer = nid // (y + model.PRIME * (x + model.PRIME))
        entry = layers[layer]
        entry[0].add(way_id)
        entry[1] += 1
        entry[2].add(nid)
    want = set()
    for w, v in by_way.items():
        v.sort()
        first, last = v[0][1], v[-1][1]
        if len(v) >= 2 and first != last:
            want |= {(n, w) for n in (first, last) if ways_at[n] == {w}}
    assert {tuple(r) for r in network.dead_end_nodes(spark, folder).collect()} == want
    got = {r["layer"]: (r["n_ways"], r["n_links"], r["n_nodes"]) for r in network.layer_summary(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1], len(v[2])) for k, v in layers.items()}
