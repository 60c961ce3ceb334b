"""Tags of stored nodes and ways, and rankings of the built network, against plain models on the odd tables."""

from collections import Counter

from spark_topology.jobs import graph, network, stored

from . import model
from .test_components import plain as plain_components


def frozen(tags):
    return None if tags is None else frozenset(tags.items())


def distinct_rows(folder, name):
    return {tuple(r.items()) for r in model.read_rows(folder, name)}


def test_strip_null_tags(spark, odd):
    want = Counter()
    for row in map(dict, distinct_rows(odd, "topo_nodes")):
        tags = None if row["tags"] is None else {k: v for k, v in (model.parse_tags(row["tags"]) or {}).items() if v is not None}
        want[row["node_id"], row["lon"], row["lat"], frozen(tags)] += 1
    got = Counter((r.node_id, r.lon, r.lat, frozen(r.tags)) for r in stored.strip_null_tags(spark, odd).collect())
    assert got == want


def test_merge_tags(spark, odd):
    winners, want = model.point_winners(odd), Counter()
    for row in map(dict, distinct_rows(odd, "topo_nodes")):
        if row["node_id"] in winners:
            point = model.parse_tags(winners[row["node_id"]][1]) or {}
            want[row["node_id"], frozen((model.parse_tags(row["tags"]) or {}) | point)] += 1
    got = Counter((r.node_id, frozen(r.tags)) for r in stored.merge_tags(spark, odd).collect())
    assert want and got == want


def test_explode_tags_numbers_entries_in_written_order(spark, odd):
    want = Counter()
    for row in map(dict, distinct_rows(odd, "topo_ways")):
        kept = [(k, v) for k, v in (model.parse_tags(row["tags"]) or {}).items() if v]
        kept.sort(key=lambda e: (len(e[0].encode()), e[0].encode()))
        want.update((row["way_id"], i, k, v) for i, (k, v) in enumerate(kept, 1))
    assert want and Counter(map(tuple, stored.explode_tags(spark, odd).collect())) == want


def test_busiest_nodes(spark, odd):
    nodes = model.nodes(model.links(odd))
    top = sorted(nodes, key=lambda n: (-nodes[n][2], n))[:10]
    want = [(i, n, nodes[n][2], nodes[n][0], nodes[n][1]) for i, n in enumerate(top, 1)]
    got = network.busiest_nodes_top(spark, odd).select("rank", "node_id", "n_ways", "lon", "lat").collect()
    assert sorted(map(tuple, got)) == want


def test_component_sizes(spark, odd):
    ways, nodes_of, ways_of = {}, Counter(), {}
    for way_id, position, node_id, _, _ in sorted(model.links(odd)):
        ways.setdefault(way_id, []).append(node_id)
    component = plain_components(list(ways.items()))
    nodes_of.update(component.values())
    for way_id, nodes in ways.items():
        ways_of.setdefault(component[nodes[0]], set()).add(way_id)
    order = sorted(nodes_of, key=lambda c: (-nodes_of[c], c))
    want = [(i, c, nodes_of[c], len(ways_of[c])) for i, c in enumerate(order, 1)]
    got = graph.component_size_summary(spark, odd).select("rank", "component_id", "n_nodes", "n_ways").collect()
    assert sorted(map(tuple, got)) == want
