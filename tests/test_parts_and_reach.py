"""Ways cut into their parts, and the nearest stop along the ways, against plain models."""

import heapq
import math
import os
from collections import defaultdict

import pytest

from spark_topology.functions import wkb
from spark_topology.jobs import graph
from spark_topology.operators import parts, reach

from . import model


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_part_becomes_a_way(spark, folder):
    rows = model.read_rows(folder, "ways")
    geometries = {r["way_id"]: r["geom"] for r in rows}
    want, at = {}, 0
    for way_id, position, node, *_ in sorted(model.links(folder)):
        if position == 1:
            places = [(n, i) for n, part in enumerate(wkb.decode(geometries[way_id])[1], 1) for i in range(1, len(part) + 1)]
        part, at = places[position - 1]
        want[way_id, position] = (node, part, at)
    got = graph.split_multipart_ways(spark, folder).collect()
    assert {(r.way_id, r.position): (r.node_id, r.part, r.part_position) for r in got} == want
    assert len(got) == len(want)
    made, lowest = defaultdict(set), {}
    for r in got:
        made[r.new_way_id].add((r.way_id, r.part))
        lowest[r.way_id] = min(r.part, lowest.get(r.way_id, r.part))
    assert all(len(v) == 1 for v in made.values())
    for new, [(way_id, part)] in made.items():
        assert new == way_id if part == lowest[way_id] else new not in geometries
    assert len(made) > len(lowest)


def test_new_ids_go_below_the_lowest_where_none_are_left_above(spark):
    links = spark.createDataFrame([(5, p, 2 * p + i) for p in (1, 2, 3, 4) for i in (0, 1)], "way_id long, part int, position int")
    ways = spark.createDataFrame([(5,), (2**63 - 2,), (-7,)], "way_id long")
    got = {r.part: r.new_way_id for r in parts.numbered_parts(links, ways).collect()}
    assert got == {1: 5, 2: 2**63 - 1, 3: -8, 4: -9}
    assert parts.numbered_parts(links.limit(0), ways.limit(0)).isEmpty()


def metres(a, b):
    (x, y), (u, v) = a, b
    h = math.sin(math.radians(v - y) / 2) ** 2 + math.cos(math.radians(y)) * math.cos(math.radians(v)) * math.sin(math.radians(u - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def distances(links, places, stops):
    """Shortest distances from each stop, as ``{node: {stop: metres}}``."""
    near, ways = defaultdict(dict), defaultdict(list)
    for way_id, position, node, *_ in sorted(links):
        ways[way_id].append(node)
    for line in ways.values():
        for a, b in zip(line, line[1:]):
            near[a][b] = near[b][a] = metres(places[a], places[b])
    found = defaultdict(dict)
    for stop in stops:
        queue = [(0.0, stop)]
        while queue:
            d, node = heapq.heappop(queue)
            if stop not in found[node]:
                found[node][stop] = d
                for other, step in near[node].items():
                    heapq.heappush(queue, (d + step, other))
    return {n: d for n, d in found.items() if d}


def check(got, want):
    assert {r[0] for r in got} == set(want) and len(got) == len(want)
    for node, stop, distance in got:
        least = min(want[node].values())
        assert distance == pytest.approx(least, abs=1e-4)
        assert want[node][stop] <= least + 1e-3


def test_nearest_stop_matches_search_from_each(spark, folder):
    links = model.links(folder)
    nodes = model.nodes(links)
    tags = {n: model.parse_tags(text) or {} for n, (_, text, _) in model.point_winners(folder).items() if n in nodes}
    stops = [n for n, t in tags.items() if t.get("highway") == "bus_stop"]
    want = distances(links, {n: v[:2] for n, v in nodes.items()}, stops)
    check([tuple(r) for r in graph.service_areas(spark, folder).collect()], want)


def test_stops_between_junctions_on_loops_and_apart(spark):
    lines = {1: [1, 2, 3, 4, 5, 6], 2: [6, 7, 8, 1], 3: [20, 21, 22], 4: [30, 31], 5: [3, 3, 9, 3], 6: [40]}
    places = {n: (n * 0.01 % 0.07, n * 0.003) for line in lines.values() for n in line}
    links = [(w, i, n) for w, line in lines.items() for i, n in enumerate(line, 1)]
    stops = [4, 21, 40]
    frames = (
        spark.createDataFrame(links, "way_id long, position int, node_id long"),
        spark.createDataFrame([(n, *p) for n, p in places.items()], "node_id long, lon double, lat double"),
        spark.createDataFrame([(s,) for s in stops], "node_id long"),
    )
    check([tuple(r) for r in reach.nearest_along_ways(*frames).collect()], distances(links, places, stops))
    assert reach.nearest_along_ways(*frames[:2], frames[2].limit(0)).isEmpty()
