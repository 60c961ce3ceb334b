"""Crossings against a comparison of all pairs of segments."""

import random
from collections import Counter, defaultdict

import pytest

from spark_topology.jobs import network


def side(a, b, c):
    d = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (d > 0) - (d < 0)


def plain(rows):
    ways = defaultdict(list)
    for way_id, position, layer, x, y in sorted(rows):
        ways[way_id].append((position, layer, (x, y)))
    lines = [
        (w, l2, a, b) for w, links in ways.items() for (p, _, a), (q, l2, b) in zip(links, links[1:]) if q == p + 1 and a != b
    ]
    lines.sort(key=lambda s: min(s[2][0], s[3][0]))
    found = Counter()
    for i, (v, layer, a, b) in enumerate(lines):
        east = max(a[0], b[0])
        for w, other, c, d in lines[i + 1 :]:
            if c[0] > east and d[0] > east:  # so do all that follow
                break
            if v != w and layer == other and side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
                found[min(v, w), max(v, w), layer] += 1
    return sorted((*k, n) for k, n in found.items())


def test_tables(spark, odd):
    links = network._links(spark, odd).select("way_id", "position", "layer", "x", "y")
    assert sorted(map(tuple, network.unconnected_crossings(spark, odd).collect())) == plain([tuple(r) for r in links.collect()])


def plain_with_one(rows):
    ways = defaultdict(list)
    for way_id, _, _, x, y in rows:
        ways[way_id].append((x, y))
    a, b = ways.pop(-1)
    return sorted((-1, w, 1, 1) for w, (c, d) in ways.items() if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0)


def join_rows(plan, kind="Join", metric="numOutputRows"):
    """Rows that each join (or other kind of node) of an executed plan has made."""
    out, todo = [0], [plan]
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        metrics = node.metrics()
        if kind in name and metrics.contains(metric):
            out.append(metrics.apply(metric).value())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return out
