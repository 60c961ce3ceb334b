"""Point matching compared with a plain-Python model on odd and small tables."""

import os

import pytest

from spark_topology.jobs import network

from . import model


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_attach_point_tags_matches_model(spark, folder):
    node_ids = set(model.nodes(model.links(folder)))
    want = {}
    for n, (pid, text, k) in model.point_winners(folder).items():
        if n in node_ids:
            want[n] = (pid, k, tuple(sorted((model.parse_tags(text) or {}).items())))
    got = {
        r["node_id"]: (r["point_id"], r["n_points"], tuple(sorted(r["tags"].items())))
        for r in network.attach_point_tags(spark, folder).collect()
    }
    assert got == want


def test_node_tags_of_built_topology(spark, folder):
    winners = model.point_winners(folder)
    got = {r["node_id"]: r["tags"] for r in network.build_topology_nodes(spark, folder).collect()}
    assert set(got) == set(model.nodes(model.links(folder)))
    for n, tags in got.items():
        if n in winners:
            assert dict(tags) == (model.parse_tags(winners[n][1]) or {})
        else:
            assert tags is None


def test_dropped_features_match_model(spark, folder):
    rows = {(r["way_id"], r["way_uuid"], r["geom"], r["tags"]) for r in model.read_rows(folder, "ways")}
    per_id = {}
    for r in rows:
        per_id[r[0]] = per_id.get(r[0], 0) + 1
    linked = {w for w, *_ in model.links(folder)}
    rank = {}
    for way_id, uuid, geom, text in rows:
        tags = model.parse_tags(text) or {}
        bad_layer = any(v is not None and not model.layer_value(v) for v in (tags.get(model.LAYER_KEY), tags.get(model.START_KEY)))
        try:
            n = sum(len(p) for p in model.wkb.decode(geom)[1]) if geom else 0
        except Exception:
            n = 0
        r = 1 if (per_id[way_id] > 1 or bad_layer) else 2 if uuid is None else 3 if n == 0 else 9
        rank[way_id] = min(rank.get(way_id, 9), r)
    names = {1: "set_aside", 2: "no_uuid", 3: "no_vertices"}
    want = {("way", w): names[r] for w, r in rank.items() if w not in linked and r in names}
    node_ids = set(model.nodes(model.links(folder)))
    winners = model.point_winners(folder)
    cell = {}
    for pid, geom, _ in {(r["point_id"], r["geom"], r["tags"]) for r in model.read_rows(folder, "points")}:
        m = model._POINT.match(geom) if geom is not None else None
        cell[pid] = model.node_id(float(m.group(1)), float(m.group(2)), 1) if m else None
    for pid, n in cell.items():
        if n is None:
            want[("point", pid)] = "no_geometry"
        elif n not in node_ids:
            want[("point", pid)] = "no_node"
        elif winners[n][0] != pid:
            want[("point", pid)] = "outvoted"
    got = {(r["kind"], r["id"]): r["reason"] for r in network.dropped_features(spark, folder).collect()}
    assert got == want
