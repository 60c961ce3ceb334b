"""A change file turns the old network's elements into the new one's, in a safe order."""

import os
import re
import xml.etree.ElementTree as ET

import pytest

from spark_topology.jobs import feed, stored
from spark_topology.operators import export
from spark_topology.plans.feed import refresh_topology
from spark_topology.plans.topology import build_topology
from spark_topology.sources import tables
from spark_topology.sources.store import TableStore


def _elements(nodes, rows, links):
    found = export.rendered_elements(export.Topology(nodes, rows.select("way_id", "tags"), links), stored.EXPORT_OPTIONS)
    return {(r["kind"], r["id"]): r["xml"] for r in found.collect()}


@pytest.mark.parametrize("name", ["odd"])
def test_changes_lead_from_old_to_new(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    base, points, changes = (tables.read_table(spark, folder, t) for t in ("ways", "points", "way_changes"))
    built = build_topology(base, points).topology
    state = _elements(built.nodes, built.ways, built.way_nodes)
    store = TableStore(spark, str(tmp_path / "full"))
    refresh_topology(spark, store, base, changes, points)
    want = _elements(store.read("nodes"), store.read("snapshot"), store.read("links"))

    rows = sorted(feed.write_osm_change(spark, folder, str(tmp_path / "out")).collect())
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    refs = {k: set(re.findall('<nd ref="(-?[0-9]+)"', x)) for k, x in state.items() if k[0] == "way"}
    uses = {}
    for ns in refs.values():
        for n in ns:
            uses[n] = uses.get(n, 0) + 1
    for r in rows:
        key = r["kind"], r["id"]
        assert (key in state) == (r["action"] != "create") and state.get(key) != r["xml"]
        if r["kind"] == "way":
            for n in refs.pop(key, ()):
                uses[n] -= 1
        if r["action"] == "delete":
            assert r["kind"] == "way" or not uses.get(str(r["id"]))
            del state[key]
            continue
        state[key] = r["xml"]
        if r["kind"] == "way":
            refs[key] = set(re.findall('<nd ref="(-?[0-9]+)"', r["xml"]))
            for n in refs[key]:
                assert ("node", int(n)) in state
                uses[n] = uses.get(n, 0) + 1
    assert state == want
    assert {r["action"] for r in rows} == {"create", "modify", "delete"}

    written = ET.parse(tmp_path / "out" / "changes.osc").getroot()
    assert [(b.tag, b[0].tag, int(b[0].get("id"))) for b in written] == [(r["action"], r["kind"], r["id"]) for r in rows]
