"""Tiles of the stored network: every written file stands alone."""

import math
import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from pathlib import Path

import pytest

from spark_topology.jobs import stored
from spark_topology.operators import export
from spark_topology.plans.topology import read_topology
from spark_topology.sources.store import TableStore


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_tiles_match_the_whole_document(spark, data_dir, tmp_path, name):
    topology = read_topology(spark, os.path.join(data_dir, name))
    store = TableStore(spark, str(tmp_path / "tiles"))
    stored.write_tiles(topology, store)
    stored.write_tiles(topology, store)  # a second run replaces the first

    nodes, ways = {}, {}
    for r in export.assemble_document(topology, stored.EXPORT_OPTIONS).collect():
        {1: nodes, 2: ways}.get(r["section"], {})[r["id"]] = r["xml"]
    place = {r["node_id"]: (math.floor(r["lon"]), math.floor(r["lat"])) for r in export.renderable_nodes(topology).collect()}
    refs = {w: [int(n) for n in re.findall('<nd ref="(-?[0-9]+)"', xml)] for w, xml in ways.items()}
    tile_ways, tile_nodes = defaultdict(set), defaultdict(set)
    for n, tile in place.items():
        tile_nodes[tile].add(n)
    for w, ns in refs.items():
        for tile in {place[n] for n in ns}:
            tile_ways[tile].add(w)
            tile_nodes[tile].update(ns)

    files = {}
    for path in Path(store.path("documents")).rglob("part-*"):
        tile = tuple(int(part.split("=")[1]) for part in path.parts[-3:-1])
        assert tile not in files
        files[tile] = path.read_bytes().decode()
    assert files.keys() == tile_nodes.keys()
    for (lon, lat), text in files.items():
        tile = lon, lat
        head = f'<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6" generator="{stored.EXPORT_OPTIONS.generator}">'
        bounds = f'\t<bounds minlat="{lat}" minlon="{lon}" maxlat="{lat + 1}" maxlon="{lon + 1}"/>'
        body = [nodes[n] for n in sorted(tile_nodes[tile])] + [ways[w] for w in sorted(tile_ways[tile])]
        assert text == "\n".join([head, bounds, *body, "</osm>", ""])
        ET.fromstring(text.encode())
