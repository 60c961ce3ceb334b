"""A plain-Python model of the network build, for comparing with the Spark jobs on small tables."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from spark_topology.functions import wkb

PRIME = 8005121
LAYER_KEY, START_KEY = "topo:layer", "topo:layer:start"
_LAYER = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def _reject(_):
    raise ValueError("not JSON")


def parse_tags(text):
    """Tag dict with value text, or None when text is not a JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        else:
            out[k] = str(v)
    return out


def layer_value(raw):
    if raw is None:
        return None
    m = _LAYER.match(raw)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def snap(v: float) -> int:
    d = Decimal(format(v, ".14e")).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP)
    return int(d * 1_000_000)


def node_id(lon, lat, layer):
    return (snap(lat) + PRIME * (snap(lon) + PRIME)) * layer


def read_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def links(folder):
    rows = {(r["way_id"], r["way_uuid"], r["geom"], r["tags"]) for r in read_rows(folder, "ways")}
    per_id = defaultdict(int)
    for r in rows:
        per_id[r[0]] += 1
    out = []
    for way_id, uuid, geom, text in rows:
        if per_id[way_id] > 1 or uuid is None or not geom:
            continue
        tags = parse_tags(text) or {}
        layer, start = tags.get(LAYER_KEY), tags.get(START_KEY)
        if any(v is not None and not layer_value(v) for v in (layer, start)):
            continue
        try:
            _, parts = wkb.decode(geom)
        except (wkb.InvalidGeometry, Exception):
            continue
        pos = 0
        for p in parts:
            for lon, lat in p:
                pos += 1
                lv = layer_value(layer) or 1
                if pos == 1:
                    lv = layer_value(start) or layer_value(layer) or 1
                out.append((way_id, pos, node_id(float(lon), float(lat), lv), float(lon), float(lat)))
    return out


def nodes(link_rows):
    best, ways = {}, defaultdict(set)
    for way_id, pos, nid, lon, lat in link_rows:
        key = (way_id, pos, lon, lat)
        if nid not in best or key < best[nid]:
            best[nid] = key
        ways[nid].add(way_id)
    return {nid: (k[2], k[3], len(ways[nid])) for nid, k in best.items()}


_POINT = re.compile(
    r"^\s*(?:SRID\s*=\s*[0-9]+\s*;\s*)?POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
    r"\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$",
    re.IGNORECASE,
)


def point_winners(folder):
    """Per layer-1 node id: (winning point_id, its tags text, number of points)."""
    cells = defaultdict(list)
    for r in {(r["point_id"], r["geom"], r["tags"]) for r in read_rows(folder, "points")}:
        m = _POINT.match(r[1]) if r[1] is not None else None
        if not m:
            continue
        lon, lat = float(m.group(1)), float(m.group(2))
        cells[node_id(lon, lat, 1)].append((lon, lat, r[2] is None, r[2] or "", r[0], r[2]))
    return {n: (min(v)[4], min(v)[5], len({p[4] for p in v})) for n, v in cells.items()}
