"""Rendered elements of the odd stored topology compared with a plain-Python renderer."""

import re
from decimal import ROUND_HALF_UP, Decimal

from spark_topology.jobs import stored

from . import model

META = 'user="topology" uid="1" visible="true" version="1" changeset="1" timestamp="2024-01-01T00:00:00Z"'
_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def escape(text):
    text = _FORBIDDEN.sub("", text).replace("&", "&amp;").replace('"', "").replace("<", "&lt;")
    return text.replace("\t", "&#9;").replace("\r", "&#13;").replace("\n", "&#10;")


def coordinate(v):
    d = Decimal(v).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    s = format(d, "f")
    s = s.rstrip("0").rstrip(".") if "." in s else s
    return "-" + s if v < 0 and not s.startswith("-") else s


def tag_lines(tags):
    kept = [(k, v) for k, v in tags.items() if v is not None and v != ""]
    kept.sort(key=lambda kv: (len(kv[0].encode()), kv[0].encode()))
    return [f'\t\t<tag k="{escape(k)}" v="{escape(v)}"/>' for k, v in kept]


def render_node(r):
    head = f'\t<node id="{r["node_id"]}" lat="{coordinate(r["lat"])}" lon="{coordinate(r["lon"])}" {META}'
    if r["tags"] is None:
        return head + "/>"
    return "\n".join([head + ">"] + tag_lines(model.parse_tags(r["tags"]) or {}) + ["\t</node>"])


def test_render_nodes_match(spark, odd):
    rows = model.read_rows(odd, "topo_nodes")
    counts = {}
    for r in rows:
        counts[r["node_id"]] = counts.get(r["node_id"], 0) + 1
    ok = [r for r in rows if counts[r["node_id"]] == 1 and r["lon"] is not None and r["lat"] is not None]
    want = {r["node_id"]: render_node(r) for r in ok}
    got = {r["node_id"]: r["xml"] for r in stored.render_nodes(spark, odd).collect()}
    assert got == want


def test_render_ways_match(spark, odd):
    nodes = model.read_rows(odd, "topo_nodes")
    ways = model.read_rows(odd, "topo_ways")
    links = {(r["way_id"], r["position"], r["node_id"]) for r in model.read_rows(odd, "topo_way_nodes")}
    n_count, w_count = {}, {}
    for r in nodes:
        n_count[r["node_id"]] = n_count.get(r["node_id"], 0) + 1
    for r in ways:
        w_count[r["way_id"]] = w_count.get(r["way_id"], 0) + 1
    good_nodes = {r["node_id"] for r in nodes if n_count[r["node_id"]] == 1 and r["lon"] is not None and r["lat"] is not None}
    good_ways = {r["way_id"]: r for r in ways if w_count[r["way_id"]] == 1}
    refs = {}
    for w, p, n in sorted(links):
        if w in good_ways and n in good_nodes:
            refs.setdefault(w, []).append(n)
    want = {}
    for w, ns in refs.items():
        lines = [f'\t<way id="{w}" {META}>'] + [f'\t\t<nd ref="{n}"/>' for n in ns]
        lines += tag_lines(model.parse_tags(good_ways[w]["tags"]) or {}) + ["\t</way>"]
        want[w] = "\n".join(lines)
    got = {r["way_id"]: r["xml"] for r in stored.render_ways(spark, odd).collect()}
    assert got == want


def test_stored_violations_match_model(spark, odd):
    nodes = model.read_rows(odd, "topo_nodes")
    ways = model.read_rows(odd, "topo_ways")
    links = model.read_rows(odd, "topo_way_nodes")
    want = set()
    n_ids = [r["node_id"] for r in nodes]
    w_ids = [r["way_id"] for r in ways]
    want |= {("topo_nodes", str(n), "duplicate_key") for n in set(n_ids) if n_ids.count(n) > 1}
    want |= {("topo_nodes", str(r["node_id"]), "null_coordinate") for r in nodes if r["lon"] is None or r["lat"] is None}
    want |= {("topo_ways", str(w), "duplicate_key") for w in set(w_ids) if w_ids.count(w) > 1}
    keys = [(r["way_id"], r["node_id"], r["position"]) for r in links]
    want |= {("topo_way_nodes", f"{w}/{n}/{p}", "duplicate_key") for (w, n, p) in set(keys) if keys.count((w, n, p)) > 1}
    want |= {("topo_way_nodes", f"{w}/{n}/{p}", "missing_node") for (w, n, p) in keys if n not in set(n_ids)}
    want |= {("topo_way_nodes", f"{w}/{n}/{p}", "missing_way") for (w, n, p) in keys if w not in set(w_ids)}
    linked = {w for w, _, _ in keys}
    want |= {("topo_ways", str(w), "no_links") for w in set(w_ids) if w not in linked}
    got = {tuple(r) for r in stored.load_stored_topology(spark, odd).collect()}
    assert got == want
