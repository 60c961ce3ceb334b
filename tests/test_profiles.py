"""Tag profiles compared with a plain-Python model on the odd tables."""

from collections import defaultdict

from spark_topology.jobs import network

from . import model


def test_tag_key_profile_matches_model(spark, odd):
    ways = defaultdict(set)
    nulls, empties = defaultdict(set), defaultdict(set)
    for r in {(r["way_id"], r["way_uuid"], r["geom"], r["tags"]) for r in model.read_rows(odd, "ways")}:
        for k, v in (model.parse_tags(r[3]) or {}).items():
            ways[k].add(r[0])
            if v is None:
                nulls[k].add(r[0])
            elif v == "":
                empties[k].add(r[0])
    want = {k: (len(w), len(nulls[k]), len(empties[k])) for k, w in ways.items()}
    got = {r["tag_key"]: (r["n_ways"], r["n_null"], r["n_empty"]) for r in network.tag_key_profile(spark, odd).collect()}
    assert got == want


def test_way_class_counts_match_model(spark, odd):
    classes = defaultdict(set)
    for r in {(r["way_id"], r["way_uuid"], r["geom"], r["tags"]) for r in model.read_rows(odd, "ways")}:
        tags = model.parse_tags(r[3]) or {}
        cls = next((f"{k}={tags[k]}" for k in network.CLASS_KEYS if tags.get(k) is not None), "untagged")
        classes[cls].add(r[0])
    got = {r["way_class"]: r["n_ways"] for r in network.way_class_summary(spark, odd).collect()}
    assert got == {k: len(v) for k, v in classes.items()}


def test_layer_tags_match_model(spark, odd):
    rows = {(r["way_id"], r["tags"]) for r in model.read_rows(odd, "ways")}
    want_int, want_bad = set(), set()
    for way_id, text in rows:
        tags = model.parse_tags(text) or {}
        raw = tags.get(model.LAYER_KEY)
        if raw is not None:
            v = model.layer_value(raw)
            want_int.add((way_id, raw, v, v is not None and v != 0))
        for key in (model.LAYER_KEY, model.START_KEY):
            raw = tags.get(key)
            if raw is not None and not model.layer_value(raw):
                want_bad.add((way_id, key, raw))
    got_int = {tuple(r) for r in network.extract_int_tag(spark, odd).collect()}
    assert got_int == want_int
    assert {tuple(r) for r in network.invalid_layer_ways(spark, odd).collect()} == want_bad
