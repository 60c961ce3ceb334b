"""Edit-feed jobs: SQL oracles, snapshot merge, streaming state and incremental refresh."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from spark_topology.jobs import feed, network, oracles, stored, streams
from spark_topology.operators import changes as ch
from spark_topology.operators import nodes
from spark_topology.operators import points as pts
from spark_topology.sources import tables

JOBS = {
    "changeset_summary": feed.changeset_summary,
    "late_change_report": feed.late_change_report,
    "version_gap_report": feed.version_gap_report,
    "duplicate_way_uuids": network.duplicate_way_uuids,
    "split_renderable": stored.split_renderable,
    "compute_bounds": stored.compute_bounds,
    "resolve_way_nodes": stored.resolve_way_nodes,
    "count_elements": stored.count_elements,
    "slice_elements": stored.slice_elements,
    "order_elements": stored.order_elements,
    "stream_way_changes": streams.stream_way_changes,
}


def _norm(row):
    return tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in tuple(row))


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_equals_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ways", "way_changes", "topo_nodes", "topo_ways", "topo_way_nodes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(map(_norm, con.execute(oracles.ORACLES[name]).fetchall()), key=repr)
    got = sorted(map(_norm, JOBS[name](spark, folder).collect()), key=repr)
    assert got == want


def _python_winners(rows):
    best = {}
    for r in {r["change_id"]: r for r in rows}.values():
        key = (r["version"], r["changed_at"], r["change_id"])
        if r["way_id"] not in best or key > best[r["way_id"]][0]:
            best[r["way_id"]] = (key, r)
    return {w: v[1] for w, v in best.items()}


def test_stream_state_equals_batch_winners(spark, odd):
    rows = [r.asDict() for r in tables.read_table(spark, odd, "way_changes").collect()]
    want = {w: (r["change_id"], r["version"], r["action"].lower()) for w, r in _python_winners(rows).items()}
    got = {r["way_id"]: (r["change_id"], r["version"], r["action"]) for r in streams.stream_way_changes(spark, odd).collect()}
    assert got == want


def test_snapshot_applies_winners_and_deletes(spark, odd):
    rows = [r.asDict() for r in tables.read_table(spark, odd, "way_changes").collect()]
    winners = _python_winners(rows)
    snap = feed.apply_way_changes(spark, odd)
    changed = {r["way_id"]: r for r in snap.filter("from_change").collect()}
    live = {w for w, r in winners.items() if r["action"].lower() != "delete"}
    assert set(changed) == live
    for w in live:
        assert changed[w]["version"] == winners[w]["version"]
        assert changed[w]["n_vertices"] == (len(winners[w]["geom"]) if winners[w]["geom"] is not None else 0)
    untouched = snap.filter(~F.col("from_change")).select("way_id").distinct().collect()
    assert not ({r["way_id"] for r in untouched} & set(winners))


def test_incremental_refresh_equals_full_rebuild(spark, odd):
    got = feed.refresh_topology_incremental(spark, odd)
    ways = tables.read_table(spark, odd, "ways")
    points = tables.read_table(spark, odd, "points")
    merged = ch.snapshot_rows(ways, ch.winning_changes(ch.distinct_changes(tables.read_table(spark, odd, "way_changes"))))
    full_links = ch.snapshot_links(merged)
    full = nodes.attach_point_tags(
        nodes.build_nodes(full_links).drop("n_ways"), nodes.winning_points(pts.keyed_points(points))
    )
    key = lambda r: (r["node_id"], r["lon"], r["lat"], tuple(sorted((r["tags"] or {}).items())) if r["tags"] is not None else None)
    assert sorted(map(key, got.collect())) == sorted(map(key, full.select("node_id", "lon", "lat", "tags").collect()))
