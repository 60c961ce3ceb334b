"""Work that must not be repeated as tables grow: reading and decoding ways, and moving distances that stand."""

import os

from spark_topology.jobs import network
from spark_topology.operators import graph
from spark_topology.operators.export import Topology, renderable_nodes
from spark_topology.operators.nearest import nearest_nodes
from spark_topology.plans import feed, topology
from spark_topology.sources import tables
from spark_topology.sources.store import TableStore


def _counted(spark, ways):
    """The same rows, and a counter of how often they are read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return ways.mapInArrow(count, ways.schema), read


def test_named_tables_read_each_way_once(spark, small, tmp_path):
    ways, read = _counted(spark, tables.read_table(spark, small, "ways"))
    ways.createOrReplaceTempView("counted_ways")
    tables.read_table(spark, small, "points").createOrReplaceTempView("counted_points")
    names = {"source_ways": "counted_ways", "source_points": "counted_points"}
    names |= {name: f"counted_{name}_out" for name in ("nodes", "ways", "links")}
    topology.build_from_names(spark, names, TableStore(spark, str(tmp_path)))
    assert read.value == tables.read_table(spark, small, "ways").count()


def test_first_network_of_a_feed_reads_each_way_twice(spark, small, tmp_path):
    """Once to keep the rows themselves, once for the links."""
    ways, read = _counted(spark, tables.read_table(spark, small, "ways"))
    changes, points = (tables.read_table(spark, small, name) for name in ("way_changes", "points"))
    feed.refresh_topology(spark, TableStore(spark, str(tmp_path)), ways, changes, points)
    assert read.value == 2 * tables.read_table(spark, small, "ways").count()


def test_refresh_meets_stored_links_and_changed_ways_once(spark, small, tmp_path, monkeypatch):
    """Links that stay and links that go are told apart in one pass; of the ways, only changed ones are decoded again."""
    decoded = []
    links_of = feed.ch.snapshot_links
    monkeypatch.setattr(feed.ch, "snapshot_links", lambda rows, config: (decoded.append(rows), links_of(rows, config))[1])
    ways, changes, points = (tables.read_table(spark, small, name) for name in ("ways", "way_changes", "points"))
    store = TableStore(spark, str(tmp_path))
    feed.refresh_topology(spark, store, ways, changes, points)
    assert os.path.dirname(store.path("links")) == os.path.dirname(store.path("replaced_links")) != os.path.dirname(store.path("nodes"))
    changed = store.read("changed_ways")
    assert store.read("replaced_links").join(changed, "way_id", "left_anti").isEmpty()
    kept = store.read("links").join(changed, "way_id", "left_semi")
    assert kept.exceptAll(store.read("fresh_links")).isEmpty() and kept.count() == store.read("fresh_links").count()
    assert "from_change" in decoded[0]._jdf.queryExecution().optimizedPlan().toString().split("Join")[1].split("Relation")[0]


def test_class_features_are_stored(spark, small):
    """Training passes over the features many times, so no pass may decode ways again."""
    for table in network._class_inputs(spark, small):
        assert len(table.inputFiles()) > 0 and "class_ways" not in "".join(table.inputFiles())


def test_shortest_distances(spark):
    rows = [(k, k + 1, 1) for k in range(6)] + [(0, 5, 9), (0, 4, 2), (20, 21, 1)]
    edges = spark.createDataFrame(rows + [(b, a, n) for a, b, n in rows], "a long, b long, length int")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    found = graph.shortest_distances(edges, spark.createDataFrame([(0,), (50,)], "node_id long"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 2, 0), (5, 3, 0), (6, 4, 0), (50, 0, 50)]
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_renderable_nodes_are_shuffled_once(spark):
    nodes = spark.createDataFrame(
        [(1, 1.0, 2.0, None), (2, 1.0, 2.0, "{}"), (2, 1.0, 2.0, "{}"), (3, None, 2.0, None), (None, 1.0, 1.0, None)],
        "node_id long, lon double, lat double, tags string",
    )
    kept = renderable_nodes(Topology(nodes, nodes, nodes))
    assert [tuple(r) for r in kept.collect()] == [(1, 1.0, 2.0, None)]
    assert kept._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_distances_to_nodes_are_worked_out_once(spark):
    """Points meet nodes in one join; the nearest is picked from its rows, not joined to them again."""
    places = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 3.0)], "node_id long, lon double, lat double")
    found = nearest_nodes(places.withColumnRenamed("node_id", "point_id"), places)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0.0), (2, 2, 0.0)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
