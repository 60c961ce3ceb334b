"""Streaming jobs: results equal batch computations, also across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_topology.jobs import network, streams
from spark_topology.sources import tables
from spark_topology.streaming import feed as feedstream


def test_edit_activity_equals_batch_counts(spark, odd):
    changes = tables.read_table(spark, odd, "way_changes").dropDuplicates(["change_id"])
    want = {
        (r["w"], r["user_id"]): (r["n_changes"], r["n_ways"])
        for r in changes.groupBy(F.date_trunc("hour", "changed_at").alias("w"), "user_id")
        .agg(F.countDistinct("change_id").alias("n_changes"), F.countDistinct("way_id").alias("n_ways"))
        .collect()
    }
    got = {(r["window_start"], r["user_id"]): (r["n_changes"], r["n_ways"]) for r in streams.stream_edit_activity(spark, odd).collect()}
    assert got == want


def test_edit_activity_counts_redelivered_rows_once(spark):
    root = tempfile.mkdtemp(prefix="feed-redelivered-")
    incoming, table, ckpt = (os.path.join(root, n) for n in ("incoming", "table", "checkpoint"))
    made = lambda ids: spark.createDataFrame([(i, i // 2, 7) for i in ids], "change_id long, way_id long, user_id long").select(
        *(F.col(f.name) if f.name in ("change_id", "way_id", "user_id") else F.lit(None).cast(f.dataType).alias(f.name) for f in tables.WAY_CHANGES_SCHEMA if f.name != "changed_at"),
        F.timestamp_seconds(F.lit(3600 * 480_000) + F.col("change_id")).alias("changed_at"),
    )
    for ids in (range(0, 10), range(5, 15)):
        made(ids).write.mode("append").parquet(incoming)
        feedstream.start_edit_activity(feedstream.read_feed_stream(spark, incoming), table, ckpt).awaitTermination()
    rows = feedstream.read_edit_activity(spark, table).collect()
    assert [(r.user_id, r.n_changes, r.n_ways) for r in rows] == [(7, 15, 8)]


def test_way_state_survives_restart(spark, odd):
    """The feed arrives as three files in received_at order; the query stops after each
    one and resumes from its checkpoint."""
    feed = tables.read_table(spark, odd, "way_changes")
    root = tempfile.mkdtemp(prefix="feed-arrivals-")
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    ordered = feed.withColumn("slot", F.ntile(3).over(Window.orderBy("received_at", "change_id")))
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for i in (1, 2, 3):
        staged = os.path.join(root, f"staged-{i}")
        ordered.filter(F.col("slot") == i).drop("slot").coalesce(1).write.parquet(staged)
        part = [n for n in os.listdir(staged) if n.endswith(".parquet")][0]
        os.rename(os.path.join(staged, part), os.path.join(incoming, f"arrival-{i}.parquet"))
        stream = feedstream.read_feed_stream(spark, incoming)
        feedstream.start_way_state(stream, table, ckpt).awaitTermination()
    batches = sorted(n for n in os.listdir(table) if n.startswith("batch="))
    assert len(batches) == 3
    restarted = {r["way_id"]: (r["change_id"], r["version"]) for r in feedstream.read_way_state(spark, table).collect()}
    whole = {r["way_id"]: (r["change_id"], r["version"]) for r in streams.stream_way_changes(spark, odd).collect()}
    assert restarted == whole


def test_approximate_estimates_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = network.build_nodes(spark, folder).count()
    est = network.approx_distinct_nodes(spark, folder).first()
    assert abs(est["n_nodes"] - exact) <= 0.02 * exact
    assert est["n_links"] == network.build_way_nodes(spark, folder).count()
    counts = sorted(r["n"] for r in network._vertex_counts(spark, folder).groupBy("way_id").agg(F.max("n_vertices").alias("n")).filter("n > 0").collect())
    n = len(counts)
    for r in network.approx_vertex_quantiles(spark, folder).collect():
        lo, hi = max(0, int((r["q"] - 0.01) * n) - 1), min(n - 1, int((r["q"] + 0.01) * n) + 1)
        assert r["value"] in counts[lo : hi + 1]


def test_frequent_tag_values_against_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    entries = network._distinct_tag_entries(spark, folder).filter(F.col("tag_value").isNotNull())
    n = network._ways(spark, folder).select("way_id").distinct().count()
    exact = {
        (r["tag_key"], r["tag_value"]): r["c"]
        for r in entries.groupBy("tag_key", "tag_value").agg(F.countDistinct("way_id").alias("c")).collect()
    }
    got = {(r["tag_key"], r["tag_value"]): r["n_ways"] for r in network.approx_frequent_tag_values(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
