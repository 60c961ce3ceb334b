"""The edit feed: deduplication, the winning change per way, and merging
changes into a way snapshot and into a built network.

The winner of a way is the change with the highest ``(version,
changed_at, change_id)``.  That is a ``max`` over a struct, so it is
order-independent (late and re-delivered rows change nothing once applied)
and runs as a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import TopologyConfig
from ..functions import ids
from ..functions import tags as tagfn
from . import links, nodes, points, vertices, ways

CHANGE_FIELDS = ["version", "changed_at", "change_id", "action", "way_uuid", "geom", "tags"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (re-delivered rows are exact copies), action lower-cased."""
    return changes.dropDuplicates(["change_id"]).withColumn("action", F.lower("action"))


def winner_struct() -> Column:
    return F.struct(*[F.col(c) for c in CHANGE_FIELDS])


def winning_changes(changes: DataFrame) -> DataFrame:
    """``way_id`` and the fields of its winning change."""
    best = F.max(winner_struct()).alias("w")
    return changes.groupBy("way_id").agg(best).select("way_id", "w.*")


def changeset_summary(changes: DataFrame) -> DataFrame:
    c = distinct_changes(changes)
    return c.groupBy("changeset_id").agg(
        F.min("user_id").alias("user_id"),
        F.countDistinct("change_id").alias("n_changes"),
        F.countDistinct("way_id").alias("n_ways"),
        F.count(F.when(F.col("action") == "delete", F.lit(1))).alias("n_deletes"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )


def late_change_report(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    c = distinct_changes(changes)
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return c.filter(delay > F.lit(threshold_seconds * 1_000_000)).select(
        "change_id", "way_id", "version", F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("late_seconds")
    )


def version_gap_report(changes: DataFrame) -> DataFrame:
    c = distinct_changes(changes)
    per_version = c.groupBy("way_id", "version").agg(F.count(F.lit(1)).alias("k"))
    per_way = per_version.groupBy("way_id").agg(
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(F.col("k") >= 2, F.lit(1))).alias("n_conflicts"),
    )
    gap = F.col("max_version") - F.col("min_version") + F.lit(1) > F.col("n_versions")
    return per_way.filter(gap | (F.col("n_conflicts") > 0))


def snapshot_rows(base_ways: DataFrame, winners: DataFrame) -> DataFrame:
    """The way table after the feed: winners that are not deletes, plus every
    distinct base row whose way is not in the feed.

    Columns: ``way_id, from_change, version, way_uuid, geom, vertices, tags``;
    ``geom`` (WKB) is set on base rows, ``vertices`` on changed ones.
    """
    # Copies are removed last, where the join has brought them together.
    base = ways.distinct_rows(base_ways.join(winners.select("way_id"), "way_id", "left_anti"))
    base = base.select(
        "way_id",
        F.lit(False).alias("from_change"),
        F.lit(None).cast("int").alias("version"),
        F.lower("way_uuid").alias("way_uuid"),
        "geom",
        F.lit(None).cast("array<struct<lon:double,lat:double>>").alias("vertices"),
        "tags",
    )
    changed = winners.filter(F.col("action") != "delete").select(
        "way_id",
        F.lit(True).alias("from_change"),
        "version",
        F.lower("way_uuid").alias("way_uuid"),
        F.lit(None).cast("binary").alias("geom"),
        F.col("geom").alias("vertices"),
        "tags",
    )
    return base.unionByName(changed)


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    """``way_id, from_change, version, way_uuid, n_vertices, tags`` of a snapshot."""
    base = vertices.count_vertices(
        snapshot.filter(~F.col("from_change")).select("way_id", "from_change", "version", "way_uuid", "tags", "geom"),
        keep=["way_id", "from_change", "version", "way_uuid", "tags"],
    )
    changed = snapshot.filter(F.col("from_change")).select(
        "way_id",
        "from_change",
        "version",
        "way_uuid",
        "tags",
        F.coalesce(F.size("vertices"), F.lit(0)).cast("int").alias("n_vertices"),
    )
    return base.unionByName(changed).select("way_id", "from_change", "version", "way_uuid", "n_vertices", "tags")


def snapshot_links(snapshot: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Links of a snapshot, with the set-aside rules of a full build.

    WKB rows are decoded in Arrow batches; vertex arrays are exploded in the
    JVM (vertices with a null coordinate left out).
    """
    rows = snapshot.select("way_id", "way_uuid", "geom", "vertices", "tags")
    conflicts = rows.groupBy("way_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("way_id")
    kept = rows.join(conflicts, "way_id", "left_anti")
    kept = tagfn.with_tag_map(kept, "tags", "m")
    kept = (
        kept.withColumn("layer_invalid", ids.layer_tags_invalid(F.col("m"), config.layer_key, config.start_layer_key))
        .withColumn("way_layer", ids.layer_value(F.col("m")[config.layer_key]))
        .withColumn("start_layer", ids.layer_value(F.col("m")[config.start_layer_key]))
        .filter(~F.col("layer_invalid") & F.col("way_uuid").isNotNull())
    )
    keep = ["way_id", "way_uuid", "layer_invalid", "way_layer", "start_layer"]
    from_wkb = vertices.explode_geometry(kept.filter(F.col("geom").isNotNull()).select(*keep, "geom"), "geom", keep)
    from_arr = vertices.explode_geometry(
        kept.filter(F.col("vertices").isNotNull()).select(*keep, "vertices"), "vertices", keep
    )
    verts = from_wkb.unionByName(from_arr).select(
        "way_id", "way_uuid", "part", "position", "lon", "lat", links.vertex_layer(F.col("position")).alias("layer")
    )
    return links.with_node_ids(links.with_cells(verts, config), config).select(*links.LINK_COLUMNS)


def refresh_nodes(
    old_nodes: DataFrame,
    all_links: DataFrame,
    touched: DataFrame,
    points_df: DataFrame | None,
    config: TopologyConfig = TopologyConfig(),
) -> DataFrame:
    """The nodes of ``all_links``, of which only the ``touched`` ones (``node_id``) are recomputed.

    The others keep their stored row; touched ones are rebuilt from all their
    current links, with point tags, and vanish when no link is left.
    """
    rebuilt = nodes.build_nodes(all_links.join(touched, "node_id", "left_semi")).drop("n_ways")
    if points_df is not None:
        winners = nodes.winning_points(points.keyed_points(points_df, config)).join(touched, "node_id", "left_semi")
        rebuilt = nodes.attach_point_tags(rebuilt, winners)
    else:
        rebuilt = rebuilt.withColumn("tags", F.lit(None).cast("map<string,string>"))
    untouched = old_nodes.join(touched, "node_id", "left_anti")
    return untouched.unionByName(rebuilt.select(*untouched.columns))
