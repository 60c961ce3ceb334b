"""Links to nodes, and point tags onto nodes.

Every aggregate here is partial before its shuffle (``min`` of a struct,
counts), so a node where a third of all links meet costs one row per task
and node on the wire, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import tags as tagfn


def build_nodes(links: DataFrame, *more: Column) -> DataFrame:
    """One node per distinct ``node_id``: coordinates of the link with the lowest
    ``(way_id, position, lon, lat)``, ``n_ways``, the distinct ways linked to it,
    and any ``more`` aggregates of its links."""
    first = F.min(F.struct("way_id", "position", "lon", "lat"))
    return links.groupBy("node_id").agg(
        first["lon"].alias("lon"),
        first["lat"].alias("lat"),
        F.countDistinct("way_id").alias("n_ways"),
        *more,
    )


def node_way_counts(links: DataFrame) -> DataFrame:
    """``node_id, n_ways, n_links`` without collecting any group."""
    per_way = links.groupBy("node_id", "way_id").agg(F.count(F.lit(1)).alias("k"))
    return per_way.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_ways"), F.sum("k").alias("n_links"))


def point_rank_key() -> Column:
    """Order in which a point wins its cell: lowest ``(lon, lat, tags text)``,
    text by code points with nulls last, then the lowest ``point_id``."""
    return F.struct(
        F.col("lon"),
        F.col("lat"),
        F.col("tags_text").isNull().alias("no_text"),
        F.col("tags_text"),
        F.col("point_id"),
    )


def winning_points(keyed_points: DataFrame) -> DataFrame:
    """Per layer-1 ``node_id``: the winning point, its tags text and ``n_points``.

    Input columns: ``point_id, lon, lat, node_id, tags_text``.
    """
    best = F.min(point_rank_key())
    return keyed_points.groupBy("node_id").agg(
        best["point_id"].alias("point_id"),
        best["tags_text"].alias("tags_text"),
        F.countDistinct("point_id").alias("n_points"),
    )


def attach_point_tags(nodes: DataFrame, winners: DataFrame) -> DataFrame:
    """Nodes with ``tags``: the winning point's tags where a point falls on the
    node (an empty map for null or non-object text), else null."""
    w = winners.select(
        "node_id",
        F.lit(True).alias("_tagged"),
        tagfn.normalize_tags(F.col("tags_text")).alias("_point_tags"),
    )
    return (
        nodes.join(w, "node_id", "left")
        .withColumn("tags", F.when(F.col("_tagged"), F.col("_point_tags")))
        .drop("_tagged", "_point_tags")
    )
