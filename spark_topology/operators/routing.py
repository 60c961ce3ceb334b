"""Networks to route on: ways cut into edges at junctions, and gaps closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .audits import near_miss_nodes
from .graph import smallest_reachable

EARTH_RADIUS_M = 6_371_000


def great_circle_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Metres between two places in degrees on a sphere (haversine, exact for short distances too)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def routing_edges(links: DataFrame) -> DataFrame:
    """``(way_id, edge_no, from_node, to_node, length_m)``: ways cut where anything else meets them.

    Links that stay on the node before them are skipped.  A way is cut at its
    ends and at every node that two or more of the remaining links share, be
    they of one way or of several.  Ways with one remaining link have no edge.
    """
    along = Window.partitionBy("way_id").orderBy("position")
    before = F.lag("node_id").over(along)
    stops = (
        links.select("way_id", "position", "node_id", "lon", "lat", before.alias("before"))
        .filter(F.col("before").isNull() | (F.col("before") != F.col("node_id")))
        .drop("before")
    )
    shared = stops.groupBy("node_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = stops.join(shared.select("node_id", F.lit(True).alias("shared")), "node_id", "left")

    last = F.lag(F.struct("node_id", "lon", "lat")).over(along)
    cut = F.col("shared").isNotNull() | last.isNull()
    marked = marked.withColumn("last", last).withColumn("cut", cut.cast("int"))
    cuts_before = F.sum("cut").over(along.rowsBetween(Window.unboundedPreceding, -1))
    legs = marked.withColumn("edge_no", cuts_before.cast("int")).filter(F.col("last").isNotNull())
    length = great_circle_m(F.col("last.lon"), F.col("last.lat"), F.col("lon"), F.col("lat"))
    return legs.groupBy("way_id", "edge_no").agg(
        F.min(F.struct("position", "last.node_id"))["node_id"].alias("from_node"),
        F.max(F.struct("position", "node_id"))["node_id"].alias("to_node"),
        F.sum(length).alias("length_m"),
    )


def healed_links(cells: DataFrame) -> DataFrame:
    """Links with near-miss ends joined: ``old_node_id`` as built, ``node_id`` after healing.

    Nodes that near misses connect, however long the chain, become the one
    with the lowest id, and every link on them moves along.
    """
    moved = smallest_reachable(near_miss_nodes(cells)).select(
        F.col("src").alias("old_node_id"), F.col("dst").alias("joined_to")
    )
    return (
        cells.withColumnRenamed("node_id", "old_node_id")
        .join(moved, "old_node_id", "left")
        .select("way_id", "position", "old_node_id", F.coalesce("joined_to", "old_node_id").alias("node_id"), "way_uuid", "lon", "lat")
    )
