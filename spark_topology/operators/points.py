"""Tagged points: WKT parsing, the layer-1 node id of their cell, and which
point's tags a node receives.

Points never create nodes.  A point tags the layer-1 node of its grid cell;
where several points share a cell, the one with the lowest
``(lon, lat, tags text, point_id)`` wins and the others add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import TopologyConfig
from ..functions import ids, tags
from .nodes import point_rank_key
from .vertices import with_only_vertex

# A number as WKT writes it, and a point with an optional SRID prefix and an
# optional Z/M value (read but ignored); case and blanks do not matter.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_POINT_WKT = (
    r"(?i)^\s*(?:SRID\s*=\s*[0-9]+\s*;\s*)?POINT\s*(?:ZM|Z|M)?\s*\(\s*"
    rf"({_NUMBER})\s+({_NUMBER})(?:\s+{_NUMBER}){{0,2}}\s*\)\s*$"
)


def wkt_point_lon(c: Column) -> Column:
    return F.when(c.rlike(_POINT_WKT), F.regexp_extract(c, _POINT_WKT, 1).cast("double"))


def wkt_point_lat(c: Column) -> Column:
    return F.when(c.rlike(_POINT_WKT), F.regexp_extract(c, _POINT_WKT, 2).cast("double"))


def point_coordinates(points: DataFrame) -> DataFrame:
    """Adds ``lon, lat`` from a WKT, WKB, ``struct<lon,lat>`` or ``lon``/``lat`` geometry.

    Null, EMPTY or unparseable geometry gives null coordinates.
    """
    if "geom" not in points.columns:
        return points
    dtype = points.schema["geom"].dataType
    if isinstance(dtype, T.StringType):
        return points.withColumn("lon", wkt_point_lon(F.col("geom"))).withColumn(
            "lat", wkt_point_lat(F.col("geom"))
        )
    if isinstance(dtype, T.StructType):
        return points.withColumn("lon", F.col("geom.lon")).withColumn("lat", F.col("geom.lat"))
    if isinstance(dtype, T.BinaryType):
        return with_only_vertex(points)
    raise TypeError(f"point geometry must be WKT text, WKB or struct<lon,lat>, got {dtype.simpleString()}")


def distinct_points(points: DataFrame) -> DataFrame:
    """Distinct input rows with ``point_id, geom, tags_text, lon, lat``."""
    rows = points.select(F.col("point_id").cast("bigint").alias("point_id"), "geom", F.col("tags").alias("tags_text"))
    return point_coordinates(rows.distinct())


def extract_point_coordinates(points: DataFrame) -> DataFrame:
    """``point_id, lon, lat`` for every distinct row with a non-empty point."""
    return (
        distinct_points(points)
        .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("point_id", "lon", "lat")
    )


def keyed_points(points: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Usable points with ``point_id, lon, lat, tags_text, x, y, node_id`` (layer 1)."""
    pts = distinct_points(points).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    pts = pts.withColumn("x", ids.snap(F.col("lon"), config.resolution)).withColumn(
        "y", ids.snap(F.col("lat"), config.resolution)
    )
    return pts.withColumn(
        "node_id", ids.node_id(F.col("x"), F.col("y"), F.lit(1), config.prime, config.resolution)
    ).select("point_id", "lon", "lat", "tags_text", "x", "y", "node_id")


def key_points(points: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """``point_id, node_id``: the layer-1 node id of each point's cell."""
    return keyed_points(points, config).select("point_id", "node_id")


def ingest_points(points: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Every distinct row with coordinates, layer-1 ``node_id``, parsed tags and a
    quarantine ``reason`` (null when clean, else ``no_geometry``, else ``bad_tags``)."""
    rows = distinct_points(points)
    rows = rows.withColumn("x", ids.snap(F.col("lon"), config.resolution)).withColumn(
        "y", ids.snap(F.col("lat"), config.resolution)
    )
    rows = rows.withColumn(
        "node_id", ids.node_id(F.col("x"), F.col("y"), F.lit(1), config.prime, config.resolution)
    )
    rows = tags.with_tag_map(rows, "tags_text", "tags", null_when_bad=True)
    reason = (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("no_geometry"))
        .when(F.col("tags_text").isNotNull() & F.col("tags").isNull(), F.lit("bad_tags"))
    )
    return rows.select(
        "point_id",
        "lon",
        "lat",
        "node_id",
        "tags",
        reason.alias("reason"),
    )


def shared_cell_points(points: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Points whose cell holds two or more points, flagging the one whose tags win.

    The winner per cell is found by a partial aggregate and joined back, so a
    crowded cell is never gathered into one group.
    """
    keyed = keyed_points(points, config)
    best = F.min(point_rank_key())
    cells = (
        keyed.groupBy("node_id")
        .agg(F.countDistinct("point_id").alias("n_points"), best["point_id"].alias("winner_id"))
        .filter(F.col("n_points") >= 2)
    )
    return keyed.join(cells, "node_id").select(
        "node_id",
        "point_id",
        "n_points",
        (F.col("point_id") == F.col("winner_id")).alias("winner"),
    )
