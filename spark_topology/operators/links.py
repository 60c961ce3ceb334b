"""Vertices of kept ways to links: snapped cell, layer and node id per vertex.

Vertices stay attached to the row they came from, so ways that share a UUID
(even the all-zero placeholder) never receive each other's vertices, and no
join on the UUID is needed.  Up to here every step is narrow: the only
shuffle before the links is the deduplication of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import TopologyConfig
from ..functions import ids
from .vertices import explode_geometry
from .ways import annotate_ways, kept_ways

LINK_COLUMNS = ["way_id", "position", "node_id", "way_uuid", "lon", "lat"]


def vertex_layer(position: Column) -> Column:
    """Start layer on the first vertex, else the way layer, else 1."""
    return F.when(position == F.lit(1), F.coalesce("start_layer", "way_layer", F.lit(1))).otherwise(
        F.coalesce("way_layer", F.lit(1))
    ).cast("int")


def with_cells(vertices: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Adds snapped ``x`` and ``y``."""
    return vertices.withColumn("x", ids.snap(F.col("lon"), config.resolution)).withColumn(
        "y", ids.snap(F.col("lat"), config.resolution)
    )


def with_node_ids(cells: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Adds ``node_id`` from ``x, y, layer``."""
    return cells.withColumn(
        "node_id", ids.node_id(F.col("x"), F.col("y"), F.col("layer"), config.prime, config.resolution)
    )


def layered_vertices(annotated: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Vertices of every distinct row, with layer (null when its layer tags are invalid)."""
    verts = explode_geometry(
        annotated,
        keep=["way_id", "way_uuid", "layer_invalid", "way_layer", "start_layer"],
    )
    return verts.select(
        "way_id",
        "way_uuid",
        "part",
        "position",
        "lon",
        "lat",
        F.when(F.col("layer_invalid"), F.lit(None).cast("int")).otherwise(vertex_layer(F.col("position"))).alias(
            "layer"
        ),
    )


def link_rows(ways: DataFrame, config: TopologyConfig = TopologyConfig(), annotated: DataFrame | None = None) -> DataFrame:
    """Links with their cell: ``way_id, position, node_id, way_uuid, lon, lat, x, y, layer, part``.

    Kept ways only, and only those with a UUID.
    """
    annotated = annotated if annotated is not None else annotate_ways(ways, config)
    kept = kept_ways(annotated).filter(F.col("way_uuid").isNotNull())
    verts = layered_vertices(kept, config)
    return with_node_ids(with_cells(verts, config), config)


def build_way_nodes(ways: DataFrame, config: TopologyConfig = TopologyConfig(), annotated: DataFrame | None = None) -> DataFrame:
    """The link table: one row per vertex of a kept way, keyed by ``(way_id, position)``."""
    return link_rows(ways, config, annotated).select(*LINK_COLUMNS)
