"""A stored network cut into one-degree tiles, each a document that stands alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ExportOptions
from . import export

TILE = ["tile_lon", "tile_lat"]


def tile_documents(topology: export.Topology, options: ExportOptions) -> DataFrame:
    """``(tile_lon, tile_lat, section, id, xml)``: one document per tile with a node in it.

    A document holds the tile's nodes, every way that touches one of them, and
    all nodes of these ways, so no reference dangles.  Sections are those of
    ``export.assemble_document``; the bounds are the tile's edges.
    """
    home = export.renderable_nodes(topology).select(
        "node_id", F.floor("lon").cast("int").alias("tile_lon"), F.floor("lat").cast("int").alias("tile_lat")
    )
    links = export.resolve_way_nodes(topology).select("way_id", "node_id").distinct()
    way_tiles = links.join(home, "node_id").select("way_id", *TILE).distinct()
    carried = links.join(way_tiles, "way_id").select("node_id", *TILE)
    node_tiles = home.unionByName(carried).distinct()

    nodes = export.render_nodes(topology, options).join(node_tiles, "node_id")
    ways = export.render_ways(topology, options).join(way_tiles, "way_id")
    edge = lambda name, step=0: (F.col(name) + step).cast("string")
    bounds = export.bounds_line(edge("tile_lat"), edge("tile_lon"), edge("tile_lat", 1), edge("tile_lon", 1))
    frame = home.select(*TILE).distinct()
    none = F.lit(0).cast("bigint")

    def section(rows: DataFrame, number: int, key, xml) -> DataFrame:
        return rows.select(*TILE, F.lit(number).alias("section"), key.alias("id"), xml.alias("xml"))

    return (
        section(frame, 0, none, F.concat(F.lit(export.document_start(options)), bounds))
        .unionByName(section(nodes, 1, F.col("node_id"), F.col("xml")))
        .unionByName(section(ways, 2, F.col("way_id"), F.col("xml")))
        .unionByName(section(frame, 3, none, F.lit("</osm>")))
    )
