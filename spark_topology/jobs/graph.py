"""Graph jobs over the network built from the raw ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ids
from ..operators import cuts, graph, links, nodes, parts, reach, routing, ways
from ..operators.ranks import with_global_rank
from ..plans.topology import write_topology
from ..session import run_folder
from ..sources import tables
from ..sources.store import TableStore
from .network import CONFIG, build_way_nodes

# The shared junction of the network, as (lon, lat) on layer 1.
JUNCTION = (-7.998877, 45.500321)


def junction_node_id(spark: SparkSession) -> int:
    """Layer-1 node id of the junction, computed with the same expressions as every vertex."""
    row = spark.range(1).select(
        ids.node_id(
            ids.snap(F.lit(JUNCTION[0]), CONFIG.resolution),
            ids.snap(F.lit(JUNCTION[1]), CONFIG.resolution),
            F.lit(1),
            CONFIG.prime,
            CONFIG.resolution,
        ).alias("id")
    ).first()
    return int(row["id"])


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(build_way_nodes(spark, folder))


def component_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    links = build_way_nodes(spark, folder)
    sizes = graph.component_sizes(links, graph.connected_components(links))
    ranked = with_global_rank(sizes.withColumn("neg", -F.col("n_nodes")), ["neg", "component_id"], "rank")
    return ranked.select("component_id", "n_nodes", "n_ways", "rank")


def hop_distance_from_node(spark: SparkSession, folder: str) -> DataFrame:
    return graph.hop_distances(build_way_nodes(spark, folder), junction_node_id(spark))


def critical_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ways whose removal would cut off nodes that other ways share."""
    return cuts.critical_ways(build_way_nodes(spark, folder))


def build_routing_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between junctions with their length, over the ways of both way tables together."""
    ways = tables.read_table(spark, folder, "ways")
    both = ways.unionByName(tables.read_table(spark, folder, "class_ways").select(*ways.columns))
    version = TableStore(spark, run_folder(spark, "routing")).begin()
    return routing.routing_edges(version.write("links", links.build_way_nodes(both, CONFIG)))


def heal_network(spark: SparkSession, folder: str) -> DataFrame:
    """Closes gaps between way ends, stores the healed links and nodes together and returns where each link went."""
    store = TableStore(spark, run_folder(spark, "healed"))
    cells = store.begin().write("cells", links.link_rows(tables.read_table(spark, folder, "ways"), CONFIG))
    version = store.begin()
    healed = version.write("links", routing.healed_links(cells))
    version.write("nodes", nodes.build_nodes(healed))
    version.publish({"step": "heal"})
    return healed.select("way_id", "position", "old_node_id", "node_id")


def split_multipart_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every line or ring as a way of its own, with its links, and returns which way each link went to."""
    rows = tables.read_table(spark, folder, "ways")
    annotated = ways.annotate_ways(rows, CONFIG)
    version = TableStore(spark, run_folder(spark, "parts")).begin()
    link_rows = version.write("cells", links.link_rows(rows, CONFIG, annotated).select(*links.LINK_COLUMNS, "part"))
    numbered = version.write("parts", parts.numbered_parts(link_rows, rows))
    split = version.write("links", parts.split_links(link_rows, numbered))
    version.write("ways", parts.split_ways(ways.kept_ways(annotated).select("way_id", "way_uuid", "tags"), numbered))
    version.publish({"step": "split parts"})
    return split.select(
        F.col("old_way_id").alias("way_id"),
        F.col("old_position").alias("position"),
        "node_id",
        "part",
        F.col("position").alias("part_position"),
        F.col("way_id").alias("new_way_id"),
    )


def service_areas(spark: SparkSession, folder: str) -> DataFrame:
    """For every node the nearest bus stop along the ways and how far away it is."""
    store = TableStore(spark, run_folder(spark, "service-areas"))
    write_topology(tables.read_table(spark, folder, "ways"), tables.read_table(spark, folder, "points"), store, CONFIG)
    node_df = store.read("nodes")
    stops = node_df.filter(F.col("tags")["highway"] == "bus_stop")
    nearest = reach.nearest_along_ways(store.read("links"), node_df, stops)
    return nearest.select("node_id", F.col("place_id").alias("stop_node_id"), "distance_m")
