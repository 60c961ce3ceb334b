"""Jobs over a stored topology (``topo_nodes``, ``topo_ways``,
``topo_way_nodes``): checks, export steps and the written document."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ExportOptions
from ..functions import tags as tagfn
from ..functions import xmltext
from ..config import TopologyConfig
from ..operators import export
from ..operators import nodes as nodeops
from ..operators import points as pointops
from ..operators.ranks import with_global_rank
from ..operators.tiles import TILE, tile_documents
from ..plans.topology import read_topology
from ..session import run_folder
from ..sources import osm_xml, tables
from ..sources.store import TableStore

# One fixed export time, so repeated exports of the same tables are identical.
EXPORT_OPTIONS = ExportOptions(timestamp=datetime(2024, 1, 1, tzinfo=timezone.utc))


def _topology(spark: SparkSession, folder: str) -> export.Topology:
    return read_topology(spark, folder)


def split_renderable(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored element with the reason that keeps it out of a document; the rejected ones go to a report."""
    store = TableStore(spark, run_folder(spark, "renderable"))
    elements = store.begin().write("elements", export.split_renderable(_topology(spark, folder)))
    store.commit({"rejected_elements": elements.filter("reason is not null")})
    return elements


def resolve_way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return export.resolve_way_nodes(_topology(spark, folder))


def collect_way_refs(spark: SparkSession, folder: str) -> DataFrame:
    return export.way_refs(_topology(spark, folder))


def count_elements(spark: SparkSession, folder: str) -> DataFrame:
    return export.count_elements(_topology(spark, folder))


def order_elements(spark: SparkSession, folder: str) -> DataFrame:
    elements = export.exported_elements(_topology(spark, folder))
    keyed = elements.withColumn("k", F.when(F.col("kind") == "node", F.lit(0)).otherwise(F.lit(1)))
    return with_global_rank(keyed, ["k", "id"], "seq").select("kind", "id", "seq")


def slice_elements(spark: SparkSession, folder: str) -> DataFrame:
    return export.slice_elements(_topology(spark, folder), offset=10, limit=5)


def compute_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return export.compute_bounds(_topology(spark, folder))


def strip_null_tags(spark: SparkSession, folder: str) -> DataFrame:
    nodes = export.node_tags(tables.read_table(spark, folder, "topo_nodes").distinct())
    return nodes.select("node_id", "lon", "lat", tagfn.drop_null_values(F.col("__m")).alias("tags"))


def drop_empty_tags(spark: SparkSession, folder: str) -> DataFrame:
    ways = tagfn.with_tag_map(tables.read_table(spark, folder, "topo_ways").distinct(), "tags", "m")
    return ways.select("way_id", tagfn.drop_empty_values(F.col("m")).alias("tags"))


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    ways = tagfn.with_tag_map(tables.read_table(spark, folder, "topo_ways").distinct(), "tags", "m")
    return export.explode_tags(ways, "way_id", "m")


def escape_tags(spark: SparkSession, folder: str) -> DataFrame:
    nodes = tables.read_table(spark, folder, "topo_nodes").select("node_id", "tags").distinct()
    nodes = tagfn.with_tag_map(nodes, "tags", "m")
    e = nodes.select("node_id", F.explode(tagfn.exportable(F.col("m"))).alias("k", "v"))
    return e.select("node_id", xmltext.escape_attribute(F.col("k")).alias("k"), xmltext.escape_attribute(F.col("v")).alias("v"))


def format_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    nodes = tables.read_table(spark, folder, "topo_nodes").distinct()
    nodes = nodes.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return export.format_coordinates(nodes).select("node_id", "lat_text", "lon_text")


def stamp_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return export.stamp_metadata(_topology(spark, folder), EXPORT_OPTIONS)


def render_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return export.render_nodes(_topology(spark, folder), EXPORT_OPTIONS)


def render_ways(spark: SparkSession, folder: str) -> DataFrame:
    return export.render_ways(_topology(spark, folder), EXPORT_OPTIONS)


def assemble_document(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the document of the stored tables and returns its sections."""
    return _write_document(spark, folder)[0]


def load_stored_topology(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Key and reference violations of the stored tables.

    The list is stored in the folder ``report``, which may be one beside the
    tables.  By default a new folder of the run takes it, as tables are often
    kept where this job must not write.
    """
    store = TableStore(spark, report or run_folder(spark, "stored-topology-check"))
    store.commit({"violations": stored_violations(_topology(spark, folder))}, meta={"source": folder})
    return store.read("violations")


def stored_violations(topo: export.Topology) -> DataFrame:
    """One row per ``(table_name, key, problem)`` that would corrupt an export."""
    n = topo.nodes
    w = topo.ways
    wn = topo.way_nodes
    link_key = F.concat_ws("/", F.col("way_id").cast("string"), F.col("node_id").cast("string"), F.col("position").cast("string"))
    dup_nodes = n.groupBy("node_id").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select(
        F.lit("topo_nodes").alias("table_name"), F.col("node_id").cast("string").alias("key"), F.lit("duplicate_key").alias("problem")
    )
    null_nodes = n.filter(F.col("lon").isNull() | F.col("lat").isNull()).select(
        F.lit("topo_nodes").alias("table_name"), F.col("node_id").cast("string").alias("key"), F.lit("null_coordinate").alias("problem")
    )
    dup_ways = w.groupBy("way_id").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select(
        F.lit("topo_ways").alias("table_name"), F.col("way_id").cast("string").alias("key"), F.lit("duplicate_key").alias("problem")
    )
    dup_links = wn.groupBy("way_id", "node_id", "position").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select(
        F.lit("topo_way_nodes").alias("table_name"), link_key.alias("key"), F.lit("duplicate_key").alias("problem")
    )
    missing_node = wn.join(n.select("node_id"), "node_id", "left_anti").select(
        F.lit("topo_way_nodes").alias("table_name"), link_key.alias("key"), F.lit("missing_node").alias("problem")
    )
    missing_way = wn.join(w.select("way_id"), "way_id", "left_anti").select(
        F.lit("topo_way_nodes").alias("table_name"), link_key.alias("key"), F.lit("missing_way").alias("problem")
    )
    no_links = w.select("way_id").join(wn.select("way_id"), "way_id", "left_anti").select(
        F.lit("topo_ways").alias("table_name"), F.col("way_id").cast("string").alias("key"), F.lit("no_links").alias("problem")
    )
    parts = [dup_nodes, null_nodes, dup_ways, dup_links, missing_node, missing_way, no_links]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _write_document(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The sections of the document, and the path of the file written from them."""
    root = run_folder(spark, "osm-export")
    document = export.assemble_document(_topology(spark, folder), EXPORT_OPTIONS)
    sections, target = TableStore(spark, root).begin().write("sections", document), f"{root}/network.osm"
    osm_xml.write_osm_xml(sections, target, checked_root="osm")
    return sections, target


def read_osm_document(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the document of the stored tables, checks it is well-formed and reads it back."""
    return osm_xml.read_osm_document(spark, _write_document(spark, folder)[1]).drop("tags")


def export_osm_xml_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the document and returns its lines, numbered from 1: ``line_no, text``."""
    lines = osm_xml.placed_lines(spark, _write_document(spark, folder)[1])
    return osm_xml.numbered_lines(TableStore(spark, run_folder(spark, "osm-lines")).begin().write("lines", lines))


def export_osm_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the document and returns its numbered lines with their lengths."""
    return export_osm_xml_lines(spark, folder).withColumn("n_chars", F.length("text"))


def export_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one document per one-degree tile, all current together, and returns their sections."""
    return write_tiles(_topology(spark, folder), TableStore(spark, run_folder(spark, "tiles")))


def write_tiles(topology: export.Topology, store: TableStore) -> DataFrame:
    version = store.begin(keep=False)
    sections = version.write("sections", tile_documents(topology, EXPORT_OPTIONS))
    version.write_lines("documents", sections, TILE, ["section", "id"])
    version.publish({"kind": "tiles"})
    return sections


def merge_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored node tags updated with the winning point of each node's cell; point keys win."""
    stored_nodes = tables.read_table(spark, folder, "topo_nodes").distinct()
    winners = nodeops.winning_points(pointops.keyed_points(tables.read_table(spark, folder, "points"), TopologyConfig()))
    w = tagfn.with_tag_map(winners.select("node_id", "tags_text"), "tags_text", "point_tags").drop("tags_text")
    n = tagfn.with_tag_map(stored_nodes.select("node_id", "tags"), "tags", "node_tags")
    joined = n.join(w, "node_id")
    return joined.select("node_id", tagfn.merge_maps(F.col("node_tags"), F.col("point_tags")).alias("tags"))
