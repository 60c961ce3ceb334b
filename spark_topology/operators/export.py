"""Stored topology to OSM XML elements.

Everything is rendered on executors as column expressions; the document is
a table ``(section, id, xml)`` whose rows, written in key order, form the
file.  Elements that cannot be rendered safely are set aside first, so no
way references a node missing from the document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ExportOptions
from ..functions import tags as tagfn
from ..functions import xmltext


@dataclass(frozen=True)
class Topology:
    """The three tables of a network: nodes, ways and the ordered links between them."""

    nodes: DataFrame
    ways: DataFrame
    way_nodes: DataFrame


def node_tags(nodes: DataFrame, source: str = "tags") -> DataFrame:
    """Stored node tags as a map: null stays null, non-object text is an empty map."""
    out = tagfn.with_tag_map(nodes, source, "__m")
    return out.withColumn("__m", F.when(F.col(source).isNull(), F.lit(None).cast(tagfn.TAG_MAP)).otherwise(F.col("__m")))


def split_renderable(topology: Topology) -> DataFrame:
    """``(kind, id, reason)`` per distinct node and way id.

    ``duplicate_key`` when the id is on two or more rows (even identical
    ones); else ``null_coordinate`` for a node without lon or lat; else null.
    """
    nodes = topology.nodes.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("lon").isNull() | F.col("lat").isNull()).cast("int")).alias("null_coord"),
    )
    nodes = nodes.select(
        F.lit("node").alias("kind"),
        F.col("node_id").alias("id"),
        F.when(F.col("n") > 1, F.lit("duplicate_key")).when(F.col("null_coord") == 1, F.lit("null_coordinate")).alias(
            "reason"
        ),
    )
    ways = topology.ways.groupBy("way_id").agg(F.count(F.lit(1)).alias("n"))
    ways = ways.select(
        F.lit("way").alias("kind"),
        F.col("way_id").alias("id"),
        F.when(F.col("n") > 1, F.lit("duplicate_key")).alias("reason"),
    )
    return nodes.unionByName(ways)


def _rows_alone(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is on no other row."""
    others = [F.first(name).alias(name) for name in rows.columns if name != key]
    counted = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *others)
    return counted.filter("__n = 1").select(*rows.columns)


def renderable_nodes(topology: Topology) -> DataFrame:
    """Node rows whose id is on one row only and whose coordinates are present."""
    return _rows_alone(topology.nodes, "node_id").filter("lon is not null and lat is not null")


def renderable_ways(topology: Topology) -> DataFrame:
    """Way rows whose id is on one row only."""
    return _rows_alone(topology.ways, "way_id")


def resolve_way_nodes(topology: Topology) -> DataFrame:
    """Distinct ``(way_id, position, node_id)`` links between a renderable way and a renderable node."""
    links = topology.way_nodes.select("way_id", "position", "node_id")
    nodes = renderable_nodes(topology).select("node_id")
    ways = renderable_ways(topology).select("way_id")
    found = links.join(nodes, "node_id", "left_semi").join(ways, "way_id", "left_semi")
    # Made distinct last, where the join has brought the links of a way together.
    return found.select("way_id", "position", "node_id").distinct()


def collect_way_refs(links: DataFrame) -> DataFrame:
    """``(way_id, refs, n_refs)``: node ids by position (ties by node id).

    The list of one way is bounded by that way's vertex count; nothing else
    is gathered in one place.
    """
    folded = links.groupBy("way_id").agg(F.sort_array(F.collect_list(F.struct("position", "node_id"))).alias("pairs"))
    return folded.select(
        "way_id",
        F.transform("pairs", lambda p: p["node_id"]).alias("refs"),
        F.size("pairs").alias("n_refs"),
    )


def way_refs(topology: Topology) -> DataFrame:
    return collect_way_refs(resolve_way_nodes(topology))


def format_coordinates(nodes: DataFrame) -> DataFrame:
    """Adds ``lat_text, lon_text``."""
    return nodes.withColumn("lat_text", xmltext.format_coordinate(F.col("lat"))).withColumn(
        "lon_text", xmltext.format_coordinate(F.col("lon"))
    )


def render_nodes(topology: Topology, options: ExportOptions) -> DataFrame:
    """``(node_id, xml)`` for every renderable node."""
    nodes = node_tags(format_coordinates(renderable_nodes(topology)))
    return nodes.select(
        "node_id",
        xmltext.node_xml(F.col("node_id"), F.col("lat_text"), F.col("lon_text"), F.col("__m"), options).alias("xml"),
    )


def render_ways(topology: Topology, options: ExportOptions, refs: DataFrame | None = None) -> DataFrame:
    """``(way_id, xml)`` for every renderable way with at least one reference."""
    refs = refs if refs is not None else way_refs(topology)
    ways = tagfn.with_tag_map(renderable_ways(topology).select("way_id", "tags"), "tags", "__m")
    joined = refs.join(ways.select("way_id", "__m"), "way_id")
    return joined.select("way_id", xmltext.way_xml(F.col("way_id"), F.col("refs"), F.col("__m"), options).alias("xml"))


def compute_bounds(topology: Topology) -> DataFrame:
    """One row ``(minlat, minlon, maxlat, maxlon)`` over renderable nodes; none without nodes."""
    nodes = renderable_nodes(topology)
    return (
        nodes.agg(
            F.min("lat").alias("minlat"),
            F.min("lon").alias("minlon"),
            F.max("lat").alias("maxlat"),
            F.max("lon").alias("maxlon"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter("n > 0")
        .drop("n")
    )


def document_start(options: ExportOptions) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6" generator="{options.generator}">'


def bounds_line(minlat: Column, minlon: Column, maxlat: Column, maxlon: Column) -> Column:
    """The document's extent, on a line of its own below its start."""
    parts = [F.lit('\n\t<bounds minlat="'), minlat, F.lit('" minlon="'), minlon, F.lit('" maxlat="'), maxlat, F.lit('" maxlon="'), maxlon]
    return F.concat(*parts, F.lit('"/>'))


def assemble_document(topology: Topology, options: ExportOptions) -> DataFrame:
    """The document as ``(section, id, xml)``: header (0), nodes (1), ways (2), footer (3).

    Written in ``(section, id)`` order with a line feed after each row, the
    rows form the OSM XML 0.6 file.
    """
    spark = topology.nodes.sparkSession
    first = F.lit(document_start(options))
    extent = renderable_nodes(topology).agg(
        F.min("lat").alias("minlat"),
        F.min("lon").alias("minlon"),
        F.max("lat").alias("maxlat"),
        F.max("lon").alias("maxlon"),
        F.count(F.lit(1)).alias("n"),
    )
    edges = [xmltext.format_coordinate(F.col(name)) for name in ("minlat", "minlon", "maxlat", "maxlon")]
    with_bounds = F.concat(first, bounds_line(*edges))
    header = extent.select(
        F.lit(0).alias("section"),
        F.lit(0).cast("bigint").alias("id"),
        F.when(F.col("n") > 0, with_bounds).otherwise(first).alias("xml"),
    )
    nodes = render_nodes(topology, options).select(F.lit(1).alias("section"), F.col("node_id").alias("id"), "xml")
    ways = render_ways(topology, options).select(F.lit(2).alias("section"), F.col("way_id").alias("id"), "xml")
    footer = spark.range(1).select(F.lit(3).alias("section"), F.lit(0).cast("bigint").alias("id"), F.lit("</osm>").alias("xml"))
    return header.unionByName(nodes).unionByName(ways).unionByName(footer)


def stamp_metadata(topology: Topology, options: ExportOptions) -> DataFrame:
    """Metadata attributes per distinct node and way id, one export time for all."""
    meta = [
        F.lit(options.user).alias("user"),
        F.lit(options.uid).cast("bigint").alias("uid"),
        F.lit(True).alias("visible"),
        F.lit(options.version).cast("int").alias("version"),
        F.lit(options.changeset).cast("bigint").alias("changeset"),
        F.lit(options.timestamp_text).alias("timestamp"),
    ]
    nodes = topology.nodes.select(F.lit("node").alias("kind"), F.col("node_id").alias("id")).distinct()
    ways = topology.ways.select(F.lit("way").alias("kind"), F.col("way_id").alias("id")).distinct()
    return nodes.unionByName(ways).select("kind", "id", *meta)


def exported_elements(topology: Topology) -> DataFrame:
    """``(kind, id)`` of every element the document holds: renderable nodes and
    ways with at least one reference."""
    nodes = renderable_nodes(topology).select(F.lit("node").alias("kind"), F.col("node_id").alias("id"))
    ways = way_refs(topology).select(F.lit("way").alias("kind"), F.col("way_id").alias("id"))
    return nodes.unionByName(ways)


def count_elements(topology: Topology) -> DataFrame:
    """Rows of the node and way tables beside the number actually written."""
    n_nodes = topology.nodes.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("node"))
    n_ways = topology.ways.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("way"))
    w_nodes = renderable_nodes(topology).agg(F.count(F.lit(1)).alias("n_written")).withColumn("kind", F.lit("node"))
    w_ways = way_refs(topology).agg(F.count(F.lit(1)).alias("n_written")).withColumn("kind", F.lit("way"))
    rows = n_nodes.unionByName(n_ways)
    written = w_nodes.unionByName(w_ways)
    return rows.join(written, "kind").select("kind", "n_rows", "n_written")


def slice_elements(topology: Topology, offset: int, limit: int) -> DataFrame:
    """One page of exportable ways in id order; each way whole, with its reference count."""
    refs = way_refs(topology).select("way_id", "n_refs")
    return refs.orderBy("way_id").offset(offset).limit(limit)


def explode_tags(df: DataFrame, id_col: str, tags_col: str = "tags") -> DataFrame:
    """``(id, ordinal, k, v)`` of exportable entries in stored key order."""
    entries = tagfn.ordered_entries(tagfn.exportable(F.col(tags_col)))
    return df.select(id_col, F.posexplode(entries).alias("pos", "e")).select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("e.k").alias("k"),
        F.col("e.v").alias("v"),
    )


def rendered_elements(topology: Topology, options: ExportOptions) -> DataFrame:
    """``(kind, id, xml)`` of every element of a document."""
    nodes = render_nodes(topology, options).select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), "xml")
    ways = render_ways(topology, options).select(F.lit("way").alias("kind"), F.col("way_id").alias("id"), "xml")
    return nodes.unionByName(ways)


def element_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(step, action, kind, id, xml)``: what turns the ``old`` rendered elements into the ``new`` ones.

    Applied by ascending step no reference ever dangles: nodes come (1) before
    the ways that need them (2), and ways go (3) before their nodes (4).
    ``xml`` is the new text, null for a delete.
    """
    both = old.withColumnRenamed("xml", "old_xml").join(new, ["kind", "id"], "full")
    differ = both.filter(~F.col("xml").eqNullSafe(F.col("old_xml")))
    gone, is_node = F.col("xml").isNull(), F.col("kind") == "node"
    return differ.select(
        F.when(gone, F.when(is_node, 4).otherwise(3)).otherwise(F.when(is_node, 1).otherwise(2)).alias("step"),
        F.when(gone, F.lit("delete")).when(F.col("old_xml").isNull(), F.lit("create")).otherwise(F.lit("modify")).alias("action"),
        "kind",
        "id",
        "xml",
    )


def change_document(changes: DataFrame, options: ExportOptions) -> DataFrame:
    """``(section, id, xml)`` of an OSM change file from numbered changes (``seq, action, kind, id, xml``)."""
    removed = F.concat(
        F.lit("\t<"), "kind", F.lit(' id="'), F.col("id").cast("string"), F.lit('"'), xmltext.meta_attributes(options), F.lit("/>")
    )
    block = F.concat(F.lit("<"), "action", F.lit(">\n"), F.coalesce("xml", removed), F.lit("\n</"), "action", F.lit(">"))
    rows = changes.select(F.lit(1).alias("section"), F.col("seq").alias("id"), block.alias("xml"))
    start = f'<?xml version="1.0" encoding="UTF-8"?>\n<osmChange version="0.6" generator="{options.generator}">'
    ends = changes.sparkSession.range(1).select(
        F.explode(F.create_map(F.lit(0), F.lit(start), F.lit(2), F.lit("</osmChange>"))).alias("section", "xml")
    )
    return rows.unionByName(ends.select("section", F.lit(0).cast("bigint").alias("id"), "xml"))
