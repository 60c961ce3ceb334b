"""Pipelines: geometry to a connected network, network to OSM XML, and both.

``build_topology`` is one lazy plan.  Its only shuffles are the
deduplication of input rows (partial aggregation first), the node
aggregate on ``node_id`` and the join of point winners onto nodes on the
same key; vertex decoding, snapping, layers and ids are narrow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ExportOptions, TopologyConfig
from ..functions import tags as tagfn
from ..operators import audits, export, links, nodes, points, ways
from ..operators.export import Topology
from ..session import run_folder
from ..sources import osm_xml, tables
from ..sources.catalog import replace_tables
from ..sources.store import TableStore


@dataclass(frozen=True)
class Build:
    """A built network together with what the build left out and why."""

    topology: Topology
    set_aside: DataFrame
    annotated: DataFrame


def tagged_nodes(link_df: DataFrame, points_df: DataFrame | None, config: TopologyConfig) -> DataFrame:
    """``node_id, lon, lat, tags`` of the nodes of a link table."""
    node_df = nodes.build_nodes(link_df).drop("n_ways")
    if points_df is not None:
        winners = nodes.winning_points(points.keyed_points(points_df, config))
        node_df = nodes.attach_point_tags(node_df, winners)
    else:
        node_df = node_df.withColumn("tags", F.lit(None).cast("map<string,string>"))
    return node_df.select("node_id", "lon", "lat", "tags")


def build_topology(ways_df: DataFrame, points_df: DataFrame | None = None, config: TopologyConfig = TopologyConfig()) -> Build:
    """Turns ways (and optional tagged points) into nodes, ways and links.

    * ways: distinct input rows minus set-aside ids, tags as maps;
    * way_nodes: one link per vertex of a kept way with a UUID;
    * nodes: one per distinct node id at its lowest member vertex, tagged by
      the winning point of its cell when one falls there (layer 1 only).
    """
    annotated = ways.annotate_ways(ways_df, config)
    link_df = links.build_way_nodes(ways_df, config, annotated)
    kept = ways.kept_ways(annotated).select("way_id", "way_uuid", "geom", "tags")
    topo = Topology(nodes=tagged_nodes(link_df, points_df, config), ways=kept, way_nodes=link_df)
    return Build(topology=topo, set_aside=ways.set_aside_ways(annotated), annotated=annotated)


def _stored_form(topo: Topology) -> dict[str, DataFrame]:
    """The three tables as stored: tags as JSON text, keys in stored order."""
    def as_text(df: DataFrame) -> DataFrame:
        ordered = F.map_from_entries(
            F.transform(tagfn.ordered_entries(F.col("tags")), lambda e: F.struct(e["k"], e["v"]))
        )
        return df.withColumn("tags", F.when(F.col("tags").isNull(), F.lit(None)).otherwise(F.to_json(ordered)))

    return {
        "topo_nodes": as_text(topo.nodes),
        "topo_ways": as_text(topo.ways.select("way_id", "way_uuid", "tags")),
        "topo_way_nodes": topo.way_nodes.select("way_id", "node_id", "way_uuid", "position", "lon", "lat"),
    }


def write_topology(
    ways_df: DataFrame, points_df: DataFrame | None, store: TableStore, config: TopologyConfig = TopologyConfig()
) -> dict:
    """Builds the network and replaces the stored nodes, ways, links and the report of ways set aside in one commit.

    Ways are shuffled and decoded once: nodes come from the stored links.
    """
    annotated = ways.annotate_ways(ways_df, config).persist(StorageLevel.MEMORY_AND_DISK)
    version = store.begin(keep=False)
    stored_links = version.write("links", links.build_way_nodes(ways_df, config, annotated))
    version.write("ways", ways.kept_ways(annotated).select("way_id", "way_uuid", "geom", "tags"))
    version.write("set_aside_ways", ways.set_aside_ways(annotated))
    annotated.unpersist()
    version.write("nodes", tagged_nodes(stored_links, points_df, config))
    return version.publish({"kind": "topology"})


def build_from_names(spark: SparkSession, settings: dict, store: TableStore) -> dict[str, str]:
    """Builds the network from and to tables that the session's catalog knows by name.

    Settings: ``source_ways`` and ``source_points`` name the inputs; ``nodes``,
    ``ways`` and ``links`` the outputs; ``resolution`` and ``prime`` are optional.
    Tables and views of the output names are replaced once all three new ones
    are written; a failure leaves the earlier three in place.  Returns the names
    under which those can still be read.
    """
    ways_df = tables.read_ways(spark, {"table": settings["source_ways"]})
    points_df = tables.read_points(spark, {"table": settings["source_points"]})
    write_topology(ways_df, points_df, store, _config(settings))
    return replace_tables(spark, {settings[name]: store.path(name) for name in ("nodes", "ways", "links")})


def read_topology(spark: SparkSession, folder: str | None = None, store: TableStore | None = None) -> Topology:
    """Stored tables with their explicit schemas, from a folder of tables or a store."""
    if store is not None:
        def read(name):
            return tables.read_parquet(spark, store.path(name), tables.SCHEMAS[name])
    else:
        def read(name):
            return tables.read_table(spark, folder, name)
    return Topology(nodes=read("topo_nodes"), ways=read("topo_ways"), way_nodes=read("topo_way_nodes"))


def export_osm(
    topo: Topology, path: str, options: ExportOptions = ExportOptions(), single_file: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Writes the stored topology as one OSM XML document.

    Returns ``(document, rejected)``: the written rows ``(section, id, xml)``
    (stored under the checkpoint folder, for reports on what was written)
    and the elements left out.  Rejected elements (duplicate ids, null
    coordinates) are left out and links to them dropped, so every reference
    in the file resolves.
    """
    spark = topo.nodes.sparkSession
    document = TableStore(spark, run_folder(spark, "document")).begin().write("sections", export.assemble_document(topo, options))
    osm_xml.write_osm_xml(document, path, single_file=single_file)
    return document, export.split_renderable(topo).filter(F.col("reason").isNotNull())


def convert(
    spark: SparkSession,
    ways_source,
    points_source,
    store_root: str,
    xml_path: str,
    config: TopologyConfig = TopologyConfig(),
    options: ExportOptions = ExportOptions(),
) -> dict:
    """The whole conversion: read, build, store the three tables, write the document.

    Geometry is decoded once: the link table is written first and nodes are
    aggregated from the stored links.  The three tables (with the set-aside
    report and the key check) become current together.  Raises when the
    build leaves key violations, after storing the list, so a broken network
    never reaches the document.
    """
    ways_df = tables.read_ways(spark, ways_source)
    points_df = tables.read_points(spark, points_source)
    # Links, the way table and the set-aside report all start from these rows.
    annotated = ways.annotate_ways(ways_df, config).persist(StorageLevel.MEMORY_AND_DISK)
    version = TableStore(spark, store_root).begin(keep=False)
    stored_links = version.write("topo_way_nodes", links.build_way_nodes(ways_df, config, annotated).select(
        "way_id", "node_id", "way_uuid", "position", "lon", "lat"
    ))
    node_df = tagged_nodes(stored_links, points_df, config)
    kept = ways.kept_ways(annotated).select("way_id", "way_uuid", "tags")
    stored_form = _stored_form(Topology(nodes=node_df, ways=kept, way_nodes=stored_links))
    stored_nodes = version.write("topo_nodes", stored_form["topo_nodes"])
    stored_ways = version.write("topo_ways", stored_form["topo_ways"])
    version.write("set_aside_ways", ways.set_aside_ways(annotated))
    violations = version.write("key_violations", audits.check_keys(stored_ways, stored_links, stored_nodes))
    annotated.unpersist()
    if violations.limit(1).count() > 0:  # the earlier tables stay current
        raise ValueError(f"topology has key violations; see {version.paths['key_violations']}")
    version.publish({"kind": "topology"})
    store = TableStore(spark, store_root)
    stored = read_topology(spark, store=store)
    document, rejected = export_osm(stored, xml_path, options)
    state = store.commit({"rejected_elements": rejected}, meta={"kind": "topology", "exported": xml_path})
    return {"state": state, "rejected": store.read("rejected_elements"), "topology": stored, "document": document}


def written_elements(document: DataFrame) -> DataFrame:
    """``(kind, id, section, ref_count, tag_count)`` of the element rows of a document.

    Counts come from the written text: values are escaped, so ``<nd `` and
    ``<tag `` only ever start a child element.
    """
    def occurrences(token: str):
        return ((F.length("xml") - F.length(F.replace(F.col("xml"), F.lit(token), F.lit("")))) / len(token)).cast("int")

    return document.filter(F.col("section").isin(1, 2)).select(
        F.when(F.col("section") == 1, F.lit("node")).otherwise(F.lit("way")).alias("kind"),
        "id",
        "section",
        occurrences("<nd ").alias("ref_count"),
        occurrences("<tag ").alias("tag_count"),
    )


def _config(settings: dict) -> TopologyConfig:
    return TopologyConfig(
        resolution=int(settings.get("resolution", TopologyConfig.resolution)),
        prime=int(settings.get("prime", TopologyConfig.prime)),
        layer_key=settings.get("layer_key", TopologyConfig.layer_key),
        start_layer_key=settings.get("start_layer_key", TopologyConfig.start_layer_key),
    )


def convert_from_settings(spark: SparkSession, settings: dict) -> dict:
    """Runs ``convert`` from one settings mapping (for example loaded from JSON).

    Keys: ``ways`` and ``points`` (sources; ``points`` optional), ``store``
    (folder of the committed tables), ``xml`` (document path), and optional
    ``resolution``, ``prime``, ``layer_key``, ``start_layer_key``, ``user``.
    """
    options = ExportOptions(user=settings.get("user", ExportOptions.user))
    return convert(spark, settings["ways"], settings.get("points"), settings["store"], settings["xml"], _config(settings), options)
