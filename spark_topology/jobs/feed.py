"""Jobs over the edit feed (``way_changes``), alone or with the way and point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as ch
from ..operators import export
from ..operators.ranks import with_global_rank
from ..plans import feed as feedplan
from ..session import run_folder
from ..sources import osm_xml, tables
from ..sources.store import TableStore
from .stored import EXPORT_OPTIONS


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "way_changes")


def changeset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ch.changeset_summary(_feed(spark, folder))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return ch.late_change_report(_feed(spark, folder))


def version_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return ch.version_gap_report(_feed(spark, folder))


def apply_way_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the feed into a new snapshot store, runs the merge a second time
    (which applies nothing) and returns the committed snapshot."""
    store = TableStore(spark, run_folder(spark, "way-snapshot"))
    ways = tables.read_table(spark, folder, "ways")
    feed = _feed(spark, folder)
    feedplan.merge_way_changes(spark, store, ways, feed)
    feedplan.merge_way_changes(spark, store, ways, feed)
    return ch.snapshot_view(store.read("snapshot"))


def refresh_topology_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the network of the ways, applies the feed incrementally and returns the nodes."""
    store = TableStore(spark, run_folder(spark, "topology-refresh"))
    ways = tables.read_table(spark, folder, "ways")
    points = tables.read_table(spark, folder, "points")
    feedplan.refresh_topology(spark, store, ways, _feed(spark, folder), points)
    return store.read("nodes").select("node_id", "lon", "lat", "tags")


def export_osm_change(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the feed to the network, writes what changed as one change file and returns the changes in its order."""
    return write_osm_change(spark, folder, run_folder(spark, "osm-change"))


def write_osm_change(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """As ``export_osm_change``, with the network and ``changes.osc`` kept under ``root``."""
    ways, points = (tables.read_table(spark, folder, name) for name in ("ways", "points"))
    store = TableStore(spark, f"{root}/network")
    changes = feedplan.refresh_with_changes(spark, store, ways, _feed(spark, folder), points, EXPORT_OPTIONS)
    ranked = with_global_rank(changes, ["step", "id"], "seq").select("seq", "action", "kind", "id", "xml")
    numbered = store.begin().write("changes", ranked)
    osm_xml.write_osm_xml(export.change_document(numbered, EXPORT_OPTIONS), f"{root}/changes.osc")
    return numbered
