"""Applying the edit feed to a stored way snapshot and to a stored network.

Both pipelines commit through a ``TableStore``: the new tables and the ids
of the changes applied become current together, so a rerun over the same
feed applies nothing twice and a failed run leaves the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ExportOptions, TopologyConfig
from ..operators import changes as ch
from ..operators import export, links, ways
from ..operators.export import Topology
from ..sources.store import TableStore, Version
from .topology import tagged_nodes

WINNER_COLUMNS = ["way_id"] + ch.CHANGE_FIELDS


def merge_way_changes(spark: SparkSession, store: TableStore, base_ways: DataFrame, feed: DataFrame) -> dict:
    """Merges not-yet-applied changes into the stored snapshot and makes it current."""
    version = _merged(store, base_ways, feed)[0]
    return version.publish({"step": "merge"})


def _merged(store: TableStore, base_ways: DataFrame, feed: DataFrame) -> tuple[Version, DataFrame, DataFrame]:
    """A version with not-yet-applied changes merged, not yet current; its snapshot and changed ways.

    Stored: ``base_ways`` (the input the snapshot started from), ``winners``
    (winning change per way so far), ``applied`` (change ids) and
    ``snapshot``.
    """
    if not store.has("base_ways"):
        store.commit({"base_ways": base_ways.select("way_id", "way_uuid", "geom", "tags")}, meta={"step": "init"})
    new = ch.distinct_changes(feed)
    if store.has("applied"):
        new = new.join(store.read("applied"), "change_id", "left_anti")
    new = new.select(*WINNER_COLUMNS)
    candidates = new
    if store.has("winners"):
        candidates = store.read("winners").select(*WINNER_COLUMNS).unionByName(new)
    version = store.begin()
    # Stored first: the size of stored rows is known, so few changes go to the ways and not all ways to them.
    winners = version.write("winners", ch.winning_changes(candidates).select(*WINNER_COLUMNS))
    applied = new.select("change_id")
    if store.has("applied"):
        applied = store.read("applied").unionByName(applied)
    snapshot = ch.snapshot_rows(store.read("base_ways"), winners)
    changed = new.select("way_id").distinct()
    version.write("applied", applied)
    return version, version.write("snapshot", snapshot), version.write("changed_ways", changed)


def _build_once(store: TableStore, base_ways: DataFrame, points_df: DataFrame | None, config: TopologyConfig) -> None:
    """Stores the network of ``base_ways`` unless the store holds one."""
    if store.has("links"):
        return
    version = store.begin()
    version.write("base_ways", base_ways.select("way_id", "way_uuid", "geom", "tags"))
    stored_links = version.write("links", links.build_way_nodes(base_ways, config))
    version.write("nodes", tagged_nodes(stored_links, points_df, config))
    version.publish({"step": "full build"})


def refresh_topology(
    spark: SparkSession,
    store: TableStore,
    base_ways: DataFrame,
    feed: DataFrame,
    points_df: DataFrame | None,
    config: TopologyConfig = TopologyConfig(),
    meta: dict | None = None,
) -> dict:
    """Keeps stored links and nodes equal to a full build of the merged snapshot,
    recomputing only what the changed ways touch.

    The applied changes, the snapshot, the links and the nodes become current
    together, so a run that stops half-way is repeated in full.
    """
    _build_once(store, base_ways, points_df, config)
    version, snapshot, changed = _merged(store, base_ways, feed)
    # Every changed way has a winning change, so unchanged rows need not meet the changed ways.
    fresh = version.write("fresh_links", ch.snapshot_links(snapshot.filter("from_change").join(changed, "way_id", "left_semi"), config))
    marked = store.read("links").join(changed.withColumn("replaced", F.lit(True)), "way_id", "left")
    replaced, all_links = version.write_split(("replaced_links", "links"), marked, "replaced", fresh)
    touched = version.write("touched_nodes", replaced.select("node_id").unionByName(fresh.select("node_id")).distinct())
    version.write("nodes", ch.refresh_nodes(store.read("nodes"), all_links, touched, points_df, config))
    return version.publish({"step": "refresh", **(meta or {})})


def refresh_with_changes(
    spark: SparkSession,
    store: TableStore,
    base_ways: DataFrame,
    feed: DataFrame,
    points_df: DataFrame | None,
    options: ExportOptions,
    config: TopologyConfig = TopologyConfig(),
) -> DataFrame:
    """Refreshes the stored network and returns what that changed in its document.

    See ``operators.export.element_changes``.  Only ways in the feed and the
    nodes they touched before or touch now are rendered and compared; nothing
    else can have changed.
    """
    _build_once(store, base_ways, points_df, config)

    def network() -> Topology:
        rows = store.read("snapshot") if store.has("snapshot") else ways.distinct_rows(store.read("base_ways"))
        return Topology(store.read("nodes"), rows.select("way_id", "tags"), store.read("links"))

    old = network()
    refresh_topology(spark, store, base_ways, feed, points_df, config)
    new, changed = network(), store.read("changed_ways")
    # The touched parts are stored, as rendering reads them several times.
    parts = store.begin()
    touched = store.read("touched_nodes")

    def part(name: str, whole: Topology, part_links: DataFrame) -> DataFrame:
        nodes = parts.write(f"{name}_nodes", whole.nodes.join(touched, "node_id", "left_semi"))
        rows = parts.write(f"{name}_ways", whole.ways.join(changed, "way_id", "left_semi"))
        return export.rendered_elements(Topology(nodes, rows, part_links), options)

    return export.element_changes(part("old", old, store.read("replaced_links")), part("new", new, store.read("fresh_links")))
