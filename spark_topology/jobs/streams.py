"""Jobs that run streaming queries or write a full conversion, then return
what the run left in its tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranks import with_global_rank
from ..plans.topology import convert, written_elements
from ..session import run_folder
from ..sources import tables
from ..sources.store import TableStore, is_folder
from ..streaming import feed as feedstream
from .stored import EXPORT_OPTIONS

FEED_FILE = "way_changes.parquet"


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    path = tables.table_path(folder, "way_changes")
    if is_folder(spark, path):
        return feedstream.read_feed_stream(spark, path)
    return feedstream.read_feed_stream(spark, folder, file_glob=FEED_FILE)


def stream_way_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "way-state")
    q = feedstream.start_way_state(_feed_stream(spark, folder), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    # A restart from the checkpoint finds nothing new and writes nothing twice.
    q = feedstream.start_way_state(_feed_stream(spark, folder), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return feedstream.read_way_state(spark, f"{run}/table")


def stream_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "edit-activity")
    q = feedstream.start_edit_activity(_feed_stream(spark, folder), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return feedstream.read_edit_activity(spark, f"{run}/table")


def stream_topology_refresh(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "topology-stream")
    store = TableStore(spark, f"{run}/store")
    ways = tables.read_table(spark, folder, "ways")
    points = tables.read_table(spark, folder, "points")
    q = feedstream.start_topology_refresh(_feed_stream(spark, folder), store, ways, points, f"{run}/checkpoint")
    q.awaitTermination()
    return store.read("nodes").select("node_id", "lon", "lat", "tags")


def convert_network(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole conversion and lists the elements of the written document in order."""
    run = run_folder(spark, "conversion")
    result = convert(
        spark,
        tables.table_path(folder, "ways"),
        tables.table_path(folder, "points"),
        f"{run}/store",
        f"{run}/network.osm",
        options=EXPORT_OPTIONS,
    )
    elements = written_elements(result["document"])
    ranked = with_global_rank(elements, ["section", "id"], "seq")
    return ranked.select("kind", F.col("id").alias("element_id"), "seq", "ref_count", "tag_count")
