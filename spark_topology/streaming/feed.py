"""The edit feed as a stream.

Every query here checkpoints its progress and state, and every sink write
is keyed by the micro-batch id, so a query stopped at any point and started
again from its checkpoint neither loses nor double-applies a change.

Keyed tables are written as a log of per-batch folders (``batch=N``) and
read by taking, per key, the row of the latest batch: an upsert without
rewriting the table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ..config import TopologyConfig
from ..operators import changes as ch
from ..plans import feed as feedplan
from ..sources.store import TableStore
from ..sources.tables import WAY_CHANGES_SCHEMA

# How late a change may arrive (by its edit time) and still be counted.
LATE_ARRIVAL = "72 hours"


def read_feed_stream(spark: SparkSession, path: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(WAY_CHANGES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Reads a batch-log table: per key, the row written by the latest batch."""
    log = spark.read.parquet(root)
    value_cols = [c for c in log.columns if c not in keys and c != "batch"]
    best = F.max_by(F.struct(*value_cols), F.col("batch")).alias("v")
    return log.groupBy(*keys).agg(best).select(*keys, "v.*")


def start_way_state(feed: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the winning change of every way in a table keyed by ``way_id``.

    The winner is a streaming ``max`` over ``(version, changed_at,
    change_id, ...)``: re-delivered rows leave it unchanged and late rows
    win only by version, never by arrival.
    """
    rows = feed.select(
        "way_id",
        F.struct(
            "version",
            "changed_at",
            "change_id",
            F.lower("action").alias("action"),
            F.coalesce(F.size("geom"), F.lit(0)).cast("int").alias("n_vertices"),
            "tags",
        ).alias("c"),
    )
    state = rows.groupBy("way_id").agg(F.max("c").alias("w")).select("way_id", "w.*")
    writer = state.writeStream.outputMode("update").foreachBatch(_batch_writer(table_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_way_state(spark: SparkSession, table_root: str) -> DataFrame:
    """``way_id, change_id, version, action, changed_at, n_vertices, tags`` per way."""
    log = spark.read.parquet(table_root)
    best = F.max(F.struct("version", "changed_at", "change_id", "action", "n_vertices", "tags")).alias("w")
    return log.groupBy("way_id").agg(best).select(
        "way_id", "w.change_id", "w.version", "w.action", "w.changed_at", "w.n_vertices", "w.tags"
    )


def start_edit_activity(feed: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Edits per editor and hour, with window state kept for rows up to 72 hours late.

    Each change and each way of an editor's hour is one small row of state, so
    re-delivered rows count once and no row grows with an editor's activity.
    """
    seen = F.explode(
        F.array(
            F.struct(F.lit("change").alias("kind"), F.col("change_id").alias("id")),
            F.struct(F.lit("way").alias("kind"), F.col("way_id").alias("id")),
        )
    )
    once = (
        feed.withWatermark("changed_at", LATE_ARRIVAL)
        .select(F.window("changed_at", "1 hour").alias("w"), "user_id", seen.alias("seen"))
        .select("w", "user_id", "seen.kind", "seen.id")
        .dropDuplicates(["w", "user_id", "kind", "id"])
    )
    distinct = lambda kind: F.count(F.when(F.col("kind") == kind, F.col("id")))
    windows = (
        once.groupBy("w", "user_id")
        .agg(distinct("change").alias("n_changes"), distinct("way").alias("n_ways"))
        .select(F.col("w.start").alias("window_start"), "user_id", "n_changes", "n_ways")
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(_batch_writer(table_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_edit_activity(spark: SparkSession, table_root: str) -> DataFrame:
    log = spark.read.parquet(table_root)
    best = F.max_by(F.struct("n_changes", "n_ways"), F.col("batch")).alias("v")
    return log.groupBy("window_start", "user_id").agg(best).select("window_start", "user_id", "v.n_changes", "v.n_ways")


def start_topology_refresh(
    feed: DataFrame,
    store: TableStore,
    base_ways: DataFrame,
    points_df: DataFrame | None,
    checkpoint: str,
    config: TopologyConfig = TopologyConfig(),
    available_now: bool = True,
) -> StreamingQuery:
    """Applies each micro-batch of the feed to a stored network.

    Links of changed ways are replaced and only the nodes they touch are
    recomputed, links and nodes committed together.  A replayed batch finds
    its change ids already applied and changes nothing.
    """
    spark = feed.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = store.current() or {}
        if state.get("meta", {}).get("batch_id", -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            feedplan.refresh_topology(spark, store, base_ways, batch, points_df, config, {"batch_id": batch_id})
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
