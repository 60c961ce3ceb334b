"""Jobs over the raw way and point tables: decoding, ids, the built network
and its audits.  Each job takes a session and the folder holding the
tables (``ways.parquet``, ``points.parquet``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import TopologyConfig
from ..functions import ids
from ..functions import tags as tagfn
from ..operators import audits, crossings, links, nearest, nodes, points, vertices, ways
from ..plans.topology import build_from_names, write_topology
from ..session import run_folder
from ..sources import tables
from ..sources.store import TableStore

CONFIG = TopologyConfig()

# Tag keys that name the network class of a way, in order of precedence.
CLASS_KEYS = ["highway", "power", "waterway", "railway", "man_made"]


def _ways(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "ways")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "points")


def _annotated(spark, folder):
    return ways.annotate_ways(_ways(spark, folder), CONFIG)


def _links(spark, folder):
    w = _ways(spark, folder)
    return links.link_rows(w, CONFIG)


def _geometry_vertices(spark, folder) -> DataFrame:
    """Vertices of every distinct ``(way_id, way_uuid, geom)``; UUID lower-cased afterwards."""
    rows = _ways(spark, folder).select("way_id", "way_uuid", "geom").distinct()
    rows = rows.withColumn("way_uuid", F.lower("way_uuid"))
    return vertices.explode_geometry(rows, keep=["way_id", "way_uuid"])


def _row_vertices(spark, folder) -> DataFrame:
    """Vertices of every distinct input row with the row's layer (null when invalid)."""
    return links.layered_vertices(_annotated(spark, folder), CONFIG)


def explode_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return _geometry_vertices(spark, folder).select("way_id", "way_uuid", "part", "position", "lon", "lat")


def normalize_ways(spark: SparkSession, folder: str) -> DataFrame:
    return ways.normalize_ways(_ways(spark, folder))


def link_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _geometry_vertices(spark, folder)
        .filter(F.col("way_uuid").isNotNull())
        .select("way_id", "way_uuid", "position", "lon", "lat")
    )


def snap_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    v = links.with_cells(_geometry_vertices(spark, folder), CONFIG)
    return v.select("way_id", "position", "lon", "lat", "x", "y")


def resolve_layers(spark: SparkSession, folder: str) -> DataFrame:
    return _row_vertices(spark, folder).select("way_id", "position", "layer")


def assign_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    v = _row_vertices(spark, folder).filter(F.col("layer").isNotNull())
    v = links.with_node_ids(links.with_cells(v, CONFIG), CONFIG)
    return v.select("way_id", "position", "layer", "node_id")


def extract_int_tag(spark: SparkSession, folder: str) -> DataFrame:
    rows = _ways(spark, folder).select("way_id", "tags").distinct()
    rows = tagfn.with_tag_map(rows, "tags", "m")
    raw = F.col("m")[CONFIG.layer_key]
    value = ids.layer_value(raw)
    return rows.filter(raw.isNotNull()).select(
        "way_id",
        raw.alias("raw"),
        value.alias("value"),
        (value.isNotNull() & (value != 0)).alias("valid"),
    )


def invalid_layer_ways(spark: SparkSession, folder: str) -> DataFrame:
    rows = tagfn.with_tag_map(_ways(spark, folder).select("way_id", "tags"), "tags", "m")
    keyed = rows.select(
        "way_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("tag_key"), F.col("m")[k].alias("raw")) for k in (CONFIG.layer_key, CONFIG.start_layer_key)])).alias("e"),
    ).select("way_id", "e.tag_key", "e.raw")
    bad = keyed.filter(F.col("raw").isNotNull() & ~F.coalesce(ids.layer_is_valid(F.col("raw")), F.lit(False)))
    return bad.distinct()


def _stored(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Stores ``table`` and returns it as read back."""
    store = TableStore(spark, run_folder(spark, name.replace("_", "-")))
    store.commit({name: table})
    return store.read(name)


def build_way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The link table, built and stored."""
    return _stored(spark, "way_nodes", links.build_way_nodes(_ways(spark, folder), CONFIG))


def _way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The link table as a plan, for jobs that read it once."""
    return links.build_way_nodes(_ways(spark, folder), CONFIG)


def build_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.build_nodes(_way_nodes(spark, folder))


def junction_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.junction_nodes(_way_nodes(spark, folder))


def node_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return audits.node_degree_histogram(build_nodes(spark, folder))


def busiest_nodes_top(spark: SparkSession, folder: str) -> DataFrame:
    return audits.busiest_nodes_top(build_nodes(spark, folder), 10)


def closed_ways(spark: SparkSession, folder: str) -> DataFrame:
    return audits.closed_ways(_way_nodes(spark, folder))


def dead_end_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dead_end_nodes(build_way_nodes(spark, folder))


def repeated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_vertices(_way_nodes(spark, folder))


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.layer_summary(_links(spark, folder))


def layer_separated_cells(spark: SparkSession, folder: str) -> DataFrame:
    return audits.layer_separated_cells(_links(spark, folder))


def node_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.node_id_collisions(_links(spark, folder))


def near_miss_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return audits.near_miss_endpoints(_links(spark, folder))


def unconnected_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ways that cross on one layer where they have no common vertex."""
    return crossings.unconnected_crossings(_links(spark, folder))


def duplicate_way_uuids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_way_uuids(_ways(spark, folder))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _ways(spark, folder)
    link_df = build_way_nodes(spark, folder)
    return _stored(spark, "key_violations", audits.check_keys(ways.normalize_ways(w), link_df, nodes.build_nodes(link_df)))


def _described_rows(spark, folder) -> DataFrame:
    annotated = _annotated(spark, folder)
    return vertices.describe_geometry(
        annotated,
        keep=["way_id", "way_uuid", "tags", "bad_tags", "conflict", "layer_invalid"],
    )


def _split_and_store(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Writes clean rows and quarantined rows (with their reason) as two tables of
    one commit, then returns both, read back."""
    store = TableStore(spark, run_folder(spark, f"ingest-{name}"))
    version = store.begin(keep=False)
    clean = version.write(f"{name}_clean", rows.filter(F.col("reason").isNull()))
    quarantined = version.write(f"{name}_quarantine", rows.filter(F.col("reason").isNotNull()))
    version.publish({"source": name})
    return clean.unionByName(quarantined)


def ingest_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded distinct way rows; clean and quarantined rows are stored apart."""
    return _split_and_store(spark, ingest_way_rows(spark, folder), "ways")


def ingest_way_rows(spark: SparkSession, folder: str) -> DataFrame:
    d = _described_rows(spark, folder)
    reason = (
        F.when(F.col("conflict"), F.lit("duplicate_way_id"))
        .when(F.col("bad_tags"), F.lit("bad_tags"))
        .when(F.col("layer_invalid"), F.lit("invalid_layer"))
        .when(F.col("n_vertices") == 0, F.lit("no_vertices"))
        .when(F.col("way_uuid").isNull(), F.lit("missing_uuid"))
    )
    return d.select(
        "way_id",
        "way_uuid",
        F.when(F.col("geom_type") == "invalid", F.lit(None)).otherwise(F.col("geom_type")).alias("geom_type"),
        "n_vertices",
        "n_parts",
        F.when(F.col("bad_tags"), F.lit(None).cast(tagfn.TAG_MAP)).otherwise(F.col("tags")).alias("tags"),
        reason.alias("reason"),
    )


def geometry_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    d = vertices.describe_geometry(_ways(spark, folder).select("geom"), keep=[])
    return d.groupBy(
        F.coalesce("geom_type", F.lit("null")).alias("geom_type"), "byte_order", "has_srid", "has_z"
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def _distinct_tag_entries(spark, folder) -> DataFrame:
    rows = tagfn.with_tag_map(_ways(spark, folder).select("way_id", "tags").distinct(), "tags", "m")
    return rows.select("way_id", F.explode("m").alias("tag_key", "tag_value"))


def tag_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    e = _distinct_tag_entries(spark, folder)
    n_ways = e.groupBy("tag_key").agg(F.countDistinct("way_id").alias("n_ways"))
    n_values = e.filter(F.col("tag_value").isNotNull()).groupBy("tag_key").agg(
        F.countDistinct("tag_value").alias("n_values")
    )
    flags = (
        e.select(
            "tag_key",
            "way_id",
            F.col("tag_value").isNull().alias("is_null"),
            (F.col("tag_value") == "").alias("is_empty"),
        )
        .filter("is_null or is_empty")
        .distinct()
        .groupBy("tag_key")
        .agg(
            F.sum(F.col("is_null").cast("int")).cast("bigint").alias("n_null"),
            F.sum(F.coalesce(F.col("is_empty"), F.lit(False)).cast("int")).cast("bigint").alias("n_empty"),
        )
    )
    return (
        n_ways.join(n_values, "tag_key", "left")
        .join(flags, "tag_key", "left")
        .select(
            "tag_key",
            "n_ways",
            F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty"),
        )
    )


def way_class(m) -> F.Column:
    """``key=value`` of the first class key present with a non-null value, else ``untagged``."""
    expr = F.lit("untagged")
    for k in reversed(CLASS_KEYS):
        expr = F.when(m[k].isNotNull(), F.concat(F.lit(k + "="), m[k])).otherwise(expr)
    return expr


def way_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = tagfn.with_tag_map(_ways(spark, folder).distinct(), "tags", "m")
    classed = rows.select("way_id", "geom", way_class(F.col("m")).alias("way_class"))
    per_geom = vertices.count_vertices(classed.distinct(), keep=["way_id", "way_class"])
    n_ways = classed.groupBy("way_class").agg(F.countDistinct("way_id").alias("n_ways"))
    n_vert = per_geom.groupBy("way_class").agg(F.sum("n_vertices").cast("bigint").alias("n_vertices"))
    return n_ways.join(n_vert, "way_class").select("way_class", "n_ways", "n_vertices")


def _vertex_counts(spark, folder) -> DataFrame:
    rows = _ways(spark, folder).select("way_id", "geom").distinct()
    return vertices.count_vertices(rows, keep=["way_id"])


def longest_ways_top(spark: SparkSession, folder: str) -> DataFrame:
    return audits.longest_ways_top(_vertex_counts(spark, folder), 20)


def approx_distinct_nodes(spark: SparkSession, folder: str) -> DataFrame:
    link_df = _way_nodes(spark, folder)
    return link_df.agg(
        F.approx_count_distinct("node_id", 0.005).cast("double").alias("n_nodes"),
        F.count(F.lit(1)).alias("n_links"),
    )


def approx_vertex_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    per_way = _vertex_counts(spark, folder).groupBy("way_id").agg(F.max("n_vertices").alias("n"))
    qs = [0.5, 0.9, 0.99]
    est = per_way.filter("n > 0").agg(F.percentile_approx(F.col("n").cast("bigint"), qs, 10000).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("e")
    ).select(F.col("e.q").cast("double").alias("q"), F.col("e.value").cast("bigint").alias("value"))


_LEAST_SUPPORT = 1e-4  # Spark's frequent-items pass takes no less; every pair is counted then


def approx_frequent_tag_values(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Tag pairs on at least ``share`` of the ways.

    A frequent-items pass (bounded memory, at most ``1/support`` candidates)
    finds every pair above the threshold; only those candidates are then
    counted, through a broadcast semi-join of that bounded list.
    """
    e = (
        _distinct_tag_entries(spark, folder)
        .filter(F.col("tag_value").isNotNull())
        .select("way_id", F.to_json(F.array("tag_key", "tag_value")).alias("pair"))
        .distinct()
    )
    n_entries = e.count()
    n_ways = _ways(spark, folder).select("way_id").distinct().count()
    if not n_entries:
        return spark.createDataFrame([], "tag_key string, tag_value string, n_ways double")
    support = min(0.9 * share * n_ways / n_entries, 1.0)
    if support >= _LEAST_SUPPORT:
        candidates = e.stat.freqItems(["pair"], support).select(F.explode("pair_freqItems").alias("pair"))
        e = e.join(F.broadcast(candidates), "pair", "left_semi")
    counted = e.groupBy("pair").agg(F.count(F.lit(1)).alias("c"))
    kv = F.from_json("pair", "array<string>")
    return counted.filter(F.col("c") >= F.lit(share * n_ways)).select(
        kv[0].alias("tag_key"), kv[1].alias("tag_value"), F.col("c").cast("double").alias("n_ways")
    )


# --- points ---------------------------------------------------------------


def extract_point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return points.extract_point_coordinates(_points(spark, folder))


def key_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.key_points(_points(spark, folder), CONFIG)


def ingest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed distinct point rows; clean and quarantined rows are stored apart."""
    return _split_and_store(spark, points.ingest_points(_points(spark, folder), CONFIG), "points")


def shared_cell_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.shared_cell_points(_points(spark, folder), CONFIG)


def attach_point_tags(spark: SparkSession, folder: str) -> DataFrame:
    node_df = build_nodes(spark, folder).select("node_id")
    winners = nodes.winning_points(points.keyed_points(_points(spark, folder), CONFIG))
    matched = winners.join(node_df, "node_id", "left_semi")
    return matched.select("node_id", "point_id", "n_points", tagfn.normalize_tags(F.col("tags_text")).alias("tags"))


def point_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    keyed = points.keyed_points(_points(spark, folder), CONFIG).select("point_id", "node_id")
    node_ids = build_nodes(spark, folder).select("node_id", F.lit(True).alias("is_node"))
    flagged = keyed.join(node_ids, "node_id", "left").withColumn("is_node", F.coalesce("is_node", F.lit(False)))
    per_point = flagged.agg(
        F.countDistinct("point_id").alias("n_points"),
        F.countDistinct(F.when(~F.col("is_node"), F.col("point_id"))).alias("n_unmatched_points"),
    )
    per_node = (
        flagged.filter("is_node")
        .groupBy("node_id")
        .agg(F.countDistinct("point_id").alias("k"))
        .agg(
            F.count(F.lit(1)).alias("n_matched_nodes"),
            F.coalesce(F.sum((F.col("k") >= 2).cast("int")), F.lit(0)).cast("bigint").alias("n_contested_nodes"),
        )
    )
    both = per_point.unionByName(per_node, allowMissingColumns=True)
    return both.agg(
        F.max("n_points").alias("n_points"),
        F.max("n_matched_nodes").alias("n_matched_nodes"),
        F.max("n_contested_nodes").alias("n_contested_nodes"),
        F.max("n_unmatched_points").alias("n_unmatched_points"),
    )


def build_topology_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the network, stores its tables and the ways set aside together, and returns the stored nodes."""
    store = TableStore(spark, run_folder(spark, "topology"))
    write_topology(_ways(spark, folder), _points(spark, folder), store, CONFIG)
    return store.read("nodes")


def build_named_tables(spark: SparkSession, settings: dict) -> DataFrame:
    """Builds the network between tables known by name and returns its nodes with their number of ways.

    See ``plans.topology.build_from_names`` for the settings.
    """
    build_from_names(spark, settings, TableStore(spark, run_folder(spark, "named-topology")))
    linked = nodes.node_way_counts(spark.table(settings["links"])).select("node_id", "n_ways")
    return spark.table(settings["nodes"]).select("node_id", "lon", "lat", "tags").join(linked, "node_id")


def dropped_features(spark: SparkSession, folder: str) -> DataFrame:
    annotated = _annotated(spark, folder)
    link_df = links.build_way_nodes(_ways(spark, folder), CONFIG, annotated)
    counted = vertices.count_vertices(annotated, keep=["way_id", "way_uuid", "conflict", "layer_invalid"])
    rank = (
        F.when(F.col("conflict") | F.col("layer_invalid"), F.lit(1))
        .when(F.col("way_uuid").isNull(), F.lit(2))
        .when(F.col("n_vertices") == 0, F.lit(3))
    )
    per_way = counted.groupBy("way_id").agg(F.min(rank).alias("r"))
    dropped_ways = per_way.join(link_df.select("way_id"), "way_id", "left_anti").select(
        F.lit("way").alias("kind"),
        F.col("way_id").alias("id"),
        F.element_at(F.array(F.lit("set_aside"), F.lit("no_uuid"), F.lit("no_vertices")), F.col("r")).alias("reason"),
    )
    all_points = points.distinct_points(_points(spark, folder))
    no_geom = (
        all_points.groupBy("point_id")
        .agg(F.max((F.col("lon").isNotNull() & F.col("lat").isNotNull()).cast("int")).alias("usable"))
        .filter("usable = 0")
        .select(F.lit("point").alias("kind"), F.col("point_id").alias("id"), F.lit("no_geometry").alias("reason"))
    )
    keyed = points.keyed_points(_points(spark, folder), CONFIG)
    node_ids = nodes.build_nodes(link_df).select("node_id")
    no_node = keyed.join(node_ids, "node_id", "left_anti").select(
        F.lit("point").alias("kind"), F.col("point_id").alias("id"), F.lit("no_node").alias("reason")
    )
    winners = nodes.winning_points(keyed).join(node_ids, "node_id", "left_semi")
    outvoted = (
        keyed.join(node_ids, "node_id", "left_semi")
        .join(winners.select(F.col("point_id").alias("winner_id")), F.col("point_id") == F.col("winner_id"), "left_anti")
        .select(F.lit("point").alias("kind"), F.col("point_id").alias("id"), F.lit("outvoted").alias("reason"))
    )
    return dropped_ways.unionByName(no_geom).unionByName(no_node).unionByName(outvoted).distinct()


def nearest_nodes_for_points(spark: SparkSession, folder: str) -> DataFrame:
    """For every tagged point that falls on no node: the nearest node of layer 1, which could take its tags."""
    built = nodes.build_nodes(_links(spark, folder), F.bool_or(F.col("layer") == 1).alias("taggable"))
    node_df = _stored(spark, "placed_nodes", built.select("node_id", "lon", "lat", "taggable"))
    missed = points.keyed_points(_points(spark, folder), CONFIG).join(node_df, "node_id", "left_anti")
    return nearest.nearest_nodes(missed.select("point_id", "lon", "lat"), node_df.filter("taggable"))


def _class_inputs(spark, folder):
    from ..operators import classify

    rows = tables.read_table(spark, folder, "class_ways")
    annotated = ways.annotate_ways(rows, CONFIG)
    cells = _stored(spark, "class_cells", links.link_rows(rows, CONFIG, annotated).select(*links.LINK_COLUMNS, "layer"))
    features = _stored(spark, "way_features", classify.way_features(cells))
    labels = (
        ways.kept_ways(annotated)
        .select("way_id", classify.class_key(F.col("tags")).alias("way_class"))
        .groupBy("way_id")
        .agg(F.min("way_class").alias("way_class"))
    )
    return features, _stored(spark, "way_classes", labels)


def predict_way_class(spark: SparkSession, folder: str) -> DataFrame:
    """Network (road, power line, ...) of every line that names none, learnt from those that do."""
    from ..operators import classify

    features, labels = _class_inputs(spark, folder)
    tagged = labels.filter(F.col("way_class").isNotNull())
    trained = classify.train_way_classes(features, tagged)
    untagged = features.join(labels.filter(F.col("way_class").isNull()).select("way_id"), "way_id", "left_semi")
    return classify.predict_way_classes(trained, untagged)
