"""Audits and summaries of a built network.

All of them are group-bys and equi-joins on the link table.  Counts of
distinct ways per node go through a ``(node_id, way_id)`` pre-aggregation,
so a node where a third of all links meet never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .nodes import node_way_counts


def junction_nodes(links: DataFrame) -> DataFrame:
    """Nodes linked to two or more distinct ways, with ``n_ways`` and ``n_links``."""
    return node_way_counts(links).filter(F.col("n_ways") >= 2).select("node_id", "n_ways", "n_links")


def node_degree_histogram(nodes: DataFrame) -> DataFrame:
    """Number of nodes per ``n_ways`` value."""
    return nodes.groupBy(F.col("n_ways").alias("degree")).agg(F.count(F.lit(1)).alias("n_nodes"))


def busiest_nodes_top(nodes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most distinct ways (ties by ascending id), ranked from 1."""
    top = nodes.orderBy(F.col("n_ways").desc(), F.col("node_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_ways").desc(), F.col("node_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "node_id", "n_ways", "lon", "lat")


def way_ends(links: DataFrame) -> DataFrame:
    """Per way: number of links, first and last position and the node at each end."""
    first = F.min(F.struct("position", "node_id"))
    last = F.max(F.struct("position", "node_id"))
    return links.groupBy("way_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        first["position"].alias("first_position"),
        first["node_id"].alias("first_node"),
        last["position"].alias("last_position"),
        last["node_id"].alias("last_node"),
    )


def closed_ways(links: DataFrame) -> DataFrame:
    """Ways of two or more links whose first and last links share a node."""
    ends = way_ends(links)
    return ends.filter((F.col("n_links") >= 2) & (F.col("first_node") == F.col("last_node"))).select("way_id", "n_links")


def dead_end_nodes(links: DataFrame) -> DataFrame:
    """Way ends that touch no other way, for ways whose two ends differ."""
    ends = way_ends(links).filter((F.col("n_links") >= 2) & (F.col("first_node") != F.col("last_node")))
    end_nodes = ends.select("way_id", F.explode(F.array("first_node", "last_node")).alias("node_id")).distinct()
    lonely = node_way_counts(links).filter(F.col("n_ways") == 1).select("node_id")
    return end_nodes.join(lonely, "node_id", "left_semi").select("node_id", "way_id")


def repeated_vertices(links: DataFrame) -> DataFrame:
    """Links whose node equals that of the link just before them in the same way."""
    w = Window.partitionBy("way_id").orderBy("position")
    prev = links.select("way_id", "position", "node_id", F.lag("node_id").over(w).alias("prev_node"))
    return prev.filter(F.col("node_id") == F.col("prev_node")).select("way_id", "position", "node_id")


def layer_summary(cells: DataFrame) -> DataFrame:
    """Per layer: distinct ways, links and distinct nodes."""
    return cells.groupBy("layer").agg(
        F.countDistinct("way_id").alias("n_ways"),
        F.count(F.lit(1)).alias("n_links"),
        F.countDistinct("node_id").alias("n_nodes"),
    )


def layer_separated_cells(cells: DataFrame) -> DataFrame:
    """Grid cells holding links on two or more layers: crossings kept apart by layer tags."""
    per_layer = cells.groupBy("x", "y", "layer").agg(F.count(F.lit(1)).alias("k"))
    multi = (
        per_layer.groupBy("x", "y")
        .agg(
            F.count(F.lit(1)).alias("n_layers"),
            F.min("layer").alias("min_layer"),
            F.max("layer").alias("max_layer"),
        )
        .filter(F.col("n_layers") >= 2)
    )
    ways = cells.select("x", "y", "way_id").join(multi.select("x", "y"), ["x", "y"], "left_semi")
    n_ways = ways.groupBy("x", "y").agg(F.countDistinct("way_id").alias("n_ways"))
    return multi.join(n_ways, ["x", "y"]).select("x", "y", "n_layers", "n_ways", "min_layer", "max_layer")


def node_id_collisions(cells: DataFrame) -> DataFrame:
    """Node ids reached from two or more distinct ``(x, y, layer)`` cells.

    One pass: both distinct counts are pre-aggregated on their own keys
    before the shuffle on ``node_id``.
    """
    per_node = cells.groupBy("node_id").agg(
        F.countDistinct("x", "y", "layer").alias("n_cells"),
        F.countDistinct("way_id").alias("n_ways"),
    )
    return per_node.filter(F.col("n_cells") >= 2).select("node_id", "n_cells", "n_ways")


def _end_cells(cells: DataFrame) -> DataFrame:
    """``way_id, node_id, x, y, layer`` of the first and last link of every way."""
    ends = way_ends(cells.select("way_id", "position", "node_id"))
    return cells.join(
        ends.select("way_id", F.explode(F.array("first_position", "last_position")).alias("position")),
        ["way_id", "position"],
        "left_semi",
    ).select("way_id", "node_id", "x", "y", "layer").distinct()


def _beside(places: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of rows in neighbouring cells of one layer, ``columns`` as ``<name>_a`` and ``<name>_b``.

    Each row is joined against four of the eight cells around it, an
    equi-join on ``(layer, x, y)``; the other four find the same pairs from
    their side.  Rows in one cell form no pairs.
    """
    offsets = F.explode(
        F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    )
    side = lambda k: [F.col(c).alias(f"{c}_{k}") for c in columns]
    probes = places.select(*side("a"), "layer", "x", "y", offsets.alias("o")).withColumn("x", F.col("x") + F.col("o.dx"))
    probes = probes.withColumn("y", F.col("y") + F.col("o.dy")).drop("o")
    return probes.join(places.select(*side("b"), "layer", "x", "y"), ["layer", "x", "y"])


def near_miss_nodes(cells: DataFrame) -> DataFrame:
    """``(src, dst)``, ``src > dst``: the nodes that ``near_miss_endpoints`` pairs, whatever the ways.

    Ends are first reduced to one row per node, so two crowded neighbours
    give one pair.  Two nodes pair up unless one and the same way is all that
    ends at both.
    """
    places = _end_cells(cells).groupBy("node_id", "x", "y", "layer").agg(
        F.min("way_id").alias("low_way"), F.max("way_id").alias("high_way")
    )
    pairs = _beside(places, ["node_id", "low_way", "high_way"]).filter(
        (F.col("node_id_a") != F.col("node_id_b"))
        & ((F.col("low_way_a") != F.col("high_way_b")) | (F.col("high_way_a") != F.col("low_way_b")))
    )
    return pairs.select(
        F.greatest("node_id_a", "node_id_b").alias("src"), F.least("node_id_a", "node_id_b").alias("dst")
    ).distinct()


def near_miss_endpoints(cells: DataFrame) -> DataFrame:
    """Unconnected way ends of different ways in neighbouring cells on one layer."""
    pairs = _beside(_end_cells(cells), ["way_id", "node_id"]).filter(
        (F.col("way_id_a") != F.col("way_id_b")) & (F.col("node_id_a") != F.col("node_id_b"))
    )
    ends_of = [F.struct(F.col(f"node_id_{k}").alias("n"), F.col(f"way_id_{k}").alias("w")) for k in "ab"]
    low, high = F.least(*ends_of), F.greatest(*ends_of)
    return pairs.select(low.alias("l"), high.alias("h")).select(
        F.col("l.n").alias("node_a"), F.col("l.w").alias("way_a"), F.col("h.n").alias("node_b"), F.col("h.w").alias("way_b")
    ).distinct()


def duplicate_way_uuids(ways: DataFrame) -> DataFrame:
    """Lower-cased UUIDs carried by two or more distinct way ids."""
    rows = ways.filter(F.col("way_uuid").isNotNull()).select(F.lower("way_uuid").alias("way_uuid"), "way_id")
    per_way = rows.groupBy("way_uuid", "way_id").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_way.groupBy("way_uuid")
        .agg(F.count(F.lit(1)).alias("n_ways"), F.sum("k").alias("n_rows"))
        .filter(F.col("n_ways") >= 2)
    )


def _violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.filter((F.col("n") > 1) | any_null).select(
        F.lit(table).alias("table_name"), key_text.alias("key"), "n"
    )


def check_keys(ways: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key values carried by more than one row of their table, or null."""
    return (
        _violations(ways, "ways", ["way_id"])
        .unionByName(_violations(links, "links", ["way_id", "node_id", "position"]))
        .unionByName(_violations(nodes, "nodes", ["node_id"]))
    )


def longest_ways_top(vertex_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` way ids with the most vertices (ties by ascending id), ranked from 1."""
    per_way = vertex_counts.groupBy("way_id").agg(F.max("n_vertices").cast("bigint").alias("n_vertices"))
    top = per_way.filter(F.col("n_vertices") > 0).orderBy(F.col("n_vertices").desc(), "way_id").limit(k)
    w = Window.orderBy(F.col("n_vertices").desc(), F.col("way_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "way_id", "n_vertices")
