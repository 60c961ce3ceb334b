"""Graph analyses of a built network, as iterative DataFrame jobs.

The graph has one vertex per node and an undirected edge between the nodes
of every two consecutive links of a way (self-loops ignored).

* Components: large-star / small-star rounds (Kiveris et al., "Connected
  Components in MapReduce and Beyond", 2014), over the smallest nodes of the
  ways alone: consecutive links connect all nodes of a way, so a way stands
  for them, and ways with a common node are joined.  Rounds are logarithmic
  in practice, whatever the length of the lines.
* Hop distances: the graph is contracted to *key* nodes (way ends, nodes
  of several ways or several links, the source); chains between them
  become weighted edges, shortest distances are relaxed over that small
  graph, and chain interiors are filled in arithmetically.

Every round's result is checkpointed, so lineage stays flat and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root

#: Edges to a node with more of them than this are spread over all tasks.
CROWDED = 100_000

EDGES_PER_TASK = 1_000_000


def _fix(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and cuts its lineage.

    The input is cached first, so writing the checkpoint does not compute it
    a second time.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    fixed = cached.checkpoint(eager=True)
    cached.unpersist()
    return fixed


@contextmanager
def _planned_once(spark: SparkSession) -> Iterator[None]:
    """Checkpoints made inside keep how their rows are dealt out, which adaptive plans forget."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shortest_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``node_id, distance, start``: how far every node is from the nearest of ``starts`` (``node_id``), and which that is.

    ``edges`` holds ``a, b, length`` in both directions.  Edges and distances
    stay dealt out by node, so a round only moves the distances of nodes that
    came nearer in the round before.  Nodes out of reach give no row.
    """
    spark = edges.sparkSession
    edges = _fix(edges.filter("a <> b"))
    parts = max(spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK)
    zero = F.lit(0).cast(edges.schema["length"].dataType)
    nodes = edges.select(F.col("a").alias("node_id"), F.lit(None).cast("bigint").alias("start")).unionByName(
        starts.select("node_id", F.col("node_id").alias("start"))
    )
    with _planned_once(spark):
        edges = edges.repartition(parts, "a").groupBy("a", "b").agg(F.min("length").alias("length")).sortWithinPartitions("a").checkpoint()
        best = nodes.repartition(parts, "node_id").groupBy("node_id").agg(F.max("start").alias("start"))
        moved = F.col("start").isNotNull()
        best = best.select("node_id", F.when(moved, zero).alias("distance"), "start", moved.alias("moved")).sortWithinPartitions("node_id").checkpoint()
        while not best.filter("moved").isEmpty():
            reached = (
                best.filter("moved")
                .join(edges, F.col("node_id") == F.col("a"))
                .select(F.col("b").alias("node_id"), F.struct((F.col("distance") + F.col("length")).alias("distance"), "start").alias("way"))
                .repartition(parts, "node_id")
                .groupBy("node_id")
                .agg(F.min("way").alias("way"))
            )
            nearer = F.col("way").isNotNull() & (F.col("distance").isNull() | (F.col("way.distance") < F.col("distance")))
            best = best.drop("moved").join(reached, "node_id", "left").select(
                "node_id",
                F.when(nearer, F.col("way.distance")).otherwise(F.col("distance")).alias("distance"),
                F.when(nearer, F.col("way.start")).otherwise(F.col("start")).alias("start"),
                nearer.alias("moved"),
            ).checkpoint()
    return best.filter("start is not null").drop("moved")


def _large_star(edges: DataFrame, crowded: int) -> DataFrame:
    """Every ``src`` hangs on the smallest neighbour of its ``dst``, or on ``dst`` if that is smaller.

    In the end most nodes of a network hang on one.  Such nodes are few, so
    they are looked up in place instead of gathering their edges in one task.
    """
    low = edges.groupBy(F.col("src").alias("dst")).agg(F.min("dst").alias("m"))
    hubs = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > crowded).select("dst")
    hubs = F.broadcast(_fix(hubs.join(low, "dst", "left")))
    moved = edges.join(hubs.select("dst"), "dst", "left_anti").join(low, "dst", "left").unionByName(edges.join(hubs, "dst"))
    return moved.select("src", F.coalesce("m", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    joined = edges.join(low, "src")
    moved = joined.filter(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    kept = joined.select("src", F.col("m").alias("dst"))
    return moved.unionByName(kept).distinct()


def smallest_reachable(edges: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(src, dst)``: every node on an edge but each component's smallest, with that smallest node.

    ``edges`` holds undirected edges ``(src, dst)`` with ``src > dst``.  Rounds
    end when the edges form stars: no centre hangs on another node, and no
    node hangs on two centres.
    """
    edges = _fix(edges)
    while True:
        centres = edges.select(F.col("dst").alias("src")).distinct()
        chained = edges.join(centres, "src", "left_semi").limit(1)
        torn = edges.groupBy("src").agg(F.min("dst").alias("dst"), F.max("dst").alias("top")).filter("dst < top").limit(1)
        if chained.select("src").unionByName(torn.select("src")).isEmpty():
            return edges
        edges = _fix(_small_star(_large_star(edges, crowded)))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node_id, component_id)``: the smallest node id of each node's component."""
    of_way = F.min("node_id").over(Window.partitionBy("way_id"))
    lows = _fix(links.select("node_id", of_way.alias("low")).distinct())
    per_node = lows.groupBy("node_id").agg(F.min("low").alias("dst"), F.max("low").alias("top"))
    joined = lows.join(per_node.filter("dst < top"), "node_id").select(F.col("low").alias("src"), "dst")
    stars = smallest_reachable(joined.filter("src > dst").distinct())
    labels = stars.select("src", F.col("dst").alias("component_id"))
    return per_node.join(labels, F.col("dst") == F.col("src"), "left").select(
        "node_id", F.coalesce("component_id", "dst").alias("component_id")
    )


def component_sizes(links: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: nodes and distinct ways with a link to one of its nodes."""
    n_nodes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    # All nodes of a way are in one component.
    per_way = links.groupBy("way_id").agg(F.min("node_id").alias("node_id")).join(components, "node_id")
    n_ways = per_way.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_ways"))
    return n_nodes.join(n_ways, "component_id", "left").select(
        "component_id", "n_nodes", F.coalesce("n_ways", F.lit(0)).alias("n_ways")
    )


def hop_distances(links: DataFrame, source: int) -> DataFrame:
    """``(node_id, hops)`` for every node reachable from ``source`` (0 for the source)."""
    spark = links.sparkSession
    w = Window.partitionBy("way_id").orderBy("position", "node_id")
    seq = links.select("way_id", "node_id", "position").withColumn("r", F.row_number().over(w))
    stats = seq.groupBy("way_id").agg(F.max("r").alias("last_r"))
    per_node = seq.groupBy("node_id").agg(
        F.countDistinct("way_id").alias("n_ways"), F.count(F.lit(1)).alias("n_links")
    )
    seq = seq.join(stats, "way_id").join(per_node, "node_id")
    key = (
        (F.col("r") == 1)
        | (F.col("r") == F.col("last_r"))
        | (F.col("n_ways") > 1)
        | (F.col("n_links") > 1)
        | (F.col("node_id") == F.lit(source))
    )
    seq = _fix(seq.withColumn("is_key", key).select("way_id", "node_id", "r", "is_key"))
    if seq.filter(F.col("node_id") == F.lit(source)).limit(1).count() == 0:
        return spark.createDataFrame([], "node_id bigint, hops bigint")

    kw = Window.partitionBy("way_id").orderBy("r")
    keys = seq.filter("is_key").withColumn("next_node", F.lead("node_id").over(kw)).withColumn(
        "next_r", F.lead("r").over(kw)
    )
    chains = keys.filter(F.col("next_node").isNotNull() & (F.col("next_node") != F.col("node_id"))).select(
        F.col("node_id").alias("a"), F.col("next_node").alias("b"), (F.col("next_r") - F.col("r")).alias("w")
    )
    both = chains.unionByName(chains.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    found = shortest_distances(both.withColumnRenamed("w", "length"), spark.createDataFrame([(source,)], "node_id bigint"))
    dist = found.select("node_id", F.col("distance").alias("hops"))

    # Chain interiors: the nearer of the two key occurrences around them.
    marked = seq.withColumn("key_r", F.when(F.col("is_key"), F.col("r")))
    before = Window.partitionBy("way_id").orderBy("r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("way_id").orderBy("r").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    keyed = (
        marked.withColumn("prev", F.last(F.when(F.col("is_key"), F.struct("r", "node_id")), ignorenulls=True).over(before))
        .withColumn("next", F.first(F.when(F.col("is_key"), F.struct("r", "node_id")), ignorenulls=True).over(after))
        .filter(~F.col("is_key"))
    )
    d_prev = dist.select(F.col("node_id").alias("p_node"), F.col("hops").alias("p_hops"))
    d_next = dist.select(F.col("node_id").alias("n_node"), F.col("hops").alias("n_hops"))
    interior = (
        keyed.join(d_prev, F.col("prev.node_id") == F.col("p_node"), "left")
        .join(d_next, F.col("next.node_id") == F.col("n_node"), "left")
        .select(
            "node_id",
            F.least(
                F.col("p_hops") + (F.col("r") - F.col("prev.r")),
                F.col("n_hops") + (F.col("next.r") - F.col("r")),
            ).alias("hops"),
        )
        .filter(F.col("hops").isNotNull())
    )
    return dist.unionByName(interior).groupBy("node_id").agg(F.min("hops").cast("bigint").alias("hops"))
