"""The nearest of several nodes for every node, along the ways.

The network is contracted to its *key* nodes: way ends, nodes of several
links and the places searched for.  Shortest distances spread from all
places at once over the edges between key nodes, where only nodes that came
nearer in one round pass their distance on in the next.  The nodes between
two key nodes then take the shorter way to either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .graph import _fix, shortest_distances
from .routing import great_circle_m


def _measured(links: DataFrame, nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Links with the metres from the start of their way, and the key nodes before and after them."""
    met = links.groupBy("node_id").agg((F.count(F.lit(1)) > 1).alias("met"))
    cut = F.col("met") | F.col("place").isNotNull()
    known = (
        nodes.select("node_id", "lon", "lat")
        .join(met, "node_id")
        .join(places.select("node_id", F.lit(True).alias("place")), "node_id", "left")
        .select("node_id", "lon", "lat", cut.alias("cut"))
    )
    along = Window.partitionBy("way_id").orderBy("position")
    before, after = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    step = great_circle_m(F.lag("lon").over(along), F.lag("lat").over(along), F.col("lon"), F.col("lat"))
    end = F.lag("node_id").over(along).isNull() | F.lead("node_id").over(along).isNull()
    rows = (
        links.select("way_id", "position", "node_id")
        .join(known, "node_id")
        .withColumn("step", F.coalesce(step, F.lit(0.0)))
        .withColumn("key", F.col("cut") | end)
        .withColumn("at", F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    stop = F.when(F.col("key"), F.struct("node_id", "at"))
    return rows.select(
        "node_id", "key", "at", F.last(stop, ignorenulls=True).over(before).alias("before"), F.first(stop, ignorenulls=True).over(after).alias("after")
    )


def nearest_along_ways(links: DataFrame, nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``node_id, place_id, distance_m``: for every node the nearest of ``places`` (``node_id``) along the ways.

    Links at consecutive positions of a way are joined in both directions, by
    the great-circle distance of their nodes.  Nodes that reach no place give
    no row.
    """
    rows = _fix(_measured(links, nodes, places))
    back = F.col("at") - F.col("before.at")
    legs = rows.filter("key and before is not null").select(F.col("before.node_id").alias("a"), F.col("node_id").alias("b"), back.alias("length"))
    both = legs.unionByName(legs.select(F.col("b").alias("a"), F.col("a").alias("b"), "length"))
    best = shortest_distances(both, places).select("node_id", F.col("start").alias("place_id"), F.col("distance").alias("distance_m"))

    inner = rows.filter("not key")
    from_key = inner.select("node_id", F.col("before.node_id").alias("from"), back.alias("leg")).unionByName(
        inner.select("node_id", F.col("after.node_id").alias("from"), (F.col("after.at") - F.col("at")).alias("leg"))
    )
    ends = best.select(F.col("node_id").alias("from"), "distance_m", "place_id")
    between = (
        from_key.join(ends, "from")
        .groupBy("node_id")
        .agg(F.min(F.struct((F.col("distance_m") + F.col("leg")).alias("distance_m"), "place_id")).alias("n"))
    )
    return best.select("node_id", "place_id", "distance_m").unionByName(between.select("node_id", "n.place_id", "n.distance_m"))
