"""The node nearest to each point, at any distance.

Nodes and points lie on a sphere, and space is cut into cubes, each into 8 x 8
x 8 smaller ones, so neither poles nor the date line are borders.  The search
goes down from the largest cubes.  On each level a point keeps the cubes that
can hold its nearest node: those no further away than the node known to be
nearest so far, of which every cube names one.  Few cubes are left per level,
however far away the node and however many nodes there are, and no distance is
given up early.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

EARTH_RADIUS_M = 6_371_000.0
TIE_M = 0.001
SPLIT = 8
#: Cubes of the lowest level are about 390 m wide.
LEVELS = 5
#: Cubes and nodes up to this much further away than the best are kept: several times ``TIE_M``, as a share of the radius.
_SLACK = 1e-9
_AXES = ("px", "py", "pz")


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in metres between two places given in degrees, on a sphere."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _on_sphere(lon: Column, lat: Column) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]


def _cube(level: int) -> Column:
    """The number of the cube of a level that holds ``(px, py, pz)``: ``3 * level`` bits per axis."""
    side = 2.0 / SPLIT**level
    numbers = [F.least(F.floor((F.col(a) + 1) / side), F.lit(SPLIT**level - 1)).cast("bigint") for a in _AXES]
    return reduce(lambda cube, number: cube * SPLIT**level + number, numbers)


def _apart(cube: Column, level: int) -> Column:
    """The least straight distance from a point to a cube; the radius is 1."""
    side = 2.0 / SPLIT**level
    gaps = []
    for k, axis in enumerate(reversed(_AXES)):
        low = F.shiftright(cube, 3 * level * k).bitwiseAND(F.lit(SPLIT**level - 1)) * side - 1
        gaps.append(F.greatest(low - F.col(axis), F.col(axis) - (low + side), F.lit(0.0)))
    return F.sqrt(reduce(lambda a, b: a + b, [g * g for g in gaps]))


def _straight(place: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [(p - F.col(a)) * (p - F.col(a)) for a, p in zip(_AXES, place)]))


def _with_axes(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[c.alias(a) for a, c in zip(_AXES, _on_sphere(F.col("lon"), F.col("lat")))])


def nearest_nodes(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """``point_id, node_id, distance_m`` for every row of ``points`` (point_id, lon, lat).

    ``nodes`` holds ``node_id, lon, lat`` and is read once per level, so it
    should be a stored table.  Nodes less than a millimetre further away than
    the nearest tie with it, and the lowest ``node_id`` of them is taken.
    Places without coordinates take no part; without nodes there are no rows.
    """
    checkpoint_root(points.sparkSession)
    placed = lambda rows, key: rows.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(key, "lon", "lat")
    held = _with_axes(placed(nodes, "node_id"))
    of_point = Window.partitionBy("point_id")
    # All nodes share the one cube of level 0, and none is further away than the diameter.
    open_cubes = placed(points, "point_id").select("*", F.lit(0).cast("bigint").alias("cube"), F.lit(2.0).alias("best"))
    for level in range(1, LEVELS + 1):
        parts = held.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("part")).agg(F.min(F.struct("lon", "lat")).alias("node"))
        # A cube has at most 512 parts.  Together in one row, most are ruled out for a point before any row moves.
        inside = parts.groupBy("cube").agg(F.collect_list(F.struct("part", "node")).alias("parts"))
        on_sphere = lambda p: F.struct(p["part"].alias("part"), *[c.alias(a) for a, c in zip(_AXES, _on_sphere(p["node"]["lon"], p["node"]["lat"]))])
        inside = inside.select("cube", F.transform("parts", on_sphere).alias("parts"))
        if level <= 2:  # all points share few cubes here; a sphere meets at most 25,000 of the second level
            inside = F.broadcast(inside)
        near = _with_axes(open_cubes.join(inside, "cube"))
        reached = F.array_min(F.transform("parts", lambda p: _straight([p[a] for a in _AXES])))
        near = near.withColumn("best", F.least("best", reached))
        kept = F.filter("parts", lambda p: _apart(p["part"], level) <= F.col("best") + _SLACK)
        near = near.select("point_id", "lon", "lat", *_AXES, "best", F.explode(F.transform(kept, lambda p: p["part"])).alias("cube"))
        near = near.withColumn("best", F.min("best").over(of_point)).filter(_apart(F.col("cube"), level) <= F.col("best") + _SLACK)
        open_cubes = near.select("point_id", "lon", "lat", "cube", "best").checkpoint()
    inside = held.select(_cube(LEVELS).alias("cube"), "node_id", F.col("lon").alias("node_lon"), F.col("lat").alias("node_lat"))
    distance = great_circle_m(F.col("lon"), F.col("lat"), F.col("node_lon"), F.col("node_lat"))
    met = _with_axes(open_cubes.join(inside, "cube")).filter(_straight(_on_sphere(F.col("node_lon"), F.col("node_lat"))) <= F.col("best") + _SLACK)
    reached = met.select("point_id", "node_id", distance.alias("distance_m")).withColumn("best", F.min("distance_m").over(of_point))
    tied = reached.filter((F.col("distance_m") < F.col("best") + TIE_M) | (F.col("distance_m") == F.col("best")))
    first = F.min(F.struct("node_id", "distance_m"))
    return tied.groupBy("point_id").agg(first["node_id"].alias("node_id"), first["distance_m"].alias("distance_m"))
