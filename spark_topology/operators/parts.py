"""Multi-part ways cut into one way per line or ring.

One way over all parts would connect the end of each part with the start of
the next, across the gap between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .ranks import with_global_rank

HIGHEST_ID = 2**63 - 1


def numbered_parts(links: DataFrame, ways: DataFrame) -> DataFrame:
    """``way_id, part, first_position, new_way_id`` for every part with links (``way_id, part, position``).

    The lowest part keeps the way's id.  The others are numbered in order of
    way and part, beginning after the highest id in ``ways``; once ids run out
    there, they go on below the lowest one.
    """
    lowest = F.min("part").over(Window.partitionBy("way_id"))
    parts = links.groupBy("way_id", "part").agg(F.min("position").alias("first_position")).withColumn("lowest", lowest)
    ends = ways.agg(F.min("way_id").alias("low"), F.max("way_id").alias("high")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    room, rank = F.lit(HIGHEST_ID - max(high, 0)), F.col("rank")
    free = F.when(rank <= room, F.lit(max(high, 0)) + rank).otherwise(F.lit(min(low, 0)) - (rank - room))
    others = with_global_rank(parts.filter("part > lowest"), ["way_id", "part"], "rank").withColumn("new_way_id", free)
    same = parts.filter("part = lowest").withColumn("new_way_id", F.col("way_id"))
    columns = ["way_id", "part", "first_position", "new_way_id"]
    return same.select(columns).unionByName(others.select(columns))


def _part_uuid(part: Column) -> Column:
    """The way's UUID, or for a way made of a further part one that follows from both."""
    named = F.md5(F.concat_ws(":", "way_uuid", part.cast("string")))
    dashed = F.regexp_replace(named, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(F.col("new_way_id") == F.col("way_id"), F.col("way_uuid")).otherwise(dashed)


def split_links(links: DataFrame, parts: DataFrame) -> DataFrame:
    """Links under the ways that their parts become, with the way, part and position they come from."""
    return links.join(parts, ["way_id", "part"]).select(
        F.col("new_way_id").alias("way_id"),
        (F.col("position") - F.col("first_position") + 1).cast("int").alias("position"),
        "node_id",
        _part_uuid(F.col("part")).alias("way_uuid"),
        "lon",
        "lat",
        F.col("way_id").alias("old_way_id"),
        F.col("position").alias("old_position"),
        "part",
    )


def split_ways(ways: DataFrame, parts: DataFrame) -> DataFrame:
    """Ways (``way_id, way_uuid, tags``) with one row per part; those without links stay as they are."""
    return ways.join(parts, "way_id", "left").withColumn("new_way_id", F.coalesce("new_way_id", "way_id")).select(
        F.col("new_way_id").alias("way_id"), _part_uuid(F.col("part")).alias("way_uuid"), "tags"
    )
