"""Way tables: normalisation, deduplication and the rows a build sets aside.

A build keeps a way when its ``way_id`` is carried by one distinct input row
(exact repeated rows count once) and its layer tags are valid.  Rows that
differ under one ``way_id`` are a key conflict: none of them is trusted, so
the id is set aside and reported instead of silently keeping one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import TopologyConfig
from ..functions import ids, tags


def normalize_ways(ways: DataFrame) -> DataFrame:
    """Every input row, UUID lower-cased and tags parsed to a map (null tags: empty map)."""
    out = ways.select(
        F.col("way_id").cast("bigint").alias("way_id"),
        F.lower("way_uuid").alias("way_uuid"),
        "geom",
        F.col("tags").alias("tags_in"),
    )
    return tags.with_tag_map(out, "tags_in", "tags").drop("tags_in")


def distinct_rows(ways: DataFrame) -> DataFrame:
    """Input rows with exact repeats removed (partial dedup runs before the shuffle)."""
    return ways.select(F.col("way_id").cast("bigint").alias("way_id"), "way_uuid", "geom", "tags").distinct()


def conflicting_way_ids(ways: DataFrame) -> DataFrame:
    """``way_id`` values carried by two or more distinct rows, decided exactly.

    One aggregate per ``way_id`` over a 64-bit row hash moves only ids and
    hashes.  Ids whose rows hash differently certainly carry different rows.
    Ids with repeated rows that all hash alike (exact copies, or in theory a
    collision) are the only ones whose full rows are compared.
    """
    rows = ways.select(F.col("way_id").cast("bigint").alias("way_id"), "way_uuid", "geom", "tags")
    h = F.xxhash64("way_uuid", "geom", "tags")
    stats = rows.groupBy("way_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(h).alias("lo"), F.max(h).alias("hi")
    )
    differ = stats.filter(F.col("lo") != F.col("hi")).select("way_id")
    alike = stats.filter((F.col("n") > 1) & (F.col("lo") == F.col("hi"))).select("way_id")
    checked = (
        rows.join(alike, "way_id", "left_semi")
        .distinct()
        .groupBy("way_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("way_id")
    )
    return differ.unionByName(checked)


def annotate_ways(ways: DataFrame, config: TopologyConfig = TopologyConfig()) -> DataFrame:
    """Distinct input rows with everything a build decides per row.

    Columns: ``way_id, way_uuid`` (lower-cased), ``geom``, ``tags_text`` (as
    given), ``tags`` (map), ``bad_tags``, ``conflict`` (another distinct row
    shares the id), ``layer_invalid``, ``way_layer``, ``start_layer``.

    Rows are shuffled once, by their id: copies and conflicts both meet there.
    """
    rows = distinct_rows(ways.withColumn("way_id", F.col("way_id").cast("bigint")).repartition("way_id"))
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("way_id"))
    joined = rows.withColumn("conflict", F.col("way_id").isNotNull() & (n_rows > 1)).select(
        "way_id",
        F.lower("way_uuid").alias("way_uuid"),
        "geom",
        F.col("tags").alias("tags_text"),
        "conflict",
    )
    out = (
        tags.with_tag_map(joined, "tags_text", "tags", null_when_bad=True)
        .withColumn("bad_tags", F.col("tags").isNull())
        .withColumn("tags", F.coalesce("tags", tags.empty_tags()))
        .withColumn(
            "layer_invalid", ids.layer_tags_invalid(F.col("tags"), config.layer_key, config.start_layer_key)
        )
        .withColumn("way_layer", ids.layer_value(F.col("tags")[config.layer_key]))
        .withColumn("start_layer", ids.layer_value(F.col("tags")[config.start_layer_key]))
    )
    return out


def set_aside_reason() -> Column:
    """Why a build sets a distinct way row aside, or null when it keeps it."""
    return (
        F.when(F.col("conflict"), F.lit("duplicate_way_id"))
        .when(F.col("layer_invalid"), F.lit("invalid_layer"))
    )


def set_aside_ways(annotated: DataFrame) -> DataFrame:
    """``(way_id, reason)`` for every way a build leaves out of the network."""
    return (
        annotated.select("way_id", set_aside_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("way_id")
        .agg(F.min("reason").alias("reason"))
    )


def kept_ways(annotated: DataFrame) -> DataFrame:
    """Distinct rows a build keeps (UUID not required here)."""
    return annotated.filter(~F.col("conflict") & ~F.col("layer_invalid"))
