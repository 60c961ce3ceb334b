"""Readers with explicit schemas for the input, edit-feed and stored-topology tables.

A *source* is a path (Parquet file or folder) or an existing DataFrame.
Reading with a declared schema means a file with a missing or retyped
column fails at once instead of silently producing nulls downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAYS_SCHEMA = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("way_uuid", T.StringType()),
        T.StructField("geom", T.BinaryType()),
        T.StructField("tags", T.StringType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("geom", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

VERTEX_ARRAY = T.ArrayType(
    T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
)

WAY_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("changeset_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("way_uuid", T.StringType()),
        T.StructField("geom", VERTEX_ARRAY),
        T.StructField("tags", T.StringType()),
    ]
)

TOPO_NODES_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", T.StringType()),
    ]
)

TOPO_WAYS_SCHEMA = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("way_uuid", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

TOPO_WAY_NODES_SCHEMA = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("way_uuid", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

SCHEMAS = {
    "ways": WAYS_SCHEMA,
    "class_ways": WAYS_SCHEMA,
    "points": POINTS_SCHEMA,
    "way_changes": WAY_CHANGES_SCHEMA,
    "topo_nodes": TOPO_NODES_SCHEMA,
    "topo_ways": TOPO_WAYS_SCHEMA,
    "topo_way_nodes": TOPO_WAY_NODES_SCHEMA,
}


def read_parquet(spark: SparkSession, source, schema: T.StructType) -> DataFrame:
    """A DataFrame source is projected onto the schema; a path is read with it."""
    if isinstance(source, DataFrame):
        return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(str(source))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables: ``name.parquet`` (file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name), SCHEMAS[name])


def _loaded(spark: SparkSession, source):
    """A source given as options, loaded: ``{"table": name}`` or options of a JDBC read."""
    if isinstance(source, dict):
        if "table" in source:
            return spark.table(source["table"])
        return spark.read.format("jdbc").options(**source).load()
    return source


def read_ways(spark: SparkSession, source) -> DataFrame:
    """Ways from a Parquet path, a named table, a JDBC option dict or a DataFrame.

    All but a path keep their geometry encoding (WKB binary, WKT text or a
    vertex array) and their tags type (JSON text or a map).  For a JDBC source,
    select the geometry as WKB (``ST_AsBinary``) and the UUID and tags as text in
    the ``query`` option; ``partitionColumn``/``numPartitions`` spread the read.
    """
    source = _loaded(spark, source)
    if isinstance(source, DataFrame):
        return source.select(
            F.col("way_id").cast("bigint").alias("way_id"),
            F.col("way_uuid").cast("string").alias("way_uuid"),
            "geom",
            "tags",
        )
    return read_parquet(spark, source, WAYS_SCHEMA)


def read_points(spark: SparkSession, source=None) -> DataFrame:
    """Tagged points from the same kinds of source as ways; none gives an empty table.

    Geometry is WKT text, WKB or ``struct<lon,lat>``, tags are JSON text or a map.
    """
    if source is None:
        return spark.createDataFrame([], POINTS_SCHEMA)
    source = _loaded(spark, source)
    if isinstance(source, DataFrame):
        is_map = isinstance(source.schema["tags"].dataType, T.MapType)
        tags = F.to_json("tags", {"ignoreNullFields": "false"}) if is_map else F.col("tags").cast("string")
        return source.select(F.col("point_id").cast("bigint").alias("point_id"), "geom", tags.alias("tags"))
    return read_parquet(spark, source, POINTS_SCHEMA)
