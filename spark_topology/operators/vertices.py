"""Geometry to vertex rows.

Binary geometry (WKB/EWKB) is decoded in Arrow batches inside tasks; vertex
arrays (``array<struct<lon,lat>>``) are exploded with ``posexplode`` in the
JVM.  Either way the result has one row per vertex with its ``part`` (the
point, line or ring it belongs to) and its running ``position`` from 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import wkb
from ..functions.wkb import describe_batch, explode_batch

# The decoder travels with each task, so executors need numpy and pyarrow
# but not this package installed.
cloudpickle.register_pickle_by_value(wkb)

VERTEX_FIELDS = [
    T.StructField("part", T.IntegerType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
]

GEOMETRY_INFO = T.StructType(
    [
        T.StructField("geom_type", T.StringType()),
        T.StructField("n_vertices", T.IntegerType()),
        T.StructField("n_parts", T.IntegerType()),
        T.StructField("byte_order", T.StringType()),
        T.StructField("has_srid", T.BooleanType()),
        T.StructField("has_z", T.BooleanType()),
    ]
)


def _explode_binary(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    fields = [df.schema[k] for k in keep]
    out_schema = T.StructType(fields + VERTEX_FIELDS)
    names = keep + [f.name for f in VERTEX_FIELDS]

    def explode(batches):
        for batch in (b.slice(*part) for b in batches for part in wkb.slices(b.column(geom))):
            row, part, position, lon, lat = explode_batch(batch.column(geom))
            index = pa.array(row, type=pa.int64())
            cols = [batch.column(k).take(index) for k in keep]
            cols += [pa.array(part), pa.array(position), pa.array(lon), pa.array(lat)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.select(*keep, geom).mapInArrow(explode, out_schema)


def _explode_array(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """Vertex arrays: vertices with a null coordinate are left out, positions renumbered."""
    clean = F.filter(F.col(geom), lambda v: v["lon"].isNotNull() & v["lat"].isNotNull())
    return df.select(*keep, F.posexplode(clean).alias("pos0", "v")).select(
        *keep,
        F.lit(1).alias("part"),
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("v.lon").alias("lon"),
        F.col("v.lat").alias("lat"),
    )


# A WKT coordinate tuple: X and Y captured, an optional Z and M consumed.
_WKT_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_WKT_TUPLE = rf"({_WKT_NUMBER})\s+({_WKT_NUMBER})(?:\s+{_WKT_NUMBER}){{0,2}}"


def _explode_wkt(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """WKT text (optionally with an ``SRID=n;`` prefix), decoded with string functions.

    Each parenthesised coordinate list is one part (a line, a ring, a
    point); ``EMPTY`` and unparseable text give no rows.
    """
    body = F.regexp_replace(F.col(geom), r"^\s*(?:[Ss][Rr][Ii][Dd]\s*=\s*[0-9]+\s*;)?\s*[A-Za-z ]*", "")
    parts = F.split(F.regexp_replace(body, r"^[\s(]+|[\s)]+$", ""), r"\)\s*,\s*\(+|\)+\s*,\s*\(")
    vertices = F.flatten(
        F.transform(
            parts,
            lambda p, i: F.transform(
                F.arrays_zip(
                    F.regexp_extract_all(p, F.lit(_WKT_TUPLE), 1).alias("x"),
                    F.regexp_extract_all(p, F.lit(_WKT_TUPLE), 2).alias("y"),
                ),
                lambda c: F.struct(
                    (i + 1).cast("int").alias("part"),
                    c["x"].cast("double").alias("lon"),
                    c["y"].cast("double").alias("lat"),
                ),
            ),
        )
    )
    return df.select(*keep, F.posexplode(vertices).alias("pos0", "v")).select(
        *keep,
        F.col("v.part").alias("part"),
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("v.lon").alias("lon"),
        F.col("v.lat").alias("lat"),
    )


def explode_geometry(df: DataFrame, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """One row per vertex of ``geom``, carrying the ``keep`` columns.

    ``geom`` may be WKB/EWKB (binary), WKT text or a vertex array.  Null,
    empty or undecodable geometry gives no rows.  Closing vertices of rings
    and repeated consecutive vertices are all kept.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != geom]
    dtype = df.schema[geom].dataType
    if isinstance(dtype, T.BinaryType):
        return _explode_binary(df, geom, keep)
    if isinstance(dtype, T.ArrayType):
        return _explode_array(df, geom, keep)
    if isinstance(dtype, T.StringType):
        return _explode_wkt(df, geom, keep)
    raise TypeError(f"geometry must be WKB binary, WKT text or a vertex array, got {dtype.simpleString()}")


def with_only_vertex(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds ``lon, lat`` of binary geometry with exactly one vertex, else nulls."""
    out_schema = T.StructType([*df.schema.fields, T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

    def locate(batches):
        for batch in batches:
            row, _, _, lon, lat = explode_batch(batch.column(geom))
            row = np.asarray(row, np.int64)
            alone = np.bincount(row, minlength=len(batch))[row] == 1
            cols = []
            for values in (lon, lat):
                placed = np.zeros(len(batch))
                placed[row[alone]] = np.asarray(values)[alone]
                missing = np.ones(len(batch), bool)
                missing[row[alone]] = False
                cols.append(pa.array(placed, mask=missing))
            yield pa.RecordBatch.from_arrays([*batch.columns, *cols], names=out_schema.names)

    return df.mapInArrow(locate, out_schema)


def describe_geometry(df: DataFrame, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """Adds ``geom_type, n_vertices, n_parts, byte_order, has_srid, has_z`` per row."""
    keep = keep if keep is not None else [c for c in df.columns if c != geom]
    out_schema = T.StructType([df.schema[k] for k in keep] + list(GEOMETRY_INFO.fields))
    names = keep + GEOMETRY_INFO.names

    def describe(batches):
        for batch in batches:
            info = describe_batch(batch.column(geom))
            cols = [batch.column(k) for k in keep]
            cols += [
                pa.array(info["geom_type"], type=pa.string()),
                pa.array(info["n_vertices"], type=pa.int32()),
                pa.array(info["n_parts"], type=pa.int32()),
                pa.array(info["byte_order"], type=pa.string()),
                pa.array(info["has_srid"], type=pa.bool_()),
                pa.array(info["has_z"], type=pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.select(*keep, geom).mapInArrow(describe, out_schema)


def count_vertices(df: DataFrame, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_vertices`` (0 for null, empty or undecodable geometry)."""
    keep = keep if keep is not None else [c for c in df.columns if c != geom]
    dtype = df.schema[geom].dataType
    if isinstance(dtype, T.ArrayType):
        clean = F.filter(F.col(geom), lambda v: v["lon"].isNotNull() & v["lat"].isNotNull())
        return df.select(*keep, F.coalesce(F.size(clean), F.lit(0)).alias("n_vertices"))
    return describe_geometry(df, geom, keep).drop("geom_type", "n_parts", "byte_order", "has_srid", "has_z")
