"""WKB, WKT and vertex-array geometry give the same vertices."""

import random

from pyspark.sql import functions as F

from spark_topology.functions.wkb import encode_linestring
from spark_topology.operators.vertices import explode_geometry


def _lines(n=60, seed=5):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        k = rng.randint(1, 12)
        coords = [(round(rng.uniform(-9, 7), 7), round(rng.uniform(42, 50), 7)) for _ in range(k)]
        if i % 7 == 0:
            coords.append(coords[0])
        out.append((i, coords))
    return out


def _wkt(coords, i):
    body = ", ".join(f"{x!r} {y!r}" + (" 12.5" if i % 3 == 0 else "") for x, y in coords)
    kind = "LINESTRING Z" if i % 3 == 0 else "LineString"
    prefix = "SRID=4326;" if i % 2 else ""
    return f"{prefix}{kind} ({body})"


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "part", "position", "lon", "lat").collect())


def test_encodings_agree(spark):
    lines = _lines()
    wkb = spark.createDataFrame([(i, encode_linestring(c, big_endian=i % 2 == 0)) for i, c in lines], "id bigint, geom binary")
    wkt = spark.createDataFrame([(i, _wkt(c, i)) for i, c in lines], "id bigint, geom string")
    arr = spark.createDataFrame([(i, [{"lon": x, "lat": y} for x, y in c]) for i, c in lines], "id bigint, geom array<struct<lon:double,lat:double>>")
    a = _rows(explode_geometry(wkb, keep=["id"]))
    assert a == _rows(explode_geometry(wkt, keep=["id"]))
    assert a == _rows(explode_geometry(arr, keep=["id"]))


def test_wkt_parts_and_empty(spark):
    df = spark.createDataFrame(
        [
            (1, "MULTILINESTRING((0 0, 1 1), (5 5, 6 6, 7 7))"),
            (2, "POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.3 0.2, 0.2 0.3, 0.2 0.2))"),
            (3, "LINESTRING EMPTY"),
            (4, None),
            (5, "POINT (3 4)"),
        ],
        "id bigint, geom string",
    )
    got = {}
    for r in explode_geometry(df, keep=["id"]).collect():
        got.setdefault(r["id"], []).append((r["part"], r["position"], r["lon"], r["lat"]))
    assert [p for p, *_ in got[1]] == [1, 1, 2, 2, 2] and [q for _, q, *_ in got[1]] == [1, 2, 3, 4, 5]
    assert len(got[2]) == 8 and got[2][4][0] == 2
    assert 3 not in got and 4 not in got
    assert got[5] == [(1, 1, 3.0, 4.0)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_and_array_paths_stay_in_the_jvm(spark):
    wkt = spark.createDataFrame([(1, "LINESTRING(0 0, 1 1)")], "id bigint, geom string")
    arr = spark.createDataFrame([(1, [{"lon": 0.0, "lat": 0.0}])], "id bigint, geom array<struct<lon:double,lat:double>>")
    for df in (wkt, arr):
        plan = _plan(explode_geometry(df, keep=["id"]))
        assert "MapInArrow" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    binary = spark.createDataFrame([(1, encode_linestring([(0.0, 0.0)]))], "id bigint, geom binary")
    assert "MapInArrow" in _plan(explode_geometry(binary, keep=["id"]))


def test_vertex_explosion_adds_no_shuffle(spark):
    for geom in ("LINESTRING(0 0, 1 1)",):
        df = spark.createDataFrame([(1, geom)], "id bigint, geom string")
        assert "Exchange" not in _plan(explode_geometry(df, keep=["id"]))
    binary = spark.createDataFrame([(1, encode_linestring([(0.0, 0.0), (1.0, 1.0)]))], "id bigint, geom binary")
    assert "Exchange" not in _plan(explode_geometry(binary, keep=["id"]))
