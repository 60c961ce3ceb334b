"""Named tables and binary points as input, strict tag text, and the written document's lines."""

import struct

import pytest

from spark_topology.functions.tags import normalize_tags
from spark_topology.jobs import network, stored
from spark_topology.operators.points import extract_point_coordinates
from spark_topology.sources import tables
from spark_topology.sources.catalog import replace_tables


def test_tag_text_must_be_one_whole_object(spark):
    texts = ['{"a":1}', ' {"a":"x","a":null} ', '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', "[]", "null", '"s"', "", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in rows.select("i", normalize_tags("t").alias("m")).collect()}
    assert got == {0: {"a": "1"}, 1: {"a": None}} | {i: {} for i in range(2, len(texts))}


def test_points_in_any_form(spark):
    wkb = struct.pack("<BIdd", 1, 1, 2.35, 48.85)
    line = struct.pack("<BIIdddd", 1, 2, 2, 1, 2, 3, 4)
    binary = spark.createDataFrame([(1, wkb, "{}"), (2, None, None), (3, b"odd", None), (4, line, None)], "point_id long, geom binary, tags string")
    pairs = spark.createDataFrame([(1, (2.35, 48.85), {"a": None})], "point_id long, geom struct<lon:double,lat:double>, tags map<string,string>")
    for given in (binary, pairs):
        read = tables.read_points(spark, given)
        assert [tuple(r) for r in extract_point_coordinates(read).collect()] == [(1, 2.35, 48.85)]
    assert tables.read_points(spark, pairs).first().tags == '{"a":null}'


def test_named_tables_equal_paths(spark, odd):
    spark.read.parquet(f"{odd}/ways.parquet").createOrReplaceTempView("test_ways")
    spark.read.parquet(f"{odd}/points.parquet").createOrReplaceTempView("test_points")
    names = {"source_ways": "test_ways", "source_points": "test_points", "nodes": "test_nodes", "ways": "test_kept", "links": "test_links"}
    rows = lambda df: sorted((r.node_id, r.lon, r.lat, repr(r.tags)) for r in df.collect())
    got = network.build_named_tables(spark, names)
    want = rows(network.build_topology_nodes(spark, odd))
    assert rows(got) == want
    network.build_named_tables(spark, names | {"resolution": 5})
    assert spark.table("test_nodes").count() <= len(want)


def test_replaced_tables(spark, tmp_path):
    paths = {}
    for name, n in (("plain", 3), ("viewed", 4), ("fresh", 5)):
        paths[f"swap_{name}"] = str(tmp_path / name)
        spark.range(n).write.parquet(paths[f"swap_{name}"])
    spark.range(1).write.option("path", str(tmp_path / "old")).saveAsTable("swap_plain")
    spark.sql("CREATE VIEW swap_viewed AS SELECT 1 AS id, 2 AS other UNION ALL SELECT 2, 3")
    sizes = lambda: [spark.table(n).count() if spark.catalog.tableExists(n) else None for n in paths]

    spark.range(1).createOrReplaceTempView("swap_shadowed")  # cannot be replaced, so the whole swap fails
    with pytest.raises(ValueError):
        replace_tables(spark, paths | {"swap_shadowed": paths["swap_plain"]})
    assert sizes() == [1, 2, None]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("swap_") and t.name not in (*paths, "swap_shadowed")]

    earlier = replace_tables(spark, paths)
    assert sizes() == [3, 4, 5]
    assert {n: spark.table(t).count() for n, t in earlier.items()} == {"swap_plain": 1, "swap_viewed": 2}


def test_lines_are_the_file(spark, odd):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        sections, path = stored._write_document(spark, odd)
        text = "".join(r.xml + "\n" for r in sections.orderBy("section", "id").collect())
        with open(path.removeprefix("file:"), encoding="utf-8", newline="") as f:
            assert f.read() == text
        lines = stored.export_osm_xml_lines(spark, odd).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert "".join(r.text + "\n" for r in lines) == text
