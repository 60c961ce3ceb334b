"""Nested geometry, empty and null tag values, and many tags per way."""

import struct

from pyspark.sql import functions as F

from spark_topology.functions import tags, wkb
from spark_topology.jobs import network


def test_deeply_nested_collection():
    point = struct.pack("<BIdd", 1, 1, 2.0, 3.0)
    kind, parts = wkb.decode(struct.pack("<BII", 1, 7, 1) * 2000 + point)
    assert kind == 7 and [p.tolist() for p in parts] == [[[2.0, 3.0]]]


def test_null_values_are_kept_where_empty_ones_go(spark):
    row = spark.createDataFrame([({"a": None, "b": "", "c": "x"},)], "m map<string,string>")
    assert row.select(tags.drop_empty_values(F.col("m"))).first()[0] == {"a": None, "c": "x"}


def test_frequent_pairs_with_many_tags_per_way(spark, tmp_path):
    shared = ",".join(f'"s{i}":"v"' for i in range(5))
    rows = [(w, None, None, "{" + shared + "," + ",".join(f'"k{i}":"{w}"' for i in range(150)) + "}") for w in range(200)]
    spark.createDataFrame(rows, "way_id long, way_uuid string, geom binary, tags string").write.parquet(str(tmp_path / "ways.parquet"))
    got = network.approx_frequent_tag_values(spark, str(tmp_path), share=0.011)
    assert {r.tag_key: r.n_ways for r in got.collect()} == {f"s{i}": 200.0 for i in range(5)}
