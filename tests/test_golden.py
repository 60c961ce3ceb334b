"""A crossing, a bridge and a ramp, converted end to end and compared byte for byte."""

import os
from datetime import datetime, timezone

from spark_topology.config import ExportOptions
from spark_topology.functions.wkb import encode_linestring
from spark_topology.plans.topology import convert
from spark_topology.sources.tables import POINTS_SCHEMA, WAYS_SCHEMA

WAYS = [
    (1, "00000000-0000-4000-8000-000000000001", [(2.35, 48.85), (2.351, 48.85), (2.352, 48.85)], '{"highway":"residential","name":"A & B"}'),
    (2, "00000000-0000-4000-8000-000000000002", [(2.351, 48.849), (2.3510002, 48.8500001), (2.351, 48.851)], None),
    (3, "00000000-0000-4000-8000-000000000003", [(2.351, 48.849), (2.351, 48.85), (2.351, 48.851)], '{"topo:layer":2}'),
    (4, "00000000-0000-4000-8000-000000000004", [(2.352, 48.85), (2.351, 48.851)], '{"topo:layer":"2","topo:layer:start":"1"}'),
    (5, None, [(3.0, 49.0), (3.1, 49.0)], "{}"),
    (6, "00000000-0000-4000-8000-000000000006", None, "{}"),
]

POINTS = [
    (1, "POINT(2.351 48.85)", '{"highway":"traffic_signals","note":"","ref":null}'),
    (2, "POINT(2.35 48.85)", None),
    (3, "POINT(3 49)", '{"amenity":"bench"}'),
]

META = 'user="topology" uid="1" visible="true" version="1" changeset="1" timestamp="2024-01-01T00:00:00Z"'

EXPECTED = f"""<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6" generator="spark_topology">
\t<bounds minlat="48.849" minlon="2.35" maxlat="48.851" maxlon="2.352"/>
\t<node id="82894045424641" lat="48.85" lon="2.35" {META}>
\t</node>
\t<node id="82902050544641" lat="48.849" lon="2.351" {META}/>
\t<node id="82902050545641" lat="48.85" lon="2.351" {META}>
\t\t<tag k="highway" v="traffic_signals"/>
\t</node>
\t<node id="82902050546641" lat="48.851" lon="2.351" {META}/>
\t<node id="82910055666641" lat="48.85" lon="2.352" {META}/>
\t<node id="165804101089282" lat="48.849" lon="2.351" {META}/>
\t<node id="165804101091282" lat="48.85" lon="2.351" {META}/>
\t<node id="165804101093282" lat="48.851" lon="2.351" {META}/>
\t<way id="1" {META}>
\t\t<nd ref="82894045424641"/>
\t\t<nd ref="82902050545641"/>
\t\t<nd ref="82910055666641"/>
\t\t<tag k="name" v="A &amp; B"/>
\t\t<tag k="highway" v="residential"/>
\t</way>
\t<way id="2" {META}>
\t\t<nd ref="82902050544641"/>
\t\t<nd ref="82902050545641"/>
\t\t<nd ref="82902050546641"/>
\t</way>
\t<way id="3" {META}>
\t\t<nd ref="165804101089282"/>
\t\t<nd ref="165804101091282"/>
\t\t<nd ref="165804101093282"/>
\t\t<tag k="topo:layer" v="2"/>
\t</way>
\t<way id="4" {META}>
\t\t<nd ref="82910055666641"/>
\t\t<nd ref="165804101093282"/>
\t\t<tag k="topo:layer" v="2"/>
\t\t<tag k="topo:layer:start" v="1"/>
\t</way>
</osm>
"""


def _inputs(spark):
    ways = spark.createDataFrame(
        [(i, u, None if g is None else encode_linestring(g, big_endian=(i % 2 == 0)), t) for i, u, g, t in WAYS],
        WAYS_SCHEMA,
    )
    points = spark.createDataFrame(POINTS, POINTS_SCHEMA)
    return ways, points


def test_golden_document(spark, tmp_path):
    ways, points = _inputs(spark)
    options = ExportOptions(timestamp=datetime(2024, 1, 1, tzinfo=timezone.utc))
    xml_path = str(tmp_path / "out.osm")
    result = convert(spark, ways, points, str(tmp_path / "store"), xml_path, options=options)
    with open(xml_path, encoding="utf-8") as f:
        assert f.read() == EXPECTED
    topo = result["topology"]
    assert topo.nodes.count() == 8
    assert topo.way_nodes.count() == 11
    assert topo.ways.count() == 6


def test_rewrite_replaces_the_file(spark, tmp_path):
    ways, points = _inputs(spark)
    options = ExportOptions(timestamp=datetime(2024, 1, 1, tzinfo=timezone.utc))
    xml_path = str(tmp_path / "out.osm")
    with open(xml_path, "w") as f:
        f.write("old")
    convert(spark, ways, points, str(tmp_path / "store"), xml_path, options=options)
    convert(spark, ways, points, str(tmp_path / "store"), xml_path, options=options)
    with open(xml_path, encoding="utf-8") as f:
        assert f.read() == EXPECTED
    assert [n for n in os.listdir(tmp_path) if n.startswith("out.osm.")] == []


def test_settings_run_matches(spark, tmp_path):
    from spark_topology.plans.topology import convert_from_settings

    ways, points = _inputs(spark)
    ways_path, points_path = str(tmp_path / "ways.parquet"), str(tmp_path / "points.parquet")
    ways.write.parquet(ways_path)
    points.write.parquet(points_path)
    settings = {"ways": ways_path, "points": points_path, "store": str(tmp_path / "s"), "xml": str(tmp_path / "n.osm"),
                "resolution": 6, "prime": 8005121}
    result = convert_from_settings(spark, settings)
    assert result["topology"].nodes.count() == 8
    with open(tmp_path / "n.osm", encoding="utf-8") as f:
        text = f.read()
    assert text.count("<node ") == 8 and text.count("<way ") == 4
