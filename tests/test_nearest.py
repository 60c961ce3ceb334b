"""Nearest nodes against distances to all nodes."""

import random
from math import asin, cos, radians, sin, sqrt

from spark_topology.jobs import network
from spark_topology.operators.nearest import nearest_nodes


def metres(a, b):
    x, y = radians(a[1]), radians(b[1])
    h = sin((y - x) / 2) ** 2 + cos(x) * cos(y) * sin(radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(min(1, h)))


def same(got, points, nodes):
    got = {r.point_id: r for r in got}
    assert got.keys() == points.keys()
    for point_id, place in points.items():
        away = {node_id: metres(place, at) for node_id, at in nodes.items()}
        least = min(away.values())
        r = got[point_id]
        assert r.node_id == min(n for n, d in away.items() if d < least + 0.001)
        assert abs(r.distance_m - away[r.node_id]) < 1e-4


def test_made_places(spark):
    rng = random.Random(2)
    anywhere = lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90))
    nodes = {i: (rng.gauss(2, 1), rng.gauss(46, 1)) for i in range(400)}
    nodes |= {1000 + i: anywhere() for i in range(30)}
    nodes |= {2000: (179.9999, 10.0), 2001: (-179.9999, -20.0), 2002: (5.0, 90.0), 2003: (0.0, -90.0), 2005: (7.0, 7.0), 2004: (7.0, 7.000000001)}
    points = {i: anywhere() for i in range(100)} | {200 + i: (rng.gauss(2, 1), rng.gauss(46, 1)) for i in range(100)}
    points |= {400: (-179.9999, 10.0), 401: (180.0, -20.0), 402: (-170.0, 89.9), 403: (100.0, -89.0), 404: (7.0, 7.0), 405: nodes[3], 406: (-180.0, 0.0)}
    rows = lambda places: [(i, *p, "x") for i, p in places.items()] + [(-1, None, 1.0, "x")]
    got = nearest_nodes(
        spark.createDataFrame(rows(points), "point_id long, lon double, lat double, cube string"),
        spark.createDataFrame(rows(nodes), "node_id long, lon double, lat double, point_id string"),
    )
    same(got.collect(), points, nodes)


def test_no_nodes(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "point_id long, lon double, lat double")
    assert nearest_nodes(points, points.select("lon", "lat", "point_id").withColumnRenamed("point_id", "node_id").limit(0)).count() == 0


def test_tables(spark, odd):
    dropped = {r.id for r in network.dropped_features(spark, odd).filter("kind = 'point' and reason = 'no_node'").collect()}
    points = {r.point_id: (r.lon, r.lat) for r in network.extract_point_coordinates(spark, odd).collect() if r.point_id in dropped}
    layered = network._links(spark, odd).filter("layer = 1").select("node_id").distinct()
    nodes = {r.node_id: (r.lon, r.lat) for r in network.build_nodes(spark, odd).join(layered, "node_id").collect()}
    sample = dict(sorted(points.items())[:150])
    got = network.nearest_nodes_for_points(spark, odd).collect()
    assert {r.point_id for r in got} == dropped
    same([r for r in got if r.point_id in sample], sample, nodes)
