"""Conflicting way ids: exact copies are one row, any difference is a conflict."""

from spark_topology.operators.ways import annotate_ways, conflicting_way_ids
from spark_topology.sources.tables import WAYS_SCHEMA


def test_conflicts_are_exact(spark):
    g = b"\x01\x02\x00\x00\x00\x00\x00\x00\x00"
    rows = [
        (1, "a", g, "{}"), (1, "a", g, "{}"),          # exact copies: no conflict
        (2, "a", g, "{}"), (2, "a", g, '{"x":"1"}'),   # tags differ
        (3, None, g, "x"), (3, "x", g, None),          # nulls in different columns
        (4, "a", None, None),                          # single row
        (5, "a", g, None), (5, "a", g, None), (5, "A", g, None),  # case differs
    ]
    df = spark.createDataFrame(rows, WAYS_SCHEMA)
    assert sorted(r["way_id"] for r in conflicting_way_ids(df).collect()) == [2, 3, 5]
    annotated = annotate_ways(df)
    assert sorted((r["way_id"], r["conflict"]) for r in annotated.select("way_id", "conflict").collect()) == [
        (1, False), (2, True), (2, True), (3, True), (3, True), (4, False), (5, True), (5, True)
    ]


def test_way_rows_are_shuffled_once(spark):
    plan = annotate_ways(spark.createDataFrame([(1, "a", b"", "{}")], WAYS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
