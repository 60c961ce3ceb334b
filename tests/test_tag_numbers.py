"""Numbers in tags keep the form they are written in; texts and broken tags stay what they are."""

from pyspark.sql import functions as F

from spark_topology.functions.tags import with_tag_map

from . import model

TAGS = [
    '{"a":1.50,"b":1e3,"e":"1.50","f":-0,"g":2}',
    '{"a": {"x":[1.50, 2.0E+1 ,"3.0,"],"y":1.10}, "b":-0.0 }',
    r'{"a":"x\"1.50,","b":"c\\","c":1.10,"d":["\"1.0,",1.0]}',
    '{"a":1.0,"a":1.00}',
    '{"a":01.5}',
    '{"a":1.5.2}',
    '{"a":1.}',
    '{"a":1.5 2}',
    '{1.5:2}',
    '{"a":"b" 1.50}',
    '{"a":1.50,"b":"x\x01"}',
    "1.50",
    None,
    '{"long":"' + '\\"1.5,' * 50_000 + '","n":1.50}',
]


def test_numbers_come_back_as_written(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TAGS)], "i int, tags string")
    got = {r.i: r.m for r in with_tag_map(rows, "tags", "m").collect()}
    for i, text in enumerate(TAGS):
        want = model.parse_tags(text) or {}
        if i == 1:  # the model writes numbers inside lists and objects anew
            want["a"] = '{"x":[1.50,2.0E+1,"3.0,"],"y":1.10}'
        if i == 2:
            want["d"] = r'["\"1.0,",1.0]'
        assert got[i] == want, text


def test_a_text_that_starts_with_the_mark_is_kept(spark):
    row = spark.range(1).select(F.lit(r'{"a":"\u00011.5","b":2.5}').alias("tags"))
    assert with_tag_map(row, "tags", "m").first().m == {"a": "\x011.5", "b": "2.5"}
