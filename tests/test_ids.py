"""Node ids and snapping against an exact decimal model."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_topology.functions import ids

PRIME = 8005121


def model_snap(v: float) -> int:
    """15 significant digits, then 6 decimals with halves away from zero, in micro-degrees."""
    d = Decimal(format(v, ".14e")).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP)
    return int(d * 1_000_000)


def model_id(lon: float, lat: float, layer: int = 1) -> int:
    x, y = model_snap(lon), model_snap(lat)
    return (y + PRIME * (x + PRIME)) * layer


def _ids(spark, rows):
    df = spark.createDataFrame(rows, "lon double, lat double, layer int")
    out = df.select(
        "lon", "lat", "layer",
        ids.snap(F.col("lon")).alias("x"),
        ids.snap(F.col("lat")).alias("y"),
        ids.node_id(ids.snap(F.col("lon")), ids.snap(F.col("lat")), F.col("layer")).alias("id"),
    )
    return out.collect()


def test_documented_examples(spark):
    rows = [
        (0.0, 0.0, 1, 64081962224641),
        (2.35, 48.85, 1, 82894045424641),
        (-73.9857, 40.7484, 1, -528182477796659),
        (2.0000005, 48.0, 1, 80092260229762),
        (-2.0000005, 48.0, 1, 48071760219520),
        (2.0000004999999996, 48.0, 1, 80092260229762),
        (2.0, 51.005121, 1, 80092255229762),
        (2.000001, 43.0, 1, 80092255229762),
        (-4.0, 45.0, 2, 64123046449282),
        (0.005126, 49.974395, 1, 64123046449282),
    ]
    got = _ids(spark, [r[:3] for r in rows])
    assert [g["id"] for g in got] == [r[3] for r in rows]
    snapped = {(g["lon"]): g["x"] for g in got}
    assert snapped[2.0000005] == 2000001 and snapped[-2.0000005] == -2000001
    assert snapped[2.0000004999999996] == 2000001


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.floats(-180, 180), st.integers(-180_000_0000, 180_000_0000).map(lambda i: i / 1e7)),
            st.one_of(st.floats(-90, 90), st.integers(-90_000_0000, 90_000_0000).map(lambda i: i / 1e7)),
            st.integers(-5, 5).filter(lambda v: v != 0),
        ),
        min_size=300,
        max_size=300,
    )
)
def test_ids_equal_exact_model(spark, rows):
    got = _ids(spark, rows)
    for g in got:
        assert g["id"] == model_id(g["lon"], g["lat"], g["layer"]), (g["lon"], g["lat"])


def test_half_ties_at_the_seventh_decimal(spark):
    rows = [(k / 1e7, -k / 1e7, 1) for k in range(-45_000_005, -44_999_000, 10)]
    for g in _ids(spark, rows):
        assert g["x"] == model_snap(g["lon"]) and g["y"] == model_snap(g["lat"])


def test_layer_text(spark):
    df = spark.createDataFrame([("2",), (" 2 ",), ("-1",), ("0",), ("abc",), ("1.5",), ("",), ("99999999999",), (None,)], "raw string")
    got = df.select(ids.layer_value(F.col("raw")).alias("v"), ids.layer_is_valid(F.col("raw")).alias("ok")).collect()
    assert [r["v"] for r in got] == [2, 2, -1, 0, None, None, None, None, None]
    assert [r["ok"] for r in got][:7] == [True, True, True, False, False, False, False]
