"""Snapping, layers and node ids as column expressions.

A node id is arithmetic on snapped coordinates and the layer, so ways meet
by equality of ids (a hash join or a group-by) and never need a spatial join:

    x  = round(lon, r) * 10^6        (decimal rounding, halves away from zero)
    y  = round(lat, r) * 10^6
    id = (y + P * (x + P)) * layer   (exact 64-bit integer arithmetic)

Coordinates are first written with 15 significant digits, the precision a
double reliably carries, so 2.0000004999999996 snaps like 2.0000005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_PRIME, DEFAULT_RESOLUTION

# Micro-degrees: snapped coordinates are scaled by 10^6 whatever the resolution.
SCALE_DIGITS = 6

# Near a rounding tie the double product can fall on the wrong side; there the
# exact decimal route decides.  Far from a tie both routes agree.
_TIE_BAND = 1e-5

# A layer tag: optional sign and decimal digits, blanks around allowed.
_LAYER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _decimal_15_digits(c: Column) -> Column:
    return F.format_string("%.14e", c).cast("decimal(38,18)")


def snap(c: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Snapped coordinate in micro-degrees.

    ``bigint`` for resolution <= 6.  Above 6 the snapped value has a fraction
    and is returned as a decimal.  NaN or null gives null.
    """
    if resolution <= SCALE_DIGITS:
        factor = 10 ** (SCALE_DIGITS - resolution)
        t = c * F.lit(float(10**resolution))
        frac = t - F.floor(t)
        fast = (F.signum(t) * F.floor(F.abs(t) + F.lit(0.5))).cast("bigint")
        exact = (F.round(_decimal_15_digits(c), resolution) * F.lit(10**resolution)).cast("bigint")
        units = F.when(F.abs(frac - F.lit(0.5)) < F.lit(_TIE_BAND), exact).otherwise(fast)
        snapped = units * F.lit(factor) if factor != 1 else units
        return F.when(F.isnan(c), F.lit(None).cast("bigint")).otherwise(snapped)
    scaled = F.round(_decimal_15_digits(c), resolution) * F.lit(10**SCALE_DIGITS)
    dtype = f"decimal(38,{resolution - SCALE_DIGITS})"
    return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(scaled.cast(dtype))


def node_id(
    x: Column,
    y: Column,
    layer: Column,
    prime: int = DEFAULT_PRIME,
    resolution: int = DEFAULT_RESOLUTION,
) -> Column:
    """Node id of a snapped cell on a layer.

    Exact in 64-bit integers: overflow raises under ANSI mode instead of
    wrapping.  With resolution above 6 the decimal id is rounded to an integer.
    """
    p = F.lit(prime).cast("bigint")
    raw = (y + p * (x + p)) * layer.cast("bigint")
    if resolution <= SCALE_DIGITS:
        return raw
    return F.round(raw).cast("bigint")


def layer_value(raw: Column) -> Column:
    """Integer value of layer tag text, or null when it is not an integer in 32-bit range."""
    digits = F.regexp_extract(raw, _LAYER_TEXT, 1)
    return F.when(raw.rlike(_LAYER_TEXT), digits.try_cast("int"))


def layer_is_valid(raw: Column) -> Column:
    """A present layer value is valid when it is a non-zero 32-bit integer."""
    v = layer_value(raw)
    return v.isNotNull() & (v != F.lit(0))


def layer_tags_invalid(tags: Column, layer_key: str, start_layer_key: str) -> Column:
    """True when either layer tag is present (non-null) and invalid."""
    bad = F.lit(False)
    for key in (layer_key, start_layer_key):
        raw = tags[key]
        bad = bad | (raw.isNotNull() & ~F.coalesce(layer_is_valid(raw), F.lit(False)))
    return bad
