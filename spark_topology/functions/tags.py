"""Column expressions over JSON tags.

Tags arrive as JSON text (or already as maps).  Inside the library they are
``map<string,string>``: string values unquoted, numbers, booleans, arrays and
objects as compact JSON text, JSON null as a null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

TAG_MAP = "map<string,string>"

# Strict JSON: reject single-quoted strings and NaN/Infinity, which are not JSON.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# The parser writes fractions and exponents its own way, so such numbers pass it as
# texts behind this mark.  Texts that hold the mark themselves, or control characters,
# which JSON does not allow, are left as they are.
_MARK = "\x01"
_ODD_NUMBER = r"[0-9][.eE]|-0"
_HOLDS_MARK = r"\\u0001|[\x01\x02]"
_NUMBER = r"(?<![0-9.eE+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}\]])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_tags() -> Column:
    return F.expr(f"cast(map() as {TAG_MAP})")


def last_value_wins(m: Column) -> Column:
    """Drop earlier entries of a key that a map holds more than once."""
    keys = F.map_keys(m)
    n = F.size(m)
    kept = F.filter(
        F.map_entries(m),
        lambda e, i: F.array_position(F.reverse(keys), e["key"]) == n - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == n, m).otherwise(F.map_from_entries(kept))


def _has_odd_number(text: Column) -> Column:
    return text.rlike(_ODD_NUMBER) & ~text.rlike(_HOLDS_MARK)


def _mark_numbers(text: Column) -> Column:
    """JSON text with each number turned into a text behind the mark."""
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    # With escapes hidden, every second part between quotes lies outside texts.
    parts = F.transform(
        F.split(hidden, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, _NUMBER, '"\\\\u0001$1"')).otherwise(part),
    )
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def _unmark_numbers(m: Column) -> Column:
    inner = lambda v: F.regexp_replace(v, r'(?<!\\)"\\u0001([^"]*)"', "$1")
    return F.transform_values(m, lambda k, v: F.when(v.startswith(_MARK), F.substring(v, 2, 1 << 30)).when(v.contains('"\\u0001'), inner(v)).otherwise(v))


def parse_object(text: Column | str) -> Column:
    """JSON object text to a tag map; null when null, not an object or not JSON.

    The parser stops after the first complete value, so the text is read as
    the first element of a list that must close right behind it.  Numbers keep
    the form they are written in.

    Repeated keys are still present; pass the result through
    ``last_value_wins`` (``with_tag_map`` does both in two projections so the
    JSON is parsed once).
    """
    text = _col(text)
    odd = _has_odd_number(text)
    listed = F.concat(F.lit("["), F.when(odd, _mark_numbers(text)).otherwise(text), F.lit(",null]"))
    parsed = F.from_json(listed, f"array<{TAG_MAP}>", _JSON_OPTIONS)
    whole = lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1)).isNull(), F.get(a, F.lit(0)))
    found = F.transform(F.array(parsed), whole)
    return F.transform(found, lambda m: F.when(odd, _unmark_numbers(m)).otherwise(m))[0]


def normalize_tags(text: Column | str) -> Column:
    """Tags as the network stores them: anything but a JSON object is an empty map."""
    return F.coalesce(last_value_wins(parse_object(text)), empty_tags())


def with_tag_map(df: DataFrame, source: str, target: str, null_when_bad: bool = False) -> DataFrame:
    """Adds ``target``, the tag map of column ``source`` (JSON text or a map).

    Null or non-object text gives an empty map, or null with ``null_when_bad``
    (null text then still gives an empty map).  A key repeated in one object
    keeps its last value.
    """
    dtype = df.schema[source].dataType
    if isinstance(dtype, MapType):
        return df.withColumn(target, F.col(source).cast(TAG_MAP))
    if not isinstance(dtype, StringType):
        raise TypeError(f"tags must be JSON text or a map, got {dtype.simpleString()}")
    tmp = f"__{target}_parsed"
    parsed = df.withColumn(tmp, parse_object(source))
    m = last_value_wins(F.col(tmp))
    if null_when_bad:
        m = F.when(F.col(source).isNull(), empty_tags()).otherwise(m)
    else:
        m = F.coalesce(m, empty_tags())
    return parsed.withColumn(target, m).drop(tmp)


def drop_null_values(m: Column) -> Column:
    return F.map_filter(m, lambda k, v: v.isNotNull())


def drop_empty_values(m: Column) -> Column:
    return F.map_filter(m, lambda k, v: v.isNull() | (v != F.lit("")))


def exportable(m: Column) -> Column:
    """Entries written to a document: no null and no empty-string values."""
    return F.map_filter(m, lambda k, v: v.isNotNull() & (v != F.lit("")))


def merge_maps(left: Column, right: Column) -> Column:
    """Shallow merge where every key of ``right`` wins, even with a null value."""
    left = F.coalesce(left, empty_tags())
    right = F.coalesce(right, empty_tags())
    kept = F.map_filter(left, lambda k, v: ~F.array_contains(F.map_keys(right), k))
    return F.map_concat(kept, right)


def ordered_entries(m: Column) -> Column:
    """Entries sorted by the key's UTF-8 byte length, then its bytes.

    This is the order a JSON document store keeps object keys in, and the
    order tags are written in.
    """
    keyed = F.transform(
        F.map_entries(m),
        lambda e: F.struct(
            F.octet_length(e["key"]).alias("len"),
            F.encode(e["key"], "UTF-8").alias("bytes"),
            e["key"].alias("k"),
            e["value"].alias("v"),
        ),
    )
    return F.transform(F.array_sort(keyed), lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v")))
