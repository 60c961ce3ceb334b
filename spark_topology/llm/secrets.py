"""Secrets in texts: known forms, and strings that pass as random.

Three kinds have a known form: values assigned to a telling name, access key
ids, and long hexadecimal strings.  Beyond them, every long string of
letters and digits is put through a battery of tests for randomness in its
inferred encoding: chi-squared for an even use of the alphabet, a runs test
and serial correlation.  Their p-values are combined (Fisher).

Short strings prove little either way, so strings are judged within their
own length class: the Benjamini-Hochberg rule dismisses as ordinary those
whose p-values are too small for random strings, keeping the share of secrets
among the dismissed below ``MISSED_SHARE``; the others are reported.  The
rule needs the p-values of all texts, which are counted in fine bins, so only
a small table is gathered.

Everything runs as built-in expressions.  Offsets count code points and ends
are exclusive.  A null text counts as empty; rows are independent of each
other, repeated or without an id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

MISSED_SHARE = 0.05
LENGTH_CLASS = 8
LAST_CLASS = 32
_BINS_PER_DECADE = 20

NAMES = "(password|passwd|secret|token|api_?key)"
#: A value assigned to a telling name; the value has six or more characters.
ASSIGN = f"(?i){NAMES}[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: 20 or more characters from the prefix on.
ACCESS = "AKIA[A-Z0-9]{16,}"
#: 24 or more characters.
HEX = "[0-9a-f]{24,}"


def _unbroken(symbols: str) -> str:
    """20 or more letters, digits and ``symbols``, with both letters and digits; ``=`` only pads the end."""
    one = f"[A-Za-z0-9{symbols}]"
    mixed = f"(?=[A-Za-z{symbols}]*[0-9])(?=[0-9{symbols}]*[A-Za-z])"
    return f"(?<!{one}){mixed}(?:{one}{{20,}}+={{0,2}}|{one}{{19}}=|{one}{{18}}==)"


#: Strings for the battery.
UNBROKEN = _unbroken("+/_-")
#: "/" is a symbol of keys but also parts paths and addresses, so strings beside one are tried by themselves too.
BESIDE_SLASH = "(?<![A-Za-z0-9+_-])(?:(?<=/)|(?=[A-Za-z0-9+_-]*/))" + _unbroken("+_-")

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest: pattern of its strings, and its alphabet in order.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", LETTERS.upper() + "234567"),
    ("^[0-9a-z]+$", "0123456789" + LETTERS),
    ("^[0-9A-Z]+$", "0123456789" + LETTERS.upper()),
    ("", LETTERS.upper() + LETTERS + "0123456789+/"),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The values from 0 up to each position merged, as by addition or ``greatest``.

    Appending to an array copies it, so values are merged in blocks of about the
    square root of their number, and then each block with those before it.
    """

    def merged(values: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, v: F.array_append(done, merge(last(done), v)))

    def in_blocks(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), size)
        blocks = F.transform(starts, lambda at: merged(F.slice(values, at, size)))
        before = lambda blocks: F.concat(F.array(F.lit(0)), merged(F.transform(blocks, lambda b: F.element_at(b, -1))))
        joined = lambda blocks: F.zip_with(F.slice(before(blocks), F.lit(1), F.size(blocks)), blocks, lambda base, b: F.transform(b, lambda v: merge(base, v)))
        return F.when(F.size(values) > 0, F.flatten(_with(blocks, joined))).otherwise(F.array().cast("array<int>"))

    return _with(values, in_blocks)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that do not overlap, as ``(start, end, kind, found)``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, F.lit(pattern)), F.length)
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, f: gap + F.length(f))
        return F.zip_with(
            _running(steps, lambda a, b: a + b),
            found,
            lambda end, f: F.struct((end - F.length(f)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), f.alias("found")),
        )

    return F.when(text.rlike(pattern), _with(found, placed)).otherwise(none)


def _apart(spans: Column, known: Column) -> Column:
    """``spans`` that overlap none of ``known``."""
    # By where known spans start and the others end, a span overlaps if a known one before it ends behind its start.
    events = F.array_sort(
        F.concat(
            F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("until"), s.alias("span"))),
            F.transform(known, lambda k: F.struct(k["start"].alias("at"), k["end"].alias("until"), F.lit(None).alias("span"))),
        )
    )

    def kept(events: Column) -> Column:
        reached = _running(F.transform(events, lambda e: e["until"]), F.greatest)
        free = F.zip_with(events, reached, lambda e, r: F.when(r <= e["span"]["start"], e["span"]))
        return F.filter(free, lambda s: s.isNotNull())

    return F.when((F.size(spans) > 0) & (F.size(known) > 0), _with(events, kept)).otherwise(spans)


def _outermost(spans: Column) -> Column:
    """``spans`` that lie in no other one; of equal ones, one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"))))

    def kept(ordered: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), _running(F.transform(ordered, lambda s: -s["back"]), F.greatest))
        outer = F.zip_with(ordered, F.slice(reached, F.lit(1), F.size(ordered)), lambda s, r: F.when(-s["back"] > r, s))
        return F.filter(outer, lambda s: s.isNotNull())

    return F.transform(_with(ordered, kept), lambda s: F.struct(s["start"].alias("start"), (-s["back"]).alias("end"), F.lit("random").alias("kind")))


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least this far from 0 (logistic approximation, within 0.0002)."""
    z = F.abs(z)
    return 2 / (1 + F.exp(F.least(1.5976 * z + 0.070565 * z * z * z, F.lit(300.0))))


def randomness(found: Column) -> Column:
    """The combined p-value of the battery: even for random strings, small for ordinary ones."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(found.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    # URL-safe strings use "-" and "_" for the last two symbols; padding at the end is no part of the value.
    value = F.translate(F.rtrim(found, F.lit("=")), "-_", "+/")
    prepared = F.struct(
        F.length(alphabet).cast("double").alias("size"),
        F.transform(F.split(value, ""), lambda c: (F.instr(alphabet, c) - 1).cast("double")).alias("codes"),
    )

    def battery(p: Column) -> Column:
        size, codes = p["size"], p["codes"]
        n = F.size(codes).cast("double")
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, x: a + x)
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda x: x == c)).cast("double"))
        chi = total(F.transform(counts, lambda c: c * c)) * size / n - n
        free = size - 1
        # The cube root of a chi-squared value is nearly normal; only uneven use counts against a string.
        uneven = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        p_even = F.when(uneven > 0, _two_sided(uneven) / 2).otherwise(1 - _two_sided(uneven) / 2)
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = lambda x: x >= size / 2
        changes = F.size(F.filter(pairs, lambda q: high(q["a"]) != high(q["b"]))).cast("double")
        p_runs = _two_sided((changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        middle = (size - 1) / 2
        joint = total(F.transform(pairs, lambda q: (q["a"] - middle) * (q["b"] - middle)))
        p_serial = _two_sided(joint / ((size * size - 1) / 12) / F.sqrt(n - 1))
        fisher = -(F.log(F.greatest(p_even, F.lit(1e-99))) + F.log(F.greatest(p_runs, F.lit(1e-99))) + F.log(F.greatest(p_serial, F.lit(1e-99))))
        return F.exp(-fisher) * (1 + fisher + fisher * fisher / 2)

    return F.transform(F.array(prepared), battery)[0]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: spans ``(start, end, kind)`` in order, of kinds assign, access, hex and random.

    It replaces a column of that name.
    """
    spark, documents = documents.sparkSession, documents.drop("secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6
    known = F.concat(F.filter(_spans(text, ASSIGN, "assign"), value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    unbroken = F.concat(_spans(text, UNBROKEN, "random"), _spans(text, BESIDE_SLASH, "random"))
    # The given columns travel in one, so that their names cannot clash with those made here.
    scanned = documents.select(F.struct("*").alias("row"), known.alias("known"), unbroken.alias("tried"))
    tried = F.transform(
        _apart(F.col("tried"), F.col("known")),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.floor((s["end"] - s["start"]) / LENGTH_CLASS), F.lit(LAST_CLASS)).alias("class"),
            F.floor(-F.log10(F.greatest(randomness(s["found"]), F.lit(1e-60))) * _BINS_PER_DECADE).alias("bin"),
        ),
    )
    bare = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    folder = run_folder(spark, "secrets")
    scanned.select("row", bare.alias("known"), tried.alias("tried")).write.parquet(folder)
    rows = spark.read.parquet(folder)

    # From the smallest p-value up: dismissed are all up to the last bin whose p-value is below its share of the class.
    bins = rows.select(F.explode("tried").alias("s")).groupBy("s.class", "s.bin").agg(F.count(F.lit(1)).alias("n"))
    smaller, whole = Window.partitionBy("class").orderBy(F.desc("bin")), Window.partitionBy("class")
    dismissed = (
        bins.withColumn("share", F.sum("n").over(smaller) / F.sum("n").over(whole))
        .filter(F.pow(F.lit(10.0), -F.col("bin") / _BINS_PER_DECADE) <= MISSED_SHARE * F.col("share"))
        .groupBy("class")
        .agg(F.min("bin").alias("bin"))
    )
    limits = {row["class"]: row["bin"] for row in dismissed.collect()}  # one row per length class
    passes = lambda s: s["bin"] < F.element_at(F.array(*(F.lit(limits.get(c, 1 << 40)) for c in range(LAST_CLASS + 1))), s["class"].cast("int") + 1)
    found = F.concat("known", _outermost(F.filter("tried", passes)))
    return rows.select("row.*", in_order(found).alias("secrets"))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed: assign, access, hex, random."""
    kinds = F.array(*map(F.lit, ("assign", "access", "hex", "random")))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``; ``spans`` are in order of their starts."""
    size = 1024

    def between(parts: Column, start: Column, end: Column) -> Column:
        """The characters from ``start`` to ``end``, without counting from the beginning of the text."""
        first, last = F.floor(start / size).cast("int"), F.floor(end / size).cast("int")
        part = lambda i: F.coalesce(F.try_element_at(parts, i + 1), F.lit(""))
        head = F.substring(part(first), (start % size) + 1, F.when(first == last, end - start).otherwise(F.lit(size)))
        rest = F.concat(F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), F.substring(part(last), F.lit(1), end % size))
        return F.when(first == last, head).otherwise(F.concat(head, rest))

    def replaced(given: Column) -> Column:
        parts, spans = given["parts"], given["spans"]
        ends = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["end"]), F.greatest))
        gaps = F.zip_with(ends, F.transform(spans, lambda s: s["start"]), lambda end, start: F.struct(end.alias("start"), F.coalesce(start, given["length"]).alias("end")))
        # Overlapping spans leave no gap between them, but neighbours have an empty one and a mask each.
        gaps = F.filter(gaps, lambda g: g["start"] <= g["end"])
        return F.array_join(F.transform(gaps, lambda g: between(parts, g["start"], g["end"])), mask)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    given = F.struct(parts.alias("parts"), spans.alias("spans"), F.length(text).alias("length"))
    return F.when(F.size(spans) > 0, _with(given, replaced)).otherwise(text)
