"""Web archives in WARC files, and fixity audits of their replicas.

``write_warc`` stores pages as WARC 1.1 records in compressed files of
bounded size.  ``audit_replicas`` checks two copies of an archive without
comparing every record: each record is hashed with its offset, runs of
records in offset order are hashed into nodes, nodes into one hash per file,
and files by the beginnings of their hashed names into one root per replica.
Only where two nodes differ are their children compared, down to the records
that are changed, moved, missing or extra.

Page texts may be null (an empty record) and may hold anything, record marks
included, since lengths delimit records.  Compressed files may hold any number
of members, such as one per record.  A damaged header or member loses the
records up to the next readable one, which shows as damage; bytes that cannot
be unpacked, at the end of a file too, count as a record without an id behind
all others.  Rows that repeat a page are records of their own.
An empty archive has no files and equals another empty one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder

FILE_BYTES = 32 << 20
FANOUT = 64
_NAME_DIGITS = (4, 2, 0)

_BREAK = "\r\n"
_NEXT = re.compile(rb"\r\n\r\nWARC/1\.")
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")
_RECORD = re.compile(rb"\r\nWARC-Record-ID: <([^>]*)>")
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_STEP = 1 << 16


def write_warc(pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (page_id, url, html) as resource records, the same pages always into the same files."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    size = pages.select(F.sum(F.octet_length(html))).first()[0] or 0
    files = size // FILE_BYTES + 1
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}WARC-Type: resource{_BREAK}WARC-Date: {written_at}{_BREAK}"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(html).cast("string")),
        F.lit(_BREAK),
        html,
    )
    (
        pages.repartition(files, "page_id")
        .sortWithinPartitions("page_id", "url", "html")
        .select(record)
        .write.option("lineSep", _BREAK * 2)
        .option("compression", "gzip")
        .text(path)
    )


def _unpacked(content: bytes, damaged: list[memoryview] | None = None) -> bytes:
    """The bytes of all members of a compressed file as far as they can be read; adds stretches without a whole member to ``damaged``."""
    out, packed, at = [], memoryview(content), 0
    while at < len(packed):
        start, before, reader = at, len(out), zlib.decompressobj(31)
        try:
            while not reader.eof and at < len(packed):
                out.append(reader.decompress(packed[at : at + _STEP]))
                at = min(at + _STEP, len(packed))
        except zlib.error:
            pass
        if reader.eof:
            at -= len(reader.unused_data)
            continue
        following = _MEMBER.search(packed, start + 1)
        at = following.start() if following else len(packed)
        if damaged is not None:
            damaged.append(packed[start:at])
        if following and any(out[before:]):
            out.append(b"\r\n\r\n")  # closes the broken record, so that the next one is found
    return b"".join(out)


def records_of(data: bytes) -> Iterator[tuple[int, int, str | None]]:
    """``(offset, length, record id)`` of the records of an archive file, damaged stretches included."""
    at = 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        size = _LENGTH.search(data, at, head + 2) if head >= 0 else None
        end = head + 4 + int(size[1]) + 4 if size else -1
        if not data.startswith(b"WARC/", at) or end < 0 or data[end - 4 : end] != b"\r\n\r\n":
            following = _NEXT.search(data, at)
            end = following.start() + 4 if following else len(data)
        name = _RECORD.search(data, at, max(head, at))
        yield at, end - at, name[1].decode("utf-8", "replace") if name else None
        at = end


_COLUMNS = {"file": pa.string(), "place": pa.int64(), "offset": pa.int64(), "length": pa.int64(), "record_id": pa.string(), "digest": pa.string()}


def hash_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, place, offset, length, record_id, digest`` of every record of the archive in ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                damaged: list[memoryview] = []
                data = _unpacked(content.as_buffer(), damaged)
                rows = [
                    (name, i, at, size, record or "", hashlib.sha256(memoryview(data)[at : at + size]).hexdigest())
                    for i, (at, size, record) in enumerate(records_of(data))
                ]
                rows += [(name, i, len(data), len(part), "", hashlib.sha256(part).hexdigest()) for i, part in enumerate(damaged, len(rows))]
                columns = zip(*rows, strict=True) if rows else [()] * len(_COLUMNS)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, _COLUMNS.values())), names=list(_COLUMNS))

    # Writers add a run id to file names; the part number names the file in both replicas.
    name = F.regexp_extract(F.col("path"), r"([^/]*?)(-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[^/]*)?$", 1)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select(name.alias("file"), "content").mapInArrow(
        read, "file string, place bigint, offset bigint, length bigint, record_id string, digest string"
    )


def hash_trees(records: DataFrame, folder: str) -> list[DataFrame]:
    """Levels of ``(replica, node, parent, digest)`` from the records up to one root per replica, stored in ``folder``."""
    spark = records.sparkSession
    levels: list[DataFrame] = []

    def fold(below: DataFrame, parent: Column, *keep: str) -> DataFrame:
        """Stores a level ``(replica, node, order, digest, ...)`` and hashes it into the next."""
        path = f"{folder}/level-{len(levels)}"
        below.withColumn("parent", parent).write.parquet(path)
        stored = spark.read.parquet(path)
        levels.append(stored)
        children = F.array_sort(F.collect_list(F.struct("order", "digest")))
        digest = F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ","), 256)
        return stored.groupBy("replica", "parent", *keep).agg(digest.alias("digest")).withColumnRenamed("parent", "node")

    last_place = records.agg(F.max("place")).first()[0] or 0
    level = records.select(
        "replica", "file", F.col("place").alias("order"), _node(0, F.col("place")), F.concat_ws(":", "offset", "length", "digest").alias("digest")
    )
    while True:  # runs of neighbouring records, until one node is left per file
        last_place //= FANOUT
        level = level.withColumn("up", F.floor(F.col("order") / FANOUT))
        level = fold(level, _node(len(levels) + 1, F.col("up")), "file", "up").withColumnRenamed("up", "order")
        if last_place == 0:
            break
    level = level.withColumn("order", F.sha2("file", 256))
    for digits in _NAME_DIGITS:
        level = level.withColumn("up", F.substring("order", 1, digits))
        level = fold(level, F.concat(F.lit("names "), F.col("up")), "up").withColumnRenamed("up", "order")
    return [*levels, level.withColumn("parent", F.lit(None).cast("string"))]


def _node(height: int, place: Column) -> Column:
    return F.concat_ws("/", "file", F.lit(str(height)), place.cast("string")).alias("node")


def audit_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Damage between two replicas: ``file, record_id, damage`` with offset and length in either.

    ``damage`` is ``changed``, ``moved`` (the same bytes at another offset),
    ``missing`` (only in the first) or ``extra`` (only in the second).
    """
    folder = run_folder(spark, "warc-audit")
    both = [hash_records(spark, path).withColumn("replica", F.lit(k)) for k, path in enumerate((first, second))]
    both[0].unionByName(both[1]).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    of = lambda k, column: F.max(F.when(F.col("replica") == k, F.col(column)))
    differing = None
    for level in reversed(hash_trees(records, folder)):
        open_nodes = level if differing is None else level.join(differing, "parent", "left_semi")
        pairs = open_nodes.groupBy("node").agg(of(0, "digest").alias("a"), of(1, "digest").alias("b"))
        differing = pairs.filter(~F.col("a").eqNullSafe(F.col("b"))).select(F.col("node").alias("parent"))

    damaged = records.withColumn("parent", _node(0, F.col("place"))).join(differing, "parent", "left_semi")
    # Records repeated under one id are told apart by their order.
    nth = F.row_number().over(Window.partitionBy("replica", "file", "record_id").orderBy("place"))
    kind = (
        F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.col("a") == F.col("b"), "moved").otherwise("changed")
    )
    return (
        damaged.withColumn("nth", nth)
        .groupBy("file", "record_id", "nth")
        .agg(
            of(0, "digest").alias("a"),
            of(1, "digest").alias("b"),
            *(of(k, c).alias(p + c) for k, p in enumerate(("", "other_")) for c in ("offset", "length")),
        )
        .select("file", "record_id", kind.alias("damage"), "offset", "length", "other_offset", "other_length")
    )
