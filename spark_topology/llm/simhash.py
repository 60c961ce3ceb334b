"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the document's word shingles have it set.  Documents whose fingerprints
differ in at most ``radius`` bits are linked, and linked documents form
groups.

Fingerprints are cut into ``radius + 1`` bands.  Two linked fingerprints
agree in at least one band, so they meet in the shard of that band's value,
where a BK-tree (children keyed by their distance to the parent) finds all
neighbours by following only edges within the radius.  Equal fingerprints
enter a shard once, and a shard returns one edge per fingerprint, not all
pairs.

White space parts words, and only A-Z are put in lower case.  Fewer words
than a shingle holds make one shingle; a text without words (null too) has
fingerprint zero.  Rows without an id get a fingerprint but no group;
rows repeated under one id belong to the same document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import smallest_reachable
from ..session import run_folder
from .worker import text_slices, texts_of

HASH_SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text over shingles of ``words`` words, repeats included."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (16 hexadecimal digits) of ``documents`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = texts_of(part).cast(pa.binary())
            made = [f"{fingerprint(t.as_py(), words):016x}" for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(made, pa.string())], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id bigint, fingerprint string"
    )


class BKTree:
    """Fingerprints by Hamming distance; each child hangs on the edge of its distance to the parent."""

    def __init__(self, value: int):
        self.value, self.children = value, {}

    def add(self, value: int) -> None:
        node = self
        while (d := (node.value ^ value).bit_count()) in node.children:
            node = node.children[d]
        node.children[d] = BKTree(value)

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [self]
        while open_nodes:
            node = open_nodes.pop()
            d = (node.value ^ value).bit_count()
            if d <= radius:
                found.append(node.value)
            open_nodes += [child for edge, child in node.children.items() if d - radius <= edge <= d + radius]
        return found


class _Shard:
    """The fingerprints of one band value: their tree, and which of them hang together."""

    def __init__(self, radius: int):
        self.radius, self.tree, self.parent = radius, None, {}

    def top(self, value: int) -> int:
        while self.parent[value] != value:
            self.parent[value] = value = self.parent[self.parent[value]]
        return value

    def add(self, value: int) -> None:
        self.parent[value] = value
        if self.tree is None:
            self.tree = BKTree(value)
            return
        for near in self.tree.within(value, self.radius):
            self.parent[self.top(near)] = value
        self.tree.add(value)

    def edges(self) -> list[tuple[int, int]]:
        return [(v, self.top(v)) for v in self.parent if self.parent[v] != v]


def _shard_edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Edges within the shards of rows ``(shard, fingerprint)`` that come sorted by shard."""
    shard, last = _Shard(radius), None
    for batch in batches:
        found = []
        for key, value in zip(batch.column("shard").to_pylist(), batch.column("fingerprint").to_pylist(), strict=True):
            if key != last:
                found += shard.edges()
                shard, last = _Shard(radius), key
            shard.add(int(value, 16))
        yield _edge_rows(found)
    yield _edge_rows(shard.edges())


def _edge_rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = [pa.array([f"{e[i]:016x}" for e in found], pa.string()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(ends, names=["a", "b"])


def group_near_duplicates(documents: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id reachable over links, for every row of ``documents``."""
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(documents, words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    distinct = rows.filter(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    # Hexadecimal digits 0-9, a-f become 64 binary digits, of which each band takes a part.
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    halves = [F.lpad(F.conv(F.substring("fingerprint", at, 8), 16, 2), 32, "0") for at in (1, 9)]
    bits = F.concat(*halves)
    bands = F.array(*(F.concat(F.lit(f"{i}:"), F.substring(bits, a + 1, b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    edges = (
        distinct.select("fingerprint", F.explode(bands).alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: _shard_edges(batches, radius), "a string, b string")
        .distinct()
    )
    one = distinct.select(F.col("fingerprint").alias("a"), F.col("first").alias("x"))
    two = distinct.select(F.col("fingerprint").alias("b"), F.col("first").alias("y"))
    by_document = edges.join(one, "a").join(two, "b").select(F.greatest("x", "y").alias("src"), F.least("x", "y").alias("dst"))
    groups = smallest_reachable(by_document.filter("src > dst").distinct())
    named = distinct.join(groups, distinct["first"] == groups["src"], "left").select(
        "fingerprint", F.coalesce("dst", "first").alias("component")
    )
    return rows.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")
    )
