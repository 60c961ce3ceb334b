"""Token ids of documents as Parquet files that can be read in part.

Each row holds one document's ids as a list column.  Ids are dictionary
encoded (a vocabulary fits one dictionary page), the sorted metadata columns
are delta encoded, and row groups and pages are kept small, so a reader that
wants some documents, or only their lengths, skips the rest: row-group
statistics and page indexes cover ``doc_id``.

Rows lie in ascending ``doc_id`` order (null first, equal ids by text)
across the files.  A null text counts as empty; repeated rows are documents
of their own; an empty table gives an empty set of files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .word_encoder import WordEncoder
from .worker import SLICE_BYTES, kept, list_array, text_slices, texts_of

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000

_SCHEMA = "doc_id bigint, block int, block_start bigint, n_tokens bigint, tokens array<int>"


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows of ids with ``end_id`` behind each."""
    n = len(offsets) - 1
    return np.insert(ids, offsets[1:], end_id).astype(np.int32), offsets + np.arange(n + 1)


def crc32_of(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    spans = zip((starts * 4).tolist(), (ends * 4).tolist(), strict=True)
    return np.fromiter((zlib.crc32(data[a:b]) for a, b in spans), np.int64, len(starts))


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, codec: str = "zstd") -> None:
    """Encodes ``documents`` (doc_id, text) and writes their ids, each followed by ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("words", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        block, before = TaskContext.get().partitionId(), 0
        for part in text_slices(batches, size=SLICE_BYTES // 2):
            ids, offsets = with_end(*encoder.encode(texts_of(part)), end_id)
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.full(len(sizes), block, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(sizes),
                    list_array(ids, offsets, pa.int32()),
                ],
                names=["doc_id", "block", "block_start", "n_tokens", "tokens"],
            )
            before += int(offsets[-1])

    (
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _SCHEMA)
        .write.option("compression", codec)
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before.

    Filters on ``doc_id`` and the choice of columns reach the files.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    # One short row per written file (some 10 MB for 100 TB): few enough for a running sum in one task
    # and for a broadcast, which leaves the ids where they are.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "block").select(
        "doc_id", (F.col("base") + F.col("block_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows read from token files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ends = lists.offsets.to_numpy().astype(np.int64)
            ids = lists.values.to_numpy(zero_copy_only=False)
            crc = pa.array(crc32_of(ids, ends[:-1], ends[1:]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
