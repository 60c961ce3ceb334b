"""Packing tokenized documents into training sequences of fixed length.

Best fit is planned over the histogram of piece lengths, not over documents:
at most ``size`` distinct lengths exist, so the plan is small whatever the
number of documents.  The plan hands out slots per length by rank, and each
piece takes the slot of its own rank among the pieces of its length.  Tasks
number their pieces per length while encoding, so no length, however common,
is ever sorted in one place.

Only documents longer than a sequence are cut.  A null text counts as empty
(its end id alone is packed), repeated rows are packed each, and an empty
table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .token_files import crc32_of, with_end
from .word_encoder import WordEncoder
from .worker import SLICE_BYTES, gather, kept, list_array, text_slices, texts_of

_PIECES = (
    "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, block int, block_rank bigint, tokens array<int>"
)


def plan_best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length in sequences of ``size``.

    Rows are ``(length, first_rank, n, per_sequence, sequence, offset)``: the
    piece of rank ``first_rank + i`` goes to sequence ``sequence + i //
    per_sequence`` at ``offset + (i % per_sequence) * length``.  Lengths are
    placed from the longest, each piece where the least room remains; equal
    sequences are handled together as one run.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
    plan, next_sequence = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        rooms = sorted(r for r in open_runs if r >= length and open_runs[r])
        while left:
            if rooms:
                room = rooms[0]
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(0)
            else:
                room, first, many = size, next_sequence, -(-left // (size // length))
                next_sequence += many
            each = room // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, full * each, each, first, size - room))
                open_runs[room - each * length].append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer pieces than one sequence takes
                plan.append((length, rank, left, each, first + full, size - room))
                open_runs[room - left * length].append((first + full, 1))
                full, left = full + 1, 0
            if full < many:
                open_runs[room].append((first + full, many - full))
    return plan


def cut_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """Encodes ``documents`` (doc_id, text) and cuts them; ``block_rank`` numbers a task's pieces of one length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("words", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        block, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for part in text_slices(batches, size=SLICE_BYTES // 2):
            ids, offsets = with_end(*encoder.encode(texts_of(part)), end_id)
            many = -(-np.diff(offsets) // size)
            row = np.repeat(np.arange(len(many)), many)
            piece = gather(np.zeros(len(many), np.int64), many)
            starts = offsets[row] + piece * size
            ends = np.minimum(starts + size, offsets[row + 1])
            length = ends - starts
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - first
            rank += seen[length]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * size),
                    pa.array(length.astype(np.int32)),
                    pa.array(crc32_of(ids, starts, ends)),
                    pa.array(np.full(len(row), block, np.int32)),
                    pa.array(rank),
                    list_array(ids, np.append(starts, len(ids)), pa.int32()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "block", "block_rank", "tokens"],
            )

    columns = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, _PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, tokens``."""
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    cut_pieces(documents, tokenizer_path, end_id, size).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(_PIECES).parquet(folder)

    per_block = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(histogram, size),
        "length int, first_rank bigint, n bigint, per_sequence bigint, first_sequence bigint, first_offset bigint",
    )
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    slot = F.col("rank") - F.col("first_rank")
    # The plan is broadcast: its size follows the sequence length, not the documents.
    return (
        pieces.join(bases, ["length", "block"])
        .withColumn("rank", F.col("base") + F.col("block_rank"))
        .join(F.broadcast(plan), "length")
        .filter((slot >= 0) & (slot < F.col("n")))
        .select(
            "doc_id",
            "piece",
            "start",
            F.col("length").cast("bigint").alias("length"),
            "ids_crc32",
            (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")).alias("offset"),
            "tokens",
        )
    )
