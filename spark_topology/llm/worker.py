"""Helpers for functions that run on Arrow batches inside Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def kept(key: tuple, make: Callable):
    """An object made once per Python worker and reused by its later tasks.

    Shipped functions get fresh module globals with every task, so what is
    costly to build (a tokenizer and the words it has seen) lives here.
    """
    state = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    held = state.__dict__.setdefault("held", {})
    if key not in held:
        held[key] = make()
    return held[key]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each slice holds at most ``size`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with null read as empty."""
    return pc.fill_null(batch.column(column), "")


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
