"""Reading embedding columns: which vectors count, and as what arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps extreme values exact enough."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sample_by_dimension(vectors: DataFrame, rows: int) -> dict[int, np.ndarray]:
    """Unit vectors of a fixed pseudo-random sample of at most ``rows`` rows, by dimension."""
    picked = vectors.select("embedding").orderBy(F.xxhash64("vec_id")).limit(rows).collect()
    groups: dict[int, list] = {}
    for (vector,) in picked:
        groups.setdefault(len(vector), []).append(vector)
    return {size: unit(np.array(group, np.float64)) for size, group in groups.items()}
