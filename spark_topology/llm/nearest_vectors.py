"""Nearest vectors by cosine through multi-index hashing.

Every vector gets a binary code: the signs of its components after learned
rotations.  Codes are cut into bytes, and each byte position has its own
index.  Two codes within Hamming radius ``r`` agree closely in at least one
byte (pigeonhole), so probing the near values of every byte finds every code
within the radius; those are ranked by exact cosine on the original vectors.

Rotations and radius are fitted on a bounded sample (``SAMPLE_ROWS``): the
radius covers the true neighbours within the sample, which are farther away
than those in the whole table.  The index holds every row.  Rows are indexed
in blocks, and each block of queries meets each block of rows, so nothing
has to fit into one task.

Vectors without a direction (null, zero, null or non-finite components) and
rows without an id take no part; vectors of different dimension are not
compared.  A repeated ``vec_id`` is never its own neighbour.  Where a block
has too few codes within the radius, all its rows are ranked.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import is_usable, matrix, sample_by_dimension
from .worker import gather, kept

SAMPLE_ROWS = 4096
BLOCK_ROWS = 8192
CODE_BYTES = 16
COVERED = 0.98


def fit_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """Columns of rotations under which signs lose least of the sample (iterative quantization)."""
    size, rng, out = sample.shape[1], np.random.default_rng(7), []
    for _ in range(math.ceil(bits / size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        out.append(turn)
    return np.concatenate(out, axis=1)[:, :bits]


def encode(rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return np.packbits(rows @ planes >= 0, axis=1)


def _distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=-1, dtype=np.int64)


def fit_radius(sample: np.ndarray, planes: np.ndarray, k: int) -> int:
    """The Hamming radius that holds nearly all of the ``k`` nearest within the sample."""
    codes, found = encode(sample, planes), []
    for i in range(min(256, len(sample))):
        score = sample @ sample[i]
        score[i] = -2
        near = np.argsort(-score)[: min(k, len(sample) - 1)]
        found += _distance(codes[near], codes[i]).tolist()
    return int(np.quantile(found, COVERED)) + 1 if found else planes.shape[1]


class ByteIndex:
    """Rows of codes listed by the value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits away."""
        each, more = divmod(radius, len(code))
        hit = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code.tolist()):
            reach = each if j <= more else each - 1
            if reach >= 0:
                near = _near_bytes(min(reach, 8))[value]
                first = self.starts[j][near]
                hit[self.order[gather(first, self.starts[j][near + 1] - first), j]] = True
        rows = np.flatnonzero(hit)
        return rows[_distance(self.codes[rows], code) <= radius]


def _near_bytes(reach: int) -> np.ndarray:
    """For each byte, the bytes that differ from it in at most ``reach`` bits."""

    def make() -> np.ndarray:
        flips = [sum(1 << b for b in some) for n in range(reach + 1) for some in itertools.combinations(range(8), n)]
        return np.arange(256)[:, None] ^ np.array(flips)[None]

    return kept(("near bytes", reach), make)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, ties to the smaller id."""
    usable = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))
    )
    models = {}
    for size, sample in sample_by_dimension(usable, SAMPLE_ROWS).items():
        planes = fit_rotations(sample, CODE_BYTES * 8)
        models[size] = planes, fit_radius(sample, planes, k)
    n_rows, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, chunks = math.ceil(n_rows / BLOCK_ROWS) or 1, math.ceil(n_queries / BLOCK_ROWS) or 1

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, ids = queries.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        out: list[tuple] = []
        if len(asked) and len(ids):
            wanted, given = matrix(queries.column("embedding")), matrix(rows.column("embedding"))
            norms = np.sqrt((given * given).sum(axis=1))
            planes, radius = models.get(given.shape[1], (None, 0))
            if planes is not None:
                index, codes = ByteIndex(encode(given, planes)), encode(wanted, planes)
            for i, query in enumerate(wanted):
                near = index.within(codes[i], radius) if planes is not None else np.arange(len(ids))
                near = near[ids[near] != asked[i]]
                if len(near) < k:
                    near = np.flatnonzero(ids != asked[i])
                score = (given[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                out += zip(itertools.repeat(int(asked[i])), ids[near[best]].tolist(), score[best].tolist())
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns, (pa.int64(), pa.int64(), pa.float64())))))

    spread = F.xxhash64("vec_id")
    vector = ["vec_id", "embedding", F.size("embedding").alias("dimension")]
    asking = usable.filter("asks").select(
        *vector, F.pmod(spread, F.lit(chunks)).alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    listed = usable.select(
        *vector, F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.pmod(spread, F.lit(blocks)).alias("block")
    )
    key = [F.col("dimension"), F.col("chunk").cast("long"), F.col("block").cast("long")]
    found = asking.groupBy(*key).cogroup(listed.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
