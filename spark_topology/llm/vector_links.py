"""Near-duplicate vectors by cosine through an inverted multi-index.

Vectors are cut into two halves with a codebook each; the pairs of nearest
codewords form a grid of cells.  A vector visits cells in the order in which
they come near it (by how far it lies from their borders in either half)
and stops where the target recall is reached.  That stopping distance is
fitted on a bounded sample, for partners at exactly the threshold; closer
partners are found more surely.  Candidates are then verified in double
precision.

Equal vectors count once and carry their number of copies.  Crowded cells
are cut into tiles that meet pairwise, so no task holds a whole cell, and
tasks return counts and one connecting edge per vector, never all pairs.

Vectors without a direction (null, zero, null or non-finite components)
link with nothing and keep themselves.  Vectors of different dimension are
not compared.  A null ``vec_id`` is left out; rows repeated under one id are
one vector if they are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import smallest_reachable
from ..session import run_folder
from .vectors import is_usable, matrix, sample_by_dimension, unit

SAMPLE_ROWS = 8192
ROWS_PER_CELL = 256
MOST_CODEWORDS = 64
TILE_ROWS = 2048
TARGET_RECALL = 0.99


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``size`` clusters of the points (k-means)."""
    centres = points[np.random.default_rng(3).choice(len(points), size, replace=False)]
    for _ in range(rounds):
        home = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        for k in range(size):
            if (home == k).any():
                centres[k] = points[home == k].mean(axis=0)
    return centres


def _borders(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, and its squared distance from the border to every other centre's region."""
    far = (centres**2).sum(axis=1) - 2 * half @ centres.T
    home = far.argmin(axis=1)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))[home] + 1e-12
    return home, ((far - far[np.arange(len(half)), home][:, None]) / (2 * apart)) ** 2


class Grid:
    """Two codebooks and the distance at which a traversal of their cells stops."""

    def __init__(self, sample: np.ndarray, codewords: int, threshold: float):
        self.cut = sample.shape[1] // 2
        size = max(1, min(codewords, len(sample)))
        self.books = [fit_codebook(sample[:, : self.cut], size), fit_codebook(sample[:, self.cut :], size)] if self.cut else []
        rng = np.random.default_rng(5)
        some = sample[: min(2000, len(sample))]
        aside = rng.normal(size=some.shape)
        aside -= (aside * some).sum(axis=1, keepdims=True) * some
        aside /= np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-12)
        partner, _ = self.locate(threshold * some + math.sqrt(max(0.0, 1 - threshold**2)) * aside)
        _, near = self.locate(some)
        self.stop = float(np.quantile(near[np.arange(len(some)), partner], TARGET_RECALL)) + 1e-12

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own cell, and its distance to every cell."""
        if not self.books:
            return np.zeros(len(rows), np.int64), np.zeros((len(rows), 1))
        (a, near_a), (b, near_b) = _borders(rows[:, : self.cut], self.books[0]), _borders(rows[:, self.cut :], self.books[1])
        return a * len(self.books[1]) + b, (near_a[:, :, None] + near_b[:, None]).reshape(len(rows), -1)


def _meet(visitors: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    """Links between visitors and members of a tile: per vector its partners, and one edge to the smallest id it hangs on."""
    ids_v, ids_m = visitors.column("vec_id").to_numpy(), members.column("vec_id").to_numpy()
    out = [np.zeros(0, np.int64)] * 3
    if len(ids_v) and len(ids_m):
        own = visitors.column("own_cell").to_numpy()[:, None] == members.column("cell").to_numpy()[None, :1]
        close = unit(matrix(visitors.column("embedding"))) @ unit(matrix(members.column("embedding"))).T >= threshold
        v, m = np.nonzero(close & (~own | (ids_v[:, None] > ids_m[None])))
        if len(v):
            copies_v, copies_m = visitors.column("copies").to_numpy(), members.column("copies").to_numpy()
            ids = np.concatenate([ids_v[v], ids_m[m]])
            ids, at = np.unique(ids, return_inverse=True)
            a, b = at[: len(v)], at[len(v) :]
            links = np.bincount(a, copies_m[m], len(ids)) + np.bincount(b, copies_v[v], len(ids))
            root, before = np.arange(len(ids)), None
            while before is None or (root != before).any():
                before = root.copy()
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            out = [ids, links.astype(np.int64), ids[root]]
    return pa.table(dict(zip(("vec_id", "n_links", "root"), map(pa.array, out))))


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``vectors`` (vec_id, embedding)."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull())
    usable = rows.filter(is_usable(F.col("embedding")))
    folder = run_folder(spark, "vector-links")
    usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.countDistinct("vec_id").alias("copies")
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    codewords = min(MOST_CODEWORDS, math.ceil(math.sqrt(distinct.count() / ROWS_PER_CELL)) or 1)
    grids = {n: Grid(s, codewords, threshold) for n, s in sample_by_dimension(distinct, SAMPLE_ROWS).items()}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
                for size in np.unique(sizes).tolist():
                    part = batch.filter(pa.array(sizes == size))
                    cell, visits = np.zeros(len(part), np.int64), [[0]] * len(part)
                    if size in grids:
                        cell, near = grids[size].locate(unit(matrix(part.column("embedding"))))
                        near[np.arange(len(near)), cell] = 0
                        # Each pair of cells meets once: from the lower cell to the higher.
                        open_to = (near <= grids[size].stop) & (np.arange(near.shape[1]) >= cell[:, None])
                        visits = [np.flatnonzero(x) for x in open_to]
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("vec_id", "embedding", "copies")), pa.array(cell), pa.array(visits, pa.list_(pa.int64()))],
                        names=["vec_id", "embedding", "copies", "own_cell", "visits"],
                    )

    distinct.select("vec_id", "embedding", "copies").mapInArrow(
        locate, "vec_id bigint, embedding array<float>, copies bigint, own_cell bigint, visits array<bigint>"
    ).withColumn("dimension", F.size("embedding")).write.parquet(f"{folder}/located")
    located = lambda: spark.read.parquet(f"{folder}/located")
    visiting = lambda: located().withColumn("cell", F.explode("visits"))

    # Tiles per cell.  The grid bounds the number of cells, so these counts are small.
    tiles = (
        visiting().groupBy("dimension", "cell")
        .agg(F.count(F.lit(1)).alias("n_visitors"), F.count_if(F.col("cell") == F.col("own_cell")).alias("n_members"))
        .filter("n_members > 0")
        .select(
            "dimension",
            "cell",
            F.ceil(F.col("n_visitors") / TILE_ROWS).alias("visitor_tiles"),
            F.ceil(F.col("n_members") / TILE_ROWS).alias("member_tiles"),
        )
    )
    spread = F.xxhash64("vec_id")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["vec_id", "embedding", "copies", "own_cell", "dimension", "cell"]
    visitors = visiting().join(F.broadcast(tiles), ["dimension", "cell"]).select(
        *columns, F.pmod(spread, F.col("visitor_tiles")).alias("visitor_tile"), numbers("member_tiles").alias("member_tile")
    )
    members = located().withColumn("cell", F.col("own_cell")).join(F.broadcast(tiles), ["dimension", "cell"]).select(
        *columns, F.pmod(spread, F.col("member_tiles")).alias("member_tile"), numbers("visitor_tiles").alias("visitor_tile")
    )
    key = ["dimension", "cell", "visitor_tile", "member_tile"]
    visitors.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(
        lambda v, m: _meet(v, m, threshold), "vec_id bigint, n_links bigint, root bigint"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    edges = links.filter("vec_id > root").select(F.col("vec_id").alias("src"), F.col("root").alias("dst")).distinct()
    components = smallest_reachable(edges).select(F.col("src").alias("first"), F.col("dst").alias("component"))
    counted = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    classes = (
        distinct.withColumnRenamed("vec_id", "first").join(counted, "first", "left").join(components, "first", "left")
    )
    found = usable.distinct().join(classes, "embedding").select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = rows.filter(~is_usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
