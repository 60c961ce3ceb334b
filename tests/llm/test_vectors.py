"""Vector search and vector links against brute force on small made tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_topology.llm.nearest_vectors import ByteIndex, nearest_vectors
from spark_topology.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_vectors(n=600, size=16, seed=0):
    """Random directions, groups of near copies, exact copies, and rows without a direction."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, size))
    base[100:140] = base[100] + 0.05 * rng.normal(size=(40, size))
    base[200:260] = base[200]
    base[300:305] *= 1e20
    rows = [(i, [float(x) for x in np.float32(v)], None, "x") for i, v in enumerate(base)]
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("inf")] * size]
    rows += [(n + i, v, 1, None) for i, v in enumerate(odd)]
    rows += [(None, rows[0][1], 1, None), rows[5], (n + 50, [1.0, 2.0, 3.0], 1, None)]
    return rows


def usable(rows):
    good = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, np.float64)
    return good


def cosine(a, b):
    return float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))


def test_nearest_vectors(spark):
    rows = made_vectors()
    good = usable(rows)
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    same = [i for i in good if len(good[i]) == 16]
    assert set(found) == {i for i in same if i % 20 == 0}
    hits = total = 0
    for q, got in found.items():
        scored = sorted((-cosine(good[q], good[i]), i) for i in same if i != q)[:5]
        assert sorted(got) == [1, 2, 3, 4, 5]
        assert all(abs(cosine(good[q], good[i]) - s) < 1e-9 for i, s in got.values())
        order = [(-s, i) for i, s in (got[k] for k in sorted(got))]
        assert order == sorted(order)
        hits += len({i for _, i in scored} & {i for i, _ in got.values()})
        total += 5
    assert hits / total >= 0.9


def test_nearest_vectors_of_few_and_of_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [0.0, 1.0], 1, "")], SCHEMA)
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1), (0, 2, 2)]
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (500, 16), dtype=np.uint8)
    index = ByteIndex(codes)
    for radius in (0, 3, 17, 50, 60, 128):
        for code in codes[:5]:
            want = [i for i, c in enumerate(codes) if sum(int(x).bit_count() for x in c ^ code) <= radius]
            assert index.within(code, radius).tolist() == want


@pytest.mark.parametrize("threshold", [0.95])
def test_vector_links(spark, threshold):
    rows = made_vectors()
    good = usable(rows)
    linked = {i: {j for j in good if j != i and len(good[i]) == len(good[j]) and cosine(good[i], good[j]) >= threshold} for i in good}
    want = {}
    for i in {r[0] for r in rows if r[0] is not None}:
        seen, todo = {i}, [i]
        while todo:
            new = linked.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        want[i] = (len(linked.get(i, ())), min(seen), min(seen) == i)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) / len(want) >= 0.98
    assert all(got[i] == want[i] for i in range(200, 260))


def test_vector_links_of_none(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
