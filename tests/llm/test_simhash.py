"""SimHash fingerprints and groups against plain recomputation on small made tables."""

import re

import numpy as np
import xxhash

from spark_topology.llm.simhash import BKTree, group_near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("aeiouÀrstlnß"), 5))
    rows = [(None, "no id", None, 1), (1, None, "x", 1), (2, " \n\t", None, 1), (3, "One", None, 1), (4, "one", None, 1), (5, "a b C", None, 1)]
    for i in range(10, 60):
        words = [word() for _ in range(300)]
        rows.append((i, " ".join(words), None, 1))
        for j in range(1, 4):
            words[int(rng.integers(300))] = word()
            rows.append((i + 100 * j, "  ".join(words), None, 1))
    rows += [rows[10], (900, rows[10][1].upper().replace("ß", "ß"), None, None)]
    got = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows if i is not None}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in got if r.doc_id is not None)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
            continue
        seen, todo = {r.doc_id}, [r.doc_id]
        while todo:
            at = prints[todo.pop()]
            new = {i for i, p in prints.items() if (p ^ at).bit_count() <= 2} - seen
            seen |= new
            todo += new
        assert r.component_id == min(seen)


def test_no_documents(spark):
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_finds_all_within_the_radius():
    rng = np.random.default_rng(4)
    values = list({int(v) for v in rng.integers(0, 1 << 12, 400)})
    tree = BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[:40]:
        assert sorted(tree.within(v, 2)) == sorted(x for x in values if (x ^ v).bit_count() <= 2)
