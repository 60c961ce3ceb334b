"""Removed passages against a plain comparison of all windows, on small made texts."""

import random
import re

from spark_topology.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, block int, n_words string"


def plain(rows, size):
    """``(doc_id, n_words, n_removed, text)`` by looking every window up among all earlier ones."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def made(rng, n, size):
    word = lambda: rng.choice(["a", "b", "É", "ñandú", "x.", "\x1f", "\xa0", "漢"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(size, 4 * size))] for _ in range(8)]
    rows = []
    for doc_id in range(n):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(2 * size))]
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += rng.choice([passage, passage[cut:], passage[:cut], passage * 3, ["same"] * cut])
        rows.append((doc_id, rng.choice([" ", "\n", "  \t"]).join(words)))
    copies = [(n + i, rng.choice(rows)[1]) for i in range(n // 3)]
    return rows + copies + [(-1, None), (-2, ""), (-3, " \n "), (n, rows[0][1]), (n, rows[0][1]), (n + 500, "  " + rows[1][1] + " ")]


def test_passages(spark):
    for seed, size, block_bytes in ((1, 5, 2_000), (2, 3, 500), (3, 20, 1 << 20), (4, 6, 20_000)):
        rows = made(random.Random(seed), 60, size)
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
        got = remove_repeated_passages(table, size, block_bytes).collect()
        assert sorted(map(tuple, got)) == plain(rows, size)


def test_documents_without_id(spark):
    text = "one two three four five six"
    rows = [(None, text, 1, ""), (None, text, 1, ""), (3, text + " seven", 1, "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 5, 10).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (0, text), (3, "seven")]


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
