"""Aligned tokens against whole texts encoded and compared byte by byte."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spark_topology.llm.token_alignment import PairHash, align_tokens, byte_letters

SCHEMA = "doc_id long, text string, n_a int, pair string"
ROWS = [
    (1, "The cat sat on 12 mats.  Two  spaces, don't\n\tstop \r\n", 1, ""),
    (2, None, None, None),
    (3, "", 1, None),
    (None, "no id", 1, "x"),
    (4, "naïve Éléphant, ﬁ 你好 世界  x \x1c y　z <|endoftext|> </s> <0x41> \x00", 1, "x"),
    (5, "a ▁ sign that reads as a space", 1, "x"),
    (6, " leading and trailing ", 1, "x"),
    (7, " ", 1, "x"),
    (8, "unbroken" * 2000, 1, "x"),
    (9, "The cat sat on the mat " * 500, 1, "x"),
    (9, "The cat sat on the mat " * 500, 1, "x"),
    (10, "é ́ x\u0085   y", 1, "x"),
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(paths, text):
    """Ids of both sides with their byte ranges, and the links found by comparing every two tokens."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    if not text:
        return [], [], []
    letters = byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    sides = []
    for side in (a, b):
        if b"".join(x for _, x in side) != (" " + text).encode():
            return [], [], []
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        sides.append([(i, e - len(x), e) for (i, x), e in zip(side, ends)])
    links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e] if len(text) < 1000 else None
    return *sides, links


def test_alignment(spark, paths):
    rows = [(d, t if t is None or len(t) < 5000 else t[:900], n, p) for d, t, n, p in ROWS]
    got = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *paths).collect()
    whole = [(d, *plain(paths, t)) for d, t, *_ in rows]
    counts = Counter(link for *_, links in whole for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    want = []
    for doc_id, a, b, links in whole:
        cuts, groups, at = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for cut in cuts:
            inside = [",".join(str(i) for i, s, e in side if at <= s and e <= cut) for side in (a, b)]
            groups.append("|".join(inside))
            at = cut
        best = sum(counts[x] == highest[x[1]] for x in links)
        want.append((doc_id or 0, len(a), len(b), len(cuts), len(links), best, sum(counts[x] for x in links), ";".join(groups)))
    assert sorted((r.doc_id or 0, *r[1:]) for r in got) == sorted(want)


def test_long_texts(spark, paths):
    rows = [ROWS[8], ROWS[9], ROWS[-1]]
    got = align_tokens(spark.createDataFrame(rows, SCHEMA), *paths).collect()
    for row, (_, text, *_) in zip(sorted(got), rows, strict=True):
        a, b, _ = plain(paths, text)
        ids = [[int(i) for g in row.groups.split(";") for i in g.split("|")[k].split(",")] for k in (0, 1)]
        assert ids == [[i for i, *_ in a], [i for i, *_ in b]]


def test_no_documents(spark, paths):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *paths).count() == 0


def test_hash_numbers_every_key_once():
    keys = np.random.default_rng(3).integers(0, 1 << 62, 20_000)
    numbers = PairHash(keys[:10_000])
    assert sorted(numbers.number(keys[:10_000])) == list(range(10_000))
    assert set(numbers.number(keys[10_000:])) == {-1}
    assert PairHash(keys[:0]).number(keys[:5]).tolist() == [-1] * 5
