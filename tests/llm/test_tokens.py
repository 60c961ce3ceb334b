"""Token files and packing against the tokenizers library on small made tables."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_topology.llm.packing import pack_documents, plan_best_fit
from spark_topology.llm.token_files import read_token_files, token_checksums, write_token_files

SCHEMA = "doc_id long, text string, tokens int, block string, start int"
ROWS = [
    (7, "The cat, the CAT.\tsat on\r\n12 mats", 1, "", None),
    (3, None, None, None, None),
    (3, "same id", None, None, None),
    (None, "no id", None, None, None),
    (1, "", 1, "b", None),
    (2, "a<|ENDOFTEXT|>b <|endoftext|> \x1f ﬁ É é 　x don't", 1, "b", None),
    (9, "long word list, " * 3000, 1, "b", None),
    (10, "x" * 5000, 1, "b", None),
    (9, "long word list, " * 3000, 1, "b", None),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))


def test_token_files_round_trip(spark, tokenizer_path, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(ROWS, SCHEMA), path, tokenizer_path, end_id=2)
    encoder, want, start = Tokenizer.from_file(tokenizer_path), [], 0
    for doc_id, text, *_ in ordered(ROWS):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    read = read_token_files(spark, path)
    assert sorted((r.start, r.doc_id, r.n_tokens, r.tokens) for r in read.collect()) == [(s, d, n, t) for d, s, n, t in want]
    sums = {(r.start, r.ids_crc32) for r in token_checksums(read).collect()}
    assert sums == {(s, crc(t)) for _, s, _, t in want}
    plan = read.filter("doc_id = 7").select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan and "EqualTo(doc_id,7)" in plan


def test_no_documents(spark, tokenizer_path, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    write_token_files(none, str(tmp_path / "ids"), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert pack_documents(none, tokenizer_path).count() == 0


def test_packing(spark, tokenizer_path):
    size, encoder = 256, Tokenizer.from_file(tokenizer_path)
    rows = ROWS + [(100 + i, "word " * (i * 7 % 300), None, None, None) for i in range(200)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_path, size=size).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(doc_id or -1, k, at, ids[at : at + size]) for k, at in enumerate(range(0, len(ids), size))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.tokens) for r in got) == sorted(want)
    assert all(r.length == len(r.tokens) and r.ids_crc32 == crc(r.tokens) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= -(-sum(r.length for r in got) // size) * 1.02 + 1


def test_plan_equals_best_fit_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(100):
        size = int(rng.choice([8, 20, 64]))
        counts = {int(n): int(rng.integers(1, 50)) for n in rng.integers(1, size + 1, 10)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fit = min((r for r in rooms if r >= length), default=None)
                if fit is None:
                    rooms.append(size - length)
                else:
                    rooms[rooms.index(fit)] -= length
        plan = plan_best_fit(counts, size)
        assert len({s + i // e for _, _, n, e, s, _ in plan for i in range(n)}) == len(rooms)
