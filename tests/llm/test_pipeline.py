"""The cleaning pipeline and the jobs over folders, on small made-up tables."""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spark_topology.llm import jobs

KEY = "AKIA" + "QX7R2LM9" * 2  # made up, in the form of an access key


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    rows, toxic = [], {}
    for doc_id in range(240):
        words = [word() for _ in range(rng.randrange(60, 120))]
        toxic[doc_id] = int(doc_id % 4 == 0)
        for _ in range(6 * toxic[doc_id]):  # a made-up insult
            words.insert(rng.randrange(len(words)), "zzvile")
        if doc_id % 10 == 1:
            words[20] = KEY
        rows.append((doc_id, " ".join(words)))
    rows += [(1000 + i, rows[i][1]) for i in (1, 2, 3)] + [(2000, None), (2001, ""), (None, "no id")]
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(d, 1, t) for d, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_copies", "secrets", "packing"]
    given = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == corpus_pipeline.COLUMNS
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {}
    for r in sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: (r.doc_id or -1, r.piece)):
        tokens.setdefault(r.doc_id, []).extend(r.tokens)
    # Toxic documents and copies are gone; the two empty texts are copies of each other.
    clean = {d for d in range(240) if d % 4} | {2000, None}
    assert tokens.keys() == clean
    for doc_id, ids in tokens.items():
        if KEY in given[doc_id]:
            assert KEY.lower() not in encoder.decode(ids).replace(" ", "")
        else:
            assert ids == encoder.encode(given[doc_id], add_special_tokens=False).ids + [0]


def test_scores(spark, folder):
    got = [r for r in jobs.score_documents(spark, folder).collect() if r.doc_id is not None]
    assert len(got) == 245
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.predicted == (r.score >= 0.7) == (r.doc_id < 240 and r.doc_id % 4 == 0)


def test_secret_counts(spark, folder):
    given = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.scan_documents(spark, folder).collect():
        places = [m.span() for m in re.finditer("AKIA[A-Z0-9]{16,}", given[r.doc_id])]
        assert (r.n_assign, r.n_access, r.n_hex) == (0, len(places), 0)
        base = ",".join(f"access:{a}:{b}" for a, b in places)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and base in r.spans


def test_kept_words(spark, folder):
    got = {r.doc_id: r for r in jobs.strip_repeated_passages(spark, folder).collect()}
    first = next(r.text for r in spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id = 1").collect())
    assert (got[1].n_removed, got[1].kept_sha256) == (0, hashlib.sha256(first.encode()).hexdigest())
    assert got[1001].n_removed == got[1001].n_words == len(first.split())
    assert got[1001].kept_sha256 == hashlib.sha256(b"").hexdigest()
