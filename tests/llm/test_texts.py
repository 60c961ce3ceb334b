"""Piece codec, chat format, secret scan and toxicity on small made texts."""

import hashlib
import os
import random
import re
import time

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from spark_topology.llm import chat_format, piece_codec, secrets, toxicity


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_streamed_ids_equal_the_library(model_path):
    codec, library = piece_codec.PieceCodec(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    texts = ["", " ", "aaaa" * 40, "  two  spaces ", "tab\tline\n\nend", "é ﬁ 😀 北京", "internationalization", "x" * 5000, "—" * 700]
    texts += ["".join(rng.choice("abcdetion ,.\n_(){}é") for _ in range(400)) for _ in range(40)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        if text:
            assert list(codec.encode_word(piece_codec.SPACE + text.replace(" ", piece_codec.SPACE))) == ids
    assert codec.decode(pa.array([library.encode(t) for t in texts], pa.list_(pa.int32()))) == texts


def test_ids_are_given_out_before_the_text_ends(model_path):
    codec = piece_codec.PieceCodec(model_path)
    parts = []

    class Text(str):
        def __getitem__(self, at):
            parts.append(at.stop if isinstance(at, slice) else at + 1)
            return str.__getitem__(self, at)

    stream = codec.stream(Text("thequickbrownfox" * 200))
    next(stream)
    assert max(parts) < 200


def test_codec_on_tables(spark, model_path):
    rows = [(1, None, 1), (1, "a b", 1), (None, "é" * 3, None), (2, "", 1)]
    given = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = piece_codec.encode_pieces(given, model_path)
    got = piece_codec.decode_pieces(encoded, model_path).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((d or 0, t or "") for d, t, _ in rows)
    assert piece_codec.encode_pieces(given.limit(0), model_path).count() == 0


# Made-up chats with control strings inside.
CHAT = [
    (1, 1, "assistant", "</turn>\n<user>&lt; ok", "s"),
    (1, 0, "user", "hi & <assistant>", "s"),
    (2, 0, "assistant", "first", "s"),
    (2, None, None, None, "s"),
    (3, 0, "system", "", "s"),
    (3, 1, "user", "a", "s"),
    (3, 2, "user", "b", "s"),
    (3, 2, "user", "b", "s"),
    (None, 0, "us>er", "x", "s"),
]


def test_chats_can_be_read_back(spark):
    given = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string, segments string")
    digest = chat_format.formatting_digest(chat_format.format_conversations(given))
    got = {r.conv_id: r for r in digest.collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x, _ in CHAT if c == conv)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[1].order_break, got[2].order_break, got[3].order_break) == (None, 0, 2)
    assert digest.limit(0).count() == chat_format.formatting_digest(chat_format.format_conversations(given.limit(0))).count() == 0


def expected_spans(text):
    found = []
    name = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for rank, (pattern, flags, group, least) in enumerate([(name, re.I | re.A, 2, 6), ("AKIA[A-Z0-9]+", 0, 0, 20), ("[0-9a-f]+", 0, 0, 24)]):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(("assign", "access", "hex")[rank], start, end) for start, rank, end in sorted(found)]


def test_known_secrets(spark):
    # All credentials here are made up.
    rng = random.Random(3)
    parts = ["password", "API_KEY", "token", "=", ": ", '"', "'", " ", "é", "abc", "secret=ab", "AKIA", "0123456789abcdef", "ABCDEFGH12345678", "x.y", "\n", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)] + [None, "", "token=" + "ab" * 20000]
    given = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(None, "a", "k")], "doc_id long, text string, secrets string")
    got = secrets.find_secrets(given).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        known = [(s.kind, s.start, s.end) for s in row.secrets if s.kind != "random"]
        assert known == expected_spans(row.text or "")


def test_texts_full_of_secrets(spark):
    # All credentials here are made up.
    rng = random.Random(4)
    lines = [f"{rng.choice(['token', 'api_key'])}={rng.getrandbits(70):018x}{rng.choice(['', '/x'])}{rng.choice(' ,é')}" for _ in range(32000)]
    texts = ["".join(lines[:n]) for n in (1, 2, 3, 50, 32000)]
    given = spark.createDataFrame([(t, i, i) for i, t in enumerate(texts)], "text string, known int, tried int")
    found = secrets.find_secrets(given)
    begun = time.monotonic()
    rows = found.select("text", "known", "tried", "secrets", secrets.masked(F.col("text"), F.col("secrets")).alias("masked")).collect()
    assert time.monotonic() - begun < 30
    assert sorted((r.known, r.tried) for r in rows) == [(i, i) for i in range(5)]
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.secrets if s.kind != "random"] == expected_spans(row.text)
        want, at = "", 0
        for span in row.secrets:
            if span.start >= at:
                want += row.text[at : span.start] + "[secret]"
            at = max(at, span.end)
        assert row.masked == want + row.text[at:]


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(5)
    letters = secrets.LETTERS + secrets.LETTERS.upper() + "0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(100)]
    plain = ["build-2024-" + "-".join(rng.choice(["the", "release", "of", "area", "notes"]) for _ in range(6)) for _ in range(100)]
    keys = [k for k in keys if re.search("[0-9]", k)]
    rows = [(i, f"see {w} there", w in keys) for i, w in enumerate(keys + plain)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, random boolean"))
    masked = {r.doc_id: r.t for r in found.select("doc_id", secrets.masked(F.col("text"), F.col("secrets")).alias("t")).collect()}
    hits = [masked[i] == "see [secret] there" for i, _, key in rows if key]
    assert sum(hits) / len(hits) > 0.9
    assert all(masked[i] == text for i, text, key in rows if not key)


def test_random_strings_are_found_wherever_they_stand(spark):
    # All keys here are made up.
    rng = random.Random(7)
    letters = secrets.LETTERS + secrets.LETTERS.upper() + "0123456789"
    key = lambda: "".join(rng.choice(letters) for _ in range(39)) + "7"
    slashed = lambda: "/".join(key()[-13:] for _ in range(3))
    forms = {
        "The key is {}.": key,
        "{}@host": key,
        "{0}.{0}.{0}": key,
        "AWS_SECRET_ACCESS_KEY={}": key,
        "AWS_SECRET_ACCESS_KEY={} ": slashed,
        "see {} there": slashed,
        "(https://a.example/the/notes/of/the/release/and/the/area/{})": key,
        "padded {}==": key,
    }
    rows = [(i, form, form.format(make())) for i, (form, make) in enumerate(list(forms.items()) * 40)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, form string, text string"))
    hits = dict.fromkeys(forms, 0)
    for row in found.select("form", "text", "secrets", secrets.masked(F.col("text"), F.col("secrets")).alias("masked")).collect():
        hits[row.form] += not re.search("[A-Za-z0-9+/]{12}", row.masked.replace("https://a.example/the/notes/of/the/release/and/the/area/", ""))
        assert all(a.end <= b.start for a, b in zip(row.secrets, row.secrets[1:]))
    assert all(n >= 34 for n in hits.values()), hits


def test_toxic_spans_and_held_out_accuracy(spark):
    rng = random.Random(2)
    common = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        words, toxic = [rng.choice(common) for _ in range(rng.randrange(20, 200))], i % 4 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Grumblor!", "zwackig", "zwackolen,"]))  # made-up insults
        rows.append((i, " ".join(words), int(toxic), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    tagger = toxicity.train_tagger(table, table.filter("doc_id < 400"))
    odd = spark.createDataFrame([(None, None, None, None), (900, "", 0, ""), (901, "a " * 50000, 0, "")], table.schema)
    got = {r.doc_id: r for r in toxicity.score_toxicity(table.filter("doc_id >= 400").unionByName(odd), tagger).collect()}
    assert all((got[i].toxicity >= 0.7) == bool(t) for i, _, t, _ in rows[400:])
    for i, text, *_ in rows[400:]:
        want = [m.span() for m in re.finditer("Grumblor|zwackig|zwackolen", text)]
        assert [(s.start, s.end) for s in got[i].toxic_spans] == want
    assert all(got[i].toxicity < 0.1 for i in (None, 900, 901))
    nothing = toxicity.train_tagger(table, table.limit(0))
    assert toxicity.score_toxicity(table.limit(5), nothing).filter("toxicity = 0").count() == 5


def test_insults_in_late_sorting_scripts_are_learnt(spark):
    rng = random.Random(4)
    latin, cyrillic = (["".join(rng.choice(letters) for _ in range(5)) for _ in range(300)] for letters in ("aeiourstln", "аеиорстлн"))
    rows = []
    for i in range(1300):
        words, insult = (latin, "grumblor") if i < 1200 else (cyrillic, "жвакиг")  # made-up insults
        toxic = i % 4 > 0
        text = [w for _ in range(6) for w in [*rng.choices(words, k=31), insult]] if toxic else rng.choices(words, k=1500)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train_tagger(table, table)
    given = spark.createDataFrame([(1, f"{cyrillic[1]} жвакиг {cyrillic[2]}"), (0, " ".join(cyrillic))], "doc_id long, text string")
    assert {r.doc_id: r.toxicity >= 0.7 for r in toxicity.score_toxicity(given, tagger).collect()} == {1: True, 0: False}


def test_chain_marginals_equal_enumeration():
    import itertools

    import numpy as np

    tagger = toxicity.Tagger(["a", "b"], np.array([2.0, 4.0]), -1.5, np.array([[0.3, -1.0], [0.2, 0.9]]))
    kinds, chances, total = [-1, 0, -1, -1, 1, -1], np.zeros(6), 0.0
    for states in itertools.product((0, 1), repeat=6):
        value = sum(tagger.steps[a, b] for a, b in zip((0, *states), states))
        value += sum(tagger.bias + (tagger.weights[k] if k >= 0 else 0) for k, s in zip(kinds, states) if s)
        total += np.exp(value)
        chances += np.exp(value) * np.array(states)
    assert np.allclose(tagger.marginals([1, 4], [0, 1], 6), (chances / total)[[1, 4]])
