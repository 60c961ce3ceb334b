"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels.  Word beginnings that occur in toxic
documents behind many different words, and hardly in others, mark the toxic
tokens of a bounded training sample (``SAMPLE_DOCUMENTS`` per label; counting
different neighbours keeps copied documents from speaking twice).  The field
is trained on those token labels: one weight per telling beginning, a bias,
and the transitions between clean and toxic tokens.

Forward-backward marginals over a whole text give the offending spans; their
union is the document's score.  Tokens without a telling beginning all share
one step matrix, so stretches of them are crossed by its power, whatever
their length.

Texts without words (null too) score 0, as does everything when there is
nothing to learn from.  Rows are scored independently of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .worker import text_slices, texts_of

SAMPLE_DOCUMENTS = 1500
LEAST_RATIO = 20.0
LEAST_SURPRISE = 24.0  # minus the logarithm of the chance that a beginning leans so far by luck
PENALTY = 0.3  # on the squares of learnt weights
BEGINNINGS = range(3, 12)
WINDOW = 32
PUNCTUATION = ".,;:!?#$%&*\"'()[]<>"
END = "\x03"  # closes a word, so that short words are told from longer ones

_WORD = re.compile(r"[^ \t-\r]+")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("probability", T.DoubleType())]))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in lower case without outer punctuation, closed by ``END``; and where each text's words start."""
    split = pc.ascii_split_whitespace(pc.utf8_trim(texts, " \t\n\r\v\f"))
    coded = split.flatten().dictionary_encode()
    plain = pc.binary_join_element_wise(pc.utf8_trim(pc.utf8_lower(coded.dictionary), PUNCTUATION), END, "")
    offsets = split.offsets.to_numpy().astype(np.int64)
    return pa.DictionaryArray.from_arrays(coded.indices, plain), offsets - offsets[0]


@dataclass
class Tagger:
    """Telling word beginnings with their weights, and the shared parameters of the chain."""

    beginnings: list[str]
    weights: np.ndarray
    bias: float
    steps: np.ndarray  # log-potential of moving from one state (clean, toxic) to the next

    def telling(self, words: pa.Array) -> np.ndarray:
        """For each word, the index of its shortest telling beginning, or -1."""
        found = np.full(len(words), -1, np.int64)
        for size in sorted({len(b) for b in self.beginnings}):
            at = pc.index_in(pc.utf8_slice_codeunits(words, 0, size), value_set=pa.array(self.beginnings))
            at = pc.fill_null(at, -1).to_numpy(zero_copy_only=False)
            found = np.where(found < 0, at, found)
        return found

    def marginals(self, places: list[int], kinds: list[int], n: int) -> np.ndarray:
        """Probability of being toxic for the telling tokens at ``places`` among ``n`` tokens."""
        step = np.exp(self.steps)
        plain = step * np.array([1.0, np.exp(self.bias)])
        values, vectors = np.linalg.eig(plain)
        order = np.argsort(-np.abs(values))
        values, vectors = np.real(values[order]), np.real(vectors[:, order])
        back, shrink = np.linalg.inv(vectors), values[1] / values[0]
        across = lambda many: vectors @ np.diag([1.0, shrink**many]) @ back  # the power of ``plain``, up to scale
        emit = [np.array([1.0, np.exp(min(self.bias + self.weights[k], 50.0))]) for k in kinds]

        before, ahead, last = np.array([1.0, 0.0]), [], -1  # a text starts behind a clean token
        for place, seen in zip(places, emit, strict=True):
            before = (before @ across(place - last - 1) @ step) * seen
            before /= before.sum()
            ahead.append(before)
            last = place
        behind, found = across(n - 1 - last) @ np.ones(2), np.empty(len(places))
        for i in range(len(places) - 1, -1, -1):
            both = ahead[i] * behind
            found[i] = both[1] / both.sum()
            if i:
                behind = across(places[i] - places[i - 1] - 1) @ (step @ (emit[i] * behind))
                behind /= behind.sum()
        return found


def _train_chain(kinds: np.ndarray, states: np.ndarray, many: np.ndarray, n_kinds: int, rounds: int = 100) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximum likelihood with a small penalty for windows of token kinds (-1: ordinary) and their states, each seen ``many`` times."""
    n, size = kinds.shape
    shape = n_kinds + 1 + 4  # weights, bias, transitions
    value, mean, square = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    before = np.concatenate([np.zeros((n, 1), np.int64), states[:, :-1]], axis=1)
    each = np.repeat(many, size)

    def totals(toxic: np.ndarray, moves: np.ndarray) -> np.ndarray:
        toxic = toxic.ravel() * each
        return np.concatenate([np.bincount(kinds.ravel() + 1, toxic, n_kinds + 1)[1:], [toxic.sum()], moves.ravel()])

    told = totals(states, np.bincount((before * 2 + states).ravel(), each, 4))
    for turn in range(1, rounds + 1):
        step = np.exp(value[-4:].reshape(2, 2))
        emit = np.exp(np.append(value[:n_kinds], 0.0)[kinds] + value[n_kinds])  # kind -1 takes the appended 0
        ahead, last = np.empty((size, n, 2)), np.tile([1.0, 0.0], (n, 1))
        for t in range(size):
            last = last @ step
            last[:, 1] *= emit[:, t]
            last /= last.sum(axis=1, keepdims=True)
            ahead[t] = last
        behind, toxic, moves = np.ones((n, 2)), np.empty((n, size)), np.zeros((2, 2))
        for t in range(size - 1, -1, -1):
            both = ahead[t] * behind
            toxic[:, t] = both[:, 1] / both.sum(axis=1)
            seen = behind * np.stack([np.ones(n), emit[:, t]], axis=1)
            start = ahead[t - 1] if t else np.tile([1.0, 0.0], (n, 1))
            pair = start[:, :, None] * step[None] * seen[:, None]
            moves += (pair * (many / pair.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
            behind = seen @ step.T
            behind /= behind.sum(axis=1, keepdims=True)
        slope = (told - totals(toxic, moves) - PENALTY * value) / many.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value += 0.3 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
    return value[:n_kinds], float(value[n_kinds]), value[-4:].reshape(2, 2)


def train_tagger(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Learns from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic); uses at most ``SAMPLE_DOCUMENTS`` labels of each kind."""
    spark = documents.sparkSession
    wanted = []
    for label in (0, 1):  # ids alone are drawn, so only the sample's texts move
        kind = labels.filter((F.col("toxic") == label) & F.col("doc_id").isNotNull())
        wanted += kind.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).collect()
    drawn = spark.createDataFrame(wanted, "doc_id bigint, toxic int")
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").collect()
    picked = [[r for r in rows if r.toxic == label] for label in (0, 1)]
    texts = [sorted({r.text for r in some if r.text}) for some in picked]
    nothing = Tagger([], np.zeros(0), 0.0, np.zeros((2, 2)))
    if not all(texts):
        return nothing
    words, offsets = _words(pa.array(texts[0] + texts[1], pa.string()))
    at = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    toxic = np.arange(len(at)) >= offsets[len(texts[0])]
    earlier = np.concatenate([[-1], at[:-1]]) + 1

    found: dict[str, int] = {}
    share = toxic.mean()
    for size in BEGINNINGS:
        starts = pc.utf8_slice_codeunits(words.dictionary, 0, size).dictionary_encode()
        start_of = starts.indices.to_numpy(zero_copy_only=False).astype(np.int64)[at]
        seen = []
        for label in (toxic, ~toxic):  # how many different words stand before each beginning
            pairs = np.unique(start_of[label] * (len(words.dictionary) + 1) + earlier[label])
            seen.append(np.bincount(pairs // (len(words.dictionary) + 1), minlength=len(starts.dictionary)))
        in_toxic, in_clean = seen
        part = np.clip(in_toxic / np.maximum(in_toxic + in_clean, 1), 1e-12, 1 - 1e-12)
        surprise = (in_toxic + in_clean) * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
        ratio = (in_toxic + 0.5) / (in_clean + 0.5) * (1 - share) / share
        names = starts.dictionary.to_pylist()
        for i in np.flatnonzero((ratio >= LEAST_RATIO) & (surprise >= LEAST_SURPRISE)).tolist():
            name, shorter = names[i], next((f for f in found if names[i].startswith(f)), None)
            if len(name) == size and (shorter is None or in_toxic[i] >= 0.9 * found[shorter]):
                found.pop(shorter, None)  # the longer beginning says the same more exactly
                found[name] = int(in_toxic[i])
    telling = list(found)
    if not telling:
        return nothing

    tagger = Tagger(telling, np.zeros(len(telling)), 0.0, np.zeros((2, 2)))
    kinds = tagger.telling(words.dictionary)[at]
    states = ((kinds >= 0) & toxic).astype(np.int64)
    rest = -len(kinds) % WINDOW  # ordinary tokens fill the last window
    kinds, states = (np.append(x, np.full(rest, fill)).reshape(-1, WINDOW) for x, fill in ((kinds, -1), (states, 0)))
    # Equal windows are trained on once, with their number; most have no telling word and are all alike.
    windows, many = np.unique(np.concatenate([kinds, states], axis=1), axis=0, return_counts=True)
    return Tagger(telling, *_train_chain(windows[:, :WINDOW], windows[:, WINDOW:], many, len(telling)))


def _spans(text: str, places: list[int], chances: np.ndarray) -> list[dict]:
    wanted, found = dict(zip(places, chances.tolist(), strict=True)), []
    for i, word in enumerate(_WORD.finditer(text)):
        if i in wanted and wanted[i] >= 0.5:
            inner = word[0].strip(PUNCTUATION)
            start = word.start() + word[0].find(inner)
            found.append({"start": start, "end": start + len(inner), "probability": wanted[i]})
    return found


def score_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (start, end, probability; code points)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for part in text_slices(batches):
            texts = texts_of(part)
            words, offsets = _words(texts)
            scores, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
            if len(words) and tagger.beginnings:
                kinds = tagger.telling(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
                told = np.flatnonzero(kinds >= 0)
                rows = np.searchsorted(offsets, told, side="right") - 1
                for row in np.unique(rows).tolist():
                    here = told[np.searchsorted(rows, row) : np.searchsorted(rows, row, side="right")]
                    places = (here - offsets[row]).tolist()
                    chances = tagger.marginals(places, kinds[here].tolist(), int(offsets[row + 1] - offsets[row]))
                    scores[row] = 1 - np.prod(1 - chances)
                    if chances.max() >= 0.5:
                        spans[row] = _spans(texts[row].as_py(), places, chances)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(spans, kind)], names=[*part.schema.names, "toxicity", "toxic_spans"])

    rows = documents.drop("toxicity", "toxic_spans")
    schema = T.StructType([*rows.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_spans", SPANS)])
    return rows.mapInArrow(score, schema)
