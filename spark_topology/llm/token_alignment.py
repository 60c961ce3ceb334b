"""How the tokens of one tokenizer line up with those of another.

Both tokenizers cut the same bytes, a space and the text.  Byte offsets where
tokens of both end part the tokens into groups, and two tokens are linked
where their byte ranges overlap.  How often two ids are linked in the whole
corpus tells which token of one vocabulary stands for which of the other.

The first pass counts links.  The distinct pairs of ids, whose number the two
vocabularies bound whatever the number of documents, get a minimal perfect
hash, so counts are dense vectors without keys: each task fills its own, and
they are summed as a tree.  The hash sends unknown pairs anywhere, so a look-up
also compares the pair itself.  The second pass aligns the documents again and
looks their links up.

Neither tokenizer joins two words across a single space, so each distinct
word is aligned once and a text is put together from its words.

A text has no tokens if it is null or empty, or if the tokens of either side
do not give its bytes back.  Rows stay as they are, repeated ones and those
without an id included; an empty table gives none.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .worker import gather, kept, text_slices, texts_of

KEPT_WORDS = 300_000
SLICE_BYTES = 4 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_CHUNK = 1 << 16
_QUICK_CHARACTERS = 1 << 16
#: How byte-level tokenizers part a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PairHash:
    """A minimal perfect hash of 64-bit keys: ``n`` keys get the numbers 0 to ``n - 1``.

    Keys go to the bits of a table twice their number.  Those alone on their
    bit stay, the others try the next, smaller table.  A key's number is the
    count of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray, int, int]] = []  # bits, bits set before each word, size, keys before
        left, before = np.unique(keys.astype(np.uint64)), 0
        while len(left):
            size = 2 * len(left) + 64
            at = self._place(left, len(self.tables), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 8)), bitorder="little")
            rank = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.tables.append((words, rank, size, before))
            before += int(rank[-1])
            left = left[~alone[at]]
        self.n = before
        self.keys = np.zeros(before, np.uint64)
        unique = np.unique(keys.astype(np.uint64))
        self.keys[self._number(unique)] = unique

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, rank, size, before) in enumerate(self.tables):
            at = self._place(keys[open_keys], level, size)
            word, bit = words[at >> 3], (at & 7).astype(np.uint8)
            here = (word >> bit) & 1 == 1
            below = np.bitwise_count(word & ((np.uint8(1) << bit) - np.uint8(1)))
            found[open_keys[here]] = (before + rank[at >> 3] + below)[here]
            open_keys = open_keys[~here]
        return found

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that the hash was not made for."""
        keys = keys.astype(np.uint64)
        found = self._number(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


@dataclass
class Words:
    """Aligned words.  Word ``i`` has ``sizes[i]`` tokens of either side, groups and links."""

    good: np.ndarray  # False where the tokens do not give the word's bytes back
    sizes: np.ndarray
    links: np.ndarray  # first id in the upper, second id in the lower half
    tokens: np.ndarray  # all ids group by group, first side before second: id * 4 + what follows it

    def __post_init__(self):
        many = self.sizes[:, 0] + self.sizes[:, 1]
        self.first_link = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        self.first_token, self.many = np.cumsum(many) - many, many

    def links_of(self, words: np.ndarray) -> np.ndarray:
        return self.links[gather(self.first_link[words], self.sizes[words, 3])]

    def tokens_of(self, words: np.ndarray) -> np.ndarray:
        return self.tokens[gather(self.first_token[words], self.many[words])]

    def with_more(self, new: Words) -> Words:
        names = ("good", "sizes", "links", "tokens")
        return Words(*(np.concatenate([getattr(self, n), getattr(new, n)]) for n in names))


#: What follows a token: another of its group and side, the group's second side, the next group, or nothing.
_MARKS = (",", "|", ";", "")


class Side:
    """The bytes of a vocabulary's tokens, one after the other."""

    def __init__(self, tokens: dict[int, bytes]):
        written = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([*map(len, written)], np.int64)
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(written), np.uint8)

    def wrong(self, ids: np.ndarray, many: np.ndarray, given: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words (``many`` ids each) have other bytes than ``given`` (``sizes`` bytes each)."""
        word = np.repeat(np.arange(len(many)), many)
        wrong = np.bincount(word, self.sizes[ids], len(many)).astype(np.int64) != sizes
        fine = ~wrong[word]
        differ = self.bytes[gather(self.starts[ids[fine]], self.sizes[ids[fine]])] != given[np.repeat(~wrong, sizes)]
        wrong[np.repeat(np.arange(len(many)), np.where(wrong, 0, sizes))[differ]] = True
        return wrong


def _encode(words: list[str], sizes: np.ndarray, encode: Callable, side: Side) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and how many each has.

    Words are encoded in long rows, which is several times faster than one by
    one; the words' sizes in bytes tell where each ends.
    """
    ids, many = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in range(0, len(words), 2000):
        part, stops = words[k : k + 2000], np.cumsum(sizes[k : k + 2000])
        row = np.array(encode([" ".join(part)])[0], np.int64)
        ends = np.cumsum(side.sizes[row])
        last = np.searchsorted(ends, stops)
        if len(ends) == last[-1] + 1 and np.array_equal(ends[last], stops):
            ids.append(row)
            many.append(np.diff(last + 1, prepend=0))
        else:  # some word's bytes do not come back
            alone = encode(part)
            ids.append(np.fromiter(chain.from_iterable(alone), np.int64))
            many.append(np.fromiter(map(len, alone), np.int64))
    return np.concatenate(ids), np.concatenate(many)


class Aligner:
    """Aligns texts word by word and keeps up to ``KEPT_WORDS`` words between calls."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        added = self.first.get_added_tokens_decoder()
        spelt = {i: bytes(letters[c] for c in t) for t, i in self.first.get_vocab().items() if i not in added}
        self.first_side = Side(spelt)
        # The same merges in a library that is several times faster, but fails on very long runs of white space.
        self.quick = Encoding("bytes", pat_str=_PARTS, mergeable_ranks={b: i for i, b in spelt.items()}, special_tokens={})
        self.second = model = SentencePieceProcessor(model_file=piece_path)
        pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
        self.second_side = Side(
            {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
        )
        ids = range(max(len(self.first_side.sizes), len(self.second_side.sizes)))
        self.written = pa.array([f"{i}{mark}" for i in ids for mark in _MARKS])
        self.slot: dict[str, int] = {}
        self.words = self._aligned([])

    def _first_ids(self, texts: list[str]) -> list[list[int]]:
        if max(map(len, texts)) < _QUICK_CHARACTERS:
            return [self.quick.encode_ordinary(" " + t) for t in texts]
        return [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    def _aligned(self, words: list[str]) -> Words:
        """Aligns words.  The ends of both sides' tokens cut a word into segments, each within one token of either."""
        given = [(" " + w).encode() for w in words]
        sizes = np.fromiter(map(len, given), np.int64, len(words))
        text = np.frombuffer(b"".join(given), np.uint8)
        sides = (self.first_side, self.second_side)
        second = lambda texts: self.second.encode(texts, num_threads=1)
        coded = [_encode(words, sizes, *side) for side in ((self._first_ids, self.first_side), (second, self.second_side))]
        ids, many = ([c[i] for c in coded] for i in (0, 1))
        good = ~np.logical_or(*(s.wrong(i, n, text, sizes) for s, i, n in zip(sides, ids, many, strict=True)))
        ids = [i[np.repeat(good, n)] for i, n in zip(ids, many, strict=True)]
        many = [np.where(good, n, 0) for n in many]

        ends = [np.cumsum(s.sizes[i]) for s, i in zip(sides, ids, strict=True)]
        cuts, both = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        left, right = (i[np.searchsorted(e, cuts)] for i, e in zip(ids, ends, strict=True))
        group = [np.searchsorted(both, e) for e in ends]
        follows = [np.where(np.append(g[1:] == g[:-1], [False] * min(1, len(g))), 0, mark) for g, mark in zip(group, (1, 2), strict=True)]
        order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
        tokens = np.concatenate([i * 4 + f for i, f in zip(ids, follows, strict=True)])[order]
        stops = np.cumsum(np.where(good, sizes, 0))
        n_groups, n_links = (np.diff(np.searchsorted(x, stops, side="right"), prepend=0) for x in (both, cuts))
        links = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        return Words(good, np.column_stack([*many, n_groups, n_links]), links, tokens.astype(np.int32))

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Known words, the words of all texts one after the other, and where each text ends.

        Texts whose bytes do not come back have no words.
        """
        split = [_BETWEEN_WORDS.split(t) if t else [] for t in texts.to_pylist()]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        slot, words = self.slot, self.words
        fresh = {w: None for w in chain.from_iterable(split) if w not in slot}
        if fresh:
            fresh = dict(zip(fresh, range(len(words.good), len(words.good) + len(fresh))))
            words = words.with_more(self._aligned(list(fresh)))
            if len(slot) + len(fresh) <= KEPT_WORDS:
                slot.update(fresh)
                self.words, fresh = words, {}
        find = (lambda w: slot[w] if w in slot else fresh[w]) if fresh else slot.__getitem__
        found = np.fromiter(map(find, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(split)), sizes)
        wrong = np.zeros(len(split), bool)
        wrong[text[~words.good[found]]] = True
        return words, found[~wrong[text]], np.cumsum(np.where(wrong, 0, sizes))

    def groups(self, tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Tokens as text, one string up to each of ``ends``."""
        tokens = tokens.copy()
        tokens[ends[np.diff(ends, prepend=0) > 0] - 1] |= 3
        parts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), self.written.take(pa.array(tokens)))
        return pc.binary_join(parts, "")


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(unique), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return unique, total


def count_links(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``task, pair, n``: how often each task saw each pair of ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", byte_path, piece_path), lambda: Aligner(byte_path, piece_path))
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_slices(batches, size=SLICE_BYTES):
            words, found, _ = aligner.read(texts_of(part))
            used, many = np.unique(found, return_counts=True)
            keys.append(words.links_of(used))
            counts.append(np.repeat(many, words.sizes[used, 3]))
            if sum(map(len, keys[1:])) > 2_000_000:
                keys, counts = [[x] for x in _summed(keys, counts)]
        pairs, total = _summed(keys, counts)
        task = np.full(len(pairs), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(pairs.astype(np.int64)), pa.array(total)], names=["task", "pair", "n"])

    return documents.select(F.col("text").cast("string")).mapInArrow(count, "task int, pair bigint, n bigint")


def total_counts(counted: DataFrame, numbers: PairHash) -> np.ndarray:
    """Sums the counts of all tasks as dense vectors indexed by the pairs' numbers, in two levels of a tree."""
    spark = counted.sparkSession
    shared = spark.sparkContext.broadcast(numbers)
    schema = "chunk int, branch int, counts binary"

    def rows(branch: int, vectors: dict[int, np.ndarray]) -> pa.Table:
        data = [v.tobytes() for v in vectors.values()]
        return pa.table({"chunk": pa.array(vectors, pa.int32()), "branch": pa.array([branch] * len(data), pa.int32()), "counts": pa.array(data, pa.binary())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(shared.value.n, np.int64)
        for batch in batches:
            np.add.at(vector, shared.value.number(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        chunks = {k: vector[k * _CHUNK : (k + 1) * _CHUNK] for k in range(-(-len(vector) // _CHUNK))}
        yield from rows(TaskContext.get().partitionId(), {k: v for k, v in chunks.items() if v.any()}).to_batches()

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in group.column("counts"))
        return rows(group.column("branch")[0].as_py(), {group.column("chunk")[0].as_py(): total})

    vectors = counted.select("pair", "n").mapInArrow(fill, schema)
    width = max(1, math.isqrt(spark.sparkContext.defaultParallelism))
    branches = vectors.withColumn("branch", F.col("branch") % width).groupBy("chunk", "branch").applyInArrow(add, schema)
    total = np.zeros(numbers.n, np.int64)
    for row in branches.groupBy("chunk").applyInArrow(add, schema).collect():
        total[row.chunk * _CHUNK : (row.chunk + 1) * _CHUNK] = np.frombuffer(row.counts, np.int64)
    return total


_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row for each of ``documents`` (doc_id, text): how its tokens by both tokenizers line up.

    ``byte_path`` is a byte-level tokenizer file whose ids follow the order of
    its merges, ``piece_path`` a SentencePiece model.  ``groups`` lists the ids of each group, those of the
    first tokenizer before those of the second (``1,2|3;4|5,6``).
    ``count_sum`` adds up how often each link's pair is linked in all
    documents; ``n_best`` counts links whose pair is the commonest of its
    second id.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "token-links")
    count_links(documents, byte_path, piece_path).write.parquet(folder)
    counted = spark.read.schema("task int, pair bigint, n bigint").parquet(folder)
    # Distinct pairs follow the vocabularies, not the documents: a few bytes of text make a token, and both must share them.
    numbers = PairHash(counted.select("pair").distinct().toArrow().column("pair").to_numpy())
    counts = total_counts(counted, numbers)
    second = (numbers.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = spark.sparkContext.broadcast((numbers, counts, counts == highest[second]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", byte_path, piece_path), lambda: Aligner(byte_path, piece_path))
        numbers, counts, best = shared.value
        for part in text_slices(batches, size=SLICE_BYTES):
            words, found, stops = aligner.read(texts_of(part))
            used, at = np.unique(found, return_inverse=True)
            number = numbers.number(words.links_of(used))
            ends = np.concatenate([[0], np.cumsum(words.sizes[used, 3])])
            summed = [np.diff(np.concatenate([[0], np.cumsum(x[number], dtype=np.int64)])[ends]) for x in (best, counts)]
            running = [np.concatenate([[0], np.cumsum(x[at])])[stops] for x in (*words.sizes[used].T, *summed)]
            groups = aligner.groups(words.tokens_of(found), running[0] + running[1])
            columns = [part.column("doc_id"), *(pa.array(np.diff(r, prepend=0)) for r in running), groups]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _ALIGNED.split(", ")])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, _ALIGNED)
