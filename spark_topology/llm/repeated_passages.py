"""Removal of passages that documents share, wherever they start and end.

A window is a run of ``words`` consecutive words of one document.  Words stay
if no window over them has started before, in a document with a smaller id or
further up in the same one.

Documents are dealt into blocks.  Each block sends the fingerprints of its
different windows, once each, to be compared with those of all other blocks,
and learns which of them some earlier document elsewhere holds.  These windows
and the ones it repeats itself, joined where they follow each other, are its
recurring passages.  They are compiled into Aho-Corasick automata over whole
words, and all documents of the block stream through them, which locates every
occurrence.  Passages known from earlier documents go wherever they occur;
those that start in the block stay at their first place.

A block holds a bounded amount of text, a window shared by any number of
documents is one row per block, and a document's text moves once.

White space parts words; a null text has none.  Rows under one id are one
document after the other in the order of their texts, rows without an id come
before all others in a fixed order, and empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
AUTOMATON_WORDS = 500_000
_SENT = "shard int, block int, docs binary, counts binary, prints binary"
_KNOWN = "block int, shard int, known binary"
_CLEANED = "doc_id bigint, n_words bigint, n_removed bigint, text string"
_NO_ID = np.iinfo(np.int64).min


class Block:
    """The words of a block's documents, numbered, and the fingerprints of its windows."""

    def __init__(self, table: pa.Table, words: int):
        from xxhash import xxh64_intdigest

        order = [("doc_id", "ascending"), ("text", "ascending")]
        self.table = table = table.take(pc.sort_indices(table, order, null_placement="at_start")).combine_chunks()
        self.doc_ids = pc.fill_null(table.column("doc_id"), int(_NO_ID)).to_numpy()
        lists = pc.ascii_split_whitespace(pc.fill_null(table.column("text").chunk(0), ""))
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        flat = lists.flatten()
        solid = pc.not_equal(flat, "")  # white space at either end of a text gives empty words
        self.row = row[solid.to_numpy(zero_copy_only=False)]
        coded = flat.filter(solid).dictionary_encode()
        self.names, self.letters = coded.dictionary, coded.indices.to_numpy()
        self.ends = np.searchsorted(self.row, np.arange(len(table)), side="right")

        seeds = np.random.default_rng(7).integers(1, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        name_prints = np.fromiter((xxh64_intdigest(w) for w in self.names.to_pylist()), np.uint64, len(self.names))
        prints = name_prints[self.letters]
        many = max(0, len(prints) - words + 1)
        total = np.zeros(many, np.uint64)
        for i, seed in enumerate(seeds):
            total += prints[i : i + many] * seed
        self.starts = np.flatnonzero(self.row[:many] == self.row[words - 1 :]) if many else np.zeros(0, np.int64)
        total = total[self.starts]
        total ^= total >> np.uint64(29)
        # Windows by fingerprint; ``first`` is the earliest place of each.
        self.prints, self.first, self.window = np.unique(total, return_index=True, return_inverse=True)

    def shards(self, many: int) -> Iterator[tuple[int, np.ndarray]]:
        """The different windows by range of fingerprints, each range in the order of first places."""
        width = (1 << 64) // many + 1
        cuts = np.searchsorted(self.prints, np.array([k * width for k in range(1, many)], np.uint64))
        for k, part in enumerate(np.split(np.arange(len(self.prints)), cuts)):
            if len(part):
                yield k, part[np.argsort(self.first[part])]


def _sent(block: int, held: Block, shards: int) -> pa.Table:
    rows = []
    for shard, windows in held.shards(shards):
        doc = held.doc_ids[held.row[held.starts[held.first[windows]]]]
        at = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        counts = np.diff(at, append=len(doc)).astype(np.int32)
        steps = np.diff(doc[at], prepend=0)
        rows.append((shard, block, steps.tobytes(), counts.tobytes(), held.prints[windows].tobytes()))
    names, kinds = ["shard", "block", "docs", "counts", "prints"], [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def _known(group: pa.Table) -> pa.Table:
    """For the windows that each block sent to a shard: whether an earlier document of another block holds them."""
    blocks = group.column("block").to_numpy()
    prints = [np.frombuffer(p.as_py(), np.uint64) for p in group.column("prints")]
    docs = [
        np.repeat(np.cumsum(np.frombuffer(d.as_py(), np.int64)), np.frombuffer(c.as_py(), np.int32))
        for d, c in zip(group.column("docs"), group.column("counts"), strict=True)
    ]
    sizes = [len(p) for p in prints]
    prints, docs, block = np.concatenate(prints), np.concatenate(docs), np.repeat(blocks, sizes)
    order = np.lexsort((block, docs, prints))
    ranked = prints[order]
    known = np.zeros(len(order), bool)
    known[order[1:]] = ranked[1:] == ranked[:-1]
    bits = [np.packbits(k).tobytes() for k in np.split(known, np.cumsum(sizes)[:-1])]
    return pa.table({"block": group.column("block"), "shard": group.column("shard"), "known": pa.array(bits, pa.binary())})


def _runs(linked: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the runs of ``chosen`` places; ``linked`` tells whether a place continues the one before."""
    joined = linked[1:] & chosen[1:] & chosen[:-1]
    starts = chosen & ~np.concatenate([[False], joined])
    stops = chosen & ~np.concatenate([joined, [False]])
    return np.flatnonzero(starts), np.flatnonzero(stops)


def _located(held: Block, elsewhere: np.ndarray, words: int) -> np.ndarray:
    """Which words of a block to remove, given the windows that start earlier elsewhere."""
    import ahocorasick

    covered = np.zeros(len(held.letters) + 1, np.int64)
    if not len(held.starts):
        return covered[:-1] > 0
    earlier, first = elsewhere[held.window], held.first[held.window]
    place = np.arange(len(first))
    next_to = np.diff(held.starts, prepend=-2) == 1
    same_source = next_to & (np.diff(first, prepend=-2) == 1)
    passages: dict[tuple[int, ...], bool] = {}  # words of each passage, and whether its first place in the block stays
    letters, total = held.letters.tolist(), 0
    # Documents one after the other, each ended by a letter that no passage has.
    stream = tuple(np.insert(held.letters, held.ends, len(held.names)).tolist())
    ended = np.insert(held.row, held.ends, np.arange(len(held.ends)))  # how many documents end before each letter

    def locate() -> None:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for passage, stays in passages.items():
            automaton.add_word(passage, [len(passage), stays])
        automaton.make_automaton()
        found = []
        for end, passage in automaton.iter(stream):
            if passage[1]:
                passage[1] = False
            else:
                found.append((end, passage[0]))
        if found:
            end, length = np.array(found, np.int64).T
            end -= ended[end]
            np.add.at(covered, end - length + 1, 1)
            np.add.at(covered, end + 1, -1)
        passages.clear()

    for chosen, linked, stays in ((earlier, next_to, False), (~earlier & (first != place), same_source, True)):
        for a, b in zip(*(held.starts[x].tolist() for x in _runs(linked, chosen)), strict=True):
            passage = tuple(letters[a : b + words])
            if passage not in passages:
                passages[passage] = stays
                total += len(passage)
            if total > AUTOMATON_WORDS:
                locate()
                total = 0
    if passages:
        locate()
    return np.cumsum(covered[:-1]) > 0


def _cleaned(held: Block, removed: np.ndarray) -> pa.Table:
    n_words = np.diff(held.ends, prepend=0)
    n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[held.ends], prepend=0)
    kept = held.names.take(pa.array(held.letters[~removed]))
    offsets = np.concatenate([[0], np.cumsum(n_words - n_removed)])
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), kept), " ")
    return pa.table(
        {
            "doc_id": held.table.column("doc_id"),
            "n_words": pa.array(n_words.astype(np.int64)),
            "n_removed": pa.array(n_removed.astype(np.int64)),
            "text": texts,
        }
    )


def remove_repeated_passages(documents: DataFrame, words: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of ``documents`` (doc_id, text); ``text`` has the words that stay, one space apart."""
    given = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    shards = 1 + blocks // 3
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    dealt = given.withColumn("block", F.pmod(key, F.lit(blocks)).cast("int"))

    def send(key: tuple, table: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), Block(table, words), shards)

    def clean(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        held = Block(table, words)
        bits = dict(zip(known.column("shard").to_pylist(), known.column("known").to_pylist(), strict=True))
        elsewhere = np.zeros(len(held.prints), bool)
        for shard, windows in held.shards(shards):
            elsewhere[windows] = np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=len(windows))
        return _cleaned(held, _located(held, elsewhere, words))

    # Both uses of the dealt documents read the same shuffle.
    sent = dealt.groupBy("block").applyInArrow(send, _SENT)
    known = sent.groupBy("shard").applyInArrow(_known, _KNOWN)
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(clean, _CLEANED)
