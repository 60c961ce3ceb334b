"""Token ids of whole texts from a tokenizer that never joins text across white space.

Most running text repeats its words, so each distinct word is encoded by the
tokenizers library once and its ids are then looked up.  This equals encoding
the whole text for tokenizers that split at white space and drop it, which
``WordEncoder`` verifies on a probe text when it is made; any other tokenizer
encodes every text whole.  Where the tokenizer also ignores case and splits
before punctuation, words are told apart without either.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .worker import gather

KEPT_WORDS = 400_000
_LONGEST_KEPT = 32
_MARK = "\x1f"
_PROBE = "It's a  test,\tof 12 words.\n(\"Ünïcode\" é  x) a<|b|>c don't\r\n#$%& " + _MARK


def _plain(texts: pa.Array) -> pa.Array:
    """Lower case with full stops and commas set apart from the letter before them: fewer different words."""
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")


class WordEncoder:
    """Encodes arrays of texts; keeps the ids of up to ``KEPT_WORDS`` words between calls."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self._whole([_MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.slot: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = self._whole([_PROBE])[0]
        words = [i for ids in self._whole(re.findall(r"[^ \t-\r]+", _PROBE)) for i in ids]
        self.by_word = self.mark is not None and words == probe
        self.plain = self._whole([_plain(pa.array([_PROBE]))[0].as_py()])[0] == probe

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word.  Words are encoded in long rows with a mark between them, which is
        several times faster than one by one."""
        out: list[np.ndarray] = []
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            ids = np.array(self._whole([f" {_MARK} ".join(part)])[0], np.int32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(part) - 1:
                cuts = np.split(ids, marks)
                out += [cuts[0], *(c[1:] for c in cuts[1:])]
            else:  # a word holds the mark itself
                out += [np.array(x, np.int32) for x in self._whole(part)]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        if not self.by_word:
            rows = [ids for k in range(0, len(texts), 64) for ids in self._whole(texts[k : k + 64].to_pylist())]
            sizes = np.array([len(r) for r in rows], np.int64)
            flat = np.fromiter((i for r in rows for i in r), np.int32, int(sizes.sum()))
            return flat, np.concatenate([[0], np.cumsum(sizes)])
        if self.plain and not any(pc.any(pc.match_substring(texts, t, ignore_case=True)).as_py() for t in self.special):
            texts = _plain(texts)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        get = self.slot.get
        slots = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        fresh = np.flatnonzero(slots < 0)
        starts, lengths, pool = self.starts, self.lengths, self.pool
        if len(fresh):
            ids = self._new_words([words[i] for i in fresh])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            slots[fresh] = len(starts) + np.arange(len(fresh))
            starts = np.concatenate([starts, len(pool) + np.cumsum(sizes) - sizes])
            lengths = np.concatenate([lengths, sizes])
            pool = np.concatenate([pool, *ids])
            if len(self.slot) < KEPT_WORDS:
                self.slot.update((words[i], int(slots[i])) for i in fresh if len(words[i]) <= _LONGEST_KEPT)
                self.starts, self.lengths, self.pool = starts, lengths, pool
        rows = slots[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.int64)
        sizes = lengths[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = split.offsets.to_numpy().astype(np.int64)
        return pool[gather(starts[rows], sizes)], ends[bounds - bounds[0]]
