"""SentencePiece encoding and decoding of texts of any length in bounded memory.

A streaming Viterbi pass runs over the text.  Each position keeps one back
pointer: the piece that ends there on the best path.  No piece is longer
than ``longest`` characters, so only the last ``longest`` positions can still
be reached; as soon as all their paths run through one boundary, the ids
before it are final and are handed out, and the window moves on.

For byte-pair models a path is allowed when merging any two neighbouring
pieces alone would leave them as they are.  Every prefix has exactly one such
path, and it equals what merging the whole text gives, so the ids are those
of the SentencePiece library.  Characters outside the vocabulary become their
UTF-8 bytes.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .worker import kept, text_slices, texts_of

SPACE = "▁"
KEPT_WORDS = 600_000
_KEPT_PAIRS = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceCodec:
    """Pieces and merge order of a SentencePiece byte-pair model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(len(self.pieces))]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        written = [b"" if special[i] else p.encode("utf-8") for i, p in enumerate(self.pieces)]
        for byte, i in self.byte_ids.items():
            written[i] = bytes([byte])
        self.bytes_of = pa.array(written, pa.large_binary())
        silent = {*self.byte_ids.values(), *(i for i, s in enumerate(special) if s)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in silent}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # Where one word's last character and the next space never share a piece, all paths meet.
        # The same holds around a line break that no piece contains.
        joined = re.compile(f"[^{SPACE}]{SPACE}|\n")
        self.parts_at_space = not any(map(joined.search, self.ids))
        self.grown: dict[str, list[tuple[float, str, str]] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece grows from its characters, the best pair first; null if it never does.

        Each step holds its score and the first and last part after it.
        """
        if piece not in self.grown:
            parts, steps = list(piece), []
            while len(parts) > 1:
                scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((best, parts[0], parts[-1]))
            self.grown[piece] = steps if len(parts) == 1 else None
        return self.grown[piece]

    def _stays(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when merged alone."""
        key = (left, right)
        if key not in self.fits:
            if len(self.fits) >= _KEPT_PAIRS:
                self.fits.clear()
            self.fits[key] = self._apart(left, right)
        return self.fits[key]

    def _apart(self, left: str, right: str) -> bool:
        """Whether no merge across the boundary is ever the best while both pieces grow."""
        grows = [self._merges(piece) if len(piece) > 1 else [] for piece in (left, right)]
        if None in grows:
            return False
        if not left:
            return True
        (before, after), end, first, i, j = grows, left[-1], right[0], 0, 0
        while True:
            across = self.score.get(end + first, -np.inf)
            next_left = before[i][0] if i < len(before) else -np.inf
            next_right = after[j][0] if j < len(after) else -np.inf
            if across > next_left and across >= next_right:  # of equal pairs the leftmost merges first
                return False
            if next_left == next_right == -np.inf:
                return True
            if next_left >= next_right:
                end, i = before[i][2], i + 1
            else:
                first, j = after[j][1], j + 1

    def _extend(self, last: dict[int, str], text: str, start: int, done: int, stop: int) -> None:
        """Finds the piece that ends at each position after ``done`` up to ``stop`` on its one path."""
        ids, fits, longest = self.ids, self.fits, self.longest
        for end in range(done + 1, stop + 1):
            least = end - longest if end - longest > start else start
            begin = end - 1
            piece = text[begin]
            while True:
                stays = fits.get((last[begin], piece))
                if self._stays(last[begin], piece) if stays is None else stays:
                    break
                begin -= 1
                while text[begin:end] not in ids and begin > least:
                    begin -= 1
                piece = text[begin:end]
            last[end] = piece

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order, each given out as soon as it is certain."""
        last: dict[int, str] = {0: ""}  # position -> piece that ends there on its one path
        start = done = 0
        while len(text) - start > 2 * self.longest:
            stop = max(done + 1, start + 2 * self.longest)
            self._extend(last, text, start, done, stop)
            start, done = (yield from self._commit(last, start, stop)), stop
        self._extend(last, text, start, done, len(text))
        yield from self._path(last, start, len(text))

    def _path(self, last: dict[int, str], start: int, end: int) -> list[str]:
        found = []
        while end > start:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _commit(self, last: dict[int, str], start: int, end: int) -> Iterator[str]:
        """Gives out what all paths still alive share, and returns where the window now starts."""
        alive = {p for p in range(end - self.longest + 1, end + 1) if p in last}
        while len(alive) > 1:  # walk the farthest path back until all stand on one boundary
            far = max(alive)
            alive = alive - {far} | {far - len(last[far])}
        (meet,) = alive
        if meet > start:
            yield from self._path(last, start, meet)
            for position in range(start, meet):
                last.pop(position, None)
        return meet

    def encode_word(self, word: str) -> tuple[int, ...]:
        found: list[int] = []
        ids = self.ids
        for piece in self.stream(word):
            if piece in ids:
                found.append(ids[piece])
            else:
                found += [self.byte_ids[b] for b in piece.encode("utf-8")]
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with a space set before it as the model was trained."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if not self.parts_at_space:
            return list(self.encode_word(text))
        out: list[int] = []
        get = self.words.get
        for word in _WORDS.findall(text):
            ids = get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= 32 and len(self.words) < KEPT_WORDS:
                    self.words[word] = ids
            out += ids
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each row of ids; bytes that are not UTF-8 become replacement characters."""
        taken = self.bytes_of.take(ids.flatten())
        data, places = taken.buffers()[2] or b"", np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :]
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))])
        cuts = (places[ends] if len(taken) else ends).tolist()
        data = memoryview(data)
        texts = (str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:]))
        return [t.replace(SPACE, " ").removeprefix(" ") for t in texts]


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` of ``documents`` (doc_id, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(("pieces", model_path), lambda: PieceCodec(model_path))
        for part in text_slices(batches):
            for at in range(0, len(part), 500):
                some = part.slice(at, 500)
                rows = [codec.encode(t) for t in texts_of(some).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(rows, pa.list_(pa.int32()))], names=["doc_id", "ids"]
                )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` (with ``ids``) and their ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(("pieces", model_path), lambda: PieceCodec(model_path))
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = codec.decode(some.column("ids"))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=[*some.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))
