"""Encoding texts as subword ids, and back, with a Viterbi search that streams.

The search keeps a window of positions no wider than needed: the last
positions that a piece can still start from, and the back pointers that lead to them.
As soon as all surviving paths pass through one boundary, the ids before it are
final and leave the window.  A text of any length thus needs memory for its ids
and a short window only.

Scores are the vocabulary's own; the best sum wins, and of equal sums the one
with the longest last piece.  Characters without a piece become byte pieces, so
decoding gives back the very text.  No piece holds a space after another character,
so a run of spaces begins a new unit with the word after it, and each distinct unit is
encoded once per worker.  A null or empty text has no ids, and decodes to an empty text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.pieces import SPACE, Vocabulary
from lanewise.llm.text_units import spaced_units
from lanewise.llm.words import WordValues, chunks, per_worker, sums


class StreamingEncoder:
    """Takes characters one after the other; ``feed`` returns the ids that have become final."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._reset("")

    def _reset(self, text: str) -> None:
        self.text = text  # characters since the last final boundary
        self.best = [0.0]
        self.back: list[tuple[int, int]] = [(0, 0)]  # (start, piece id or -1)
        self.open: list[int] = []  # starts from which a longer piece may still come

    def feed(self, text: str) -> list[int]:
        out: list[int] = []
        begins, scores, longest = self.vocabulary.beginnings.get, self.vocabulary.scores_list, self.vocabulary.longest
        for character in text:
            self.text += character
            end = len(self.text)
            top, back = self.best[end - 1] + self.vocabulary.unknown_score, (end - 1, -1)
            first, still = True, []
            for start in (*self.open, end - 1):
                piece, goes_on = begins(self.text[start:end], (-1, False))
                if goes_on:
                    still.append(start)
                if piece >= 0:
                    score = self.best[start] + scores[piece]
                    if first and start == end - 1 or score > top:
                        top, back = score, (start, piece)
                        first = False
            self.open = still
            self.best.append(top)
            self.back.append(back)
            if end >= 2 * longest:
                out += self._commit()
        return out

    def _path(self, end: int) -> list[int]:
        ends = []
        while end:
            ends.append(end)
            end = self.back[end][0]
        return ends[::-1]

    def _ids(self, ends: list[int]) -> list[int]:
        out: list[int] = []
        for end in ends:
            start, piece = self.back[end]
            out += [piece] if piece >= 0 else [int(self.vocabulary.byte_ids[b]) for b in self.text[start:end].encode("utf-8", "replace")]
        return out

    def _commit(self) -> list[int]:
        """Emit the ids up to the last boundary that all surviving paths share."""
        end = len(self.text)
        alive = range(max(1, end - self.vocabulary.longest + 1), end + 1)
        shared = set(self._path(alive[0])) | {alive[0]}
        for node in alive[1:]:
            while node and node not in shared:
                node = self.back[node][0]
            shared = {x for x in shared if x <= node}
            if not shared:
                return []
        cut = max(shared)
        out = self._ids(self._path(cut))
        base = self.best[cut]
        self.open = [start - cut for start in self.open]  # none lies before the cut
        self.text = self.text[cut:]
        self.best = [b - base for b in self.best[cut:]]
        # Paths that pass the cut start there anew.
        self.back = [(0, 0)] + [(max(0, s - cut), p) for s, p in self.back[cut + 1 :]]
        return out

    def finish(self) -> list[int]:
        out = self._ids(self._path(len(self.text)))
        self._reset("")
        return out

    def encode(self, text: str) -> list[int]:
        return self.feed(text) + self.finish()


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The UTF-8 text that the ids stand for."""
    table = per_worker("piece bytes", str(id(vocabulary)), lambda: _piece_bytes(vocabulary))
    return b"".join(map(table.__getitem__, ids.tolist())).removeprefix(b" ")


def _piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    out = [name.replace(SPACE, " ").encode() for name in vocabulary.names]
    for byte, i in enumerate(vocabulary.byte_ids):
        out[i] = bytes([byte])
    return out


def encoded(model: bytes, text: str | Column = "text") -> Column:
    """Struct of ``ids`` and ``intact``: whether decoding them gives the text back."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = str(zlib.crc32(model))
        vocabulary = per_worker("vocabulary", key, lambda: Vocabulary(model))
        encoder = StreamingEncoder(vocabulary)

        def find(units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
            found = [encoder.encode(SPACE + u.replace(" ", SPACE)) for u in units]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return [(np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts)]

        known = per_worker("piece ids", key, lambda: WordValues(find, [np.int32]))
        known.find = find
        for column in columns:
            for texts in chunks(column):
                units, lengths = known.numbers([spaced_units(t) if t else [] for t in texts])
                ids = known.values[0].take(units)
                ends = np.cumsum(sums(known.values[0].lengths[units], lengths))
                intact = [decode(vocabulary, row) == t.encode("utf-8", "surrogatepass") for row, t in zip(np.split(ids, ends[:-1]), texts)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.StructArray.from_arrays([lists, pa.array(intact, pa.bool_())], ["ids", "intact"])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<ids: array<int>, intact: boolean>")(F.col(text) if isinstance(text, str) else text)
