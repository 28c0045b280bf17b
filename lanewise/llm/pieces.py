"""A public subword vocabulary, and the lattice of all ways to cut words into its pieces.

The vocabulary is read from a SentencePiece model file: normal pieces with their
scores, ``▁`` for a word's leading space, and 256 byte pieces for characters
that no piece covers.  The driver reads the file and ships its bytes, so
executors need no copy of it on their disks.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import sentencepiece
from pyspark.sql import SparkSession

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def model_path(path: str | None = None) -> str:
    """A model file's path: ``path`` itself, or the default file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, from the driver's disk or from any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


#: A 64-bit polynomial fingerprint per string, and its slot among 2**20.
_BASE, _SPREAD, _SLOTS, _SHIFT = np.uint64(0x9E3779B97F4A7C15), 0xD1B54A32D192ED03, 1 << 20, 44


def _fingerprint(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(_BASE) + ord(character) + 1) % 2**64
    return value


class Vocabulary:
    """Pieces of a SentencePiece model with their scores, ids and byte pieces."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.size = len(ids)
        self.names = [processor.id_to_piece(i) for i in ids]
        self.scores = np.array([processor.get_score(i) for i in ids])
        self.scores_list = self.scores.tolist()  # quicker to read one by one
        self.byte_ids = np.zeros(256, np.int64)
        self.ids: dict[str, int] = {}
        for i in ids:
            if processor.is_byte(i):
                self.byte_ids[int(self.names[i][1:-1], 16)] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.ids[self.names[i]] = i
        self.longest = max(map(len, self.ids))
        normal = self.scores[list(self.ids.values())]
        self.unknown_score = float(normal.min()) - 10.0

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """An open-addressed hash table of the pieces: fingerprints, and ``id << 8 | length``."""
        keys, values = np.zeros(_SLOTS + 64, np.uint64), np.zeros(_SLOTS + 64, np.int64)
        for piece, i in self.ids.items():
            print_ = _fingerprint(piece)
            at = print_ * _SPREAD % 2**64 >> _SHIFT
            while keys[at]:
                at += 1
            keys[at], values[at] = print_, i << 8 | len(piece)
        return keys, values

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found anywhere in ``text``."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        keys, values = self.slots
        prints = np.zeros(len(codes), np.uint64)
        alive = np.arange(len(codes))
        starts, found = [], []
        for length in range(1, self.longest + 1):
            alive = alive[: np.searchsorted(alive, len(codes) - length, "right")]
            # Words are joined by a zero character, which ends every piece.
            alive = alive[codes[alive + length - 1] != 1]
            if not len(alive):
                break
            prints[alive] = prints[alive] * _BASE + codes[alive + length - 1]
            wanted = prints[alive]
            at = (wanted * np.uint64(_SPREAD) >> np.uint64(_SHIFT)).astype(np.int64)
            seen = keys[at]
            hit = seen == wanted
            open_ = np.flatnonzero(~hit & (seen != 0))
            while len(open_):
                at[open_] += 1
                seen = keys[at[open_]]
                hit[open_] = seen == wanted[open_]
                open_ = open_[(seen != 0) & (seen != wanted[open_])]
            starts.append(alive[hit])
            found.append(values[at[hit]])
        start, value = np.concatenate(starts or [alive]), np.concatenate(found or [alive])
        return start, start + (value & 255), value >> 8

    @cached_property
    def beginnings(self) -> dict[str, tuple[int, bool]]:
        """Every beginning of a piece: the id it has as a piece, or -1, and whether a longer piece begins so."""
        longer = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        return {b: (self.ids.get(b, -1), b in longer) for b in longer | self.ids.keys()}


class Lattice:
    """Every piece at every position of many words, laid out for step-by-step numpy passes.

    Edge ``e`` covers characters ``start[e]`` to ``end[e]`` of the words' joined
    nodes and carries piece ``piece[e]``, or -1 for a character without a piece.
    Edges are ordered by the step at which their end is reached, then by end,
    then by start; ``steps`` yields the edges of one step, and the first edge of
    each of its ends.  A word of n characters has n + 1 nodes, from
    ``first[w]`` to ``last[w]``.  ``matches`` may be another way to find the
    pieces in the joined words.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str], matches=None):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths
        self.nodes = int(self.last[-1]) + 1 if len(words) else 0
        start, end, piece = (matches or vocabulary.matches)("\x00".join(words))
        length = end - start
        single = np.zeros(self.nodes + 1, bool)
        single[end[length == 1]] = True
        is_end = np.ones(self.nodes + 1, bool)
        is_end[self.first] = False
        is_end[-1] = False
        bare = np.flatnonzero(is_end & ~single)
        start, end = np.concatenate([start, bare - 1]), np.concatenate([end, bare])
        piece = np.concatenate([piece, np.full(len(bare), -1)])
        step = end - np.repeat(self.first, lengths + 1)[end] if len(end) else end
        order = np.argsort((step * (self.nodes + 1) + end) * 256 - (end - start))
        self.start, self.end, self.piece, step = start[order], end[order], piece[order], step[order]
        self.cuts = np.searchsorted(step, np.arange(1, int(lengths.max(initial=0)) + 2))
        self.opens = np.flatnonzero(np.diff(self.end, prepend=-1))
        self.open_cuts = np.searchsorted(self.opens, self.cuts)

    def steps(self):
        """(edges, where each end's edges begin within them), for one step after the other."""
        for k in range(len(self.cuts) - 1):
            a, b = self.cuts[k], self.cuts[k + 1]
            if b > a:
                yield slice(a, b), self.opens[self.open_cuts[k] : self.open_cuts[k + 1]] - a
