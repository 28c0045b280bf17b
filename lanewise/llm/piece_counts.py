"""Token counts of texts under a unigram subword model, without making the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each
character.  Dynamic programming then carries two numbers per position: the best
score and how many pieces it takes.  Of equal scores the longest last piece
wins, as in the tokenizer, so the count is that of its encoding.

The vocabulary's own scores weigh the pieces.  A character without a piece
scores ten below the lowest piece and counts as many tokens as it has bytes.
No piece holds a space after another character, so a text's count is the sum over
its units, each a run of spaces with the word after it, and each distinct unit is
worked out once per worker.  Other white space is a character like any other.  A
null or empty text has no tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.pieces import SPACE, Lattice, Vocabulary
from lanewise.llm.text_units import spaced_units
from lanewise.llm.words import WordValues, chunks, per_worker, sums


class PieceCounter:
    """Counts the pieces of words with a vocabulary's automaton."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.vocabulary.ids.items():
            self.automaton.add_word(piece, i << 8 | len(piece))
        self.automaton.make_automaton()
        self.scores = np.append(self.vocabulary.scores, self.vocabulary.unknown_score)

    def _matches(self, text: str):
        flat = [x for match in self.automaton.iter(text) for x in match]
        end, value = np.array(flat, np.int64).reshape(-1, 2).T
        return end + 1 - (value & 255), end + 1, value >> 8

    def counts(self, words: list[str]) -> np.ndarray:
        """How many tokens each word takes."""
        lattice = Lattice(self.vocabulary, words, self._matches)
        text = "\x00".join(words)
        best, pieces = np.zeros(lattice.nodes), np.zeros(lattice.nodes, np.int64)
        for edges, opens in lattice.steps():
            start, piece = lattice.start[edges], lattice.piece[edges]
            score = best[start] + self.scores[piece]
            top = np.maximum.reduceat(score, opens)
            group = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(score)))
            # Edges of an end are in order of their start, so the first best one is the longest.
            winner = np.flatnonzero(score == top[group])
            winner = winner[np.diff(group[winner], prepend=-1) > 0]
            end = lattice.end[edges][opens]
            best[end] = top
            pieces[end] = pieces[start[winner]] + 1
            for k in np.flatnonzero(piece[winner] < 0):
                pieces[end[k]] += len(text[start[winner[k]]].encode("utf-8", "replace")) - 1
        return pieces[lattice.last]


def token_count(model: bytes, text: str | Column = "text") -> Column:
    """The number of tokens of each text."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = str(zlib.crc32(model))
        counter = per_worker("piece counter", key, lambda: PieceCounter(model))

        def find(units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
            return [(counter.counts([SPACE + u.replace(" ", SPACE) for u in units]), np.ones(len(units), np.int64))]

        known = per_worker("piece counts", key, lambda: WordValues(find, [np.int64], batch=10_000))
        known.find = find
        for column in columns:
            for texts in chunks(column):
                units, lengths = known.numbers([spaced_units(t) if t else [] for t in texts])
                yield pa.array(sums(known.values[0].take(units), lengths))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "bigint")(F.col(text) if isinstance(text, str) else text)
