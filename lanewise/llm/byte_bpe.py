"""Byte-level BPE: texts to ids by the ranks of a vocabulary, and ids back to bytes.

A split pattern cuts the text into parts, and each part is merged by itself: the
adjacent pair of tokens whose joined bytes have the lowest rank becomes one token,
the leftmost of equals first, until no pair has a rank.

Pairs wait in a queue made for ranks.  Each rank has a bucket with the places,
in a linked list of tokens, where such a pair begins; a bitmap in two levels
marks the buckets in use, so the lowest set bit gives the next rank at once.  A
merge changes the pairs beside it, whose old entries stay behind and are skipped
when their turn comes.  A part of n bytes takes about n steps however long it is,
so text without white space needs no limit.

Ids are packed: a text's ids follow each other as little-endian unsigned 32-bit
numbers, as files of training tokens hold them.  A null or empty text has none.
Special tokens are plain text.  Rows may repeat; each is encoded.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.text_units import spaced_units
from lanewise.llm.words import WordValues, chunks, per_worker, sums

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and other signs, each with a space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts whose ids an encoder remembers, as the same word comes with different signs around it.
KNOWN_PARTS = 200_000
#: What the usual pattern cuts into just two parts, found more quickly.
_WORD_AND_SIGNS = re.compile(r"( ?[A-Za-z]+)([!-/:-@\[-`{-~]+)")
#: Merging costs more than remembering, so the table may be larger than others.
TABLE_BYTES = 128_000_000
_CHUNK = 2_000_000


def ranks_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(file: bytes) -> dict[bytes, int]:
    """A rank file's tokens: one line each of base64 bytes and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


class ByteEncoder:
    """Merges parts by rank.  The queue is empty between parts, so all share its buckets."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.usual = pattern == SPLIT_PATTERN
        # Unicode's white space, without the four separators that the regex module adds to \s.
        self.parts = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}")).findall
        self.buckets: list[list[int]] = [[] for _ in range(max(ranks.values(), default=0) + 1)]
        self.used = [0] * (len(self.buckets) // 256 + 1)  # a bit per bucket
        self.known = lru_cache(KNOWN_PARTS)(self.merged)

    def merged(self, part: str) -> list[int]:
        """Ids of one part."""
        part = part.encode("utf-8", "surrogatepass")
        rank_of, buckets, used = self.ranks.get, self.buckets, self.used
        whole = rank_of(part)
        if whole is not None:
            return [whole]
        size = len(part)
        end = list(range(1, size + 2))  # of the token that begins at a place
        before = list(range(-1, size))  # where the token before it begins
        pair = [rank_of(part[i : i + 2], -1) for i in range(size - 1)]  # rank of a token and the next one, -1 for none
        pair.append(-1)
        groups = 0  # a bit per non-zero number in ``used``
        for place, rank in enumerate(pair):
            if rank >= 0:
                buckets[rank].append(place)  # in order, as a heap may be
                used[rank >> 8] |= 1 << (rank & 255)
                groups |= 1 << (rank >> 8)
        while groups:
            group = (groups & -groups).bit_length() - 1
            bits = used[group]
            lowest = bits & -bits
            rank = group << 8 | lowest.bit_length() - 1
            bucket = buckets[rank]
            place = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                used[group] = bits = bits ^ lowest
                if not bits:
                    groups ^= 1 << group
            if pair[place] != rank:
                continue  # a neighbour's merge has changed this pair
            gone = end[place]
            after = end[place] = end[gone]
            pair[gone] = -1
            before[after] = place
            if after < size:
                pair[place] = rank = rank_of(part[place : end[after]], -1)
                if rank >= 0:
                    heappush(buckets[rank], place)
                    used[rank >> 8] |= 1 << (rank & 255)
                    groups |= 1 << (rank >> 8)
            else:
                pair[place] = -1
            if place:
                left = before[place]
                pair[left] = rank = rank_of(part[left:after], -1)
                if rank >= 0:
                    heappush(buckets[rank], left)
                    used[rank >> 8] |= 1 << (rank & 255)
                    groups |= 1 << (rank >> 8)
        ids, place = [], 0
        while place < size:
            ids.append(self.ranks[part[place : end[place]]])
            place = end[place]
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.known(text)  # one part
        plain = _WORD_AND_SIGNS.fullmatch(text) if self.usual else None
        return [i for part in (plain.groups() if plain else self.parts(text)) for i in self.known(part)]


def encoded(ranks: bytes, text: str | Column = "text") -> Column:
    """Each text's packed ids, by the ranks in the file ``ranks``."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = str(zlib.crc32(ranks))
        encoder = per_worker("byte encoder", key, lambda: ByteEncoder(read_ranks(ranks)))

        def find(units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
            ids = [encoder.encode(unit) for unit in units]
            return [(np.fromiter((i for row in ids for i in row), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)))]

        known = per_worker("byte ids", key, lambda: WordValues(find, ["<u4"], limit=TABLE_BYTES))
        known.find = find
        for column in columns:
            for texts in chunks(column, _CHUNK):
                rows = []
                for words in map(spaced_units, texts):
                    rows.append(words[:1] + [" " + word for word in words[1:]])
                numbers, lengths = known.numbers(rows)
                ids = known.values[0]
                ends = np.cumsum(4 * sums(ids.lengths[numbers], lengths))
                offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(ids.take(numbers))])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(F.col(text) if isinstance(text, str) else text)


def decoded(ranks: bytes, ids: str | Column) -> Column:
    """The bytes that packed ids stand for; null where they are null."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def table() -> np.ndarray:
            tokens = read_ranks(ranks)
            by_id = np.full(max(tokens.values(), default=-1) + 1, None, object)
            by_id[list(tokens.values())] = list(tokens)
            return by_id

        tokens = per_worker("byte tokens", str(zlib.crc32(ranks)), table)
        for column in columns:
            for packed in chunks(column, _CHUNK):
                yield pa.array([b"".join(tokens[np.frombuffer(p, "<u4")].tolist()) for p in packed], pa.binary())

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    column = F.col(ids) if isinstance(ids, str) else ids
    return F.when(column.isNotNull(), F.arrow_udf(run, "binary")(column))
