"""Packing documents into training sequences: best fit, certified by lower bounds, repaired by exchange.

A document becomes its subword ids and one end id.  Only documents longer than a
sequence are cut, into full sequences and a rest.  Pieces are dealt into groups
of bounded size, and each group is packed by best-fit decreasing.

Dual-feasible functions then bound from below how many sequences any packing of
the group needs.  A group that meets its bound is certified.  The part-filled
sequences of all others go into a common pool, are dealt into new groups as whole
sequences, and packed again; a group keeps the new packing only if it is shorter.
This stops once a round saves nothing, or when all groups together meet the
bound.  Whole sequences never move, so each round handles fewer pieces.

A null or empty text is one end id.  Rows may repeat; each row is packed.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewise.llm.tables import saved
from lanewise.llm.token_alignment import byte_letters
from lanewise.llm.words import WordValues, lower_words, per_worker, slices, sums, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH = 2048
CHUNK_BYTES = 8_000_000
GROUP = 4096
END = 0
_END = np.array([END], "<u4")
_PIECE = "piece:int, start:bigint, length:bigint, ids_crc32:bigint"


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Letters, then punctuation: the tokenizer only puts the letters in lower case, and parts the two here.
_PLAIN = re.compile(r"([a-zÀ-ÖØ-öø-ÿЀ-џ]+)([#$%&*+.,:;!?]*)")
#: A word's punctuation after a letter or digit, in UTF-8: the tokenizer always parts it from what stands before.
_ENDING = r"^(?P<stem>.*(?:[0-9A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))(?P<ending>[#$%&*+.,:;!?]+)$"
#: The characters that stand for bytes in the tokenizer's model.
_WRITTEN = {byte: letter for letter, byte in byte_letters().items()}


def _as_bytes(part: str) -> str:
    """Letters as the tokenizer's model reads them: in lower case, each byte written as a character."""
    return part if part.isascii() else part.lower().encode().decode("latin-1").translate(_WRITTEN)


def encode_words(encoder: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' ids in one array, and how many each word has.

    Plain words go straight to the tokenizer's model, which skips its costly normalising and splitting.
    """
    tokenize = encoder.model.tokenize
    plain = [_PLAIN.fullmatch(w) for w in words]
    rest = encoder.encode_batch_fast([w for w, m in zip(words, plain) if not m], add_special_tokens=False)
    others = iter(rest)
    ids = [[t.id for part in m.groups() if part for t in tokenize(_as_bytes(part))] if m else next(others).ids for m in plain]
    return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))


def stems(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct stems and endings of words, and the places of each word's two among them."""
    words = words.dictionary_encode()
    found = pc.extract_regex(words.dictionary, _ENDING)
    stem = pc.coalesce(pc.struct_field(found, "stem"), words.dictionary).dictionary_encode()
    ending = pc.fill_null(pc.struct_field(found, "ending"), b"").dictionary_encode()
    places = np.stack([stem.indices.to_numpy(), ending.indices.to_numpy() + len(stem.dictionary)], axis=1)
    parts = pa.concat_arrays([stem.dictionary, ending.dictionary]).to_numpy(zero_copy_only=False)
    return parts.tolist(), places[words.indices.to_numpy()]


def check_tokenizer(tokenizer: bytes) -> None:
    """Refuse a tokenizer that does not take words one by one, in lower case, with letters and punctuation apart."""
    encoder = Tokenizer.from_str(tokenizer.decode())
    sample = "Packing WORDS, one; by one...\nsaves\ttime!? Été à Łódź, ÜBER 100 $$$ Йод"
    ids, _ = encode_words(encoder, sample.split())
    if encoder.encode(sample, add_special_tokens=False).ids != ids.tolist():
        raise ValueError("the tokenizer must lower-case, drop white space, and part letters from punctuation")


def text_words(texts: pa.Array, special: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The texts' words in lower case, but as they are written where that would make up a special token, and their numbers."""
    words, lengths = lower_words(texts)
    marked = np.zeros(len(words), bool)
    for token in special:
        marked |= pc.match_substring(words, token).to_numpy(zero_copy_only=False)
    if marked.any():
        written = chain.from_iterable((t or b"").split() for t in texts.to_pylist())
        words = pa.array([w if m else w.lower() for w, m in zip(written, marked)], words.type)
    return words, lengths


def token_pieces(tokenizer: bytes, length: int = LENGTH, text: str | Column = "text") -> Column:
    """Each text's pieces of at most ``length`` ids: place, first id, count, and CRC-32 of the ids.

    The tokenizer lower-cases, drops white space and never joins across it, so each distinct lower-case word is
    encoded once.  Special tokens are recognised only as they are written.
    """
    check_tokenizer(tokenizer)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        key = str(zlib.crc32(tokenizer))
        encoder = per_worker("tokenizer", key, lambda: Tokenizer.from_str(tokenizer.decode()))
        special = [t.content.lower().encode() for t in encoder.get_added_tokens_decoder().values()]
        known = per_worker("token ids", key, lambda: WordValues(None, ["<u4"]))
        known.find = lambda parts: [encode_words(encoder, [p.decode("utf-8", "replace") for p in parts])]
        for column in columns:
            for texts in slices(column, CHUNK_BYTES):
                found, words = text_words(texts, special)
                parts, places = stems(found)
                numbers = known.numbers([parts])[0][places.ravel()]
                own = known.values[0].take(numbers)
                sizes = sums(known.values[0].lengths[numbers], 2 * words)
                ends = np.cumsum(sizes)
                rows = []
                for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
                    for a in range(begin, end + 1, length):
                        b = min(a + length, end)
                        crc, n = zlib.crc32(own[a:b]), b - a
                        if n < length:  # the end id still has room
                            crc, n = zlib.crc32(_END, crc), n + 1
                        rows.append(((a - begin) // length, a - begin, n, crc))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["piece", "start", "length", "ids_crc32"])
                yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, sizes // length + 1)), pa.int32()), pieces)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, f"array<struct<{_PIECE}>>")(text_bytes(text))


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Fewest sequences that pieces can need; ``counts[n]`` pieces have length n.

    The best of two families of dual-feasible functions: one ignores pieces below a
    limit and takes those that leave less than it as whole, the other rounds
    lengths to parts of the capacity.
    """
    sizes = np.arange(len(counts))
    best = -(-int(counts @ sizes) // capacity)
    total, number = np.cumsum(counts * sizes), np.cumsum(counts)
    for limit in range(1, capacity // 2 + 1):
        whole = number[-1] - number[capacity - limit]
        between = total[capacity - limit] - total[limit - 1]
        best = max(best, int(whole) + -(-int(between) // capacity))
    for k in range(1, 21):
        exact = (k + 1) * sizes % capacity == 0
        parts = np.where(exact, sizes * k, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int(counts @ parts) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, longest first into the fullest sequence with room, and the number of sequences."""
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    rooms, used = 0, 0  # bit r of rooms: some sequence has room r
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            k = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            k, room, used = used, capacity, used + 1
        place[i], offset[i] = k, capacity - room
        if room > n:
            open_[room - n].append(k)
            rooms |= 1 << (room - n)
    return place, offset, used


def _pack(capacity: int, turn: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1), capacity)
        before = rows["sequence_id"].nunique() if turn else None
        if before is None or before > bound:
            place, offset, used = best_fit(lengths, capacity)
            if before is None or used < before:
                rows["sequence_id"] = (turn << 52) + (int(key[0]) << 20) + place
                rows["offset"] = offset
                before = used
        rows["load"] = rows.groupby("sequence_id")["length"].transform("sum")
        return rows

    return run


def packed(docs: DataFrame, tokenizer: bytes, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = docs.select(F.col(doc_id).alias("doc_id"), token_pieces(tokenizer, length, text).alias("p"))
    # Every text has a piece.  A plain inline would first filter by the array's size, and so encode each text twice.
    pieces = saved(pieces.select("doc_id", F.inline_outer("p")), "pieces")
    state = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint"), "load": F.col("length")})
    # Pieces of full length are sequences of their own.
    done = [state.where(F.col("length") == length).withColumn("sequence_id", -1 - F.col("sequence_id"))]
    moving = state.where(F.col("length") < length)
    schema, sequences = moving.schema, None
    for turn in count():
        counts = np.zeros(length + 1, np.int64)
        for row in moving.groupBy("length").agg(F.count("*").alias("n")).collect():  # one row per length at most
            counts[row["length"]] = row["n"]
        if sequences is not None and sequences <= lower_bound(counts, length):
            break
        groups = max(1, -(-int(counts.sum()) // GROUP))
        group = F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups))
        result = saved(moving.groupBy(group.alias("group")).applyInPandas(_pack(length, turn), schema), "packed")
        # A certified group still has a part-filled sequence or so, which may fit with those of others.
        full = F.col("load") == length
        used = result.select("sequence_id", full.alias("full")).distinct().groupBy().agg(F.count("*").alias("all"), F.count_if("full").alias("full")).head()
        if sequences is not None and used["all"] == sequences:
            break
        sequences = used["all"] - used["full"]
        done.append(result.where(full))
        moving = result.where(~full)
    done.append(moving)
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.drop("load")
